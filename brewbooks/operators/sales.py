"""Till sales analytics: products, prices, weekdays and hours, shops, days and categories.

They read sale lines (clean till lines with month and calendar key), which equal the sale-grain fact
without its product key, so none of them needs the product key table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewbooks.config import DEFAULT_RULES, Rules
from brewbooks.functions import date_key, mean, money_sum, month_key, pct, round_ratio

def _zero():
    return F.lit(0).cast("decimal(18,2)")


def sale_lines(sales: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Clean till lines with ``date``, ``date_key`` and ``month_key``, one row per line."""
    d = F.col("transaction_date")
    return sales.select(
        "*",
        d.alias("date"),
        date_key(d, rules.calendar_start, rules.calendar_end).alias("date_key"),
        month_key(d).alias("month_key"),
    )


def _revenue():
    return F.coalesce(money_sum("revenue"), _zero())


def top_products_by_month(lines: DataFrame, top: int = 5) -> DataFrame:
    """Per month, the products with the ``top`` highest revenues; ties at the boundary are all kept."""
    per = (
        lines.filter(F.col("month_key").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("month_key", "product_id")
        .agg(_revenue().alias("revenue"), F.sum("transaction_qty").cast("bigint").alias("units"), F.count(F.lit(1)).alias("lines"))
    )
    ranked = per.withColumn(
        "revenue_rank", F.rank().over(Window.partitionBy("month_key").orderBy(F.col("revenue").desc())).cast("int")
    )
    return ranked.filter(F.col("revenue_rank") <= top)


def product_price_history(sales: DataFrame) -> DataFrame:
    """Each price a product sold at: lines, units, first and last day, and the product's price count."""
    per = (
        sales.filter(F.col("product_id").isNotNull() & F.col("unit_price").isNotNull())
        .groupBy("product_id", "unit_price")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("transaction_qty").cast("bigint").alias("units"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
    )
    return per.withColumn("prices_for_product", F.count(F.lit(1)).over(Window.partitionBy("product_id")).cast("int"))


def sales_by_weekday_hour(lines: DataFrame) -> DataFrame:
    """Sales by ISO weekday (1 Monday) and hour over the whole period, with revenue per sale day."""
    d = F.col("date")
    iso = ((F.dayofweek(d) + 5) % 7 + 1).alias("iso_weekday")
    g = (
        lines.filter(d.isNotNull() & F.col("hour").isNotNull())
        .groupBy(iso, F.date_format(d, "EEEE").alias("day_name"), "hour")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("transaction_qty").cast("bigint").alias("units"),
            _revenue().alias("revenue"),
            F.countDistinct("date").alias("sale_days"),
        )
    )
    return g.select(
        "iso_weekday", "day_name", "hour", "lines", "units", "revenue", "sale_days",
        round_ratio("revenue", "sale_days", 2).alias("revenue_per_day"),
    )


def weekend_weekday_sales(lines: DataFrame) -> DataFrame:
    """Per calendar month, weekend against weekday sales, with revenue per sale day."""
    g = (
        lines.filter(F.col("date_key").isNotNull())
        .groupBy("month_key", F.dayofweek("date").isin(1, 7).alias("is_weekend"))
        .agg(F.count(F.lit(1)).alias("lines"), _revenue().alias("revenue"), F.countDistinct("date").alias("sale_days"))
    )
    return g.withColumn("revenue_per_day", round_ratio("revenue", "sale_days", 2))


def store_monthly_sales(lines: DataFrame) -> DataFrame:
    """Per shop and month: lines, units, revenue, distinct products and mean line revenue."""
    return lines.groupBy("store_id", "month_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("transaction_qty").cast("bigint").alias("units"),
        _revenue().alias("revenue"),
        F.countDistinct("product_id").alias("distinct_products"),
        mean("revenue", 2).alias("avg_line_revenue"),
    )


CUBE = ("month_key", "store_id", "product_category")


def revenue_cube(lines: DataFrame) -> DataFrame:
    """Lines, units and revenue for every combination of month, shop and category, and all their subtotals.

    `all_months`, `all_stores` and `all_categories` tell a subtotal from a missing value. Lines are summed
    once per full combination; the subtotals add up those sums.
    """
    sums = lines.groupBy(*CUBE).agg(F.count(F.lit(1)).alias("lines"), F.sum("transaction_qty").alias("units"), _revenue().alias("revenue"))
    over = [F.grouping(c).cast("boolean").alias(name) for c, name in zip(CUBE, ("all_months", "all_stores", "all_categories"), strict=True)]
    return sums.cube(*CUBE).agg(*over, F.sum("lines").alias("lines"), F.sum("units").alias("units"), money_sum("revenue").alias("revenue"))


def daily_sales_summary(sales: DataFrame) -> DataFrame:
    """Per sale day: lines, units, revenue, products, shops and the first and last sale time."""
    return (
        sales.filter(F.col("transaction_date").isNotNull())
        .groupBy(F.col("transaction_date").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("transaction_qty").cast("bigint").alias("units"),
            _revenue().alias("revenue"),
            F.countDistinct("product_id").alias("distinct_products"),
            F.countDistinct("store_id").alias("stores"),
            F.min("time_full").alias("first_time"),
            F.max("time_full").alias("last_time"),
        )
    )


def category_revenue_share(lines: DataFrame) -> DataFrame:
    """Per month and product category: revenue, units, lines and the category's share of the month."""
    g = (
        lines.filter(F.col("month_key").isNotNull())
        .groupBy("month_key", "product_category")
        .agg(_revenue().alias("revenue"), F.sum("transaction_qty").cast("bigint").alias("units"), F.count(F.lit(1)).alias("lines"))
    )
    month_total = F.sum("revenue").over(Window.partitionBy("month_key"))
    return g.withColumn("share_pct", pct(F.col("revenue"), month_total))


def till_sales_forecast(sales: DataFrame, weeks: int = 4) -> DataFrame:
    """Each shop's daily revenue for the coming `weeks` weeks, and the same forecast tried on the last ones.

    A day is expected to bring the mean of the same weekday over the `weeks` weeks before its period; days
    without sales count as 0. Every shop that ever sold gets a row per day.
    """
    span = 7 * weeks
    known = sales.where("transaction_date IS NOT NULL AND store_id IS NOT NULL")
    last = known.agg(F.max("transaction_date")).scalar()
    daily = known.groupBy("store_id", F.datediff(last, "transaction_date").alias("age")).agg(_revenue().alias("actual"))
    means = daily.where(F.col("age") < 2 * span).groupBy(
        "store_id", F.floor(F.col("age") / span).cast("int").alias("period"), (F.col("age") % 7).alias("weekday")
    ).agg((F.sum("actual").cast("double") / weeks).alias("predicted"))
    days = daily.select("store_id").distinct().select("store_id", F.explode(F.sequence(F.lit(1 - span), F.lit(span))).alias("ahead"))
    days = days.select(
        "store_id",
        "ahead",
        (-F.col("ahead")).alias("age"),
        F.when(F.col("ahead") > 0, 0).otherwise(1).alias("period"),
        F.pmod(-F.col("ahead"), F.lit(7)).alias("weekday"),
    )
    return (
        days.join(means, ["store_id", "period", "weekday"], "left")
        .join(daily, ["store_id", "age"], "left")
        .select(
            "store_id",
            F.date_add(last, F.col("ahead")).alias("date"),
            F.when(F.col("ahead") <= 0, F.coalesce("actual", _zero())).alias("actual_revenue"),
            F.coalesce("predicted", F.lit(0.0)).alias("predicted_revenue"),
        )
    )


def trade_spells(lines: DataFrame, keys: Sequence[str] = (), minutes: int = 5) -> DataFrame:
    """Spells of unbroken trade: runs of a shop's lines, each less than `minutes` after the one before.

    `lines` are clean till lines; those without day or time are left out. Spells are found per day, and per
    `keys` if given. Such spells may overlap or touch; `joined_spells` makes them whole.
    """
    clock = "int(substr(time_full, 1, 2)) * 3600 + int(substr(time_full, 4, 2)) * 60 + int(substr(time_full, 7, 2))"
    second = F.expr(f"unix_date(transaction_date) * 86400L + {clock}")
    timed = lines.where("transaction_date IS NOT NULL AND time_full IS NOT NULL").select(
        *keys,
        "store_id",
        second.alias("started"),
        second.alias("ended"),
        F.lit(1).cast("long").alias("lines"),
        F.coalesce(F.col("transaction_qty"), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
    )
    return _joined(timed, [*keys, "store_id", "started div 86400"], minutes)


def _joined(spells: DataFrame, within: Sequence[str], minutes: int) -> DataFrame:
    """Makes spells one that overlap or lie less than `minutes` apart, looking only `within` equal values."""
    keys = [c for c in spells.columns if c not in ("started", "ended", "lines", "units", "revenue")]
    in_order = Window.partitionBy(*map(F.expr, within)).orderBy("started", "ended")
    last = F.max("ended").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    breaks = F.coalesce(F.col("started") - last >= 60 * minutes, F.lit(True)).cast("long")
    numbered = spells.withColumn("breaks", breaks).withColumn("spell", F.sum("breaks").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        numbered.groupBy(*keys, F.expr(within[-1]).alias("shared"), "spell")
        .agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            F.sum("lines").alias("lines"),
            F.sum("units").alias("units"),
            F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
        )
        .drop("shared", "spell")
    )


def joined_spells(spells: DataFrame, minutes: int = 5) -> DataFrame:
    """Whole spells per shop from `trade_spells` of any parts of its lines, also across midnight.

    A day has room for few spells, so after the first step a shop's rows grow with its days, not its lines.
    """
    daily = _joined(spells.select("store_id", "started", "ended", "lines", "units", "revenue"), ["store_id", "started div 86400"], minutes)
    clock = "format_string('%s %02d:%02d:%02d', CAST(date_from_unix_date(int({0} div 86400)) AS string), {0} % 86400 div 3600, {0} % 3600 div 60, {0} % 60)"
    return _joined(daily, ["store_id"], minutes).select(
        "store_id", F.expr(clock.format("started")).alias("started_at"), F.expr(clock.format("ended")).alias("ended_at"), "lines", "units", "revenue"
    )
