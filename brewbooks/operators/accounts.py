"""Per-account views of the transaction fact: daily and monthly activity, category totals, vendor ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewbooks.config import CARD, DEFAULT_RULES, Rules
from brewbooks.functions import last_value_by, money_sum, month_key, pct, round_ratio

def _zero():
    return F.lit(0).cast("decimal(18,2)")


def money_in() -> Column:
    return F.coalesce(money_sum(F.when(F.col("signed_amount") > 0, F.col("signed_amount"))), _zero())


def money_out() -> Column:
    return F.coalesce(money_sum(F.when(F.col("signed_amount") < 0, -F.col("signed_amount"))), _zero())


def daily_account_balance(transactions: DataFrame) -> DataFrame:
    """Per account and dated day with lines: count, money in and out, and the closing balance.

    The closing balance is the one on the day's line with the greatest id (a null id ranks lowest).
    """
    return (
        transactions.filter(F.col("date").isNotNull())
        .groupBy("account_name", "date")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            money_in().alias("money_in"),
            money_out().alias("money_out"),
            last_value_by("balance", ["transaction_id"]).alias("closing_balance"),
        )
    )


def account_monthly_activity(transactions: DataFrame) -> DataFrame:
    """Per account and month: lines, money in and out, net flow and closing balance."""
    return (
        transactions.withColumn("month_key", month_key("date"))
        .groupBy("account_name", "month_key")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            money_in().alias("money_in"),
            money_out().alias("money_out"),
            F.coalesce(money_sum("signed_amount"), _zero()).alias("net_flow"),
            last_value_by("balance", ["date", "transaction_id"]).alias("closing_balance"),
        )
    )


def monthly_category_totals(transactions: DataFrame) -> DataFrame:
    """Per month, account and category: lines and unsigned and signed totals."""
    return (
        transactions.withColumn("month_key", month_key("date"))
        .groupBy("month_key", "account_name", "category_key", "category_name")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            money_sum("amount").alias("total_amount"),
            money_sum("signed_amount").alias("total_signed_amount"),
        )
    )


def vendor_spend_ranking(transactions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Card vendors ranked by all-time charges, with each one's share of all card charges.

    The ranking window runs over one row per vendor.
    """
    vendors = (
        transactions.filter((F.col("account_name") == CARD) & (F.col("type") == rules.debit_type))
        .groupBy(F.col("description").alias("vendor"))
        .agg(
            money_sum("amount").alias("total_spend"),
            F.count(F.lit(1)).alias("lines"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    everything = Window.partitionBy()
    return vendors.select(
        "vendor",
        "total_spend",
        "lines",
        "first_date",
        "last_date",
        pct(F.col("total_spend"), F.sum("total_spend").over(everything)).alias("share_pct"),
        F.rank().over(Window.orderBy(F.col("total_spend").desc_nulls_last())).cast("int").alias("spend_rank"),
    )


def possible_double_charges(card: DataFrame, days: int = 7, payment: str = "Payment to CC", debit: str = "Debit") -> DataFrame:
    """Charges that repeat an earlier one of the same vendor and amount at most `days` days before.

    Each points to the latest earlier charge, by date and then id. Rows are ordered within one day; what a
    day needs from earlier ones comes from a table with one row per vendor, amount and day, so a vendor
    with most of the charges doesn't end up in one task.
    """
    wanted = (F.col("type") == debit) & (F.col("vendor") != payment) & (F.col("amount") > 0)
    known = F.col("transaction_id").isNotNull() & F.col("date").isNotNull()
    charges = card.where(wanted & known).select("transaction_id", "date", "vendor", "amount")
    day = ["vendor", "amount", "date"]
    earlier = Window.partitionBy("vendor", "amount").orderBy("date")
    last = charges.groupBy(*day).agg(F.max("transaction_id").alias("last_id"))
    carried = last.select(*day, F.lag(F.struct("last_id", "date")).over(earlier).alias("carried"))
    same_day = F.lag("transaction_id").over(Window.partitionBy(*day).orderBy("transaction_id"))
    previous_date = F.when(F.col("same_day").isNotNull(), F.col("date")).otherwise(F.col("carried.date"))
    return (
        charges.withColumn("same_day", same_day)
        .join(carried, day)
        .select(
            "transaction_id",
            "date",
            "vendor",
            "amount",
            F.coalesce("same_day", "carried.last_id").alias("previous_transaction_id"),
            previous_date.alias("previous_date"),
            F.datediff("date", previous_date).alias("days_apart"),
        )
        .where(F.col("days_apart") <= days)
    )


def unusual_ledger_amounts(transactions: DataFrame, times: int = 10) -> DataFrame:
    """Lines whose amount is more than `times` the median of their account and category.

    The median counts all lines with an amount above 0, unusual ones too. It is found in two steps, so that no
    task sorts a whole category: first the narrow range of amounts that the middle lies in, from counts per
    range, then the middle among the distinct amounts of that range.
    """
    group = ["account_name", "category_name"]
    same = lambda a, b: a["account_name"].eqNullSafe(b["account_name"]) & a["category_name"].eqNullSafe(b["category_name"])
    lines = transactions.where("amount > 0").select("account_name", "transaction_id", "date", "category_name", "description", "amount")
    counts = lines.groupBy(*group, "amount").count().withColumn("range", F.expr("int(floor(64 * log2(double(amount) * 100)))"))
    below = Window.partitionBy(*group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        counts.groupBy(*group, "range")
        .agg(F.sum("count").alias("n"))
        .withColumn("before", F.coalesce(F.sum("n").over(below), F.lit(0)))
        .withColumn("total", F.sum("n").over(Window.partitionBy(*group)))
        .where("before < total div 2 + 1 AND before + n >= (total + 1) div 2")
        .select(*group, "range", "before", "total")
    )
    upto = Window.partitionBy(*group, "range").orderBy("amount")
    middle = (
        counts.alias("c")
        .join(ranges.alias("r"), same(counts, ranges) & (counts["range"] == ranges["range"]))
        .select("c.*", "before", "total")
        .withColumn("upto", F.sum("count").over(upto) + F.col("before"))
        .where("upto - count < total div 2 + 1 AND upto >= (total + 1) div 2")
        .groupBy(*group)
        .agg(round_ratio(F.min("amount") + F.max("amount"), F.lit(2), 2).alias("usual_amount"))
    )
    return (
        lines.join(middle, same(lines, middle))
        .where(F.col("amount") > times * F.col("usual_amount"))
        .select(lines["*"], "usual_amount", round_ratio("amount", "usual_amount", 1).alias("times_usual"))
    )
