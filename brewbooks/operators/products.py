"""Products over time and in company: the history of their attributes, and what is bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewbooks.functions import round_ratio
from brewbooks.functions.ordering import nulls_last_key

ATTRIBUTES = ("product_category", "product_type", "product_detail", "unit_price")
LISTED = ("list_category", "list_type", "list_detail", "list_price")


def product_versions(sales: DataFrame) -> DataFrame:
    """A row per product and month with sales: the version of its attributes that holds in that month.

    A month's attributes are the most frequent combination on its lines; of equally frequent ones the first in
    ascending order, nulls last. A version starts with the first day of a month whose attributes differ from the
    product's month before, and ends before the next one starts. Whatever comes after counting the lines has a
    row per product and month.
    """
    month = F.trunc("transaction_date", "month")
    dated = sales.where("product_id IS NOT NULL AND transaction_date IS NOT NULL")
    counts = dated.groupBy("product_id", month.alias("month"), *ATTRIBUTES).count()
    usual = F.min(F.struct((-F.col("count")).alias("rarity"), *nulls_last_key(ATTRIBUTES))).alias("usual")
    months = counts.groupBy("product_id", "month").agg(usual).select(
        "product_id", "month", F.struct(*[F.col(f"usual._v{i}").alias(name) for i, name in enumerate(LISTED)]).alias("listed")
    )
    in_order = Window.partitionBy("product_id").orderBy("month")
    changed = F.lag("month").over(in_order).isNull() | ~F.lag("listed").over(in_order).eqNullSafe(F.col("listed"))
    numbered = months.withColumn("starts", changed.cast("int")).withColumn("version", F.sum("starts").over(in_order).cast("int"))
    following = Window.partitionBy("product_id").orderBy("month").rowsBetween(1, Window.unboundedFollowing)
    return numbered.select(
        "product_id",
        "month",
        "version",
        F.max(F.when(F.col("starts") == 1, F.col("month"))).over(in_order).alias("valid_from"),
        F.date_sub(F.min(F.when(F.col("starts") == 1, F.col("month"))).over(following), 1).alias("valid_to"),
        "listed.*",
    )


def sales_with_product_version(sales: DataFrame) -> DataFrame:
    """Every clean till line beside the version of its product that is valid on its day.

    Lines without product or date have no version.
    """
    versions = product_versions(sales)
    lines = sales.select("transaction_id", "transaction_date", "product_id", "unit_price", F.trunc("transaction_date", "month").alias("month"))
    return lines.join(versions, ["product_id", "month"], "left").select(
        "transaction_id", "transaction_date", "product_id", "unit_price", "version", "valid_from", "valid_to", *LISTED
    )


def products_bought_together(sales: DataFrame) -> DataFrame:
    """Pairs of products that share a basket, and how much more often they do than by chance.

    Till lines carry no receipt number, so a basket is all that one shop sold in one second. A product counts
    once per basket; returns, and lines without shop, day, time or product, are in none. Each pair has a row in
    both directions, with the share of the first product's baskets that hold the second.
    """
    basket = ["store_id", "transaction_date", "time_full"]
    known = " AND ".join(f"{c} IS NOT NULL" for c in (*basket, "product_id"))
    bought = sales.where(f"transaction_qty > 0 AND {known}").select(*basket, "product_id").distinct()
    products = bought.groupBy("product_id").agg(F.count("*").alias("product_baskets"))
    baskets = bought.select(basket).distinct().agg(F.count("*").alias("baskets"))
    other = bought.withColumnRenamed("product_id", "other_product_id")
    pairs = bought.join(other, basket).where("product_id < other_product_id").groupBy("product_id", "other_product_id").agg(F.count("*").alias("baskets_together"))
    back = pairs.select(F.col("other_product_id").alias("product_id"), F.col("product_id").alias("other_product_id"), "baskets_together")
    other_baskets = products.select(F.col("product_id").alias("other_product_id"), F.col("product_baskets").alias("other_baskets"))
    whole = lambda c: F.col(c).cast("decimal(14,0)")
    return (
        pairs.union(back)
        .join(products, "product_id")
        .join(other_baskets, "other_product_id")
        .crossJoin(F.broadcast(baskets))  # a single row
        .select(
            "product_id",
            "other_product_id",
            "baskets_together",
            "product_baskets",
            round_ratio("baskets_together", "product_baskets", 3, factor=100).alias("share_pct"),
            round_ratio(whole("baskets_together") * whole("baskets"), whole("product_baskets") * whole("other_baskets"), 2).alias("lift"),
        )
    )
