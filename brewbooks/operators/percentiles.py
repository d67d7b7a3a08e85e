"""Approximate percentiles per group, from mergeable sketches.

``percentile_approx`` builds a quantile sketch per group inside each map task and merges sketches
after the shuffle, so neither a large group nor the whole table is ever sorted in one task. With
accuracy 10,000 the rank error is at most 1/10,000 of the group, well within one percent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewbooks.functions import month_key

ACCURACY = 10_000


def till_line_value_percentiles(sales: DataFrame) -> DataFrame:
    """Per month and shop: exact line count and approximate 50th, 90th and 99th percentile of line revenue."""
    rows = sales.withColumn("month_key", month_key("transaction_date")).filter(
        F.col("month_key").isNotNull() & F.col("revenue").isNotNull()
    )
    g = rows.groupBy("month_key", "store_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("revenue", [0.5, 0.9, 0.99], ACCURACY).alias("_p"),
    )
    return g.select("month_key", "store_id", "lines", *[F.col("_p")[i].cast("decimal(18,2)").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def ledger_amount_percentiles(transactions: DataFrame) -> DataFrame:
    """Per account and category: exact line count and approximate median and 95th percentile of amounts."""
    g = (
        transactions.filter(F.col("amount").isNotNull())
        .groupBy("account_name", "category_name")
        .agg(F.count(F.lit(1)).alias("lines"), F.percentile_approx("amount", [0.5, 0.95], ACCURACY).alias("_p"))
    )
    return g.select("account_name", "category_name", "lines", F.col("_p")[0].cast("decimal(18,2)").alias("p50"), F.col("_p")[1].cast("decimal(18,2)").alias("p95"))
