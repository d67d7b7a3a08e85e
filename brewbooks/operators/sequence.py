"""Ordered scans by id that stay parallel when one group (an account, a source) holds most rows.

Ids are cut into ranges of a fixed width. Ids are unique within a group, so no range holds more rows
than its width, however the ids lie, and the ranges need no look at the data. Each (group, range) is
scanned by a window of its own; what a range needs from earlier ranges (the last row, the running
maximum) comes from a table with one row per (group, range).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

IDS_PER_RANGE = 1_000_000


def with_id_range(df: DataFrame, id_col: str, width: int = IDS_PER_RANGE) -> DataFrame:
    """Add ``_range``: the number of the id's range. Smaller ids never have a greater number."""
    return df.withColumn("_range", F.expr(f"`{id_col}` div {width}"))


def with_previous(
    df: DataFrame, groups: Sequence[str], id_col: str, values: Sequence[str], prefix: str = "previous_", width: int = IDS_PER_RANGE
) -> DataFrame:
    """Add ``prefix + c`` for the id and each value: the row with the next smaller id in its group.

    Rows must have non-null, unique ids within a group.
    """
    ranged = with_id_range(df, id_col, width)
    keys = [*groups, "_range"]
    w = Window.partitionBy(*keys).orderBy(id_col)
    cols = [id_col, *values]
    local = ranged.select("*", *[F.lag(c).over(w).alias(f"_lag_{c}") for c in cols])
    tails = ranged.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(id_col)).alias("_last"))
    carry = tails.select(
        *keys, F.lag("_last").over(Window.partitionBy(*groups).orderBy("_range")).alias("_carry")
    )
    joined = local.join(carry, keys, "left")
    first_in_range = F.col(f"_lag_{id_col}").isNull()
    return joined.select(
        *df.columns,
        *[F.when(first_in_range, F.col(f"_carry.{c}")).otherwise(F.col(f"_lag_{c}")).alias(prefix + c) for c in cols],
    )


def with_prior_max(df: DataFrame, groups: Sequence[str], id_col: str, value: str, out: str, width: int = IDS_PER_RANGE) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the group with a smaller id (nulls ignored)."""
    ranged = with_id_range(df, id_col, width)
    keys = [*groups, "_range"]
    before = Window.partitionBy(*keys).orderBy(id_col).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max(value).over(before))
    tails = ranged.groupBy(*keys).agg(F.max(value).alias("_range_max"))
    carry = tails.select(
        *keys,
        F.max("_range_max")
        .over(Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"),
    )
    joined = local.join(carry, keys, "left")
    return joined.select(*df.columns, F.greatest(F.col("_local"), F.col("_carry")).alias(out))
