"""Deterministic "first row by these columns" selection that runs as a partial aggregate.

Exports repeat rows under one key. Picking the survivor with ``min`` over a struct whose fields are
(is-null flag, value) pairs orders every column ascending with nulls last, compares text by code
point (Spark compares UTF-8 bytes) and lets Spark reduce each key inside the map task before the
shuffle, so a key that holds a large share of all rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nulls_last_key(cols: Sequence[str]) -> list[Column]:
    """Struct fields that order ``cols`` ascending with nulls last."""
    fields: list[Column] = []
    for i, c in enumerate(cols):
        fields.append(F.col(c).isNull().alias(f"_n{i}"))
        fields.append(F.col(c).alias(f"_v{i}"))
    return fields


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """One row per distinct ``keys`` (nulls form one group): the first by ``order``, nulls last.

    ``carry`` columns ride along with the winner and do not affect the choice. Output columns are
    ``keys + order + carry``.
    """
    payload = nulls_last_key(order) + [F.col(c).alias(f"_c{i}") for i, c in enumerate(carry)]
    best = F.min(F.struct(*payload)).alias("_best")
    agg = df.groupBy(*keys).agg(best)
    out = [F.col(k) for k in keys]
    out += [F.col(f"_best._v{i}").alias(c) for i, c in enumerate(order)]
    out += [F.col(f"_best._c{i}").alias(c) for i, c in enumerate(carry)]
    return agg.select(*out)


def last_value_by(value: str, order: Sequence[str]) -> Column:
    """Aggregate: ``value`` on the row with the greatest ``order`` tuple (a null field ranks lowest)."""
    return F.max_by(F.col(value), F.struct(*[F.col(c) for c in order]))
