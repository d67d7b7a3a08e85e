"""Mixing sources to target weights along a curriculum."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewbooks.llm.scratch import Scratch


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Adds `weight` and `target` to `sizes` (source, source_size, ...), which has a row per source.

    Sources in code point order, null last, take the weights in turn and share the sum of all sizes by
    them. No target exceeds `most` times its source's size; what is over goes to the others by weight.
    """
    in_turn = Window.orderBy(F.asc_nulls_last("source"))
    tightest_first = Window.orderBy("room", F.asc_nulls_last("source"))
    everything = tightest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(tightest_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))) / F.sum(
        "weight"
    ).over(tightest_first.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.withColumn("at", (F.row_number().over(in_turn) - 1) % len(weights))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), F.col("at") + 1))
        .withColumn("cap", most * F.col("source_size"))
        .withColumn("room", F.col("cap") / F.col("weight"))
        .withColumn("level", level)
        # the first source that isn't capped sets the level for all that follow
        .withColumn("level", F.first(F.expr("IF(room < level, NULL, level)"), ignorenulls=True).over(everything))
        .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.lit(0.0))))
        .drop("cap", "room", "level")
    )


def _fill(table: pa.Table) -> pa.Table:
    """Takes documents in order as long as they fit into what is left of the target."""
    table = table.sort_by([("lot", "ascending"), ("words", "ascending")])
    left, taken = table["missing"][0].as_py(), np.zeros(len(table), bool)
    for i, words in enumerate(table["words"].to_pylist()):
        if words <= left:
            taken[i], left = True, left - words
    return table.filter(pa.array(taken)).select(["source", "lot"])


def mix(
    docs: DataFrame, *, weights: Sequence[float] = (5, 2, 1), ramps: Sequence[float] = (0.5, 0.0, -0.5), most: float = 3, seed: int = 17
) -> DataFrame:
    """The rows of `docs` (source, text and a doc_id) as `doc`, with the part each has in the mix.

    size: the text's words; source_size, target: of its source, see `source_targets`; copies, taken: how
    often the mix has the document, and its words in all copies; positions: where the copies stand in
    training, from 0 to 1. A source's weight over time t is ``weight * (1 + ramp * (2 * t - 1))``, which
    sums to its target; a copy stands where the summed demand for its source reaches it.

    Whole passes over a source take all its documents. For the rest, documents are drawn by a hash of
    doc_id and text, the last ones so that they fit what is missing: the mix repeats exactly when run
    again, and misses a target by less than any left-out document of the last lot. Equal rows go together.
    Documents without words, or with null text, are in no need of a place: taken is 0.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    rows = docs.select(
        F.struct("*").alias("doc"),
        F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", "text", F.lit(seed)).alias("lot"),
    )
    slim = scratch.table(rows.groupBy("source", "lot").agg(F.sum("size").alias("words")), "lots")
    sources = source_targets(
        slim.groupBy("source").agg(F.sum("words").alias("source_size"), F.count("*").alias("n")), weights, most
    )
    ramp = F.element_at(F.array(*map(F.lit, map(float, ramps))), F.expr(f"int(at % {len(ramps)}) + 1"))
    # neither a source's bins nor the documents in one grow faster than the root of its documents
    sources = scratch.table(
        sources.select(
            "source",
            "source_size",
            "target",
            ramp.alias("ramp"),
            F.expr("IF(source_size = 0, 0, int(floor(target / source_size)))").alias("passes"),
            F.expr("int(ceil(sqrt(n) / 16))").alias("bins"),
        ).withColumn("rest", F.expr("target - passes * source_size")),
        "sources",
    )
    share = f"(shiftrightunsigned(lot, 11) / {float(1 << 53)!r}D)"
    same_source = lambda a, b: a["source"].eqNullSafe(b["source"])
    binned = slim.join(sources, same_source(slim, sources)).select(
        slim["source"], "lot", "words", "rest", F.expr(f"int({share} * bins)").alias("bin")
    )
    before = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = scratch.table(
        binned.groupBy("source", "bin")
        .agg(F.sum("words").alias("bin_size"), F.first("rest").alias("rest"))
        .withColumn("before", F.coalesce(F.sum("bin_size").over(before), F.lit(0))),
        "bins",
    )
    last = bins.where("before < rest AND rest < before + bin_size").selectExpr("source AS s", "bin AS b", "rest - before AS missing")
    drawn = scratch.table(
        binned.join(last, F.expr("source <=> s AND bin = b"))
        .where("words > 0")
        .select("source", "lot", "words", "missing")
        .groupBy("source")
        .applyInArrow(_fill, "source string, lot long"),
        "drawn",
    )
    placed = (
        rows.join(sources.withColumnRenamed("source", "s"), F.expr("source <=> s"))
        .drop("s")
        .withColumn("bin", F.expr(f"int({share} * bins)"))
        .join(bins.selectExpr("source AS s", "bin AS b", "bin_size", "before"), F.expr("source <=> s AND bin = b"))
        .drop("s", "b")
        .join(drawn.selectExpr("source AS s", "lot AS l"), F.expr("source <=> s AND lot = l"), "left")
        .withColumn("copies", F.expr("IF(size = 0, 0, passes + int(l IS NOT NULL OR before + bin_size <= rest))"))
        .withColumn("offset", F.expr(f"before + bin_size * ({share} * bins - bin)"))
    )
    reached = "least(1D, (c * source_size + offset) / target)"
    positions = f"transform(IF(copies = 0, array(), sequence(0, copies - 1)), c -> 2 * {reached} / (1 - ramp + sqrt(pow(1 - ramp, 2) + 4 * ramp * {reached})))"
    return placed.select(
        "doc", "size", "source_size", "target", "copies", F.expr("size * copies").alias("taken"), F.expr(positions).alias("positions")
    )


def in_training_order(mixed: DataFrame) -> DataFrame:
    """The documents of a mix, each as often as it is taken, sorted by position across partitions."""
    copies = mixed.select("doc", F.explode("positions").alias("position"))
    return copies.repartitionByRange("position").sortWithinPartitions("position").select("doc.*")
