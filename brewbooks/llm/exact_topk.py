"""Exact top-k search by term-at-a-time accumulation over whole blocks of candidates."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _terms(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and weight of every weight that is not zero."""
    lists = pa.chunked_array(column).combine_chunks() if isinstance(column, list) else column.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    weights = lists.flatten().to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(lists)), sizes)
    terms = np.arange(len(weights)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    some = weights != 0
    return rows[some], terms[some], weights[some]


def _best_in_block(k: int):
    """The k best candidates of the block for each of its queries."""

    def run(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        queries, held = table.filter(pa.array(asks)), table.filter(pa.array(~asks))
        out: list[tuple[np.ndarray, ...]] = []
        if len(queries) and len(held):
            rows, terms, weights = _terms(held["weights"])
            order = np.argsort(terms, kind="stable")
            rows, weights = rows[order], weights[order]
            cuts = np.searchsorted(terms[order], np.arange(terms.max(initial=-1) + 2))
            #: Of each term: the rows that hold it (all of them need no list), and their weights.
            postings = [
                (slice(None) if z - a == len(held) else rows[a:z], weights[a:z])
                for a, z in zip(cuts[:-1], cuts[1:], strict=True)
            ]
            ids, own = held["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
            q_rows, q_terms, q_weights = _terms(queries["weights"])
            starts = np.searchsorted(q_rows, np.arange(len(queries) + 1))
            for q in range(len(queries)):
                scores = np.zeros(len(held), np.int64)
                for t, w in zip(q_terms[starts[q] : starts[q + 1]], q_weights[starts[q] : starts[q + 1]], strict=True):
                    if t < len(postings):
                        at, values = postings[t]
                        scores[at] += w * values
                others = np.flatnonzero(ids != own[q])
                values = scores[others]
                if len(values) > k:
                    least = np.partition(values, len(values) - k)[len(values) - k]
                    others = others[values >= least]
                best = others[np.lexsort((ids[others], -scores[others]))][:k]
                out.append((np.full(len(best), own[q]), ids[best], scores[best]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.empty(0, np.int64)] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return run


def exact_top_k(
    vectors: DataFrame, queries: str, *, k: int = 10, scale: int = 1024, query_block: int = 4096, block: int = 8192
) -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest inner products of each query with all other vectors.

    `vectors` has vec_id and embedding; `queries` is a condition on its columns that picks the query
    rows, but not the candidates. Components count as ``floor(scale * x)``, so scores are exact integers (they must fit a long).
    Ties go to the smaller vec_id; a query with fewer than k others gets all. A vector takes no part if
    it or its vec_id is null or if a component is null, NaN or infinite. A missing component counts as
    zero. Rows that repeat a vec_id and vector count once; of one vec_id with different vectors, each
    is a candidate, but never for a query with the same vec_id. Every query meets every candidate, a
    block of queries and a block of candidates at a time; only k rows per query leave a block.
    """
    usable = (
        vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL")
        .withColumn("asks", F.expr(f"coalesce(({queries}), false)"))
        .selectExpr("CAST(vec_id AS long) AS vec_id", "asks", "CAST(embedding AS array<double>) AS embedding")
        .where("forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))")
        .select("vec_id", "asks", F.expr(f"transform(embedding, x -> CAST(floor({scale} * x) AS long))").alias("weights"))
        .groupBy("vec_id", "weights")
        .agg(F.max("asks").alias("asks"))
    )
    totals = usable.agg(F.count_if("asks").alias("asked"), F.count("*").alias("held")).first()
    query_blocks, blocks = -(-totals.asked // query_block) or 1, -(-totals.held // block) or 1
    pairs = usable.where("asks").select(
        F.expr(f"pmod(xxhash64(vec_id), {query_blocks})").alias("i"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("j"),
        "vec_id",
        "weights",
        F.lit(True).alias("asks"),
    ).unionByName(
        usable.select(
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))).alias("i"),
            F.expr(f"pmod(xxhash64(vec_id), {blocks})").alias("j"),
            "vec_id",
            "weights",
            F.lit(False).alias("asks"),
        )
    )
    best = pairs.groupBy("i", "j").applyInArrow(_best_in_block(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(f"rank <= {k}").select("query_id", "rank", "vec_id", "score")
