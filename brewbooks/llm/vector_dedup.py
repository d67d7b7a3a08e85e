"""Near-duplicate vectors: spherical k-means cells, blocked cosine products inside the cells."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewbooks.llm.arrays import matrix
from brewbooks.llm.components import connected_components
from brewbooks.llm.scratch import Scratch


def _unit(rows: np.ndarray) -> np.ndarray:
    # scaled by the largest component first, so that squares neither overflow nor vanish
    rows = rows / np.maximum(np.abs(rows).max(axis=1, keepdims=True, initial=0), 5e-324)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 5e-324)


def _cell_sums(centres: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(centres)
        for batch in batches:
            x = _unit(matrix(batch.column(0), centres.shape[1]))
            np.add.at(sums, (x @ centres.T).argmax(axis=1), x)
        cell, at = np.nonzero(sums)
        yield pa.RecordBatch.from_pydict({"cell": cell.astype(np.int32), "at": at.astype(np.int32), "value": sums[cell, at]})

    return run


def fit_cells(vectors: DataFrame, cells: int, rounds: int) -> np.ndarray:
    """Centres of a spherical k-means over all vectors. Only `cells` centres ever reach the driver."""
    width = vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
    seeds = vectors.orderBy(F.xxhash64("embedding"), "embedding").limit(cells).collect()
    centres = np.zeros((max(1, len(seeds)), width))
    for i, row in enumerate(seeds):
        centres[i, : len(row.embedding)] = row.embedding
    centres = _unit(centres)
    for _ in range(rounds):
        sums = np.zeros_like(centres)
        parts = vectors.select("embedding").mapInArrow(_cell_sums(centres), "cell int, at int, value double")
        for row in parts.groupBy("cell", "at").agg(F.sum("value").alias("value")).collect():
            sums[row.cell, row.at] = row.value
        empty = ~sums.any(axis=1)
        sums[empty] = centres[empty]
        centres = _unit(sums)
    return centres


def _members(centres: np.ndarray, reach: float):
    """Each vector in its nearest cell, and as a guest in every cell that may hold a vector linked with it.

    If x is nearest to centre c and y to centre d, and their angle is at most a, then y lies no further
    than sin(a) behind the plane between c and d.
    """
    apart = np.linalg.norm(centres[:, None] - centres[None], axis=2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = _unit(matrix(batch.column("embedding"), centres.shape[1])) @ centres.T
            home = near.argmax(axis=1)
            behind = near[np.arange(len(near)), home][:, None] - near
            row, cell = np.nonzero(behind <= reach * apart[home] + 1e-9)
            out = batch.take(pa.array(row))
            yield out.append_column("cell", pa.array(cell, pa.int32())).append_column("home", pa.array(home[row] == cell))

    return run


def _links_in_block(least: float):
    def run(table: pa.Table) -> pa.Table:
        ask = table["asks"].to_numpy()
        x = _unit(matrix(table["embedding"]))
        ids, copies = table["vec_id"].to_numpy(), table["copies"].to_numpy()
        linked = x[ask] @ x[~ask].T >= least
        links = linked @ copies[~ask]
        left, right = ids[ask].copy(), ids[~ask].copy()
        top = np.iinfo(np.int64).max
        # most vectors link only with themselves, and only in the block that holds them
        hits = linked.sum(axis=1)
        rows = np.flatnonzero((hits > 1) | ((hits == 1) & (right[linked.argmax(axis=1)] != left)))
        some = linked[rows]
        while len(rows):
            now = np.minimum(left[rows], np.where(some, right, top).min(axis=1))
            back = np.minimum(right, np.where(some, now[:, None], top).min(axis=0))
            same = (now == left[rows]).all() and (back == right).all()
            left[rows], right = now, back
            if same:
                break
        out = {"vec_id": np.concatenate([ids[ask], ids[~ask]]), "root": np.concatenate([left, right])}
        out["links"] = np.concatenate([links, np.zeros(len(right), np.int64)])
        keep = np.concatenate([np.ones(len(left), bool), right != ids[~ask]])
        same = [np.concatenate([c[ask], c[~ask]])[keep] for c in (table["s1"].to_numpy(), table["s2"].to_numpy())]
        return pa.table({"s1": same[0], "s2": same[1], **{k: pa.array(v[keep], pa.int64()) for k, v in out.items()}})

    return run


def near_duplicate_vectors(
    vectors: DataFrame, *, cosine: float = 0.98, cells: int = 16, rounds: int = 3, block: int = 2048
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of `vectors` (vec_id, embedding, label).

    Vectors with equal labels link when their cosine, in double precision, is at least `cosine`; every
    such pair is found. n_links counts the other vectors linked directly, component_id is the smallest
    vec_id that links reach, and the vector with that id is kept. Equal vectors are compared once. A
    vector links with nothing if it, its label or its vec_id is null, if it is empty or all zeros, or if
    a component is null, NaN or infinite; vectors of different lengths don't link. Rows that repeat a
    vec_id are one vertex of the graph and keep a row each. `block` bounds what one task compares.
    """
    scratch = Scratch(vectors.sparkSession, "vector-dedup")
    rows = vectors.selectExpr(
        "CAST(vec_id AS long) AS vec_id", "label", "CAST(embedding AS array<double>) AS embedding"
    )
    usable = (
        "vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x <> 0) AND "
        "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
    )
    keyed = rows.withColumn("usable", F.coalesce(F.expr(usable), F.lit(False))).withColumns(
        {"s1": F.xxhash64("label", "embedding"), "s2": F.xxhash64("embedding", "label")}
    )
    distinct = scratch.table(
        keyed.where("usable").groupBy("s1", "s2", "label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")),
        "distinct",
    )
    centres = fit_cells(distinct, cells, rounds)
    reach = math.sqrt(1 - cosine * cosine)
    schema = "s1 long, s2 long, embedding array<double>, vec_id long, copies long, grp long, cell int, home boolean"
    members = scratch.table(
        distinct.select("s1", "s2", "embedding", "vec_id", "copies", F.xxhash64("label", F.size("embedding")).alias("grp")).mapInArrow(
            _members(centres, reach), schema
        ),
        "members",
    )
    sizes = members.groupBy("grp", "cell").agg(F.count_if("home").alias("asking"), F.count("*").alias("held")).where("asking > 0")
    placed = members.join(sizes, ["grp", "cell"]).selectExpr(
        "*", f"int(ceil(asking / {block})) AS left_blocks", f"int(ceil(held / {block})) AS right_blocks"
    )
    columns = ["grp", "cell", "s1", "s2", "vec_id", "copies", "embedding"]
    asking = placed.where("home").select(
        *columns, F.lit(True).alias("asks"), F.expr("int(pmod(s1, left_blocks))").alias("i"), F.explode(F.expr("sequence(0, right_blocks - 1)")).alias("j")
    )
    held = placed.select(
        *columns, F.lit(False).alias("asks"), F.explode(F.expr("sequence(0, left_blocks - 1)")).alias("i"), F.expr("int(pmod(s1, right_blocks))").alias("j")
    )
    found = scratch.table(
        asking.unionByName(held)
        .groupBy("grp", "cell", "i", "j")
        .applyInArrow(_links_in_block(cosine), "s1 long, s2 long, vec_id long, root long, links long"),
        "links",
    )
    links = found.groupBy("s1", "s2").agg((F.sum("links") - 1).alias("n_links"))
    copies = keyed.where("usable").join(distinct.select("s1", "s2", F.col("vec_id").alias("b")), ["s1", "s2"])
    edges = found.selectExpr("0 AS part", "vec_id AS a", "root AS b").unionByName(copies.selectExpr("0 AS part", "vec_id AS a", "b"))
    components = connected_components(edges, scratch)
    return (
        keyed.select("vec_id", F.expr("IF(usable, s1, NULL)").alias("s1"), F.expr("IF(usable, s2, NULL)").alias("s2"))
        .join(links, ["s1", "s2"], "left")
        .join(components.selectExpr("node AS vec_id", "component"), "vec_id", "left")
        .selectExpr("vec_id", "coalesce(n_links, 0L) AS n_links", "coalesce(component, vec_id) AS component_id")
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )
