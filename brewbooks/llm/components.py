"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewbooks.llm.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """(part, node, component): the smallest node that `node` reaches, for nodes with an edge to another.

    `edges` has `part` (links never cross parts), `a` and `b`, both long. Rounds of star contraction:
    larger neighbours move to a node's smallest neighbour, then smaller ones do, until every component
    is a star around its smallest node. A node's smallest neighbour is a partial aggregate, so a node
    with very many links is reduced before the shuffle. Edges with a null end, self-links and repeats
    are ignored; an empty graph gives an empty table.
    """
    stars = scratch.table(
        edges.where("a <> b")
        .select("part", F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .distinct(),
        "edges",
    )
    seen = _fingerprint(stars)
    while seen[0]:
        nxt = scratch.table(_contract(stars), "stars")
        now = _fingerprint(nxt)
        scratch.drop(stars)
        stars = nxt
        if now == seen:
            break
        seen = now
    return stars.select("part", F.col("hi").alias("node"), F.col("lo").alias("component"))


def _fingerprint(stars: DataFrame) -> tuple[int, int]:
    row = stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(part, hi, lo))")).first()
    return row[0], row[1]


def _contract(stars: DataFrame) -> DataFrame:
    smallest = (
        stars.selectExpr("part", "hi AS lo", "lo AS root")
        .union(stars.selectExpr("part", "lo", "lo AS root"))
        .groupBy("part", "lo")
        .agg(F.min("root").alias("root"))
    )
    large = stars.join(smallest, ["part", "lo"]).selectExpr("part", "hi", "root AS lo").distinct()
    roots = large.groupBy("part", "hi").agg(F.min("lo").alias("root"))
    small = large.join(roots, ["part", "hi"])
    return (
        small.selectExpr("part", "hi", "root AS lo")
        .union(small.where("lo > root").selectExpr("part", "lo AS hi", "root AS lo"))
        .distinct()
    )
