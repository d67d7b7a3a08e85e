import math

import numpy as np

from brewbooks.llm.exact_topk import exact_top_k
from brewbooks.llm.vector_dedup import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def _rows():
    rng = np.random.default_rng(5)
    bases = rng.normal(size=(12, 8))
    rows = [(i, (bases[i % 12] + rng.normal(size=8) * 0.09).tolist(), int(i % 12 % 3)) for i in range(160)]
    rows += [(200, rows[3][1], rows[3][2]), (201, rows[3][1], None), (202, None, 1), (203, [0.0] * 8, 1), (204, [math.nan] * 8, 1)]
    return rows + [(205, [1.0, None], 1), (206, [], 1), (207, [math.inf] * 8, 1), (208, [1.0, 2.0], 1), (209, [2.0, 4.0], 1)]


def _usable(v):
    return v is not None and all(x is not None and math.isfinite(x) for x in v)


def test_links_equal_brute_force(spark):
    vectors = spark.createDataFrame(_rows(), SCHEMA).selectExpr("*", "1 AS copies", "2 AS cell").repartition(3)
    rows = vectors.collect()  # components as floats
    links = {r.vec_id: set() for r in rows}
    for a in rows:
        for b in rows:
            both = _usable(a.embedding) and _usable(b.embedding) and len(a.embedding) == len(b.embedding)
            if both and a.vec_id != b.vec_id and a.label == b.label is not None and any(a.embedding) and any(b.embedding):
                x, y = np.array(a.embedding), np.array(b.embedding)
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98:
                    links[a.vec_id].add(b.vec_id)
    least = {i: i for i in links}
    for _ in links:
        least = {i: min([least[i], *(least[j] for j in links[i])]) for i in links}
    expected = sorted((i, len(links[i]), least[i], least[i] == i) for i in links)
    assert sum(n for _, n, *_ in expected) > 100
    for block in (2048, 7):
        assert sorted(map(tuple, near_duplicate_vectors(vectors, cells=4, block=block).collect())) == expected
    assert near_duplicate_vectors(vectors.limit(0)).count() == 0


def test_lone_pairs_share_a_component_in_any_block(spark):
    rng = np.random.default_rng(6)
    bases = rng.normal(size=(40, 8))
    rows = [(i, (bases[i % 40] + rng.normal(size=8) * 0.001).tolist(), 1) for i in range(80)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    expected = [(i, 1, i % 40, i < 40) for i in range(80)]
    for block in (2048, 7):
        assert sorted(map(tuple, near_duplicate_vectors(vectors, cells=2, block=block).collect())) == expected


def test_top_k_equals_brute_force(spark):
    vectors = spark.createDataFrame(_rows(), SCHEMA).selectExpr("*", "1 AS weights", "2 AS asks").repartition(3)
    whole = {r.vec_id: [math.floor(1024 * x) for x in r.embedding] for r in vectors.collect() if _usable(r.embedding)}
    expected = []
    for q in (i for i in whole if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=False)), i) for i, v in whole.items() if i != q)
        expected += [(q, k, i, -s) for k, (s, i) in enumerate(scores[:10], 1)]
    for blocks in ({}, {"query_block": 3, "block": 20}):
        assert sorted(map(tuple, exact_top_k(vectors, "vec_id % 20 = 0", **blocks).collect())) == sorted(expected)
    assert exact_top_k(vectors.limit(0), "vec_id % 20 = 0").count() == 0


def test_the_condition_picks_queries_and_no_candidates(spark):
    vectors = spark.createDataFrame([(0, [1.0], 3), (1, [2.0], None), (2, [3.0], 4), (2, [3.0], 3), (10, [4.0], 3)], SCHEMA)
    for condition in ("label = 3 AND vec_id % 10 = 0", "vec_id % 10 = 0 AND label = 3 OR label = 7"):
        found = exact_top_k(vectors, condition).where("query_id = 0").orderBy("rank").collect()
        assert [r.vec_id for r in found] == [10, 2, 1]
