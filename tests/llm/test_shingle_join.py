import random

import pyarrow as pa

from brewbooks.llm.shingle_join import _small_batches, near_duplicate_classes


def _set(text, size=5):
    words = (text or "").encode().lower().split()
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def _brute_force(rows):
    sets = [(i, _set(t)) for i, t in rows]
    least = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for a, x in sets:
            for b, y in sets:
                if a is not None and b is not None and x and y and 100 * len(x & y) >= 80 * len(x | y) and least[a] < least[b]:
                    least[b], changed = least[a], True
    return sorted(((i, len(s), least[i]) for i, s in sets), key=str)


def _rows():
    rng = random.Random(11)
    words = [f"w{i}" for i in range(300)]
    rows, shared = [], " ".join(rng.choices(words, k=14))
    for family in range(12):
        base = rng.choices(words, k=rng.randint(5, 90))
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows) + 10, " ".join(copy) + (f" {shared}" if family % 3 == 0 else "")))
    rows += [(1, None), (2, ""), (3, "  \n"), (4, "One two"), (5, "one\ttwo"), (6, "one two three"), (None, "one two"), (7, "long text " * 9000)]
    rows += [rows[0], rows[0], (8, "one two"), (8, "other words that share nothing with it at all")]
    return rows


def test_classes_equal_brute_force(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS same", "1 AS tokens").repartition(4)
    for block in (2048, 2):  # also when candidates are compared by pairs of blocks
        found = near_duplicate_classes(docs, block=block).collect()
        assert sorted((tuple(r) for r in found), key=str) == _brute_force(rows)
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_texts_go_to_python_in_small_batches(spark):
    sizes = lambda batches: (pa.RecordBatch.from_pydict({"n": pa.array([len(b)], pa.int64())}) for b in batches)
    most = lambda: max(r.n for r in spark.range(0, 3000, 1, 1).mapInArrow(sizes, "n long").collect())
    before = most()
    with _small_batches(spark):
        assert most() <= 1000
    assert most() == before == 3000
