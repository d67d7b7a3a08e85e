import math
import random
import re

from brewbooks.llm.lexical_search import lexical_search

_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _terms(text):
    return [t.translate(_LOWER) for t in _TERM.findall(text or "")]


def _expected(docs, items, top):
    said = [(i, _terms(t)) for i, t in docs]
    n_docs, n_terms = sum(bool(t) for _, t in said), sum(len(t) for _, t in said)
    asked = {}
    for i, t in items:
        asked.setdefault(i, set()).update(_terms(t))
    out = []
    for item, terms in asked.items():
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in d for _, d in said) + 1))) for t in terms}
        scores = []
        for i, d in said:
            m = 10 + 90 * len(d) * n_docs // n_terms
            score = sum(w * (10**9 * d.count(t) // (1000 * d.count(t) + 8 * m)) for t, w in weight.items())
            if score > 0:
                scores.append((-score, i is None, i))
        out += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores, key=lambda s: s[:2] + (s[2] or 0,))[:top], 1)]
    return sorted(out, key=str)


def test_ranking_equals_plain_scoring(spark):
    rng = random.Random(5)
    words = ["the", "The", "a1", "Été", "été", "naïve", " x", "cat", "cats", "ca", "\U0001f600", "\x85"]
    text = lambda n: "".join(rng.choice(words) + rng.choice(" -_\n,") for _ in range(n))
    docs = [(i, text(rng.randint(0, 40))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "--"), (None, "cat cat"), (7, "cat"), (7, "cat"), (103, "cat " * 5000), (104, "catcat cat")]
    items = [(1, "The cat, the naive!"), (2, text(9)), (3, ""), (4, None), (5, "unheard"), (2, "cats"), (None, "été"), (6, "cat"), (8, text(5))]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS item_id", "2 AS score").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "'x' AS doc_id")
    for block in (200_000, 3):  # also when the items take several scans
        found = lexical_search(table, asked, top=5, block_terms=block).collect()
        assert sorted(map(tuple, found), key=str) == _expected(docs, items, 5)
    assert lexical_search(table.limit(0), asked).count() == 0
    assert lexical_search(table, asked.limit(0)).count() == 0
