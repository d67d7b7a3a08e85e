import random
import re

import numpy as np

from brewbooks.llm.decontamination import suffix_array, verbatim_passages, without_passages

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(text):
    return _WORD.findall((text or "").translate(_LOWER))


def _expected(text, items, window):
    """(number of words, places of repeated words, longest passage per item) by comparing every place with every other."""
    words, hit, longest = _words(text), set(), {}
    for item, other in items:
        own = _words(other)
        n = min(window, len(own))
        for i in range(len(own) - n + 1 if own else 0):
            for at in range(len(words) - n + 1):
                if words[at : at + n] == own[i : i + n]:
                    hit.update(range(at, at + n))
                    size = n
                    while own[i + size : i + size + 1] == words[at + size : at + size + 1] != []:
                        size += 1
                    longest[item] = max(longest.get(item, 0), size)
    return len(words), sorted(hit), longest


def test_suffix_array_is_sorted():
    rng = np.random.default_rng(1)
    words = np.append(rng.integers(0, 3, 300), [0])
    at = suffix_array(words, 300)
    until = lambda p: words[p : p + int(np.argmin(words[p:]))].tolist()
    assert sorted(at) == np.flatnonzero(words).tolist()
    assert [until(p) for p in at] == sorted(until(p) for p in at)


def test_passages_equal_brute_force(spark):
    rng = random.Random(9)
    words = ["the", "Of", "été", "a", "b2", "run", "\U0001f600"]
    text = lambda n: " ".join(rng.choices(words, k=n))
    items = [(str(i), text(rng.randint(1, 14)) + " tail" * (i % 3)) for i in range(12)] + [("", "only here"), ("empty", ""), ("none", None), ("a", "a a a a a a")]
    docs = [(i, text(rng.randint(0, 25)) + f", {rng.choice(items)[1]}; " + text(rng.randint(0, 9))) for i in range(40)]
    docs += [(50, None), (51, ""), (52, "a " * 3000), (53, "Only-here"), (53, "Only-here"), (54, "nothing known"), (None, items[0][1])]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS doc", "2 AS spans").repartition(3)
    asked = spark.createDataFrame([(i or None, t) for i, t in items], "item_id string, text string")
    for block in (500_000, 20):  # also when the items are looked up in several blocks
        rows = verbatim_passages(table, asked, window=5, block_words=block).collect()
        found = [(r.doc.doc_id, r.doc.text, r.n_words, [i for s in r.spans for i in range(s.start, s.end)], {f.item_id: f.words for f in r.found}) for r in rows]
        assert sorted(found, key=str) == sorted(((i, t, *_expected(t, items, 5)) for i, t in docs), key=str)
        for r in rows:
            own = dict(items)
            for f in r.found:
                assert _words(r.doc.text)[f.doc_word :][: f.words] == _words(own[f.item_id])[f.item_word :][: f.words]
    clean = without_passages(table, asked, window=5)
    assert clean.columns == table.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, t in docs if not _expected(t, items, 5)[1]}
    assert verbatim_passages(table.limit(0), asked).count() == 0
    assert all(not r.spans and not r.found for r in verbatim_passages(table, asked.limit(0)).collect())
