import os
import random

import numpy as np
from tokenizers import Tokenizer

from brewbooks.llm import perfect_hash
from brewbooks.llm.token_store import WordwiseTokenizer, read_token_store, write_token_store

DEFINITION = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain():
    tokenizer = Tokenizer.from_file(DEFINITION)
    tokenizer.encode_special_tokens = True
    return tokenizer


def test_words_give_the_ids_of_the_whole_text():
    with open(DEFINITION, "rb") as file:
        words = WordwiseTokenizer(file.read(), remember=50)
    pieces = ["a", "the", "'", "'re", "s", " ", "  ", "\n", "\x1c", "\x85", " ", "é", "日本", "🎉", "12", "!?", "<|endoftext|>"]
    rng, whole = random.Random(5), plain()
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 30))) for _ in range(500)]
    for text, ids in zip(texts, words.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u2").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_perfect_hash_fills_every_slot_once():
    for n in (0, 1, 2, 3, 1000, 20_000):
        keys = np.random.default_rng(n).choice(1 << 40, n, replace=False) - (1 << 39)
        moves = perfect_hash.build(keys)
        assert n == 0 or sorted(perfect_hash.slots(moves, keys)) == list(range(n))


def test_round_trip_with_odd_rows(spark):
    rows = [(5, "five words are in here"), (None, "no id"), (3, None), (4, ""), (5, "another five"), (5, "another five"), (-2, "x " * 5000)]
    rows += [(i, f"text {i}") for i in range(100, 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS start", "2 AS ids").repartition(5)
    out = read_token_store(*write_token_store(docs, DEFINITION)).collect()
    whole, expected, start = plain(), [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((doc_id, start, ids))
        start += len(ids)
    assert sorted(((r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in out), key=lambda r: r[1]) == expected
    assert read_token_store(*write_token_store(docs.limit(0), DEFINITION)).count() == 0
