import base64
import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from brewbooks.llm.byte_bpe import SPLIT_PATTERN, TreeEncoder, decode, encode

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def rank_lines():
    with open(RANKS, "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def plain(rank_lines):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_lines.splitlines())}
    return tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_halves_join_to_the_plain_encoding(rank_lines, plain):
    pieces = ["a", "the", "'", "'re", "'s", "r", "e", " ", "  ", "\n", "\t", " ", "　", "\x1c", "\x85", "é", "日本", "🎉", "12", "!?", "<|x|>", "x" * 40]
    rng = random.Random(3)
    for leaf in (1, 2, 7, 30):
        tree = TreeEncoder(rank_lines, leaf)
        for _ in range(300):
            text = "".join(rng.choices(pieces, k=rng.randint(0, 60)))
            ids = tree.encode(text)
            assert ids.tolist() == plain.encode_ordinary(text), repr(text)
            assert tree.decode(ids) == text.encode()


def test_columns_take_null_and_empty_texts(spark):
    rows = [(1, None), (2, ""), (3, "one two"), (3, "one two"), (4, "word " * 30_000)]
    df = spark.createDataFrame(rows, "doc_id int, text string").withColumn("ids", encode(F.col("text"), RANKS))
    out = df.select("text", "ids", decode(F.col("ids"), RANKS).alias("back")).collect()
    assert len(out) == len(rows)
    assert all(bytes(r.back).decode() == (r.text or "") for r in out)
    assert df.limit(0).count() == 0
