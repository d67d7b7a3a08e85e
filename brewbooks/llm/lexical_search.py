"""Ranked search of all texts for the terms of given items, without an index of the texts.

One Aho-Corasick automaton holds every term of the items with a space on either side, so that only whole
terms match. Each text is scanned once; whatever comes out is a term's number, which leads to the items
that ask for it. Items go to the tasks in blocks of a fixed number of terms, each block with a scan of its
own, so a large set of items takes more scans, not more memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewbooks.llm.scratch import Scratch
from brewbooks.llm.texts import as_bytes, plain_words, slices

_SLICE_BYTES = 4 << 20
#: Scores held at once in a task.
_SCORES = 2_000_000
_NO_ID = np.iinfo(np.int64).max


def _blocks(items: DataFrame, block_terms: int) -> Iterator[list[tuple[str | None, set[bytes]]]]:
    """Items with their distinct terms, in blocks of about `block_terms` terms."""
    block, size = [], 0
    for item, text in items.toLocalIterator():
        terms = set(plain_words(text.encode()).split())
        if block and size + len(terms) > block_terms:
            yield block
            block, size = [], 0
        block.append((item, terms))
        size += len(terms)
    if block:
        yield block


def _scan(terms: list[bytes]):
    """How many terms each text has, and how often it says each of `terms`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for number, term in enumerate(terms):
            automaton.add_word(f" {term.decode('latin-1')} ", number)
        automaton.make_automaton()
        for batch in slices(batches, "text", _SLICE_BYTES):
            lengths, found, offsets = [], [], [0]
            for text in as_bytes(batch.column("text")):
                plain = plain_words(text)
                lengths.append(len(plain.split()))
                # bytes as characters, so that a term is matched byte by byte
                hits = [number for _, number in automaton.iter(f" {plain.decode('latin-1')} ")] if terms else []
                found.append(np.unique(np.array(hits, np.int32), return_counts=True))
                offsets.append(offsets[-1] + len(found[-1][0]))
            ends = pa.array(offsets, pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(c).astype(np.int32))) for c in zip(*found, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64()), *lists], ["doc_id", "n", "terms", "tf"])

    return run


def _best(item: np.ndarray, doc: np.ndarray, score: np.ndarray, top: int) -> tuple[np.ndarray, ...]:
    """The `top` rows of each item, by score and then doc_id."""
    order = np.lexsort((doc, -score, item))
    item = item[order]
    first = np.flatnonzero(np.diff(item, prepend=-1))
    rank = np.arange(len(item)) - np.repeat(first, np.diff(np.append(first, len(item))))
    kept = order[rank < top]
    return item[rank < top], doc[kept], score[kept]


def _rank(starts: np.ndarray, asked_by: np.ndarray, weights: np.ndarray, n_items: int, n_docs: int, n_terms: int, top: int):
    """The best rows of each partition. `asked_by[starts[t]:starts[t + 1]]` are the items with term t."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = tuple(np.empty(0, np.int64) for _ in range(3))
        at_once = max(1, _SCORES // max(n_items, len(asked_by)))
        for batch in (b.slice(i, at_once) for b in batches for i in range(0, len(b), at_once)):
            length = batch.column("n").to_numpy() * 90 * n_docs // n_terms + 10
            sizes = batch.column("terms").value_lengths().to_numpy()
            doc, term, tf = np.repeat(np.arange(len(batch)), sizes), *(batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "tf"))
            value = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * length[doc]))
            items = starts[term + 1] - starts[term]
            each = np.repeat(starts[term] - np.cumsum(items) + items, items) + np.arange(items.sum())
            scores = np.zeros(len(batch) * n_items, np.int64)
            np.add.at(scores, np.repeat(doc, items) * n_items + asked_by[each], np.repeat(value, items))
            # only what reaches the least score kept so far can change an item's best rows
            least = np.ones(n_items, np.int64)
            full = np.bincount(best[0], minlength=n_items) >= top
            lowest = np.full(n_items, _NO_ID)
            np.minimum.at(lowest, best[0], best[2])
            least[full] = lowest[full]
            row, item = np.nonzero(scores.reshape(-1, n_items) >= least)
            ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy()[row]
            new = item, ids, scores[row * n_items + item]
            best = _best(*(np.concatenate(c) for c in zip(best, new, strict=True)), top)
        item, doc, score = best
        yield pa.RecordBatch.from_arrays(
            [pa.array(item, pa.int32()), pa.array(doc, pa.int64(), mask=doc == _NO_ID), pa.array(score, pa.int64())], ["item", "doc_id", "score"]
        )

    return run


def lexical_search(docs: DataFrame, items: DataFrame, *, top: int = 10, block_terms: int = 200_000) -> DataFrame:
    """(item_id, rank, doc_id, score): the `top` texts of `docs` (doc_id, text) for each of `items` (item_id, text).

    Terms are runs of letters, digits and non-ASCII characters, with only A-Z lower-cased. With N texts that
    have terms, L terms in all of them, n in one, df texts that hold a term and tf its occurrences in the
    text, a text scores for each distinct term of the item, in whole numbers rounded down::

        w = 1000 * ln((2 * N + 2) / (2 * df + 1));  m = 10 + 90 * n * N / L;  w * (10**9 * tf / (1000 * tf + 8 * m))

    Texts that score 0 are left out. Equal scores rank by doc_id, a null one last; repeated rows of `docs`
    rank each. Rows of `items` with one item_id are one item. Null and empty texts have no terms. Other
    columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "lexical-search")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    id_type = items.schema["item_id"].dataType
    asked = items.groupBy(F.col("item_id").cast("string").alias("item_id")).agg(F.concat_ws(" ", F.collect_list("text")).alias("text"))
    ranked = None
    for block in _blocks(asked, block_terms):
        terms = sorted(set().union(*(t for _, t in block)))
        number = {t: i for i, t in enumerate(terms)}
        pairs = np.array([(number[t], i) for i, (_, own) in enumerate(block) for t in own], np.int64).reshape(-1, 2)
        pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
        counts = scratch.table(rows.mapInArrow(_scan(terms), "doc_id long, n long, terms array<int>, tf array<int>"), "counts")
        n_docs, n_terms = counts.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        found = counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect()  # a row per term of the block
        weights = np.zeros(len(terms), np.int64)
        for term, df in found:
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
        starts = np.searchsorted(pairs[:, 0], np.arange(len(terms) + 1))
        best = _rank(starts, pairs[:, 1], weights, len(block), n_docs, max(1, n_terms), top)
        names = F.array(*[F.lit(item) for item, _ in block])
        part = scratch.table(counts.where("size(terms) > 0").mapInArrow(best, "item int, doc_id long, score long"), "best")
        part = part.select(F.get(names, "item").cast(id_type).alias("item_id"), "doc_id", "score")
        ranked = part if ranked is None else ranked.unionByName(part)
    if ranked is None:
        ranked = docs.sparkSession.createDataFrame([], "item_id string, doc_id long, score long").withColumn("item_id", F.col("item_id").cast(id_type))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return ranked.select("item_id", F.row_number().over(order).alias("rank"), "doc_id", "score").where(f"rank <= {top}")
