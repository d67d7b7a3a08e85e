"""Finds passages of test items in training texts with suffix arrays, and removes the texts that hold them.

The training texts are cut into shards of a few megabytes. Each shard gets a suffix array over its words:
all places that start with a word known from the test items, sorted by what follows. Every suffix of every
item is then looked up by binary search. Its neighbours there have the longest passage in common with it,
and all other places that repeat the passage stand beside them.

Items go to the tasks in blocks of a fixed number of words; texts are marked for one block after the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewbooks.llm.scratch import Scratch
from brewbooks.llm.texts import as_bytes, plain_words, slices

_SHARD_BYTES = 8 << 20
#: Places looked at together in a task.
_PLACES = 1_000_000
_SPANS = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_FOUND = pa.struct([("item_id", pa.string()), ("words", pa.int32()), ("item_word", pa.int32()), ("doc_word", pa.int32())])

_RESULT = (
    "n_words long, spans array<struct<start:int,end:int>>, found array<struct<item_id:string,words:int,item_word:int,doc_word:int>>"
)
#: Spans found earlier and now, in order, with those that touch made one.
_UNITED = """
aggregate(
    array_sort(concat(doc.spans, spans)),
    slice(spans, 1, 0),
    (done, s) -> IF(
        size(done) > 0 AND try_element_at(done, -1).end >= s.start,
        concat(
            slice(done, 1, size(done) - 1),
            array(named_struct('start', try_element_at(done, -1).start, 'end', greatest(try_element_at(done, -1).end, s.end)))
        ),
        concat(done, array(s))
    )
)"""


class _Items:
    """A block of items as numbered words. -1 ends an item, so it equals nothing in a text."""

    def __init__(self, rows: list[tuple[str, list[bytes]]], window: int):
        self.numbers = {w: i for i, w in enumerate(sorted({w for _, words in rows for w in words}), 1)}
        self.ids = [item for item, _ in rows]
        lengths = np.array([len(words) for _, words in rows], np.int64)
        self.first = np.cumsum(lengths + 1) - lengths - 1
        self.words = np.array([n for _, words in rows for n in (*map(self.numbers.get, words), -1)], np.int64)
        self.owner = np.repeat(np.arange(len(rows)), lengths + 1)
        self.depth = int(lengths.max(initial=0))
        # suffixes that hold a whole window
        within = np.arange(len(self.words)) - self.first[self.owner] if rows else np.empty(0, np.int64)
        needed = np.minimum(window, lengths)[self.owner]
        self.suffixes = np.flatnonzero((lengths[self.owner] - within >= needed) & (needed > 0))
        self.needed = needed[self.suffixes]


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """The places of all non-zero `words`, sorted by the words that follow, as far as `depth` words or the next 0.

    Sorts by one word, then doubles how far the order reaches: a place is followed by another whose rank is known.
    """
    at = np.flatnonzero(words)
    rank = np.zeros(len(words) + 1, np.int64)
    rank[:-1] = words
    reach, order = 1, np.argsort(words[at], kind="stable")
    while reach < depth:
        key = rank[at] * (rank.max() + 1) + rank[np.minimum(at + reach, len(words))]
        order = np.argsort(key)
        sorted_key = key[order]
        rank[at[order]] = np.cumsum(np.diff(sorted_key, prepend=-1) != 0)
        reach *= 2
        if len(at) and rank[at[order[-1]]] == len(at):
            break
    return at[order]


def _common(words: np.ndarray, at: np.ndarray, items: np.ndarray, suffix: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """How many words the text at each place has in common with its item's suffix, at most `limit`."""
    common, live = np.zeros(len(at), np.int64), np.arange(len(at))
    while len(live):
        ahead = common[live]
        live = live[(ahead < limit[live]) & (words[at[live] + ahead] == items[suffix[live] + ahead])]
        common[live] += 1
    return common


def _search(words: np.ndarray, order: np.ndarray, items: np.ndarray, suffix: np.ndarray, limit: np.ndarray, after: bool) -> tuple[np.ndarray, np.ndarray]:
    """Where each suffix, cut to `limit` words, belongs in the sorted places: before or after those that begin with it.

    Also returns the most words that a place has in common with it.
    """
    low, high, longest = np.zeros(len(suffix), np.int64), np.full(len(suffix), len(order)), np.zeros(len(suffix), np.int64)
    while len(open_ := np.flatnonzero(low < high)):
        middle = (low[open_] + high[open_]) // 2
        at, own = order[middle], suffix[open_]
        common = _common(words, at, items, own, limit[open_])
        longest[open_] = np.maximum(longest[open_], common)
        equal = common >= limit[open_]
        smaller = np.where(equal, after, words[at + common] < items[own + common])
        low[open_] = np.where(smaller, middle + 1, low[open_])
        high[open_] = np.where(smaller, high[open_], middle)
    return low, longest


def _matches(words: np.ndarray, items: _Items) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places of the text, item suffixes that start there with a whole window, and how long they stay equal."""
    order = suffix_array(words, items.depth)
    whole = np.full(len(items.suffixes), items.depth + 1)
    _, longest = _search(words, order, items.words, items.suffixes, whole, False)
    found = longest >= items.needed
    suffix, needed = items.suffixes[found], items.needed[found]
    low, _ = _search(words, order, items.words, suffix, needed, False)
    high, _ = _search(words, order, items.words, suffix, needed, True)
    for start in range(0, int((high - low).sum()), _PLACES):
        ends = np.cumsum(high - low)
        number = np.arange(start, min(start + _PLACES, int(ends[-1])))
        which = np.searchsorted(ends, number, "right")
        at = order[high[which] - ends[which] + number]
        yield at, suffix[which], _common(words, at, items.words, suffix[which], np.full(len(at), items.depth + 1))


def _lists(counts: np.ndarray, kind: pa.StructType, columns: list[np.ndarray | pa.Array]) -> pa.ListArray:
    values = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind, strict=True)], fields=list(kind))
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), values)


def _marked(items: _Items, keep_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(items.ids, pa.string())
        for batch in slices(batches, "text", _SHARD_BYTES):
            numbers = [np.fromiter(map(items.numbers.get, w, repeat(0)), np.int64, len(w)) for w in (plain_words(t).split() for t in as_bytes(batch.column("text")))]
            lengths = np.array([len(n) for n in numbers])
            first = np.cumsum(lengths + 1) - lengths - 1
            # a 0 ends each text; more of them, so that nothing reads past the end
            words = np.concatenate([*(part for n in numbers for part in (n, [0])), np.zeros(items.depth + 1, np.int64)]).astype(np.int64)
            change, longest = np.zeros(len(words) + 1, np.int64), np.empty((5, 0), np.int64)
            for at, suffix, size in _matches(words, items):
                np.add.at(change, at, 1)
                np.add.at(change, at + size, -1)
                doc, item = np.searchsorted(first, at, "right") - 1, items.owner[suffix]
                longest = np.concatenate([longest, [doc, item, size, suffix - items.first[item], at - first[doc]]], axis=1)
                # one row per text and item: the longest passage, of equal ones the first in the text
                longest = longest[:, np.lexsort((longest[3], longest[4], -longest[2], longest[1], longest[0]))]
                longest = longest[:, np.any(np.diff(longest[:2], prepend=-1) != 0, axis=0)]
            edge = np.diff(np.cumsum(change) > 0, prepend=False, append=False)
            starts, ends = np.flatnonzero(edge).reshape(-1, 2).T
            doc = np.searchsorted(first, starts, "right") - 1
            count = lambda owners: np.bincount(owners, minlength=len(batch))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc"),
                    batch.column("text") if keep_text else pa.nulls(len(batch), pa.string()),
                    pa.array(lengths, pa.int64()),
                    _lists(count(doc), _SPANS, [starts - first[doc], ends - first[doc]]),
                    _lists(count(longest[0]), _FOUND, [names.take(pa.array(longest[1])), *longest[2:]]),
                ],
                ["doc", "text", "n_words", "spans", "found"],
            )

    return run


def _blocks(items: DataFrame, window: int, block_words: int) -> Iterator[_Items]:
    block, size = [], 0
    for item, text in items.toLocalIterator():
        words = plain_words(text.encode()).split()
        if block and size + len(words) > block_words:
            yield _Items(block, window)
            block, size = [], 0
        block.append((item, words))
        size += len(words)
    yield _Items(block, window)


def verbatim_passages(docs: DataFrame, items: DataFrame, *, keep: list[str] | None = None, window: int = 10, block_words: int = 500_000) -> DataFrame:
    """What each row of `docs` (text) repeats of `items` (item_id, text) for `window` words or more.

    Words are runs of letters, digits and non-ASCII characters, with only A-Z lower-cased. An item with
    fewer words than `window` counts where all of it is repeated. Returns one row per row of `docs`:

    - doc: its columns, or those named in `keep`
    - n_words: the number of its words
    - spans: which of them repeat an item, as (start, end) without `end`, in order and apart from each other
    - found: for each item repeated, the longest passage: (item_id, words, item_word, doc_word), with its
      length and where it starts in both. item_id is text; a null one reads as empty

    Null and empty texts have no words, and items without words are found nowhere. Repeated rows are kept.
    """
    columns = keep or docs.columns
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc"), F.col("text").cast("string").alias("text"))
    asked = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit("")))
    scratch, blocks = Scratch(docs.sparkSession, "decontamination"), _blocks(asked, window, block_words)
    block, first = next(blocks), True
    while block:
        following = next(blocks, None)
        kind = rows.schema["doc"].dataType.simpleString()
        marked = rows.mapInArrow(_marked(block, following is not None), f"doc {kind}, text string, {_RESULT}")
        if not first:
            marked = marked.select("doc.doc", "text", "n_words", F.expr(_UNITED).alias("spans"), F.concat("doc.found", "found").alias("found"))
        if following:
            # the next block's tasks carry along what this one found
            rows = scratch.table(marked, "marked").select(F.struct("doc", "spans", "found").alias("doc"), "text")
        block, first = following, False
    return marked.drop("text")


def without_passages(docs: DataFrame, items: DataFrame, *, window: int = 10) -> DataFrame:
    """The rows of `docs` (text) that repeat nothing of `items`, as `verbatim_passages` finds it."""
    return verbatim_passages(docs, items, window=window).where("size(spans) = 0").select("doc.*")
