"""Token ids of documents as raw binary shards with a minimal perfect hash index.

A shard is two files. The payload holds the ids of its documents one after the other, as little-endian
unsigned integers of the manifest's width, without any framing. The index holds, as numpy arrays: the
displacements of a perfect hash over the shard's doc_ids; for each slot a fingerprint and the position
of the document; and where each document's ids begin. So one document is found by one hash and read by
one range request. Shards follow each other in ascending order of doc_id.
"""

from __future__ import annotations

import io
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewbooks.llm import perfect_hash
from brewbooks.llm.byte_bpe import read_file
from brewbooks.llm.files import open_file, open_new
from brewbooks.llm.scratch import Scratch
from brewbooks.llm.texts import slices

_MANIFEST = "shard int, payload string, index string, width int, n_docs long, n_ids long"
_READ_BYTES = 16 << 20


_ASCII_SPACES = b" \t\n\v\f\r"
_SPACES = np.isin(np.arange(256), list(_ASCII_SPACES))


def _breaks(data: np.ndarray) -> np.ndarray:
    """Where white space follows another character in UTF-8 `data`.

    Places after characters that start with a byte which some white space starts with are left out.
    """
    before = np.concatenate([np.zeros(3, np.uint8), data])
    spaces = _SPACES[data]
    spaces &= ~_SPACES[before[2:-1]]
    maybe = np.flatnonzero(spaces)
    third, second = before[maybe], before[maybe + 1]
    return maybe[(second != 0xC2) & ((third < 0xE1) | (third > 0xE3))]


class WordwiseTokenizer:
    """Encodes texts word by word and remembers words, with the ids that the whole text would get.

    A byte-level split pattern always breaks before white space that follows other characters, so the
    pieces between such places are encoded independently of each other. Arrow finds the distinct pieces of
    many texts, and only those are looked up or encoded.
    """

    def __init__(self, definition: bytes, remember: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition.decode())
        self._tokenizer.encode_special_tokens = True
        vocabulary = self._tokenizer.get_vocab()
        self.width = 2 if max(vocabulary.values()) < 1 << 16 else 4
        self._lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self._lengths[i] = len(token)  # a character of a token stands for a byte
        self._known: dict[bytes, bytes] = {}
        self._remember = remember

    def encode(self, texts: list[str] | pa.Array) -> list[bytes]:
        """The texts' ids, `width` bytes each; null counts as the empty text."""
        column = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        column = column.cast(pa.large_binary()).fill_null(b"")
        ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
        ends = ends - ends[0]
        cut = np.zeros(len(data) + 1, bool)
        cut[_breaks(data)] = cut[ends] = True
        cuts = np.flatnonzero(cut)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)]).dictionary_encode()
        words = pieces.dictionary.to_pylist()
        if len(self._known) > self._remember:
            self._known.clear()
        self._learn([w for w in words if w not in self._known])
        # each word's ids stand once in a row; the texts take them from there
        row = [self._known[w] for w in words]
        ids = np.frombuffer(b"".join(row), f"<u{self.width}")
        counts = np.fromiter(map(len, row), np.int64, len(row)) // self.width
        starts = np.cumsum(counts) - counts
        order = pieces.indices.to_numpy()
        stops = np.concatenate([[0], np.cumsum(counts[order])])
        taken = ids[np.repeat(starts[order] - stops[:-1], counts[order]) + np.arange(stops[-1])].tobytes()
        at = (stops[np.searchsorted(cuts, ends)] * self.width).tolist()
        return [taken[a:z] for a, z in zip(at, at[1:], strict=False)]

    def _learn(self, new: list[bytes]) -> None:
        """Pieces that start with white space and end otherwise are encoded many in a row, the others alone."""
        alone = [w for w in new if w[0] not in _ASCII_SPACES or w.decode()[-1].isspace()]
        for word, ids in zip(alone, self._ids(alone), strict=True):
            self._known[word] = ids.tobytes()
        rest = [w for w in new if w not in self._known]
        for start in range(0, len(rest), 1000):
            some = rest[start : start + 1000]
            ids = self._ids([b"".join(some)])[0]
            ends = np.cumsum(list(map(len, some)))
            cuts = ((np.searchsorted(np.cumsum(self._lengths[ids]), ends) + 1) * self.width).tolist()
            data = ids.tobytes()
            self._known |= {w: data[a:z] for w, a, z in zip(some, [0, *cuts], cuts, strict=False)}

    def _ids(self, texts: list[bytes]) -> list[np.ndarray]:
        encoded = self._tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return [np.array(e.ids, f"<u{self.width}") for e in encoded]


@cache
def _tokenizer(definition: bytes) -> WordwiseTokenizer:
    return WordwiseTokenizer(definition)


def _keys(ids: pa.Array) -> np.ndarray:
    """doc_ids as hash keys; a null one has a key of its own."""
    return ids.fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)


def _write_shard(folder: str, definition: bytes, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, payload, keys, sizes = _tokenizer(definition), None, [], []
        end = np.array([end_id], f"<u{tokenizer.width}").tobytes()
        for batch in batches:
            if payload is None:
                payload, payload_name = open_new(folder, "ids")
            for part in slices([batch], "text", 8 << 20):
                encoded = tokenizer.encode(part.column("text"))
                payload.write(b"".join(x + end for x in encoded))
                sizes.append(np.array([len(x) // tokenizer.width + 1 for x in encoded]))
                keys.append(_keys(part.column(0)))
        if payload is None:
            return
        payload.close()
        documents = np.concatenate(keys)
        starts = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        distinct, first = np.unique(documents, return_index=True)
        moves = perfect_hash.build(distinct)
        at = perfect_hash.slots(moves, distinct)
        prints, positions = np.zeros(len(distinct), np.uint32), np.zeros(len(distinct), np.int64)
        prints[at], positions[at] = perfect_hash.fingerprints(distinct), first
        buffer = io.BytesIO()
        for array in (moves, prints, positions, starts, documents):
            np.save(buffer, array)
        index, index_name = open_new(folder, "index")
        with index:
            index.write(buffer.getvalue())
        yield pa.RecordBatch.from_pydict(
            {
                "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "payload": [payload_name],
                "index": [index_name],
                "width": pa.array([tokenizer.width], pa.int32()),
                "n_docs": [len(documents)],
                "n_ids": [int(starts[-1])],
            }
        )

    return run


def write_token_store(docs: DataFrame, tokenizer_path: str, *, end_id: int = 0) -> tuple[str, DataFrame]:
    """Encodes `docs` (doc_id, text) and writes the shards; returns their folder and the manifest.

    Every document ends with `end_id`; a null or empty text is that id alone. Repeated rows are written
    each; null doc_ids come first. The manifest lists the files of finished tasks only.
    """
    scratch = Scratch(docs.sparkSession, "token-store")
    folder = scratch.path("shards")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    manifest = ordered.mapInArrow(_write_shard(folder, read_file(tokenizer_path), end_id), _MANIFEST)
    return folder, scratch.table(manifest, "manifest")


class Shard:
    """Reads one shard by doc_id."""

    def __init__(self, folder: str, payload: str, index: str, width: int):
        with open_file(folder, index) as file:
            data = io.BytesIO(file.read())
        self._moves, self._prints, self._positions, self.starts, self.documents = (np.load(data) for _ in range(5))
        self._payload, self._width = open_file(folder, payload), width

    def positions(self, keys: np.ndarray) -> np.ndarray:
        """Where the documents with these keys stand in the shard; -1 if their fingerprints are unknown."""
        if not len(self._moves):
            return np.full(len(keys), -1)
        at = perfect_hash.slots(self._moves, keys)
        return np.where(self._prints[at] == perfect_hash.fingerprints(keys), self._positions[at], -1)

    def ids(self, first: int, last: int) -> np.ndarray:
        """The ids of the documents at positions `first` to `last - 1`."""
        start, end = int(self.starts[first]) * self._width, int(self.starts[last]) * self._width
        return np.frombuffer(self._payload.read_at(end - start, start), f"<u{self._width}")


def _read_shards(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            shard = Shard(folder, row["payload"], row["index"], row["width"])
            # a repeated doc_id leads to its first row; the others follow it
            runs = np.diff(shard.documents, prepend=shard.documents[0] - 1 if len(shard.documents) else 0) != 0
            found = shard.positions(shard.documents) + np.arange(len(runs)) - np.maximum.accumulate(np.where(runs, np.arange(len(runs)), 0))
            first = 0
            while first < len(found):
                last = max(first + 1, int(np.searchsorted(shard.starts, shard.starts[first] + _READ_BYTES // 4, "right")) - 1)
                ids = shard.ids(first, last).astype("<u4")
                cuts = shard.starts[found[first:last]] - shard.starts[first]
                ends = shard.starts[found[first:last] + 1] - shard.starts[first]
                keys = shard.documents[first:last]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(keys, pa.int64(), mask=keys == np.iinfo(np.int64).min),
                        "start": pa.array(cuts + shard.starts[first] + row["before"], pa.int64()),
                        "ids": pa.array([ids[a:z].tobytes() for a, z in zip(cuts, ends, strict=True)], pa.binary()),
                    }
                )
                first = last

    return run


def read_token_store(folder: str, manifest: DataFrame) -> DataFrame:
    """(doc_id, start, ids) of every stored document: how many ids all documents before it have, and its
    own as little-endian unsigned 32-bit integers, each found through the shard's index."""
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = manifest.withColumn("before", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    spread = shards.repartition(max(1, manifest.count()))
    return spread.mapInArrow(_read_shards(folder), "doc_id long, start long, ids binary")
