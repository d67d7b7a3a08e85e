"""Byte-level BPE as a monoid: texts are encoded and decoded by joining halves.

Encodings of neighbouring texts join by encoding only a window around their boundary anew. Tokens left
of the window's start and right of its end can't change: both lie where a character is followed by
white space, and the split pattern always breaks there, looks only forward, and takes no token across
a break.
"""

from __future__ import annotations

import base64
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Contractions, words, numbers and signs with a space before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _is_space(character: str) -> bool:
    """White space as the split pattern has it, which leaves out the separators U+001C to U+001F."""
    return character.isspace() and not "\x1c" <= character <= "\x1f"


class TreeEncoder:
    """Encodes and decodes with `rank_lines`, the content of a file that has a base64 token and its rank
    on each line. `leaf` is the number of characters, and of ids, that are handled without halving."""

    def __init__(self, rank_lines: bytes, leaf: int = 1 << 10):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self._lengths[rank] = len(token)
        self._leaf = leaf

    def encode(self, text: str) -> np.ndarray:
        return self._encode(text, 0, len(text))

    def _plain(self, text: str) -> np.ndarray:
        return np.array(self._encoding.encode_ordinary(text), np.uint32)

    def _encode(self, text: str, start: int, end: int) -> np.ndarray:
        if end - start <= self._leaf:
            return self._plain(text[start:end])
        middle = (start + end) // 2
        return self._join(text, start, middle, end, self._encode(text, start, middle), self._encode(text, middle, end))

    def _join(self, text: str, start: int, middle: int, end: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The window grows on both sides until it reaches a sure break, or the end of that half."""
        a, z = middle - 1, middle + 1
        while a > start and not self._breaks(text, a):
            a -= 1
        while z < end and not self._breaks(text, z):
            z += 1
        head = self._without(left, len(text[a:middle].encode()), last=True)
        tail = self._without(right, len(text[middle:z].encode()), last=False)
        return np.concatenate([head, self._plain(text[a:z]), tail])

    @staticmethod
    def _breaks(text: str, at: int) -> bool:
        return _is_space(text[at]) and not _is_space(text[at - 1])

    def _without(self, ids: np.ndarray, n_bytes: int, *, last: bool) -> np.ndarray:
        """The ids without the last or first ones, which cover `n_bytes`."""
        if not n_bytes:
            return ids
        covered = np.cumsum(self._lengths[ids[::-1] if last else ids])
        n = int(np.searchsorted(covered, n_bytes)) + 1
        return ids[:-n] if last else ids[n:]

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self._leaf:
            return self._encoding.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@cache
def _encoder(rank_lines: bytes) -> TreeEncoder:
    return TreeEncoder(rank_lines)


def read_file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode(text: Column, ranks_path: str) -> Column:
    """The text's token ids as little-endian unsigned 32-bit integers; null counts as the empty text.

    Strings that look like special tokens are ordinary text. The file is read by the caller's process
    and travels with the job, so executors need no copy of it.
    """
    rank_lines = read_file(ranks_path)

    @F.arrow_udf("binary")
    def run(texts: pa.Array) -> pa.Array:
        tree = _encoder(rank_lines)
        return pa.array([tree.encode(t.as_py() or "").astype("<u4").tobytes() for t in texts], pa.binary())

    return run(text.cast("string"))


def decode(ids: Column, ranks_path: str) -> Column:
    """The bytes that ids from `encode` stand for; null gives null."""
    rank_lines = read_file(ranks_path)

    @F.arrow_udf("binary")
    def run(payloads: pa.Array) -> pa.Array:
        tree = _encoder(rank_lines)
        return pa.array(
            [None if p is None else tree.decode(np.frombuffer(p, "<u4")) for p in payloads.to_pylist()], pa.binary()
        )

    return run(ids)
