"""Texts in Arrow batches: bounded slices, and their plain words as bytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def as_bytes(column: pa.Array) -> list[bytes]:
    """A text column as UTF-8 bytes, null as empty."""
    return column.cast(pa.binary()).fill_null(b"").to_pylist()


def plain_words(text: bytes) -> bytes:
    """The text with its words (letters, digits and all non-ASCII characters) separated by spaces."""
    return text.translate(_PLAIN)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Sends at most so many rows at once to Python: whole texts and token sets are large, and each task buffers a batch."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, min(rows, int(before)) if int(before) > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int, rows: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of the batches with at most `rows` rows and `limit` bytes in the text `column`.

    A longer text has a slice of its own.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < len(batch):
            before = int(ends[start - 1]) if start else 0
            end = min(start + rows, max(start + 1, int(np.searchsorted(ends, before + limit, "right"))))
            yield batch.slice(start, end - start)
            start = end
