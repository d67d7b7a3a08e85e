"""WARC archives whose records are compressed one by one with a dictionary of their own file.

A file starts with a skippable frame that holds the Zstandard dictionary; every record is a frame of its
own, so any record can be read alone once the dictionary is known, and tools that read `.warc.zst`
files can read these. Pages with the same payload are stored once and revisited.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewbooks.llm.files import open_file, open_new
from brewbooks.llm.scratch import Scratch

_DICTIONARY_FRAME = 0x184D2A5D
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = "name string, n_records long"
_READ = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").rstrip(">")
    return int(number) if number else None


def _sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(row: dict, date: str) -> bytes:
    """A WARC record. A revisit has the response's headers, which keep the payload's length, but no payload."""
    payload = (row["html"] or "").encode("utf-8", "surrogatepass")
    revisits = row["record_type"] == "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisits else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {row['record_type']}",
        f"WARC-Record-ID: {_urn(row['page_id'])}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{_sha1(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if row["url"] is not None:
        escaped = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"])
        head.append(f"WARC-Target-URI: {escaped}")
    if revisits:
        head += [f"WARC-Profile: {_SAME_PAYLOAD}", f"WARC-Refers-To: {_urn(row['refers_to'])}"]
    return "\r\n".join(head).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes], size: int) -> zstandard.ZstdCompressionDict | None:
    """None if the records are too few or too alike to train on."""
    try:
        return zstandard.train_dictionary(size, samples, k=512, d=8, dict_id=1 << 20)
    except zstandard.ZstdError:
        return None


def _write(folder: str, date: str, dictionary_bytes: int, sample_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_record(row, date) for batch in batches for i in range(0, len(batch), 100) for row in batch.slice(i, 100).to_pylist())
        samples, size = [], 0
        for record in records:
            samples.append(record)
            size += len(record)
            if size >= sample_bytes:
                break
        if not samples:
            return
        dictionary = _dictionary([s[:dictionary_bytes] for s in samples], dictionary_bytes)
        compress = zstandard.ZstdCompressor(level=3, dict_data=dictionary).compress
        file, name = open_new(folder, "warc.zst")
        count = 0
        with file:
            if dictionary:
                data = dictionary.as_bytes()
                file.write(struct.pack("<II", _DICTIONARY_FRAME, len(data)) + data)
            for some in (samples, records):
                for record in some:
                    file.write(compress(record))
                    count += 1
        yield pa.RecordBatch.from_pydict({"name": [name], "n_records": [count]})

    return run


def write_archives(
    pages: DataFrame,
    *,
    revisit_from: int = 0,
    date: str = "1970-01-01T00:00:00Z",
    dictionary_bytes: int = 1 << 16,
    sample_bytes: int = 4 << 20,
) -> tuple[str, DataFrame]:
    """Writes a record per row of `pages` (page_id, url, html); returns the folder and a list of its files.

    Of the rows whose payloads are equal and have at least `revisit_from` bytes, the one with the largest
    page_id is a response and the others revisit it; rows that repeat that page_id too are responses.
    Null html is an empty payload. A row without page_id is a response, and the target of a revisit only
    if no equal row has one. `date` is every record's WARC-Date. Each file's dictionary is trained on its
    first `sample_bytes` of records; a file with too few of them has none.
    """
    scratch = Scratch(pages.sparkSession, "warc")
    folder = scratch.path("archives")
    rows = pages.selectExpr("CAST(page_id AS long) AS page_id", "CAST(url AS string) AS url", "CAST(html AS string) AS html")
    keyed = rows.withColumn("digest", F.expr("concat(sha1(coalesce(html, '')), octet_length(coalesce(html, '')))"))
    slim = keyed.where(f"octet_length(coalesce(html, '')) >= {revisit_from} AND page_id IS NOT NULL").select("page_id", "digest")
    last = slim.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).where("least < refers_to")
    revisits = slim.join(last, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()
    typed = keyed.join(revisits, ["page_id", "digest"], "left").select(
        "page_id", "url", "html", F.expr("IF(refers_to IS NULL, 'response', 'revisit')").alias("record_type"), "refers_to"
    )
    return folder, scratch.table(typed.mapInArrow(_write(folder, date, dictionary_bytes, sample_bytes), _MANIFEST), "files")


def _frames(file) -> Iterator[bytes]:
    """The file's records, decompressed one frame at a time."""
    head = file.read(8)
    magic, size = struct.unpack("<II", head) if len(head) == 8 else (0, 0)
    dictionary = zstandard.ZstdCompressionDict(file.read(size)) if magic == _DICTIONARY_FRAME else None
    waiting = b"" if dictionary else head
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    frame, parts = decompressor.decompressobj(), []
    while waiting or (waiting := file.read(1 << 16)):
        parts.append(frame.decompress(waiting))
        waiting = b""
        if frame.eof:
            yield b"".join(parts)
            waiting = frame.unused_data
            frame, parts = decompressor.decompressobj(), []
    if parts:
        raise ValueError("the archive ends inside a record")


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])


def _parse(record: bytes) -> dict:
    head, _, block = record.partition(b"\r\n\r\n")
    warc = _fields(head)
    http, _, payload = block[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    revisits = warc["WARC-Type"] == "revisit"
    size, digest = int(_fields(http)["Content-Length"]), warc["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisits and (len(payload), _sha1(payload)) != (size, digest):
        raise ValueError(f"the payload of {warc['WARC-Record-ID']} is not what its headers say")
    return {
        "page_id": _page_id(warc["WARC-Record-ID"]),
        "url": warc.get("WARC-Target-URI"),
        "payload": None if revisits else payload,
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": warc["WARC-Type"],
        "refers_to": _page_id(warc.get("WARC-Refers-To")),
    }


_ARROW = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("payload", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
    ]
)


def _read(folder: str, payloads: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (n for batch in batches for n in batch.column(0).to_pylist()):
            rows, size = [], 0
            with open_file(folder, name) as file:
                for record in _frames(file):
                    rows.append(_parse(record))
                    if not payloads:
                        rows[-1]["payload"] = None
                    size += len(rows[-1]["payload"] or b"") + 200
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)

    return run


def read_archives(folder: str, files: DataFrame, *, payloads: bool = True) -> DataFrame:
    """The archived records. A revisit has no payload of its own; `payloads` false leaves out the others'.

    Fails if a payload differs from the length or digest in its headers.
    """
    spread = files.select("name").repartition(max(1, files.count()))
    return spread.mapInArrow(_read(folder, payloads), _READ)
