import base64
import hashlib

import pytest

from brewbooks.llm.warc import _parse, _record, read_archives, write_archives


def test_round_trip_and_revisits(spark):
    rows = [(i, f"http://h/{i}", f"<p>{i % 7} common page text {'x' * 300}</p>{'' if i % 3 else i}") for i in range(400)]
    rows += [(1000, None, None), (1001, "u\r\nWARC-Type: x", ""), (None, "n", "alone"), (1002, "u", "é\r\n\r\n" * 50_000), (1003, "v", "twice"), (1003, "v", "twice")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS digest", "2 AS refers_to").repartition(3)
    out = read_archives(*write_archives(pages)).collect()
    assert len(out) == len(rows)
    payloads = {i: (h or "").encode() for i, _, h in rows}
    largest = {}
    for i, _, h in rows:
        if i is not None:
            largest[h or ""] = max(i, largest.get(h or "", i))
    for r in out:
        whole = payloads[r.page_id]
        assert r.payload_bytes == len(whole)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(whole).digest()).decode()
        target = largest.get(whole.decode(), r.page_id)
        assert (r.record_type, r.refers_to) == (("response", None) if target == r.page_id else ("revisit", target))
        assert r.payload is None if r.refers_to is not None else bytes(r.payload) == whole


def test_short_payloads_may_stay_responses_and_no_pages_give_no_records(spark):
    pages = spark.createDataFrame([(1, "a", "same"), (2, "b", "same")], "page_id long, url string, html string")
    assert {r.record_type for r in read_archives(*write_archives(pages, revisit_from=5)).collect()} == {"response"}
    assert read_archives(*write_archives(pages.limit(0))).count() == 0


def test_damaged_payloads_are_refused():
    row = {"page_id": 1, "url": "a", "html": "<p>whole</p>", "record_type": "response", "refers_to": None}
    record = _record(row, "1970-01-01T00:00:00Z")
    assert _parse(record)["payload"] == b"<p>whole</p>"
    # damaged on purpose for this test
    for damaged in (record.replace(b"whole", b"whale"), record[:-10]):
        with pytest.raises(ValueError, match="headers"):
            _parse(damaged)
