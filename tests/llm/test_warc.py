"""Archives: what is read back equals what was written, with payloads that look like records themselves."""

import base64
import hashlib
import io

import pytest

from tidemark.llm import warc
from tidemark.session import scratch_dir


def test_round_trip(spark):
    nasty = "x\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    rows = [(1, "http://a/1", "<p>é</p>"), (2, "http://a/2", "<p>é</p>"), (3, None, None), (4, "http://a/ 4\r\nX: y", ""), (5, "u", nasty),
            (6, "u", "tiny"), (7, "u", "tiny"), (8, "u", "long " * 200000), (5, "u", nasty), (None, "u", "alone")]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id bigint, url string, html string, digest string").repartition(3)
    path = scratch_dir(spark, "test-archives")
    got = sorted(warc.archive_pages(pages, path, least_revisit_bytes=5).collect(), key=lambda r: r.page_id or 0)
    assert len(got) == len(rows)
    text = {i: (h or "").encode() for i, _, h in rows}
    for r in got:
        assert r.payload_bytes == len(text[r.page_id])
        assert r.payload_digest == base64.b32encode(hashlib.sha1(text[r.page_id]).digest()).decode()
        assert (r.record_type, r.refers_to) == (("revisit", 1) if r.page_id == 2 else ("response", None))
    whole = {r.response.uri: r for r in warc.captures(warc.read_records(spark, path)).collect()}
    assert bytes(whole["http://a/1"].response.payload) == text[1]
    assert whole["http://a/1"].request[0].payload.startswith(b"GET http://a/1 HTTP/1.1")
    assert len(whole["http://a/1"].metadata) == 1


def test_empty_payloads_are_revisited_without_a_limit(spark):
    pages = spark.createDataFrame([(1, "u", None), (2, "v", ""), (3, "w", "x")], "page_id bigint, url string, html string")
    got = sorted(warc.archive_pages(pages, scratch_dir(spark, "test-archives")).collect())
    assert [(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in got] == [
        (1, 0, "response", None), (2, 0, "revisit", 1), (3, 1, "response", None)]


def test_an_archive_cut_short_is_an_error():
    record = b"WARC/1.1\r\nWARC-Type: metadata\r\nContent-Length: 4\r\n\r\nabcd\r\n\r\n"
    assert [block for _, block in warc.parse_records(io.BytesIO(record + b"\n" + record))] == [b"abcd"] * 2
    for cut in (20, len(record) - 6):
        with pytest.raises(EOFError):
            list(warc.parse_records(io.BytesIO(record[:cut])))


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert warc.archive_pages(pages, scratch_dir(spark, "test-archives")).count() == 0
