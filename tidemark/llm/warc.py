"""Web pages as WARC archives, and archives as one row per capture.

Every page is written as a transaction of three records: the response (or a revisit record, if an earlier page has the
same payload), the request and a metadata record, the latter two naming the first as concurrent. Reading joins the
records of a transaction through these identifiers again, wherever they lie.

Archives are written by Spark's text writer, so they reach any storage that Spark does, and a lost task leaves no
half-written file. They are compressed as a whole, not record by record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import stored
from tidemark.session import ensure_importable, scratch_dir

#: Pages in one archive at most: a task holds one archive as it is stored, and unpacks it record by record.
PAGES_PER_FILE = 4000
#: Records, and bytes of payload, that a task gathers before it passes them on.
BATCH_RECORDS, BATCH_BYTES = 1000, 16 << 20
DATE = "2024-01-01T00:00:00Z"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_CONV32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def payload_digest(payload: F.Column) -> F.Column:
    """SHA-1 in upper-case base32: every five hex digits are four digits to the base 32."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, k, 5), 16, 32), 4, "0") for k in range(1, 40, 5)]
    return F.translate(F.concat(*groups), _CONV32, _BASE32)


def _record(headers: list[tuple[str, F.Column | str]], block: F.Column) -> F.Column:
    """A record without its last line feed; headers with a null value are left out."""
    lines = [F.coalesce(F.concat(F.lit(f"{name}: "), value if isinstance(value, F.Column) else F.lit(value), F.lit("\r\n")), F.lit(""))
             for name, value in headers]
    return F.concat(F.lit("WARC/1.1\r\n"), *lines, F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block, F.lit("\r\n\r"))


def _record_id(kind: str, *parts: F.Column | str) -> F.Column:
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(F.md5(F.to_json(F.struct(F.lit(kind).alias("kind"), *parts))),
                                                         "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def write_archives(pages: DataFrame, path: str, least_revisit_bytes: int = 0, date: str = DATE) -> None:
    """Write pages (page_id, url, html) as archives in the new folder ``path``.

    The payload is the html in UTF-8, a null one is empty. Of equal payloads of at least ``least_revisit_bytes`` bytes,
    the page with the smallest page_id is the response and the others revisit it; smaller payloads are always responses.
    Rows that repeat a page_id and its payload are alike. White space in a url is percent-encoded; other columns are
    ignored; no pages give archives without records.
    """
    page = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20").alias("url"),
                        F.coalesce("html", F.lit("")).alias("html"))
    page = page.withColumn("digest", payload_digest(F.col("html").cast("binary"))).withColumn("bytes", F.octet_length("html"))
    repeated = (page.where(F.col("bytes") >= least_revisit_bytes).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
                .where("n > 1").select(F.col("digest").alias("first_digest"), "first_id"))
    known = stored(repeated, "payloads")
    page = page.join(known, (F.col("digest") == F.col("first_digest")) & (F.col("bytes") >= least_revisit_bytes), "left")
    revisits = F.coalesce(F.col("first_id") != F.col("page_id"), F.lit(False))
    own = _record_id("capture", F.col("page_id").alias("page_id"), F.col("digest").alias("digest"))
    first = _record_id("capture", F.col("first_id").alias("page_id"), F.col("digest").alias("digest"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit("\r\n\r\n"))
    common = [("WARC-Date", date), ("WARC-Target-URI", F.col("url"))]
    capture = _record([("WARC-Type", F.when(revisits, "revisit").otherwise("response")), ("WARC-Record-ID", own), *common,
                       ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), ("WARC-Refers-To", F.when(revisits, first)),
                       ("WARC-Profile", F.when(revisits, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                       ("Content-Type", "application/http;msgtype=response")], F.concat(http, F.when(revisits, "").otherwise(F.col("html"))))
    asked = F.concat(F.lit("GET "), "url", F.lit(" HTTP/1.1\r\n\r\n"))
    request = _record([("WARC-Type", "request"), ("WARC-Record-ID", _record_id("request", own.alias("of"))), *common, ("WARC-Concurrent-To", own),
                       ("Content-Type", "application/http;msgtype=request")], asked)
    fields = F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("\r\n"))
    metadata = _record([("WARC-Type", "metadata"), ("WARC-Record-ID", _record_id("metadata", own.alias("of"))), *common, ("WARC-Concurrent-To", own),
                        ("Content-Type", "application/warc-fields")], fields)
    (page.select(F.concat(capture, F.lit("\n"), request, F.lit("\n"), metadata).alias("value"))
     .write.option("lineSep", "\n").option("compression", "gzip").option("maxRecordsPerFile", PAGES_PER_FILE).text(path))


def parse_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record; lengths, not separators, say where a block ends.

    Holds one record at a time. An archive that ends inside a record raises an EOFError.
    """
    for line in iter(archive.readline, b""):
        if not line.startswith(b"WARC/"):
            continue  # the empty lines between records
        headers = {}
        for field in iter(archive.readline, b"\r\n"):
            if not field:
                raise EOFError("the archive ends inside a record's headers")
            name, _, value = field.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = archive.read(int(headers["content-length"]))
        if len(block) < int(headers["content-length"]):
            raise EOFError("the archive ends inside a record's block")
        yield headers, block


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archives in ``path``, plain or compressed: record_id, type, concurrent_to, refers_to, uri,
    payload_bytes, digest and payload.

    For a response the size and digest are those of the payload as read; a revisit has those its headers tell. The payload
    of a request or metadata record is its whole block.
    """
    ensure_importable()
    names = ["record_id", "type", "concurrent_to", "refers_to", "uri", "payload_bytes", "digest", "payload"]
    kinds = [pa.string()] * 5 + [pa.int64(), pa.string(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                archive = io.BytesIO(content.as_py())
                packed = archive.getvalue()[:2] == b"\x1f\x8b"
                rows, held = [], 0
                for headers, block in parse_records(io.BufferedReader(gzip.GzipFile(fileobj=archive)) if packed else archive):
                    kind, size, digest, payload = headers["warc-type"], len(block), headers.get("warc-payload-digest", "").removeprefix("sha1:"), block
                    if kind in ("response", "revisit"):
                        head, _, payload = block.partition(b"\r\n\r\n")
                        told = [x.split(b":")[1] for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:")]
                        size = int(told[0]) if kind == "revisit" and told else len(payload)
                    if kind == "response":
                        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    rows.append((headers["warc-record-id"], kind, headers.get("warc-concurrent-to"), headers.get("warc-refers-to"),
                                 headers.get("warc-target-uri"), size, digest, payload if with_payload or kind == "metadata" else None))
                    held += len(rows[-1][-1] or b"")
                    if len(rows) == BATCH_RECORDS or held >= BATCH_BYTES:
                        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, held = [], 0
                if rows:
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    schema = ", ".join(f"{n} {k}" for n, k in zip(names, ["string"] * 5 + ["bigint", "string", "binary"]))
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, schema)


def captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: the response or revisit, and the requests and metadata records concurrent to it.

    A record that was written several times, under one identifier, gives as many equal rows. Records concurrent to none
    that is there are left out.
    """
    main = (records.where("type in ('response', 'revisit')").groupBy("record_id")
            .agg(F.first(F.struct("type", "uri", "refers_to", "payload_bytes", "digest", "payload")).alias("response"), F.count("*").alias("n")))

    def beside(kind: str) -> DataFrame:
        return (records.where(F.col("type") == kind).groupBy(F.col("concurrent_to").alias("record_id"))
                .agg(F.collect_set(F.struct(F.col("record_id").alias("id"), "uri", "payload")).alias(kind)))

    joined = main.join(beside("request"), "record_id", "left").join(beside("metadata"), "record_id", "left")
    return joined.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n").cast("int")))).drop("n", "copy")


def archive_pages(pages: DataFrame, path: str, least_revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` as archives to ``path``, read them back and tell for each page what was stored:
    page_id, payload_bytes, payload_digest, record_type and refers_to (page_id of the response a revisit refers to)."""
    write_archives(pages, path, least_revisit_bytes)
    page_id = F.regexp_extract(F.col("metadata")[0]["payload"].cast("string"), r"page-id: (-?\d+)", 1)
    records = stored(read_records(pages.sparkSession, path, with_payload=False), "records")  # archives are read once
    found = stored(captures(records).select(
        "record_id", F.when(page_id != "", page_id).cast("bigint").alias("page_id"),
        F.col("response.payload_bytes").alias("payload_bytes"), F.col("response.digest").alias("payload_digest"),
        F.col("response.type").alias("record_type"), F.col("response.refers_to").alias("refers_to_record")), "captures")
    first = found.where("record_type = 'response'").select(F.col("record_id").alias("refers_to_record"), F.col("page_id").alias("refers_to")).distinct()
    return found.join(first, "refers_to_record", "left").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def archives_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written as archives to the shared scratch folder and read back."""
    return archive_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"), scratch_dir(spark, "archives"))
