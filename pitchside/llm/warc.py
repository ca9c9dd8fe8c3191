"""WARC archives: writing pages as segmented, chunked HTTP responses, and putting them together again.

A block longer than a segment goes on in continuation records. The reader groups these by the identifier
of the record they began with, orders them by segment number, verifies the total length and takes the
chunked transfer framing off. A payload that another record holds already is written as a revisit of it."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.llm.storage import corpus_table, shared_path, text_or_empty

SEGMENT_BYTES = 16_384
CHUNK_BYTES = 4_096
RECORDS_PER_FILE = 5_000
VERSION = "WARC/1.1"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = """record_id string, record_type string, page_id long, refers_to_id string, payload_digest string,
            segment int, total_length long, block binary"""


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """A response body in chunks; the chunks end between characters, so that each record is valid text."""
    parts, start = [], 0
    while start < len(payload):
        end = _between_characters(payload, start + CHUNK_BYTES)
        parts.append(b"%x\r\n%b\r\n" % (end - start, payload[start:end]))
        start = end
    return b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + b"".join(parts) + b"0\r\n\r\n"


def _between_characters(data: bytes, at: int) -> int:
    at = min(at, len(data))
    while at < len(data) and data[at] & 0xC0 == 0x80:
        at -= 1
    return at


def body(block: bytes) -> bytes:
    """The payload of an HTTP response block."""
    head, _, rest = block.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return rest
    parts, at = [], 0
    while True:
        end = rest.index(b"\r\n", at)
        size = int(rest[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(rest[end + 2 : end + 2 + size])
        at = end + 4 + size


def record(headers: dict[str, object], block: bytes) -> str:
    lines = [VERSION, *(f"{k}: {v}" for k, v in headers.items() if v is not None), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines) + "\r\n\r\n" + block.decode()


def page_records(page_id: int | None, url: str | None, html: str, own_id: str, first_id: str) -> Iterator[str]:
    payload = html.encode()
    common = {"WARC-Target-URI": re.sub(r"\s", "", url or "") or None, "WARC-Date": "1970-01-01T00:00:00Z",
              "X-Page-Id": page_id, "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}"}
    if own_id != first_id:
        yield record({"WARC-Type": "revisit", "WARC-Record-ID": f"<{own_id}>", "WARC-Refers-To": f"<{first_id}>",
                      "WARC-Profile": IDENTICAL} | common, b"")
        return
    block, start, number = chunked(payload), 0, 1
    while number == 1 or start < len(block):
        end = _between_characters(block, start + SEGMENT_BYTES)
        segmented = {"WARC-Segment-Number": number} if number > 1 or end < len(block) else {}
        if number == 1:
            own = {"WARC-Type": "response", "WARC-Record-ID": f"<{own_id}>"} | common
        else:
            own = {"WARC-Type": "continuation", "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{own_id}/{number}').urn}>",
                   "WARC-Segment-Origin-ID": f"<{own_id}>", "WARC-Segment-Total-Length": len(block) if end == len(block) else None}
        yield record(own | segmented, block[start:end])
        start, number = end, number + 1


def write_archives(pages: DataFrame, path: str) -> None:
    """Writes gzipped WARC files into a new folder, for all rows of `pages` (page_id, url, html; others are ignored).

    A null html has an empty payload. Of equal payloads, the page with the smallest page_id is written as a
    response and the others as revisits, as are rows that repeat a page_id and its payload."""
    rows = pages.select("page_id", "url", text_or_empty("html").alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    first = rows.groupBy("digest").agg(F.min("page_id").alias("first_page"))
    same = Window.partitionBy("digest", "page_id").orderBy("url")
    rows = rows.join(first, "digest").withColumn("copy", F.row_number().over(same))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = lambda page, digest, copy: uuid.uuid5(uuid.NAMESPACE_URL, f"{page}/{digest}/{copy}").urn
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                lines = [x for r in batch.slice(at, 200).to_pylist() for x in page_records(
                    r["page_id"], r["url"], r["html"], name(r["page_id"], r["digest"], r["copy"]), name(r["first_page"], r["digest"], 1))]
                yield pa.RecordBatch.from_arrays([pa.array(lines, pa.string())], ["value"])

    (rows.mapInArrow(records, "value string").write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parsed(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and blocks of the records of an archive, gzipped as a whole or by record."""
    if data[:2] == b"\x1f\x8b":
        parts = []
        while data:
            member = zlib.decompressobj(31)
            parts.append(member.decompress(data))
            data = member.unused_data
        data = b"".join(parts)
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")[1:]
        headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        start = end + 4
        at = start + int(headers["content-length"])
        if at > len(data):
            raise ValueError(f"record {headers.get('warc-record-id')} is cut short")
        yield headers, data[start:at]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in a folder, with continuations under the identifier of their origin.

    One task holds a whole archive, so archives should stay below some hundred MB."""
    columns = [x.split()[0] for x in RECORD.split(",")]
    named = lambda headers, key: headers[key].strip("<>") if key in headers else None
    whole = lambda headers, key: int(headers[key]) if key in headers else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for h, block in parsed(content.as_py()):
                    rows.append((named(h, "warc-segment-origin-id") or named(h, "warc-record-id"), h["warc-type"], whole(h, "x-page-id"),
                                 named(h, "warc-refers-to"), h.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                                 whole(h, "warc-segment-number"), whole(h, "warc-segment-total-length"), block))
                    if len(rows) == 500:
                        yield _batch(rows, columns)
                        rows = []
                yield _batch(rows, columns)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, RECORD)


def _batch(rows: list[tuple], columns: list[str]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int32(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], columns)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """record_id, record_type, page_id, refers_to_id and payload of each response and revisit in a folder of archives.

    Revisits have a null payload. A record whose segments don't add up to its total length, or whose payload
    differs from its digest, ends the job with an error."""
    records = read_records(spark, path)
    in_order = F.sort_array(F.collect_list(F.struct("segment", "block")))
    joined = (records.where("segment is not null").groupBy("record_id")
              .agg(F.max(F.when(F.col("segment") == 1, F.struct("record_type", "page_id", "refers_to_id", "payload_digest"))).alias("first"),
                   F.max("total_length").alias("total_length"), in_order.alias("parts"))
              .select("record_id", "first.*", "total_length", "parts"))
    single = records.where("segment is null").select("record_id", "record_type", "page_id", "refers_to_id", "payload_digest",
                                                     F.length("block").cast("long").alias("total_length"),
                                                     F.array(F.struct(F.lit(1).alias("segment"), "block")).alias("parts"))

    def payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                found = []
                for r in part.select(["record_id", "record_type", "payload_digest", "total_length", "parts"]).to_pylist():
                    block = b"".join(x["block"] for x in r["parts"])
                    if len(block) != r["total_length"] or [x["segment"] for x in r["parts"]] != list(range(1, len(r["parts"]) + 1)):
                        raise ValueError(f"segments of {r['record_id']} are missing")
                    payload = body(block) if r["record_type"] == "response" else None
                    if payload is not None and r["payload_digest"] not in (None, payload_digest(payload)):
                        raise ValueError(f"{r['record_id']} differs from its digest")
                    found.append(payload)
                yield pa.RecordBatch.from_arrays([*(part[c] for c in ("record_id", "record_type", "page_id", "refers_to_id", "payload_digest")),
                                                  pa.array(found, pa.binary())],
                                                 ["record_id", "record_type", "page_id", "refers_to_id", "payload_digest", "payload"])

    return single.unionByName(joined).mapInArrow(
        payloads, "record_id string, record_type string, page_id long, refers_to_id string, payload_digest string, payload binary")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives the pages of a crawl, reads the archives back and lists what each page became."""
    path = shared_path(spark, "warc")
    write_archives(corpus_table(spark, data_dir, "pages"), path)
    records = read_archives(spark, path).select(
        "record_id", "record_type", "page_id", "refers_to_id", "payload_digest", F.length("payload").cast("long").alias("payload_bytes"))
    held = records.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to_id"), F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("held_bytes"))
    return records.join(held, "refers_to_id", "left").select(
        "page_id", F.coalesce("payload_bytes", "held_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
