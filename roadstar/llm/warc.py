"""Web archives (WARC) that are read through an index.

Writing returns a row for each record with the file, offset, length, URL and payload digest; these rows
are the index. Reading takes the index rows that are wanted, sorts them by place, and fetches records
that lie close together with one read. Each record is a gzip member of its own, so that it can be read
without the others. A page whose payload equals that of another becomes a revisit record without payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.llm.files import make_folder, new_file, open_file
from roadstar.llm.shared import BROADCAST_IDS, shared_folder, slices, stored, table

# Records with at most this many bytes between them are fetched together, up to MAX_READ bytes at once.
MAX_GAP = 64_000
MAX_READ = 8_000_000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, path string, offset long, length long, url string, digest string"
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload string"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record; a revisit keeps the HTTP header, which tells the payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest(payload)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """The row of a record; fails if a payload doesn't have the digest that its header gives."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    number = lambda name: int(value) if (value := fields.get(name, "")[len("<urn:page:"):-1]) else None
    found, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and digest(payload) != found:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    return {"page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload_digest": found, "record_type": kind, "refers_to": number("WARC-Refers-To"), "payload": payload.decode() if kind == "response" else None}


ARROW_INDEX = pa.schema([("page_id", pa.int64()), ("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("url", pa.string()), ("digest", pa.string())])
ARROW_RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                          ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.string())])


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for batch in slices(batches):
            if out is None:
                path, out = new_file(folder, ".warc.gz")
            index = []
            for page_id, url, html, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                payload = html.encode()
                member, at = gzip.compress(record(page_id, url, payload, refers_to, date), 4, mtime=0), out.tell()
                out.write(member)
                index.append({"page_id": page_id, "path": path, "offset": at, "length": len(member), "url": url, "digest": digest(payload)})
            yield pa.RecordBatch.from_pylist(index, ARROW_INDEX)
        if out is not None:
            out.close()
    return run


def write_archive(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every row of ``pages`` and return the index.

    Of equal payloads of at least ``min_revisit_bytes`` bytes, the page with the largest id holds the
    payload, and the others refer to it. Null payloads are written as empty ones. A page without id is
    always a response, as is every row of an id that holds the payload. Rows that share an id but not the
    payload are told apart by their payloads.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    marks = pages.select("page_id", F.sha1(html).alias("same"), F.octet_length(html).alias("bytes")).where(f"page_id is not null and bytes >= {min_revisit_bytes}")
    marks = stored(marks, "payload-digests")
    holders = marks.groupBy("same").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).where("refers_to > least").drop("least")
    revisits = stored(marks.join(holders, "same").where("page_id < refers_to").select(F.col("page_id").alias("_id"), F.col("same").alias("_same"), "refers_to").distinct(), "revisits")
    if revisits.count() <= BROADCAST_IDS:
        revisits = F.broadcast(revisits)
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), html.alias("html")).join(
        revisits, (F.col("page_id") == F.col("_id")) & (F.sha1("html") == F.col("_same")), "left").drop("_id", "_same")
    return stored(rows.mapInArrow(_write(make_folder(folder), date), INDEX), "archive-index")


def _read(with_payload: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges: list[list] = []
            for path, offset, length in zip(*(column.to_pylist() for column in batch.columns)):
                last = ranges[-1] if ranges else None
                if last and last[0] == path and offset - last[2] <= MAX_GAP and offset + length - last[1] <= MAX_READ:
                    last[2] = max(last[2], offset + length)
                    last[3].append((offset, length))
                else:
                    ranges.append([path, offset, offset + length, [(offset, length)]])
            for path, start, end, places in ranges:
                with open_file(path) as file:
                    file.seek(start)
                    data = file.read(end - start)
                rows = [parse(gzip.decompress(data[at - start:at - start + length])) for at, length in places]
                yield pa.RecordBatch.from_pylist([row if with_payload else row | {"payload": None} for row in rows], ARROW_RECORD)
    return run


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records that the rows of ``index`` name: all of them, or a selection by URL, digest or id."""
    placed = index.select("path", "offset", "length").repartitionByRange("path", "offset").sortWithinPartitions("path", "offset")
    return placed.mapInArrow(_read(with_payload), RECORD)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to archives, and report what each record holds as read back from them."""
    index = write_archive(table(spark, root, "pages"), shared_folder(spark, "archive"))
    return read_records(index, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
