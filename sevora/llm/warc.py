"""WARC archives of web pages, and a reader that salvages what a damaged archive still holds.

Pages are written as gzip members, one record each. A page whose payload equals that
of a page with a larger id is a revisit record that refers to the page with the largest.

The reader checks every member and record: decompression, version line, length,
digest. After a failed check it searches for the next place where a valid member or a
version line begins, goes on from there, and reports the bytes in between as a gap, so
damage costs only the records it touches. Archives may be compressed or not.

Defined results: null html is an empty payload; a null url an empty target; rows equal
in id are all kept; a page without an id is written in full and nothing refers to it; an
empty table gives no archive.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevora.llm.files import read_file, write_file
from sevora.llm.tables import materialize
from sevora.sources.tables import new_work_dir, read_table

VERSION = b"WARC/1."
MEMBER = b"\x1f\x8b\x08"
BEGIN = re.compile(re.escape(MEMBER) + b"|" + re.escape(VERSION))
PAGE_RECORD = "<urn:page:{}>"
#: Archives are closed when they pass this size, so that a reader can hold one.
FILE_BYTES = 32 << 20
SCHEMA = ("file string, offset long, length long, error string, record_id string, record_type string, target_uri string, "
          "refers_to string, payload_digest string, payload_bytes long, payload binary")

ARROW_SCHEMA = pa.schema([(name, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[kind])
                          for name, kind in (field.split() for field in SCHEMA.split(", "))])


def digest(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def page_record(page_id: int | None, url: str, payload: bytes, size: int, payload_digest: str, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without its payload if it refers to another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": PAGE_RECORD.format("" if page_id is None else page_id),
        "WARC-Date": date, "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{payload_digest}", "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if refers_to is not None:
        fields |= {"WARC-Refers-To": PAGE_RECORD.format(refers_to),
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(content: bytes, at: int) -> tuple[dict[str, Any], int]:
    """The record that begins at ``at``, and where it ends; raises ValueError if a check fails."""
    if not content.startswith(VERSION, at):
        raise ValueError("no version line")
    head_end = content.find(b"\r\n\r\n", at)
    if head_end < 0:
        raise ValueError("unfinished header")
    lines = content[at:head_end].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    length = fields.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        raise ValueError("no length")
    start, end = head_end + 4, head_end + 4 + int(length)
    if content[end:end + 4] != b"\r\n\r\n":
        raise ValueError("wrong length")
    block = content[start:end]
    expected = fields.get("warc-block-digest", "").removeprefix("sha1:")
    if expected and expected != digest(block):
        raise ValueError("wrong digest")
    http, _, payload = block.partition(b"\r\n\r\n") if fields.get("content-type", "").startswith("application/http") else (b"", b"", block)
    revisit = fields.get("warc-type") == "revisit"
    full = re.search(rb"(?i)\r\nContent-Length: *(\d+)", http)
    return {
        "error": None, "record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"),
        "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else digest(payload),
        "payload_bytes": int(full[1]) if revisit and full else len(payload), "payload": None if revisit else payload}, end + 4


def inflate(content: bytes, at: int) -> tuple[bytes, int, str | None]:
    """What the gzip member that begins at ``at`` holds, up to any damage; where it ends, and what is wrong with it."""
    member, parts, pos = zlib.decompressobj(31), [], at
    while not member.eof and pos < len(content):
        before = member.copy()
        try:
            parts.append(member.decompress(content[pos:pos + 65536]))
        except zlib.error:
            # Byte by byte, everything before the damage comes out.
            try:
                for k in range(pos, len(content)):
                    parts.append(before.decompress(content[k:k + 1]))
            except zlib.error:
                pass
            return b"".join(parts), pos, "damaged member"
        pos += 65536
    end = min(pos, len(content)) - len(member.unused_data)
    return b"".join(parts), end, None if member.eof else "unfinished member"


def read_member(content: bytes) -> Iterator[dict[str, Any]]:
    """Every valid record of inflated bytes, and an ``error`` for every stretch between them."""
    at, failed = 0, False
    while at < len(content):
        try:
            record, at = parse_record(content, at)
            yield record
            failed = False
        except ValueError as e:
            if not failed:
                yield {"error": str(e)}
            failed = True
            begin = content.find(VERSION, at + 1)
            at = begin if begin >= 0 else len(content)


def read_archive(content: bytes) -> Iterator[dict[str, Any]]:
    """Every valid record in order, and every gap (``error`` set) with the reason of the first failed check.

    What lies in a compressed member has the member's place. Of a damaged member, the records
    before the damage are returned without a length, and the gap begins where the member does.
    """
    at, gap, reason = 0, None, ""
    while at < len(content):
        if content.startswith(MEMBER, at):
            inflated, end, error = inflate(content, at)
            found = list(read_member(inflated))
            if error:
                found, end = [x for x in found if not x["error"]], None
        else:
            try:
                record, end = parse_record(content, at)
                found, error = [record], None
            except ValueError as e:
                found, error = [], str(e)
        if gap is not None and (found or not error):
            yield {"offset": gap, "length": at - gap, "error": reason}
            gap = None
        for record in found:
            yield record | {"offset": at, "length": None if error else end - at}
        if error:
            if gap is None:
                gap, reason = at, error
            begin = BEGIN.search(content, at + 1)
            end = begin.start() if begin else len(content)
        at = end
    if gap is not None:
        yield {"offset": gap, "length": len(content) - gap, "error": reason}


def write_archives(pages: DataFrame, date: str, folder: str | None = None, least_bytes: int = 0) -> DataFrame:
    """Write every page (``page_id, url, html``) into archives below ``folder``; returns their list: ``file, records``.

    Payloads of fewer than ``least_bytes`` are written in full even when they repeat.
    """
    folder = folder or new_work_dir(pages.sparkSession, "archives")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    small = pages.select("page_id", F.sha1(payload).alias("payload_sha1"), F.octet_length(payload).alias("size")).where(F.col("size") >= least_bytes)
    repeated = (small.groupBy("payload_sha1").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
                .where("n > 1").drop("n"))
    revisits = (small.join(repeated, "payload_sha1").where("page_id <> refers_to").select("page_id", "refers_to").distinct())
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload")).join(revisits, "page_id", "left")

    def write(batches):
        part, number = TaskContext.get().partitionId(), 0
        records = ((i, u, p, len(p), digest(p), r, date) for b in batches for i, u, p, r in zip(
            *(b.column(c).to_pylist() for c in ("page_id", "url", "payload", "refers_to"))))
        record = next(records, None)
        while record is not None:
            done = 0

            def members():
                nonlocal record, done
                size = 0
                while record is not None and size < FILE_BYTES:
                    squeeze = zlib.compressobj(4, wbits=31)
                    member = squeeze.compress(page_record(*record)) + squeeze.flush()
                    size += len(member)
                    done += 1
                    record = next(records, None)
                    yield member

            file = write_file(folder, f"pages-{part:06d}-{number:04d}.warc.gz", members())
            number += 1
            yield pa.RecordBatch.from_pydict({"file": [file], "records": pa.array([done], pa.int64())})

    return materialize(rows.mapInArrow(write, "file string, records long"), "archive-files")


def read_archives(files: DataFrame) -> DataFrame:
    """Records and gaps of all archives in ``files.file``; a gap has its reason in ``error`` and no record fields."""
    def read(batches):
        for file in (file for batch in batches for file in batch.column("file").to_pylist()):
            rows, size = [], 0
            for row in read_archive(read_file(file)):
                rows.append(row | {"file": file})
                size += len(row.get("payload") or b"") + 500
                if size > 4 << 20:
                    yield pa.RecordBatch.from_pylist(rows, ARROW_SCHEMA)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, ARROW_SCHEMA)

    return files.select("file").repartition(max(1, files.count())).mapInArrow(read, SCHEMA)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and list each page's record."""
    records = read_archives(write_archives(read_table(spark, data_dir, "pages"), date="2000-01-01T00:00:00Z"))
    number = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return records.where("error is null").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("record_type") == "revisit", number("refers_to")).alias("refers_to"))
