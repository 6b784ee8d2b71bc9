"""Web archives that can be read back even when parts are damaged.

Pages are written as WARC records, each a gzip member of its own.  The reader
checks every record; where a check fails, it searches on for the next place at
which a valid record begins, carries on from there, and reports the bytes
between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.session import new_run_dir, stage

MEMBER = b"\x1f\x8b\x08"
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
PAGE_ID = "urn:page:"
CHUNK = 1 << 20
ARCHIVE_BYTES = 512 << 20

RECORDS = ("path string, position bigint, size bigint, gap string, record_type string, record_id string, uri string, "
           "refers_to string, payload_digest string, payload_bytes bigint")


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: str, uri: str, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One record of a fetched page; with ``refers_to`` a revisit, which leaves out the payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to else http + payload
    fields = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{PAGE_ID}{page_id}>",
              "WARC-Date": date, "WARC-Target-URI": re.sub(r"\s", "%20", uri),
              "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Block-Digest": f"sha1:{base32_sha1(block)}"}
    if refers_to:
        fields |= {"WARC-Refers-To": f"<{PAGE_ID}{refers_to}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z",
                   archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write pages to gzip-compressed archives in ``folder`` and return their paths.

    ``pages`` has ``page_id``, ``url``, ``html`` (NULL: empty) and
    ``refers_to``, the page that a revisit repeats.  Every task writes files of
    its own under new names, so a repeated task never touches those of another;
    only files listed in the returned table belong to the result.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        paths, out = [], None
        for batch in batches:
            for page in batch.to_pylist():
                if out is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    paths.append(f"{folder}/{name}")
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                payload = page["html"] or b""
                data = record(page["page_id"], (page["url"] or b"").decode(errors="replace"), payload, base32_sha1(payload), page["refers_to"], date)
                out.write(zlib.compress(data, 6, 31))
                if out.tell() >= archive_bytes:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], ["path"])

    return stage(pages.select(F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("page_id"),
                              F.col("url").cast("binary"), F.col("html").cast("binary"),
                              F.col("refers_to").cast("string").alias("refers_to")).mapInArrow(write, "path string"),
                 "archives")


class Damaged(Exception):
    """A record fails a check; the message says which."""


class Window:
    """Bytes of a file from any position on, read in chunks."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.size = file, file.size()
        self.start, self.data = 0, b""

    def at(self, position: int, length: int) -> bytes:
        """Up to ``length`` bytes; fewer only at the end of the file."""
        if not self.start <= position or position + length > self.start + len(self.data):
            self.file.seek(position)
            self.start, self.data = position, self.file.read(max(length, CHUNK))
        return self.data[position - self.start:position - self.start + length]


class Record(NamedTuple):
    size: int
    fields: dict[str, str]
    block: bytes


def _parse(data: bytes) -> tuple[int, dict[str, str], int]:
    """Length of the header, its fields, and length of the block."""
    end = data.find(b"\r\n\r\n")
    if not VERSION.match(data) or end < 0:
        raise Damaged("no record header")
    fields = dict(re.findall(r"^([^:\s]+):[ \t]*(.*?)[ \t]*\r?$", data[:end].decode(errors="replace"), re.M))
    fields = {k.lower(): v for k, v in fields.items()}
    if not re.fullmatch("[0-9]{1,15}", fields.get("content-length", "")):
        raise Damaged("no content length")
    return end + 4, fields, int(fields["content-length"])


def read_record(window: Window, position: int) -> Record:
    """The record that begins at a position, as a gzip member or plain; raises ``Damaged``."""
    if window.at(position, 3) == MEMBER:
        inflate, parts, at = zlib.decompressobj(31), [], position
        while not inflate.eof:
            chunk = window.at(at, 1 << 16)
            if not chunk:
                raise Damaged("member is cut off")
            try:
                parts.append(inflate.decompress(chunk))
            except zlib.error as problem:
                raise Damaged("member doesn't decompress") from problem
            if len(parts) == 1 and parts[0] and not parts[0].startswith(b"WARC/1."[:len(parts[0])]):
                raise Damaged("member holds no record")
            at += len(chunk)
        data, size = b"".join(parts), at - len(inflate.unused_data) - position
        head, fields, length = _parse(data)
        if len(data) != head + length + 4:
            raise Damaged("wrong content length")
    else:
        head, fields, length = _parse(window.at(position, 1 << 16))
        size = head + length + 4
        if position + size > window.size:
            raise Damaged("record is cut off")
        data = window.at(position, size)
    if data[head + length:] != b"\r\n\r\n":
        raise Damaged("record has no end")
    block = data[head:head + length]
    digest = fields.get("warc-block-digest", "")
    if digest.startswith("sha1:") and digest[5:] != base32_sha1(block):
        raise Damaged("wrong block digest")
    return Record(size, fields, block)


def salvage(file: pa.NativeFile) -> Iterator[tuple[int, Record | str, int]]:
    """Everything in a file in order: position, record or reason for a gap, and size."""
    window, position = Window(file), 0
    gap: tuple[int, str] | None = None
    while position < window.size:
        try:
            found = read_record(window, position)
        except Damaged as problem:
            gap = gap or (position, str(problem))
            position += 1
            while position < window.size:
                chunk = window.at(position, CHUNK)
                if start := _START.search(chunk):
                    position += start.start()
                    break
                # A mark may lie across the end of the chunk.
                position += max(1, len(chunk) - 9) if position + len(chunk) < window.size else len(chunk)
            continue
        if gap:
            yield gap[0], gap[1], position - gap[0]
            gap = None
        yield position, found, found.size
        position += found.size
    if gap:
        yield gap[0], gap[1], window.size - gap[0]


def payload_of(found: Record) -> tuple[str, int]:
    """Digest and size of the full payload; a revisit only tells them in its headers."""
    head, _, body = found.block.partition(b"\r\n\r\n")
    if not found.fields.get("content-type", "").startswith("application/http"):
        body = found.block
    if found.fields.get("warc-type") != "revisit":
        return base32_sha1(body), len(body)
    length = re.search(rb"(?im)^content-length:\s*([0-9]+)", head)
    return found.fields.get("warc-payload-digest", "").removeprefix("sha1:"), int(length[1]) if length else 0


def read_archives(files: DataFrame, path: str = "path", keep_payload: bool = False) -> DataFrame:
    """All records and gaps of the archives named in ``files``, about one task for each.

    A gap has its reason in ``gap`` and NULL for what belongs to a record.
    With ``keep_payload`` the payload of each response comes as ``payload``.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in RECORDS.split(", ")] + ["payload"] * keep_payload
        types = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 6, pa.int64(), pa.binary()]
        schema = pa.schema(list(zip(names, types, strict=False)))
        for name in (name for batch in batches for name in batch["path"].to_pylist()):
            store, place = fs.FileSystem.from_uri(name)
            rows, held = [], 0
            with store.open_input_file(place) as file:
                for position, found, size in salvage(file):
                    if isinstance(found, str):
                        row = [name, position, size, found, *[None] * 6]
                    else:
                        get = found.fields.get
                        row = [name, position, size, None, get("warc-type"), get("warc-record-id", "").strip("<>"),
                               get("warc-target-uri"), (get("warc-refers-to") or "").strip("<>") or None,
                               *payload_of(found)]
                    if keep_payload:
                        response = not isinstance(found, str) and found.fields.get("warc-type") == "response"
                        row.append(found.block.partition(b"\r\n\r\n")[2] if response else None)
                        held += size
                    rows.append(dict(zip(names, row, strict=True)))
                    if len(rows) >= 5000 or held >= CHUNK:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    # A fixed number of partitions, or else Spark puts these few small rows in one task.
    spread = files.select(F.col(path).alias("path")).repartition(max(1, files.count()))
    return spread.mapInArrow(read, RECORDS + ", payload binary" * keep_payload)


def with_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: of pages with equal html, all but the largest ``page_id`` revisit that one.

    Payloads under ``min_bytes`` are never revisited.  Only digests are
    grouped; of the pages that repeat, the table of digests is stored first, so
    that Spark knows its size and moves the pages only if it is large.  A page
    without an id, and each row of a repeated largest id, revisits nothing.
    """
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digest = F.sha1(html)
    repeated = stage(pages.where(F.octet_length(html) >= min_bytes).groupBy(digest.alias("_digest"))
                     .agg(F.max("page_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
                     .where("_n > 1").drop("_n"), "repeated-pages")
    return pages.select("page_id", "url", "html", digest.alias("_digest")).join(repeated, "_digest", "left").select(
        "page_id", "url", "html", F.when(F.col("_first") != F.col("page_id"), F.col("_first")).alias("refers_to"))


def page_number(uri: Column) -> Column:
    return F.regexp_extract(uri, f"^{PAGE_ID}(-?[0-9]+)$", 1).try_cast("bigint")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to archives and list the records found on reading them back."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    files = write_archives(with_revisits(pages), new_run_dir(spark, "warc"))
    found = read_archives(files).where(F.col("gap").isNull())
    return found.select(page_number(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest",
                        "record_type", page_number(F.col("refers_to")).alias("refers_to"))
