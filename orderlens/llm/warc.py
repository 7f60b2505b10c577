"""Web archives (WARC): writing page records, and a reader that salvages damaged files.

Archives hold one gzip member per record.  The reader checks every member and
record; where a check fails it searches for the next member or version line
that reads well, goes on from there, and reports the bytes in between as a gap.
Members of other writers may hold several records; damage to one leaves the others.
"""

from __future__ import annotations

import hashlib
import io
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyarrow import fs as storage
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.frames import arrow_stage, saved
from orderlens.session import new_output_dir

VERSION = b"WARC/1.1"
MEMBER = b"\x1f\x8b\x08"
VERSION_LINE = b"WARC/1."
# A new archive begins once the current one has this many bytes.
ARCHIVE_BYTES = 64 << 20
# Shorter payloads are always stored in full.
LEAST_REVISIT = 1000
READ_BYTES = 1 << 20
COMPRESSION = 2

CAPTURED = "1970-01-01T00:00:00Z"


@dataclass
class Record:
    start: int
    headers: dict[str, str]
    payload: bytes
    http: dict[str, str] = field(default_factory=dict)


@dataclass
class Gap:
    """Bytes that belong to no record that could be read."""

    start: int
    end: int
    reason: str


class Damaged(Exception):
    """A check failed; ``records`` were read before the damage."""

    def __init__(self, reason: str, records: list[Record] | None = None):
        super().__init__(reason)
        self.records = records or []


def record_name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(name: str | None) -> int | None:
    digits = (name or "")[len("<urn:page:"):-1]
    return int(digits) if digits else None


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str,
                 first_page: int | None) -> bytes:
    """One record: a response with its payload, or a revisit of ``first_page`` without it."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    revisit = first_page is not None
    block = http if revisit else http + payload
    url = re.sub(r"\s", "%20", url or "about:blank")
    lines = [VERSION.decode(), f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: {record_name(page_id)}", f"WARC-Date: {CAPTURED}",
             f"WARC-Target-URI: {url}", f"WARC-Payload-Digest: sha1:{digest}",
             f"WARC-Block-Digest: sha1:{hashlib.sha1(block).hexdigest()}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: {record_name(first_page)}"]
    return "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip()
            for name, _, value in (line.partition(":") for line in lines) if name}


def parse_record(data: bytes, start: int, at: int = 0) -> tuple[Record, int]:
    """The record at the place ``at`` of ``data`` and where it ends; raises ``Damaged``."""
    if not data.startswith(VERSION_LINE, at):
        raise Damaged("no version line")
    cut = data.find(b"\r\n\r\n", at)
    if cut < 0:
        raise Damaged("headers don't end")
    headers = _headers(data[at:cut])
    length = headers.get("content-length", "")
    if not length.isascii() or not length.isdigit():
        raise Damaged("no content length")
    begin, end = cut + 4, cut + 4 + int(length)
    if data[end:end + 4] != b"\r\n\r\n":
        raise Damaged("wrong content length")
    block = data[begin:end]
    digest = headers.get("warc-block-digest", "")
    if digest.startswith("sha1:") and hashlib.sha1(block).hexdigest() != digest[5:]:
        raise Damaged("wrong block digest")
    record = Record(start, headers, block)
    if headers.get("content-type", "").startswith("application/http"):
        head, _, record.payload = block.partition(b"\r\n\r\n")
        record.http = _headers(head)
    return record, end + 4


def parse_member(data: bytes, start: int, end: int) -> list[Record | Gap]:
    """The records in a member's data; gaps have the place of the member, from start to end."""
    items, at, gap = [], 0, None
    while 0 <= at < len(data):
        try:
            record, after = parse_record(data, start, at)
        except Damaged as error:
            gap = gap or Gap(start, end, str(error))
            at = data.find(VERSION_LINE, at + 1)
            continue
        items += [gap, record] if gap else [record]
        at, gap = after, None
    return items + [gap] if gap else items


def _until_damage(unpack, data: bytes) -> bytes:
    """What can be unpacked of ``data`` before the place that fails."""
    parts, rest = [], memoryview(data)
    for size in (4096, 64, 1):
        while rest:
            before = unpack.copy()
            try:
                parts.append(unpack.decompress(rest[:size]))
            except zlib.error:
                unpack = before
                break
            rest = rest[size:]
    return b"".join(parts)


class SalvageReader:
    """Iterates over the records and gaps of an archive, compressed or plain.

    ``file`` is any seekable binary file.  Memory is bounded by the largest
    record, not by the archive.
    """

    def __init__(self, file):
        self.file = file
        self.size = file.seek(0, io.SEEK_END)

    def _read(self, start: int, length: int) -> bytes:
        self.file.seek(start)
        return self.file.read(length)

    def _member(self, start: int) -> tuple[bytes, int]:
        """The data of the gzip member at ``start`` and where it ends."""
        def damaged(reason: str) -> Damaged:
            # The record that the damage is in, or right behind, isn't trusted.
            items = parse_member(b"".join(parts)[:-1], start, start)
            return Damaged(reason, [item for item in items if isinstance(item, Record)])

        unpack, parts, at = zlib.decompressobj(31), [], start
        while not unpack.eof:
            data = self._read(at, READ_BYTES)
            if not data:
                raise damaged("member is cut off")
            before = unpack.copy()
            try:
                parts.append(unpack.decompress(data))
            except zlib.error as error:
                parts.append(_until_damage(before, data))
                raise damaged("member can't be unpacked") from error
            if len(parts) == 1 and not parts[0].startswith(VERSION_LINE[:len(parts[0])]):
                raise Damaged("member holds no record")
            at += len(data)
        return b"".join(parts), at - len(unpack.unused_data)

    def _plain(self, start: int) -> tuple[Record, int]:
        """The uncompressed record at ``start`` and where it ends."""
        head = self._read(start, READ_BYTES)
        while b"\r\n\r\n" not in head and len(head) < self.size - start and len(head) < 1 << 24:
            head = self._read(start, 2 * len(head))
        cut = head.find(b"\r\n\r\n")
        length = _headers(head[:cut]).get("content-length", "") if cut >= 0 else ""
        if length.isascii() and length.isdigit() and int(length) < self.size - start:
            head = self._read(start, cut + 8 + int(length))
        record, taken = parse_record(head, start)
        return record, start + taken

    def _records_at(self, start: int) -> tuple[list[Record | Gap], int]:
        first = self._read(start, len(VERSION_LINE))
        if first.startswith(MEMBER):
            data, end = self._member(start)
            items = parse_member(data, start, end)
            if items and all(isinstance(item, Gap) for item in items):
                raise Damaged(items[0].reason)
            return items, end
        if first == VERSION_LINE:
            record, end = self._plain(start)
            return [record], end
        raise Damaged("neither a member nor a version line")

    def _next_candidate(self, start: int) -> int:
        """The next place at or after ``start`` that looks like the beginning of a record."""
        while start < self.size:
            data = self._read(start, READ_BYTES + len(VERSION_LINE))
            found = [at for at in (data.find(MEMBER), data.find(VERSION_LINE)) if at >= 0]
            if found:
                return start + min(found)
            start += READ_BYTES
        return self.size

    def __iter__(self) -> Iterator[Record | Gap]:
        at, gap, salvaged = 0, None, []
        while at < self.size:
            try:
                records, end = self._records_at(at)
            except Damaged as error:
                if error.records:
                    salvaged = [(record.headers, record.payload) for record in error.records]
                    if gap:
                        gap.end = at
                        yield gap
                        gap = None
                    yield from error.records
                gap = gap or Gap(at, at, str(error))
                at = self._next_candidate(at + 1)
                continue
            if gap and salvaged and self._read(at, len(VERSION_LINE)) == VERSION_LINE:
                # A member may hold data as it is, where its records are found a second time.
                if (records[0].headers, records[0].payload) in salvaged:
                    at = end
                    continue
            if gap:
                gap.end = at
                yield gap
                gap = None
            salvaged = []
            yield from records
            at = end
        if gap:
            gap.end = self.size
            yield gap


def _located(path: str) -> tuple[storage.FileSystem, str]:
    if ":/" in path:
        return storage.FileSystem.from_uri(path)
    return storage.LocalFileSystem(), os.path.abspath(path)


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) under ``folder``.

    Of pages with equal payloads of at least 1000 bytes the one with the
    largest id is stored in full and the others refer to it.  Returns the
    complete archives (``archive``, ``records``).  An archive counts only if it
    is listed there, so a task that runs twice leaves nothing twice.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn(
        "digest", F.sha1("payload"))
    repeated = (rows.where(F.octet_length("payload") >= LEAST_REVISIT).groupBy("digest")
                .agg(F.max("page_id").alias("first_page"), F.count("*").alias("pages"))
                .where("pages > 1").drop("pages"))
    rows = rows.join(repeated, "digest", "left").select(
        "page_id", "url", "payload", "digest",
        F.when(F.col("page_id").eqNullSafe(F.col("first_page")), None)
        .otherwise(F.col("first_page")).alias("first_page"))

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = _located(folder)
        files.create_dir(base, recursive=True)
        done, out, name, records = [], None, "", 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in
                             ("page_id", "url", "payload", "digest", "first_page"))):
                if out is None:
                    name, records = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(f"{base}/{name}", compression=None)
                pack = zlib.compressobj(COMPRESSION, wbits=31)
                out.write(pack.compress(record_bytes(*row)) + pack.flush())
                records += 1
                if out.tell() >= archive_bytes:
                    out.close()
                    done.append((f"{folder}/{name}", records))
                    out = None
        if out is not None:
            out.close()
            done.append((f"{folder}/{name}", records))
        yield pa.RecordBatch.from_arrays(
            [pa.array([d[0] for d in done], pa.string()),
             pa.array([d[1] for d in done], pa.int64())], ["archive", "records"])

    return saved(arrow_stage(rows, step, "archive string, records long"), "archive-list")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record and every gap of the listed archives (column ``archive``).

    Records have ``record_type``, ``page_id``, ``payload_bytes`` and
    ``payload_digest`` of the full payload, ``refers_to`` for revisits, and
    ``payload`` for responses.  A gap has the type ``gap``, its place
    (``start``, ``end``) and the ``reason``.
    """
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("archive", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                            ("reason", pa.string()), ("record_type", pa.string()),
                            ("page_id", pa.int64()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("refers_to", pa.int64()),
                            ("payload", pa.binary())])
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                files, path = _located(archive)
                rows, size = [], 0
                with files.open_input_file(path) as file:
                    for item in SalvageReader(file):
                        rows.append(_row(archive, item))
                        size += len(rows[-1].get("payload") or b"")
                        if size > 4 << 20 or len(rows) >= 5000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    spread = archives.select("archive").repartition(
        4 * archives.sparkSession.sparkContext.defaultParallelism)
    return arrow_stage(spread, step, "archive string, start long, end long, reason string, "
                       "record_type string, page_id long, payload_bytes long, "
                       "payload_digest string, refers_to long, payload binary")


def _row(archive: str, item: Record | Gap) -> dict:
    if isinstance(item, Gap):
        return {"archive": archive, "start": item.start, "end": item.end, "reason": item.reason,
                "record_type": "gap"}
    kind = item.headers.get("warc-type")
    row = {"archive": archive, "start": item.start, "record_type": kind,
           "page_id": page_of(item.headers.get("warc-record-id"))}
    if kind == "revisit":
        return row | {"payload_bytes": int(item.http.get("content-length", 0)),
                      "payload_digest": item.headers.get("warc-payload-digest", "")[5:],
                      "refers_to": page_of(item.headers.get("warc-refers-to"))}
    return row | {"payload_bytes": len(item.payload), "payload": item.payload,
                  "payload_digest": hashlib.sha1(item.payload).hexdigest()}


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Archive the ``pages`` table and report what the archives hold for each page."""
    pages = spark.read.parquet(f"{location}/pages.parquet")
    archives = write_archives(pages, new_output_dir(spark, "archives"))
    return read_archives(archives).where("record_type != 'gap'").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
