"""Web pages to WARC archives and back, with a reader that salvages damaged archives.

Archives are gzip files with one member for each record.  Pages with a payload
that another page has already are written as revisits, without the payload.

The reader checks each member and record: the checksum, the frame of the record
and its digest.  After a failed check it searches for the next member or version
line from which on everything is valid again, so one torn write or flipped bit
costs one record and not the rest of the file.  What it passes over is reported
as a gap.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A payload that more than one in so many pages have is looked up apart, as there can't be more of them than this.
COMMON = 1_000
#: A gzip member without content, which Spark's text writer puts behind the records of a file.
_EMPTY_MEMBER = bytes.fromhex("1f8b08000000000000ff0300") + bytes(8)

_MEMBER, _VERSION = b"\x1f\x8b\x08", b"WARC/1."
_VERSION_LINE = re.compile(rb"WARC/1\.[0-9]\r\n")
_HEADER_BYTES = 1 << 20

ENTRY = ("archive string, start long, end long, fault string, type string, record_id string, uri string, refers_to string, "
         "payload_digest string, payload_bytes long, payload binary")


def _sha1(data: bytes | memoryview) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _lines(*pairs: tuple[str, object]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in pairs if value is not None).encode()


def page_record(page: str, uri: str | None, payload: bytes, original: str | None, date: str) -> bytes:
    """One record: a response with ``payload``, or a revisit of the page ``original``."""
    http = b"HTTP/1.1 200 OK\r\n" + _lines(("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))) + b"\r\n"
    block = http if original is not None else http + payload
    revisit = original is not None
    safe = uri and re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", uri)
    head = _lines(
        ("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<urn:page:{page}>"), ("WARC-Date", date),
        ("WARC-Target-URI", safe), ("WARC-Payload-Digest", f"sha1:{_sha1(payload)}"), ("WARC-Block-Digest", f"sha1:{_sha1(block)}"),
        ("WARC-Refers-To", f"<urn:page:{original}>" if revisit else None),
        ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None),
        ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block)))
    return b"WARC/1.1\r\n" + head + b"\r\n" + block + b"\r\n\r\n"


def _with_originals(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``pages`` with ``original``: the smallest id of another page with the same payload, NULL for that page itself.

    A payload that very many pages have would send them all to one task; there
    are few such payloads by definition, so these are sent to every task.
    """
    digest = F.unhex(F.sha1("payload"))
    hashed = pages.withColumn("digest", digest)
    counted = (hashed.where((F.length("payload") >= least_bytes) & F.col("id").isNotNull()).groupBy("digest")
               .agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("copies")).where("copies > 1"))
    total = pages.count()
    common = counted.where(F.col("copies") * COMMON > total).select("digest", F.col("least").alias("common"))
    others = counted.where(F.col("copies") * COMMON <= total).select(F.col("digest").alias("key"), F.col("least").alias("rare"))
    # Rows that are done have a key of their own, so that they spread.
    key = F.when(F.col("common").isNull(), F.col("digest")).otherwise(F.col("id").cast("string").cast("binary"))
    found = hashed.join(F.broadcast(common), "digest", "left").withColumn("key", key).join(others, "key", "left")
    least = F.coalesce("common", "rare")
    return found.select("id", "uri", "payload", F.when((F.length("payload") >= least_bytes) & (F.col("id") > least), least).alias("original"))


def write_archives(df: DataFrame, path: str, id_column: str = "page_id", url: str = "url", html: str = "html",
                   archive_bytes: int = 32 << 20, least_bytes: int = 0, date: dt.datetime | None = None) -> None:
    """Write a record for each page of ``df`` to archives in the new folder ``path``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    smallest id is a response and the others are revisits of it.  A NULL page is
    an empty payload, pages without an id are always responses, and repeated
    rows are written as often as they occur.  An archive holds ``archive_bytes``
    and one record more at most, so a task can read it whole.

    Spark writes the files, to any file system that it knows, and drops those
    of tasks that didn't finish.
    """
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = df.select(F.col(id_column).alias("id"), F.col(url).alias("uri"), F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload"))
    pages = _with_originals(pages, least_bytes).select(F.col("id").cast("string"), "uri", "payload", F.col("original").cast("string"))

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, size = [], 0
        for batch in batches:
            for page, uri, payload, original in zip(*(c.to_pylist() for c in batch.columns)):
                packer = zlib.compressobj(5, wbits=31)
                members.append(packer.compress(page_record(page or "", uri, payload, original, stamp)) + packer.flush())
                size += len(members[-1])
                if size >= archive_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([b"".join(members)], pa.binary())], ["archive"])
                    members, size = [], 0
        if members:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(members)], pa.binary())], ["archive"])

    archives = pages.mapInArrow(pack, "archive binary").select(F.col("archive").cast("string"))
    (archives.write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1")
     .option("lineSep", _EMPTY_MEMBER.decode("latin-1")).text(path))


@dataclass
class Entry:
    """A record of an archive, or a gap if ``fault`` says what is wrong there."""

    start: int
    end: int
    fault: str | None = None
    fields: dict[str, str] | None = None
    block: bytes = b""


def _record(data: bytes, at: int) -> Entry | None:
    """The record that begins at ``at``; None if its frame is broken, so that its end isn't known."""
    head = data.find(b"\r\n\r\n", at, at + _HEADER_BYTES)
    if not data.startswith(_VERSION, at) or head < 0:
        return None
    if _VERSION_LINE.search(data, at + 1, head):  # the header is torn, and another record begins in its middle
        return None
    lines = data[at:head].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    length = fields.get("content-length", "")
    if not re.fullmatch("[0-9]{1,15}", length):
        return None
    end = head + 4 + int(length)
    if data[end : end + 4] != b"\r\n\r\n":
        return None
    block = data[head + 4 : end]
    expected = fields.get("warc-block-digest", "")
    if expected.startswith("sha1:") and expected[5:] != _sha1(block):
        return Entry(at, end + 4, "digest")
    return Entry(at, end + 4, None, fields, block)


def _member(data: bytes, at: int) -> tuple[bytes, int] | None:
    """Content and end of the gzip member that begins at ``at``; None if it is damaged or cut off."""
    reader, parts, size = zlib.decompressobj(31), [], 1 << 14
    fed = at
    try:
        while not reader.eof:
            if fed >= len(data):
                return None
            piece = data[fed : fed + size]
            parts.append(reader.decompress(piece))
            fed, size = fed + len(piece), min(2 * size, 1 << 22)
    except zlib.error:
        return None
    return b"".join(parts), fed - len(reader.unused_data)


def scan_archive(data: bytes, packed: bool = True) -> Iterator[Entry]:
    """All records of an archive that can be read, and the gaps between them, in order.

    After a failed check the search goes on at the next gzip member or version
    line.  A record whose frame is whole but whose digest is wrong is a gap of
    its own.  Records inside a gzip member are given the place of the member.
    """
    at, lost = 0, None
    ahead = {_VERSION: -1} | ({_MEMBER: -1} if packed else {})
    while at < len(data):
        found: list[Entry] | None = None
        if packed and data.startswith(_MEMBER, at):
            member = _member(data, at)
            if member is not None:
                content, end = member
                found = [Entry(at, end, e.fault, e.fields, e.block) for e in scan_archive(content, packed=False)]
        else:
            record = _record(data, at)
            if record is not None:
                found, end = [record], record.end
        if found is not None:
            if lost is not None:
                yield Entry(lost, at, "unreadable")
                lost = None
            yield from found
            at = end
            continue
        lost = at if lost is None else lost
        for mark in ahead:
            if ahead[mark] <= at:
                place = data.find(mark, at + 1)
                ahead[mark] = len(data) if place < 0 else place
        at = min(ahead.values())
    if lost is not None:
        yield Entry(lost, len(data), "unreadable")


def _bare(value: str | None, before: str = "<", after: str = ">") -> str | None:
    return None if value is None else value.removeprefix(before).removesuffix(after)


def _row(archive: str, entry: Entry, payloads: bool) -> tuple:
    if entry.fault:
        return (archive, entry.start, entry.end, entry.fault, *[None] * 7)
    fields, payload = entry.fields or {}, entry.block
    size, digest = None, _bare(fields.get("warc-payload-digest"), "sha1:", "")
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = entry.block.partition(b"\r\n\r\n")
        told = re.search(rb"(?im)^content-length:\s*([0-9]{1,15})\s*$", head)
        size = int(told[1]) if told else None
    if fields.get("warc-type") == "revisit":  # the payload is elsewhere
        payload = None
    else:
        size, digest = len(payload), _sha1(payload)
    return (archive, entry.start, entry.end, None, fields.get("warc-type"), _bare(fields.get("warc-record-id")), fields.get("warc-target-uri"),
            _bare(fields.get("warc-refers-to")), digest, size, payload if payloads else None)


def read_archives(spark: SparkSession, path: str, payloads: bool = True, batch_bytes: int = 8 << 20) -> DataFrame:
    """One row for each record in the archives of a folder, and one for each gap, with the columns of ``ENTRY``.

    Gaps have a ``fault`` and are for a quarantine table; all other columns but
    their place are NULL.  ``payload_bytes`` and ``payload_digest`` are those of
    the payload itself, for revisits those that the record states.  Payloads
    are left out unless ``payloads``.  Each archive is read whole by one task,
    packed or not; an empty one has no rows.
    """
    schema = pa.schema([(n, pa.string() if t == "string" else pa.int64() if t == "long" else pa.binary())
                        for n, t in (c.split() for c in ENTRY.split(", "))])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                archive, data = batch.column(0)[k].as_py(), batch.column(1)[k].as_py()
                rows, size = [], 0
                for entry in scan_archive(data):
                    rows.append(_row(archive, entry, payloads))
                    size += 500 + len(rows[-1][-1] or b"")
                    if size >= batch_bytes:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(read, ENTRY)
