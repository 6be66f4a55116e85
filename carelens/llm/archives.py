"""WARC archives: writing pages as compressed records, and reading archives with damaged parts.

Every record is a gzip member of its own, so a reader can start at any record.
Archives are read on the executors from any file system that Spark reads.  When
a member or record fails its checks, the reader looks for the next position
from which a valid record can be read, goes on there, and reports the bytes in
between as a gap.  Inside a member it does the same, so archives that were
compressed as one stream lose only the damaged records as well.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.sources.logs import scratch_path

#: Payloads shorter than this are always stored in full.
LEAST_SHARED = 1000
#: Members are written in entries of this many bytes (a larger member is one entry), and so many to a file.
ENTRY_BYTES, ENTRIES_PER_FILE = 1 << 20, 128
MEMBER, VERSION = b"\x1f\x8b\x08", b"WARC/"
RECORD_DDL = ("archive string, position bigint, size bigint, inner_position bigint, inner_size bigint, "
              "page_id bigint, record_type string, refers_to bigint, url string, payload_bytes bigint, payload_digest string, payload binary, damage string")


def record(page: dict, date: str) -> bytes:
    """One WARC record; a revisit has the HTTP header of its page but no payload."""
    payload = page["html"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    revisit = page["revisits"]
    block = http.encode() + (b"" if revisit else payload)
    number = "" if page["page_id"] is None else page["page_id"]
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{number}>",
             f"WARC-Date: {date}", "Content-Type: application/http;msgtype=response",
             f"WARC-Payload-Digest: sha1:{page['digest']}", f"Content-Length: {len(block)}"]
    if page["url"] is not None:
        lines.append("WARC-Target-URI: " + quote(page["url"], safe=":/?#[]@!$&'()*+,;=%~"))
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{page['refers_to']}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _members(date: str):
    def entry(members: list[bytes]) -> pa.RecordBatch:
        # A member ends with its length, whose last byte is 0 below 16 MB. An empty
        # member ends a longer one, so that every entry of the file ends with 0.
        data = b"".join(members if members[-1][-1] == 0 else [*members, gzip.compress(b"", mtime=0)])
        return pa.RecordBatch.from_arrays([pa.array([data[:-1]], pa.binary())], names=["entry"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, held = [], 0
        for batch in batches:
            for i in range(batch.num_rows):
                members.append(gzip.compress(record(batch.slice(i, 1).to_pylist()[0], date), 6, mtime=0))
                held += len(members[-1])
                if held >= ENTRY_BYTES:
                    yield entry(members)
                    members, held = [], 0
        if members:
            yield entry(members)
    return run


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) as WARC records to new files in ``folder``, which must not exist.

    Of the pages that share a payload of at least ``LEAST_SHARED`` bytes, the one with the
    largest page_id is a response, and the others are revisits that refer to it.  Rows
    that repeat that page_id are responses too.  A page without page_id revisits a page
    that has one.  A null html is an empty payload, and a null url is left out.
    """
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    stored = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest"))
    shared = pages.select("page_id", F.sha1(html).alias("digest"), F.octet_length(html).alias("size")).where(
        F.col("size") >= LEAST_SHARED).groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    revisits = F.coalesce(~F.col("page_id").eqNullSafe(F.col("refers_to")) & F.col("refers_to").isNotNull(), F.lit(False))
    linked = stored.join(shared.where("n > 1").drop("n"), "digest", "left").withColumn("revisits", revisits)
    # The text writer stores bytes as they are and ends each entry with the byte that the members lack.
    linked.mapInArrow(_members(date), "entry binary").select(F.col("entry").cast("string")).write.option(
        "lineSep", "\0").option("maxRecordsPerFile", ENTRIES_PER_FILE).text(folder)


class Damaged(ValueError):
    """Bytes that are not a valid member or record."""


def _member(data: bytes, start: int) -> tuple[bytes, int, str]:
    """Unpack the gzip member at ``start``; returns its content, its end, and why it ends early, if it does."""
    unpacker, parts, at, view = zlib.decompressobj(31), [], start, memoryview(data)
    while not unpacker.eof:
        chunk = view[at: at + 65536]
        if not len(chunk):
            return b"".join(parts), at, "the member is cut off"
        before = unpacker.copy()
        try:
            parts.append(unpacker.decompress(chunk))
        except zlib.error as error:
            # Byte by byte, all that can be unpacked before the damage comes out.
            for i in range(len(chunk)):
                try:
                    parts.append(before.decompress(chunk[i: i + 1]))
                except zlib.error:
                    break
            return b"".join(parts), at + i, f"the member does not unpack: {error}"
        at += len(chunk)
    return b"".join(parts), at - len(unpacker.unused_data), ""


def _record(content: bytes, start: int, proven: bool = False) -> tuple[list[dict], int]:
    """Read the record at ``start``, check its length and digest; returns it and its end.

    With ``proven``, a record that no digest vouches for is refused.
    """
    size = content.find(b"\r\n\r\n", start)
    if not content.startswith(VERSION, start) or size < 0:
        raise Damaged("there is no record header")
    fields = dict(re.findall(r"(?m)^([\w-]+):[ \t]*(.*?)\r?$", content[start:size].decode("utf-8", "replace")))
    if not re.fullmatch("[0-9]+", fields.get("Content-Length", "")):
        raise Damaged("the record has no length")
    begin = size + 4
    end = begin + int(fields["Content-Length"])
    if content[end: end + 4] != b"\r\n\r\n":
        raise Damaged("the record's length is wrong")
    http, _, payload = content[begin:end].partition(b"\r\n\r\n")
    digest = fields.get("WARC-Payload-Digest", "").removeprefix("sha1:")
    kind = fields.get("WARC-Type", "")
    if kind == "response" and digest and hashlib.sha1(payload).hexdigest() != digest:
        raise Damaged("the payload does not match its digest")
    if proven and not (kind == "response" and digest):
        raise Damaged("no digest vouches for the record in a damaged member")
    length = re.search(rb"(?i)content-length: *(\d+)", http)
    page, refers = (re.search(r"urn:page:(\d+|-\d+)>", fields.get(f, "")) for f in ("WARC-Record-ID", "WARC-Refers-To"))
    return [{"page_id": int(page[1]) if page else None, "record_type": kind, "url": fields.get("WARC-Target-URI"),
             "refers_to": int(refers[1]) if refers else None, "payload_digest": digest,
             "payload_bytes": int(length[1]) if length else len(payload),
             "payload": None if kind == "revisit" else payload}], end + 4


def _next(data: bytes, marks: tuple[bytes, ...], after: int) -> int:
    """The first position beyond ``after`` where one of ``marks`` stands; the end of ``data`` without any."""
    return min((p for p in (data.find(mark, after + 1) for mark in marks) if p >= 0), default=len(data))


def _scan(data: bytes, marks: tuple[bytes, ...], read: Callable[[bytes, int], tuple[list[dict], int]]) -> Iterator[dict]:
    """What ``read`` finds from the start on, with its position and size; where it fails, the next mark is tried."""
    at, gap, reason = 0, None, ""
    while at < len(data):
        try:
            rows, end = read(data, at)
        except Damaged as error:
            if gap is None:
                gap, reason = at, str(error)
            at = _next(data, marks, at)
            continue
        if gap is not None:
            yield {"position": gap, "size": at - gap, "damage": reason}
            gap = None
        for row in rows:
            yield row | {"position": at, "size": end - at}
        at = end
    if gap is not None:
        yield {"position": gap, "size": len(data) - gap, "damage": reason}


def _member_or_record(data: bytes, start: int) -> tuple[list[dict], int]:
    """The records and gaps of the gzip member, or the plain record, at ``start``, and where they end."""
    if not data.startswith(MEMBER, start):
        return _record(data, start)
    content, end, reason = _member(data, start)
    broken = reason.startswith("the member does not unpack")
    rows = list(_scan(content, (VERSION,), lambda inner, at: _record(inner, at, proven=broken)))
    if content and all("damage" in row for row in rows) or reason and not content:
        raise Damaged(reason or rows[0]["damage"])
    if reason:
        end = _next(data, (MEMBER,), start)
        if "damage" not in rows[-1]:
            rows.append({"position": len(content), "size": 0, "damage": reason})
    return [row | {"inner_position": row["position"], "inner_size": row["size"]} for row in rows], end


def salvage(data: bytes) -> Iterator[dict]:
    """All valid records of an archive in order, and a row with ``damage`` for each gap between them.

    ``position`` and ``size`` tell where a plain record, a gap or a whole gzip member lies in the
    archive, and ``inner_position`` and ``inner_size`` where a record or gap lies in the unpacked member.
    """
    return _scan(data, (MEMBER, VERSION), _member_or_record)


def _salvaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields = [("archive", pa.string()), ("position", pa.int64()), ("size", pa.int64()),
              ("inner_position", pa.int64()), ("inner_size", pa.int64()), ("page_id", pa.int64()),
              ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()),
              ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
              ("damage", pa.string())]
    for batch in batches:
        for archive, content in zip(batch.column("path"), batch.column("content")):
            rows, held = [], 0
            for row in salvage(content.as_py()):
                rows.append(row | {"archive": archive.as_py()})
                held += len(row.get("payload") or b"")
                if held > 8 << 20 or len(rows) == 5000:
                    yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))


def read_archives(spark, folder: str) -> DataFrame:
    """Records and gaps of all archives in ``folder``.

    A gap has ``damage`` (why its first byte could not be read), its archive and its place there
    (see :func:`salvage`), and nulls elsewhere.  For a record, ``damage`` is null.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(_salvaged, RECORD_DDL)


def page_archives(spark, folder: str) -> DataFrame:
    """Archive all ``pages`` in the work folder and return the records read back; damage is an error here."""
    archives = scratch_path(spark, "archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), archives)
    return read_archives(spark, archives).where(
        "assert_true(damage is null, 'an archive just written is damaged') is null").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
