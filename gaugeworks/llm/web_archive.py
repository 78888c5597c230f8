"""WARC archives: written by Spark, read back even where they are damaged.

Pages with equal payloads are stored once; the others revisit that record.
The reader checks each record (version line, header, length, closing lines,
digest).  Where one fails it searches on for the next place that starts a
valid record or compressed member, goes on there, and reports the bytes
between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.interim import stored

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
MEMBER = b"\x1f\x8b\x08"
END = b"\r\n\r\n"
#: Compressed bytes unpacked at a time; what lies behind a member is not copied for it.
UNPACK_BYTES = 1 << 16
#: Largest payload in bytes and records of a file, by falling number; keeps files readable in one piece.
FILES = ((1 << 16, 4000), (1 << 21, 120), (1 << 31, 1))
#: Bitmaps of repeated payloads, and bits of each (fixed by the aggregate that makes them).
BITMAPS, BITMAP_BITS = 4096, 32768
#: Field for the size of the full payload, which a revisit record leaves out.
PAYLOAD_BYTES = "X-Payload-Bytes"


def payload_digest(payload):
    """Upper-case base32 SHA-1 of a column of text or bytes."""
    code = F.sha1(payload)
    # Ten hexadecimal digits are eight of base 32, which conv writes as 0-9A-V.
    parts = [F.lpad(F.upper(F.conv(F.substring(code, k, 10), 16, 32)), 8, "0") for k in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _repeated(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``digest`` and ``response`` of every payload that several pages share, stored."""
    alike = pages.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("n"))
    return stored(alike.where("n > 1").drop("n"), "payloads")


def _in_bitmap(pages: DataFrame, digests: DataFrame) -> DataFrame:
    """``pages`` with ``maybe``: false only if the page's digest is not in ``digests``.

    The bitmap takes 16 MB at most, however many digests there are; the more
    there are, the more other pages count as ``maybe`` too.
    """
    code = F.xxhash64("digest")
    number, bit = F.shiftright(code, 15).bitwiseAND(BITMAPS - 1), code.bitwiseAND(BITMAP_BITS - 1)
    maps = digests.groupBy(number.alias("number")).agg(F.bitmap_construct_agg(bit).alias("bitmap"))
    byte = F.conv(F.hex(F.substring("bitmap", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    mask = F.get(F.array(*(F.lit(1 << k) for k in range(8))), bit.bitwiseAND(7).cast("int"))
    is_set = byte.bitwiseAND(mask) != 0
    marked = pages.withColumn("number", number).join(F.broadcast(maps), "number", "left")
    return marked.withColumn("maybe", F.coalesce(is_set, F.lit(False))).drop("number", "bitmap")


def write_archives(pages: DataFrame, path: str, date: str, least_bytes: int = 0) -> None:
    """Write a record per page to WARC files in the new folder ``path``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; further columns are not
    read.  ``date`` is the records' WARC-Date.  Of pages with equal payloads
    of at least ``least_bytes``, the one with the largest page_id is the
    response and the others revisit it.  A null html is an empty payload, a
    null url leaves out the target.  Rows without page_id are left out;
    repeated rows are written each time.

    Repeated digests are found first, and only pages whose digest may be one
    of them are joined with them; all others are written where they are read.
    A payload that very many pages share is split by the skew join.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", payload.alias("payload")).where("page_id is not null")
    pages = pages.withColumns({"digest": payload_digest(F.col("payload")), "size": F.octet_length("payload")})
    largest = pages.agg(F.max("size")).first()[0] or 0
    repeated = _repeated(pages, least_bytes)
    marked = _in_bitmap(pages, repeated)
    joined = marked.where("maybe").join(repeated, "digest", "left")
    pages = marked.where("not maybe").withColumn("response", F.lit(None).cast("bigint")).unionByName(joined)
    records = _records(pages, date)
    above = -1
    for most, per_file in FILES:
        if largest > above:
            part = records.where((F.col("size") > above) & (F.col("size") <= most))
            part.select("value").write.mode("append").option("lineSep", "\n").option("maxRecordsPerFile", per_file).text(path)
        above = most


def _records(pages: DataFrame, date: str) -> DataFrame:
    """``size`` and the record, ``value``, of each page; ``response`` is null or the page with its payload."""
    revisit = F.coalesce((F.col("response") != F.col("page_id")), F.lit(False))
    body = F.when(revisit, "").otherwise(F.col("payload"))

    def line(name: str, value, when=None):
        text = F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
        return text if when is None else F.when(when, text).otherwise("")

    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), "page_id", F.lit(">"))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "%0A"), F.col("url").isNotNull()),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), "response", F.lit(">")), revisit),
        line("WARC-Profile", F.lit(PROFILE), revisit),
        line(PAYLOAD_BYTES, F.col("size").cast("string")),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.octet_length(body).cast("string")),
        F.lit("\r\n"),
        body,
        F.lit("\r\n\r"),  # the writer's line end closes the record
    )
    return pages.select("size", record.alias("value"))


@dataclass
class Record:
    """A record at byte ``offset``, or a gap there if ``problem`` says why."""

    offset: int
    length: int
    fields: dict[str, str] = field(default_factory=dict)
    payload: bytes = b""
    problem: str | None = None


def _number(text: str | None) -> int | None:
    """The value of a size field, or None if damage left no plain number."""
    return int(text) if text and re.fullmatch("[0-9]{1,18}", text) else None


def _record(data: bytes, at: int) -> Record:
    """The record that starts at ``at``; with a ``problem`` if it is not whole."""
    found = Record(at, 0)
    version = VERSION.match(data, at)
    stop = data.find(END, at) if version else -1
    if stop < 0:
        found.problem = "no record"
        return found
    for line in data[version.end() : stop].decode("utf-8", "replace").split("\r\n"):
        name, _, value = line.partition(":")
        found.fields[name.strip().lower()] = value.strip()
    size = _number(found.fields.get("content-length"))
    if size is None:
        found.problem = "no length"
        return found
    start, stop = stop + 4, stop + 4 + size
    found.payload, found.length = data[start:stop], stop + 4 - at
    if data[stop : stop + 4] != END:
        found.problem = "wrong length"
    digest = found.fields.get("warc-payload-digest", "")
    if found.fields.get("warc-type") == "response" and digest.startswith("sha1:"):
        if base64.b32encode(hashlib.sha1(found.payload).digest()).decode() != digest[5:]:
            found.problem = "wrong digest"
    return found


def _member(data: bytes, at: int) -> tuple[bytes, int] | None:
    """The content and end of the compressed member at ``at``, if it is whole."""
    unpack, parts = zlib.decompressobj(31), []
    for begin in range(at, len(data), UNPACK_BYTES):
        packed = data[begin : begin + UNPACK_BYTES]
        try:
            parts.append(unpack.decompress(packed))
        except zlib.error:
            return None
        if unpack.eof:
            return b"".join(parts), begin + len(packed) - len(unpack.unused_data)
    return None


def read_archive(data: bytes) -> Iterator[Record]:
    """All whole records of an archive, plain or compressed by record, and its gaps."""
    at, gap, why = 0, None, ""
    while at < len(data):
        if data.startswith(MEMBER, at) and (member := _member(data, at)):
            if gap is not None:
                yield Record(gap, at - gap, problem=why)
                gap = None
            for record in read_archive(member[0]):
                record.offset, record.length = at, member[1] - at
                yield record
            at = member[1]
            continue
        record = _record(data, at)
        if not record.problem:
            if gap is not None:
                yield Record(gap, at - gap, problem=why)
                gap = None
            at += record.length  # before the caller may change the record
            yield record
            continue
        if gap is None:
            gap, why = at, record.problem
        line = VERSION.search(data, at + 1)
        places = [p for p in (line.start() if line else -1, data.find(MEMBER, at + 1)) if p >= 0]
        at = min(places, default=len(data))
    if gap is not None:
        yield Record(gap, len(data) - gap, problem=why)


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """All records and gaps of the WARC files in the folder ``path``.

    Returns ``file``, ``offset``, ``length``, ``record_type``, ``record_id``,
    ``target``, ``refers_to``, ``payload_digest``, ``payload_bytes`` (of the
    full payload, also for revisits), ``payload`` (null for gaps, or without
    ``with_payload``) and ``problem`` (null for records; why a gap was left).
    """
    schema = "file string, offset bigint, length bigint, record_type string, record_id string, target string, refers_to string, payload_digest string, payload_bytes bigint, payload binary, problem string"
    names = [c.split()[0] for c in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows: list[tuple] = []
                for r in read_archive(content.as_buffer().to_pybytes()):
                    get = r.fields.get
                    full = _number(get(PAYLOAD_BYTES.lower()))
                    size = None if r.problem else len(r.payload) if full is None else full
                    digest = (get("warc-payload-digest") or "").removeprefix("sha1:") or None
                    payload = r.payload if with_payload and not r.problem else None
                    rows.append((name, r.offset, r.length, get("warc-type"), get("warc-record-id"), get("warc-target-uri"), get("warc-refers-to"), digest, size, payload, r.problem))
                    if len(rows) == 1000:
                        yield table(rows)
                        rows = []
                if rows:
                    yield table(rows)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 5, pa.int64(), pa.binary(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    return files.mapInArrow(read, schema)


def page_records(records: DataFrame) -> DataFrame:
    """The page of every record that :func:`write_archives` wrote, without gaps."""
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")
    return records.where("problem is null").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to")
    )
