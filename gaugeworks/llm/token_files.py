"""Token files: the ids of all documents end to end, with compact boundaries.

A file is a run of blocks.  Each block holds::

    "TOKB"      4 bytes
    head        part number, block number in the part, documents, of these
                without doc_id, first doc_id, bytes of an id, and the lengths
                of the next three fields
    doc_ids     Elias-Fano code of the doc_ids less the first
    boundaries  Elias-Fano code of where each document starts, then the end
    ids         little-endian unsigned integers of 2 or 4 bytes
    "\\n"        1 byte

Parts follow each other in ascending doc_id order, and so do the blocks of a
part and the documents of a block, so the files form one long id array.
Spark's text writer stores each block as one line.  Its commit protocol
keeps the files of lost or repeated tasks out of the result, on any file
system that Spark can write.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeworks.llm import elias_fano
from gaugeworks.llm.encoding import encoder
from gaugeworks.interim import stored

MAGIC = b"TOKB"
_HEAD = struct.Struct("<4sIIIIqBQQQ")
#: Documents of a block; also bounded by bytes, so that blocks stay small.
BLOCK_ROWS = 2000
BLOCK_BYTES = 8 << 20


def write_block(part: int, number: int, doc_ids: list[int | None], ids: list[bytes]) -> bytes:
    """One block without its closing line end; ``doc_ids`` ascend, nulls first."""
    known = np.array([d for d in doc_ids if d is not None], np.int64)
    first = int(known[0]) if len(known) else 0
    ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
    flat = np.frombuffer(b"".join(ids), "<u4")
    wide = 4 if len(flat) and int(flat.max()) > 0xFFFF else 2
    fields = [elias_fano.encode(known - first), elias_fano.encode(ends), flat.astype(f"<u{wide}").tobytes()]
    head = _HEAD.pack(MAGIC, part, number, len(ids), len(ids) - len(known), first, wide, *map(len, fields))
    return b"".join([head, *fields])


class Block:
    """A block read from a file's content at offset ``at``."""

    def __init__(self, content: bytes, at: int = 0):
        magic, self.part, self.number, self.n, self.nulls, self.first, wide, *sizes = _HEAD.unpack_from(content, at)
        if magic != MAGIC:
            raise ValueError(f"no token block at byte {at}")
        a = at + _HEAD.size
        b, c = a + sizes[0], a + sizes[0] + sizes[1]
        self.doc_ids = elias_fano.EliasFano(content[a:b])
        self.boundaries = elias_fano.EliasFano(content[b:c])
        self.ids = np.frombuffer(content, f"<u{wide}", sizes[2] // wide, c)
        self.end = c + sizes[2] + 1

    def document(self, k: int) -> np.ndarray:
        """The ids of the k-th document, found through the boundaries alone."""
        return self.ids[self.boundaries.select(k) : self.boundaries.select(k + 1)]


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int) -> None:
    """Write the ids of all documents, in ascending doc_id order, to ``path``.

    ``docs`` needs ``doc_id`` and ``text``; further columns are not read.
    Every document ends with ``end_id``; a null text counts as empty and has
    only that.  Rows without doc_id come first; repeated doc_ids stay, next
    to each other.  An empty table gives a folder without blocks.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part, number, last = encoder(tokenizer), TaskContext.get().partitionId(), 0, end_id.to_bytes(4, "little")
        keys: list[int | None] = []
        held: list[bytes] = []

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([write_block(part, number, keys, held)], pa.binary())], ["block"])

        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                rows = batch.slice(at, BLOCK_ROWS)
                for key, ids in zip(rows.column(0).to_pylist(), tokens.encode([t or "" for t in rows.column(1).to_pylist()]), strict=True):
                    keys.append(key)
                    held.append(ids + last)
                if len(keys) >= BLOCK_ROWS or sum(map(len, held)) >= BLOCK_BYTES:
                    yield flush()
                    number, keys, held = number + 1, [], []
        if keys:
            yield flush()

    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, "block binary").select(F.col("block").cast("string").alias("value")).write.option("lineSep", "\n").option(
        "maxRecordsPerFile", 16
    ).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the token files at ``path``.

    Returns ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` of the ids as little-endian unsigned
    32-bit integers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                data, at = content.as_buffer().to_pybytes(), 0
                while at < len(data):
                    block = Block(data, at)
                    at, bounds = block.end, block.boundaries.all()
                    ids = block.ids.astype("<u4")
                    crc = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
                    keys = [None] * block.nulls + (block.doc_ids.all() + block.first).tolist()
                    columns = [
                        pa.array([block.part] * block.n, pa.int32()),
                        pa.array([block.number] * block.n, pa.int32()),
                        pa.array(keys, pa.int64()),
                        pa.array(bounds[:-1], pa.int64()),
                        pa.array(np.diff(bounds), pa.int64()),
                        pa.array(crc, pa.int64()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["part", "number", "doc_id", "inside", "n_tokens", "ids_crc32"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    rows = stored(
        files.mapInArrow(documents, "part int, number int, doc_id bigint, inside bigint, n_tokens bigint, ids_crc32 bigint"), "token-rows"
    )
    sizes = rows.groupBy("part", "number").agg(F.sum("n_tokens").alias("size"))
    before = lambda order: F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # Only the parts, one per task that wrote, are ordered in one place.
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size")).select("part", before(Window.orderBy("part")).alias("earlier"))
    blocks = sizes.select("part", "number", before(Window.partitionBy("part").orderBy("number")).alias("before"))
    starts = blocks.join(parts, "part").select("part", "number", (F.col("earlier") + F.col("before")).alias("before"))
    return rows.join(starts, ["part", "number"]).select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
