"""Token counts of whole texts, huge ones in overlapping chunks.

A huge text is encoded in chunks that overlap.  Where two neighbouring
chunks both start a token at a blank with text behind it, that place is a
token boundary of the whole text, whatever stands on either side; the counts
are spliced there.  An overlap without such a place is widened.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.llm.encoding import Encoder, encoder

ROWS_AT_ONCE = 1000


class ChunkCounter:
    """Counts the tokens of texts without encoding any whole huge text at once."""

    def __init__(self, tokens: Encoder, chunk_bytes: int, overlap_bytes: int):
        self.tokens, self.chunk, self.overlap = tokens, chunk_bytes, overlap_bytes
        known = tokens.bytes_of
        self.lengths = np.array([len(known.get(i, b"")) for i in range(max(known, default=0) + 1)])
        self.led = np.array([len(t := known.get(i, b"")) > 1 and t[:1] == b" " and not t[1:].decode("utf-8", "replace")[:1].isspace() for i in range(len(self.lengths))])

    def _boundaries(self, data: bytes, start: int, stop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Offsets in ``data`` where the chunk's tokens start, and which of them are stable."""
        ids = np.frombuffer(self.tokens.encode([data[start:stop].decode()])[0], "<u4")
        starts = start + np.concatenate([np.zeros(1, np.int64), np.cumsum(self.lengths[ids])[:-1]]) if len(ids) else ids.astype(np.int64)
        return starts, starts[self.led[ids]], ids

    def count(self, text: str) -> int:
        data = text.encode()
        if self.tokens.kind != "led" or len(data) <= self.chunk + self.overlap:
            return len(self.tokens.encode([text])[0]) // 4

        def place(at: int) -> int:  # no chunk starts or ends inside a character
            while at < len(data) and data[at] & 0xC0 == 0x80:
                at += 1
            return min(at, len(data))

        total, start, spliced, overlap = 0, 0, 0, self.overlap
        starts, stable, _ = self._boundaries(data, 0, place(self.chunk + overlap))
        while True:
            follow, stop = place(start + self.chunk), place(start + self.chunk + overlap)
            if stop == len(data):
                return total + int(np.count_nonzero(starts >= spliced))
            next_starts, next_stable, _ = self._boundaries(data, follow, place(follow + self.chunk + self.overlap))
            common = np.intersect1d(stable[stable > max(follow, spliced)], next_stable, assume_unique=True)
            if not len(common):
                overlap *= 2
                starts, stable, _ = self._boundaries(data, start, place(start + self.chunk + overlap))
                continue
            total += int(np.count_nonzero((starts >= spliced) & (starts < common[0])))
            start, spliced, overlap, starts, stable = follow, int(common[0]), self.overlap, next_starts, next_stable


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 512, chunk_bytes: int = 1 << 15, overlap_bytes: int = 512) -> DataFrame:
    """Tokens of every document by the tokenizer file at path ``tokenizer``.

    ``docs`` needs ``doc_id`` and ``text``; further columns are not read.
    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens), one row per input row, repeated rows
    included.  A null text counts as empty: no bytes, no tokens.  Texts are
    never cut short; one longer than ``chunk_bytes`` is counted in chunks.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = ChunkCounter(encoder(tokenizer), chunk_bytes, overlap_bytes)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                texts = pc.fill_null(part.column(1), "")
                n = pa.array([counter.count(t) for t in texts.to_pylist()], pa.int64())
                size = pc.binary_length(texts).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), size, n, pc.greater(n, limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean")
