"""Fill-in-the-middle training texts, cut and rearranged as piece tables.

A piece table is a list of descriptors (buffer, start, stop) over buffers
that never change: the text's bytes and the sentinels.  Cutting a document
splits descriptors, arranging it permutes them, and the inverse permutation
restores it.  Digests run over the pieces one after another, so a rearranged
text need not exist to be hashed.

Cuts fall between units: a word with the white space before it, or the white
space that ends a text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.llm.words import WINDOW_BYTES, text_bytes

SENTINELS = (b"<P>", b"<S>", b"<M>")
#: The pieces of a cut document: the three sentinels, then prefix, middle and suffix.
_P, _S, _M, PREFIX, MIDDLE, SUFFIX = range(6)
#: How each form puts them together.
ORDERS = {"psm": (_P, PREFIX, _S, SUFFIX, _M, MIDDLE), "spm": (_S, SUFFIX, _P, PREFIX, _M, MIDDLE)}
#: Text handed on at a time.
_BATCH_BYTES = 32 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


@dataclass(frozen=True)
class Piece:
    """Bytes ``start`` to ``stop`` of a buffer."""

    buffer: memoryview
    start: int
    stop: int

    def split(self, *at: int) -> list[Piece]:
        """The pieces between ascending places of the buffer."""
        edges = [self.start, *at, self.stop]
        return [Piece(self.buffer, a, b) for a, b in zip(edges[:-1], edges[1:], strict=True)]

    def bytes(self) -> memoryview:
        return self.buffer[self.start : self.stop]


def sha256(pieces: list[Piece]) -> str:
    """Hexadecimal digest of the pieces' bytes end to end."""
    digest = hashlib.sha256()
    for piece in pieces:
        digest.update(piece.bytes())
    return digest.hexdigest()


def characters(piece: Piece) -> int:
    """Code points of a piece of UTF-8."""
    data = np.frombuffer(piece.bytes(), np.uint8)
    return sum(int(((data[a : a + WINDOW_BYTES] & 0xC0) != 0x80).sum()) for a in range(0, len(data), WINDOW_BYTES))


class Units:
    """Where the units of a text end; counted window by window."""

    def __init__(self, text: bytes):
        self.data = np.frombuffer(text, np.uint8)
        self.words = np.cumsum([0, *(len(self._ends(a)) for a in range(0, len(self.data), WINDOW_BYTES))])
        self.n = int(self.words[-1]) + bool(len(self.data) and _SPACE[self.data[-1]])

    def _ends(self, begin: int) -> np.ndarray:
        """Ends of the words whose last byte lies in the window at ``begin``."""
        space = _SPACE[self.data[begin : begin + WINDOW_BYTES + 1]]
        if begin + WINDOW_BYTES >= len(self.data):
            space = np.append(space, True)
        return begin + 1 + np.flatnonzero(~space[:-1] & space[1:])

    def end(self, k: int) -> int:
        """The byte behind the first ``k`` units."""
        if k in (0, self.n):
            return len(self.data) if k else 0
        window = int(np.searchsorted(self.words, k)) - 1
        return int(self._ends(window * WINDOW_BYTES)[k - self.words[window] - 1])


def draws(doc_id: int | None, seed: int) -> tuple[int, ...]:
    """Four numbers below 2^32 that depend on the seed and the document alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[k : k + 4], "big") for k in range(0, 16, 4))


def arrange(text: bytes, doc_id: int | None, seed: int, percent: int, spm_percent: int) -> tuple[int, str, list[Piece], list[Piece]]:
    """Units, form, pieces in the order of the output, and prefix, middle and suffix (none if plain)."""
    whole, units = Piece(memoryview(text), 0, len(text)), Units(text)
    first, second, chosen, form = draws(doc_id, seed)
    if not text or any(s in text for s in SENTINELS) or chosen % 100 >= percent:
        return units.n, "plain", [whole], []
    parts = whole.split(*map(units.end, sorted((first % (units.n + 1), second % (units.n + 1)))))
    pieces = [*(Piece(memoryview(s), 0, len(s)) for s in SENTINELS), *parts]
    name = "spm" if form % 100 < spm_percent else "psm"
    return units.n, name, [pieces[k] for k in ORDERS[name]], parts


def restore(output: bytes, form: str) -> list[Piece]:
    """The pieces of the original text in an arranged one.

    The sentinels, each of which the output holds once, split it into the
    pieces of its form; the inverse permutation puts them back in order.
    """
    whole = Piece(memoryview(output), 0, len(output))
    if form == "plain":
        return [whole]
    places = [(output.index(SENTINELS[k]), len(SENTINELS[k])) for k in ORDERS[form] if k < PREFIX]
    pieces = whole.split(*(edge for at, size in places for edge in (at, at + size)))[1:]
    return [pieces[k] for k in np.argsort(ORDERS[form])[PREFIX:]]


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, spm_percent: int = 80, with_text: bool = True) -> DataFrame:
    """Documents rearranged so that a model learns to fill in their middle.

    ``docs`` needs ``doc_id`` and ``text``; further columns are not read.
    About ``percent`` of the documents are cut in three at random units;
    ``spm_percent`` of these take the form ``<S>suffix<P>prefix<M>middle``,
    the others ``<P>prefix<S>suffix<M>middle``.  The choice depends on
    ``seed`` and doc_id alone.  All other documents stay ``plain``, as do
    empty ones, null ones (which count as empty) and those that hold a
    sentinel.  Rows without doc_id are treated alike; repeated rows stay.

    Returns ``doc_id``, ``n`` (units), ``form``, ``prefix_chars`` and
    ``middle_chars`` (null if plain), ``output`` (null without
    ``with_text``), ``output_sha256`` and ``restored_sha256``, the digest of
    the text that :func:`restore` finds in the output.
    """
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256", "restored_sha256"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            rows, size = [], 0
            for doc_id, a, b in zip(batch.column(0).to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                n, form, pieces, parts = arrange(data[a:b].tobytes(), doc_id, seed, percent, spm_percent)
                output = b"".join(p.bytes() for p in pieces)
                chars = [characters(p) for p in parts[:2]] or [None, None]
                restored = sha256(restore(output, form))
                rows.append((doc_id, n, form, *chars, output.decode() if with_text else None, sha256(pieces), restored))
                size += len(output) if with_text else 1000
                if size >= _BATCH_BYTES:
                    yield table(rows)
                    rows, size = [], 0
            if rows:
                yield table(rows)

    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string, output_sha256 string, restored_sha256 string"
    return docs.mapInArrow(cut, schema)
