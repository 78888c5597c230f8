"""Document fingerprints from the phrases that a dictionary coder would store.

A text is parsed as by Lempel and Ziv: each phrase is the longest one already
in the dictionary plus one more piece, and joins the dictionary.  Texts that
would compress well together share many phrases.  The fingerprint keeps the
smallest hashes of a text's phrases, from which the share of common phrases
of any two texts can be estimated.

Pieces are runs of up to four characters within a word, so white space
matters only as the end of a word.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hashes of a fingerprint, and bytes of each.
HASHES = 128
HASH_BYTES = 6
#: Phrases a dictionary holds; a fuller one is emptied, so that a very long text needs little memory.
DICTIONARY_PHRASES = 1 << 20
#: Characters cut into pieces at a time; a piece ends where such a section does.
SECTION_CHARS = 1 << 20

_SPACES = " \t\n\v\f\r"
_pieces = re.compile(r"[^\x20\x09-\x0D]{1,4}").findall
_NONE = np.zeros(0, np.uint64)


class Phrases:
    """The dictionary after part of a text, from which parsing can go on.

    A phrase is known by its hash alone, which is the hash of its last piece
    seeded with that of the phrase before.
    """

    def __init__(self, known: set[int] | None = None, phrase: int = 0, smallest: np.ndarray = _NONE):
        self.known, self.phrase, self.smallest = known or set(), phrase, smallest

    def copy(self) -> Phrases:
        return Phrases(self.known.copy(), self.phrase, self.smallest)

    def parse(self, text: str, start: int = 0) -> Phrases:
        """Go on with ``text`` from ``start``, which must not lie within a word."""
        digest, phrase = xxhash.xxh3_64_intdigest, self.phrase
        while start < len(text):
            stop = min(len(text), (start // SECTION_CHARS + 1) * SECTION_CHARS)
            known = self.known
            for piece in _pieces(text[start:stop]):
                phrase = digest(piece, phrase)
                if phrase not in known:
                    known.add(phrase)
                    phrase = 0
            if len(known) > DICTIONARY_PHRASES and stop % SECTION_CHARS == 0:
                self.smallest, self.known = self._smallest(), set()
            start = stop
        self.phrase = phrase
        return self

    def _smallest(self) -> np.ndarray:
        hashes = np.fromiter(self.known, np.uint64, len(self.known)) >> np.uint64(64 - 8 * HASH_BYTES)
        if len(hashes) > HASHES:
            hashes = np.partition(hashes, HASHES)[:HASHES]
        return np.unique(np.concatenate([self.smallest, hashes]))[:HASHES]

    def fingerprint(self) -> str:
        """The smallest hashes, rising, as base 64 of big-endian numbers."""
        packed = self._smallest().astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - HASH_BYTES :]
        return base64.b64encode(packed.tobytes()).decode()


def _hashes(fingerprint: str) -> np.ndarray:
    packed = np.frombuffer(base64.b64decode(fingerprint), np.uint8).reshape(-1, HASH_BYTES)
    return np.pad(packed, ((0, 0), (8 - HASH_BYTES, 0))).view(">u8").ravel().astype(np.uint64)


def likeness(one: str, other: str) -> float:
    """The estimated share of common phrases of two fingerprinted texts, 0 to 1.

    It is exact while both texts have no more phrases than a fingerprint
    holds hashes.  Two texts without words are alike.
    """
    a, b = _hashes(one), _hashes(other)
    union = np.union1d(a, b)[:HASHES]
    if not len(union):
        return 1.0
    return float((np.isin(union, a) & np.isin(union, b)).mean())


def phrase_fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every document.

    ``docs`` needs ``doc_id`` and ``text``; further columns are not read.
    Null and blank texts have an empty fingerprint; repeated rows stay.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Phrases().parse(text.as_py() or "").fingerprint() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], ["doc_id", "fingerprint"])

    return docs.select(*_columns()).mapInArrow(parse, "doc_id bigint, fingerprint string")


def _columns() -> list[Column]:
    return [F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")]


def in_runs(docs: DataFrame, runs: int) -> DataFrame:
    """Documents dealt out in runs of rising doc_id, each behind the one before it.

    Every task gets one run, sorted.  Its first row, marked ``guest``, is the
    document before the run; the first run starts with the last document of
    all.  So each document meets its neighbour while texts are shuffled once.
    """
    shares = [k / runs for k in range(1, runs)]
    edges = docs.select(F.max("doc_id").alias("last"), F.percentile_approx("doc_id", shares or [1.0], 100 * runs).alias("inner")).first()
    ends = np.unique([*(edges.inner or []), edges.last] if edges.last is not None else [0])

    @F.pandas_udf("array<int>")
    def places(ids: pd.Series) -> pd.Series:
        run = np.searchsorted(ends, ids)
        closes = ends[run] == ids
        return pd.Series([[r, (r + 1) % len(ends)] if c else [r] for r, c in zip(run.tolist(), closes, strict=True)])

    dealt = docs.select("*", F.posexplode(places("doc_id")).alias("guest", "run"))
    return dealt.repartitionById(len(ends), "run").sortWithinPartitions("run", F.desc("guest"), "doc_id", F.xxhash64("text"))


def edit_likeness(docs: DataFrame) -> DataFrame:
    """How far fingerprints tell an edited copy from another document.

    The edited copy of a document has its last third replaced by the start of
    the next document, by falling doc_id (after the last one, the first).
    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` (likeness of the document and its
    edited copy) and ``near_next`` (of the document and the next one).

    ``docs`` needs ``doc_id`` and ``text``; further columns are not read.  A
    null text counts as empty.  Rows without doc_id have no place in the
    order and are left out.  Repeated rows stay, next to each other; a single
    document is its own next one.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        following, its_print = "", ""
        for batch in batches:
            rows = []
            for doc_id, value, guest in zip(*batch.columns, strict=True):
                text = value.as_py()
                if guest.as_py():
                    following, its_print = text, Phrases().parse(text).fingerprint()
                    continue
                kept = len(text) - len(text) // 3
                edited = text[:kept] + following[: len(text) - kept]
                # Both are parsed alike up to the last word that begins before the edit.
                same = 1 + max(text.rfind(c, 0, kept) for c in _SPACES)
                phrases = Phrases().parse(text[:same])
                own, other = phrases.copy().parse(text, same).fingerprint(), phrases.parse(edited, same).fingerprint()
                digest = hashlib.sha256(edited.encode()).hexdigest()
                rows.append((doc_id.as_py(), len(text), digest, own, other, likeness(own, other), likeness(own, its_print)))
                following, its_print = text, own
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    docs = docs.select(*_columns()).where("doc_id is not null")
    runs = in_runs(docs, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    schema = "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return runs.select("doc_id", "text", "guest").mapInArrow(compare, schema)
