"""BPE encoding and decoding, with long unsplit text encoded as a tree.

A text is split where its tokenizer always splits.  What stays unsplit and
is long (a run of letters, digits, signs or blanks) is halved until the
parts are short; the parts of a batch are encoded together.  Two encoded
halves are then joined: a window around the join is encoded anew and grows
until its first and last token are also the halves' own.  Every pair of
neighbouring tokens then stands in some exact encoding, which makes the
whole the exact encoding.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.llm.encoding import Encoder, encoder

ROWS_AT_ONCE = 500


class TreeEncoder:
    """Encodes and decodes whole texts; ``leaf_chars`` is the longest unsplit
    text that is encoded in one go."""

    def __init__(self, tokens: Encoder, leaf_chars: int = 64):
        self.tokens, self.leaf = tokens, leaf_chars
        self.long = re.compile(rf"\S{{{leaf_chars + 1},}}|\s{{{leaf_chars + 1},}}")
        self.special = re.compile("(" + "|".join(map(re.escape, tokens.special)) + ")") if tokens.special else None

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [memoryview(x).cast("I").tolist() for x in self.tokens.encode(texts)]

    def unsplit(self, text: str) -> list[str]:
        """The parts that the tokenizer merges each on its own."""
        parts = []
        for piece in self.special.split(text) if self.special else [text]:
            if piece in self.tokens.special:
                parts.append(piece)
            elif piece:
                parts += [piece[a:b] for _, (a, b) in self.tokens.tokenizer.pre_tokenizer.pre_tokenize_str(piece)]
        return parts

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The ids of the joined texts of two encoded halves."""
        size = 1
        while True:
            a, b = max(0, len(left) - size), min(len(right), size)
            window = b"".join(map(self.tokens.bytes_of.__getitem__, left[a:] + right[:b]))
            whole = a == 0 and b == len(right)
            try:
                ids = self._ids([window.decode()])[0]
            except UnicodeDecodeError:  # a token may end inside a character
                ids = []
            if whole or ids and (a == 0 or ids[0] == left[a]) and (b == len(right) or ids[-1] == right[b - 1]) and len(ids) > 1:
                return left[:a] + ids + right[b:]
            size *= 2

    def tree(self, texts: list[str]) -> list[list[int]]:
        """Encode long unsplit texts: all leaves together, then level by level."""
        cut = [[t[k : k + self.leaf] for k in range(0, len(t), self.leaf)] for t in texts]
        leaves = iter(self._ids([leaf for leaves in cut for leaf in leaves]))
        found = []
        for parts in cut:
            level = [next(leaves) for _ in parts]
            while len(level) > 1:
                joined = [self.join(a, b) for a, b in zip(level[::2], level[1::2], strict=False)]
                level = joined + level[len(level) - len(level) % 2 :]
            found.append(level[0])
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit bytes."""
        deep = [k for k, t in enumerate(texts) if self.tokens.kind == "led" and self.long.search(t)]
        found = self.tokens.encode([t if k not in set(deep) else "" for k, t in enumerate(texts)] if deep else texts)
        for k in deep:
            parts = self.unsplit(texts[k])
            long = [p for p in parts if len(p) > self.leaf and p not in self.tokens.special]
            trees = iter(self.tree(long))
            short = iter(self.tokens.encode([p for p in parts if len(p) <= self.leaf or p in self.tokens.special]))
            found[k] = b"".join(
                b"".join(i.to_bytes(4, "little") for i in next(trees)) if len(p) > self.leaf and p not in self.tokens.special else next(short)
                for p in parts
            )
        return found

    def decode(self, ids: bytes) -> str:
        """The text of packed ids, special tokens included."""
        numbers = memoryview(ids).cast("I").tolist()
        if self.tokens.kind != "led":
            return self.tokens.tokenizer.decode(numbers, skip_special_tokens=False)
        return b"".join(map(self.tokens.bytes_of.__getitem__, numbers)).decode("utf-8", "replace")


def encode_decode(docs: DataFrame, tokenizer: str, leaf_chars: int = 64) -> DataFrame:
    """Every document with its ids and the text they decode to.

    ``docs`` needs ``text``; all its columns stay, so they must not be named
    ``token_ids`` (packed little-endian unsigned 32-bit ids) or
    ``decoded_text``, which are added, replacing columns of these names.  A
    null text counts as empty and has no ids.  Repeated rows stay.
    """

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = TreeEncoder(encoder(tokenizer), leaf_chars)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                ids = tree.encode([t or "" for t in part.column("text").to_pylist()])
                text = pa.array(map(tree.decode, ids), pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.binary()), text], [*part.schema.names, "token_ids", "decoded_text"])

    docs = docs.drop("token_ids", "decoded_text").withColumn("text", F.col("text").cast("string"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(both, f"{schema}, token_ids binary, decoded_text string")


def encoding_digests(docs: DataFrame, tokenizer: str, leaf_chars: int = 64) -> DataFrame:
    """Digests of what :func:`encode_decode` gives, without moving the ids.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = TreeEncoder(encoder(tokenizer), leaf_chars)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                ids = tree.encode([t or "" for t in part.column(1).to_pylist()])
                columns = [
                    part.column(0),
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                    pa.array([hashlib.sha256(tree.decode(x).encode()).hexdigest() for x in ids], pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
