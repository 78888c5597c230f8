"""Quality rules: plain counts per text, and a classifier fitted to labelled rows.

The classifier is a logistic regression on hashed word and character
n-grams.  A text's features are the shares of its n-grams in each hash
bucket, so its score is a mean of bucket weights: no feature vector is built
to score a text.  Scores are calibrated into probabilities on rows kept out
of the fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.llm.sampling import with_sampled_ids
from gaugeworks.llm.words import prefix_sums, text_bytes, window_hashes, word_hashes

ROWS_AT_ONCE = 500
#: Hash buckets of each kind of n-gram.
BUCKETS = 2048
#: Words whose share in repeated windows of this many words is measured.
REPEAT_WORDS = 5
BLANKS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"

_LETTER = np.zeros(256)  # 1 for the first byte of a character inside words
_LETTER[[b for b in range(256) if b & 0xC0 != 0x80 and chr(b) not in BLANKS]] = 1
_SYMBOL = np.zeros(256)
_SYMBOL[[ord(c) for c in SYMBOLS]] = 1


def _char_buckets(part: np.ndarray) -> np.ndarray:
    """The bucket of the three bytes from each position."""
    a = part.astype(np.uint32)
    return ((a[:-2] * np.uint32(0x9E3779B1) + a[1:-1] * np.uint32(0x85EBCA77) + a[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(21)).astype(np.int64)


def _word_buckets(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of single words and of pairs of neighbouring words."""
    return (words >> np.uint64(53)).astype(np.int64), (window_hashes(words, 2) >> np.uint64(53)).astype(np.int64)


@dataclass
class QualityModel:
    """Bucket weights for characters, words and word pairs; probability of good quality."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def probability(self, score: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (score + self.bias) + self.shift, -50, 50)))


def _spans(offsets: np.ndarray) -> np.ndarray:
    """Start and end of each text's windows of three bytes, as one ascending list."""
    return np.stack([offsets[:-1], np.maximum(offsets[:-1], offsets[1:] - 2)], axis=1).ravel()


def scores(texts: pa.Array, model: QualityModel, words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The probability that each text is of good quality."""
    data, offsets = text_bytes(texts)
    at = _spans(offsets)
    chars = np.diff(prefix_sums(data, at, lambda part: model.weights[0][_char_buckets(part)]).reshape(-1, 2))[:, 0]
    total = chars / np.maximum(1, at[1::2] - at[::2])
    one, two = _word_buckets(words)
    for buckets, weights, cut in ((one, model.weights[1], 0), (two, model.weights[2], 1)):
        sums = np.concatenate([np.zeros(1), np.cumsum(weights[buckets])])
        start, stop = np.minimum(first[:-1], len(buckets)), np.maximum(first[:-1], first[1:] - cut)
        stop = np.maximum(start, np.minimum(stop, len(buckets)))
        total += (sums[stop] - sums[start]) / np.maximum(1, stop - start)
    return model.probability(total)


def features(texts: pa.Array) -> np.ndarray:
    """The n-gram shares of each text, for fitting."""
    words, first = word_hashes(texts, False)
    data, offsets = text_bytes(texts)
    one, two = _word_buckets(words)
    rows = np.zeros((len(texts), 3, BUCKETS), np.float32)
    for k, (a, b, c, d) in enumerate(zip(offsets[:-1], offsets[1:], first[:-1], first[1:], strict=True)):
        for j, buckets in enumerate((_char_buckets(data[a:b]) if b - a > 2 else one[:0], one[c:d], two[c : max(c, d - 1)])):
            if len(buckets):
                rows[k, j] = np.bincount(buckets, minlength=BUCKETS) / len(buckets)
    return rows


def _descend(x: np.ndarray, y: np.ndarray, penalty: float, turns: int) -> tuple[np.ndarray, float]:
    """Logistic regression by accelerated gradient steps."""
    w = ahead = np.zeros(x.shape[1] + 1, np.float32)
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    norm = np.ones(len(x), np.float32)
    weight = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum())).astype(np.float32)
    v = np.full(x.shape[1], x.shape[1] ** -0.5, np.float32)
    for _ in range(12):  # the largest curvature sets the step
        v = x.T @ (weight * norm * (x @ v))
        top = float(np.linalg.norm(v))
        v /= top
    for t in range(turns):
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30)))
        new = ahead - (x.T @ (weight * (p - y)) + penalty * ahead) / (top / 4 + penalty)
        ahead, w = new + t / (t + 3) * (new - w), new
    return w[:-1], float(w[-1])


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 2500) -> QualityModel | None:
    """Fit to at most ``sample_rows`` labelled rows (the only bound; rows are
    picked by the hash of their doc_id).

    ``labels`` needs ``doc_id`` and ``quality`` (1 good, 0 bad).  Without rows
    of both kinds there is no model.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                rows = [x.astype(np.float16).tobytes() for x in features(part.column(1))]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array(rows, pa.binary())], ["doc_id", "good", "shares"])

    marked = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("good"))
    few = with_sampled_ids(docs.select("doc_id", "text"), marked, sample_rows)
    rows = few.mapInArrow(describe, "doc_id bigint, good int, shares binary").toArrow().sort_by("doc_id")
    y = rows["good"].to_numpy().astype(np.float32)
    if len(np.unique(y)) < 2:
        return None
    x = np.frombuffer(b"".join(rows["shares"].to_pylist()), np.float16).reshape(len(y), -1).astype(np.float32)
    scale = np.maximum(x.std(axis=0), 1e-3)
    x /= scale
    out = np.arange(len(y)) % 4 == 3
    if len(np.unique(y[out])) < 2 or len(np.unique(y[~out])) < 2:
        out[:] = False
    w, bias = _descend(x[~out], y[~out], 1e-3, 200)
    held = out if out.any() else ~out
    score = x[held] @ w + bias
    slope, shift = _descend((score / max(1e-6, score.std()))[:, None], y[held], 1e-3, 300)
    weights = (w / scale).reshape(3, BUCKETS).astype(np.float64)
    return QualityModel(weights, bias, float(slope[0]) / max(1e-6, float(score.std())), shift)


def measure(texts: pa.Array, model: QualityModel | None, least_probability: float) -> dict[str, np.ndarray]:
    """All counts and both verdicts for a batch of texts."""
    words, first = word_hashes(texts, False)
    runs = window_hashes(words, REPEAT_WORDS)
    data, offsets = text_bytes(texts)
    lines, repeated = [], []
    for text, a, b in zip(texts.to_pylist(), first[:-1].tolist(), first[1:].tolist(), strict=True):
        filled = [x for x in (text or "").split("\n") if x.strip(BLANKS)]
        lines.append(len(filled) - len(set(filled)))
        own = runs[a : max(a, b - REPEAT_WORDS + 1)]
        order = np.sort(own)
        twice = order[1:][order[1:] == order[:-1]]
        if len(twice):
            steps = np.zeros(b - a + 1, np.int64)
            hits = np.flatnonzero(np.isin(own, twice))
            np.add.at(steps, hits, 1)
            np.add.at(steps, hits + REPEAT_WORDS, -1)
            repeated.append(int(np.count_nonzero(np.cumsum(steps) > 0)))
        else:
            repeated.append(0)
    n, repeated = np.diff(first), np.array(repeated, np.int64)
    failed = (n < 10) | (100 * repeated > 20 * n)
    good = scores(texts, model, words, first) if model else np.ones(len(n))
    return {
        "n_words": n,
        "word_chars": np.diff(prefix_sums(data, offsets, lambda part: _LETTER[part[:-2]])).astype(np.int64),
        "n_symbols": np.diff(prefix_sums(data, offsets, lambda part: _SYMBOL[part[:-2]])).astype(np.int64),
        "n_dup_lines": np.array(lines, np.int64),
        "n_repeat_words": repeated,
        "base_failed": failed,
        "quality": good,
        "kept": ~failed & (good >= least_probability),
    }


def quality_rules(docs: DataFrame, model: QualityModel | None, least_probability: float = 0.2) -> DataFrame:
    """Every document with its counts, probability of good quality and verdict.

    ``docs`` needs ``text``; its other columns stay, except those named like
    an added one.  Added are ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in runs of five found twice or more),
    ``base_failed`` (under 10 words, or over a fifth of them repeated),
    ``quality`` and ``kept`` (not failed, and likely good enough).  A null or
    empty text has no words and fails.  Without a model every text that the
    plain rules pass is kept.  Repeated rows get equal results.
    """
    added = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, quality double, kept boolean"

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                found = measure(part.column("text"), model, least_probability)
                yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, found.values())], [*part.schema.names, *found])

    docs = docs.drop(*(x.split()[0] for x in added.split(", "))).withColumn("text", F.col("text").cast("string"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(judge, f"{schema}, {added}")
