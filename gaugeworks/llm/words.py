"""Word and shingle hashes of whole Arrow batches of text.

A word is a run of characters other than the blank and U+0009-U+000D.
Those are single bytes in UTF-8, so words are found on the raw bytes of a
batch with numpy, without a Python string per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; keeps the working arrays of a very long text small.
WINDOW_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_LOWER = np.arange(256)
_LOWER[ord("A") : ord("Z") + 1] += 32

_RNG = np.random.default_rng(20240501)
_BYTE_VALUES = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n, base)]))


_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_TABLES = {"up": _powers(_BASE, WINDOW_BYTES), "down": _powers(_INVERSE, WINDOW_BYTES)}


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n < len(_TABLES["up"]):
        return _TABLES["up"], _TABLES["down"]
    return _powers(_BASE, n), _powers(_INVERSE, n)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text starts (nulls are empty)."""
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    start, n = texts.offset, len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[start : start + n + 1] if n else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8) if offsets[-1] else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of each text's first word.

    With ``fold_case``, A-Z count as a-z.  The second array has one entry
    more than there are texts.
    """
    data, offsets = text_bytes(texts)
    values = _BYTE_VALUES[_LOWER] if fold_case else _BYTE_VALUES
    firsts, hashes, begin = [], [], 0
    while begin < len(data):
        end = min(begin + WINDOW_BYTES, len(data))
        while end < len(data):  # no window ends inside a word
            gap = _IS_SPACE[data[end : end + WINDOW_BYTES]]
            if gap.any():
                end += int(gap.argmax())
                break
            end = min(end + WINDOW_BYTES, len(data))
        part = data[begin:end]
        inside = ~_IS_SPACE[part]
        cuts = offsets[np.searchsorted(offsets, begin) : np.searchsorted(offsets, end)] - begin
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        starts[cuts] = inside[cuts]
        stops = inside.copy()
        stops[:-1] &= ~inside[1:]
        before = cuts[cuts > 0] - 1
        stops[before] = inside[before]
        starts, stops = np.flatnonzero(starts), np.flatnonzero(stops) + 1
        up, down = _tables(len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values[part] * up[: len(part)], out=sums[1:])
        hashes.append(mix((sums[stops] - sums[starts]) * down[starts] + (stops - starts).astype(np.uint64)))
        firsts.append(starts + begin)
        begin = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(firsts), offsets)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` words; runs may cross texts."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _BASE + words[k : k + n]
    return mix(total)


def shingle_sets(texts: pa.Array, size: int = 5) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its ``size``-word shingles.

    A text of fewer words has its whole sequence as its one shingle; one
    without words, or a null, has none.  A-Z count as a-z.
    """
    words, first = word_hashes(texts, True)
    runs = window_hashes(words, size)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= size:
            sets.append(np.unique(runs[a : b - size + 1]))
        else:
            sets.append(window_hashes(words[a:b], b - a) + np.uint64(b - a) if b > a else runs[:0])
    return sets


def prefix_sums(data: np.ndarray, at: np.ndarray, value) -> np.ndarray:
    """Sum of ``value`` over all positions before each of ``at`` (ascending).

    ``value(part)`` gives a number for each byte of ``part`` but the last two,
    which it may look ahead to.  Works window by window, so a very long text
    needs no more memory than a short one.
    """
    found, before = np.zeros(len(at)), 0.0
    padded = np.concatenate([data, np.zeros(2, np.uint8)])
    for begin in range(0, len(data) + 1, WINDOW_BYTES):
        part = padded[begin : begin + WINDOW_BYTES + 2]
        sums = np.concatenate([np.zeros(1), np.cumsum(value(part), dtype=np.float64)])
        a, b = np.searchsorted(at, [begin, begin + WINDOW_BYTES])
        found[a:b] = before + sums[at[a:b] - begin]
        before += sums[-1]
    return found
