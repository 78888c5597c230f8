"""Elias-Fano coding of ascending numbers with constant-time selection.

Each number is split: its low bits are stored as they are, its high part as
a one in a bit vector whose zeros count up.  That takes about two bits a
number beyond the low bits.  The position of every ``SAMPLE``-th one is kept,
so the k-th number is found by reading a few words behind a sample.
"""

from __future__ import annotations

import struct

import numpy as np

SAMPLE = 256
_HEAD = struct.Struct("<QQB")


def encode(numbers: np.ndarray) -> bytes:
    """Code ascending non-negative integers (repeats allowed)."""
    n, top = len(numbers), int(numbers[-1]) if len(numbers) else 0
    low_bits = max(0, (top // n).bit_length() - 1) if n else 0
    numbers = numbers.astype(np.uint64)
    ones = (numbers >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
    upper = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
    upper[ones] = 1
    low = (numbers[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
    return b"".join(
        [
            _HEAD.pack(n, len(upper), low_bits),
            ones[::SAMPLE].astype("<u8").tobytes(),
            np.packbits(upper, bitorder="little").tobytes(),
            np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(),
        ]
    )


class EliasFano:
    """Reads numbers out of their code without decoding the others."""

    def __init__(self, code: bytes):
        self.n, self.bits, self.low_bits = _HEAD.unpack_from(code)
        at = _HEAD.size
        samples = (self.n + SAMPLE - 1) // SAMPLE
        self.samples = np.frombuffer(code, "<u8", samples, at)
        at += 8 * samples
        self.upper = np.frombuffer(code, np.uint8, (self.bits + 7) // 8, at)
        at += len(self.upper)
        self.low = np.frombuffer(code, np.uint8, (self.n * self.low_bits + 7) // 8, at)

    def select(self, k: int) -> int:
        """The k-th number, from 0."""
        if not 0 <= k < self.n:
            raise IndexError(k)
        place, left = int(self.samples[k // SAMPLE]), k % SAMPLE
        byte, skip = place >> 3, place & 7
        while True:  # whole bytes until the wanted one is inside
            ones = np.flatnonzero(np.unpackbits(self.upper[byte : byte + 64], bitorder="little")[skip:])
            if left < len(ones):
                place = byte * 8 + skip + int(ones[left])
                break
            left, byte, skip = left - len(ones), byte + 64, 0
        first = k * self.low_bits
        bits = int.from_bytes(self.low[first >> 3 : (first + self.low_bits + 7) >> 3].tobytes(), "little") >> (first & 7)
        return (place - k) << self.low_bits | bits & ((1 << self.low_bits) - 1)

    def all(self) -> np.ndarray:
        """Every number, in order."""
        high = np.flatnonzero(np.unpackbits(self.upper, bitorder="little")[: self.bits]) - np.arange(self.n)
        low = np.unpackbits(self.low, bitorder="little")[: self.n * self.low_bits].reshape(self.n, self.low_bits)
        return (high << self.low_bits) + low @ (1 << np.arange(self.low_bits, dtype=np.int64))
