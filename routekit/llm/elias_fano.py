"""Non-decreasing integers in near-minimal space, with access to single values."""

from __future__ import annotations

import struct

import numpy as np


class EliasFano:
    """n values below u take about n * (2 + log2(u / n)) bits.

    The low bits of each value are stored as they are.  The high parts are
    unary: value i sets bit ``high + i``.  The position of every 256th set
    bit is kept, so a single value needs only a short scan.
    """

    STEP = 256
    HEAD = struct.Struct("<QQB7x")

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.n, self.low_bits, self.low, self.high, self.samples = n, low_bits, low, high, samples

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        v = np.asarray(values, dtype=np.uint64)
        n = len(v)
        low_bits = max(0, int(int(v[-1]) // n).bit_length() - 1) if n else 0
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((v[:, None] >> shifts) & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        ones = (v >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1 if n else 0, dtype=np.uint8)
        bits[ones] = 1
        return cls(n, low_bits, low, np.packbits(bits, bitorder="little"), ones[::cls.STEP].astype("<u8"))

    def to_bytes(self) -> bytes:
        return self.HEAD.pack(self.n, len(self.high), self.low_bits) + self.low.tobytes() + self.high.tobytes() + self.samples.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        n, n_high, low_bits = cls.HEAD.unpack_from(data)
        n_low = (n * low_bits + 7) // 8
        body = np.frombuffer(data, dtype=np.uint8, offset=cls.HEAD.size)
        return cls(n, low_bits, body[:n_low], body[n_low:n_low + n_high], body[n_low + n_high:].view("<u8"))

    def select(self, i: int) -> int:
        """Value i, without decoding the others."""
        start = int(self.samples[i // self.STEP])
        left, first = i % self.STEP, start // 8
        size = self.STEP // 8
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[first:first + size], bitorder="little"))
            ones = ones[ones >= start - 8 * first]
            if len(ones) > left:
                break
            size *= 2
        high = 8 * first + int(ones[left]) - i
        at = i * self.low_bits
        part = np.unpackbits(self.low[at // 8:(at + self.low_bits + 7) // 8], bitorder="little")
        bits = part[at % 8:at % 8 + self.low_bits]
        return (high << self.low_bits) | sum(int(b) << k for k, b in enumerate(bits))

    def values(self) -> np.ndarray:
        """All values, as unsigned 64-bit integers."""
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - np.arange(self.n)
        bits = np.unpackbits(self.low, bitorder="little")[:self.n * self.low_bits].reshape(self.n, self.low_bits)
        low = (bits.astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        return (high.astype(np.uint64) << np.uint64(self.low_bits)) | low
