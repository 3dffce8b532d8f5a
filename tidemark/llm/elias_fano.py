"""Sorted whole numbers in near-minimal space, with access to any of them.

Each number keeps its lowest bits as they are; the rest is written in unary in
one bit array. About ``2 + log2(range / count)`` bits are used per number.
Every 256th one in the bit array has its place noted in 32 bits, so that any
number is found by reading a short stretch.
"""

from __future__ import annotations

import struct

import numpy as np

EVERY = 256


class SortedNumbers:
    """Non-negative numbers below 2**63 in ascending order, repeats allowed."""

    def __init__(self, count: int, bits: int, low: np.ndarray, high: np.ndarray, noted: np.ndarray):
        self.count, self.bits, self.low, self.high, self.noted = count, bits, low, high, noted

    @classmethod
    def of(cls, values: np.ndarray) -> SortedNumbers:
        values = np.asarray(values, dtype=np.int64)
        n = len(values)
        if n and (values[0] < 0 or np.any(np.diff(values) < 0)):
            raise ValueError("values must be non-negative and ascending")
        bits = max(0, ((int(values[-1]) + 1) // n).bit_length() - 1) if n else 0
        low = np.zeros((n, bits), dtype=np.uint8)
        for k in range(bits):
            low[:, k] = (values >> k) & 1
        ones = (values >> bits) + np.arange(n)
        if n and ones[-1] >= 1 << 32:
            raise ValueError("too many numbers for one file")
        high = np.zeros(int(ones[-1]) + 1 if n else 0, dtype=np.uint8)
        high[ones] = 1
        pack = lambda x: np.packbits(x, bitorder="little")
        return cls(n, bits, pack(low.ravel()), pack(high), ones[::EVERY].astype("<u4"))

    def __len__(self) -> int:
        return self.count

    def _bits_of(self, packed: np.ndarray, start: int, stop: int) -> np.ndarray:
        return np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")[start % 8 :][: stop - start]

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.count:
            raise IndexError(i)
        block = i // EVERY
        start = int(self.noted[block])
        stop = int(self.noted[block + 1]) if block + 1 < len(self.noted) else 8 * len(self.high)
        one = start + int(np.flatnonzero(self._bits_of(self.high, start, stop))[i % EVERY])
        low = self._bits_of(self.low, i * self.bits, (i + 1) * self.bits)
        return (one - i << self.bits) | sum(int(b) << k for k, b in enumerate(low))

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        out = ones - np.arange(self.count) << self.bits
        low = self._bits_of(self.low, 0, self.count * self.bits).reshape(self.count, self.bits)
        for k in range(self.bits):
            out |= low[:, k].astype(np.int64) << k
        return out

    def to_bytes(self) -> bytes:
        sizes = struct.pack("<QBQQ", self.count, self.bits, len(self.low), len(self.high))
        return sizes + self.low.tobytes() + self.high.tobytes() + self.noted.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> SortedNumbers:
        head = struct.calcsize("<QBQQ")
        count, bits, low, high = struct.unpack_from("<QBQQ", data)
        part = lambda start, size: np.frombuffer(data, np.uint8, size, start)
        return cls(count, bits, part(head, low), part(head + low, high), np.frombuffer(data, "<u4", offset=head + low + high))
