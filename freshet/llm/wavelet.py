"""A wavelet matrix: a sequence of integers as bit-planes that answer rank and select queries.

Plane by plane, from the highest bit, the values with bit 0 move to the front and those with
bit 1 behind them, each in their order. Counting ones before a position (rank) then leads from
a plane to the next, and finding the k-th one (select) leads back.
"""

from __future__ import annotations

import numpy as np

#: Bits between two stored counts of ones.
BLOCK = 512


class WaveletMatrix:
    """`planes`: bytes of the bit-planes, highest first; `ranks`: ones before each block, by plane."""

    def __init__(self, size: int, bits: int, planes: bytes, ranks: bytes):
        self.size, self.bits = size, bits
        self.width = -(-size // BLOCK) * BLOCK // 8
        self.planes = np.frombuffer(planes, np.uint8).reshape(bits, self.width)
        self.ranks = np.frombuffer(ranks, np.uint32).reshape(bits, -1)
        self.zeros = size - self.ranks[:, -1].astype(np.int64)

    @classmethod
    def of(cls, values: np.ndarray, bits: int) -> WaveletMatrix:
        width = -(-len(values) // BLOCK) * BLOCK // 8
        planes = np.zeros((bits, width), np.uint8)
        ranks = np.zeros((bits, width * 8 // BLOCK + 1), np.uint32)
        for plane in range(bits):
            ones = (values & values.dtype.type(1 << (bits - 1 - plane))) != 0
            packed = np.packbits(ones)
            planes[plane, : len(packed)] = packed
            counts = np.bitwise_count(planes[plane].reshape(-1, BLOCK // 8)).sum(axis=1, dtype=np.uint32)
            np.cumsum(counts, out=ranks[plane, 1:])
            values = np.concatenate((values[np.flatnonzero(~ones)], values[np.flatnonzero(ones)]))
        return cls(len(values), bits, planes.tobytes(), ranks.tobytes())

    def all(self) -> np.ndarray:
        """Every value, in order."""
        values = np.zeros(self.size, np.uint16 if self.bits <= 16 else np.uint32)
        for plane in range(self.bits - 1, -1, -1):
            ones = np.unpackbits(self.planes[plane], count=self.size).view(bool)
            zeros, bit = self.zeros[plane], values.dtype.type(1 << (self.bits - 1 - plane))
            above = np.empty_like(values)
            above[np.flatnonzero(~ones)] = values[:zeros]
            above[np.flatnonzero(ones)] = values[zeros:] | bit
            values = above
        return values

    def _rank(self, plane: int, at: int) -> int:
        """Ones in a plane before a position."""
        block, rest = divmod(at, BLOCK)
        part = self.planes[plane, block * BLOCK // 8 : (block * BLOCK + rest + 7) // 8]
        return int(self.ranks[plane, block]) + int(np.unpackbits(part, count=rest).sum()) if rest else int(self.ranks[plane, block])

    def access(self, at: int) -> int:
        """The value at a position."""
        value = 0
        for plane in range(self.bits):
            one = self.planes[plane, at // 8] >> (7 - at % 8) & 1
            before = self._rank(plane, at)
            at = int(self.zeros[plane]) + before if one else at - before
            value = value << 1 | int(one)
        return value

    def _range(self, value: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of a value in [start, end) lie behind the last plane."""
        if value >> self.bits:
            return 0, 0
        for plane in range(self.bits):
            a, b = self._rank(plane, start), self._rank(plane, end)
            one = value >> (self.bits - 1 - plane) & 1
            start, end = (int(self.zeros[plane]) + a, int(self.zeros[plane]) + b) if one else (start - a, end - b)
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """How often a value occurs in [start, end)."""
        a, b = self._range(value, start, self.size if end is None else end)
        return b - a

    def _select(self, plane: int, one: int, k: int) -> int:
        """Position of the k-th (from 0) one or zero of a plane."""
        before = self.ranks[plane].astype(np.int64)
        if not one:
            before = np.arange(len(before)) * BLOCK - before
        block = int(np.searchsorted(before, k, "right")) - 1
        found = np.unpackbits(self.planes[plane, block * BLOCK // 8 : (block + 1) * BLOCK // 8]) == one
        return block * BLOCK + int(np.flatnonzero(found)[k - before[block]])

    def positions(self, value: int) -> list[int]:
        """Every position of a value, ascending."""
        out = []
        for at in range(*self._range(value, 0, self.size)):
            for plane in range(self.bits - 1, -1, -1):
                one = value >> (self.bits - 1 - plane) & 1
                at = self._select(plane, one, at - int(self.zeros[plane]) if one else at)
            out.append(at)
        return out
