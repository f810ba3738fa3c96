"""Elias-Fano coding of ascending numbers: about 2 + log2(largest / count) bits for each.

The low bits of all numbers are packed side by side. What is above them is written in unary
into one bit vector, where the i-th number is the i-th set bit; the positions of every
256th set bit let `select` start close to the one it looks for.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

STEP = 256


@dataclass(frozen=True)
class EliasFano:
    count: int
    low_width: int
    low: bytes
    high: bytes
    hints: bytes

    @staticmethod
    def encode(values: np.ndarray) -> EliasFano:
        """`values`: ascending, repeats allowed, none negative."""
        values, n = np.asarray(values, np.int64), len(values)
        if n == 0:
            return EliasFano(0, 0, b"", b"", b"")
        width = max(0, int(values[-1] // n).bit_length() - 1)
        low = np.packbits(values[:, None] >> np.arange(width) & 1, bitorder="little")
        set_bits = (values >> width) + np.arange(n)
        bits = np.zeros(int(set_bits[-1]) + 1, np.uint8)
        bits[set_bits] = 1
        return EliasFano(n, width, low.tobytes(), np.packbits(bits, bitorder="little").tobytes(), set_bits[::STEP].astype("<u4").tobytes())

    def select(self, i: int) -> int:
        """The i-th number, from 0, reading only a few bytes near its place."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        at = int(np.frombuffer(self.hints, "<u4")[i // STEP])
        left, byte = i % STEP, at // 8
        rest = self.high[byte] >> at % 8 << at % 8  # the hinted bit is the first that counts
        while left >= rest.bit_count():
            left -= rest.bit_count()
            byte += 1
            rest = self.high[byte]
        for _ in range(left):
            rest &= rest - 1
        position = byte * 8 + (rest & -rest).bit_length() - 1
        first = i * self.low_width
        window = int.from_bytes(self.low[first // 8:(first + self.low_width + 7) // 8], "little")
        return (position - i) << self.low_width | window >> first % 8 & (1 << self.low_width) - 1

    def all(self) -> np.ndarray:
        """Every number, decoded at once."""
        n, width = self.count, self.low_width
        set_bits = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        low = np.unpackbits(np.frombuffer(self.low, np.uint8), count=n * width, bitorder="little").reshape(n, width)
        return set_bits - np.arange(n) << width | low @ (1 << np.arange(width))
