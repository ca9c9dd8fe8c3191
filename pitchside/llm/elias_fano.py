"""Sorted whole numbers in little more than the bits that tell them apart, readable where they lie."""

from __future__ import annotations

from functools import cached_property

import numpy as np


class EliasFano:
    """The low bytes of each number lie in a flat array; the rest is a bitmap with a one for each
    number after as many zeros as its high part says. Both are views of one buffer, which may be a
    mapped file or an Arrow column. Low parts have whole bytes, so that numpy reads them in place."""

    def __init__(self, buffer):
        data = np.frombuffer(buffer, np.uint8)
        self.size, self.width = (int(x) for x in data[:16].view(np.int64))
        stop = 16 + self.size * self.width
        self.low = data[16:stop].reshape(self.size, self.width)
        self.high = data[stop:]

    @staticmethod
    def packed(values: np.ndarray) -> bytes:
        """The buffer for ascending numbers; equal ones may follow each other."""
        values = values.astype(np.uint64)
        width = 0
        while values.size and int(values[-1]) >> 8 * width > 16 * values.size:
            width += 1
        low = np.ascontiguousarray(values.astype("<u8")).view(np.uint8).reshape(-1, 8)[:, :width]
        ones = (values >> np.uint64(8 * width) if width < 8 else np.zeros_like(values)).astype(np.int64) + np.arange(values.size)
        bits = np.zeros(int(ones[-1]) + 1 if values.size else 0, bool)
        bits[ones] = True
        return np.array([values.size, width], np.int64).tobytes() + low.tobytes() + np.packbits(bits).tobytes()

    @cached_property
    def _highs(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high))
        return (ones - np.arange(ones.size)).astype(np.uint32)

    def at(self, places: np.ndarray) -> np.ndarray:
        """The numbers at some places."""
        values = self._highs[places].astype(np.uint64)
        for byte in range(self.width - 1, -1, -1):
            values = (values << np.uint64(8)) | self.low[places, byte]
        return values

    def find(self, values: np.ndarray, first=None, last=None) -> np.ndarray:
        """Where each value lies between its places `first` and `last` (all by default), or -1."""
        if not self.size:
            return np.full(values.size, -1)
        low = np.zeros(values.size, np.int64) if first is None else first.astype(np.int64)
        stop = np.full(values.size, self.size) if last is None else last.astype(np.int64)
        high = stop.copy()
        open_ = np.flatnonzero(low < high)
        while open_.size:
            middle = (low[open_] + high[open_]) // 2
            less = self.at(middle) < values[open_]
            low[open_[less]] = middle[less] + 1
            high[open_[~less]] = middle[~less]
            open_ = open_[low[open_] < high[open_]]
        there = low < stop
        there[there] = self.at(low[there]) == values[there]
        return np.where(there, low, -1)
