"""Whole texts as flat byte arrays, so that numpy works on many documents at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes handled at once. Temporary arrays take some 40 times as much.
BLOCK_BYTES = 2_000_000


def packed(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts on end, and the n + 1 offsets of the texts. Nulls count as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    text = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data is not None else np.zeros(0, np.uint8)
    return text, ends - ends[0]


def blocks(batch: pa.RecordBatch, text_column: str, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of whole rows with about block_bytes of text each; a longer text is a slice of its own."""
    _, ends = packed(batch[text_column])
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(ends, ends[start] + block_bytes, "right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def mixed(values: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over all output bits."""
    values = values ^ (values >> np.uint64(31))
    values *= np.uint64(0x7FB5D329728EA185)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x81DADEF4BC2DD44D)
    values ^= values >> np.uint64(33)
    return values


def byte_values(seed: int) -> np.ndarray:
    """A random odd 64-bit value for each byte."""
    return np.random.default_rng(seed).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class SpanHash:
    """Polynomial hashes modulo 2**64 of any spans of a byte array, from one running sum.

    Each byte stands for a random 64-bit value, so short patterned texts don't cancel out."""

    BASE = 0x9E3779B97F4A7C15

    def __init__(self, values: np.ndarray):
        n = values.size
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * _powers(self.BASE, n)[:n], out=self.sums[1:])
        self.inverse = _powers(pow(self.BASE, -1, 2**64), n)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**n, kept for the next call unless a very long text asked for them."""
    known = _POWERS.get(base)
    if known is None or known.size <= n:
        known = np.ones(max(n, BLOCK_BYTES) + 1, np.uint64)
        known[1:] = np.uint64(base)
        np.cumprod(known, out=known)
        if known.size <= 4 * BLOCK_BYTES:
            _POWERS[base] = known
    return known
