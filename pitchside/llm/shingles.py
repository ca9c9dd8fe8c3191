"""Sets of word shingles of whole texts, as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from pitchside.llm.textarrays import SpanHash, byte_values, mixed, packed

WORDS = 5
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_VALUES = byte_values(11)[_LOWER]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def shingle_sets(texts: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, sorted, on end, and n + 1 offsets.

    Words are runs of bytes other than ASCII white space, with A-Z in lower case. A text with fewer
    than `words` words has one shingle, all its words; a text without words has none."""
    text, ends = packed(texts)
    n = len(texts)
    space = np.ones(text.size + 1, bool)
    space[:-1] = _SPACE[text]
    first = ~space[:-1]
    first[1:] &= space[:-2]
    starts_of_texts = ends[:-1][ends[:-1] < ends[1:]]
    first[starts_of_texts] = ~space[starts_of_texts]
    last = ~space[:-1]
    last[:-1] &= space[1:-1]
    ends_of_texts = ends[1:][ends[:-1] < ends[1:]] - 1
    last[ends_of_texts] = ~space[ends_of_texts]
    begin, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
    word = SpanHash(_VALUES[text]).of(begin, stop)
    bounds = np.searchsorted(begin, ends)
    counts = np.diff(bounds)
    shingles = np.maximum(counts - words + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(n), shingles)
    total = np.concatenate([[0], np.cumsum(shingles)])
    at = bounds[owner] + np.arange(owner.size) - total[owner]
    size = np.minimum(counts[owner], words)
    padded = np.concatenate([word, np.zeros(words, np.uint64)])
    hashes = np.zeros(owner.size, np.uint64)
    for k in range(words):
        hashes = mixed(hashes + np.where(k < size, padded[at + k], np.uint64(k)))
    hashes = mixed(hashes)
    return _distinct(hashes, owner, n)


def _distinct(hashes: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((hashes, owner)) if n > 1 else np.argsort(hashes)
    hashes = hashes[order]
    new = np.ones(hashes.size, bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.concatenate([[0], np.cumsum(np.bincount(owner[new], minlength=n))])
