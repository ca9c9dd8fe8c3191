"""Suffix arrays of texts of some MB, with numpy."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all suffixes in order, and the place of each.

    Larsson-Sadakane refinement: suffixes with equal beginnings form groups, and each round orders only
    groups of several suffixes, by the group that follows the part known to be equal."""
    n = text.size
    key = np.zeros(n + 8, np.uint64)
    key[:n] = text
    for width in (1, 2, 4):
        key[:-width] = (key[:-width] << np.uint64(8 * width)) | key[width:]
    key = key[:n]
    order = np.argsort(key, kind="stable")
    group = np.zeros(n + 1, np.int64)  # by suffix, the place where its group starts, from 1; 0 is past the end
    starts = np.ones(n, bool)
    starts[1:] = key[order[1:]] != key[order[:-1]]
    group[order] = np.maximum.accumulate(np.where(starts, np.arange(n), 0)) + 1
    known, places = 8, np.arange(n)
    while places.size:
        single = starts[places].copy()
        single[:-1] &= starts[places[1:]] | (places[1:] != places[:-1] + 1)
        places = places[~single]
        suffixes = order[places]
        following = group[np.minimum(suffixes + known, n)]
        both = (group[suffixes] << 32) | following
        inner = np.argsort(both, kind="stable")
        both, suffixes = both[inner], suffixes[inner]
        order[places] = suffixes
        new = np.ones(places.size, bool)
        new[1:] = both[1:] != both[:-1]
        starts[places] = new
        group[suffixes] = places[np.maximum.accumulate(np.where(new, np.arange(places.size), 0))] + 1
        known *= 2
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    return order, place


def common_prefixes(text: np.ndarray, order: np.ndarray, place: np.ndarray, starts: np.ndarray, lengths: np.ndarray, most: int) -> np.ndarray:
    """For each place, how many symbols (up to `most`) a suffix shares with the one before it; 0 for suffixes outside the stretches.

    Kasai's rule: the next suffix of a text shares at most one symbol less. All stretches, which are given
    by start and length, are gone through side by side."""
    found = np.zeros(text.size + 1, np.int32)
    padded = np.concatenate([text, np.zeros(most + 1, text.dtype)])
    at, left, shared = starts.copy(), lengths.copy(), np.zeros(starts.size, np.int64)
    while at.size:
        where = place[at]
        before = order[np.maximum(where - 1, 0)]
        going = np.flatnonzero((where > 0) & (shared < most))
        while going.size:
            going = going[padded[at[going] + shared[going]] == padded[before[going] + shared[going]]]
            shared[going] += 1
            going = going[shared[going] < most]
        shared[where == 0] = 0
        found[where] = shared
        at, left, shared = at + 1, left - 1, np.maximum(shared - 1, 0)
        if not left.all():
            more = left > 0
            at, left, shared = at[more], left[more], shared[more]
    return found
