"""Suffix arrays of bounded byte strings by two-stage sorting, and the common prefixes of neighbours in them."""

from __future__ import annotations

import numpy as np


def _smaller_than_next(codes: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it: the next different byte decides."""
    n = len(codes)
    change = np.flatnonzero(codes[:-1] != codes[1:])
    if not len(change):
        return np.zeros(n, dtype=bool)
    following = np.searchsorted(change, np.arange(n))
    known = following < len(change)
    at = change[np.minimum(following, len(change) - 1)]
    return known & (codes[at] < codes[at + 1])


def suffix_array(text: bytes, depth: int) -> np.ndarray:
    """Starts of all suffixes in the order of at least their first depth bytes.

    Only suffixes smaller than their successor are compared with each other.
    Every other suffix follows from its successor's place: a scan over the
    buckets of first bytes, smallest first, appends the predecessors of what
    it passes to their own buckets.
    """
    codes = np.frombuffer(text, dtype=np.uint8)
    n = len(codes)
    if n == 0:
        return np.zeros(0, dtype=np.int64)
    smaller = _smaller_than_next(codes)
    compared = np.array(sorted(np.flatnonzero(smaller).tolist(), key=lambda i: text[i : i + depth]), dtype=np.int64)
    bounds = np.searchsorted(codes[compared], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]

    def induce(passed: np.ndarray) -> None:
        before = passed[passed > 0] - 1
        before = before[~smaller[before]]
        if len(before):
            first = codes[before]
            order = np.argsort(first, kind="stable")
            before, first = before[order], first[order]
            cuts = np.flatnonzero(np.diff(first)) + 1
            for part in np.split(before, cuts):
                waiting[codes[part[0]]].append(part)

    ordered = []
    induce(np.array([n]))
    for code in range(256):
        while waiting[code]:
            passed = np.concatenate(waiting[code])
            waiting[code] = []
            ordered.append(passed)
            induce(passed)
        direct = compared[bounds[code] : bounds[code + 1]]
        if len(direct):
            ordered.append(direct)
            induce(direct)
    return np.concatenate(ordered)


def _shared_bytes(text: bytes, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Length of the common prefix of the suffixes at each pair of different starts, eight bytes at a time."""
    n = len(text)
    words = np.ndarray((n + 1,), dtype="<u8", buffer=text + bytes(8), strides=(1,))
    shared = np.zeros(len(left), dtype=np.int64)
    last = np.maximum(left, right)
    active = np.arange(len(left))
    while len(active):
        done = shared[active]
        differ = words[left[active] + done] ^ words[right[active] + done]
        lowest = differ & (~differ + np.uint64(1))
        equal = np.searchsorted(np.uint64(1) << np.arange(8, 64, 8, dtype=np.uint64), lowest, side="right")
        shared[active] += np.where(differ == 0, 8, equal)
        active = active[(differ == 0) & (last[active] + done + 8 < n)]
    return np.minimum(shared, n - last)


def neighbour_prefixes(text: bytes, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each start, the suffix before it in the suffix array (-1: none) and the length of their common prefix.

    Where a start and its neighbour both follow the previous start and that
    one's neighbour, the prefix is one byte shorter than theirs; only the
    others are compared.
    """
    n = len(order)
    codes = np.frombuffer(text, dtype=np.uint8)
    near = np.full(n, -1, dtype=np.int64)
    near[order[1:]] = order[:-1]
    follows = np.zeros(n, dtype=bool)
    follows[1:] = (near[:-1] >= 0) & (near[1:] == near[:-1] + 1)
    at = np.flatnonzero(follows)
    follows[at] = codes[at - 1] == codes[near[at] - 1]
    lengths = np.zeros(n, dtype=np.int64)
    compared = np.flatnonzero(~follows & (near >= 0))
    lengths[compared] = _shared_bytes(text, compared, near[compared])
    places = np.arange(n)
    origin = np.maximum.accumulate(np.where(follows, 0, places))
    return near, lengths[origin] - (places - origin)
