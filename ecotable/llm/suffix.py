"""Suffix arrays by induced sorting, and permuted common prefixes, in NumPy.

The induced passes walk the buckets of first bytes in order and move whole
runs of suffixes at a time, so a pass is linear in the text.
"""

from __future__ import annotations

import numpy as np


def _induce(t: np.ndarray, smaller: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """All suffixes in order, given those at ``lms`` in order."""
    letters = int(t.max()) + 1
    sizes = np.bincount(t, minlength=letters)
    tail = np.cumsum(sizes)
    head = tail - sizes
    n_larger = np.bincount(t[~smaller], minlength=letters)
    sa = np.zeros(len(t), np.int32)

    def dealt(p: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        k = t[p]
        by = np.argsort(k, kind="stable")
        p, k = p[by], k[by]
        count = np.bincount(k, minlength=letters)
        return p, k, np.arange(len(p)) - (np.cumsum(count) - count)[k], count

    p, k, place, n_lms = dealt(lms)
    sa[(tail - n_lms)[k] + place] = p

    free = head.copy()

    def put_larger(run: np.ndarray) -> None:
        p = run[run > 0] - 1
        p = p[~smaller[p]]
        if len(p):
            p, k, place, count = dealt(p)
            sa[free[k] + place] = p
            free[:] += count

    for c in np.flatnonzero(sizes):
        done = head[c]
        while done < free[c]:
            run, done = sa[done:free[c]].copy(), int(free[c])
            put_larger(run)
        put_larger(sa[tail[c] - n_lms[c]:tail[c]])

    free = tail.copy()

    def put_smaller(run: np.ndarray) -> None:
        p = run[run > 0] - 1
        p = p[smaller[p]]
        if len(p):
            p, k, place, count = dealt(p)
            sa[free[k] - 1 - place] = p
            free[:] -= count

    for c in np.flatnonzero(sizes)[::-1]:
        done = tail[c]
        while free[c] < done:
            run, done = sa[free[c]:done][::-1].copy(), int(free[c])
            put_smaller(run)
        put_smaller(sa[head[c]:head[c] + n_larger[c]][::-1])
    return sa


def _names(t: np.ndarray, lms: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Number the leftmost-smaller substrings, given their order, so that equal ones get equal numbers."""
    length = np.append(np.diff(lms) + 1, 1)
    padded = np.zeros(len(t) + 4, "<i2")
    padded[:len(t)] = t
    words = np.ndarray((len(t) + 1,), "<u8", padded.data, 0, (2,))  # four letters each
    a, b = order[:-1], order[1:]
    same = length[a] == length[b]
    live, step = np.flatnonzero(same), 0
    while len(live):
        left = np.minimum(length[a[live]] - step, 4).astype(np.uint64)
        x = (words[lms[a[live]] + step] ^ words[lms[b[live]] + step]) << (np.uint64(64) - np.uint64(16) * left)
        same[live[x != 0]] = False
        step += 4
        live = live[(x == 0) & (length[a[live]] > step)]
    names = np.empty(len(lms), np.int64)
    names[order] = np.append(0, np.cumsum(~same))
    return names


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of the bytes ``text``, sorted."""
    n = len(text)
    if n == 0:
        return np.zeros(0, np.int32)
    t = np.zeros(n + 1, np.int16)
    t[:-1] = text
    t[:-1] += 1
    differs = np.flatnonzero(t[:-1] != t[1:])
    at = differs[np.searchsorted(differs, np.arange(n))]
    smaller = np.append(t[at] < t[at + 1], True)
    lms = (np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1).astype(np.int32)
    if len(lms) == 0:
        lms = np.array([n], np.int32)
    index = np.full(n + 1, -1, np.int32)
    index[lms] = np.arange(len(lms))
    first = index[_induce(t, smaller, lms)]
    order = first[first >= 0]
    rank, reach = _names(t, lms, order), 1
    while rank.max() < len(lms) - 1:  # names of pairs of names, and so on
        key = rank * (len(lms) + 1)
        key[:-reach] += rank[reach:] + 1
        order = np.argsort(key)
        key = key[order]
        rank[order] = np.append(0, np.cumsum(key[1:] != key[:-1]))
        reach *= 2
    return _induce(t, smaller, lms[np.argsort(rank, kind="stable")])[1:]


def common_prefixes(text: np.ndarray, sa: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position its predecessor in the suffix array (-1: none), and the length of what both share.

    Lengths are compared only where the bytes before differ; elsewhere the
    length is one less than at the position before.
    """
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[sa[1:]] = sa[:-1]
    padded = np.zeros(n + 8, np.uint8)
    padded[:n] = text
    words = np.ndarray((n + 1,), "<u8", padded.data, 0, (1,))
    fresh = np.ones(n, bool)
    fresh[1:] = (before[1:] <= 0) | (text[:-1] != text[before[1:] - 1])
    at = np.flatnonzero(fresh & (before >= 0))
    room = n - np.maximum(at, before[at])
    length = np.zeros(len(at), np.int64)
    live, step = np.arange(len(at)), 0
    while len(live):
        x = words[at[live] + step] ^ words[before[at[live]] + step]
        length[live] += sum(((x & np.uint64((1 << 8 * k) - 1)) == 0).astype(np.int64) for k in range(1, 8)) + (x == 0)
        step += 8
        live = live[(x == 0) & (room[live] > step)]
    known = np.zeros(n, np.int64)
    known[at] = np.minimum(length, room)
    last = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    return before, np.maximum(known[last] - (np.arange(n) - last), 0)
