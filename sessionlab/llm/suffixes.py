"""Suffix arrays of one shard of text by induced sorting, and their common prefixes.

Suffixes are S-type if smaller than their right neighbour, else L-type; an S-type
suffix after an L-type one is leftmost-smaller.  Sorting the leftmost-smaller
suffixes decides all others: one pass over the buckets of first characters, left
to right, places the L-type suffixes, a second one, right to left, the S-type
ones.  Each bucket is handled with array operations, so the passes stay linear.
"""

from __future__ import annotations

import numpy as np


def _smaller_than_next(s: np.ndarray) -> np.ndarray:
    """S-type flags; ``s`` ends with a unique smallest sentinel."""
    changes = s[1:] != s[:-1]
    change, run = np.flatnonzero(changes), np.cumsum(changes) - changes
    flags = np.ones(len(s), bool)
    flags[:-1] = s[change[run]] < s[change[run] + 1]
    return flags


def _pass(s: np.ndarray, wanted: np.ndarray, seeds: list[np.ndarray], rising: bool) -> list[np.ndarray]:
    """Place the ``wanted`` suffixes of every bucket, induced by their right neighbours.

    ``seeds[c]`` are the suffixes of the other type in bucket ``c``, in the order of
    the scan.  Returns the placed suffixes of each bucket in that order.
    """
    size = len(seeds)
    waiting: list[list[np.ndarray]] = [[] for _ in range(size)]
    placed = [np.empty(0, np.int32)] * size
    for c in range(size) if rising else range(size - 1, -1, -1):
        front = np.concatenate(waiting[c]) if waiting[c] else placed[c]
        own, sent = [], []
        while len(front):
            own.append(front)
            before = front[front > 0] - 1
            before = before[wanted[before]]
            same = s[before] == c
            sent.append(before[~same])
            front = before[same]
        if own:
            placed[c] = np.concatenate(own)
        if len(seeds[c]):
            before = seeds[c][seeds[c] > 0] - 1
            sent.append(before[wanted[before]])
        ahead = np.concatenate(sent) if sent else placed[c][:0]
        if len(ahead):
            first = s[ahead]
            ahead = ahead[np.argsort(first, kind="stable")]
            ends = np.cumsum(np.bincount(first, minlength=size))
            for d in np.flatnonzero(np.diff(ends, prepend=0)):
                waiting[d].append(ahead[ends[d - 1] if d else 0:ends[d]])
    return placed


def _induced(s: np.ndarray, small: np.ndarray, leftmost: np.ndarray, size: int) -> np.ndarray:
    """The suffix array that follows from the order of the leftmost-smaller suffixes."""
    first = s[leftmost]
    by_bucket = leftmost[np.argsort(first, kind="stable")]
    seeds = np.split(by_bucket, np.cumsum(np.bincount(first, minlength=size))[:-1])
    large = _pass(s, ~small, seeds, rising=True)
    falling = _pass(s, small, [part[::-1] for part in large], rising=False)
    falling[0] = np.array([len(s) - 1], np.int32)
    return np.concatenate([part for c in range(size) for part in (large[c], falling[c][::-1])])


def _names(s: np.ndarray, order: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rank of each leftmost-smaller substring, equal ones alike, in the order given."""
    a, b = order[:-1].astype(np.int64), order[1:].astype(np.int64)
    length = ends[a] - a
    differs = length != ends[b] - b
    active = np.flatnonzero(~differs)
    step = 0
    while len(active):
        unequal = s[a[active] + step] != s[b[active] + step]
        differs[active[unequal]] = True
        active = active[~unequal]
        step += 1
        active = active[length[active] >= step]
    return np.concatenate(([0], np.cumsum(differs)))


def _ranked(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of the reduced string, by ranks of substrings that double in length."""
    rank, step = names.astype(np.int64), 1
    while True:
        after = np.zeros(len(rank), np.int64)
        after[:-step] = rank[step:] + 1
        key = rank * (len(rank) + 1) + after
        order = np.argsort(key, kind="stable")
        fresh = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        rank[order] = fresh
        if fresh[-1] == len(rank) - 1:
            return order
        step *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of the byte array ``text`` in sorted order."""
    if not len(text):
        return np.empty(0, np.int32)
    s = np.concatenate((text.astype(np.int16) + 1, [0])).astype(np.int16)
    size = int(s.max()) + 1
    small = _smaller_than_next(s)
    leftmost = (np.flatnonzero(small[1:] & ~small[:-1]) + 1).astype(np.int32)
    if len(leftmost) > 1:
        is_leftmost = np.zeros(len(s), bool)
        is_leftmost[leftmost] = True
        order = _induced(s, small, leftmost, size)
        order = order[is_leftmost[order]]
        ends = np.zeros(len(s), np.int64)
        ends[leftmost] = np.append(leftmost[1:], len(s) - 1)
        name_of = np.zeros(len(s), np.int64)
        name_of[order] = _names(s, order, ends)
        names = name_of[leftmost]
        leftmost = order if names.max() == len(names) - 1 else leftmost[_ranked(names)]
    return _induced(s, small, leftmost, size)[1:]


def permuted_common_prefixes(text: np.ndarray, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per position its predecessor in the suffix array (-1: none) and their common prefix length.

    Where the characters before a pair are equal too, the length is one less than at
    the position before; only the other positions are compared, eight bytes a step.
    """
    n = len(text)
    previous = np.full(n, -1, np.int64)
    previous[suffixes[1:]] = suffixes[:-1]
    here = np.arange(n)
    before = (here > 0) & (previous > 0) & (text[np.maximum(previous - 1, 0)] == text[np.maximum(here - 1, 0)])
    start = np.flatnonzero(~before & (previous >= 0))
    a, b, common = start.copy(), previous[start], np.zeros(len(start), np.int64)
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    eight = np.lib.stride_tricks.as_strided(padded, (n + 1, 8), (1, 1))
    active = np.arange(len(start))
    while len(active):
        x, y = a[active] + common[active], b[active] + common[active]
        room = n - np.maximum(x, y)
        equal = np.where((eight[x] != eight[y]).any(axis=1), (eight[x] != eight[y]).argmax(axis=1), 8)
        equal = np.minimum(equal, room)
        common[active] += equal
        active = active[(equal == 8) & (room > 8)]
    reach = np.zeros(n, np.int64)
    reach[start] = common + start
    return previous, np.where(previous >= 0, np.maximum(np.maximum.accumulate(reach) - here, 0), 0)
