"""Suffix arrays by two-stage sorting, vectorised over a block of bytes.

A suffix is small when it sorts before the suffix one byte further on. Only small
suffixes are sorted directly; the others follow by scanning the buckets of first bytes in
order, because the place of a suffix fixes the place of its predecessor.
"""

from __future__ import annotations

import numpy as np

# Small suffixes sorted in one numpy call, which copies the compared bytes of each.
_SORTED_AT_ONCE = 250_000


def _small(text: np.ndarray) -> np.ndarray:
    """Whether each suffix sorts before its successor; the last one does not."""
    step = np.zeros(len(text), np.int8)
    step[:-1] = np.sign(text[1:].astype(np.int16) - text[:-1])
    step[-1] = -1
    # Equal bytes go on to the next place where bytes differ.
    decided = np.where(step != 0, np.arange(len(text)), len(text))
    return step[np.minimum.accumulate(decided[::-1])[::-1]] > 0


def _direct(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """``suffixes`` sorted by their first ``depth`` bytes, equal ones by position."""
    padded = np.concatenate([text, np.zeros(depth, np.uint8)])
    head = padded[suffixes].astype(np.uint16) << 8 | padded[suffixes + 1]
    order = np.argsort(head, kind="stable")
    suffixes, head = suffixes[order], head[order]
    windows = np.lib.stride_tricks.sliding_window_view(padded, depth)
    edges = np.flatnonzero(np.concatenate([[True], head[1:] != head[:-1], [True]]))
    start = 0
    while start < len(edges) - 1:  # whole groups of equal first two bytes
        stop = max(start + 1, int(np.searchsorted(edges, edges[start] + _SORTED_AT_ONCE, "right")) - 1)
        a, b = edges[start], edges[stop]
        keys = windows[suffixes[a:b]].copy().view(f"V{depth}").ravel()
        suffixes[a:b] = suffixes[a:b][np.argsort(keys, kind="stable")]
        start = stop
    return suffixes


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """All suffixes of ``text`` (bytes) sorted by at least their first ``depth`` bytes."""
    if not len(text):
        return np.zeros(0, np.int64)
    small = _small(text)
    sorted_small = _direct(text, np.flatnonzero(small), depth)
    bounds = np.searchsorted(text[sorted_small], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]

    def induce(found: np.ndarray) -> None:
        """Queue the larger predecessors of ``found``, in order, in the buckets of their first bytes."""
        before = found[found > 0] - 1
        before = before[~small[before]]
        first = text[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        cuts = np.flatnonzero(np.concatenate([[True], first[1:] != first[:-1]])) if len(first) else []
        for part, at in zip(np.split(before, cuts[1:]), cuts, strict=False):
            waiting[first[at]].append(part)

    waiting[text[-1]].append(np.array([len(text) - 1]))
    out = []
    for byte in range(256):
        while waiting[byte]:  # a run of one byte feeds its own bucket
            found = waiting[byte].pop(0)
            out.append(found)
            induce(found)
        found = sorted_small[bounds[byte] : bounds[byte + 1]]
        out.append(found)
        induce(found)
    return np.concatenate(out)


def common_prefixes(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Length of the common prefix of each suffix with the one before it, up to ``depth``; 0 for the first."""
    out = np.zeros(len(suffixes), np.int64)
    left = np.arange(1, len(suffixes))
    padded = np.concatenate([text.astype(np.int16), np.full(depth, -1, np.int16)])
    for k in range(depth):
        a, b = padded[suffixes[left] + k], padded[suffixes[left - 1] + k]
        left = left[(a == b) & (a >= 0)]
        out[left] += 1
    return out
