"""Suffix sorting using mergesort and prefix hash comparisons.

Two suffixes are ordered by the byte after their longest common prefix (LCP). Binary search over
polynomial prefix hashes finds the LCP in a logarithmic number of probes. Every step is vectorized
over all suffixes in a block.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np

from starreel.llm.arrays import offsets_to_parent_indices
from starreel.llm.words import HASH_BASE

LcpFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


def sort_suffixes(
    suffixes: np.ndarray, group_offsets: np.ndarray, base: int = HASH_BASE
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the rows of a byte matrix within each group and return the suffix and LCP arrays.

    The first suffix in each group has an LCP of -1. After sorting, adjacent suffixes are verified
    byte by byte. If a hash collision caused a wrong order, the sort reruns with exact comparisons.
    """
    count, width = suffixes.shape
    order = np.arange(count)
    lcp = np.zeros(count, np.int64)
    lcp[group_offsets[:-1]] = -1
    non_first = np.flatnonzero(lcp == 0)
    if not width:
        return order, lcp

    hashed_lcp = partial(_hashed_lcp, _prefix_hashes(suffixes, base))
    exact_lcp = partial(_exact_lcp, suffixes)
    for lcp_fn in (hashed_lcp, exact_lcp):
        order = _mergesort(suffixes, group_offsets, lcp_fn)
        previous = order[non_first - 1]
        current = order[non_first]
        lcp[non_first] = exact_lcp(previous, current)
        if (_compare_suffixes(suffixes, previous, current, lcp[non_first]) <= 0).all():
            break
    return order, lcp


def _prefix_hashes(suffixes: np.ndarray, base: int) -> np.ndarray:
    """Compute prefix hashes, where column ``i`` is the hash of the first ``i + 1`` bytes."""
    terms = suffixes * np.cumprod(np.full(suffixes.shape[1], base, np.uint64))
    return np.cumsum(terms, axis=1, out=terms)


def _hashed_lcp(hashes: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    width = hashes.shape[1]
    left, right = left * width - 1, right * width - 1
    lcp = np.zeros(len(left), np.int64)
    for bit in reversed(range(width.bit_length())):
        probe = np.minimum(lcp + (1 << bit), width)
        lcp = np.where(
            hashes.take(left + probe) == hashes.take(right + probe), probe, lcp
        )
    return lcp


def _exact_lcp(suffixes: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    differs = suffixes[left] != suffixes[right]
    return np.where(differs.any(axis=1), differs.argmax(axis=1), suffixes.shape[1])


def _compare_suffixes(
    suffixes: np.ndarray, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
) -> np.ndarray:
    """Compare suffix pairs: negative if ``left`` sorts first, zero if equal, else positive."""
    column = np.minimum(lcp, suffixes.shape[1] - 1)
    return suffixes[left, column].astype(np.int16) - suffixes[right, column]


def _mergesort(
    suffixes: np.ndarray, group_offsets: np.ndarray, lcp_fn: LcpFunction
) -> np.ndarray:
    """Run a bottom-up mergesort, ranking each suffix in the opposite run by binary search."""
    positions = np.arange(len(suffixes))
    group_ids = offsets_to_parent_indices(group_offsets)
    group_start = group_offsets[group_ids]
    group_end = group_offsets[group_ids + 1]
    order, run_length = positions.copy(), 1
    while run_length < np.diff(group_offsets).max():
        pair_start = positions - (positions - group_start) % (2 * run_length)
        to_merge = np.flatnonzero(pair_start + run_length < group_end)
        middle = pair_start[to_merge] + run_length
        in_second_run = to_merge >= middle
        other_start = np.where(in_second_run, middle - run_length, middle)
        low = other_start.copy()
        high = np.minimum(other_start + run_length, group_end[to_merge])
        while len(active := np.flatnonzero(low < high)):
            probe = (low[active] + high[active]) // 2
            pivot = order[probe]
            target = order[to_merge[active]]
            go_right = (
                _compare_suffixes(suffixes, pivot, target, lcp_fn(pivot, target))
                < in_second_run[active]
            )
            low[active[go_right]] = probe[go_right] + 1
            high[active[~go_right]] = probe[~go_right]
        order[to_merge - in_second_run * run_length + low - other_start] = order[
            to_merge
        ]
        run_length *= 2
    return order
