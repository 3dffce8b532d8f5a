"""Repeated runs of symbols, by a suffix array and its longest common prefixes."""

from __future__ import annotations

import numpy as np


def _place_of_group(begins: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.where(begins, np.arange(len(begins)), 0))


def _changes(x: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], x[1:] != x[:-1]])


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Start positions of all suffixes in order, and the ranks of runs of 1, 2, 4, ... symbols.

    Ranks double their run length each round and only suffixes that still tie
    are sorted again. Runs of equal symbols have equal ranks; each list of ranks
    ends with -1, the rank of the empty run.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    begins = _changes(symbols[order])
    rank = np.full(n + 1, -1, dtype=np.int64)
    rank[order] = _place_of_group(begins)
    levels, reach = [rank], 1
    active = order[~(begins & np.append(begins[1:], True))]
    while len(active):
        first = rank[active]
        key = first * (n + 1) + rank[np.minimum(active + reach, n)] + 1
        by = np.argsort(key, kind="stable")
        active, first, key = active[by], first[by], key[by]
        begins = _changes(key)
        group = _place_of_group(_changes(first))
        order[first + np.arange(len(active)) - group] = active
        rank = rank.copy()
        rank[active] = first + _place_of_group(begins) - group
        levels.append(rank)
        reach *= 2
        active = active[~(begins & np.append(begins[1:], True))]
    return order, levels


def longest_repeats(symbols: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest run that starts there and somewhere else too."""
    n = len(symbols)
    longest = np.zeros(n, dtype=np.int64)
    if n < 2:
        return longest
    order, levels = suffix_array(symbols)
    pairs = np.flatnonzero(levels[0][order[:-1]] == levels[0][order[1:]])
    left, right = order[pairs], order[pairs + 1]
    common = np.zeros(len(pairs), dtype=np.int64)
    for k in range(len(levels) - 1, -1, -1):
        same = levels[k][left + common] == levels[k][right + common]
        common[same] += 1 << k
    np.maximum.at(longest, left, common)
    np.maximum.at(longest, right, common)
    return longest
