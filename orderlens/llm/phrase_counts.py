"""Frequent phrases by multikey quicksort of suffix pointers.

Every word of a text begins a suffix, of which the first few words matter.
Sorting pointers to the suffixes word by word brings equal beginnings
together, so the size of each group of equal beginnings is the number of
times that a phrase occurs.  A group that is too small is left as it is: no
longer phrase in it can be frequent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# The place after a suffix's last word.
END = -1
# Partitions of so few pointers are sorted at once instead of around pivots.
SMALL = 2048


def _sorted_groups(columns: np.ndarray, weights: np.ndarray, at: np.ndarray, depth: int,
                   least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """All groups of a small partition from ``depth`` on, a whole depth at a time."""
    rest = columns[depth:, at]
    order = np.lexsort(rest[::-1])
    rest, at = rest[:, order], at[order]
    begins = np.zeros(len(at), bool)
    begins[0] = True
    for column in rest:
        begins[1:] |= column[1:] != column[:-1]
        depth += 1
        starts = np.flatnonzero(begins)
        totals = np.add.reduceat(weights[at], starts)
        keep = (totals >= least) & (column[starts] != END)
        if not keep.any():
            return
        yield depth, at[starts[keep]], totals[keep]


def frequent_beginnings(columns: np.ndarray, weights: np.ndarray,
                        least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(length, pointers, counts)`` of the beginnings that occur ``least`` times or more.

    ``columns[d]`` has word ``d`` of every suffix, ``weights`` says how often
    each suffix occurs.  A pointer stands for all suffixes that begin alike.
    """
    stack = [(np.arange(len(weights)), 0)]
    while stack:
        at, depth = stack.pop()
        if depth == len(columns) or not len(at) or weights[at].sum() < least:
            continue
        if len(at) <= SMALL:
            yield from _sorted_groups(columns, weights, at, depth, least)
            continue
        words = columns[depth, at]
        pivot = np.sort(words[[0, len(at) // 2, -1]])[1]
        equal = at[words == pivot]
        stack.append((at[words < pivot], depth))
        stack.append((at[words > pivot], depth))
        total = weights[equal].sum()
        if pivot != END and total >= least:
            yield depth + 1, equal[:1], np.array([total])
            stack.append((equal, depth + 1))
