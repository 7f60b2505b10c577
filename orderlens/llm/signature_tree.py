"""Similar pairs within a collection of sets, by dual traversal of a signature tree.

Every set has a bitmap of its members.  A node of the tree holds the union
(bitwise or) of its sets' bitmaps and the range of their sizes, which bound how
much any set below one node can overlap any set below another.  Pairs of nodes
that can't reach the required similarity are dropped with everything below.
"""

from __future__ import annotations

import math

import numpy as np

WORDS = 64  # 64-bit words per bitmap
FANOUT = 32
# Pairs of nodes with more pairs of sets than this are compared at once, if their sets are short.
FEW_PAIRS = 8
SHORT_MEMBERS = 1 << 16


class SignatureTree:
    """A tree over ``sets`` (sorted arrays of distinct 64-bit hashes, none empty).

    Each set counts as often as its weight says.  With ``sides`` (1 or 2 for
    every set), only sets of different sides are compared.
    """

    def __init__(self, sets: list[np.ndarray], percent: int, weights: list[int] | None = None,
                 sides: list[int] | None = None):
        self.percent = percent
        sides = sides or [3] * len(sets)
        # Similar sets have similar sizes and often the same lowest member.
        order = sorted(range(len(sets)), key=lambda i: (sides[i], len(sets[i]), int(sets[i][0])))
        self.order = np.array(order)
        self.sets = [sets[i] for i in order]
        self.weights = np.array(weights or [1] * len(sets), np.int64)[self.order]
        sizes = np.array([len(s) for s in self.sets])
        self.ends = np.concatenate([[0], np.cumsum(sizes)])
        bits = np.zeros((len(sets), WORDS), np.uint64)
        for line, members in zip(bits, self.sets):
            place = members >> np.uint64(64 - 12)
            np.bitwise_or.at(line, place >> np.uint64(6),
                             np.uint64(1) << (place & np.uint64(63)))
        # Members beyond the number of bits share a bit with another one.
        shared = sizes - np.bitwise_count(bits).sum(1).astype(int)
        self.levels = [(bits, sizes, sizes, shared, np.array(sides, np.uint8)[self.order])]
        while len(self.levels[-1][1]) > 1:
            below = self.levels[-1]
            cuts = np.arange(0, len(below[1]), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(below[0], cuts),
                                np.minimum.reduceat(below[1], cuts),
                                np.maximum.reduceat(below[2], cuts),
                                np.maximum.reduceat(below[3], cuts),
                                np.bitwise_or.reduceat(below[4], cuts)))
        self.codes = None
        self.coded_node = None

    def _may_link(self, level: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For every pair of nodes, whether sets below them can be similar enough."""
        bits, least, most, shared, sides = self.levels[level]
        common = np.bitwise_count(bits[left][:, None] & bits[right][None]).sum(2, dtype=np.int64)
        common += np.minimum(shared[left][:, None], shared[right][None])
        common = np.minimum(common, np.minimum(most[left][:, None], most[right][None]))
        # overlap / (sizes - overlap) >= percent / 100, solved for the overlap
        sizes = least[left][:, None] + least[right][None]
        return ((common * (100 + self.percent) >= self.percent * sizes)
                & ((sides[left][:, None] | sides[right][None]) == 3))

    def _overlap(self, i: int, j: int) -> int:
        a, b = self.sets[i], self.sets[j]
        if len(a) > len(b):
            a, b = b, a
        at = np.searchsorted(b, a)
        return int((b[np.minimum(at, len(b) - 1)] == a).sum())

    def _overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Common members of every set of one lowest node with every set of another."""
        if self.codes is None:
            values, self.codes = np.unique(np.concatenate(self.sets), return_inverse=True)
            self.line = np.zeros(len(values), np.int32)
        if self.coded_node != left[0]:
            # A line for each member of the left node says which of its sets have it; line 0 is empty.
            if self.coded_node is not None:
                self.line[self.coded] = 0
            codes = self.codes[self.ends[left[0]]:self.ends[left[-1] + 1]]
            self.coded_node, self.coded = left[0], np.unique(codes)
            self.line[self.coded] = np.arange(1, len(self.coded) + 1)
            self.holders = np.zeros((len(self.coded) + 1, len(left)), np.int32)
            sizes = self.levels[0][1][left]
            self.holders[self.line[codes], np.repeat(np.arange(len(left)), sizes)] = 1
        start = self.ends[right[0]]
        codes = self.codes[start:self.ends[right[-1] + 1]]
        return np.add.reduceat(self.holders[self.line[codes]], self.ends[right] - start, axis=0).T

    def _similar(self, left: np.ndarray, right: np.ndarray, able: np.ndarray) -> np.ndarray:
        """Which of the pairs in ``able`` are similar."""
        sizes = self.levels[0][1]
        if (np.count_nonzero(able) > FEW_PAIRS
                and max(sizes[left].sum(), sizes[right].sum()) <= SHORT_MEMBERS):
            common = self._overlaps(left, right)
        else:
            common = np.zeros(able.shape, np.int64)
            for a, b in zip(*np.nonzero(able)):
                common[a, b] = self._overlap(left[a], right[b])
        return able & (100 * common >= self.percent * (sizes[left][:, None] + sizes[right][None]
                                                       - common))

    def partners(self) -> tuple[np.ndarray, np.ndarray]:
        """For every set, the weight of all sets similar to it, and its component.

        A component is given as the place of one of its sets in the input.
        """
        weights, labels = np.zeros(len(self.sets), np.int64), np.arange(len(self.sets))
        top = len(self.levels) - 1
        pending = [(top, 0, 0)] if top else []
        while pending:
            level, p, q = pending.pop()
            below = level - 1
            count = len(self.levels[below][1])
            left = np.arange(p * FANOUT, min((p + 1) * FANOUT, count))
            right = np.arange(q * FANOUT, min((q + 1) * FANOUT, count))
            able = self._may_link(below, left, right)
            if p == q:
                able &= left[:, None] <= right[None] if below else left[:, None] < right[None]
            if below:
                pending.extend((below, int(left[a]), int(right[b])) for a, b in zip(*np.nonzero(able)))
                continue
            if not able.any():
                continue
            similar = self._similar(left, right, able)
            weights[left] += similar @ self.weights[right]
            weights[right] += similar.T @ self.weights[left]
            apart = similar & (labels[left][:, None] != labels[right][None])
            for a, b in zip(*np.nonzero(apart)):
                new, old = labels[left[a]], labels[right[b]]
                if new != old:
                    labels[labels == old] = new
        found, component = np.empty_like(weights), np.empty_like(labels)
        found[self.order], component[self.order] = weights, self.order[labels]
        return found, component


def prefix_length(size: int, percent: int) -> int:
    """Members of a set, lowest first in any fixed order, of which a similar set shares one."""
    return size - math.ceil(percent * size / 100) + 1
