"""Hashed character n-grams of whole texts, as features for linear text classifiers."""

from __future__ import annotations

import functools

import numpy as np

# Characters turned into features in one step, so memory doesn't follow the length of a text.
STEP = 1 << 18


@functools.cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.array([chr(code).isalpha() for code in range(0x110000)])


class CharacterNgrams:
    """Maps a text to slots of its n-grams, ``2**bits`` slots in all.

    Letters count in lower case, and a run of anything else is one blank, so
    markup and punctuation don't matter.  An n-gram may begin or end with a
    blank (the edge of a word) but doesn't reach over one.  N-grams of the
    lengths in ``beginnings`` count only where a word begins.
    """

    def __init__(self, orders: tuple[int, ...], bits: int, beginnings: tuple[int, ...] = ()):
        self.orders, self.bits, self.beginnings = tuple(orders), bits, tuple(beginnings)
        self.longest = max(self.orders + self.beginnings)

    def slots(self, text: str) -> np.ndarray:
        """The slot of every n-gram occurrence; none for a text without letters."""
        parts = []
        reach = self.longest - 1
        for at in range(0, max(len(text), 1), STEP):
            # Steps overlap by one n-gram's reach; occurrences start in their own step only.
            piece = text[at:at + STEP + reach].lower()
            codes = np.frombuffer(piece.encode("utf-32-le", "replace"), np.uint32)
            parts.extend(self._piece(codes, at == 0))
        return np.concatenate(parts) if parts else np.empty(0, np.int64)

    def _piece(self, codes: np.ndarray, first: bool) -> list[np.ndarray]:
        letter = _letters()[codes]
        if not letter.any():
            return []
        codes = np.where(letter, codes, 0).astype(np.uint64)
        keep = letter.copy()
        keep[1:] |= letter[:-1]
        codes = codes[keep]
        codes = np.concatenate([np.zeros(int(first), np.uint64), codes, np.zeros(1, np.uint64)])
        blanks = np.concatenate([[0], np.cumsum(codes == 0)])
        parts, rolled = [], codes * np.uint64(0x9E3779B97F4A7C15)
        for width in range(1, self.longest + 1):
            if width > 1:
                rolled = (rolled[:-1] * np.uint64(0xD6E8FEB86659FD93)
                          + codes[width - 1:] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(width))
            if width in self.orders or width in self.beginnings:
                count = len(rolled)
                if count <= 0:
                    break
                if width > 2:
                    inner = blanks[width - 1:width - 1 + count] == blanks[1:1 + count]
                    if width not in self.orders:
                        inner &= codes[:count] == 0
                    chosen = rolled[inner]
                else:
                    chosen = rolled
                spread = (chosen ^ (chosen >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
                parts.append((spread >> np.uint64(64 - self.bits)).astype(np.int64))
        return parts

    def present(self, text: str) -> np.ndarray:
        """Each slot that occurs, once, in ascending order."""
        seen = np.zeros(1 << self.bits, bool)
        seen[self.slots(text)] = True
        return np.flatnonzero(seen)

    def counts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The slots that occur and how often."""
        totals = np.bincount(self.slots(text), minlength=1 << self.bits)
        found = np.flatnonzero(totals)
        return found, totals[found]
