"""Simple-8b: whole numbers packed into 64-bit words, as many as fit, in blocks of fixed length.

The top four bits of a word are its selector: how many numbers it holds, and
in how many bits each.  A number of more than 60 bits is an escape: it stands
in a list beside the words, which hold its place there.  A block's last word
may hold fewer numbers than its selector says, so every block begins with a
word of its own and any run of blocks can be decoded at once.
"""

from __future__ import annotations

import numpy as np

# Numbers in a block.
BLOCK = 4096
# For each selector, how many numbers a word holds and the bits of each.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([60, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
ESCAPE = 0
_SELECTOR = np.uint64(60)
_PAYLOAD = np.uint64((1 << 60) - 1)


def _any_ahead(wide: np.ndarray, count: int) -> np.ndarray:
    """Whether any of ``count`` places from each one on is set, within its row."""
    found, reach = wide.copy(), 1
    while reach < count:
        step = min(reach, count - reach)
        found[:, :-step] |= found[:, step:]
        reach += step
    return found


def _selectors(blocks: np.ndarray) -> np.ndarray:
    """For every place, the selector that packs most of the numbers from there on."""
    needed = int(blocks.max(initial=0)).bit_length()
    widest = 1 + int(np.searchsorted(BITS[1:], needed))
    if needed <= 32:
        blocks = blocks.astype(np.uint32)
    chosen = np.full(blocks.shape, widest, np.int8)
    # What fits a narrow selector also fits every wider one.
    for selector in range(widest - 1, ESCAPE, -1):
        fits = ~_any_ahead(blocks >= blocks.dtype.type(1 << int(BITS[selector])), COUNTS[selector])
        if not fits.any():
            break
        chosen[fits] = selector
    return chosen


def pack(values: np.ndarray, known_escapes: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(words, first word of each block, escapes)`` of unsigned 64-bit numbers.

    The escapes are to follow ``known_escapes`` earlier ones in their list.
    """
    count = -(-len(values) // BLOCK)
    padded = np.zeros(count * BLOCK + COUNTS.max(), np.uint64)
    padded[:len(values)] = values
    escaped = np.flatnonzero(padded >> _SELECTOR)
    escapes = padded[escaped]
    # An escape needs a word to itself, so for the choice of selectors it counts as widest.
    padded[escaped] = _PAYLOAD
    selectors = _selectors(padded[:count * BLOCK].reshape(count, BLOCK)).ravel()
    selectors[escaped] = ESCAPE
    padded[escaped] = known_escapes + np.arange(len(escaped), dtype=np.uint64)
    # Walk through all blocks side by side, one word of each at a time.
    begins = np.arange(count) * BLOCK
    ends = np.minimum(begins + BLOCK, len(values))
    jumps, is_start, at, stop = COUNTS[selectors], np.zeros(len(selectors), bool), begins, ends
    while len(at):
        is_start[at] = True
        at = at + jumps[at]
        going = at < stop
        at, stop = at[going], stop[going]
    starts = np.flatnonzero(is_start)
    chosen = selectors[starts]
    words = chosen.astype(np.uint64) << _SELECTOR
    for selector in np.unique(chosen):
        rows = np.flatnonzero(chosen == selector)
        first = starts[rows]
        last_block = first // BLOCK * BLOCK + BLOCK
        packed = words[rows]
        for i in range(COUNTS[selector]):
            part = padded[first + i]
            if i:
                part[first + i >= last_block] = 0
            packed |= part << np.uint64(i * BITS[selector])
        words[rows] = packed
    return words, np.searchsorted(starts, begins), escapes


def unpack(words: np.ndarray, block_words: np.ndarray, count: int,
           escapes: np.ndarray) -> np.ndarray:
    """The ``count`` numbers of a run of whole blocks whose first words are ``block_words``."""
    selectors = (words >> _SELECTOR).astype(np.int64)
    places = np.concatenate([[0], np.cumsum(COUNTS[selectors])])
    padded = np.empty(places[-1], np.uint64)
    for selector in np.unique(selectors):
        rows = np.flatnonzero(selectors == selector)
        first, payload = places[rows], words[rows] & _PAYLOAD
        if selector == ESCAPE:
            padded[first] = escapes[payload.astype(np.int64)]
            continue
        mask = np.uint64((1 << int(BITS[selector])) - 1)
        for i in range(COUNTS[selector]):
            padded[first + i] = (payload >> np.uint64(i * BITS[selector])) & mask
    # The numbers of a block follow one another; what is left of its last word is dropped.
    starts = places[block_words]
    lengths = np.minimum(BLOCK, count - BLOCK * np.arange(len(starts)))
    shift = np.repeat(starts - np.arange(len(starts)) * BLOCK, lengths)
    return padded[np.arange(count) + shift]
