"""Word hashes of whole text columns, computed on the UTF-8 bytes of Arrow batches.

Operators that compare documents by their words (shingles, windows) only need
to know which words are equal.  These helpers turn every word of a text column
into a 64-bit hash with a handful of numpy passes over the column's buffer,
without building Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes hashed in one step: small enough for its arrays to stay in cache.
BLOCK_BYTES = 1 << 19

_ODD = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(
    1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS = _powers(_ODD, BLOCK_BYTES)
_INVERSES = _powers(pow(_ODD, -1, 1 << 64), BLOCK_BYTES)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class WordHasher:
    """Hashes the words of texts; a word is a maximal run of bytes outside ``separators``.

    ASCII capitals count as small letters.  All separators must be ASCII, so
    that no multi-byte character is ever cut.
    """

    def __init__(self, separators: bytes):
        self.values = _BYTE_VALUES.copy()
        self.is_word = np.ones(256, bool)
        self.is_word[list(separators)] = False
        capitals = np.arange(ord("A"), ord("Z") + 1)
        self.values[capitals] = self.values[capitals + 32]
        self.is_word[capitals] = self.is_word[capitals + 32]
        self.values[~self.is_word] = 0

    def _block(self, data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start offsets and raw hashes of the words of ``data``; a word ends at every cut."""
        inside = self.is_word[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        first[cuts] = inside[cuts]
        starts = np.flatnonzero(first)
        if not len(starts):
            return starts, np.empty(0, np.uint64)
        weighted = self.values[data] * _POWERS[:len(data)]
        return starts, np.add.reduceat(weighted, starts) * _INVERSES[starts]

    def _long_text(self, data: np.ndarray) -> np.ndarray:
        """Word hashes of one text of any length, block by block; long words span blocks."""
        parts, carry, carry_power = [], 0, 1
        open_word = False
        for at in range(0, len(data), BLOCK_BYTES):
            block = data[at:at + BLOCK_BYTES]
            starts, raw = self._block(block, np.zeros(1, np.int64))
            continues = open_word and bool(self.is_word[block[0]])
            if continues:
                carry = (carry + int(raw[0]) * carry_power) & _MASK
                starts, raw = starts[1:], raw[1:]
                whole_block = not len(starts) and bool(self.is_word[block].all())
                if whole_block:
                    carry_power = carry_power * pow(_ODD, len(block), 1 << 64) & _MASK
                    continue
            if open_word:
                parts.append(np.array([carry], np.uint64))
            open_word = bool(len(starts)) and bool(self.is_word[block[-1]])
            if open_word:
                carry = int(raw[-1])
                carry_power = pow(_ODD, len(block) - int(starts[-1]), 1 << 64)
                raw = raw[:-1]
            parts.append(raw)
        if open_word:
            parts.append(np.array([carry], np.uint64))
        return np.concatenate(parts) if parts else np.empty(0, np.uint64)

    def batches(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(first row, word counts per row, word hashes)`` for runs of rows.

        Null texts have no words.  Runs are cut so that memory stays bounded
        whatever the length of the texts.
        """
        offsets, data = text_buffers(texts)
        rows, row = len(offsets) - 1, 0
        while row < rows:
            end = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1
            if end <= row:
                hashes = self._long_text(data[offsets[row]:offsets[row + 1]])
                yield row, np.array([len(hashes)]), mix(hashes)
                row += 1
                continue
            end = min(end, rows)
            block = data[offsets[row]:offsets[end]]
            local = offsets[row:end + 1] - offsets[row]
            cuts = local[:-1]
            starts, raw = self._block(block, cuts[cuts < len(block)])
            yield row, np.diff(np.searchsorted(starts, local)), mix(raw)
            row = end


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and UTF-8 bytes of a string column; null rows are empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = (np.frombuffer(data_buffer, np.uint8) if data_buffer is not None and data_buffer.size
            else np.empty(0, np.uint8))
    return offsets, data


def rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive word hashes (empty when there are fewer)."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:count].copy()
    for step in range(1, width):
        total = total * np.uint64(_ODD) + hashes[step:step + count]
    return mix(total)
