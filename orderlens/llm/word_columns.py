"""Splitting whole text columns into words inside Arrow, without Python strings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderlens.llm.words import text_buffers

SPACE, BREAK = ord(" "), ord("\n")


def byte_map(blanks: bytes, breaks: bytes = b"", lower: bool = False) -> bytes:
    """A table for :func:`split_words`: ASCII ``blanks`` part words, ``breaks`` are words of their own."""
    table = bytearray(range(256))
    if lower:
        table[ord("A"):ord("Z") + 1] = range(ord("a"), ord("z") + 1)
    for byte in blanks:
        table[byte] = SPACE
    for byte in breaks:
        table[byte] = BREAK
    return bytes(table)


def split_words(texts: pa.Array, table: bytes) -> tuple[np.ndarray, pa.DictionaryArray]:
    """How many words each text has, and all words in order; a null text has none.

    Every break is returned as the word ``b"\\n"``.
    """
    offsets, data = text_buffers(texts)
    first, last = int(offsets[0]), int(offsets[-1])
    mapped = data[first:last].tobytes().translate(table)
    column = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(texts), [None, pa.py_buffer((offsets - first).tobytes()),
                                        pa.py_buffer(mapped)])
    if BREAK in table:
        column = pc.replace_substring(column, b"\n", b" \n ")
    parts = pc.split_pattern(column, b" ")
    words, ends = parts.flatten(), parts.offsets.to_numpy()
    real = pc.not_equal(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    return np.diff(before[ends]), words.filter(real).dictionary_encode()
