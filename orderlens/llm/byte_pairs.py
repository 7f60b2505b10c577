"""Byte-level BPE: whole texts to token ids by ranked merges, and back to bytes.

The merges run on the distinct words of a task, many words at a time: each
step joins, in every unfinished word, the adjacent pair whose union has the
lowest rank.  Results are spread over the texts' words and concatenated.
Decoding concatenates the tokens' byte strings.
"""

from __future__ import annotations

import base64
import collections
import functools
import hashlib
import heapq
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.frames import arrow_stage, pieces

RANK_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
NO_RANK = np.int32(2**31 - 1)
# Words up to this many bytes are merged side by side; longer ones one by one.
SIDE_BY_SIDE = 48
# Words remembered between batches of a task.
REMEMBERED = 1 << 18


class RankedMerges:
    """Merge rules and token bytes of a rank file (base64 token and rank per line)."""

    def __init__(self, lines: bytes):
        self.rank_of = {base64.b64decode(token): int(rank)
                        for token, rank in (line.split() for line in lines.splitlines() if line)}
        size = max(self.rank_of.values()) + 1
        self.token_bytes = [b""] * size
        for token, rank in self.rank_of.items():
            self.token_bytes[rank] = token
        self.pieces = pa.array(self.token_bytes, pa.large_binary())
        self.of_byte = np.array([self.rank_of[bytes([b])] for b in range(256)], np.int32)
        self.size = size
        rules = {}
        for token, rank in self.rank_of.items():
            for cut in range(1, len(token)):
                left, right = self.rank_of.get(token[:cut]), self.rank_of.get(token[cut:])
                if left is not None and right is not None:
                    rules[left * size + right] = rank
        self._table(rules)

    def _table(self, rules: dict[int, int]) -> None:
        """Open-addressed table from pair to rank, read by whole arrays at a time."""
        self.bits = max(4, (4 * len(rules)).bit_length())
        keys = np.fromiter(rules, np.int64, len(rules))
        ranks = np.fromiter(rules.values(), np.int32, len(rules))
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NO_RANK, np.int32)
        self.probes, slots = 0, self._slot(keys)
        while len(keys):
            self.probes += 1
            free = self.keys[slots] < 0
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.ranks[slots[placed]] = ranks[placed]
            keys, ranks = keys[~placed], ranks[~placed]
            slots = (slots[~placed] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        spread = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (spread >> np.uint64(64 - self.bits)).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * self.size + right
        slots = self._slot(keys)
        found = np.where(self.keys[slots] == keys, self.ranks[slots], NO_RANK)
        open_ = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] >= 0))
        for step in range(1, self.probes):
            if not len(open_):
                break
            at = (slots[open_] + step) & ((1 << self.bits) - 1)
            hit = self.keys[at] == keys[open_]
            found[open_[hit]] = self.ranks[at[hit]]
            open_ = open_[~hit & (self.keys[at] >= 0)]
        return found

    def merge_words(self, words: list[bytes]) -> list[np.ndarray]:
        """Token ids of each word."""
        result: list[np.ndarray] = [None] * len(words)
        by_width: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            rank = self.rank_of.get(word)
            if rank is not None:
                result[i] = np.array([rank], np.int32)
            elif len(word) > SIDE_BY_SIDE:
                result[i] = self._merge_long(word)
            else:
                by_width.setdefault(len(word), []).append(i)
        for width, members in by_width.items():
            data = np.frombuffer(b"".join([words[i] for i in members]), np.uint8)
            merged, lengths = self._merge_equal(self.of_byte[data].reshape(-1, width))
            for i, ids, length in zip(members, merged, lengths.tolist()):
                result[i] = ids[:length]
        return result

    def _merge_equal(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge rows of equally many bytes; the first ``length`` ids of each row count."""
        count, width = ids.shape
        out = np.zeros((count, width), np.int32)
        lengths = np.full(count, width)
        rows = np.arange(count)
        ranks = np.full((count, width), NO_RANK, np.int32)
        ranks[:, :-1] = self.pair_ranks(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(
            count, width - 1)
        columns = np.arange(width)
        while len(rows):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            going = best != NO_RANK
            if not going.all():
                out[rows[~going], :ids.shape[1]] = ids[~going]
                rows, ids, ranks, at, best = (x[going] for x in (rows, ids, ranks, at, best))
                if not len(rows):
                    break
            lengths[rows] -= 1
            # Close the gap that the right half of the merged pair leaves.
            line = np.arange(len(rows))
            source = np.minimum(columns[None, :] + (columns[None, :] > at[:, None]), width - 1)
            ids = np.take_along_axis(ids, source, 1)
            ranks = np.take_along_axis(ranks, source, 1)
            ids[line, at] = best
            ranks[:, -1] = NO_RANK
            length = lengths[rows]
            ranks[line, length - 1] = NO_RANK
            for first in (at - 1, at):
                ok = np.flatnonzero((first >= 0) & (first + 1 < length))
                ranks[ok, first[ok]] = self.pair_ranks(ids[ok, first[ok]], ids[ok, first[ok] + 1])
        return out, lengths

    def _merge_long(self, word: bytes) -> np.ndarray:
        """Merge one word of any length in n log n steps over a linked list of its tokens."""
        ids = self.of_byte[np.frombuffer(word, np.uint8)]
        first = self.pair_ranks(ids[:-1], ids[1:])
        queue = [(int(first[i]), int(i)) for i in np.flatnonzero(first != NO_RANK)]
        heapq.heapify(queue)
        tokens = ids.tolist()
        after = list(range(1, len(tokens) + 1))
        before = list(range(-1, len(tokens) - 1))
        rank_of, token_bytes = self.rank_of, self.token_bytes

        def rank_at(i: int) -> int | None:
            j = after[i]
            if j >= len(tokens):
                return None
            return rank_of.get(token_bytes[tokens[i]] + token_bytes[tokens[j]])

        while queue:
            rank, i = heapq.heappop(queue)
            if tokens[i] < 0 or rank_at(i) != rank:
                continue
            gone = after[i]
            tokens[i], tokens[gone] = rank, -1
            after[i] = after[gone]
            if after[i] < len(tokens):
                before[after[i]] = i
            for start in (before[i], i):
                if start >= 0 and (new := rank_at(start)) is not None:
                    heapq.heappush(queue, (new, start))
        return np.array([t for t in tokens if t >= 0], np.int32)


class TextEncoder:
    """Encodes texts word by word, remembering the ids of words already merged."""

    def __init__(self, merges: RankedMerges):
        self.merges = merges
        self.words = regex.compile(SPLIT_PATTERN).findall
        self._forget()

    def _forget(self) -> None:
        # Numbers words in the order in which they first appear.
        self.number: dict[str, int] = collections.defaultdict(itertools.count().__next__)
        self.ids = np.empty(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Offsets per text and the concatenated token ids (a null text has none)."""
        if len(self.number) > REMEMBERED:
            self._forget()
        number, known = self.number, len(self.number)
        order, counts = [], []
        for text in texts:
            found = self.words(text) if text else []
            counts.append(len(found))
            order.extend(map(number.__getitem__, found))
        new = list(itertools.islice(number, known, None))
        if new:
            merged = self.merges.merge_words([w.encode("utf-8") for w in new])
            lengths = np.fromiter(map(len, merged), np.int64, len(merged))
            self.ids = np.concatenate([self.ids, *merged])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
        at = np.array(order, np.int64)
        starts, lengths = self.ends[at], self.ends[at + 1] - self.ends[at]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        stream = self.ids[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])]
        return ends[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)], stream


@functools.lru_cache(maxsize=2)
def _merges(lines: bytes) -> RankedMerges:
    return RankedMerges(lines)


def _decode(merges: RankedMerges, ids: pa.Array) -> memoryview:
    """The concatenated bytes of tokens."""
    taken = merges.pieces.take(ids)
    offsets = np.frombuffer(taken.buffers()[1], np.int64)
    return memoryview(taken.buffers()[2] or b"").cast("B")[offsets[0]:offsets[len(taken)]]


def rank_file_bytes(spark: SparkSession, path: str):
    """The rank file (a few MB at most, whatever the corpus), broadcast to the executors."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode_texts(docs: DataFrame, rank_file: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``id_column`` and ``token_ids`` (array of int) of every row; a null text has no tokens.

    Repeated rows are encoded each for itself; other columns of ``docs`` are not
    read.  The ids are decoded again at once, and the job fails if they don't
    give back the texts byte for byte.
    """
    lines = rank_file_bytes(docs.sparkSession, rank_file)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = _merges(lines.value)
        encoder = TextEncoder(merges)
        for batch in batches:
            for part in pieces(batch, "text"):
                texts = part.column("text").to_pylist()
                ends, ids = encoder.encode(texts)
                if _decode(merges, pa.array(ids)) != "".join(t or "" for t in texts).encode():
                    raise ValueError("decoded tokens differ from the text")
                tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([part.column("id"), tokens],
                                                 [id_column, "token_ids"])

    columns = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return arrow_stage(columns, step,
                       f"`{id_column}` {docs.schema[id_column].dataType.simpleString()}, "
                       "token_ids array<int>")


def decode_tokens(encoded: DataFrame, rank_file: str, id_column: str = "doc_id") -> DataFrame:
    """``id_column`` and ``decoded`` (binary) for the rows of :func:`encode_texts`.

    The result is binary because single tokens may hold parts of a character.
    A null token list decodes to no bytes.
    """
    lines = rank_file_bytes(encoded.sparkSession, rank_file)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = _merges(lines.value)
        for batch in batches:
            tokens = batch.column("token_ids")
            decoded = [bytes(_decode(merges, row.values)) if row.is_valid else b""
                       for row in tokens]
            yield pa.RecordBatch.from_arrays([batch.column(id_column),
                                              pa.array(decoded, pa.binary())],
                                             [id_column, "decoded"])

    return arrow_stage(encoded.select(id_column, "token_ids"), step,
                       f"`{id_column}` {encoded.schema[id_column].dataType.simpleString()}, "
                       "decoded binary")


def round_trip_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode every text, decode its ids, and report digests of both in one pass.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (ids as little-endian
    unsigned 32-bit integers), ``decoded_sha256`` (decoded bytes).
    """
    lines = rank_file_bytes(docs.sparkSession, rank_file)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = _merges(lines.value)
        encoder = TextEncoder(merges)
        for batch in batches:
            for part in pieces(batch, "text"):
                ends, ids = encoder.encode(part.column("text").to_pylist())
                words = memoryview(ids.astype("<u4")).cast("B")
                ids = pa.array(ids)
                spans = list(zip(ends[:-1].tolist(), ends[1:].tolist()))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(np.diff(ends), pa.int64()),
                    pa.array([hashlib.sha256(words[4 * a:4 * b]).hexdigest() for a, b in spans],
                             pa.string()),
                    pa.array([hashlib.sha256(_decode(merges, ids[a:b])).hexdigest()
                              for a, b in spans], pa.string()),
                ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return arrow_stage(docs.select("doc_id", "text"), step,
                       "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_digests(spark: SparkSession, location: str) -> DataFrame:
    """Round trip of the ``documents`` table with the rank file in ``TOKENIZER_DIR``."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    return round_trip_digests(docs, default_rank_file())
