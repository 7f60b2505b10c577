"""Token ids of a corpus in compact binary files, in the order of document ids.

A file holds the ids of a run of documents one after another, packed by
:mod:`orderlens.llm.simple8b`, followed by its tables: where each block
begins, the escapes, and the id and number of tokens of every document.  So a
reader gets at any document, or any window of ids, with one small read.
"""

from __future__ import annotations

import functools
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as storage
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm import simple8b
from orderlens.llm.frames import ADDRESS, arrow_stage, pieces, saved, with_address
from orderlens.llm.word_columns import byte_map, split_words
from orderlens.session import new_output_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
MAGIC = b"S8BTOKEN"
# A new file begins once the current one has this many ids.
FILE_IDS = 1 << 26
# Ids read in one step.
READ_IDS = 256 * simple8b.BLOCK
# Words that a worker remembers between batches and tasks (about 150 bytes each).
REMEMBERED = 3 << 19

BLANKS = byte_map(b"\t\n\v\f\r")
WORD_END = "</w>"
# One run of letters that have no accents apart, and perhaps one mark after it.
PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,;:!?]?$"


class WordTokenizer:
    """Ids of whole texts by a tokenizer that never joins characters over white space.

    Such a tokenizer gives a text the ids of its words, one word after another,
    so each distinct word is encoded once and remembered.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self._forget()

    def _forget(self) -> None:
        self.number: dict[bytes, int] = {}
        self.ids = np.empty(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: pa.Array) -> None:
        """Encode new words; plain ones many at a time, since their tokens show where they end."""
        text = words.cast(pa.large_string())
        plain = pc.match_substring_regex(text, PLAIN_WORD)
        easy = text.filter(plain)
        parts = 1 + pc.match_substring_regex(easy, "[.,;:!?]$").to_numpy(zero_copy_only=False)
        easy_words = easy.to_pylist()
        joined = self._encode([" ".join(easy_words[i:i + 1000])
                               for i in range(0, len(easy_words), 1000)])
        ids = np.array([i for part in joined for i in part], np.int32)
        word_parts = np.flatnonzero(self.ends_word[ids]) + 1
        ends = word_parts[np.cumsum(parts) - 1]
        hard = self._encode(text.filter(pc.invert(plain)).to_pylist())
        lengths = np.concatenate([np.diff(ends, prepend=0), list(map(len, hard))]).astype(np.int64)
        self.ids = np.concatenate([self.ids, ids, *[np.array(h, np.int32) for h in hard]])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
        for part in (plain, pc.invert(plain)):
            for word in words.filter(part).to_pylist():
                self.number[word] = len(self.number)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Offsets per text and the concatenated ids; a null text has none."""
        counts, words = split_words(texts, BLANKS)
        if len(self.number) > REMEMBERED:
            self._forget()
        distinct = words.dictionary.to_pylist()
        new = [i for i, word in enumerate(distinct) if word not in self.number]
        if new:
            self._learn(words.dictionary.take(pa.array(new)))
        numbers = np.fromiter(map(self.number.__getitem__, distinct), np.int64, len(distinct))
        at = numbers[words.indices.to_numpy()]
        starts, lengths = self.ends[at], self.ends[at + 1] - self.ends[at]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        stream = self.ids[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])]
        return ends[np.concatenate([[0], np.cumsum(counts)])], stream


@functools.lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def _located(path: str) -> tuple[storage.FileSystem, str]:
    if ":/" in path:
        return storage.FileSystem.from_uri(path)
    return storage.LocalFileSystem(), os.path.abspath(path)


class TokenWriter:
    """Writes one file; memory holds its tables and less than a block of ids."""

    def __init__(self, path: str):
        files, place = _located(path)
        self.out = files.open_output_stream(place, compression=None)
        self.out.write(MAGIC)
        self.rest = np.empty(0, np.uint64)
        self.words, self.ids = 0, 0
        self.blocks, self.escapes, self.documents, self.lengths = [], [], [], []

    def _write(self, ids: np.ndarray) -> None:
        words, blocks, escapes = simple8b.pack(ids, sum(map(len, self.escapes)))
        self.out.write(words.astype("<u8").tobytes())
        self.blocks.append(self.words + blocks)
        self.escapes.append(escapes)
        self.words += len(words)

    def add(self, documents: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> None:
        """Append documents: their ids, how many tokens each has, and all tokens in order."""
        self.documents.append(documents)
        self.lengths.append(lengths)
        self.ids += len(ids)
        ids = np.concatenate([self.rest, ids.astype(np.uint64)])
        whole = len(ids) // simple8b.BLOCK * simple8b.BLOCK
        if whole:
            self._write(ids[:whole])
        self.rest = ids[whole:]

    def close(self) -> None:
        if len(self.rest):
            self._write(self.rest)
        documents = pa.chunked_array(self.documents, pa.int64())
        sizes = [self.words, sum(map(len, self.blocks)), sum(map(len, self.escapes)),
                 len(documents), self.ids]
        for table in (*self.blocks, *self.escapes, documents.fill_null(0).to_numpy(),
                      documents.is_null().to_numpy().astype(np.int64), *self.lengths, sizes):
            self.out.write(np.asarray(table).astype("<u8").tobytes())
        self.out.write(MAGIC)
        self.out.close()


class TokenReader:
    """A file's tables, and its ids from any place to any other."""

    def __init__(self, path: str):
        files, place = _located(path)
        self.file = files.open_input_file(place)
        size = self.file.size()
        footer = self.file.read_at(48, size - 48)
        if self.file.read_at(8, 0) != MAGIC or footer[40:] != MAGIC:
            raise ValueError(f"not a complete token file: {path}")
        words, blocks, escapes, documents, self.ids_total = map(int, np.frombuffer(footer[:40], "<u8"))
        tables = np.frombuffer(self.file.read_at(size - 56 - 8 * words, 8 + 8 * words), "<i8")
        cuts = np.cumsum([blocks, escapes, documents, documents])
        first, self.escapes, ids, missing, self.lengths = np.split(tables, cuts)
        self.escapes = self.escapes.view(np.uint64)
        self.blocks = np.append(first, words)
        self.documents = pa.array(ids, mask=missing.astype(bool))

    def ids(self, start: int, stop: int) -> np.ndarray:
        stop = min(stop, self.ids_total)
        first, last = start // simple8b.BLOCK, -(-stop // simple8b.BLOCK)
        if last <= first:
            return np.empty(0, np.uint64)
        begin, end = int(self.blocks[first]), int(self.blocks[last])
        words = np.frombuffer(self.file.read_at(8 * (end - begin), 8 + 8 * begin), "<u8")
        base = first * simple8b.BLOCK
        count = min(last * simple8b.BLOCK, self.ids_total) - base
        ids = simple8b.unpack(words, self.blocks[first:last] - begin, count, self.escapes)
        return ids[start - base:stop - base]


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str,
                      file_ids: int = FILE_IDS) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) and write the ids under ``folder`` by ascending id.

    Every document ends with id 1, so a null or empty text has that id alone.
    Null ids come first; rows with the same id follow where they are stored.
    Returns the complete files: ``file``, ``documents``, ``ids`` and ``start``,
    the number of ids in the files before it.  Files of tasks that were run
    twice aren't listed, so they count for nothing.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    key = [F.col("doc_id").asc_nulls_first(), *ADDRESS]
    ordered = (with_address(docs).select(F.col("doc_id").cast("long"), "text", *ADDRESS)
               .orderBy(*key))

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        files, base = _located(folder)
        files.create_dir(base, recursive=True)
        done, writer = [], None
        for batch in batches:
            for part in pieces(batch, "text"):
                ends, ids = tokenizer.encode(part.column("text"))
                if writer is None:
                    name = f"{folder}/{uuid.uuid4().hex}.ids"
                    writer = TokenWriter(name)
                    done.append({"file": name} | part.slice(0, 1).drop_columns("text").to_pylist()[0])
                writer.add(part.column("doc_id"), np.diff(ends) + 1,
                           np.insert(ids, ends[1:], END_OF_DOCUMENT))
                done[-1] |= {"documents": sum(map(len, writer.documents)), "ids": writer.ids}
                if writer.ids >= file_ids:
                    writer.close()
                    writer = None
        if writer is not None:
            writer.close()
        yield pa.RecordBatch.from_pylist(done, pa.schema(
            [("file", pa.string()), *((c, pa.int64()) for c in
                                      ("doc_id", *ADDRESS, "documents", "ids"))]))

    written = saved(arrow_stage(ordered, step, "file string, doc_id long, "
                                f"{ADDRESS[0]} long, {ADDRESS[1]} long, documents long, ids long"),
                    "token-files")
    # One row per file, so few even for a large corpus.
    before = Window.orderBy(*key).rowsBetween(Window.unboundedPreceding, -1)
    return written.select("file", "documents", "ids",
                          F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the listed files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it.  The checksum is taken
    over the ids as little-endian unsigned 32-bit integers.
    """
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(*(c.to_pylist() for c in batch.columns)):
                reader = TokenReader(path)
                ends = np.cumsum(reader.lengths)
                sums = np.zeros(len(ends), np.int64)
                for start in range(0, reader.ids_total, READ_IDS):
                    ids = reader.ids(start, start + READ_IDS)
                    data = memoryview(ids.astype("<u4")).cast("B")
                    at, row = 0, int(np.searchsorted(ends, start, "right"))
                    while at < len(ids):
                        stop = min(int(ends[row]) - start, len(ids))
                        sums[row] = zlib.crc32(data[4 * at:4 * stop], int(sums[row]))
                        at, row = stop, row + 1
                yield pa.RecordBatch.from_arrays(
                    [reader.documents, pa.array(base + ends - reader.lengths),
                     pa.array(reader.lengths), pa.array(sums)],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.select("file", "start").repartition(
        4 * files.sparkSession.sparkContext.defaultParallelism)
    return arrow_stage(spread, step, "doc_id long, start long, n_tokens long, ids_crc32 long")


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def document_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Write the ``documents`` table as token files and report what they hold for each document."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    return read_token_files(write_token_files(docs, new_output_dir(spark, "tokens"),
                                              default_tokenizer_file()))
