"""Packed numbers round trip; token files hold what the tokenizers library gives."""

from __future__ import annotations

import os
import random
import struct
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderlens.llm import simple8b, token_files

ODD = ["", None, "a", "  \n\n x  ", "don't I'll <|endoftext|>", "a" * 5000, "漢字かな" * 40,
       "½²Ⅷ 12x", "🙂🙂 é ", "\x1c a\x85b\xa0 c", "ΟΔΟΣ H̱ İx ́a", "end. end, Ünder; Õ!"]


@pytest.mark.parametrize("count", [0, 1, 4095, 4096, 4097, 20_000])
@pytest.mark.parametrize("bits", [1, 8, 17, 40, 64])
def test_numbers_round_trip(count, bits):
    chance = np.random.default_rng(count)
    values = chance.integers(0, 1 << bits, count, np.uint64)
    values >>= chance.integers(0, bits, count).astype(np.uint64)
    values[100:500] = 1
    words, blocks, escapes = simple8b.pack(values)
    assert (simple8b.unpack(words, blocks, count, escapes) == values).all()


def test_small_numbers_share_words():
    assert len(simple8b.pack(np.ones(simple8b.BLOCK, np.uint64))[0]) == -(-simple8b.BLOCK // 60)


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return token_files.default_tokenizer_file()


def expected(rows, tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    library.encode_special_tokens = True
    start, result = 0, []
    for doc_id, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        result.append((doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))))
        start += len(ids)
    return result


def test_files_match_the_library(spark, tokenizer_file, tmp_path):
    chance = random.Random(5)
    ranges = [(32, 127), (9, 14), (0x80, 0x300), (0x300, 0x370), (0x2000, 0x2070)]
    texts = ODD + ["".join(chr(chance.randrange(*chance.choice(ranges)))
                           for _ in range(chance.randrange(90))) for _ in range(400)]
    rows = [(3 * i - 50, text) for i, text in enumerate(texts)]
    mixed = random.Random(1).sample([(*row, "x") for row in rows], len(rows))
    docs = spark.createDataFrame(mixed, "doc_id long, text string, file string").repartition(7)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        files = token_files.write_token_files(docs, str(tmp_path), tokenizer_file, file_ids=900)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert files.count() > 3
    found = sorted(map(tuple, token_files.read_token_files(files).collect()))
    assert found == expected(rows, tokenizer_file)


def test_any_window_of_ids_can_be_read(tmp_path):
    ids = np.random.default_rng(3).integers(0, 49_000, 3 * simple8b.BLOCK + 77)
    writer = token_files.TokenWriter(str(tmp_path / "one.ids"))
    for start in range(0, len(ids), 5000):
        part = ids[start:start + 5000]
        writer.add(token_files.pa.array([start]), np.array([len(part)]), part)
    writer.close()
    reader = token_files.TokenReader(str(tmp_path / "one.ids"))
    for start, stop in [(0, 10), (4090, 4100), (4096, 8192), (5, len(ids)), (12_000, 10**9)]:
        assert (reader.ids(start, stop) == ids[start:stop]).all()


def test_null_and_repeated_ids_and_empty_table(spark, tokenizer_file, tmp_path):
    rows = [(None, "first"), (None, None), (4, "same"), (4, "same"), (4, "other words"), (9, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = token_files.read_token_files(
        token_files.write_token_files(docs, str(tmp_path / "a"), tokenizer_file)).collect()
    assert len(found) == 6
    ordered = sorted(found, key=lambda row: row["start"])
    assert [row["doc_id"] for row in ordered] == [None, None, 4, 4, 4, 9]
    assert [row["start"] for row in ordered[1:]] == [
        row["start"] + row["n_tokens"] for row in ordered[:-1]]
    none = token_files.write_token_files(docs.limit(0), str(tmp_path / "b"), tokenizer_file)
    assert token_files.read_token_files(none).count() == 0


def test_documents_table(spark, tokenizer_file, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = [tuple(row) for row in docs.select("doc_id", "text").orderBy("doc_id").collect()]
    found = sorted(map(tuple, token_files.document_token_files(spark, sf0001).collect()))
    assert found == expected(rows, tokenizer_file)
