"""Token ids against the tiktoken library, and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random
import struct

import pytest
import tiktoken

from orderlens.llm import byte_pairs

ODD = ["", None, "a", "  \n\n x  ", "don't I'll <|endoftext|>", "a" * 5000, "漢字かな" * 40,
       "½²Ⅷ 12x", "🙂🙂 é ", "\x1c a\x85b\xa0 c", " " * 200 + "x"]


@pytest.fixture(scope="module")
def rank_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return byte_pairs.default_rank_file()


@pytest.fixture(scope="module")
def texts() -> list:
    chance = random.Random(2)
    ranges = [(32, 127), (9, 14), (0x80, 0x300), (0x2000, 0x2070), (0x3000, 0x3100)]
    return ODD + ["".join(chr(chance.randrange(*chance.choice(ranges)))
                          for _ in range(chance.randrange(90))) for _ in range(400)]


def test_ids_and_bytes_match_the_library(spark, rank_file, texts):
    with open(rank_file, "rb") as file:
        merges = byte_pairs.RankedMerges(file.read())
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN,
                                mergeable_ranks=merges.rank_of, special_tokens={})
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_tokens int")
    encoded = byte_pairs.encode_texts(docs, rank_file)
    ids = {row["doc_id"]: row["token_ids"] for row in encoded.collect()}
    decoded = {row["doc_id"]: row["decoded"]
               for row in byte_pairs.decode_tokens(encoded, rank_file).collect()}
    digests = {row["doc_id"]: row for row in
               byte_pairs.round_trip_digests(docs, rank_file).collect()}
    for i, text in enumerate(texts):
        assert ids[i] == library.encode_ordinary(text or "")
        assert bytes(decoded[i]) == (text or "").encode()
        assert digests[i]["n_tokens"] == len(ids[i])
        packed = struct.pack(f"<{len(ids[i])}I", *ids[i])
        assert digests[i]["ids_sha256"] == hashlib.sha256(packed).hexdigest()
        assert digests[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_empty_table(spark, rank_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.encode_texts(docs, rank_file).count() == 0
