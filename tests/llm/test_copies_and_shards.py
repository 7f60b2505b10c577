"""Exact copies by streaming state, and shards of equal size."""

from __future__ import annotations

import zlib

from pyspark.sql import functions as F

from orderlens.llm import exact_copies, sharding

SCHEMA = "doc_id long, text string, digest int"
ROWS = [(None, "a  b", 1), (None, "a b", 2), (4, None, 3), (4, "", 4), (4, "", 4), (9, "a\tb", 9),
        (3, "b a", 5), (12, "b a", 5), (13, " ba", 5)]


def groups(found) -> list:
    return sorted((r["doc_id"] or -1, r["first"]["doc_id"], r["copies"]) for r in found.collect())


def test_copies_of_rows_with_missing_and_repeated_ids(spark):
    expected = sorted([(-1, 9, 3), (-1, 9, 3), (9, 9, 3), (4, 4, 3), (4, 4, 3), (4, 4, 3),
                       (3, 3, 2), (12, 3, 2), (13, 13, 1)])
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(4)
    assert groups(exact_copies.find_copies(docs, files_per_batch=1)) == expected
    # A digest that can't tell texts of equal length apart: whole texts decide.
    assert groups(exact_copies.find_copies(docs, digest=F.length)) == expected


def test_different_texts_are_told_apart_in_every_part_of_a_group(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "PART_COPIES", 3)
    texts = ["same"] * 40 + ["sane"] + ["other"] * 7
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    # Texts of one length share this digest, so whole texts must decide.
    found = exact_copies.find_copies(docs, lambda text: F.length(text).cast("string")).collect()
    assert {r["doc_id"]: (r["first"]["doc_id"], r["copies"]) for r in found} == {
        i: (texts.index(text), texts.count(text)) for i, text in enumerate(texts)}


def test_one_row_of_each_text_stays(spark):
    kept = exact_copies.without_copies(spark.createDataFrame(ROWS, SCHEMA))
    assert kept.columns == ["doc_id", "text", "digest"]
    assert sorted(row["doc_id"] for row in kept.collect()) == [3, 4, 9, 13]
    assert exact_copies.without_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def check_shards(rows, texts: list) -> None:
    sizes = [0] * sharding.SHARDS
    slots: dict[int, list] = {}
    for row in rows:
        sizes[row["shard"]] += row["size"]
        slots.setdefault(row["shard"], []).append(row["slot"])
    largest = max(len((t or "").encode()) + 1 for t in texts)
    assert max(sizes) - min(sizes) <= 2 * largest
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted((r["size"], r["text_crc32"]) for r in rows) == sorted(
        (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for t in texts)


def test_shards_are_even_whatever_the_sizes_and_ids(spark):
    texts = ["x" * (i * 37 % 900) for i in range(3000)] + ["é" * 20_000, None, ""]
    # One id holds a third of all rows.
    docs = spark.createDataFrame([(None if i % 50 == 0 else 5 if i % 3 == 0 else i, t, 0)
                                  for i, t in enumerate(texts)], SCHEMA).repartition(5)
    check_shards(sharding.assign_shards(docs).collect(), texts)


def test_overfull_ranges_are_subdivided(spark, monkeypatch):
    monkeypatch.setattr(sharding, "RANGES", 64)
    monkeypatch.setattr(sharding, "DRAWS", 1)
    texts = ["y" * (3000 if i > 1900 else 1) for i in range(2000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    check_shards(sharding.assign_shards(docs).collect(), texts)


def test_no_rows_no_shards(spark):
    assert sharding.assign_shards(spark.createDataFrame([], SCHEMA)).count() == 0
