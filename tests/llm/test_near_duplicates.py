"""Components of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from orderlens.llm import shingle_join
from orderlens.llm.frames import with_address
from orderlens.llm.signature_tree import SignatureTree
from orderlens.llm.words import WordHasher

SCHEMA = "doc_id long, text string, digest string"


def shingles(text: str | None, width: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+",
                       re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def expected(rows, width: int, percent: int) -> dict:
    sets = {row[0]: shingles(row[1], width) for row in rows}
    root, links = {i: i for i in sets}, dict.fromkeys(sets, 0)
    for i in sorted(sets):
        for j in sets:
            common = len(sets[i] & sets[j])
            if common and 100 * common >= percent * len(sets[i] | sets[j]):
                links[i] += i != j
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = {k: new if r == old else r for k, r in root.items()}
    return {i: (len(sets[i]), root[i], links[i]) for i in sets}


def made_up_rows() -> list[tuple]:
    """Invented texts: chains of edited copies, equal texts, short, empty and missing ones."""
    chance = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(12):
        text = [chance.choice(words) for _ in range(chance.choice([4, 30, 120]))]
        for _ in range(8):
            rows.append(" ".join(text))
            text = list(text)
            text[chance.randrange(len(text))] = chance.choice(words)
    rows += ["one two", "ONE  two", "one two three", "", None, " \t", "x " * 500, "long " * 300_000]
    chance.shuffle(rows)
    return [(i, text, "extra") for i, text in enumerate(rows)]


@pytest.mark.parametrize("part_hashes, part_sets", [(shingle_join.PART_HASHES, shingle_join.PART_SETS),
                                                    (shingle_join.PART_HASHES, 2), (200, 2)])
def test_components_and_link_counts_match_all_pairs(spark, monkeypatch, part_hashes, part_sets):
    monkeypatch.setattr(shingle_join, "PART_SETS", part_sets)
    rows = made_up_rows()
    found = shingle_join.find_near_duplicates(
        spark.createDataFrame(rows, SCHEMA).repartition(3), 4, 85, part_hashes).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["first"]["doc_id"], r["n_links"])
            for r in found} == expected(rows, 4, 85)


def test_parts_of_a_common_ngram_stay_one_family(spark):
    # All sets share one n-gram; two groups of sizes are too far apart for a link.
    sets = [(i, 100 + i % 7 if i < 500 else 300 + i % 40, 1, 1 + i % 16) for i in range(-500, 1000)]
    roots = {}
    for row in shingle_join._chained(spark.createDataFrame(
            sets, "digest long, size int, gram long, part int"), 85).collect():
        roots.setdefault(row["root"], set()).add(row["node"])
    assert sorted(map(len, roots.values())) == [500, 1000]


def test_no_task_gets_most_of_a_large_family(spark):
    chance = random.Random(8)
    sets = [(1, i, chance.randrange(50, 400), 1) for i in range(2000)]
    units = shingle_join._paired(spark.createDataFrame(
        sets, "root long, digest long, size long, copies long"), 85, 100_000)
    sizes, held, met = {s[1]: s[2] for s in sets}, {}, set()
    for row in units.collect():
        held.setdefault((row["low"], row["high"]), []).append((row["digest"], row["side"]))
    for unit in held.values():
        assert sum(sizes[d] + 64 for d, _ in unit) < 150_000
        pairs = [(a, b) for a, s in unit for b, t in unit if a < b and s | t == 3]
        assert met.isdisjoint(pairs)
        met.update(pairs)
    assert all((a, b) in met for a in sizes for b in sizes
               if a < b and 100 * min(sizes[a], sizes[b]) >= 85 * max(sizes[a], sizes[b]))


def test_repeated_and_missing_ids_keep_one_row_per_component(spark):
    rows = [(None, "a b c d e f", "x"), (7, "a b c d e f", "y"), (7, "a b c d e f", "z"),
            (8, "", ""), (8, "", "")]
    kept = shingle_join.without_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "digest"]
    assert sorted(row["doc_id"] for row in kept.collect()) == [7, 8, 8]


def test_empty_table(spark):
    assert shingle_join.find_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("edits", [1, 8])
def test_tree_finds_all_partners(edits):
    chance = np.random.default_rng(3)
    sets = []
    for _ in range(8):
        first = chance.integers(0, 1 << 63, 60, dtype=np.uint64)
        for _ in range(25):
            members = first.copy()
            members[chance.integers(60, size=edits)] = chance.integers(0, 1 << 63, edits, dtype=np.uint64)
            sets.append(np.unique(members))
    weights = [1 + i % 3 for i in range(len(sets))]
    sides = [1 + i % 2 for i in range(len(sets))]
    for sided in (None, sides):
        found, component = SignatureTree(sets, 85, weights, sided).partners()
        root, links = list(range(len(sets))), [0] * len(sets)
        for i in range(len(sets)):
            for j in range(len(sets)):
                common = len(np.intersect1d(sets[i], sets[j]))
                if (i != j and (not sided or sides[i] != sides[j])
                        and 100 * common >= 85 * (len(sets[i]) + len(sets[j]) - common)):
                    links[i] += weights[j]
                    root = [root[i] if r == root[j] else r for r in root]
        assert found.tolist() == links
        assert len(set(zip(root, component.tolist()))) == len(set(root)) == len(set(component.tolist()))


def test_words_longer_than_a_block_hash_like_short_ones():
    import pyarrow as pa
    hasher = WordHasher(b" ")
    word = "ab" * 400_000
    (_, counts, hashes), = hasher.batches(pa.array([f"{word} {word} A a"]))
    assert counts.tolist() == [4]
    assert hashes[0] == hashes[1] and hashes[2] == hashes[3] and hashes[0] != hashes[2]


def test_levels_of_few_ngrams_stay_small(spark):
    rows = [(1, "a b c d e f"), (2, "a b c d e f"), (3, None)]
    docs = with_address(spark.createDataFrame(rows, "doc_id long, text string"))
    packed = shingle_join._commonness(shingle_join._describe(docs, 5))
    levels = shingle_join._levels(packed)
    assert sum(map(len, packed)) < 1 << 16 and len(levels) == 1 << shingle_join.COUNTERS
    # Two n-grams, each in two texts.
    assert levels[levels > 0].tolist() == [6, 6] and shingle_join._median(packed) == 0
