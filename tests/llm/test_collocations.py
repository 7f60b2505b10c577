"""Collocations against a plain count over small texts."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from orderlens.llm import collocations, phrase_counts

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, longest=3, least=10, most=2000, share=50):
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = set()
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        found = []
        for phrase, a in frequent.items():
            if any(100 * b >= share * a and len(other) > len(phrase)
                   and any(other[i:i + len(phrase)] == phrase for i in range(len(other)))
                   for other, b in frequent.items()):
                continue
            score, _, left, right = min(
                (1_000_000 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k,
                 count[phrase[:k]], count[phrase[k:]]) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:most], 1):
            result.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return result


def texts(seed: int, rows: int = 300) -> list:
    chance = random.Random(seed)
    words = ["the", "The", "of", "é", "É", "漢字", "new", "york", "city", "a", "b c", "\x1c", "x-y"]
    gaps = [" ", " ", " ", " ", "\t", "  ", ". ", ",", "\n", "\x0b", "?! "]
    result = [("".join(chance.choice(words) + chance.choice(gaps) for _ in range(chance.randrange(40))),
               chance.choice(["en", "en", "fr", None, "und"])) for _ in range(rows)]
    return result + [(None, "en"), ("", None), ("new york city " * 3000, "en"), ("...", "de"),
                     ("new york city", "en"), ("new york city", "en")]


@pytest.mark.parametrize("longest, most, route_suffixes", [(3, 2000, 1 << 20), (3, 7, 2000),
                                                           (2, 2000, 500), (4, 2000, 3000)])
def test_equals_a_plain_count(spark, monkeypatch, longest, most, route_suffixes):
    # Small routes make common leading words and many tasks out of few rows.
    monkeypatch.setattr(collocations, "ROUTE_SUFFIXES", route_suffixes)
    # Only names of one or two bytes are shared; blocks bring the others.
    monkeypatch.setattr(collocations, "SHARED_NAME_BYTES", 2)
    rows = texts(longest)
    docs = spark.createDataFrame([(*row, i, "x") for i, row in enumerate(rows)],
                                 "text string, lang string, count int, phrase string").repartition(5)
    found = set(map(tuple, collocations.collocations(docs, longest=longest, most=most).collect()))
    assert found == brute_force(rows, longest, most=most)


def test_no_rows_without_texts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert collocations.collocations(docs).count() == 0
    docs = spark.createDataFrame([(1, None, None), (2, "  ", "en")], "doc_id long, text string, lang string")
    assert collocations.collocations(docs).count() == 0


def test_scores_of_large_counts_are_exact(spark):
    # The products here need more than 64 bits.
    a, left, right = 30_000_000_001, 30_000_000_007, 30_000_000_011
    phrases = spark.createDataFrame([("en", ["p", "q"], "p q", a)],
                                    "lang string, words array<string>, phrase string, count long")
    counts = spark.createDataFrame([("en", "p", left), ("en", "q", right)],
                                   "lang string, phrase string, count long")
    assert collocations._scored(phrases, counts).first()["score"] == 10**6 * a * a // (left * right)


def test_quicksort_counts_every_frequent_beginning():
    chance = np.random.default_rng(4)
    columns = chance.zipf(1.3, (3, 30_000)).clip(1, 500) - 2
    for before, after in zip(columns, columns[1:]):
        after[before == phrase_counts.END] = phrase_counts.END
    weights = chance.integers(1, 4, 30_000)
    expected = {}
    for depth in range(1, 4):
        totals = collections.Counter()
        for column, weight in zip(columns[:depth].T.tolist(), weights.tolist()):
            totals[tuple(column)] += weight
        expected |= {p: n for p, n in totals.items() if n >= 25 and phrase_counts.END not in p}
    found = {}
    for depth, at, counts in phrase_counts.frequent_beginnings(columns, weights, 25):
        found |= {tuple(columns[:depth, i].tolist()): n for i, n in zip(at, counts.tolist())}
    assert found == expected


def test_words_take_four_bytes_in_each_copy():
    batch = pa.RecordBatch.from_pydict({"lang": ["en", "fr"], "text": ["a b, c", "a b c d"]})
    (names, language, text, words), = collocations._streams(iter([batch]))
    suffixes = collocations._suffixes(language, text, words, 3)
    assert {a.itemsize for a in (language, text, words, suffixes)} == {4}
    assert [names[i].as_py() for i in language[[0, -1]]] == [b"en", b"fr"]
