"""Benchmark passages in documents against a search for every window."""

from __future__ import annotations

import os
import re

from orderlens.llm import decontamination


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                      re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs: list, items: list) -> list:
    windows: dict[tuple, set] = {}
    for item, text in items:
        own = words(text)
        width = min(13, len(own))
        for i in range(len(own) - width + 1):
            if width:
                windows.setdefault(tuple(own[i:i + width]), set()).add(
                    "" if item is None else str(item))
    found = []
    for doc, text in docs:
        own, hit, names = words(text), set(), set()
        for width in {len(window) for window in windows}:
            for i in range(len(own) - width + 1):
                if item := windows.get(tuple(own[i:i + width])):
                    hit.update(range(i, i + width))
                    names |= item
        found.append((-1 if doc is None else doc, len(own), len(hit), sorted(names)))
    return sorted(found)


def actual(docs, benchmark) -> list:
    return sorted((-1 if r["doc_id"] is None else r["doc_id"], r["n_words"], r["n_hit"], r["items"])
                  for r in decontamination.contamination(docs, benchmark).collect())


def test_generated_tables_with_odd_rows(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet")).select("doc_id", "text")
    items = spark.read.parquet(os.path.join(odd, "benchmark.parquet")).select("item_id", "text")
    assert actual(docs, items) == expected([*map(tuple, docs.collect())],
                                           [*map(tuple, items.collect())])


def test_short_repeated_and_empty_items(spark):
    passage = " ".join(f"q{i}" for i in range(14))
    docs = [(1, "a b Short item, here z"), (1, "a b Short item, here z"), (None, None), (3, ""),
            (4, "x " * 40), (5, "W " * 300_001 + passage), (6, " ".join(passage.split()[:12]))]
    items = [(7, "short ITEM here"), (7, "short ITEM here"), (8, "x " * 14), (None, ""),
             (9, passage), (None, "item here z")]
    frames = (spark.createDataFrame(docs, "doc_id long, text string"),
              spark.createDataFrame(items, "item_id long, text string"))
    assert actual(*frames) == expected(docs, items)
    assert actual(frames[0], frames[1].limit(0)) == expected(docs, [])
    assert actual(frames[0].limit(0), frames[1]) == []
    kept = decontamination.without_benchmark(*frames)
    assert sorted(r["doc_id"] or -1 for r in kept.collect()) == [-1, 3, 5, 6]


def test_passage_in_many_documents_and_items_is_matched_once_each(spark, monkeypatch):
    shared = "read the text below with care and then choose the one best answer"
    docs = [(i, f"{shared} d{i} " + f"e{i} " * (i % 9)) for i in range(300)]
    items = [(i, f"q{i} {shared} a{i} b{i}") for i in range(300)]
    matches, find = [], decontamination.window_hits

    def counted(*frames):
        found = find(*frames)
        matches.append(found.count())
        return found

    monkeypatch.setattr(decontamination, "window_hits", counted)
    frames = (spark.createDataFrame(docs, "doc_id long, text string"),
              spark.createDataFrame(items, "item_id long, text string"))
    assert actual(*frames) == expected(docs, items)
    assert matches == [300]


def test_clashing_column_names(spark):
    docs = spark.createDataFrame([(1, "one two three", 5, 6, "x")],
                                 "doc_id long, text string, start long, print long, items string")
    benchmark = spark.createDataFrame([(1, "two three", 7)], "item_id long, text string, width int")
    assert actual(docs, benchmark) == [(1, 3, 2, ["1"])]
    assert decontamination.without_benchmark(docs, benchmark).columns == docs.columns
