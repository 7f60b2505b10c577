"""Classifiers on texts that were kept out of their training."""

from __future__ import annotations

import random
import zlib

from orderlens.llm import language, toxicity

# Invented vocabularies; the insults of the made-up language share stems.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "er"]}
INSULTS = ["zorbak", "zorbin", "zorbul"]


def made_up_texts(count: int) -> list[tuple]:
    chance = random.Random(9)
    rows = []
    for i in range(count):
        lang = chance.choice(["aa", "bb"])
        text = ["".join(chance.choices(SYLLABLES[lang], k=3)) for _ in range(chance.randrange(5, 60))]
        toxic = int(i % 5 == 1)
        if toxic:
            text.insert(chance.randrange(len(text)), chance.choice(INSULTS))
        rows.append((i, " ".join(text), lang, toxic))
    return rows


def test_toxic_texts_are_told_apart(spark, tmp_path):
    rows = made_up_texts(600)
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _, _ in rows] + [(None, None, 0.5), (None, "", 0.5)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, y) for i, _, _, y in rows] + [(1, None), (2, 0), (None, 1)],
                                   "doc_id long, toxic int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    found = {r["doc_id"]: r for r in toxicity.toxicity_scores(spark, str(tmp_path)).collect()}
    held = [(found[i], y) for i, _, _, y in rows if zlib.crc32(str(i).encode()) % 5 == 0]
    assert len(held) > 80 and all(row["held_out"] for row, _ in held)
    assert sum(row["predicted"] == y for row, y in held) >= 0.97 * len(held)
    assert all(0 <= row["score"] <= 1 for row in found.values())
    kept = toxicity.without_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert abs(kept.count() - 482) <= 10


def test_scores_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.without_toxic(docs, labels).count() == 1
    assert toxicity.without_toxic(docs.limit(0), labels).count() == 0


def test_languages_of_held_out_texts(spark):
    rows = made_up_texts(400)
    docs = spark.createDataFrame([(i, t, lang, "x") for i, t, lang, _ in rows]
                                 + [(1000, None, "aa", ""), (1001, "12 !", None, ""), (None, "ka", "aa", "")],
                                 "doc_id long, text string, lang string, lang_pred string")
    found = {r["doc_id"]: r for r in language.predict(docs, language.fit(docs)).collect()}
    held = [i for i, *_ in rows if zlib.crc32(str(i).encode()) % 3 == 1]
    right = sum(found[i]["lang_pred"] == rows[i][2] for i in held)
    assert right >= 0.97 * len(held)
    assert found[1000]["lang_pred"] == found[1001]["lang_pred"] == "und"
    nothing = docs.limit(0)
    assert language.predict(docs, language.fit(nothing)).where("lang_pred != 'und'").count() == 0
