"""Toxicity scores from a linear classifier over character n-grams.

Every n-gram that occurs in a text counts once, scaled by its naive Bayes
log-count ratio: how much commoner it is in toxic than in other labelled
texts.  A ratio is first brought nearer to 0 by twice its standard error, so
n-grams that a few toxic texts share by chance carry no evidence.  A logistic
regression over these scaled features gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.frames import arrow_stage
from orderlens.llm.ngrams import CharacterNgrams
from orderlens.llm.samples import id_bucket, per_class

ORDERS = (3, 4, 5)
# Longer n-grams count at the beginnings of words, where stems are.
BEGINNINGS = (6, 7, 8, 9)
BITS = 20
# Labelled texts that the classifier is fitted on, of each class at most.
TEXTS_PER_CLASS = 1500
# Rarer n-grams (in fewer of those texts) carry no evidence.
LEAST_TEXTS = 3
# Standard errors by which a log-count ratio is brought nearer to 0.
DOUBT = 2
# Weight updates, whatever the number of texts.
UPDATES = 9000
RATE = 0.1
SHRINKAGE = 1e-4


def ngrams() -> CharacterNgrams:
    return CharacterNgrams(ORDERS, BITS, BEGINNINGS)


def log_count_ratios(present: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """How much commoner each n-gram slot is in toxic texts; 0 where that isn't sure."""
    in_class = np.zeros((2, 1 << BITS))
    for x, y in zip(present, toxic):
        in_class[int(y), x] += 1
    totals = np.bincount(toxic.astype(int), minlength=2)
    shares = (in_class + 1) / (totals[:, None] + 2)
    ratio = np.log(shares[1] / shares[0])
    doubt = DOUBT * np.sqrt((1 / (in_class + 1)).sum(0))
    ratio = np.sign(ratio) * np.maximum(np.abs(ratio) - doubt, 0)
    ratio[in_class.sum(0) < LEAST_TEXTS] = 0
    return ratio


def fit_weights(present: list[np.ndarray], toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Weight per n-gram slot, NaN for slots without evidence, and intercept.

    Without texts of both classes no slot has evidence and the intercept gives
    the class seen (no texts at all: not toxic).
    """
    totals = np.bincount(toxic.astype(int), minlength=2)
    if not totals.all():
        return np.full(1 << BITS, np.nan, np.float32), 10.0 if totals[1] else -10.0
    ratio = log_count_ratios(present, toxic)
    present = [x[ratio[x] != 0] for x in present]
    weights, squares = np.zeros(len(ratio)), np.full(len(ratio), 1e-8)
    bias, bias_squares = 0.0, 1e-8
    order = np.random.default_rng(0)
    members = [np.flatnonzero(toxic == y) for y in (0, 1)]
    for update in range(UPDATES):
        # Classes take turns, so neither outweighs the other.
        i = order.choice(members[update % 2])
        x = present[i]
        scaled = ratio[x] / np.sqrt(len(x) + 1)
        margin = float((weights[x] * scaled).sum()) + bias
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic[i]
        step = error * scaled + SHRINKAGE * weights[x]
        squares[x] += step * step
        weights[x] -= RATE * step / np.sqrt(squares[x])
        bias_squares += error * error
        bias -= RATE * error / np.sqrt(bias_squares)
    return np.where(ratio == 0, np.nan, weights * ratio).astype(np.float32), bias


def fit(labelled: DataFrame) -> tuple[np.ndarray, float]:
    """Fit on ``labelled`` (``text``, ``toxic`` 0 or 1), a sample of bounded size, in one task."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = ngrams()
        rows = sorted((t or "", y) for batch in batches
                      for t, y in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        weights, bias = fit_weights([features.present(t) for t, _ in rows],
                                    np.array([y for _, y in rows], float))
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary()),
                                          pa.array([bias], pa.float64())], ["weights", "bias"])

    model = arrow_stage(labelled.select("text", "toxic").repartition(1), step,
                        "weights binary, bias double").first()
    if model is None:
        return fit_weights([], np.empty(0))
    return np.frombuffer(model["weights"], np.float32), model["bias"]


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = TEXTS_PER_CLASS) -> DataFrame:
    """Texts with labels to learn from: ids in the fifth set aside for tests are left out.

    Null ids and null labels teach nothing; an id labelled twice counts as
    toxic if any of its labels says so.
    """
    usable = (labels.where((id_bucket("doc_id", 5) != 0) & F.col("toxic").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    known = usable.join(docs.select("doc_id"), "doc_id", "left_semi")
    # At most ``most`` ids of each of two classes, so this side always fits a broadcast.
    chosen = F.broadcast(per_class(known, "toxic", "doc_id", most))
    return docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic")


def scorer(spark: SparkSession, model: tuple[np.ndarray, float]):
    """A function from an Arrow text column to scores; the model (4 MB) is broadcast."""
    shared = spark.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> np.ndarray:
        weights, bias = shared.value
        features, evidence = ngrams(), ~np.isnan(weights)
        margins = np.empty(len(texts))
        for i, text in enumerate(texts):
            slots = features.slots(text.as_py() or "")
            x = np.unique(slots[evidence[slots]])
            margins[i] = float(weights[x].sum(dtype=np.float64)) / np.sqrt(len(x) + 1) + bias
        return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))

    return score


def score_texts(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; null and empty texts score as no evidence."""
    score = scorer(docs.sparkSession, model)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score(batch.column(1)))], ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return arrow_stage(docs.select("doc_id", "text"), step, f"doc_id {id_type}, score double")


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores below ``threshold``."""
    score = scorer(docs.sparkSession, fit(labelled_sample(docs, labels)))
    text_at = docs.columns.index("text")

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(score(batch.column(text_at)) < threshold))

    return arrow_stage(docs, step, docs.schema)


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score all ``documents`` after learning from ``labels``.

    ``held_out`` marks ids whose labels were never learned from; ``predicted``
    is 1 from a score of one half.
    """
    docs = spark.read.parquet(f"{location}/documents.parquet")
    labels = spark.read.parquet(f"{location}/labels.parquet")
    model = fit(labelled_sample(docs, labels))
    held_out = F.coalesce(id_bucket("doc_id", 5) == 0, F.lit(False))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
