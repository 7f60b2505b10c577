"""Language identification: sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed character n-grams.  The weights are
learned with follow-the-regularised-leader updates under an elastic-net
penalty, which keeps weights of uninformative n-grams at exactly zero.  A
temperature fitted on texts kept out of the updates makes the scores honest.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.frames import arrow_stage
from orderlens.llm.ngrams import CharacterNgrams
from orderlens.llm.samples import id_bucket, per_class

ORDERS = (1, 2, 3)
BITS = 15
# Texts that the classifier is fitted on, of each language at most.
TEXTS_PER_LANGUAGE = 600
PASSES = 3
RATE, DAMPING = 0.5, 1.0
L1, L2 = 1e-3, 1e-3
# Every so many texts one is kept for the temperature.
CALIBRATE_EVERY = 5
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vector(self, features: CharacterNgrams, text: str) -> tuple[np.ndarray, np.ndarray]:
        slots, counts = features.counts(text)
        values = (1 + np.log(counts)) * self.rarity[slots]
        length = np.sqrt((values * values).sum())
        return slots, values / length if length else values

    def shares(self, slots: np.ndarray, values: np.ndarray) -> np.ndarray:
        return softmax(values @ self.weights[slots] / self.temperature)


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def learn(rows: list[tuple[str, str]]) -> LanguageModel:
    """Fit on ``(language, text)`` rows; texts without letters are passed over."""
    features = CharacterNgrams(ORDERS, BITS)
    counted = [(lang, text) for lang, text in rows if len(features.slots(text))]
    languages = sorted({lang for lang, _ in counted})
    seen = np.zeros(1 << BITS)
    for _, text in counted:
        seen[features.counts(text)[0]] += 1
    model = LanguageModel(languages, np.log((len(counted) + 1) / (seen + 1)) + 1,
                          np.zeros((1 << BITS, len(languages)), np.float32))
    if len(languages) < 2:
        return model
    order = np.random.default_rng(0).permutation(len(counted))
    examples = [(*model.vector(features, counted[i][1]), languages.index(counted[i][0]))
                for i in order]
    kept, used = examples[::CALIBRATE_EVERY], [e for i, e in enumerate(examples)
                                               if i % CALIBRATE_EVERY]
    pull = np.zeros(model.weights.shape)
    squares = np.zeros(model.weights.shape)

    def leader(slots: np.ndarray) -> np.ndarray:
        """The weights that minimise the penalised sum of all gradients so far."""
        beyond = np.abs(pull[slots]) - L1
        scale = (DAMPING + np.sqrt(squares[slots])) / RATE + L2
        return np.where(beyond > 0, -np.sign(pull[slots]) * beyond / scale, 0)

    for _ in range(PASSES):
        for slots, values, target in used:
            weights = leader(slots)
            error = softmax(values @ weights)
            error[target] -= 1
            gradient = values[:, None] * error
            grown = squares[slots] + gradient * gradient
            pull[slots] += gradient - (np.sqrt(grown) - np.sqrt(squares[slots])) / RATE * weights
            squares[slots] = grown
    model.weights = leader(np.arange(1 << BITS)).astype(np.float32)
    logits = np.array([values @ model.weights[slots] for slots, values, _ in kept])
    targets = np.array([target for _, _, target in kept])
    candidates = np.geomspace(0.02, 5, 60)
    losses = [-np.log(softmax(logits / t)[np.arange(len(targets)), targets] + 1e-12).mean()
              for t in candidates]
    model.temperature = float(candidates[int(np.argmin(losses))])
    return model


def fit(docs: DataFrame, most: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from at most ``most`` texts of each language, in one task.

    A third of all ids is set aside for tests; rows without id, text or
    language teach nothing.
    """
    usable = docs.where((id_bucket("doc_id", 3) != 1) & F.col("lang").isNotNull()
                        & F.col("text").isNotNull())
    slim = usable.select("doc_id", "lang").distinct()
    chosen = F.broadcast(per_class(slim, "lang", "doc_id", most))
    sample = usable.select("doc_id", "lang", "text").join(chosen, ["doc_id", "lang"])

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(pair for batch in batches
                      for pair in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(learn(rows))], pa.binary())],
                                         ["model"])

    model = arrow_stage(sample.select("lang", "text").repartition(1), step, "model binary").first()
    return pickle.loads(model["model"]) if model else learn([])


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row.

    A null text or one without letters is ``und`` with score 0, and so is
    every text when no language could be learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, features = shared.value, CharacterNgrams(ORDERS, BITS)
        for batch in batches:
            found, scores = [], []
            for text in batch.column(1):
                slots, values = model.vector(features, text.as_py() or "")
                if not len(slots) or not model.languages:
                    found.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                shares = model.shares(slots, values)
                best = int(shares.argmax())
                found.append(model.languages[best])
                scores.append(min(1.0, float(shares[best])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return arrow_stage(docs.select("doc_id", "text"), step,
                       f"doc_id {id_type}, lang_pred string, score double")


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Predicted language of all ``documents``; ``held_out`` ids were never learned from."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    held_out = F.coalesce(id_bucket("doc_id", 3) == 1, F.lit(False))
    return predict(docs, fit(docs)).select("doc_id", held_out.alias("held_out"), "lang_pred",
                                           "score")
