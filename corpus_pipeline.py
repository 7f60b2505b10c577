"""From raw documents to training tokens, one written table per stage.

Toxic documents go, then exact copies, then all but one of each group of near
duplicates, then documents that contain benchmark passages; what is left is
tokenised.  Each stage reads the table that the stage before it wrote, so a
lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm import byte_pairs, decontamination, exact_copies, shingle_join, toxicity
from orderlens.session import new_output_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    return toxicity.without_toxic(docs, spark.read.parquet(f"{location}/labels.parquet"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    return exact_copies.without_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    return shingle_join.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    benchmark = spark.read.parquet(f"{location}/benchmark.parquet")
    return decontamination.without_benchmark(docs, benchmark)


def tokenise(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    return byte_pairs.encode_texts(docs, byte_pairs.default_rank_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("tokens", tokenise),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``location``; returns the tokens."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = new_output_dir(spark, f"corpus/stage-{number}")
        stage(spark, docs, location).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
