"""Exact deduplication by a stateful stream over content digests.

Every row is reduced to a record: the digest of its normalised text, its id,
and where its text is stored.  A stream groups the records by digest and keeps
one entry per digest in disk-backed state that never expires, so a copy is
recognised however much later it arrives.  Where a digest was seen before, the
texts themselves are compared in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.bit_table import bit_table, may_contain
from orderlens.llm.frames import ADDRESS, arrow_stage, saved, with_address
from orderlens.session import new_output_dir
from orderlens.streaming.sinks import KeyedUpdates

# Record files that one micro-batch takes in.
FILES_PER_BATCH = 10_000
# Copies of one text that are compared with it in one task.
PART_COPIES = 1000

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Stores are many and small each, so they don't reserve disk ahead.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one blank; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def is_kept() -> Column:
    """Whether a row is itself the first with its text."""
    file, row = ADDRESS
    return (F.col(file) == F.col(f"first.{file}")) & (F.col(row) == F.col(f"first.{row}"))


def track_first(records: DataFrame, checkpoint: str, sink: KeyedUpdates) -> None:
    """Run the stream ``records`` to its current end, updating ``sink`` per digest.

    The first entry of a digest is the one with the smallest id (null ids come
    last, equal ids go by storage place).  Started again with the same
    checkpoint, it takes in only records that are new since.
    """
    spark = records.sparkSession
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *ADDRESS)
    entries = records.groupBy("digest").agg(F.min(first).alias("first"),
                                            F.count("*").alias("copies"))
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        query = (entries.writeStream.outputMode("update").trigger(availableNow=True)
                 .option("checkpointLocation", checkpoint).foreachBatch(sink.write).start())
        query.awaitTermination()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _texts_of(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` (addresses and more) with the normalised text stored at each address.

    A bit table of the addresses keeps all other texts out of the join.
    """
    key = F.xxhash64(*ADDRESS).alias("key")
    table = bit_table(rows.select(key), "key")

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = may_contain(table.value, batch.column("key").to_numpy())
            yield batch.filter(pa.array(chosen))

    candidates = arrow_stage(docs.select(*ADDRESS, "text", key), step,
                             f"{ADDRESS[0]} long, {ADDRESS[1]} long, text string, key long")
    return (candidates.drop("key").join(rows, ADDRESS)
            .withColumn("text", normalised(F.col("text"))))


def find_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256,
                files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """One row per row of ``docs``: its address and ``doc_id``, ``digest``, the ``first``
    row with an equal text (id and address), and how many ``copies`` there are, itself included.

    Null texts count as empty, and empty texts are copies of each other.
    """
    spark = docs.sparkSession
    docs = with_address(docs)
    folder = new_output_dir(spark, "copies")
    docs.select(*ADDRESS, "doc_id", digest(normalised(F.col("text"))).alias("digest")
                ).write.parquet(f"{folder}/records")
    records = spark.read.parquet(f"{folder}/records")
    first_type = T.StructType([T.StructField("no_id", T.BooleanType()),
                               T.StructField("doc_id", docs.schema["doc_id"].dataType),
                               *(T.StructField(name, T.LongType()) for name in ADDRESS)])
    sink = KeyedUpdates(f"{folder}/entries", T.StructType([
        records.schema["digest"], T.StructField("first", first_type),
        T.StructField("copies", T.LongType())]), ["digest"])
    stream = (spark.readStream.schema(records.schema)
              .option("maxFilesPerTrigger", files_per_batch).parquet(f"{folder}/records"))
    track_first(stream, f"{folder}/checkpoint", sink)
    # Both sides are plain tables, so Spark can split a digest with very many records.
    found = records.join(saved(sink.read(spark), "first-rows"), "digest")

    hits = found.where("copies > 1").select(
        *ADDRESS, "doc_id", "digest", is_kept().alias("is_first"),
        F.expr(f"copies div {PART_COPIES} + 1").alias("parts"))
    texts = saved(_texts_of(docs, hits), "repeated-texts")
    # The kept text goes to every part of its copies.
    kept = texts.where("is_first").select(
        "digest", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
        F.col("text").alias("kept_text"))
    different = (texts.where("NOT is_first")
                 .withColumn("part", F.pmod(F.xxhash64(*ADDRESS), "parts"))
                 .join(kept, ["digest", "part"])
                 .where("text != kept_text").select("digest").distinct())
    if different.isEmpty():
        return found
    # Different texts share a digest: group those rows by their whole texts instead.
    clashing = texts.join(different, "digest", "left_semi")
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *ADDRESS)
    exact = clashing.groupBy("digest", "text").agg(F.min(first).alias("own_first"),
                                                   F.count("*").alias("own_copies"))
    by_row = (clashing.select(*ADDRESS, "digest", "text").join(exact, ["digest", "text"])
              .select(*ADDRESS, "own_first", "own_copies"))
    return found.join(by_row, ADDRESS, "left").select(
        "digest", *ADDRESS, "doc_id", F.coalesce("own_first", "first").alias("first"),
        F.coalesce("own_copies", "copies").alias("copies"))


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that are the first with their text."""
    docs = with_address(docs)
    kept = find_copies(docs).where(is_kept()).select(*ADDRESS)
    return docs.join(kept, ADDRESS, "left_semi").drop(*ADDRESS)


def document_copies(spark: SparkSession, location: str) -> DataFrame:
    """For every row of ``documents``, which row with the same text stays."""
    return find_copies(spark.read.parquet(f"{location}/documents.parquet")).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), F.col("copies").alias("group_size"),
        is_kept().alias("kept"), F.col("digest").alias("text_sha256"))
