"""Even shards of a corpus in key order, by sampled splitters.

A sample of keys, drawn in proportion to record sizes, gives quantile
boundaries that cut the key space into many ranges of about equal size.
Ranges that come out too full are sampled again and subdivided.  Running sums
inside each range then place every record at its exact byte position, from
which its shard follows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.frames import ADDRESS, saved, with_address

SHARDS = 16
# Ranges to cut the keys into; each is sorted by one task.
RANGES = 512
# Keys drawn per range, so that a range rarely strays far from the mean.
DRAWS = 32
# A range is subdivided from so many times the mean size on.
OVERFULL = 2

Key = tuple[int, int]


def _array(values: list[str]) -> str:
    return f"array({', '.join(values)})"


def _range_of(splitters: list[Key]) -> Column:
    """How many splitters are at or below a record's key, by binary search."""
    if not splitters:
        return F.lit(0)
    table = F.expr(_array([f"named_struct('id', {a}L, 'tie', {b}L)" if a > -2**63 else
                           f"named_struct('id', cast('{a}' as bigint), 'tie', {b}L)"
                           for a, b in splitters]))
    steps = [1 << bit for bit in reversed(range(len(splitters).bit_length()))]
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(
        (at + step <= len(splitters))
        & (F.get(table, F.least(at + step, F.lit(len(splitters))) - 1) <= F.col("key")),
        at + step).otherwise(at))


def _sampled(records: DataFrame, parts: dict[int, int], sizes: dict[int, int]) -> list[Key]:
    """Splitters that cut range ``r`` into about ``parts[r]`` pieces of equal size."""
    number = F.expr(f"map({', '.join(f'{r}, {n}' for r, n in parts.items())})")
    rate = F.expr(f"map({', '.join(f'{r}, {n * DRAWS / sizes[r]!r}D' for r, n in parts.items())})")
    luck = F.pmod(F.xxhash64("key", F.lit(len(parts))), F.lit(1 << 30)) / float(1 << 30)
    drawn = records.where(luck < F.element_at(rate, F.col("range")) * F.col("size"))
    keys = drawn.groupBy("range").agg(F.sort_array(F.collect_list("key")).alias("keys"))
    count = F.element_at(number, F.col("range"))
    chosen = F.transform(F.sequence(F.lit(1), F.greatest(count - 1, F.lit(1))), lambda i: F.get(
        "keys", F.floor(i * F.size("keys") / count).cast("int")))
    rows = keys.select(F.explode(chosen).alias("key")).where("key IS NOT NULL").distinct()
    return [(row["key"]["id"], row["key"]["tie"]) for row in rows.collect()]


def _ranged(records: DataFrame) -> tuple[DataFrame, list]:
    """``records`` with their ``range``, and rows, bytes per range in key order."""
    total = records.agg(F.sum("size")).first()[0]
    splitters: list[Key] = []
    parts, sizes = {0: RANGES}, {0: total}
    while True:
        ranged = records.withColumn("range", _range_of(splitters))
        more = sorted({*splitters, *_sampled(ranged, parts, sizes)})
        if len(more) == len(splitters):
            break
        splitters = more
        ranged = records.withColumn("range", _range_of(splitters))
        totals = (ranged.groupBy("range").agg(F.sum("size").alias("bytes"),
                                              F.count("*").alias("rows")).collect())
        mean = total / RANGES
        full = [row for row in totals if row["bytes"] > OVERFULL * mean and row["rows"] > 1
                and row["rows"] > OVERFULL]
        if not full:
            return ranged, sorted(totals)
        parts = {row["range"]: -(-row["bytes"] // int(mean + 1)) + 1 for row in full}
        sizes = {row["range"]: row["bytes"] for row in full}
    totals = ranged.groupBy("range").agg(F.sum("size").alias("bytes"),
                                         F.count("*").alias("rows")).collect()
    return ranged, sorted(totals)


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row of ``docs``.

    Shards follow the order of ``doc_id`` (null ids first, repeated ids by
    where they are stored) and hold equal numbers of bytes up to one record.
    ``slot`` counts the rows of a shard from 0.  A null text has no bytes; every
    record counts one byte more than its text.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    key = F.struct(F.coalesce("doc_id", F.lit(-2**63)).cast("long").alias("id"),
                   F.xxhash64(*ADDRESS).alias("tie"))
    records = saved(with_address(docs).select(
        "doc_id", key.alias("key"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32")), "shard-records")
    if records.isEmpty():
        return records.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"),
                              F.lit(0).cast("long").alias("slot"))
    ranged, totals = _ranged(records)
    bytes_before, rows_before, at, rows = {}, {}, 0, 0
    for row in totals:
        bytes_before[row["range"]], rows_before[row["range"]] = at, rows
        at, rows = at + row["bytes"], rows + row["rows"]

    def start(before: dict[int, int]) -> Column:
        return F.get(F.expr(_array([f"{before.get(r, 0)}L" for r in range(max(before) + 1)])),
                     F.col("range"))

    in_order = Window.partitionBy("range").orderBy("key")
    middle = (start(bytes_before) + F.sum("size").over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))) - F.col("size") / 2
    placed = saved(ranged.select(
        "doc_id", "size", "text_crc32",
        F.floor(middle * shards / at).cast("int").alias("shard"),
        (start(rows_before) + F.row_number().over(in_order) - 1).alias("place")), "shards")
    firsts = {row["shard"]: row["place"] for row in
              placed.groupBy("shard").agg(F.min("place").alias("place")).collect()}
    first = F.expr(_array([f"{firsts.get(s, 0)}L" for s in range(shards)]))
    return placed.select("doc_id", "size", "text_crc32", "shard",
                         (F.col("place") - F.get(first, F.col("shard"))).alias("slot"))


def document_shards(spark: SparkSession, location: str) -> DataFrame:
    """Shards of about equally many bytes for the ``documents`` table."""
    placed = assign_shards(spark.read.parquet(f"{location}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))
