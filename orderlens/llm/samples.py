"""Bounded samples of labelled rows, to fit a classifier in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def id_bucket(id_column: str, buckets: int):
    """CRC-32 of the id written as text, modulo ``buckets``; null for a null id."""
    return F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(buckets))


def per_class(rows: DataFrame, label: str, order: str, most: int) -> DataFrame:
    """At most ``most`` rows of each value of ``label``: those whose ``order`` hashes lowest.

    A first cut by the hash leaves about twice as many rows per class, so the
    exact cut after it never ranks a whole class.  The choice depends on the
    rows alone, not on how they are partitioned.
    """
    share = F.pmod(F.xxhash64(order), F.lit(1 << 30)) / F.lit(float(1 << 30))
    # One row per class.
    counts = F.broadcast(rows.groupBy(label).agg(F.count("*").alias("_count")))
    first_cut = (rows.join(counts, label)
                 .where(share * F.col("_count") < 2 * most + 50).drop("_count"))
    rank = F.row_number().over(Window.partitionBy(label).orderBy(F.xxhash64(order), order))
    return first_cut.withColumn("_rank", rank).where(F.col("_rank") <= most).drop("_rank")
