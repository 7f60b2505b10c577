"""Ordered-sequence operators that stay balanced when one key is very hot.

A window partitioned by key alone sends every row of a key to one task; a
key holding a third of the data (a monitoring probe, a popular request list)
would then be one giant task.  These operators first split each key's
timeline into fixed time buckets, work within (key, bucket) chunks, and then
stitch chunk boundaries with a window over one row per chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import epoch_micros


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column], values: list[str],
                   extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per key with the ``values`` of its greatest row by ``order``.

    ``order`` columns compare left to right, NULL lowest (rank NULLs highest by
    putting ``isNull()`` of a column before it).  A single partially aggregated
    ``max`` over a struct: map tasks keep one candidate per key, so a key
    holding a large share of the rows is reduced before the shuffle.
    ``extra`` named aggregations (e.g. a row count) are computed in the same pass.
    """
    extra = extra or {}
    ranked = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(v).alias(v) for v in values])
    aggs = [F.max(ranked).alias("_pick")] + [agg.alias(name) for name, agg in extra.items()]
    return (df.groupBy(*keys).agg(*aggs)
            .select(*keys, *[F.col(f"_pick.{v}").alias(v) for v in values], *extra))


def _bucket(ts: str, seconds: int) -> Column:
    return F.floor(epoch_micros(ts) / F.lit(seconds * 1_000_000))


def count_value_changes(df: DataFrame, key: str, ts: str, tiebreak: str, value: str,
                        bucket_seconds: int = 3600) -> DataFrame:
    """Per key: ``n`` rows, ``changes`` and the ``first_value`` / ``last_value``.

    Rows are ordered by (ts, tiebreak).  ``changes`` counts rows whose value
    differs from the previous row's, two NULLs counting as equal; the first
    row is no change.
    """
    order = [F.col(ts), F.col(tiebreak)]
    chunked = df.select(key, ts, tiebreak, value, _bucket(ts, bucket_seconds).alias("_b"))
    w = Window.partitionBy(key, "_b").orderBy(*order)
    inner = chunked.withColumn(
        "_chg", F.when(F.lag(value).over(w).eqNullSafe(F.col(value))
                       | F.lag(tiebreak).over(w).isNull(), 0).otherwise(1))
    chunks = (inner.groupBy(key, "_b")
              .agg(F.count(F.lit(1)).alias("_n"),
                   F.sum("_chg").alias("_inner"),
                   F.min(F.struct(ts, tiebreak, value)).alias("_first"),
                   F.max(F.struct(ts, tiebreak, value)).alias("_last")))
    wc = Window.partitionBy(key).orderBy("_b")
    prev_last = F.lag(F.col("_last")).over(wc)
    stitched = chunks.withColumn(
        "_edge", F.when(prev_last.isNull(), 0)
        .when(prev_last[value].eqNullSafe(F.col("_first")[value]), 0).otherwise(1))
    return (stitched.groupBy(key)
            .agg(F.sum("_n").alias("n"),
                 (F.sum("_inner") + F.sum("_edge")).cast("bigint").alias("changes"),
                 F.min("_first").alias("_f"), F.max("_last").alias("_l"))
            .select(key, "n", "changes", F.col("_f")[value].alias("first_value"),
                    F.col("_l")[value].alias("last_value")))


def value_changes(df: DataFrame, key: str, ts: str, tiebreak: str, value: str,
                  bucket_seconds: int = 86400) -> DataFrame:
    """Each key's first row and every row whose value differs from the row before it.

    Rows are ordered by (ts, tiebreak); two NULL values are equal.
    """
    rows = df.select(key, ts, tiebreak, value, _bucket(ts, bucket_seconds).alias("_b"))
    entry = F.struct(ts, tiebreak, value)
    ends = (rows.groupBy(F.col(key).alias("_k"), F.col("_b").alias("_kb"))
            .agg(F.max(entry).alias("_end"))
            .select("_k", "_kb", F.lag("_end").over(Window.partitionBy("_k").orderBy("_kb"))
                    .alias("_earlier")))
    w = Window.partitionBy(key, "_b").orderBy(ts, tiebreak)
    previous = F.coalesce(F.col("_before"), F.col("_earlier"))
    return (rows.withColumn("_before", F.lag(entry).over(w))
            .join(ends, F.col(key).eqNullSafe(F.col("_k")) & F.col("_b").eqNullSafe(F.col("_kb")))
            .where(previous.isNull() | ~previous[value].eqNullSafe(F.col(value)))
            .select(key, ts, tiebreak, value))


def numbered(df: DataFrame, key: str, ts: str, tiebreak: list[str], name: str,
             bucket_seconds: int = 30 * 86400) -> DataFrame:
    """``df`` with each key's rows numbered from 1 by (ts, tiebreak), a NULL time last.

    Rows are numbered within time buckets; a bucket goes on from the number of
    rows in the key's buckets before it.  A window over a whole key never forms,
    so a key may hold any share of the rows.
    """
    # After all buckets of real times.
    timed = df.withColumn("_b", F.coalesce(_bucket(ts, bucket_seconds), F.lit(1 << 62)))
    before = Window.partitionBy("_k").orderBy("_kb").rowsBetween(Window.unboundedPreceding, -1)
    starts = (timed.groupBy(F.col(key).alias("_k"), F.col("_b").alias("_kb"))
              .agg(F.count(F.lit(1)).alias("_n"))
              .select("_k", "_kb", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    place = F.row_number().over(Window.partitionBy(key, "_b").orderBy(ts, *tiebreak))
    return (timed.withColumn("_place", place)
            .join(starts, F.col(key).eqNullSafe(F.col("_k")) & (F.col("_b") == F.col("_kb")))
            .withColumn(name, (F.col("_start") + F.col("_place")).cast("int"))
            .drop("_b", "_k", "_kb", "_start", "_place"))


def previous_within(df: DataFrame, key: Column, ts: str, tiebreak: str,
                    window_seconds: int, bucket_seconds: int = 3600) -> DataFrame:
    """For each row, the immediately preceding row of the same key within a time window.

    Precedence is (ts, tiebreak).  Returns the input's ``tiebreak`` and ``ts``
    with ``prev_id`` and ``prev_ts`` for rows whose predecessor lies at most
    ``window_seconds`` earlier; other rows are dropped.  The first row of a time
    bucket finds its predecessor in the key's last non-empty bucket before it.
    """
    keyed = df.select(key.alias("_k"), F.col(ts).alias("_ts"), F.col(tiebreak).alias("_id"),
                      _bucket(ts, bucket_seconds).alias("_b"))
    w = Window.partitionBy("_k", "_b").orderBy("_ts", "_id")
    local = keyed.withColumn("_prev", F.lag(F.struct("_ts", "_id")).over(w))
    last = (keyed.groupBy("_k", "_b").agg(F.max(F.struct("_ts", "_id")).alias("_end"))
            .select(F.col("_k").alias("_pk"), F.col("_b").alias("_pb"),
                    F.lag("_end").over(Window.partitionBy("_k").orderBy("_b")).alias("_last")))
    joined = local.join(last, (local["_k"] == last["_pk"]) & (local["_b"] == last["_pb"]),
                        "left")
    prev = F.coalesce(F.col("_prev"), F.col("_last"))
    within = (epoch_micros("_ts") - epoch_micros(prev["_ts"])) <= F.lit(window_seconds * 1_000_000)
    return (joined.where(prev.isNotNull() & within)
            .select(F.col("_id").alias(tiebreak), F.col("_ts").alias(ts),
                    prev["_id"].alias("prev_id"), prev["_ts"].alias("prev_ts")))
