"""Streaming jobs over the reply archive and the request logs.

Each job reads a table folder as a file stream (new files are new arrivals),
keeps its progress in a checkpoint under the shared folder, and writes
through an idempotent micro-batch sink, so it can be stopped and resumed at
any point without losing or repeating output.  With ``available_now`` (the
default) a job processes everything that has arrived and stops, which suits
scheduled runs; otherwise the started query keeps running.

State is kept by Spark's state store: the latest status per package, the
fetch ids already archived, and open hourly windows.  For large state the
RocksDB state store provider is used unless the session chose another one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderlens.functions.dates import as_instant, as_wall_clock
from orderlens.operators.remote import ReplayTransport, lookup_statuses
from orderlens.plans.remote import answer_requests, classify_replies, requested_packages
from orderlens.plans.report import report_detail
from orderlens.plans.requests import KeptTotals, effective_filters, signed, summarize_requests
from orderlens.plans.status_store import ARCHIVE_SCHEMA, LATEST_SCHEMA
from orderlens.session import ensure_checkpoint_dir, new_output_dir
from orderlens.sources import schemas
from orderlens.sources.tables import read_table, scan_tables
from orderlens.streaming.sinks import EpochRuns, KeyedUpdates

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"

# Replies may arrive this late and still be counted; hourly windows are final after it.
LATENESS = "14 days 1 millisecond"

HOURLY_SCHEMA = T.StructType([
    T.StructField("hour", T.TimestampNTZType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("fetches", T.LongType()),
])
ANSWER_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("result", T.BooleanType()),
    T.StructField("Msg", T.StringType()),
    T.StructField("added_value", T.DoubleType()),
])
SUMMARY_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("undecided", T.LongType()),
    T.StructField("order_amount", T.DecimalType(38, 8)),
    T.StructField("due", T.DecimalType(38, 8)),
])


def source_path(location: str, name: str) -> str:
    """A glob matching the table ``<name>.parquet`` (file or folder) under ``location``."""
    return f"{location.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, location: str, name: str,
                max_files: int | None = None) -> DataFrame:
    """The table as a stream under its declared schema; each new file is a new arrival."""
    reader = spark.readStream.schema(schemas.ALL_TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source_path(location, name))


def prefer_rocksdb(spark: SparkSession) -> None:
    current = spark.conf.get("spark.sql.streaming.stateStore.providerClass", DEFAULT_PROVIDER)
    if current == DEFAULT_PROVIDER:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def _folders(spark: SparkSession, name: str, output: str | None,
             checkpoint: str | None) -> tuple[str, str]:
    ensure_checkpoint_dir(spark)
    if output and checkpoint:
        return output, checkpoint
    base = new_output_dir(spark, name)
    return output or f"{base}/table", checkpoint or f"{base}/checkpoint"


def latest_status_stream(spark: SparkSession, location: str, output: str | None = None,
                         checkpoint: str | None = None, max_files: int | None = None,
                         available_now: bool = True) -> tuple[KeyedUpdates, StreamingQuery]:
    """Keep each package's latest status current as replies arrive.

    Replies are classified as they arrive (only HTTP 200 bodies are parsed)
    and reduced per package to the greatest (fetched_at, fetch_id); a late,
    older reply or a repeat never changes the kept row.  Changed rows of
    every micro-batch are upserted into a keyed table.
    """
    output, checkpoint = _folders(spark, "status_stream_latest", output, checkpoint)
    prefer_rocksdb(spark)
    replies = classify_replies(read_stream(spark, location, "status_response", max_files))
    pick = F.max(F.struct("fetched_at", "fetch_id", "http_status", "message", "error"))
    latest = (replies.groupBy("package_no").agg(pick.alias("p"))
              .select("package_no", "p.fetch_id", "p.fetched_at", "p.http_status", "p.message",
                      "p.error"))
    sink = KeyedUpdates(output, LATEST_SCHEMA, ["package_no"])
    writer = (latest.writeStream.outputMode("update")
              .foreachBatch(lambda batch, epoch: sink.write(batch, epoch)))
    return sink, _run(writer, checkpoint, available_now)


def status_stream_latest(spark: SparkSession, location: str) -> DataFrame:
    """Latest remote status per package, maintained from the reply stream."""
    sink, _ = latest_status_stream(spark, location)
    return sink.read(spark)


def archive_stream(spark: SparkSession, location: str, output: str | None = None,
                   checkpoint: str | None = None, max_files: int | None = None,
                   available_now: bool = True) -> tuple[EpochRuns, StreamingQuery]:
    """Archive healthy replies from the stream exactly once per fetch, however late.

    Repeated deliveries are dropped by a stateful de-duplication on
    ``fetch_id`` (no watermark, so a copy is recognised whenever it comes).
    """
    output, checkpoint = _folders(spark, "status_stream_archive", output, checkpoint)
    prefer_rocksdb(spark)
    healthy = (read_stream(spark, location, "status_response", max_files)
               .where(F.col("http_status") == 200)
               .dropDuplicates(["fetch_id"])
               .select(ARCHIVE_SCHEMA.fieldNames()))
    sink = EpochRuns(output, ARCHIVE_SCHEMA)
    writer = healthy.writeStream.outputMode("append").foreachBatch(
        lambda batch, epoch: sink.write(batch, epoch))
    return sink, _run(writer, checkpoint, available_now)


def status_stream_archive(spark: SparkSession, location: str) -> DataFrame:
    """The archive of healthy replies built from the reply stream."""
    sink, _ = archive_stream(spark, location)
    return sink.read(spark)


def hourly_outcome_stream(spark: SparkSession, location: str, output: str | None = None,
                          checkpoint: str | None = None, max_files: int | None = None,
                          available_now: bool = True) -> tuple[KeyedUpdates, StreamingQuery]:
    """Hourly fetch outcome counts, updated as replies arrive, late ones included.

    Copies of a fetch are dropped within the lateness bound; windows stay
    open for late replies until the watermark passes them, and every update
    of a window's count is upserted.
    """
    output, checkpoint = _folders(spark, "fetch_outcomes_hourly_stream", output, checkpoint)
    prefer_rocksdb(spark)
    replies = (read_stream(spark, location, "status_response", max_files)
               .withColumn("event_time", as_instant("fetched_at"))
               .withWatermark("event_time", LATENESS)
               .dropDuplicatesWithinWatermark(["fetch_id"]))
    counts = (classify_replies(replies)
              .groupBy(F.window("event_time", "1 hour").alias("w"), "outcome")
              .agg(F.count(F.lit(1)).alias("fetches"))
              .select(as_wall_clock(F.col("w.start")).alias("hour"), "outcome", "fetches"))
    sink = KeyedUpdates(output, HOURLY_SCHEMA, ["hour", "outcome"])
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda batch, epoch: sink.write(batch, epoch))
    return sink, _run(writer, checkpoint, available_now)


def fetch_outcomes_hourly_stream(spark: SparkSession, location: str) -> DataFrame:
    """Hourly counts of distinct fetches by outcome, computed from the reply stream."""
    sink, _ = hourly_outcome_stream(spark, location)
    return sink.read(spark)


def batch_answer_stream(spark: SparkSession, location: str, output: str | None = None,
                        checkpoint: str | None = None, max_files: int | None = None,
                        available_now: bool = True,
                        transport=None) -> tuple[EpochRuns, StreamingQuery]:
    """Answer batch status requests as they arrive, one answer per request.

    Each micro-batch looks up its distinct packages once through ``transport``
    (default: a replay of the reply archive), with replies written under the
    output folder before parsing, and writes its answers exactly once.
    """
    output, checkpoint = _folders(spark, "batch_status_stream", output, checkpoint)
    service = transport or ReplayTransport(read_table(spark, location, "status_response"))
    sink = EpochRuns(output, ANSWER_SCHEMA)

    def answer(batch: DataFrame, epoch: int) -> None:
        keys = requested_packages(batch).select("package_no")
        replies = f"{output.rstrip('/')}_replies/epoch={epoch:09d}"
        answers = lookup_statuses(keys, service, replies)
        sink.write(answer_requests(batch, answers), epoch)

    writer = read_stream(spark, location, "package_request", max_files).writeStream.foreachBatch(
        answer)
    return sink, _run(writer, checkpoint, available_now)


def batch_status_stream(spark: SparkSession, location: str) -> DataFrame:
    """Answers to every batch status request, produced by the request stream."""
    sink, _ = batch_answer_stream(spark, location)
    return sink.read(spark)


def request_summary_stream(spark: SparkSession, location: str, output: str | None = None,
                           checkpoint: str | None = None, max_files: int | None = None,
                           available_now: bool = True) -> tuple[EpochRuns, StreamingQuery]:
    """Summarise logged report requests as they arrive, one summary per request.

    The report is computed once per run, and its totals per day once for each
    combination of filters that occurs; other micro-batches only read them.
    """
    output, checkpoint = _folders(spark, "order_request_stream", output, checkpoint)
    rows = (report_detail(scan_tables(spark, location))
            .select("package_no", "store_name", "phone", "employee", "alu", "created_date",
                    "order_status", "order_amount", "due")
            .checkpoint(eager=True))
    totals = KeptTotals(rows, new_output_dir(spark, "report_day_totals"))
    sink = EpochRuns(output, SUMMARY_SCHEMA)

    def summarize(batch: DataFrame, epoch: int) -> None:
        requests = signed(effective_filters(batch))
        sink.write(summarize_requests(requests, totals.for_requests(requests)), epoch)

    writer = read_stream(spark, location, "order_request", max_files).writeStream.foreachBatch(
        summarize)
    return sink, _run(writer, checkpoint, available_now)


def order_request_stream(spark: SparkSession, location: str) -> DataFrame:
    """Summaries of every logged report request, produced by the request stream."""
    sink, _ = request_summary_stream(spark, location)
    return sink.read(spark)
