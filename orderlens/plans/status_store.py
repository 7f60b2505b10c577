"""Stored remote statuses: an exactly-once reply archive and a latest-status table.

Both tables grow by runs over new replies and are safe to rerun or resume:

* the archive appends each HTTP 200 fetch once (anti-join on ``fetch_id``
  against committed runs, then a new committed run folder);
* the latest-status table keeps one row per package; each increment writes,
  as one committed epoch, only the packages whose fetch is later than the
  stored one, so an older fetch never replaces a newer one and increments may
  arrive in any order or twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.operators.remote import (ReplayTransport, latest_fetches, lookup_statuses,
                                        with_outcome)
from orderlens.operators.status import WORK_ORDER_RAISED
from orderlens.plans.remote import answer_keys
from orderlens.plans.report import report_detail, undecided_keys
from orderlens.session import ensure_checkpoint_dir, new_output_dir
from orderlens.sinks.files import RunTable
from orderlens.streaming.sinks import KeyedUpdates
from orderlens.sources.tables import read_table, scan_tables

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("package_no", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

LATEST_SCHEMA = T.StructType([
    T.StructField("package_no", T.StringType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("message", T.StringType()),
    T.StructField("error", T.StringType()),
])
LATEST_COLUMNS = LATEST_SCHEMA.fieldNames()


def healthy_fetches(responses: DataFrame) -> DataFrame:
    """One row per HTTP 200 fetch, whatever its body."""
    return (responses.where(F.col("http_status") == 200)
            .dropDuplicates(["fetch_id"]).select(ARCHIVE_SCHEMA.fieldNames()))


def archive_replies(responses: DataFrame, archive: RunTable) -> None:
    """Append the healthy fetches not yet archived as one committed run."""
    spark = responses.sparkSession
    stored = archive.read(spark).select("fetch_id")
    fresh = healthy_fetches(responses).join(stored, "fetch_id", "left_anti")
    archive.append(fresh)


def status_response_archive(spark: SparkSession, location: str,
                            archive_path: str | None = None) -> DataFrame:
    """Archive every healthy reply once; returns the archive after the run."""
    archive = RunTable(archive_path or new_output_dir(spark, "status_response_archive"),
                       ARCHIVE_SCHEMA)
    archive_replies(read_table(spark, location, "status_response"), archive)
    return archive.read(spark)


class LatestStatusTable:
    """One row per package with the outcome of its latest fetch, merged incrementally.

    Stored as a keyed epoch table: each merge writes, as one committed epoch,
    only the packages whose fetch in the increment is later than the stored one
    (greater ``fetched_at``, ties to greater ``fetch_id``); readers take the
    newest epoch per package.  A merge that stops early leaves no committed
    epoch, a repeated or older increment writes nothing new, and
    :meth:`compact` folds epochs into a base snapshot.  One writer at a time.
    """

    def __init__(self, path: str):
        self.table = KeyedUpdates(path, LATEST_SCHEMA, ["package_no"])

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark)

    def compact(self, spark: SparkSession) -> None:
        self.table.compact(spark)

    def put(self, answers: DataFrame) -> None:
        """Store answers (one per package) in place of what is stored for their packages."""
        self.table.write(answers.select(LATEST_COLUMNS),
                         self.table.next_epoch(answers.sparkSession))

    def merge(self, responses: DataFrame) -> None:
        """Merge an increment of fetches: a stored row changes only for a later fetch."""
        spark = responses.sparkSession
        incoming = with_outcome(latest_fetches(responses)).select(LATEST_COLUMNS)
        stored = self.read(spark).select(
            "package_no", F.col("fetched_at").alias("_at"), F.col("fetch_id").alias("_id"))
        later = ((F.col("_at").isNull())
                 | (F.col("fetched_at") > F.col("_at"))
                 | ((F.col("fetched_at") == F.col("_at")) & (F.col("fetch_id") > F.col("_id"))))
        newer = (incoming.join(stored, "package_no", "left").where(later)
                 .select(LATEST_COLUMNS))
        self.table.write(newer, self.table.next_epoch(spark))


def package_latest_status(spark: SparkSession, location: str,
                          table_path: str | None = None) -> DataFrame:
    """Merge the reply log into the latest-status table; returns the table after the merge."""
    table = LatestStatusTable(table_path or new_output_dir(spark, "package_latest_status"))
    table.merge(read_table(spark, location, "status_response"))
    return table.read(spark)


def live_status_refresh(spark: SparkSession, location: str, table_path: str | None = None,
                        transport=None, replies_path: str | None = None,
                        as_of: dt.datetime = dt.datetime(2025, 1, 1),
                        max_age_days: int = 30, trust_stored: bool = False) -> DataFrame:
    """Ask the status service about every package that needs it and store the answers.

    Each package of :func:`status_refetch_needed` is asked for once through
    ``transport`` (default: a replay of the reply log), replies are archived
    under ``replies_path`` before they are read, and the answers take the place
    of the stored ones.  Without ``table_path`` a new latest-status table is
    first filled from the reply log.  A failed call is an answer with an error.

    The reply log alone decides which packages need asking, unless
    ``trust_stored`` is set: then a package is left out if the table has an
    answer without error that isn't older than ``max_age_days`` at ``as_of``.
    So repeated refreshes ask only for what earlier ones didn't answer.
    """
    responses = read_table(spark, location, "status_response")
    table = LatestStatusTable(table_path or new_output_dir(spark, "package_latest_status"))
    if table_path is None:
        table.merge(responses)
    keys = status_refetch_needed(spark, location, as_of, max_age_days).select("package_no")
    if trust_stored:
        answered = table.read(spark).where(
            F.col("error").isNull() & (F.col("fetched_at") >= oldest_valid(as_of, max_age_days)))
        keys = keys.join(answered, "package_no", "left_anti")
    ensure_checkpoint_dir(spark)
    answers = lookup_statuses(keys, transport or ReplayTransport(responses),
                              replies_path or new_output_dir(spark, "status_replies"))
    answers = answers.checkpoint(eager=True)
    table.put(answers)
    return answers.select("package_no", "http_status", "message", "error")


def report_with_stored_status(spark: SparkSession, location: str,
                              stored: DataFrame | None = None) -> DataFrame:
    """Report rows with undecided statuses filled from stored statuses, never failing.

    ``stored`` is a latest-status table (default: the latest status of every
    package computed from the reply log).  Undecided rows whose package has a
    stored row without error take its message ('remote'); other undecided
    rows stay 'Work Order Raised' ('unresolved'); decided rows are 'local'.
    """
    rows = report_detail(scan_tables(spark, location))
    if stored is None:
        stored = answer_keys(spark, location)
    ok = stored.where(F.col("error").isNull()).select(
        "package_no", F.col("message").alias("_stored"), F.lit(True).alias("_has"))
    joined = rows.join(ok, "package_no", "left")
    undecided = F.col("order_status") == WORK_ORDER_RAISED
    resolved = undecided & F.col("_has").isNotNull()
    return joined.select(
        "order_line_sid", "invoice_line_sid", "package_no",
        F.col("order_status").alias("report_status"),
        F.when(resolved, F.col("_stored")).otherwise(F.col("order_status")).alias("final_status"),
        F.when(resolved, "remote").when(undecided, "unresolved").otherwise("local")
        .alias("source"))


def oldest_valid(as_of: dt.datetime, max_age_days: int) -> F.Column:
    """The time before which a fetch is stale."""
    return (F.lit((as_of - dt.timedelta(days=max_age_days)).strftime("%Y-%m-%d %H:%M:%S"))
            .cast("timestamp_ntz"))


def refetch_reason(as_of: dt.datetime, max_age_days: int) -> F.Column:
    """Why a looked-up package needs a new fetch: never fetched, failed, stale, else NULL.

    Applies to lookup outcomes (``fetch_id``, ``fetched_at``, ``error``).
    """
    return (F.when(F.col("fetch_id").isNull(), "never fetched")
            .when(F.col("error").isNotNull(), "failed")
            .when(F.col("fetched_at") < oldest_valid(as_of, max_age_days), "stale"))


def status_refetch_needed(spark: SparkSession, location: str,
                          as_of: dt.datetime = dt.datetime(2025, 1, 1),
                          max_age_days: int = 30) -> DataFrame:
    """Undecided packages whose stored status is missing, failed or older than ``max_age_days``."""
    keys = (undecided_keys(report_detail(scan_tables(spark, location)))
            .where(F.col("package_no").isNotNull()).select("package_no"))
    answers = answer_keys(spark, location, keys)
    return (answers.select("package_no", F.col("fetched_at").alias("last_fetched_at"),
                           refetch_reason(as_of, max_age_days).alias("reason"))
            .where(F.col("reason").isNotNull()))


def stale_status_by_store(spark: SparkSession, location: str,
                          as_of: dt.datetime = dt.datetime(2025, 1, 1),
                          max_age_days: int = 30) -> DataFrame:
    """Per store, undecided report lines whose package needs a fresh status lookup.

    A line counts when its package was never fetched, its latest fetch failed,
    or that fetch is older than ``max_age_days`` at ``as_of`` (lines without a
    package are left out).  Shows the refetch workload per branch.
    """
    rows = (report_detail(scan_tables(spark, location))
            .where((F.col("order_status") == WORK_ORDER_RAISED) & F.col("package_no").isNotNull())
            .select("store_no", "order_line_sid", "package_no"))
    keys = rows.select("package_no")
    answers = answer_keys(spark, location, keys)
    flagged = (answers.select("package_no", refetch_reason(as_of, max_age_days).alias("reason"))
               .where(F.col("reason").isNotNull()))
    lines = rows.join(flagged, "package_no", "inner")
    return (lines.groupBy("store_no")
            .agg(F.countDistinct("order_line_sid").alias("lines"),
                 F.countDistinct("package_no").alias("packages"),
                 F.count(F.when(F.col("reason") == "never fetched", 1)).alias("never_fetched"),
                 F.count(F.when(F.col("reason") == "failed", 1)).alias("failed"),
                 F.count(F.when(F.col("reason") == "stale", 1)).alias("stale")))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB).

STATUS_RESPONSE_ARCHIVE_SQL = """
SELECT DISTINCT fetch_id, package_no, fetched_at, body FROM status_response WHERE http_status = 200
"""
