"""Remote job-order status: reply parsing, lookups and batch status answers.

The archived replies (``status_response``) act as the remote service: a
lookup of a key is answered by its latest fetch.  Batch lookups explode each
request's package list, look every distinct package up once, join answers
back by package and fold them per request in list order.  A request's list
is one input row, so folding it never gathers more than that row held.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.text import NOT_FOUND_MESSAGE
from orderlens.functions.xml import parse_reply
from orderlens.operators.remote import (DEFAULT_TEMPLATE, EMPTY_MESSAGE_ERROR, HTTP_ERROR_DETAIL,
                                        PARSE_ERROR, TRANSPORT_ERROR, ReplayTransport,
                                        latest_fetches, lookup_statuses, render_request,
                                        with_outcome)
from orderlens.operators.sequences import count_value_changes, previous_within
from orderlens.session import new_output_dir
from orderlens.sources.tables import read_table

ERROR_PREFIX = "Error fetching status: "
MESSAGE_SEPARATOR = ", "


def classify_replies(replies: DataFrame) -> DataFrame:
    """Add ``outcome``, ``message``, ``error`` and ``parse_error`` to reply rows.

    Outcomes: 'transport' (no status), 'http' (status not 200), 'parse'
    (malformed body), 'not found' (no message element), 'empty' (empty
    message), else 'message'.  Only HTTP 200 bodies are parsed.  Row-level,
    so it also runs on streams.
    """
    ok = F.col("http_status") == 200
    parsed = replies.withColumn("_p", parse_reply(F.when(ok, F.col("body"))))
    outcome = (F.when(F.col("http_status").isNull(), "transport")
               .when(~ok, "http")
               .when(F.col("_p.parse_error"), "parse")
               .when(~F.col("_p.found"), "not found")
               .when(F.col("_p.message").isNull(), "empty")
               .otherwise("message"))
    message = (F.when(~ok | F.col("_p.parse_error"), F.lit(None).cast("string"))
               .when(~F.col("_p.found"), F.lit(NOT_FOUND_MESSAGE))
               .otherwise(F.col("_p.message")))
    error = (F.when(F.col("http_status").isNull(), F.lit(TRANSPORT_ERROR))
             .when(~ok, F.concat(F.col("http_status").cast("string"), F.lit(HTTP_ERROR_DETAIL)))
             .when(F.col("_p.parse_error"), F.lit(PARSE_ERROR)))
    return (parsed.withColumn("outcome", outcome).withColumn("message", message)
            .withColumn("error", error)
            .withColumn("parse_error", ok & F.col("_p.parse_error")).drop("_p"))


def classified_fetches(responses: DataFrame) -> DataFrame:
    """Distinct fetches (one per ``fetch_id``, with ``copies``) classified by outcome.

    Replies are parsed where they are read, before any shuffle, so the
    de-duplication by ``fetch_id`` moves only small columns, never the bodies;
    repeated deliveries (identical copies) are rare, so parsing them costs little.
    """
    parsed = classify_replies(responses.select(
        "fetch_id", "package_no", "fetched_at", "http_status", "body")).drop("body")
    return (parsed.groupBy("fetch_id")
            .agg(F.first("package_no").alias("package_no"),
                 F.first("fetched_at").alias("fetched_at"),
                 F.first("http_status").alias("http_status"),
                 F.count(F.lit(1)).alias("copies"),
                 F.first("outcome").alias("outcome"),
                 F.first("message").alias("message"),
                 F.first("parse_error").alias("parse_error")))


def status_message_extract(spark: SparkSession, location: str) -> DataFrame:
    """One row per HTTP 200 fetch: its status message, or a parse failure."""
    responses = read_table(spark, location, "status_response").where(F.col("http_status") == 200)
    return (classified_fetches(responses)
            .select("fetch_id", "package_no", "fetched_at", "message", "parse_error"))


def answer_keys(spark: SparkSession, location: str, keys: DataFrame | None = None,
                replies_path: str | None = None, transport=None) -> DataFrame:
    """Lookup outcome per distinct key: asked through ``transport``, or else replayed
    from the latest archived fetch."""
    if transport is not None and keys is not None:
        return lookup_statuses(keys, transport, replies_path)
    responses = read_table(spark, location, "status_response")
    if keys is None:
        replies = latest_fetches(responses)
        return with_outcome(replies).select("package_no", "fetch_id", "fetched_at",
                                            "http_status", "message", "error")
    return lookup_statuses(keys, ReplayTransport(responses), replies_path)


def remote_status_fetch(spark: SparkSession, location: str,
                        keys: DataFrame | None = None) -> DataFrame:
    """Answer a set of package numbers (default: every fetched package) from the archive."""
    return answer_keys(spark, location, keys).select(
        "package_no", "fetched_at", "http_status", "message", "error")


def requested_packages(package_request: DataFrame) -> DataFrame:
    """One row per list element: request_id, pos (0-based), package_no; empty lists give none."""
    return package_request.select(
        "request_id", F.posexplode("package_numbers").alias("pos", "package_no"))


def package_list_explode(spark: SparkSession, location: str) -> DataFrame:
    """Each batch lookup request as one row per listed package, order and repeats kept."""
    return requested_packages(read_table(spark, location, "package_request"))


def status_request_bodies(spark: SparkSession, location: str,
                          template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """The request body for every distinct package asked for in batch lookups."""
    keys = (requested_packages(read_table(spark, location, "package_request"))
            .where(F.col("package_no").isNotNull()).select("package_no").distinct())
    return keys.select("package_no", render_request(F.col("package_no"), template).alias("request"))


def answer_requests(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Fold per-package answers into one answer per request.

    ``requests`` has request_id and package_numbers; ``answers`` has
    package_no, message and error per distinct package.  A NULL element is
    answered 'Order not found in JDE' without a lookup; a NULL message is the
    error '500: Empty status message'.  The earliest failing element decides a
    failed request; otherwise messages are joined by ', ' in list order.
    """
    elements = requests.select("request_id",
                               F.posexplode_outer("package_numbers").alias("pos", "package_no"))
    joined = elements.join(answers.select("package_no", "message", "error"), "package_no", "left")
    msg = F.when(F.col("package_no").isNull(), F.lit(NOT_FOUND_MESSAGE)).otherwise(F.col("message"))
    err = (F.when(F.col("package_no").isNull(), F.lit(None).cast("string"))
           .when(F.col("error").isNotNull(), F.col("error"))
           .when(F.col("message").isNull(), F.lit(EMPTY_MESSAGE_ERROR)))
    folded = (joined
              .groupBy("request_id")
              .agg(F.sort_array(F.collect_list(
                  F.when(F.col("pos").isNotNull(),
                         F.struct(F.col("pos"), msg.alias("msg"), err.alias("err")))))
                  .alias("items")))
    failures = F.filter("items", lambda x: x["err"].isNotNull())
    ok = F.size(failures) == 0
    return folded.select(
        "request_id",
        ok.alias("result"),
        F.when(ok, F.array_join(F.transform("items", lambda x: x["msg"]), MESSAGE_SEPARATOR))
        .otherwise(F.concat(F.lit(ERROR_PREFIX), failures[0]["err"])).alias("Msg"),
        F.lit(0.0).alias("added_value"))


def batch_status_lookup(spark: SparkSession, location: str,
                        replies_path: str | None = None,
                        transport=None) -> DataFrame:
    """Answer every batch status request: joined messages in list order, or the first failure.

    Each distinct package is looked up once per run; replies (every HTTP 200
    body included) are written to ``replies_path`` (default: a fresh folder
    under the shared folder) before they are parsed.
    """
    requests = read_table(spark, location, "package_request")
    keys = requested_packages(requests).select("package_no")
    replies_path = replies_path or new_output_dir(spark, "batch_status_replies")
    answers = answer_keys(spark, location, keys, replies_path, transport)
    return answer_requests(requests, answers)


def request_failure_reasons(spark: SparkSession, location: str) -> DataFrame:
    """Failed batch lookup requests grouped by their error message."""
    answers = batch_status_lookup(spark, location)
    return answers.where(~F.col("result")).groupBy("Msg").agg(F.count(F.lit(1)).alias("requests"))


def remote_message_distribution(spark: SparkSession, location: str) -> DataFrame:
    """How many packages currently sit at each remote status message (errors left out)."""
    return (answer_keys(spark, location).where(F.col("error").isNull())
            .groupBy("message").agg(F.count(F.lit(1)).alias("packages")))


def fetch_outcome_daily(spark: SparkSession, location: str) -> DataFrame:
    """Daily counts of distinct fetches by outcome.

    Copies of a fetch are identical, so distinct (fetch, day, outcome) rows
    are one per fetch: a keys-only hash aggregation after map-side parsing.
    """
    replies = classify_replies(read_table(spark, location, "status_response"))
    fetches = replies.select("fetch_id", F.col("fetched_at").cast("date").alias("day"),
                             "outcome").distinct()
    return fetches.groupBy("day", "outcome").agg(F.count(F.lit(1)).alias("fetches"))


def package_fetch_history(spark: SparkSession, location: str) -> DataFrame:
    """Per package: fetches, failures, first and last fetch time, redeliveries."""
    replies = classify_replies(read_table(spark, location, "status_response"))
    failed = F.col("outcome").isin("transport", "http", "parse")
    per_fetch = (replies.groupBy("package_no", "fetch_id")
                 .agg(F.count(F.lit(1)).alias("copies"), F.max(failed).alias("failed"),
                      F.min("fetched_at").alias("fetched_at")))
    return (per_fetch.groupBy("package_no")
            .agg(F.count(F.lit(1)).alias("fetches"),
                 F.count(F.when(F.col("failed"), 1)).alias("failures"),
                 F.min("fetched_at").alias("first_fetched"),
                 F.max("fetched_at").alias("last_fetched"),
                 (F.sum("copies") - F.count(F.lit(1))).alias("redelivered")))


def package_status_changes(spark: SparkSession, location: str) -> DataFrame:
    """Per package, how often the message changed across successive successful fetches."""
    fetches = (classified_fetches(read_table(spark, location, "status_response")
                                  .where(F.col("http_status") == 200))
               .where(~F.col("parse_error")))
    changes = count_value_changes(fetches, "package_no", "fetched_at", "fetch_id", "message")
    return changes.select("package_no", F.col("n").alias("fetches"), "changes",
                          F.col("first_value").alias("first_message"),
                          F.col("last_value").alias("last_message"))


def most_requested_packages(spark: SparkSession, location: str, top: int = 100) -> DataFrame:
    """The ``top`` package numbers asked for in the most batch lookup requests."""
    elements = requested_packages(read_table(spark, location, "package_request"))
    per_request = (elements.where(F.col("package_no").isNotNull())
                   .groupBy("request_id", "package_no").agg(F.count(F.lit(1)).alias("n")))
    totals = (per_request.groupBy("package_no")
              .agg(F.count(F.lit(1)).alias("requests"), F.sum("n").alias("mentions")))
    order = [F.desc("requests"), F.desc("mentions"), F.asc("package_no")]
    best = totals.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "package_no", "requests", "mentions")


def repeated_package_requests(spark: SparkSession, location: str,
                              window_days: int = 7) -> DataFrame:
    """Requests repeating an earlier request's exact list within ``window_days``."""
    requests = read_table(spark, location, "package_request")
    prev = previous_within(requests.withColumn("_list", F.coalesce(
                               "package_numbers", F.array().cast("array<string>"))),
                           F.col("_list"), "received_at", "request_id", window_days * 86400)
    seconds = F.floor((F.timestamp_diff("MICROSECOND", F.col("prev_ts"), F.col("received_at")))
                      / F.lit(1_000_000)).cast("bigint")
    return prev.select("request_id", F.col("prev_id").alias("previous_request_id"),
                       seconds.alias("seconds_between"))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) for the queries that need no XML parsing.

PACKAGE_LIST_EXPLODE_SQL = """
SELECT request_id, CAST(pos - 1 AS INTEGER) AS pos, package_numbers[pos] AS package_no
FROM (SELECT request_id, package_numbers,
             unnest(range(1, len(package_numbers) + 1)) AS pos
      FROM package_request)
"""

STATUS_REQUEST_BODIES_SQL = f"""
SELECT package_no,
       replace('{DEFAULT_TEMPLATE}', '[SEARCHDATA]',
               '<inputArray><vendorReference>' || package_no || '</vendorReference></inputArray>')
         AS request
FROM (SELECT DISTINCT package_no FROM ({PACKAGE_LIST_EXPLODE_SQL}) WHERE package_no IS NOT NULL)
"""

MOST_REQUESTED_PACKAGES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY requests DESC, mentions DESC, package_no) AS INTEGER)
         AS rank, package_no, requests, mentions
FROM (SELECT package_no, count(DISTINCT request_id) AS requests, count(*) AS mentions
      FROM ({PACKAGE_LIST_EXPLODE_SQL}) WHERE package_no IS NOT NULL GROUP BY package_no)
ORDER BY requests DESC, mentions DESC, package_no
LIMIT 100
"""

REPEATED_PACKAGE_REQUESTS_SQL = """
SELECT request_id, prev_id AS previous_request_id,
       CAST(floor(date_diff('microsecond', prev_at, received_at) / 1000000) AS BIGINT)
         AS seconds_between
FROM (SELECT request_id, received_at,
             lag(request_id) OVER w AS prev_id, lag(received_at) OVER w AS prev_at
      FROM package_request
      WINDOW w AS (PARTITION BY COALESCE(package_numbers, []) ORDER BY received_at, request_id))
WHERE prev_id IS NOT NULL
  AND date_diff('microsecond', prev_at, received_at) <= 7 * 86400 * CAST(1000000 AS BIGINT)
"""
