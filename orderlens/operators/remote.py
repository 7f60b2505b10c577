"""Remote job-order status lookups as Spark jobs.

A lookup takes a DataFrame of distinct package numbers and returns one reply
per key: ``package_no, fetch_id, fetched_at, http_status, body``.  Two
transports produce replies:

* :class:`ReplayTransport` answers from archived fetches (the latest fetch of
  each key), which makes lookups reproducible and offline;
* :class:`HttpTransport` posts rendered request bodies to the service from
  executors, with bounded concurrency (the number of partitions) and a
  timeout; the HTTP call itself is an injectable function.

:func:`fetch_once` writes the replies to the shared folder before anything
parses them, so every HTTP 200 body is archived, a retried task or a second
action never calls the service again, and lineage is cut.
"""

from __future__ import annotations

import ssl
import uuid
import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import NOT_FOUND_MESSAGE
from orderlens.functions.xml import parse_reply
from orderlens.operators.call_log import CallLog, call_once
from orderlens.operators.sequences import latest_per_key
from orderlens.session import new_output_dir, ship_package

# Request body template; every occurrence of the token is replaced by the key.
DEFAULT_TEMPLATE = "<Envelope><Body>[SEARCHDATA]</Body></Envelope>"
SEARCH_TOKEN = "[SEARCHDATA]"
KEY_OPEN = "<inputArray><vendorReference>"
KEY_CLOSE = "</vendorReference></inputArray>"

# Error texts, "<status>: <detail>".
TRANSPORT_ERROR = "500: Failed to make SOAP request"
HTTP_ERROR_DETAIL = ": Failed to fetch job order status"
PARSE_ERROR = "500: Error parsing SOAP response XML"
EMPTY_MESSAGE_ERROR = "500: Empty status message"

REPLY_COLUMNS = ["package_no", "fetch_id", "fetched_at", "http_status", "body"]
# Live replies keep their bytes; how to read them is for the parser to find out.
LIVE_REPLY_SCHEMA = ("package_no string, fetch_id bigint, fetched_at timestamp_ntz, "
                     "http_status int, body binary")


def render_request(package_no: Column, template: str = DEFAULT_TEMPLATE) -> Column:
    """The request body for a key: the template with every token replaced.

    The key is inserted exactly as given, without trimming or escaping.
    """
    return F.replace(F.lit(template), F.lit(SEARCH_TOKEN),
                     F.concat(F.lit(KEY_OPEN), package_no, F.lit(KEY_CLOSE)))


def escape_markup(text: Column) -> Column:
    """Text with ``&``, ``<`` and ``>`` written as XML entities."""
    for char, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(char), F.lit(entity))
    return text


def latest_fetches(responses: DataFrame) -> DataFrame:
    """The latest fetch per package: greatest ``fetched_at``, ties to greatest ``fetch_id``.

    A partially aggregated max over a struct: a key that holds a large share
    of all fetches (a monitoring probe) is reduced on the map side.
    """
    latest = latest_per_key(responses, ["package_no"],
                            [F.col("fetched_at"), F.col("fetch_id")],
                            ["fetch_id", "fetched_at", "http_status", "body"])
    return latest.select(REPLY_COLUMNS)


class ReplayTransport:
    """Answers each key with its latest archived fetch; a key never fetched gets no reply."""

    deterministic = True

    def __init__(self, responses: DataFrame):
        self.responses = responses

    def fetch(self, keys: DataFrame) -> DataFrame:
        """The latest fetch of each requested key.

        The log is narrowed to requested keys first (a semi-join, broadcast by
        adaptive execution when the key set is small), so replies of other
        packages never reach the aggregation.
        """
        keys = keys.select("package_no")
        wanted = self.responses.join(keys, "package_no", "left_semi")
        return (keys.join(latest_fetches(wanted), "package_no", "left")
                .select(REPLY_COLUMNS))


Post = Callable[[str, bytes, float], tuple[int, bytes]]


def urllib_post(uri: str, payload: bytes, timeout: float) -> tuple[int, bytes]:
    """POST ``payload`` as UTF-8 XML with TLS verification; (status, body)."""
    req = urllib.request.Request(uri, data=payload, method="POST",
                                 headers={"Content-Type": "text/xml; charset=utf-8"})
    try:
        with urllib.request.urlopen(req, timeout=timeout,
                                    context=ssl.create_default_context()) as resp:
            return resp.status, resp.read()
    except urllib.error.HTTPError as err:
        return err.code, err.read() or b""


@dataclass
class HttpTransport:
    """Posts one request per key from executors.

    ``partitions`` bounds how many calls run at once across the cluster.  A
    call that raises is a transport failure (``http_status`` NULL).  Keys are
    escaped, so any package number makes a well-formed request.  Bodies are
    returned as the bytes that came.  ``post`` can be replaced, e.g. by an
    in-process fake in tests.

    Finished calls are logged under ``log_path`` (default: a new folder for each
    fetch), so neither a task that runs again nor a second evaluation repeats
    them.  Give a ``log_path`` to resume a run that failed.  A killed process
    repeats fewer than ``log_every`` calls.
    """

    uri: str
    template: str = DEFAULT_TEMPLATE
    timeout: float = 30.0
    partitions: int = 8
    post: Post = urllib_post
    log_path: str | None = None
    log_every: int = 20
    deterministic = False

    def fetch(self, keys: DataFrame) -> DataFrame:
        ship_package(keys.sparkSession)
        uri, timeout, post, every = self.uri, self.timeout, self.post, self.log_every
        log_path = self.log_path or new_output_dir(keys.sparkSession, "service_calls")

        def ask(request: str) -> tuple[int | None, bytes | None]:
            try:
                return post(uri, request.encode("utf-8"), timeout)
            except Exception:
                return None, None

        def call(batches):
            log = CallLog(log_path, TaskContext.get().partitionId())
            for pdf in batches:
                answers = list(call_once(zip(pdf["package_no"], pdf["request"]), log, every, ask))
                packages, times, statuses, bodies = zip(*answers) if answers else ([],) * 4
                yield pd.DataFrame({
                    "package_no": pd.Series(packages, dtype="object"),
                    "fetch_id": pd.Series([None] * len(answers), dtype="object"),
                    "fetched_at": pd.Series(times, dtype="datetime64[us]"),
                    "http_status": pd.Series(statuses, dtype="Int32"),
                    "body": pd.Series(bodies, dtype="object"),
                })

        requests = keys.select("package_no",
                               render_request(escape_markup(F.col("package_no")), self.template)
                               .alias("request"))
        # Dealt by key, so a task that runs again has the same keys and finds its own log.
        return (requests.repartition(self.partitions, "package_no")
                .mapInPandas(call, LIVE_REPLY_SCHEMA))


def fetch_once(keys: DataFrame, transport, replies_path: str | None = None) -> DataFrame:
    """Replies for distinct keys, written under ``replies_path`` before use.

    When a path is given the replies (every HTTP 200 body included) are
    archived in a new folder ``<replies_path>/run=<id>`` and read back, so the
    service is called exactly once per key per run and earlier archives are
    kept.  Without a path the replies stay a lazy plan, which is only
    appropriate for a deterministic (replayed) transport.
    """
    replies = transport.fetch(keys.where(F.col("package_no").isNotNull()).distinct())
    if replies_path is None:
        if not transport.deterministic:
            raise ValueError("a live transport needs a path to archive its replies")
        return replies
    target = f"{replies_path.rstrip('/')}/run={uuid.uuid4().hex}"
    replies.write.parquet(target)
    return replies.sparkSession.read.parquet(target)


def with_outcome(replies: DataFrame) -> DataFrame:
    """Add ``message`` and ``error`` to replies per the lookup rules.

    No reply or a NULL status is a transport failure; a status other than 200
    an HTTP error; a malformed body a parse error; otherwise the extracted
    message (NULL for an empty one), with the not-found default when the reply
    has no message element.
    """
    ok = F.col("http_status") == 200
    parsed = parse_reply(F.when(ok, F.col("body")))
    staged = replies.withColumn("_parsed", parsed)
    error = (F.when(F.col("http_status").isNull(), F.lit(TRANSPORT_ERROR))
             .when(~ok, F.concat(F.col("http_status").cast("string"), F.lit(HTTP_ERROR_DETAIL)))
             .when(F.col("_parsed.parse_error"), F.lit(PARSE_ERROR)))
    message = (F.when(error.isNotNull(), F.lit(None).cast("string"))
               .when(~F.col("_parsed.found"), F.lit(NOT_FOUND_MESSAGE))
               .otherwise(F.col("_parsed.message")))
    return (staged.withColumn("error", error).withColumn("message", message)
            .drop("_parsed"))


def lookup_statuses(keys: DataFrame, transport, replies_path: str | None = None) -> DataFrame:
    """``package_no, fetch_id, fetched_at, http_status, message, error`` per distinct key."""
    replies = fetch_once(keys, transport, replies_path)
    return with_outcome(replies).select("package_no", "fetch_id", "fetched_at", "http_status",
                                        "message", "error")
