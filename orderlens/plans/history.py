"""Job orders over time: promised dates kept, and all events of a package."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.filters import eligible_orders
from orderlens.operators.sequences import numbered, value_changes
from orderlens.plans.documents import RETURN_RECEIPT_TYPE
from orderlens.plans.remote import classified_fetches
from orderlens.plans.report import ELIGIBLE_HEADERS_SQL, INVOICE_PAIRS_SQL, invoice_pairs
from orderlens.sources.tables import read_table, scan_tables

# Ways in which a promised date is written, and the format that reads each.
PROMISE_FORMATS = [(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z", "yyyy-M-d"),
                   (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z", "d-M-yyyy"),
                   (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z", "d/M/yyyy")]
VENDOR_EVENTS = {0: "vendor receipt", 1: "vendor return"}


def promised_day(text: Column) -> Column:
    """The day a promised-date text names, NULL where it names none."""
    return F.coalesce(*[F.when(text.rlike(pattern), F.try_to_date(text, form))
                        for pattern, form in PROMISE_FORMATS])


def promised_date_adherence(spark: SparkSession, location: str,
                            as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Per store, how order lines that aren't cancelled stand against the promised ship date.

    A line counts as delivered on the first day of any document that invoices
    it or follows up its order.
    """
    tables = scan_tables(spark, location)
    text = F.trim("udf4_string")
    headers = (eligible_orders(tables.document)
               .where(F.col("so_cancel_flag").isNull() | (F.col("so_cancel_flag") != 1))
               .select(F.col("sid").alias("order_sid"), "store_no", text.alias("promise"),
                       promised_day(text).alias("promised")))
    created = tables.document.select(F.col("sid").alias("made_sid"),
                                     F.col("created_datetime").cast("date").alias("made"))
    invoiced = (invoice_pairs(tables).select("order_line_sid", "invoice_doc_sid")
                .join(created, F.col("invoice_doc_sid") == F.col("made_sid"))
                .groupBy(F.col("order_line_sid").alias("invoiced_line"))
                .agg(F.min("made").alias("invoiced")))
    followed = (tables.document.where(F.col("ref_order_sid").isNotNull())
                .groupBy("ref_order_sid")
                .agg(F.min("created_datetime").cast("date").alias("followed")))
    lines = (tables.document_item.select("sid", "doc_sid")
             .join(headers, F.col("doc_sid") == F.col("order_sid"))
             .join(followed, F.col("order_sid") == F.col("ref_order_sid"), "left")
             .join(invoiced, F.col("sid") == F.col("invoiced_line"), "left")
             .withColumn("delivered", F.least("invoiced", "followed")))
    state = (F.when(F.coalesce("promise", F.lit("")) == "", "no_promise")
             .when(F.col("promised").isNull(), "unreadable")
             .when(F.col("delivered") <= F.col("promised"), "on_time")
             .when(F.col("delivered").isNotNull(), "late")
             .when(F.col("promised") < F.lit(as_of), "overdue")
             .otherwise("pending"))
    lines = lines.select("store_no", state.alias("state"),
                         F.datediff("delivered", "promised").alias("days"))
    states = ["no_promise", "unreadable", "on_time", "late", "overdue", "pending"]
    return (lines.groupBy("store_no")
            .agg(F.count(F.lit(1)).alias("lines"),
                 *[F.count(F.when(F.col("state") == s, 1)).alias(s) for s in states],
                 F.avg(F.when(F.col("state") == "late", F.col("days"))).alias("mean_days_late")))


def package_timeline(spark: SparkSession, location: str) -> DataFrame:
    """Every ordered package's events in time order: order, vouchers, statuses, invoices, returns."""
    tables = scan_tables(spark, location)
    named = F.col("package_no").isNotNull() & (F.col("package_no") != "")
    made = F.col("created_datetime").alias("event_at")
    documents = tables.document.select(F.col("sid").alias("made_sid"), made)
    lines = tables.document_item.where(named).select("package_no", "sid", "doc_sid")

    orders = eligible_orders(tables.document).select(F.col("sid").alias("order_sid"), made)
    ordered = lines.join(orders, F.col("doc_sid") == F.col("order_sid"))
    packages = ordered.select("package_no").distinct()
    returns = (tables.document.where(F.col("receipt_type") == RETURN_RECEIPT_TYPE)
               .select(F.col("sid").alias("return_sid"), made))
    returned = (lines.join(returns, F.col("doc_sid") == F.col("return_sid"))
                .join(packages, "package_no", "left_semi"))
    invoiced = (invoice_pairs(tables)
                .select("package_no", F.col("invoice_line_sid").alias("sid"), "invoice_doc_sid")
                .distinct()
                .join(documents, F.col("invoice_doc_sid") == F.col("made_sid"), "left"))
    kinds = (tables.voucher.where(F.col("vou_type").isin(*VENDOR_EVENTS))
             .select(F.col("sid").alias("voucher_sid"), "vou_type"))
    vouchers = (tables.vou_item
                .select(F.col("item_note1").alias("package_no"), F.col("vou_sid").alias("sid"), made)
                .join(packages, "package_no", "left_semi").distinct()
                .join(kinds, F.col("sid") == F.col("voucher_sid")))
    # Replies are parsed before they meet by package: one that is asked for all the time (a
    # monitoring probe) would bring all its bodies into one task.
    fetches = (classified_fetches(read_table(spark, location, "status_response")
                                  .where(F.col("http_status") == 200))
               .where(~F.col("parse_error"))
               .join(packages, "package_no", "left_semi"))
    statuses = value_changes(fetches, "package_no", "fetched_at", "fetch_id", "message")

    def events(rows: DataFrame, event: Column) -> DataFrame:
        return rows.select("package_no", "event_at", event.alias("event"),
                           F.col("sid").alias("ref"), F.lit(None).cast("string").alias("detail"))

    vendor = F.when(F.col("vou_type") == 0, VENDOR_EVENTS[0]).otherwise(VENDOR_EVENTS[1])
    story = reduce(DataFrame.unionByName, [
        events(ordered, F.lit("ordered")), events(invoiced, F.lit("invoiced")),
        events(returned, F.lit("returned")), events(vouchers, vendor),
        statuses.select("package_no", F.col("fetched_at").alias("event_at"),
                        F.lit("status").alias("event"), F.col("fetch_id").alias("ref"),
                        F.col("message").alias("detail"))])
    return numbered(story, "package_no", "event_at", ["event", "ref"], "seq").select(
        "package_no", "seq", "event_at", "event", "ref", "detail")


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB): deliveries as correlated look-ups, dates through strptime.

PROMISED_DATE_ADHERENCE_SQL = f"""
WITH promise AS (
  SELECT sid, store_no, trim(udf4_string, ' ') AS said FROM ({ELIGIBLE_HEADERS_SQL})
  JOIN (SELECT sid, udf4_string FROM document) USING (sid)
  WHERE so_cancel_flag IS DISTINCT FROM 1
),
due AS (
  SELECT *, CAST(CASE
    WHEN regexp_full_match(said, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
      THEN try_strptime(said, '%Y-%m-%d')
    WHEN regexp_full_match(said, '[0-9]{{1,2}}([-/])[0-9]{{1,2}}[-/][0-9]{{4}}')
      THEN coalesce(try_strptime(said, '%d-%m-%Y'), try_strptime(said, '%d/%m/%Y'))
    END AS DATE) AS promised
  FROM promise
),
facts AS (
  SELECT due.store_no, due.said, due.promised, CAST(least(
    (SELECT min(d.created_datetime) FROM document d WHERE d.ref_order_sid = due.sid),
    (SELECT min(d.created_datetime) FROM ({INVOICE_PAIRS_SQL}) p
     JOIN document d ON d.sid = p.invoice_doc_sid WHERE p.order_line_sid = i.sid)) AS DATE) AS done
  FROM due JOIN document_item i ON i.doc_sid = due.sid
)
SELECT store_no, count(*) AS lines,
  count(*) FILTER (coalesce(said, '') = '') AS no_promise,
  count(*) FILTER (said <> '' AND promised IS NULL) AS unreadable,
  count(*) FILTER (done <= promised) AS on_time,
  count(*) FILTER (done > promised) AS late,
  count(*) FILTER (done IS NULL AND promised < DATE '2025-01-01') AS overdue,
  count(*) FILTER (done IS NULL AND promised >= DATE '2025-01-01') AS pending,
  avg(date_diff('day', promised, done)) FILTER (done > promised) AS mean_days_late
FROM facts GROUP BY store_no
"""
