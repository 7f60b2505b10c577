"""Summaries over the job-order report: per store, month, order, customer, employee, item.

Report rows repeat an order line once per matching invoice line, and repeat
order-level money (deposit, gift card) on every line.  Summaries that count
such values once first reduce to one row per header or per order line and
then aggregate again; both steps are partially aggregated, so hot keys (the
placeholder phone, the service item, a big store) are combined map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.operators.measures import AMOUNT
from orderlens.operators.status import (DELIVERED_CANCELLED, WORK_ORDER_RAISED, is_cancelled,
                                        is_delivered)
from orderlens.plans.report import REPORT_ROWS_SQL, invoice_pairs, report_detail
from orderlens.sources.tables import read_table, scan_tables


def _detail(spark: SparkSession, location: str, detail: DataFrame | None = None) -> DataFrame:
    """The detailed report rows: ``detail`` when given (e.g. materialized once), else computed."""
    return detail if detail is not None else report_detail(scan_tables(spark, location))


def _sum_amount(col: str) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(AMOUNT)


def distinct_order_lines(rows: DataFrame) -> DataFrame:
    """One row per order line: a line's status and values are the same on all its rows."""
    return (rows.groupBy("order_line_sid")
            .agg(F.first("header_sid").alias("header_sid"),
                 F.first("store_no").alias("store_no"),
                 F.first("employee").alias("employee"),
                 F.first("alu").alias("alu"),
                 F.first("created_date").alias("created_date"),
                 F.first("qty").alias("qty"),
                 F.first("order_status").alias("order_status"),
                 F.first("line_amount").alias("line_amount"),
                 F.max(F.col("invoice_line_sid").isNotNull()).alias("invoiced")))


def status_summary_by_store(spark: SparkSession, location: str,
                            detail: DataFrame | None = None) -> DataFrame:
    """Report lines, orders and amounts per store and fulfilment status."""
    return (_detail(spark, location, detail).groupBy("store_no", "order_status")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("header_sid").alias("orders"),
                 _sum_amount("order_amount").alias("order_amount"),
                 _sum_amount("invoice_amount").alias("invoice_amount"),
                 _sum_amount("due").alias("due")))


def _per_header(rows: DataFrame, *keys: str) -> DataFrame:
    """One row per header (with ``keys``): row count, summed amounts, order-level money once."""
    return (rows.groupBy("header_sid", *keys)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("order_amount").alias("order_amount"),
                 F.sum("due").alias("due"),
                 F.first("deposit").alias("deposit"),
                 F.first("gift_card").alias("gift_card")))


def monthly_branch_balance(spark: SparkSession, location: str,
                           detail: DataFrame | None = None) -> DataFrame:
    """Monthly per-store ordered value, deposits, gift cards and balance, order money once."""
    rows = _detail(spark, location, detail).withColumn("month", F.trunc("created_date", "month"))
    return (_per_header(rows, "store_no", "month").groupBy("store_no", "month")
            .agg(F.count(F.lit(1)).alias("orders"),
                 _sum_amount("order_amount").alias("order_amount"),
                 _sum_amount("due").alias("due"),
                 _sum_amount("deposit").alias("deposit"),
                 _sum_amount("gift_card").alias("gift_card")))


def customer_outstanding_balance(spark: SparkSession, location: str,
                                 detail: DataFrame | None = None) -> DataFrame:
    """Per customer phone (exact text): orders, lines, balance due and deposits once per order."""
    rows = _detail(spark, location, detail).where(F.col("phone").isNotNull())
    return (_per_header(rows, "phone").groupBy("phone")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("rows").alias("lines"),
                 _sum_amount("due").alias("due"),
                 _sum_amount("deposit").alias("deposit")))


def order_rollup(spark: SparkSession, location: str,
                 detail: DataFrame | None = None) -> DataFrame:
    """One row per reported order: line counts, value, deposit, gift card, balance, status mix."""
    rows = _detail(spark, location, detail)
    per_line = (rows.groupBy("header_sid", "order_line_sid")
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.max(F.col("invoice_line_sid").isNotNull()).alias("invoiced"),
                     F.first("line_amount").alias("line_amount"),
                     F.sum("due").alias("due"),
                     F.first("order_status").alias("order_status"),
                     F.first("order_doc_no").alias("order_doc_no"),
                     F.first("store_no").alias("store_no"),
                     F.first("created_date").alias("created_date"),
                     F.first("deposit").alias("deposit"),
                     F.first("gift_card").alias("gift_card")))
    return (per_line.groupBy("header_sid")
            .agg(F.first("order_doc_no").alias("order_doc_no"),
                 F.first("store_no").alias("store_no"),
                 F.first("created_date").alias("created_date"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(F.col("invoiced"), 1)).alias("invoiced_lines"),
                 F.sum("rows").alias("report_rows"),
                 _sum_amount("line_amount").alias("order_amount"),
                 _sum_amount("due").alias("due"),
                 F.first("deposit").alias("deposit"),
                 F.first("gift_card").alias("gift_card"),
                 F.array_join(F.array_sort(F.collect_set("order_status")), "|")
                 .alias("status_mix"))
            .withColumnRenamed("header_sid", "sid")
            .select("sid", "order_doc_no", "store_no", "created_date", "lines",
                    "invoiced_lines", "report_rows", "order_amount", "due", "deposit",
                    "gift_card", "status_mix"))


def employee_fulfilment_summary(spark: SparkSession, location: str,
                                detail: DataFrame | None = None) -> DataFrame:
    """Per employee: order lines taken, delivered, cancelled, undecided, and their value."""
    lines = distinct_order_lines(_detail(spark, location, detail))
    status = F.col("order_status")
    return (lines.groupBy("employee")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(is_delivered(status), 1)).alias("delivered"),
                 F.count(F.when(is_cancelled(status), 1)).alias("cancelled"),
                 F.count(F.when(status == WORK_ORDER_RAISED, 1)).alias("undecided"),
                 _sum_amount("line_amount").alias("order_amount")))


def item_demand_by_month(spark: SparkSession, location: str,
                         detail: DataFrame | None = None) -> DataFrame:
    """Monthly ordered quantity and value per item code."""
    lines = distinct_order_lines(_detail(spark, location, detail))
    return (lines.groupBy("alu", F.trunc("created_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 _sum_amount("qty").alias("qty"),
                 _sum_amount("line_amount").alias("order_amount")))


def top_items_by_branch(spark: SparkSession, location: str, top: int = 5,
                        detail: DataFrame | None = None) -> DataFrame:
    """The ``top`` item codes by ordered value in each store (ties: smaller code first).

    The rank filter right after the window lets Spark keep only the top rows
    per store on the map side before the shuffle.
    """
    lines = distinct_order_lines(_detail(spark, location, detail)).where(F.col("alu").isNotNull())
    totals = lines.groupBy("store_no", "alu").agg(_sum_amount("line_amount").alias("order_amount"))
    w = Window.partitionBy("store_no").orderBy(F.desc("order_amount"), F.asc("alu"))
    return (totals.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= top)
            .select("store_no", "rank", "alu", "order_amount"))


def stale_work_orders(spark: SparkSession, location: str,
                      as_of: dt.date = dt.date(2025, 1, 1), days: int = 30,
                      detail: DataFrame | None = None) -> DataFrame:
    """Undecided report rows open longer than ``days`` at ``as_of``, with voucher presence."""
    rows = _detail(spark, location, detail)
    days_open = F.datediff(F.lit(as_of), F.col("created_date"))
    return (rows.where((F.col("order_status") == WORK_ORDER_RAISED) & (days_open > days))
            .select("order_line_sid", "invoice_line_sid", "package_no", "created_date",
                    days_open.cast("int").alias("days_open"), "has_voucher"))


# Age bands (days since creation, inclusive lower bounds) of the undecided backlog.
AGE_BANDS = [(0, "0-7"), (8, "8-30"), (31, "31-90"), (91, "91+")]


def undecided_backlog_aging(spark: SparkSession, location: str,
                            as_of: dt.date = dt.date(2025, 1, 1),
                            detail: DataFrame | None = None) -> DataFrame:
    """Undecided order lines per store and age band at ``as_of``, with their order value.

    Shows where job orders wait longest for a vendor update, by store.  Each
    undecided order line counts once (its first report row), in the band of
    ``as_of`` minus its creation day; lines created after ``as_of`` are left out.
    """
    lines = distinct_order_lines(_detail(spark, location, detail)).where(
        F.col("order_status") == WORK_ORDER_RAISED)
    age = F.datediff(F.lit(as_of), F.col("created_date"))
    band = F.lit(None).cast("string")
    for low, label in AGE_BANDS:
        band = F.when(age >= low, F.lit(label)).otherwise(band)
    return (lines.where(age >= 0).withColumn("age_band", band)
            .groupBy("store_no", "age_band")
            .agg(F.count(F.lit(1)).alias("lines"),
                 _sum_amount("line_amount").alias("order_amount"),
                 F.max(age).cast("int").alias("oldest_days")))


def negative_balance_lines(spark: SparkSession, location: str,
                           detail: DataFrame | None = None) -> DataFrame:
    """Report rows whose balance due is negative (deposit above the line value)."""
    return (_detail(spark, location, detail).where(F.col("due") < 0)
            .select("order_line_sid", "invoice_line_sid", "package_no", "order_amount",
                    "deposit_paid", "due"))


def cancelled_delivered_orders(spark: SparkSession, location: str,
                               detail: DataFrame | None = None) -> DataFrame:
    """Orders delivered and then cancelled, with the invoiced value at stake."""
    rows = _detail(spark, location, detail).where(F.col("order_status") == DELIVERED_CANCELLED)
    return (rows.groupBy("header_sid")
            .agg(F.first("order_doc_no").alias("order_doc_no"),
                 F.count(F.lit(1)).alias("lines"),
                 _sum_amount("invoice_amount").alias("invoice_amount"),
                 F.first("deposit").alias("deposit"),
                 F.first("gift_card").alias("gift_card"))
            .select(F.col("header_sid").alias("sid"), "order_doc_no", "lines", "invoice_amount",
                    "deposit", "gift_card"))


def due_quantiles_by_store(spark: SparkSession, location: str,
                           accuracy: int = 10_000,
                           detail: DataFrame | None = None) -> DataFrame:
    """Approximate p50, p90 and p99 of balance due per store (rank error 1/accuracy)."""
    rows = _detail(spark, location, detail)
    q = F.percentile_approx(F.col("due").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("store_no")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("store_no", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_distinct_customers_by_store(spark: SparkSession, location: str,
                                       rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customer phones per store among eligible orders (HyperLogLog++)."""
    from orderlens.operators.filters import eligible_orders
    headers = eligible_orders(read_table(spark, location, "document"))
    phone = F.col("bt_primary_phone_no")
    return (headers.groupBy("store_no")
            .agg(F.approx_count_distinct(F.when(phone != "", phone), rsd).cast("double")
                 .alias("customers"),
                 F.count(F.lit(1)).alias("orders")))


def invoice_headers(spark: SparkSession, location: str) -> DataFrame:
    """Matched pairs with the final invoice header and the order header's time and store."""
    tables = scan_tables(spark, location)
    pairs = invoice_pairs(tables)
    docs = tables.document
    final = docs.where(F.col("status") == 4).select(
        F.col("sid").alias("invoice_header_sid"), F.col("created_datetime").alias("invoice_created"))
    orders = docs.select(F.col("sid").alias("o_sid"), F.col("created_datetime").alias("order_created"),
                         "store_no")
    return (pairs.join(final, pairs["invoice_doc_sid"] == final["invoice_header_sid"], "inner")
            .join(orders, F.col("order_doc_sid") == F.col("o_sid"), "inner"))


def fulfilment_lead_time(spark: SparkSession, location: str) -> DataFrame:
    """Days from order creation to the final invoice, per delivered (order, invoice) pair."""
    seconds = F.timestamp_diff("MICROSECOND", F.col("order_created"), F.col("invoice_created"))
    return invoice_headers(spark, location).select(
        "order_line_sid", "invoice_line_sid", "store_no",
        (seconds / F.lit(86_400_000_000.0)).alias("lead_days"))


def lead_time_quantiles_by_store(spark: SparkSession, location: str,
                                 accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of order-to-invoice lead time per store."""
    lead = fulfilment_lead_time(spark, location)
    q = F.percentile_approx("lead_days", [0.5, 0.9], accuracy)
    return (lead.groupBy("store_no")
            .agg(F.count(F.lit(1)).alias("pairs"), q.alias("q"))
            .select("store_no", "pairs", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def voucher_receipt_lead_time(spark: SparkSession, location: str,
                              accuracy: int = 10_000) -> DataFrame:
    """Per store, days from order creation to the first vendor receipt for the line's package.

    An order line of an eligible order is matched to voucher lines with its
    item and package whose voucher is a receipt (type 0) and whose time is
    known; the first such time gives the line's lead time in days (fraction,
    possibly negative on odd data).  Per store: ``lines`` with a receipt,
    ``avg_days`` and approximate ``p50_days`` / ``p90_days``.
    """
    from orderlens.operators.filters import eligible_orders
    tables = scan_tables(spark, location)
    headers = eligible_orders(tables.document).select(
        F.col("sid").alias("h_sid"), "store_no", F.col("created_datetime").alias("ordered_at"))
    lines = tables.document_item.select("doc_sid", "invn_sbs_item_sid", "package_no")
    ordered = lines.join(headers, lines["doc_sid"] == headers["h_sid"], "inner")
    receipts = (tables.vou_item
                .where(F.col("item_note1").isNotNull() & (F.col("item_note1") != "")
                       & F.col("created_datetime").isNotNull())
                .join(tables.voucher.where(F.col("vou_type") == 0).select(F.col("sid").alias("v")),
                      F.col("vou_sid") == F.col("v"), "left_semi")
                .groupBy("item_sid", "item_note1")
                .agg(F.min("created_datetime").alias("received_at")))
    matched = ordered.join(receipts, (ordered["invn_sbs_item_sid"] == receipts["item_sid"])
                           & (ordered["package_no"] == receipts["item_note1"]), "inner")
    days = (F.timestamp_diff("MICROSECOND", F.col("ordered_at"), F.col("received_at"))
            / F.lit(86_400_000_000.0))
    q = F.percentile_approx(days, [0.5, 0.9], accuracy)
    return (matched.groupBy("store_no")
            .agg(F.count(F.lit(1)).alias("lines"), F.avg(days).alias("avg_days"), q.alias("q"))
            .select("store_no", "lines", "avg_days", F.col("q")[0].alias("p50_days"),
                    F.col("q")[1].alias("p90_days")))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB).

_DETAIL = f"""(SELECT r.*, h.store_no, h.sid AS header_sid,
       CAST(COALESCE(h.total_deposit_taken, 0) AS DECIMAL(18,4)) AS deposit,
       CAST(COALESCE(o.price * o.qty, 0) AS DECIMAL(38,8)) AS line_amount
  FROM ({REPORT_ROWS_SQL}) r
  JOIN document_item o ON o.sid = r.order_line_sid
  JOIN document h ON h.sid = o.doc_sid)"""

STATUS_SUMMARY_BY_STORE_SQL = f"""
SELECT store_no, order_status, count(*) AS lines, count(DISTINCT header_sid) AS orders,
       CAST(sum(order_amount) AS DECIMAL(38,8)) AS order_amount,
       CAST(sum(invoice_amount) AS DECIMAL(38,8)) AS invoice_amount,
       CAST(sum(due) AS DECIMAL(38,8)) AS due
FROM {_DETAIL} GROUP BY store_no, order_status
"""

MONTHLY_BRANCH_BALANCE_SQL = f"""
WITH d AS {_DETAIL},
hdr AS (SELECT DISTINCT header_sid, store_no, date_trunc('month', created_date) AS month,
               deposit, gift_card FROM d)
SELECT h.store_no, CAST(h.month AS DATE) AS month, count(*) AS orders,
       CAST(sum(x.order_amount) AS DECIMAL(38,8)) AS order_amount,
       CAST(sum(x.due) AS DECIMAL(38,8)) AS due,
       CAST(sum(h.deposit) AS DECIMAL(38,8)) AS deposit,
       CAST(sum(h.gift_card) AS DECIMAL(38,8)) AS gift_card
FROM hdr h JOIN (SELECT header_sid, sum(order_amount) AS order_amount, sum(due) AS due
                 FROM d GROUP BY header_sid) x ON x.header_sid = h.header_sid
GROUP BY h.store_no, h.month
"""

CUSTOMER_OUTSTANDING_BALANCE_SQL = f"""
WITH d AS (SELECT * FROM {_DETAIL} WHERE phone IS NOT NULL)
SELECT phone, count(DISTINCT header_sid) AS orders, count(*) AS lines,
       CAST(sum(due) AS DECIMAL(38,8)) AS due,
       CAST((SELECT sum(deposit) FROM (SELECT DISTINCT header_sid, deposit FROM d d2
                                       WHERE d2.phone = d.phone)) AS DECIMAL(38,8)) AS deposit
FROM d GROUP BY phone
"""

ORDER_ROLLUP_SQL = f"""
WITH d AS {_DETAIL},
l AS (SELECT header_sid, order_line_sid, max(line_amount) AS line_amount,
             bool_or(invoice_line_sid IS NOT NULL) AS invoiced
      FROM d GROUP BY header_sid, order_line_sid)
SELECT d.header_sid AS sid, any_value(d.order_doc_no) AS order_doc_no,
       any_value(d.store_no) AS store_no, any_value(d.created_date) AS created_date,
       count(DISTINCT d.order_line_sid) AS lines,
       (SELECT count(*) FROM l WHERE l.header_sid = d.header_sid AND l.invoiced) AS invoiced_lines,
       count(*) AS report_rows,
       CAST((SELECT sum(line_amount) FROM l WHERE l.header_sid = d.header_sid) AS DECIMAL(38,8))
         AS order_amount,
       CAST(sum(d.due) AS DECIMAL(38,8)) AS due,
       any_value(d.deposit) AS deposit, any_value(d.gift_card) AS gift_card,
       array_to_string(list_sort(list_distinct(list(d.order_status))), '|') AS status_mix
FROM d GROUP BY d.header_sid
"""

_LINES = f"""(SELECT DISTINCT order_line_sid, header_sid, store_no, employee, alu, created_date,
                         qty, order_status, line_amount FROM {_DETAIL})"""

EMPLOYEE_FULFILMENT_SUMMARY_SQL = f"""
SELECT employee, count(*) AS lines,
       count(*) FILTER (WHERE order_status IN ('Delivered', 'Delivered - SO Cancelled'))
         AS delivered,
       count(*) FILTER (WHERE order_status IN ('Cancelled Order', 'Delivered - SO Cancelled'))
         AS cancelled,
       count(*) FILTER (WHERE order_status = 'Work Order Raised') AS undecided,
       CAST(sum(line_amount) AS DECIMAL(38,8)) AS order_amount
FROM {_LINES} GROUP BY employee
"""

ITEM_DEMAND_BY_MONTH_SQL = f"""
SELECT alu, CAST(date_trunc('month', created_date) AS DATE) AS month, count(*) AS lines,
       CAST(sum(COALESCE(qty, 0)) AS DECIMAL(38,8)) AS qty,
       CAST(sum(line_amount) AS DECIMAL(38,8)) AS order_amount
FROM {_LINES} GROUP BY 1, 2
"""

TOP_ITEMS_BY_BRANCH_SQL = f"""
SELECT store_no, CAST(rank AS INTEGER) AS rank, alu, order_amount FROM (
  SELECT store_no, alu, order_amount,
         row_number() OVER (PARTITION BY store_no ORDER BY order_amount DESC, alu) AS rank
  FROM (SELECT store_no, alu, CAST(sum(line_amount) AS DECIMAL(38,8)) AS order_amount
        FROM {_LINES} WHERE alu IS NOT NULL GROUP BY store_no, alu))
WHERE rank <= 5
"""

STALE_WORK_ORDERS_SQL = f"""
SELECT r.order_line_sid, r.invoice_line_sid, r.package_no, r.created_date,
       CAST(DATE '2025-01-01' - r.created_date AS INTEGER) AS days_open,
       EXISTS (SELECT 1 FROM vou_item v
               WHERE v.item_sid = o.invn_sbs_item_sid AND v.item_note1 = o.package_no
                 AND v.item_note1 <> '') AS has_voucher
FROM ({REPORT_ROWS_SQL}) r JOIN document_item o ON o.sid = r.order_line_sid
WHERE r.order_status = 'Work Order Raised' AND DATE '2025-01-01' - r.created_date > 30
"""

NEGATIVE_BALANCE_LINES_SQL = f"""
SELECT order_line_sid, invoice_line_sid, package_no, order_amount, deposit_paid, due
FROM ({REPORT_ROWS_SQL}) WHERE due < 0
"""

CANCELLED_DELIVERED_ORDERS_SQL = f"""
SELECT header_sid AS sid, any_value(order_doc_no) AS order_doc_no, count(*) AS lines,
       CAST(sum(invoice_amount) AS DECIMAL(38,8)) AS invoice_amount,
       any_value(deposit) AS deposit, any_value(gift_card) AS gift_card
FROM {_DETAIL} WHERE order_status = 'Delivered - SO Cancelled' GROUP BY header_sid
"""

FULFILMENT_LEAD_TIME_SQL = """
SELECT o.sid AS order_line_sid, i.sid AS invoice_line_sid, h.store_no,
       date_diff('microsecond', h.created_datetime, ih.created_datetime) / 86400000000.0
         AS lead_days
FROM document_item o
JOIN document h ON h.sid = o.doc_sid
JOIN document_item i
  ON i.udf5_string = CAST(o.doc_sid AS VARCHAR)
 AND i.invn_sbs_item_sid = o.invn_sbs_item_sid
 AND i.package_no = o.package_no AND i.package_no <> ''
JOIN document ih ON ih.sid = i.doc_sid AND ih.status = 4
WHERE (h.receipt_type = 2 OR h.receipt_type IS NULL) AND h.status = 4
  AND h.order_doc_no IS NOT NULL AND h.store_no IS NOT NULL AND h.store_no NOT IN (48, 65)
"""

UNDECIDED_BACKLOG_AGING_SQL = f"""
SELECT store_no,
       CASE WHEN age >= 91 THEN '91+' WHEN age >= 31 THEN '31-90'
            WHEN age >= 8 THEN '8-30' ELSE '0-7' END AS age_band,
       count(*) AS lines, CAST(sum(line_amount) AS DECIMAL(38,8)) AS order_amount,
       CAST(max(age) AS INTEGER) AS oldest_days
FROM (SELECT DISTINCT order_line_sid, store_no, line_amount,
             DATE '2025-01-01' - created_date AS age
      FROM {_DETAIL} WHERE order_status = 'Work Order Raised')
WHERE age >= 0
GROUP BY 1, 2
"""

VOUCHER_RECEIPT_DAYS_SQL = """
SELECT h.store_no,
       date_diff('microsecond', h.created_datetime, r.received_at) / 86400000000.0 AS days
FROM document_item o
JOIN document h ON h.sid = o.doc_sid
JOIN (SELECT vi.item_sid, vi.item_note1, min(vi.created_datetime) AS received_at
      FROM vou_item vi JOIN voucher v ON v.sid = vi.vou_sid AND v.vou_type = 0
      WHERE vi.item_note1 IS NOT NULL AND vi.item_note1 <> '' AND vi.created_datetime IS NOT NULL
      GROUP BY vi.item_sid, vi.item_note1) r
  ON r.item_sid = o.invn_sbs_item_sid AND r.item_note1 = o.package_no
WHERE (h.receipt_type = 2 OR h.receipt_type IS NULL) AND h.status = 4
  AND h.order_doc_no IS NOT NULL AND h.store_no IS NOT NULL AND h.store_no NOT IN (48, 65)
"""
