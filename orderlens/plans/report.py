"""The job-order report: one row per order line and matching invoice line.

Plan shape (one lazy plan, nothing collected):

1. eligible order headers, narrowed by header filters at the scan;
2. per-header facts joined on the header id (follow-up count, gift card), so
   they share one partitioning of the headers;
3. order lines (narrowed by line filters at the scan) joined to headers;
4. a left join to invoice lines on (order id text, item, package);
5. a left join to the latest voucher line per (item, package) and its voucher.

Each step is an equi-join or a partially aggregated group-by, so nothing
holds a whole key group in one task, and adaptive execution may turn a join
into a broadcast join only after measuring the smaller side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.text import empty_as_null
from orderlens.operators import measures as M
from orderlens.operators.filters import (ReportFilters, apply_predicates, eligible_orders,
                                         exclusion_reason, is_order)
from orderlens.operators.joins import (attach_latest_voucher, attach_order_facts,
                                       follow_up_counts, gift_card_amount, gift_card_tenders,
                                       invoice_candidates, invoice_match_condition,
                                       latest_voucher_lines, match_invoice_lines)
from orderlens.operators.status import WORK_ORDER_RAISED, with_status
from orderlens.sinks.files import write_partitioned
from orderlens.sources.tables import Tables, read_table, scan_tables

HEADER_COLUMNS = ["sid", "created_datetime", "store_no", "store_name", "so_cancel_flag",
                  "total_deposit_taken", "order_doc_no", "udf4_string",
                  "bt_primary_phone_no", "bt_first_name"]

ELIGIBLE_HEADER_COLUMNS = ["sid", "created_datetime", "store_no", "store_name",
                           "so_cancel_flag", "total_deposit_taken", "order_doc_no",
                           "bt_primary_phone_no"]

REPORT_COLUMNS = ["order_line_sid", "invoice_line_sid", "package_no", "alu", "created_date",
                  "ship_date", "phone", "first_name", "employee", "qty", "list_amount",
                  "order_amount", "order_discount", "invoice_amount", "invoice_discount",
                  "order_status", "due", "deposit_paid", "gift_card", "order_doc_no"]


def order_lines(tables: Tables, filters: ReportFilters | None = None) -> DataFrame:
    """Lines of eligible orders joined to their header (with header facts)."""
    filters = filters or ReportFilters()
    headers = apply_predicates(eligible_orders(tables.document),
                               filters.header_predicates()).select(HEADER_COLUMNS)
    headers = attach_order_facts(headers, tables.document, tables.tender)
    lines = apply_predicates(tables.document_item, filters.line_predicates()).select(
        F.col("sid").alias("order_line_sid"), "doc_sid", "invn_sbs_item_sid", "package_no",
        "alu", "employee1_login_name", "qty", "orig_price", "price", "disc_amt")
    return lines.join(headers, lines["doc_sid"] == headers["sid"], "inner")


def report_detail(tables: Tables, filters: ReportFilters | None = None) -> DataFrame:
    """Report rows with the canonical columns plus header and voucher context.

    Extra columns: ``header_sid``, ``store_no``, ``store_name``, ``created_datetime``,
    ``so_cancel_flag``, ``deposit`` (NULL as 0), ``item_sid``, ``invoice_doc_sid``,
    ``followed_up``, ``follow_ups``, ``has_voucher``, ``voucher_sid``,
    ``voucher_status``, ``voucher_type`` and ``line_amount`` (unrounded price*qty).
    """
    return (order_lines(tables, filters)
            .transform(lambda rows: match_invoice_lines(rows, tables.document_item))
            .transform(lambda rows: attach_latest_voucher(rows, tables.vou_item, tables.voucher))
            .transform(M.order_amounts)
            .transform(M.invoice_amounts)
            .transform(M.balances)
            .transform(with_status)
            .transform(project_detail))


def project_detail(rows: DataFrame) -> DataFrame:
    """The report columns in order, text '' read as NULL, plus the context columns."""
    return rows.select(
        "order_line_sid",
        F.col("i_sid").alias("invoice_line_sid"),
        empty_as_null("package_no").alias("package_no"),
        empty_as_null("alu").alias("alu"),
        F.col("created_datetime").cast("date").alias("created_date"),
        empty_as_null("udf4_string").alias("ship_date"),
        empty_as_null("bt_primary_phone_no").alias("phone"),
        empty_as_null("bt_first_name").alias("first_name"),
        empty_as_null("employee1_login_name").alias("employee"),
        "qty", "list_amount", "order_amount", "order_discount", "invoice_amount",
        "invoice_discount", "order_status", "due", "deposit_paid", "gift_card", "order_doc_no",
        F.col("sid").alias("header_sid"),
        "store_no", "store_name", "created_datetime", "so_cancel_flag", "deposit",
        F.col("invn_sbs_item_sid").alias("item_sid"),
        F.col("i_doc_sid").alias("invoice_doc_sid"),
        "followed_up", "follow_ups",
        F.col("v_item").isNotNull().alias("has_voucher"),
        F.col("v_vou_sid").alias("voucher_sid"),
        F.col("v_status").alias("voucher_status"),
        F.col("v_type").alias("voucher_type"),
        M.as_amount(F.col("line_value")).alias("line_amount"),
    )


def project_report(rows: DataFrame) -> DataFrame:
    """The 20 canonical report columns, in order."""
    return rows.select(REPORT_COLUMNS)


def materialize_detail(spark: SparkSession, location: str, path: str,
                       filters: ReportFilters | None = None) -> DataFrame:
    """Write the detailed report rows once (partitioned by creation day) and read them back.

    Summaries accept the result as ``detail=...``, so a pipeline runs the
    report's joins once instead of once per summary; the written table also
    cuts lineage, so a lost executor never recomputes the joins.
    """
    detail = report_detail(scan_tables(spark, location), filters)
    write_partitioned(detail, path, "created_date")
    return spark.read.schema(detail.schema).parquet(path).select(detail.columns)


def report_rows(tables: Tables, filters: ReportFilters | None = None) -> DataFrame:
    """The canonical report rows (20 columns) from already scanned tables."""
    return project_report(report_detail(tables, filters))


def job_order_report_rows(spark: SparkSession, location: str,
                          filters: ReportFilters | None = None) -> DataFrame:
    """Canonical job-order report: status, amounts, deposit, balance and gift card per row.

    One row per (order line, matching invoice line), plus one row with a NULL
    ``invoice_line_sid`` for each order line without a match; nothing is
    deduplicated.  Fails where :func:`order_gift_card` fails.
    """
    return report_rows(scan_tables(spark, location), filters)


def require(col: str, label: str):
    """The column, or a job failure on the first row where it is NULL."""
    c = F.col(col)
    return F.when(c.isNull(), F.raise_error(F.lit(f"report row without {label}"))).otherwise(c)


def missing_fields() -> "F.Column":
    """Names of the missing required fields of a report row, joined by ',' (NULL if none)."""
    names = F.concat_ws(",",
                        F.when(F.col("package_no").isNull(), F.lit("package_no")),
                        F.when(F.col("alu").isNull(), F.lit("alu")),
                        F.when(F.col("created_date").isNull(), F.lit("created_date")))
    return F.nullif(names, F.lit(""))


def shape_response(rows: DataFrame, on_error: str = "fail") -> DataFrame:
    """Response rows: fixed names, '0' for missing text, doubles for numbers.

    With ``on_error='fail'`` a row without package, item code or creation date
    fails the whole job; with ``'keep'`` such rows are kept and an ``error``
    column names the missing fields (NULL on good rows).
    """
    if on_error not in ("fail", "keep"):
        raise ValueError("on_error is 'fail' or 'keep'")
    keep = on_error == "keep"
    def text(col: str, name: str):
        return F.coalesce(F.col(col), F.lit("0")).alias(name)

    def number(col: str, name: str):
        return F.coalesce(F.col(col).cast("double"), F.lit(0.0)).alias(name)

    def required(col: str, label: str):
        return F.col(col) if keep else require(col, label)

    extra = [F.concat(F.lit("missing "), missing_fields()).alias("error")] if keep else []
    return rows.select(
        required("package_no", "package number").alias("package_no1"),
        required("alu", "item code").alias("alu1"),
        F.date_format(required("created_date", "creation date"), "yyyy-MM-dd")
        .alias("created_date1"),
        text("ship_date", "ship_date1"),
        text("phone", "bt_primary_phone_no1"),
        text("first_name", "bt_first_name1"),
        text("employee", "employee1_login_name1"),
        number("qty", "order_qty1"),
        number("list_amount", "Org_price1"),
        number("order_amount", "price1"),
        number("order_discount", "disc_amt1"),
        number("invoice_amount", "iprice1"),
        number("invoice_discount", "idisc_amt1"),
        F.col("order_status").alias("order_status1"),
        number("due", "due_amt1"),
        number("deposit_paid", "so_deposit_amt_paid1"),
        number("gift_card", "cgc1"),
        number("order_doc_no", "doc_no1"),
        *extra,
    )


def job_order_report(spark: SparkSession, location: str,
                     filters: ReportFilters | None = None, on_error: str = "fail") -> DataFrame:
    """Answer a job-order report request: shaped rows under optional filters.

    Filter dates are validated when ``filters`` is built, before any row is read.
    See :func:`shape_response` for ``on_error``.
    """
    filters = filters or ReportFilters()
    return shape_response(job_order_report_rows(spark, location, filters), on_error)


def eligible_order_headers(spark: SparkSession, location: str) -> DataFrame:
    """Order headers the report may show, columns copied unchanged."""
    return eligible_orders(read_table(spark, location, "document")).select(ELIGIBLE_HEADER_COLUMNS)


def invoice_pairs(tables: Tables) -> DataFrame:
    """Matched (order line of an eligible order, invoice line) pairs with both lines' values.

    Columns: order_line_sid, order_doc_sid, package_no, order_qty, order_price,
    invoice_line_sid, invoice_doc_sid, invoice_qty, invoice_price.
    """
    headers = eligible_orders(tables.document).select(F.col("sid").alias("h_sid"))
    lines = tables.document_item.select(F.col("sid").alias("order_line_sid"), "doc_sid",
                                        "invn_sbs_item_sid", "package_no", "qty", "price")
    lines = lines.join(headers, lines["doc_sid"] == headers["h_sid"], "left_semi")
    candidates = invoice_candidates(tables.document_item)
    return (lines.join(candidates, invoice_match_condition(lines, candidates), "inner")
            .select("order_line_sid", F.col("doc_sid").alias("order_doc_sid"), "package_no",
                    F.col("qty").alias("order_qty"), F.col("price").alias("order_price"),
                    F.col("i_sid").alias("invoice_line_sid"),
                    F.col("i_doc_sid").alias("invoice_doc_sid"),
                    F.col("i_qty").alias("invoice_qty"), F.col("i_price").alias("invoice_price")))


def invoice_line_match(spark: SparkSession, location: str) -> DataFrame:
    """Every (order line of an eligible order, invoice line recording its delivery) pair."""
    return invoice_pairs(scan_tables(spark, location)).select(
        "order_line_sid", "invoice_line_sid", "invoice_doc_sid")


def latest_voucher_line(spark: SparkSession, location: str) -> DataFrame:
    """Newest vendor voucher line per item and package, with the group's line count."""
    return latest_voucher_lines(read_table(spark, location, "vou_item"))


def order_follow_up_flag(spark: SparkSession, location: str) -> DataFrame:
    """Eligible orders with the number of documents that directly follow them up."""
    document = read_table(spark, location, "document")
    headers = eligible_orders(document).select("sid")
    follow = follow_up_counts(document)
    return (headers.join(follow, headers["sid"] == follow["ref_order_sid"], "left")
            .select("sid", F.coalesce("follow_ups", F.lit(0).cast("bigint")).alias("follow_ups"))
            .withColumn("followed_up", F.col("follow_ups") >= 1))


def order_gift_card(spark: SparkSession, location: str) -> DataFrame:
    """Central gift card amount per eligible order; fails on an order with two or more."""
    document = read_table(spark, location, "document")
    tender = read_table(spark, location, "tender")
    headers = eligible_orders(document).select("sid")
    cards = gift_card_tenders(tender)
    return (headers.join(cards, headers["sid"] == cards["doc_sid"], "left")
            .select("sid", gift_card_amount(F.col("cards"), F.col("card_amount"))
                    .alias("gift_card")))


def order_line_status(spark: SparkSession, location: str) -> DataFrame:
    """Fulfilment status of each report row."""
    return report_detail(scan_tables(spark, location)).select(
        "order_line_sid", "invoice_line_sid", "order_status")


def order_line_balance(spark: SparkSession, location: str) -> DataFrame:
    """Balance due and deposit counted as paid for each report row."""
    return report_detail(scan_tables(spark, location)).select(
        "order_line_sid", "invoice_line_sid", "due", "deposit_paid")


def report_required_fields_check(spark: SparkSession, location: str) -> DataFrame:
    """Report rows that would fail the shaped report: which required fields are missing."""
    rows = report_rows(scan_tables(spark, location))
    return (rows.select("order_line_sid", "invoice_line_sid", missing_fields().alias("missing"))
            .where(F.col("missing").isNotNull()))


def invoice_header_attach(spark: SparkSession, location: str) -> DataFrame:
    """Matched invoice lines with their invoice header when that header is final."""
    pairs = invoice_line_match(spark, location)
    headers = (read_table(spark, location, "document").where(F.col("status") == 4)
               .select(F.col("sid").alias("invoice_header_sid"),
                       F.col("created_datetime").alias("invoice_created")))
    return (pairs.join(headers, pairs["invoice_doc_sid"] == headers["invoice_header_sid"], "left")
            .select("order_line_sid", "invoice_line_sid", "invoice_header_sid",
                    "invoice_created"))


def order_exclusion_reasons(spark: SparkSession, location: str) -> DataFrame:
    """Why each order header is left out of the report (first failing rule)."""
    document = read_table(spark, location, "document")
    return (document.where(is_order())
            .select("sid", exclusion_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


def undecided_lookup_keys(spark: SparkSession, location: str) -> DataFrame:
    """Distinct packages of undecided report rows: how many rows and since when."""
    return undecided_keys(report_detail(scan_tables(spark, location)))


def undecided_keys(rows: DataFrame) -> DataFrame:
    """Packages whose rows are still 'Work Order Raised' (NULL is one group)."""
    return (rows.where(F.col("order_status") == WORK_ORDER_RAISED)
            .groupBy("package_no")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("created_date").alias("first_created")))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) stating what each query returns, used by the tests.
# Views are named after the tables.  Correlated subqueries are used for the
# follow-up flag and the gift card so the formulation differs from the plan.

ELIGIBLE_HEADERS_SQL = """
SELECT sid, created_datetime, store_no, store_name, so_cancel_flag, total_deposit_taken,
       order_doc_no, bt_primary_phone_no
FROM document
WHERE (receipt_type = 2 OR receipt_type IS NULL) AND status = 4
  AND order_doc_no IS NOT NULL AND store_no IS NOT NULL AND store_no NOT IN (48, 65)
"""

INVOICE_PAIRS_SQL = f"""
SELECT o.sid AS order_line_sid, i.sid AS invoice_line_sid, i.doc_sid AS invoice_doc_sid
FROM document_item o
JOIN ({ELIGIBLE_HEADERS_SQL}) h ON h.sid = o.doc_sid
JOIN document_item i
  ON i.udf5_string = CAST(o.doc_sid AS VARCHAR)
 AND i.invn_sbs_item_sid = o.invn_sbs_item_sid
 AND i.package_no = o.package_no AND i.package_no <> ''
"""

LATEST_VOUCHER_LINE_SQL = """
SELECT item_sid, item_note1, vou_sid, created_datetime, lines FROM (
  SELECT item_sid, item_note1, vou_sid, created_datetime,
         count(*) OVER (PARTITION BY item_sid, item_note1) AS lines,
         row_number() OVER (PARTITION BY item_sid, item_note1
                            ORDER BY created_datetime DESC NULLS FIRST,
                                     vou_sid DESC NULLS LAST) AS rn
  FROM vou_item WHERE item_note1 IS NOT NULL AND item_note1 <> ''
) WHERE rn = 1
"""

FOLLOW_UP_FLAG_SQL = f"""
SELECT h.sid,
       (SELECT count(*) FROM document d WHERE d.ref_order_sid = h.sid) AS follow_ups,
       EXISTS (SELECT 1 FROM document d WHERE d.ref_order_sid = h.sid) AS followed_up
FROM ({ELIGIBLE_HEADERS_SQL}) h
"""

GIFT_CARD_SQL = f"""
SELECT h.sid,
       CAST(COALESCE((SELECT t.amount FROM tender t
                      WHERE t.tender_name = 'Central GiftCard' AND t.doc_sid = h.sid), 0)
            AS DECIMAL(18,4)) AS gift_card
FROM ({ELIGIBLE_HEADERS_SQL}) h
"""

REPORT_DETAIL_SQL = f"""
SELECT o.sid AS order_line_sid, i.sid AS invoice_line_sid,
       NULLIF(o.package_no, '') AS package_no, NULLIF(o.alu, '') AS alu,
       CAST(h.created_datetime AS DATE) AS created_date,
       NULLIF(d.udf4_string, '') AS ship_date, NULLIF(d.bt_primary_phone_no, '') AS phone,
       NULLIF(d.bt_first_name, '') AS first_name,
       NULLIF(o.employee1_login_name, '') AS employee, o.qty,
       CAST(COALESCE(o.orig_price * o.qty, 0) AS DECIMAL(38,8)) AS list_amount,
       CAST(COALESCE(o.price * o.qty, 0) AS DECIMAL(38,8)) AS order_amount,
       CAST(COALESCE(o.disc_amt, 0) AS DECIMAL(38,8)) AS order_discount,
       CAST(COALESCE(i.price * i.qty, 0) AS DECIMAL(38,8)) AS invoice_amount,
       CAST(COALESCE(i.disc_amt * i.qty, 0) AS DECIMAL(38,8)) AS invoice_discount,
       CASE
         WHEN (i.sid IS NOT NULL OR f.sid IS NOT NULL) AND h.so_cancel_flag IN (0, 1)
           THEN 'Delivered' || CASE h.so_cancel_flag WHEN 1 THEN ' - SO Cancelled' ELSE '' END
         WHEN h.so_cancel_flag = 1 THEN 'Cancelled Order'
         WHEN h.so_cancel_flag = 0 AND v.status = 3 AND v.vou_type = 0 THEN 'Pending for Receiving'
         WHEN h.so_cancel_flag = 0 AND v.status = 4 AND v.vou_type = 1 THEN 'Return to Vendor'
         WHEN h.so_cancel_flag = 0 AND v.status = 4 AND v.vou_type = 0 THEN 'Pending for Delivery'
         ELSE 'Work Order Raised'
       END AS order_status,
       CAST(CASE WHEN i.sid IS NULL
                 THEN COALESCE(o.price * o.qty, 0) - COALESCE(h.total_deposit_taken, 0)
                 ELSE 0 END AS DECIMAL(38,8)) AS due,
       CAST(CASE WHEN i.sid IS NULL THEN COALESCE(h.total_deposit_taken, 0)
                 ELSE COALESCE(o.price * o.qty, 0) END AS DECIMAL(38,8)) AS deposit_paid,
       CAST(COALESCE((SELECT t.amount FROM tender t
                      WHERE t.tender_name = 'Central GiftCard' AND t.doc_sid = h.sid), 0)
            AS DECIMAL(18,4)) AS gift_card,
       h.order_doc_no,
       h.sid AS header_sid, h.store_no, h.store_name, h.so_cancel_flag,
       CAST(COALESCE(h.total_deposit_taken, 0) AS DECIMAL(18,4)) AS deposit,
       o.invn_sbs_item_sid AS item_sid, lv.item_sid IS NOT NULL AS has_voucher
FROM document_item o
JOIN ({ELIGIBLE_HEADERS_SQL}) h ON h.sid = o.doc_sid
JOIN document d ON d.sid = h.sid
LEFT JOIN (SELECT DISTINCT ref_order_sid AS sid FROM document) f ON f.sid = h.sid
LEFT JOIN document_item i
  ON i.udf5_string = CAST(o.doc_sid AS VARCHAR)
 AND i.invn_sbs_item_sid = o.invn_sbs_item_sid
 AND i.package_no = o.package_no AND i.package_no <> ''
LEFT JOIN ({LATEST_VOUCHER_LINE_SQL}) lv
  ON lv.item_sid = o.invn_sbs_item_sid AND lv.item_note1 = o.package_no
LEFT JOIN voucher v ON v.sid = lv.vou_sid
"""

REPORT_ROWS_SQL = f"""
SELECT {", ".join(REPORT_COLUMNS)} FROM ({REPORT_DETAIL_SQL})
"""

ORDER_LINE_STATUS_SQL = f"""
SELECT order_line_sid, invoice_line_sid, order_status FROM ({REPORT_DETAIL_SQL})
"""

ORDER_LINE_BALANCE_SQL = f"""
SELECT order_line_sid, invoice_line_sid, due, deposit_paid FROM ({REPORT_DETAIL_SQL})
"""

SHAPED_REPORT_SQL = f"""
SELECT package_no AS package_no1, alu AS alu1,
       strftime(created_date, '%Y-%m-%d') AS created_date1,
       COALESCE(ship_date, '0') AS ship_date1,
       COALESCE(phone, '0') AS bt_primary_phone_no1,
       COALESCE(first_name, '0') AS bt_first_name1,
       COALESCE(employee, '0') AS employee1_login_name1,
       COALESCE(CAST(qty AS DOUBLE), 0.0) AS order_qty1,
       CAST(list_amount AS DOUBLE) AS Org_price1, CAST(order_amount AS DOUBLE) AS price1,
       CAST(order_discount AS DOUBLE) AS disc_amt1,
       CAST(invoice_amount AS DOUBLE) AS iprice1,
       CAST(invoice_discount AS DOUBLE) AS idisc_amt1,
       order_status AS order_status1, CAST(due AS DOUBLE) AS due_amt1,
       CAST(deposit_paid AS DOUBLE) AS so_deposit_amt_paid1,
       CAST(gift_card AS DOUBLE) AS cgc1, CAST(order_doc_no AS DOUBLE) AS doc_no1
FROM ({REPORT_ROWS_SQL})
"""

REQUIRED_FIELDS_CHECK_SQL = f"""
SELECT order_line_sid, invoice_line_sid,
       concat_ws(',', CASE WHEN package_no IS NULL THEN 'package_no' END,
                      CASE WHEN alu IS NULL THEN 'alu' END,
                      CASE WHEN created_date IS NULL THEN 'created_date' END) AS missing
FROM ({REPORT_ROWS_SQL})
WHERE package_no IS NULL OR alu IS NULL OR created_date IS NULL
"""

INVOICE_HEADER_ATTACH_SQL = f"""
SELECT p.order_line_sid, p.invoice_line_sid, d.sid AS invoice_header_sid,
       d.created_datetime AS invoice_created
FROM ({INVOICE_PAIRS_SQL}) p
LEFT JOIN document d ON d.sid = p.invoice_doc_sid AND d.status = 4
"""

EXCLUSION_REASONS_SQL = """
SELECT sid, CASE WHEN status IS NULL OR status <> 4 THEN 'status'
                 WHEN order_doc_no IS NULL THEN 'no order number'
                 WHEN store_no IS NULL THEN 'no store'
                 WHEN store_no IN (48, 65) THEN 'excluded store' END AS reason
FROM document
WHERE (receipt_type = 2 OR receipt_type IS NULL)
  AND NOT COALESCE(status = 4 AND order_doc_no IS NOT NULL AND store_no IS NOT NULL
                    AND store_no NOT IN (48, 65), false)
"""

UNDECIDED_KEYS_SQL = f"""
SELECT package_no, count(*) AS rows, min(created_date) AS first_created
FROM ({REPORT_ROWS_SQL}) WHERE order_status = 'Work Order Raised'
GROUP BY package_no
"""
