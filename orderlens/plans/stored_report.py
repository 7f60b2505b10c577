"""A stored job-order report, kept up to date by recomputing only the orders that new rows touch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.joins import doc_sid_text
from orderlens.operators.measures import AMOUNT
from orderlens.plans.report import REPORT_COLUMNS, report_detail
from orderlens.session import new_output_dir
from orderlens.sinks.files import VersionedTable
from orderlens.sources.tables import Tables, scan_tables

# What is stored: the report's columns, and the order that each row belongs to.
STORED_COLUMNS = [*REPORT_COLUMNS, "header_sid"]


def created_before(moment: dt.datetime) -> Column:
    return F.col("created_datetime") < F.lit(moment.isoformat(" ")).cast("timestamp_ntz")


def tables_as_of(tables: Tables, moment: dt.datetime) -> Tables:
    """The order tables without what was created at or after ``moment``.

    Lines and payments go with their document; voucher lines without a time stay.
    """
    before = created_before(moment)
    document = tables.document.where(before)
    kept = document.select(F.col("sid").alias("kept_sid"))
    return Tables(
        document=document,
        document_item=tables.document_item.join(kept, F.col("doc_sid") == F.col("kept_sid"),
                                                "left_semi"),
        vou_item=tables.vou_item.where(before | F.col("created_datetime").isNull()),
        voucher=tables.voucher.where(before),
        tender=tables.tender.join(kept, F.col("doc_sid") == F.col("kept_sid"), "left_semi"))


def report_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Order lines whose report rows differ between two reports, with both statuses and balances.

    Rows are compared as multisets: equal rows of both reports cancel out.
    """
    both = old.withColumn("side", F.lit(-1)).unionByName(new.withColumn("side", F.lit(1)))
    changed = (both.groupBy(*REPORT_COLUMNS).agg(F.sum("side").alias("surplus"))
               .where(F.col("surplus") != 0).select("order_line_sid").distinct())
    was, now = F.col("side") == -1, F.col("side") == 1
    return (both.join(changed, "order_line_sid", "left_semi").groupBy("order_line_sid")
            .agg(F.max(F.when(now, F.col("package_no"))).alias("package_no"),
                 F.max(F.when(was, F.col("order_status"))).alias("old_status"),
                 F.max(F.when(now, F.col("order_status"))).alias("new_status"),
                 F.sum(F.when(was, F.col("due"))).cast(AMOUNT).alias("old_due"),
                 F.sum(F.when(now, F.col("due"))).cast(AMOUNT).alias("new_due")))


def touched_orders(tables: Tables, since: dt.datetime) -> DataFrame:
    """Orders (``header_sid``) whose report rows may differ by what was created from ``since`` on.

    These are new documents, those that new documents follow up, those that new
    lines name as delivered, and orders with a line for whose item and package
    there is a new voucher line or voucher.
    """
    new = ~created_before(since)
    documents = tables.document.where(new)
    lines = tables.document_item.join(documents.select(F.col("sid").alias("new_sid")),
                                      F.col("doc_sid") == F.col("new_sid"), "left_semi")
    vouchers = tables.voucher.where(new).select(F.col("sid").alias("new_voucher"))
    noted = tables.vou_item.select("item_sid", "item_note1", "vou_sid", "created_datetime")
    changed = (noted.where(new).select("item_sid", "item_note1")
               .unionByName(noted.join(vouchers, F.col("vou_sid") == F.col("new_voucher"), "left_semi")
                            .select("item_sid", "item_note1")).distinct())
    received = tables.document_item.join(
        changed, (F.col("invn_sbs_item_sid") == F.col("item_sid"))
        & (F.col("package_no") == F.col("item_note1")), "left_semi")
    named = F.expr("try_cast(udf5_string AS BIGINT)")
    parts = [documents.select("sid"), documents.select("ref_order_sid"), lines.select(named),
             received.select("doc_sid")]
    touched = parts[0].toDF("header_sid")
    for part in parts[1:]:
        touched = touched.union(part.toDF("header_sid"))
    return touched.where("header_sid IS NOT NULL").distinct()


def tables_of(tables: Tables, orders: DataFrame) -> Tables:
    """The rows that the report of ``orders`` (``header_sid``) can depend on."""
    orders = orders.select("header_sid")

    def those(rows: DataFrame, key: Column) -> DataFrame:
        return rows.join(orders, key == F.col("header_sid"), "left_semi")

    own_lines = those(tables.document_item, F.col("doc_sid"))
    invoiced = tables.document_item.join(orders.select(doc_sid_text("header_sid").alias("order_text")),
                                         F.col("udf5_string") == F.col("order_text"), "left_semi")
    elsewhere = invoiced.join(orders, F.col("doc_sid") == F.col("header_sid"), "left_anti")
    packages = own_lines.select("invn_sbs_item_sid", "package_no").distinct()
    return Tables(
        document=those(tables.document, F.coalesce("ref_order_sid", F.lit(-1))).unionByName(
            those(tables.document.join(orders.withColumnRenamed("header_sid", "again"),
                                       F.col("ref_order_sid") == F.col("again"), "left_anti"),
                  F.col("sid"))),
        document_item=own_lines.unionByName(elsewhere),
        vou_item=tables.vou_item.join(packages, (F.col("item_sid") == F.col("invn_sbs_item_sid"))
                                      & (F.col("item_note1") == F.col("package_no")), "left_semi"),
        voucher=tables.voucher,
        tender=those(tables.tender, F.col("doc_sid")))


def store_report(tables: Tables, path: str) -> None:
    """Store the whole report of ``tables`` as the next version of ``path``."""
    VersionedTable(path).replace(report_detail(tables).select(STORED_COLUMNS))


def read_stored_report(spark: SparkSession, path: str) -> DataFrame:
    """The stored report's rows, with the columns of the job-order report."""
    return VersionedTable(path).read(spark).select(REPORT_COLUMNS)


def stored_report_update(spark: SparkSession, location: str, report: str | None = None,
                         since: dt.datetime = dt.datetime(2024, 7, 1)) -> DataFrame:
    """Bring the stored report at ``report`` up to date; returns the order lines that changed.

    ``since`` is the moment up to which the stored report is known to be
    complete.  Only orders touched after it are computed; the others' rows are
    copied.  Without ``report``, one is first stored as it stood at ``since``.
    Readers keep the earlier report until the new one is complete.
    """
    tables = scan_tables(spark, location)
    if report is None:
        report = new_output_dir(spark, "stored_report")
        store_report(tables_as_of(tables, since), report)

    def written(df: DataFrame, name: str) -> DataFrame:
        path = new_output_dir(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    touched = written(touched_orders(tables, since), "touched_orders")
    fresh = written(report_detail(tables_of(tables, touched)).select(STORED_COLUMNS)
                    .join(touched, "header_sid", "left_semi").select(STORED_COLUMNS), "touched_rows")
    stored = VersionedTable(report).read(spark)
    changes = written(report_changes(
        stored.join(touched, "header_sid", "left_semi").select(REPORT_COLUMNS),
        fresh.select(REPORT_COLUMNS)), "stored_report_changes")
    untouched = stored.join(touched, "header_sid", "left_anti").select(STORED_COLUMNS)
    VersionedTable(report).replace(untouched.unionByName(fresh))
    return changes
