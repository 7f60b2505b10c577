"""Stored reports brought up to date, against the report computed anew."""

from __future__ import annotations

import datetime as dt

import pytest

from orderlens.plans import stored_report as SR
from orderlens.plans.report import job_order_report_rows, report_rows
from orderlens.sources.tables import scan_tables
from tests.compare import assert_same_rows, spark_rows
from tests.tables import base_header, base_line, invoice_header, invoice_line, write_tables


def by_line(rows) -> dict:
    lines: dict = {}
    for row in rows.collect():
        lines.setdefault(row.order_line_sid, []).append(repr(tuple(row)))
    return {sid: sorted(found) for sid, found in lines.items()}


@pytest.mark.parametrize("since", [dt.datetime(2024, 7, 1), dt.datetime(2022, 1, 1), dt.datetime(2025, 1, 1)])
def test_update_equals_a_new_report_and_lists_what_changed(spark, sf0001, tmp_path, since):
    path, tables = str(tmp_path / "report"), scan_tables(spark, sf0001)
    SR.store_report(SR.tables_as_of(tables, since), path)
    before = by_line(report_rows(SR.tables_as_of(tables, since)))
    assert by_line(SR.read_stored_report(spark, path)) == before
    after = by_line(job_order_report_rows(spark, sf0001))
    changed = SR.stored_report_update(spark, sf0001, path, since)
    assert {r.order_line_sid for r in changed.collect()} == {
        sid for sid, rows in after.items() if rows != before.get(sid)}
    assert_same_rows(spark_rows(SR.read_stored_report(spark, path)),
                     spark_rows(job_order_report_rows(spark, sf0001)))
    assert SR.stored_report_update(spark, sf0001, path, since).count() == 0


def test_each_way_to_touch_an_order(spark):
    old, new = dt.datetime(2024, 3, 1), dt.datetime(2024, 8, 1)
    orders = [base_header(sid=sid, created_datetime=old) for sid in range(10, 17)]
    lines = [base_line(sid=100 + sid, doc_sid=sid, package_no=f"P{sid}") for sid in range(10, 17)]
    location = write_tables(
        spark,
        document=[*orders, base_header(sid=17, created_datetime=new),
                  invoice_header(sid=20, created_datetime=new),
                  invoice_header(sid=21, created_datetime=new, ref_order_sid=12)],
        document_item=[*lines, base_line(sid=117, doc_sid=17, package_no="P17"),
                       invoice_line(sid=200, doc_sid=20, udf5_string="11", package_no="P11")],
        vou_item=[dict(item_sid=7, vou_sid=50, item_note1="P13", created_datetime=new),
                  dict(item_sid=7, vou_sid=51, item_note1="P14", created_datetime=None),
                  dict(item_sid=7, vou_sid=52, item_note1="P15", created_datetime=old)],
        voucher=[dict(sid=50, status=4, vou_type=0, created_datetime=old),
                 dict(sid=51, status=3, vou_type=0, created_datetime=new),
                 dict(sid=52, status=4, vou_type=1, created_datetime=old)])
    changed = {r.order_line_sid: (r.old_status, r.new_status)
               for r in SR.stored_report_update(spark, location).collect()}
    raised = "Work Order Raised"
    assert changed == {111: (raised, "Delivered"), 112: (raised, "Delivered"),
                       113: (raised, "Pending for Delivery"), 114: (raised, "Pending for Receiving"),
                       117: (None, raised)}
    touched = SR.touched_orders(scan_tables(spark, location), dt.datetime(2024, 7, 1))
    assert {r.header_sid for r in touched.collect()} & set(range(10, 18)) == {11, 12, 13, 14, 17}
