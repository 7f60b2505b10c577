"""Report semantics on one order line and small variations of it."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from orderlens.operators.filters import ReportFilters
from orderlens.plans import remote as RM
from orderlens.plans import report as R
from tests.tables import (D, base_header, base_line, invoice_header, invoice_line,
                          write_tables)

FAILURES = (PySparkException, Py4JJavaError)


def rows(spark, filters=None, **tables):
    tables.setdefault("document", [base_header()])
    tables.setdefault("document_item", [base_line()])
    location = write_tables(spark, **tables)
    return [r.asDict() for r in R.job_order_report_rows(spark, location, filters).collect()]


def one(spark, **tables):
    out = rows(spark, **tables)
    assert len(out) == 1, out
    return out[0]


def voucher_rows(*kinds):
    """Voucher lines for the base line, one per (status, type, time); time None is NULL."""
    vou_items, vouchers = [], []
    for i, (status, vtype, ts) in enumerate(kinds):
        vouchers.append(dict(sid=100 + i, status=status, vou_type=vtype,
                             created_datetime=dt.datetime(2024, 3, 1)))
        vou_items.append(dict(item_sid=7, vou_sid=100 + i, item_note1="P1", created_datetime=ts))
    return dict(vou_item=vou_items, voucher=vouchers)


def test_undecided_line_amounts(spark):
    r = one(spark)
    assert r["order_status"] == "Work Order Raised"
    assert (r["list_amount"], r["order_amount"], r["order_discount"]) == (200, 180, 10)
    assert (r["invoice_amount"], r["invoice_discount"]) == (0, 0)
    assert (r["due"], r["deposit_paid"], r["gift_card"]) == (130, 50, 0)
    assert r["created_date"] == dt.date(2024, 3, 10)


def test_invoiced_line(spark):
    r = one(spark, document=[base_header(), invoice_header()],
            document_item=[base_line(), invoice_line()])
    assert r["order_status"] == "Delivered"
    assert (r["invoice_amount"], r["invoice_discount"]) == (180, 20)
    assert (r["due"], r["deposit_paid"]) == (0, 180)


@pytest.mark.parametrize("cancel,status", [(1, "Delivered - SO Cancelled"),
                                           (None, "Work Order Raised"),
                                           (2, "Work Order Raised")])
def test_invoiced_line_with_cancel_flag(spark, cancel, status):
    r = one(spark, document=[base_header(so_cancel_flag=cancel), invoice_header()],
            document_item=[base_line(), invoice_line()])
    assert r["order_status"] == status
    assert r["due"] == 0


@pytest.mark.parametrize("cancel,status", [(0, "Delivered"), (1, "Delivered - SO Cancelled")])
def test_followed_up_order_without_invoice_line(spark, cancel, status):
    follow = invoice_header(sid=30, ref_order_sid=10, status=3)
    r = one(spark, document=[base_header(so_cancel_flag=cancel), follow])
    assert r["order_status"] == status
    assert (r["due"], r["deposit_paid"]) == (130, 50)


@pytest.mark.parametrize("kind", [[], [(4, 1, dt.datetime(2024, 3, 2))],
                                  [(4, 0, dt.datetime(2024, 3, 2))]])
def test_cancelled_order_ignores_vouchers(spark, kind):
    r = one(spark, document=[base_header(so_cancel_flag=1)], **voucher_rows(*kind))
    assert r["order_status"] == "Cancelled Order"


@pytest.mark.parametrize("status,vtype,label", [
    (3, 0, "Pending for Receiving"), (4, 1, "Return to Vendor"), (4, 0, "Pending for Delivery"),
    (3, 1, "Work Order Raised"), (None, 0, "Work Order Raised")])
def test_voucher_state(spark, status, vtype, label):
    r = one(spark, **voucher_rows((status, vtype, dt.datetime(2024, 3, 2))))
    assert r["order_status"] == label


def test_latest_voucher_wins_and_null_time_is_latest(spark):
    later = voucher_rows((4, 0, dt.datetime(2024, 3, 2)), (4, 1, dt.datetime(2024, 3, 5)))
    assert one(spark, **later)["order_status"] == "Return to Vendor"
    with_null = voucher_rows((4, 0, dt.datetime(2024, 3, 2)), (4, 1, dt.datetime(2024, 3, 5)),
                             (3, 0, None))
    assert one(spark, **with_null)["order_status"] == "Pending for Receiving"


def test_voucher_time_tie_goes_to_highest_voucher_id(spark):
    ts = dt.datetime(2024, 3, 2)
    tables = voucher_rows((3, 0, ts), (4, 0, ts))
    assert one(spark, **tables)["order_status"] == "Pending for Delivery"


def test_line_invoiced_twice_gives_two_rows(spark):
    out = rows(spark, document=[base_header(), invoice_header()],
               document_item=[base_line(), invoice_line(), invoice_line(sid=3)])
    assert sorted(r["invoice_line_sid"] for r in out) == [2, 3]


def test_invoice_header_status_does_not_matter(spark):
    r = one(spark, document=[base_header(), invoice_header(status=3)],
            document_item=[base_line(), invoice_line()])
    assert r["order_status"] == "Delivered"


@pytest.mark.parametrize("ref", ["010", " 10", "n/a", None])
def test_reference_text_must_match_exactly(spark, ref):
    r = one(spark, document=[base_header(), invoice_header()],
            document_item=[base_line(), invoice_line(udf5_string=ref)])
    assert r["invoice_line_sid"] is None and r["order_status"] == "Work Order Raised"


def test_null_price_and_second_line(spark):
    out = rows(spark, document_item=[base_line(price=None),
                                     base_line(sid=5, qty=D(1), price=D(30))])
    by_sid = {r["order_line_sid"]: r for r in out}
    assert by_sid[1]["order_amount"] == 0 and by_sid[1]["due"] == -50
    assert by_sid[5]["due"] == -20
    assert by_sid[1]["deposit_paid"] == by_sid[5]["deposit_paid"] == 50


def test_gift_card_takes_only_exact_name(spark):
    tender = [dict(sid=1, doc_sid=10, tender_name="Central GiftCard", amount=D(25)),
              dict(sid=2, doc_sid=10, tender_name="Cash", amount=D(40)),
              dict(sid=3, doc_sid=10, tender_name="CENTRAL GIFTCARD", amount=D(99)),
              dict(sid=4, doc_sid=10, tender_name="Central GiftCard ", amount=D(99))]
    assert one(spark, tender=tender)["gift_card"] == 25


def test_two_gift_cards_fail_only_when_reported(spark):
    cards = [dict(sid=1, doc_sid=10, tender_name="Central GiftCard", amount=D(25)),
             dict(sid=2, doc_sid=10, tender_name="Central GiftCard", amount=D(5))]
    with pytest.raises(FAILURES):
        rows(spark, tender=cards)
    filtered = rows(spark, filters=ReportFilters(branch="ELSEWHERE"), tender=cards)
    assert filtered == []


@pytest.mark.parametrize("header", [
    dict(store_no=48), dict(store_no=65), dict(store_no=None), dict(status=3),
    dict(receipt_type=1), dict(order_doc_no=None)])
def test_ineligible_headers_give_no_rows(spark, header):
    assert rows(spark, document=[base_header(**header)]) == []


def test_null_receipt_type_counts_as_order(spark):
    assert len(rows(spark, document=[base_header(receipt_type=None)])) == 1


@pytest.mark.parametrize("filters,kept", [
    (ReportFilters(from_date="2024-03-10", to_date="2024-3-10"), 1),
    (ReportFilters(from_date="2024-03-11"), 0),
    (ReportFilters(branch="", status="Delivered"), 1),
    (ReportFilters(package="P1", item="A1", employee="emp1", customer="TEL1"), 1),
    (ReportFilters(customer="TEL1 "), 0),
])
def test_filters(spark, filters, kept):
    assert len(rows(spark, filters=filters)) == kept


def test_impossible_filter_date_fails_before_reading():
    from orderlens.functions.dates import InvalidDate
    with pytest.raises(InvalidDate):
        ReportFilters(from_date="2023-06-31")


def test_shaped_report_defaults_and_failures(spark):
    location = write_tables(spark, document=[base_header(
        udf4_string=None, bt_primary_phone_no=None, bt_first_name="")],
        document_item=[base_line(employee1_login_name=None, qty=None)])
    shaped = R.job_order_report(spark, location).collect()[0].asDict()
    assert shaped["ship_date1"] == shaped["bt_primary_phone_no1"] == "0"
    assert shaped["bt_first_name1"] == shaped["employee1_login_name1"] == "0"
    assert shaped["order_qty1"] == 0.0 and shaped["created_date1"] == "2024-03-10"
    assert shaped["doc_no1"] == 1001.0
    bad = write_tables(spark, document=[base_header()], document_item=[base_line(alu=None)])
    with pytest.raises(FAILURES):
        R.job_order_report(spark, bad).collect()


def test_empty_package_never_matches_and_reads_as_null(spark):
    r = one(spark, document=[base_header(), invoice_header()],
            document_item=[base_line(package_no=""), invoice_line(package_no="")])
    assert r["package_no"] is None and r["invoice_line_sid"] is None


def test_batch_answers_in_list_order_with_first_failure(spark):
    # Made-up replies and requests for the test.
    replies = [
        dict(fetch_id=1, package_no="P1", fetched_at=dt.datetime(2024, 3, 1), http_status=200,
             body="<r><message>A</message></r>"),
        dict(fetch_id=2, package_no="P2", fetched_at=dt.datetime(2024, 3, 1), http_status=200,
             body="<r><message>B</message></r>"),
        dict(fetch_id=3, package_no="P3", fetched_at=dt.datetime(2024, 3, 1), http_status=201,
             body="<r><message>C</message></r>"),
        dict(fetch_id=4, package_no="P4", fetched_at=dt.datetime(2024, 3, 1), http_status=200,
             body="<r><message/></r>"),
    ]
    requests = [
        dict(request_id=1, received_at=dt.datetime(2024, 3, 2), package_numbers=["P2", "P1", "P2"]),
        dict(request_id=2, received_at=dt.datetime(2024, 3, 2), package_numbers=[]),
        dict(request_id=3, received_at=dt.datetime(2024, 3, 2),
             package_numbers=["P1", "P3", "P9"]),
        dict(request_id=4, received_at=dt.datetime(2024, 3, 2), package_numbers=["P4"]),
        dict(request_id=5, received_at=dt.datetime(2024, 3, 2), package_numbers=[None, "P1"]),
    ]
    location = write_tables(spark, status_response=replies, package_request=requests)
    got = {r.request_id: (r.result, r.Msg, r.added_value)
           for r in RM.batch_status_lookup(spark, location).collect()}
    assert got[1] == (True, "B, A, B", 0.0)
    assert got[2] == (True, "", 0.0)
    assert got[3] == (False, "Error fetching status: 201: Failed to fetch job order status", 0.0)
    assert got[4] == (False, "Error fetching status: 500: Empty status message", 0.0)
    assert got[5] == (True, "Order not found in JDE, A", 0.0)


def test_decimal_amounts_are_exact(spark):
    r = one(spark, document_item=[base_line(qty=D("0.3333"), price=D("0.0003"))])
    assert r["order_amount"] == Decimal("0.00009999")


def test_keep_mode_reports_missing_fields_instead_of_failing(spark):
    location = write_tables(spark, document=[base_header()],
                            document_item=[base_line(alu=None), base_line(sid=5)])
    shaped = {r.alu1: r.error for r in R.job_order_report(spark, location, on_error="keep").collect()}
    assert shaped == {None: "missing alu", "A1": None}


def test_typed_scan_rejects_missing_and_mistyped_columns(spark):
    import os
    from orderlens.sources.tables import SchemaMismatch, table_row_counts
    location = write_tables(spark, document=[base_header()], document_item=[base_line()])
    assert {r.table_name: r.row_count for r in table_row_counts(spark, location).collect()} == {
        "document": 1, "document_item": 1, "vou_item": 0, "voucher": 0, "tender": 0}
    bad = write_tables(spark)
    spark.createDataFrame([(1, "x")], "sid bigint, doc_sid string").write.mode("overwrite").parquet(
        os.path.join(bad, "tender.parquet"))
    with pytest.raises(SchemaMismatch):
        table_row_counts(spark, bad)
    typed = write_tables(spark)
    spark.createDataFrame([(1, "x", 2, "n", 3.5)],
                          "sid bigint, doc_sid string, x int, tender_name string, amount double"
                          ).write.mode("overwrite").parquet(os.path.join(typed, "tender.parquet"))
    with pytest.raises(SchemaMismatch):
        table_row_counts(spark, typed)


def test_extreme_day_bounds(spark):
    assert len(rows(spark, filters=ReportFilters(from_date="0001-1-1", to_date="9999-12-31"))) == 1
    assert rows(spark, filters=ReportFilters(from_date="2024-3-11", to_date="2024-3-10")) == []
