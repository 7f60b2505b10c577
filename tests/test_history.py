"""Promised dates, package timelines, stored reports and live refreshes.

All rows, packages and replies here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from orderlens.operators.remote import HttpTransport
from orderlens.plans import history as H
from orderlens.plans import remote as RM
from orderlens.plans import status_store as S
from orderlens.sinks.files import RunTable
from orderlens.sources.tables import SchemaMismatch, read_table
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck
from tests.tables import D, base_header, base_line, invoice_header, invoice_line, write_tables

NO_MARKERS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def test_promised_dates_match_expected_sql(spark, sf0001):
    assert_same_rows(spark_rows(H.promised_date_adherence(spark, sf0001)),
                     duck_rows(duck(sf0001), H.PROMISED_DATE_ADHERENCE_SQL))


def test_each_way_to_write_a_promised_date(spark):
    texts = [" 2024-3-9 ", "11/3/2024", "11-03-2024", "2024-02-30", "2024/03/11", "ASAP", "  ", None]
    location = write_tables(
        spark, document=[base_header(sid=100 + i, udf4_string=t) for i, t in enumerate(texts)],
        document_item=[base_line(sid=i, doc_sid=100 + i) for i in range(len(texts))])
    row = H.promised_date_adherence(spark, location, as_of=dt.date(2024, 3, 11)).first()
    assert (row.lines, row.no_promise, row.unreadable, row.overdue, row.pending) == (8, 2, 3, 1, 2)
    assert (row.on_time, row.late, row.mean_days_late) == (0, 0, None)


def test_timeline_orders_every_kind_of_event(spark):
    day = dt.datetime(2024, 3, 11)
    reply = dict(package_no="P1", http_status=200)
    location = write_tables(
        spark,
        document=[base_header(), invoice_header(),
                  base_header(sid=30, receipt_type=1, ref_order_sid=20, created_datetime=None)],
        document_item=[base_line(), invoice_line(), base_line(sid=3, doc_sid=30, qty=D(-1))],
        vou_item=2 * [dict(item_sid=7, vou_sid=50, item_note1="P1", created_datetime=day)],
        voucher=[dict(sid=50, status=4, vou_type=0, created_datetime=day)],
        status_response=[
            dict(reply, fetch_id=i, fetched_at=day + dt.timedelta(days=i),
                 body=f"<r><message>{text}</message></r>")
            for i, text in enumerate(["sewing", "sewing", "ready", "ready", "sewing"], 2)])
    got = [(r.seq, r.event, r.ref, r.detail)
           for r in H.package_timeline(spark, location).orderBy("seq").collect()]
    assert got == [(1, "ordered", 1, None), (2, "vendor receipt", 50, None),
                   (3, "invoiced", 2, None), (4, "status", 2, "sewing"), (5, "status", 4, "ready"),
                   (6, "status", 6, "sewing"), (7, "returned", 3, None)]


def test_refresh_replays_like_a_lookup_and_stores_the_answers(spark, sf0001):
    answers = S.live_status_refresh(spark, sf0001)
    keys = S.status_refetch_needed(spark, sf0001).select("package_no")
    columns = ["package_no", "http_status", "message", "error"]
    assert_same_rows(spark_rows(answers),
                     spark_rows(RM.remote_status_fetch(spark, sf0001, keys).select(columns)))


def test_refresh_through_a_live_service(spark):
    calls = os.path.join(tempfile.mkdtemp(prefix="orderlens-calls-"), "log")

    def post(uri, payload, timeout):
        with open(calls, "ab") as log:
            log.write(payload + b"\n")
        if b"P3" in payload:
            raise OSError("connection lost")
        text = '<?xml version="1.0" encoding="ISO-8859-1"?><r><message>Café</message></r>'
        return 200, text.encode("latin-1")

    packages = ["P1", "P1", "A&<B>", "P3"]
    location = write_tables(spark, document=[base_header()], document_item=[
        base_line(sid=i, package_no=p) for i, p in enumerate(packages)])
    table = tempfile.mkdtemp(prefix="orderlens-latest-") + "/table"
    got = {r.package_no: (r.http_status, r.message, r.error) for r in S.live_status_refresh(
        spark, location, table, HttpTransport("http://service.invalid", post=post)).collect()}
    assert got == {"P1": (200, "Café", None), "A&<B>": (200, "Café", None),
                   "P3": (None, None, "500: Failed to make SOAP request")}
    with open(calls, encoding="utf-8") as log:
        sent = log.read().splitlines()
    assert len(sent) == 3 and any("A&amp;&lt;B&gt;" in request for request in sent)
    stored = {r.package_no: r.message for r in S.LatestStatusTable(table).read(spark).collect()}
    assert stored == {"P1": "Café", "A&<B>": "Café", "P3": None}


def test_a_later_refresh_asks_only_for_what_the_stored_table_lacks(spark):
    def post(uri, payload, timeout):
        if b"P2" in payload:
            raise OSError("connection lost")
        return 200, b"<r><message>ready</message></r>"

    location = write_tables(spark, document=[base_header()], document_item=[
        base_line(sid=i, package_no=p) for i, p in enumerate(["P1", "P2", "P3"])])
    table = tempfile.mkdtemp(prefix="orderlens-latest-") + "/table"

    def asked(**options) -> set:
        return {r.package_no for r in S.live_status_refresh(
            spark, location, table, HttpTransport("http://service.invalid", post=post),
            **options).collect()}

    assert asked(trust_stored=True) == {"P1", "P2", "P3"}
    assert asked(trust_stored=True) == {"P2"}
    # All stored answers are too old a century later, and without the option none counts.
    assert asked(trust_stored=True, as_of=dt.datetime(2125, 1, 1)) == {"P1", "P2", "P3"}
    assert asked() == {"P1", "P2", "P3"}
    stored = {r.package_no: r.message for r in S.LatestStatusTable(table).read(spark).collect()}
    assert stored == {"P1": "ready", "P2": None, "P3": "ready"}


@pytest.mark.parametrize("lacking", [0, 1, 2])
def test_a_column_missing_from_any_part_file_fails_the_read(spark, lacking):
    root = tempfile.mkdtemp(prefix="orderlens-parts-")
    for i in range(3):
        rows = spark.createDataFrame([(i, 4, 0, None)], "sid bigint, status int, vou_type int, "
                                     "created_datetime timestamp_ntz").coalesce(1)
        (rows.drop("vou_type") if i == lacking else rows).write.mode("append").parquet(
            f"{root}/voucher.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, root, "voucher")


def test_runs_count_without_hadoop_markers_and_survive_compaction(spark):
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop.set(NO_MARKERS, "false")
    try:
        rows = spark.createDataFrame([(1,), (1,), (2,)], "n int")
        table = RunTable(tempfile.mkdtemp(prefix="orderlens-runs-"), rows.schema)
        for _ in range(2):
            table.append(rows)
        rows.write.parquet(f"{table.path}/run=stopped")
        table.compact(spark)
        table.append(rows.where("n = 2"))
        assert sorted(r.n for r in table.read(spark).collect()) == [1, 1, 1, 1, 2, 2, 2]
        assert len(table._committed(spark)) == 2
    finally:
        hadoop.unset(NO_MARKERS)


def test_reply_bodies_are_parsed_before_packages_are_joined(spark):
    from orderlens.plans.history import package_timeline
    from tests.tables import write_tables
    plan = package_timeline(spark, write_tables(spark))._jdf.queryExecution().optimizedPlan().toString()
    below = plan.split("ArrowEvalPython", 1)[1].split("Relation", 1)[0]
    assert "Join" not in below
