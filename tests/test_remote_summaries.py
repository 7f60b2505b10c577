"""Reply-derived summaries and approximate sketches against brute-force pandas computations."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pandas as pd

from orderlens.plans import analytics as A
from orderlens.plans import remote as RM
from orderlens.plans import status_store as S
from orderlens.plans.report import REPORT_DETAIL_SQL
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import duck
from tests.test_remote import _brute_latest_answers, _brute_message

NOT_FOUND = "Order not found in JDE"


def _fetches(location):
    pdf = pd.read_parquet(os.path.join(location, "status_response.parquet"))
    copies = pdf.groupby("fetch_id").size()
    first = pdf.drop_duplicates("fetch_id").set_index("fetch_id")
    out = []
    for fid, row in first.iterrows():
        status = None if pd.isna(row.http_status) else int(row.http_status)
        if status is None:
            outcome, message = "transport", None
        elif status != 200:
            outcome, message = "http", None
        else:
            message, bad = _brute_message(row.body)
            if bad:
                outcome = "parse"
            elif message == NOT_FOUND and "message" not in _message_tags(row.body):
                outcome = "not found"
            elif message is None:
                outcome = "empty"
            else:
                outcome = "message"
        out.append(dict(fetch_id=fid, package_no=row.package_no,
                        fetched_at=row.fetched_at.to_pydatetime(), status=status,
                        outcome=outcome, message=message, copies=int(copies[fid])))
    return out


def _message_tags(body):
    import xml.dom.minidom as minidom
    doc = minidom.parseString(body.encode("utf-8"))
    root = doc.documentElement
    return {"message" for el in root.getElementsByTagName("message")
            if el.namespaceURI is None and el is not root}


def test_fetch_outcome_daily(spark, sf001):
    expected = Counter((f["fetched_at"].date(), f["outcome"]) for f in _fetches(sf001))
    actual = {(r.day, r.outcome): r.fetches for r in RM.fetch_outcome_daily(spark, sf001).collect()}
    assert actual == dict(expected)


def test_package_fetch_history(spark, sf001):
    per = defaultdict(list)
    for f in _fetches(sf001):
        per[f["package_no"]].append(f)
    expected = []
    for pkg, fs in per.items():
        expected.append((pkg, len(fs), sum(f["outcome"] in ("transport", "http", "parse")
                                           for f in fs),
                         min(f["fetched_at"] for f in fs), max(f["fetched_at"] for f in fs),
                         sum(f["copies"] - 1 for f in fs)))
    assert_same_rows(spark_rows(RM.package_fetch_history(spark, sf001)), expected)


def test_package_status_changes(spark, sf001):
    per = defaultdict(list)
    for f in _fetches(sf001):
        if f["status"] == 200 and f["outcome"] != "parse":
            per[f["package_no"]].append(f)
    expected = []
    for pkg, fs in per.items():
        fs.sort(key=lambda f: (f["fetched_at"], f["fetch_id"]))
        changes = sum(1 for a, b in zip(fs, fs[1:]) if a["message"] != b["message"])
        expected.append((pkg, len(fs), changes, fs[0]["message"], fs[-1]["message"]))
    assert_same_rows(spark_rows(RM.package_status_changes(spark, sf001)), expected)


def test_remote_message_distribution(spark, sf001):
    answers = _brute_latest_answers(sf001)
    expected = Counter(msg for msg, err in answers.values() if err is None)
    actual = {r.message: r.packages
              for r in RM.remote_message_distribution(spark, sf001).collect()}
    assert actual == dict(expected)


def test_request_failure_reasons(spark, sf001):
    answers = RM.batch_status_lookup(spark, sf001)
    expected = Counter(r.Msg for r in answers.collect() if not r.result)
    actual = {r.Msg: r.requests for r in RM.request_failure_reasons(spark, sf001).collect()}
    assert actual == dict(expected)


def _report(location):
    return [dict(zip(["order_line_sid", "invoice_line_sid", "package_no", "order_status",
                      "created_date", "store_no", "due"], r))
            for r in duck(location).execute(
                f"SELECT order_line_sid, invoice_line_sid, package_no, order_status, "
                f"created_date, store_no, due FROM ({REPORT_DETAIL_SQL})").fetchall()]


def test_report_with_stored_status(spark, sf001):
    answers = _brute_latest_answers(sf001)
    expected = []
    for r in _report(sf001):
        status, pkg = r["order_status"], r["package_no"]
        if status != "Work Order Raised":
            final, source = status, "local"
        elif pkg is not None and pkg in answers and answers[pkg][1] is None:
            final, source = answers[pkg][0], "remote"
        else:
            final, source = status, "unresolved"
        expected.append((r["order_line_sid"], r["invoice_line_sid"], pkg, status, final, source))
    assert_same_rows(spark_rows(S.report_with_stored_status(spark, sf001)), expected)


def test_status_refetch_needed(spark, sf001):
    pdf = pd.read_parquet(os.path.join(sf001, "status_response.parquet"))
    latest = pdf.sort_values(["package_no", "fetched_at", "fetch_id"]).groupby("package_no").tail(1)
    last = {r.package_no: r.fetched_at.to_pydatetime() for r in latest.itertuples()}
    answers = _brute_latest_answers(sf001)
    keys = {r["package_no"] for r in _report(sf001)
            if r["order_status"] == "Work Order Raised" and r["package_no"] is not None}
    cutoff = dt.datetime(2025, 1, 1) - dt.timedelta(days=30)
    expected = []
    for pkg in keys:
        if pkg not in last:
            expected.append((pkg, None, "never fetched"))
        elif answers[pkg][1] is not None:
            expected.append((pkg, last[pkg], "failed"))
        elif last[pkg] < cutoff:
            expected.append((pkg, last[pkg], "stale"))
    assert_same_rows(spark_rows(S.status_refetch_needed(spark, sf001)), expected)


def test_approximate_distinct_customers_within_five_percent(spark, sf001):
    exact = duck(sf001).execute(
        "SELECT store_no, count(DISTINCT bt_primary_phone_no) FILTER "
        "(WHERE bt_primary_phone_no <> ''), count(*) FROM document "
        "WHERE (receipt_type = 2 OR receipt_type IS NULL) AND status = 4 AND "
        "order_doc_no IS NOT NULL AND store_no IS NOT NULL AND store_no NOT IN (48, 65) "
        "GROUP BY store_no").fetchall()
    got = {r.store_no: (r.customers, r.orders)
           for r in A.approx_distinct_customers_by_store(spark, sf001).collect()}
    assert set(got) == {s for s, _, _ in exact}
    for store, customers, orders in exact:
        assert got[store][1] == orders
        assert abs(got[store][0] - customers) <= 0.05 * customers


def test_due_quantiles_within_rank_error(spark, sf001):
    by_store = defaultdict(list)
    for r in _report(sf001):
        by_store[r["store_no"]].append(float(r["due"]))
    got = {r.store_no: r for r in A.due_quantiles_by_store(spark, sf001).collect()}
    assert set(got) == set(by_store)
    for store, values in by_store.items():
        values.sort()
        n = len(values)
        assert got[store].rows == n
        for q, value in ((0.5, got[store].p50), (0.9, got[store].p90), (0.99, got[store].p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (store, q, value)
            assert min(abs(rank - q * n) for rank in ranks) <= max(1.0, math.ceil(0.01 * n))


def test_stale_status_by_store(spark, sf001):
    pdf = pd.read_parquet(os.path.join(sf001, "status_response.parquet"))
    latest = pdf.sort_values(["package_no", "fetched_at", "fetch_id"]).groupby("package_no").tail(1)
    last = {r.package_no: r.fetched_at.to_pydatetime() for r in latest.itertuples()}
    answers = _brute_latest_answers(sf001)
    cutoff = dt.datetime(2025, 1, 1) - dt.timedelta(days=30)
    per_store = defaultdict(lambda: [set(), set(), 0, 0, 0])
    for r in _report(sf001):
        pkg = r["package_no"]
        if r["order_status"] != "Work Order Raised" or pkg is None:
            continue
        if pkg not in last:
            reason = 2
        elif answers[pkg][1] is not None:
            reason = 3
        elif last[pkg] < cutoff:
            reason = 4
        else:
            continue
        entry = per_store[r["store_no"]]
        entry[0].add(r["order_line_sid"])
        entry[1].add(pkg)
        entry[reason] += 1
    expected = [(store, len(e[0]), len(e[1]), e[2], e[3], e[4]) for store, e in per_store.items()]
    assert_same_rows(spark_rows(S.stale_status_by_store(spark, sf001)), expected)


def test_voucher_receipt_lead_time(spark, sf001):
    values = defaultdict(list)
    for store, days in duck(sf001).execute(A.VOUCHER_RECEIPT_DAYS_SQL).fetchall():
        values[store].append(float(days))
    got = {r.store_no: r for r in A.voucher_receipt_lead_time(spark, sf001).collect()}
    assert set(got) == set(values)
    for store, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[store].lines == n
        assert abs(got[store].avg_days - sum(vals) / n) < 1e-6
        for q, value in ((0.5, got[store].p50_days), (0.9, got[store].p90_days)):
            ranks = [i + 1 for i, v in enumerate(vals) if abs(v - value) < 1e-9]
            assert ranks
            assert min(abs(rank - q * n) for rank in ranks) <= max(1.0, math.ceil(0.01 * n))
