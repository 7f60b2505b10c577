"""Remote status: reply parsing rules, lookups and batch answers."""

from __future__ import annotations

import os
import xml.dom.minidom as minidom
from xml.parsers.expat import ExpatError

import pandas as pd
import pytest

from orderlens.functions.xml import extract_message
from orderlens.plans import remote as RM
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck

NOT_FOUND = "Order not found in JDE"


# Reply bodies below are made up for the test.
@pytest.mark.parametrize("body,expected", [
    ("<r><a><message>A</message></a><message>B</message></r>", ("A", False, True)),
    ("<r/>", (None, False, False)),
    ("<message>A</message>", (None, False, False)),
    ('<r xmlns="urn:x"><message>A</message></r>', (None, False, False)),
    ('<r xmlns:p="urn:x"><p:message>A</p:message></r>', (None, False, False)),
    ("<r><message/><message>B</message></r>", (None, False, True)),
    ("<r><message>A<b>B</b>C</message></r>", ("A", False, True)),
    ("<r><message> A </message></r>", (" A ", False, True)),
    ("<r><message>", (None, True, False)),
    ("", (None, True, False)),
    (None, (None, True, False)),
    ("<r><message>O\u0092Neil ’ &amp; <![CDATA[<x>]]></message></r>",
     ("O'Neil ’ & <x>", False, True)),
])
def test_extract_message_rules(body, expected):
    assert extract_message(body) == expected


def _brute_message(body):
    """Independent reading of a reply with the DOM parser."""
    if body is None:
        return None, True
    try:
        doc = minidom.parseString(body.encode("utf-8"))
    except ExpatError:
        return None, True
    root = doc.documentElement
    for el in root.getElementsByTagName("message"):
        if el.namespaceURI is None and el is not root:
            text = ""
            for child in el.childNodes:
                if child.nodeType == child.ELEMENT_NODE:
                    break
                if child.nodeType in (child.TEXT_NODE, child.CDATA_SECTION_NODE):
                    text += child.data
            return (text.replace("\x92", "'") or None), False
    return NOT_FOUND, False


def test_status_message_extract_matches_dom_reading(spark, sf001):
    pdf = pd.read_parquet(os.path.join(sf001, "status_response.parquet"))
    pdf = pdf[pdf.http_status == 200].drop_duplicates("fetch_id")
    expected = []
    for row in pdf.itertuples():
        message, error = _brute_message(row.body)
        expected.append((row.fetch_id, row.package_no, row.fetched_at.to_pydatetime(),
                         message, error))
    actual = spark_rows(RM.status_message_extract(spark, sf001))
    assert_same_rows(actual, expected)


def _brute_latest_answers(location):
    pdf = pd.read_parquet(os.path.join(location, "status_response.parquet"))
    pdf = pdf.sort_values(["package_no", "fetched_at", "fetch_id"])
    latest = pdf.groupby("package_no").tail(1)
    answers = {}
    for row in latest.itertuples():
        status = None if pd.isna(row.http_status) else int(row.http_status)
        if status is None:
            answers[row.package_no] = (None, "500: Failed to make SOAP request")
        elif status != 200:
            answers[row.package_no] = (None, f"{status}: Failed to fetch job order status")
        else:
            message, bad = _brute_message(row.body)
            answers[row.package_no] = ((None, "500: Error parsing SOAP response XML") if bad
                                       else (message, None))
    return answers


def test_remote_status_fetch_matches_brute_force(spark, sf001):
    answers = _brute_latest_answers(sf001)
    actual = {r.package_no: (r.message, r.error)
              for r in RM.remote_status_fetch(spark, sf001).collect()}
    assert actual == answers


def test_batch_status_lookup_matches_brute_force(spark, sf001):
    answers = _brute_latest_answers(sf001)
    requests = pd.read_parquet(os.path.join(sf001, "package_request.parquet"))
    expected = []
    for row in requests.itertuples():
        msgs, failure = [], None
        for pkg in list(row.package_numbers):
            if pkg is None:
                msgs.append(NOT_FOUND)
                continue
            message, error = answers.get(pkg, (None, "500: Failed to make SOAP request"))
            if error is None and message is None:
                error = "500: Empty status message"
            if error is not None:
                failure = error
                break
            msgs.append(message)
        if failure is None:
            expected.append((row.request_id, True, ", ".join(msgs), 0.0))
        else:
            expected.append((row.request_id, False, "Error fetching status: " + failure, 0.0))
    actual = spark_rows(RM.batch_status_lookup(spark, sf001))
    assert_same_rows(actual, [tuple(x) for x in expected])


CASES = [
    (RM.package_list_explode, RM.PACKAGE_LIST_EXPLODE_SQL),
    (RM.status_request_bodies, RM.STATUS_REQUEST_BODIES_SQL),
    (RM.most_requested_packages, RM.MOST_REQUESTED_PACKAGES_SQL),
    (RM.repeated_package_requests, RM.REPEATED_PACKAGE_REQUESTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, query, sql):
    assert_same_rows(spark_rows(query(spark, sf001)), duck_rows(duck(sf001), sql))


def test_request_lists_with_odd_rows(spark, odd):
    assert_same_rows(spark_rows(RM.repeated_package_requests(spark, odd)),
                     duck_rows(duck(odd), RM.REPEATED_PACKAGE_REQUESTS_SQL))
    assert_same_rows(spark_rows(RM.package_list_explode(spark, odd)),
                     duck_rows(duck(odd), RM.PACKAGE_LIST_EXPLODE_SQL))
