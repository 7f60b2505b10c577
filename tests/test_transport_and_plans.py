"""Live transport with an in-process fake, plan shape of the report, and properties."""

from __future__ import annotations

import contextlib
import io
import os
import tempfile

import pyspark.sql.functions as F
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.functions.text import clean_text
from orderlens.functions.xml import extract_message
from orderlens.operators.filters import ReportFilters
from orderlens.operators.remote import HttpTransport, lookup_statuses
from orderlens.plans import report as R


def test_http_transport_posts_rendered_requests_once_and_archives(spark):
    def fake_post(uri, payload, timeout):
        # A made-up service for the test: echoes the request, fails for some keys.
        from xml.sax.saxutils import escape
        text = payload.decode("utf-8")
        if "P3" in text:
            raise ConnectionError("unreachable")
        if "P2" in text:
            return 503, b"busy"
        return 200, f"<r><message>got:{escape(text)}</message></r>".encode("utf-8")

    keys = spark.createDataFrame([("P1",), ("P2",), ("P3",), ("P1",), (None,)], "package_no string")
    path = os.path.join(tempfile.mkdtemp(prefix="orderlens-http-"), "replies")
    transport = HttpTransport(uri="https://status.invalid/soap", post=fake_post, partitions=2)
    out = {r.package_no: (r.http_status, r.message, r.error)
           for r in lookup_statuses(keys, transport, path).collect()}
    assert out["P1"] == (200, "got:<Envelope><Body><inputArray><vendorReference>P1"
                              "</vendorReference></inputArray></Body></Envelope>", None)
    assert out["P2"] == (503, None, "503: Failed to fetch job order status")
    assert out["P3"] == (None, None, "500: Failed to make SOAP request")
    assert set(out) == {"P1", "P2", "P3"}
    archived = spark.read.parquet(path)
    assert archived.count() == 3
    assert archived.where(F.col("http_status") == 200).count() == 1


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_has_no_python_or_cartesian_stage(spark, sf001):
    df = R.job_order_report(spark, sf001, ReportFilters(branch="STORE_50", from_date="2024-1-1"))
    plan = _plan(df)
    for bad in ("ArrowEvalPython", "BatchEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    formatted = buffer.getvalue()
    assert "EqualTo(store_name,STORE_50)" in formatted
    assert "GreaterThanOrEqual(created_datetime" in formatted


@settings(max_examples=200, deadline=None)
@given(st.text())
def test_reply_parsing_never_raises(text):
    message, parse_error, found = extract_message(text)
    assert isinstance(parse_error, bool) and isinstance(found, bool)
    assert not (parse_error and found)
    assert message is None or "\x92" not in message


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from("ab'\x92’ "), max_size=6), min_size=1,
                max_size=20))
def test_text_cleaning_is_idempotent(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    once = df.select(clean_text("t").alias("t"))
    twice = once.select(clean_text("t").alias("t"))
    assert [r.t for r in once.collect()] == [r.t for r in twice.collect()]
    assert all("\x92" not in r.t for r in once.collect())


@settings(max_examples=4, deadline=None)
@given(st.fixed_dictionaries({}, optional={
    "branch": st.sampled_from(["STORE_41", "STORE_50", "nope"]),
    "from_date": st.sampled_from(["2023-1-1", "2024-06-30"]),
    "to_date": st.sampled_from(["2023-12-31", "2024-6-30"]),
}))
def test_filters_never_add_rows(spark, sf0001, given_filters):
    everything = R.job_order_report_rows(spark, sf0001).count()
    filtered = R.job_order_report_rows(spark, sf0001, ReportFilters(**given_filters)).count()
    assert filtered <= everything
