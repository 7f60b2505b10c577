"""Exports and stored tables: round trips, reruns and agreement with their building blocks."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pyspark.sql.functions as F
import pytest
from orderlens.plans import remote as RM
from orderlens.plans import report as R
from orderlens.plans import status_store as S
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="orderlens-test-")


def test_archive_is_exactly_once_across_reruns(spark, sf001):
    path = os.path.join(_scratch(), "archive")
    first = S.status_response_archive(spark, sf001, archive_path=path)
    second = S.status_response_archive(spark, sf001, archive_path=path)
    expected = duck_rows(duck(sf001), S.STATUS_RESPONSE_ARCHIVE_SQL)
    assert_same_rows(spark_rows(first), expected)
    assert_same_rows(spark_rows(second), expected)


def test_latest_status_merges_increments_in_any_order(spark, sf001):
    from orderlens.sources.tables import read_table
    responses = read_table(spark, sf001, "status_response")
    edges = responses.select(F.percentile_approx("fetched_at", [0.33, 0.66])).first()[0]
    parts = [responses.where(F.col("fetched_at") < edges[0]),
             responses.where((F.col("fetched_at") >= edges[0]) & (F.col("fetched_at") < edges[1])),
             responses.where(F.col("fetched_at") >= edges[1])]
    table = S.LatestStatusTable(os.path.join(_scratch(), "latest"))
    for i, part in enumerate((parts[2], parts[0], parts[1], parts[2])):
        table.merge(part)
        if i == 1:
            table.compact(spark)
    expected = RM.answer_keys(spark, sf001).select(S.LATEST_COLUMNS)
    assert_same_rows(spark_rows(table.read(spark)), spark_rows(expected))


@pytest.mark.parametrize("fmt", ["json", "parquet", "csv"])
def test_report_writer_round_trips(spark, sf001, fmt):
    from orderlens.sinks.files import CSV_OPTIONS, write_report
    rows = R.job_order_report_rows(spark, sf001)
    out = os.path.join(_scratch(), fmt)
    write_report(rows, out, fmt, partition_by=["created_date"])
    reader = spark.read.schema(rows.schema)
    if fmt == "csv":
        back = reader.options(**CSV_OPTIONS).option("multiLine", "true").csv(out)
    else:
        back = getattr(reader, fmt)(out)
    assert_same_rows(spark_rows(back.select(R.REPORT_COLUMNS)), spark_rows(rows))
