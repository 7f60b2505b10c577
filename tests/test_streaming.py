"""Streaming jobs: split arrivals, stop and resume, and agreement with the batch queries."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pyspark.sql.functions as F
import pytest

from orderlens.plans import remote as RM
from orderlens.plans import status_store as S
from orderlens.streaming import jobs as J
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck

STATIC = ["document", "document_item", "vou_item", "voucher", "tender", "status_response"]


def _arrivals(location: str, name: str, chunks: int) -> tuple[str, list[str]]:
    """A fresh data folder where ``name`` is split, in file order, into chunk files."""
    root = tempfile.mkdtemp(prefix="orderlens-stream-")
    for table in STATIC:
        if table != name:
            os.symlink(os.path.join(location, f"{table}.parquet"),
                       os.path.join(root, f"{table}.parquet"))
    staged = os.path.join(root, "_staged")
    os.makedirs(staged)
    data = pq.read_table(os.path.join(location, f"{name}.parquet"))
    size = -(-data.num_rows // chunks)
    files = []
    for i in range(chunks):
        path = os.path.join(staged, f"part-{i:04d}.parquet")
        pq.write_table(data.slice(i * size, size), path)
        files.append(path)
    os.makedirs(os.path.join(root, f"{name}.parquet"))
    return root, files


def _arrive(root: str, name: str, files: list[str]) -> None:
    for f in files:
        shutil.copy(f, os.path.join(root, f"{name}.parquet", os.path.basename(f)))


def _run_in_two_parts(root, name, files, job, **kw):
    out = tempfile.mkdtemp(prefix="orderlens-stream-out-")
    output, checkpoint = os.path.join(out, "table"), os.path.join(out, "cp")
    half = len(files) // 2
    _arrive(root, name, files[:half])
    job(output=output, checkpoint=checkpoint, max_files=1, **kw)
    _arrive(root, name, files[half:])
    sink, _ = job(output=output, checkpoint=checkpoint, max_files=1, **kw)
    sink, _ = job(output=output, checkpoint=checkpoint, max_files=1, **kw)
    return sink


def test_latest_status_stream_equals_batch(spark, sf001):
    root, files = _arrivals(sf001, "status_response", 5)
    sink = _run_in_two_parts(root, "status_response", files,
                             lambda **kw: J.latest_status_stream(spark, root, **kw))
    expected = RM.answer_keys(spark, sf001).select(S.LATEST_COLUMNS)
    assert_same_rows(spark_rows(sink.read(spark)), spark_rows(expected))


def test_archive_stream_equals_batch_archive(spark, sf001):
    root, files = _arrivals(sf001, "status_response", 5)
    sink = _run_in_two_parts(root, "status_response", files,
                             lambda **kw: J.archive_stream(spark, root, **kw))
    assert_same_rows(spark_rows(sink.read(spark)),
                     duck_rows(duck(sf001), S.STATUS_RESPONSE_ARCHIVE_SQL))


def test_hourly_outcome_stream_counts_distinct_fetches(spark, sf001):
    root, files = _arrivals(sf001, "status_response", 4)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        sink = _run_in_two_parts(root, "status_response", files,
                                 lambda **kw: J.hourly_outcome_stream(spark, root, **kw))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    fetches = RM.classified_fetches(
        spark.read.parquet(os.path.join(sf001, "status_response.parquet")))
    expected = (fetches.groupBy(F.date_trunc("hour", "fetched_at").cast("timestamp_ntz")
                                .alias("hour"), "outcome")
                .agg(F.count(F.lit(1)).alias("fetches")))
    assert_same_rows(spark_rows(sink.read(spark)), spark_rows(expected))


def test_batch_status_stream_answers_each_request_once(spark, sf001):
    root, files = _arrivals(sf001, "package_request", 4)
    sink = _run_in_two_parts(root, "package_request", files,
                             lambda **kw: J.batch_answer_stream(spark, root, **kw))
    assert_same_rows(spark_rows(sink.read(spark)),
                     spark_rows(RM.batch_status_lookup(spark, sf001)))


def test_compaction_keeps_the_latest_rows(spark, sf001):
    root, files = _arrivals(sf001, "status_response", 4)
    out = tempfile.mkdtemp(prefix="orderlens-stream-out-")
    output, checkpoint = os.path.join(out, "table"), os.path.join(out, "cp")
    _arrive(root, "status_response", files[:2])
    sink, _ = J.latest_status_stream(spark, root, output=output, checkpoint=checkpoint,
                                     max_files=1)
    sink.compact(spark)
    _arrive(root, "status_response", files[2:])
    sink, _ = J.latest_status_stream(spark, root, output=output, checkpoint=checkpoint,
                                     max_files=1)
    expected = RM.answer_keys(spark, sf001).select(S.LATEST_COLUMNS)
    assert_same_rows(spark_rows(sink.read(spark)), spark_rows(expected))
    sink.compact(spark)
    assert_same_rows(spark_rows(sink.read(spark)), spark_rows(expected))
