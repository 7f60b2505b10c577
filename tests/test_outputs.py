"""Replacing outputs, plain amounts in CSV, line ends in workbooks, and encodings of replies."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from orderlens.functions.dates import InvalidDate, parse_day
from orderlens.functions.xml import extract_message
from orderlens.sinks.files import write_report


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet"])
def test_failed_write_leaves_the_earlier_output(spark, tmp_path, fmt):
    path = str(tmp_path / "report")
    write_report(spark.range(5).select(F.col("id").cast("string")), path, fmt)
    failing = spark.range(5).select(
        F.when(F.col("id") == 3, F.raise_error(F.lit("stop"))).otherwise("x").alias("id"))
    with pytest.raises(Exception, match="stop"):
        write_report(failing, path, fmt)
    assert spark.read.option("header", "true").format(fmt).load(path).count() == 5
    write_report(spark.range(2).select(F.col("id").cast("string")), path, fmt)
    assert spark.read.option("header", "true").format(fmt).load(path).count() == 2


def test_zero_amounts_are_plain_text_in_csv(spark, tmp_path):
    path = str(tmp_path / "amounts")
    write_report(spark.sql("SELECT cast(0 AS decimal(38, 8)) AS due, cast(NULL AS decimal(9, 2)) AS x"),
                 path, "csv")
    assert [r["value"] for r in spark.read.text(path).collect()] == ["due,x", "0.00000000,"]


@pytest.mark.parametrize("encoding", ["UTF-8", "ISO-8859-1", "shift_jis", "no-such-encoding"])
def test_declared_encodings_of_archived_text_do_not_matter(encoding):
    # A reply made up for the test.
    body = f'<?xml version="1.0" encoding="{encoding}"?><r><message>Café</message></r>'
    assert extract_message(body) == ("Café", False, True)


def test_bytes_in_an_unknown_encoding_are_a_parse_error():
    body = b'<?xml version="1.0" encoding="no-such-encoding"?><r><message>x</message></r>'
    assert extract_message(body) == (None, True, False)


def test_a_day_ends_with_its_digits():
    with pytest.raises(InvalidDate):
        parse_day("2024-3-5\n")


def test_lookups_through_a_given_transport(spark, sf0001):
    from orderlens.operators.remote import ReplayTransport
    from orderlens.plans.remote import batch_status_lookup
    from orderlens.sources.tables import read_table

    class Counting(ReplayTransport):
        asked: list = []

        def fetch(self, keys):
            self.asked.extend(row["package_no"] for row in keys.select("package_no").collect())
            return super().fetch(keys)

    transport = Counting(read_table(spark, sf0001, "status_response"))
    answers = batch_status_lookup(spark, sf0001, transport=transport)
    assert sorted(map(str, answers.collect())) == sorted(
        map(str, batch_status_lookup(spark, sf0001).collect()))
    assert transport.asked and len(transport.asked) == len(set(transport.asked))
