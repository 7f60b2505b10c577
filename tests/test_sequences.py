"""Hot-key-safe sequence operators against brute force, with tiny buckets to stress edges."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pyspark.sql.functions as F
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.operators.sequences import count_value_changes, latest_per_key, previous_within

T0 = dt.datetime(2024, 1, 1)

events = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 40),
                            st.sampled_from(["x", "y", None])), min_size=1, max_size=40)


def _frame(spark, rows):
    data = [(k, T0 + dt.timedelta(seconds=s), i, v) for i, (k, s, v) in enumerate(rows)]
    return spark.createDataFrame(data, "k string, ts timestamp_ntz, id long, v string")


@settings(max_examples=8, deadline=None)
@given(events, st.sampled_from([1, 3, 7, 3600]))
def test_count_value_changes(spark, rows, bucket):
    got = {r.k: (r.n, r.changes, r.first_value, r.last_value) for r in count_value_changes(
        _frame(spark, rows), "k", "ts", "id", "v", bucket_seconds=bucket).collect()}
    per = defaultdict(list)
    for i, (k, s, v) in enumerate(rows):
        per[k].append((s, i, v))
    expected = {}
    for k, seq in per.items():
        seq.sort()
        changes = sum(1 for a, b in zip(seq, seq[1:]) if a[2] != b[2])
        expected[k] = (len(seq), changes, seq[0][2], seq[-1][2])
    assert got == expected


@settings(max_examples=8, deadline=None)
@given(events, st.sampled_from([1, 4, 10]))
def test_previous_within(spark, rows, window):
    got = {r.id: (r.prev_id, r.prev_ts) for r in previous_within(
        _frame(spark, rows), F.col("k"), "ts", "id", window).collect()}
    per = defaultdict(list)
    for i, (k, s, _) in enumerate(rows):
        per[k].append((s, i))
    expected = {}
    for seq in per.values():
        seq.sort()
        for (ps, pi), (s, i) in zip(seq, seq[1:]):
            if s - ps <= window:
                expected[i] = (pi, T0 + dt.timedelta(seconds=ps))
    assert got == expected


@settings(max_examples=5, deadline=None)
@given(events)
def test_latest_per_key(spark, rows):
    df = _frame(spark, rows)
    got = {r.k: (r.id, r.n) for r in latest_per_key(
        df, ["k"], [F.col("ts"), F.col("id")], ["id"], {"n": F.count(F.lit(1))}).collect()}
    expected = {}
    for i, (k, s, _) in enumerate(rows):
        best, n = expected.get(k, ((-1, -1), 0))
        expected[k] = (max(best, (s, i)), n + 1)
    assert got == {k: (best[1], n) for k, (best, n) in expected.items()}


def test_numbers_go_on_from_bucket_to_bucket(spark):
    from orderlens.operators.sequences import numbered
    start = dt.datetime(2024, 1, 1)
    rows = [("hot", start + dt.timedelta(hours=7 * (i % 90)), i) for i in range(400)]
    rows += [("hot", None, 900), ("hot", None, 800), (None, start, 1), ("cold", None, 2)]
    df = spark.createDataFrame(rows, "k string, at timestamp_ntz, id long").repartition(5)
    got = {(r.k, r.id): r.n for r in numbered(df, "k", "at", ["id"], "n", 86400).collect()}
    expected = {}
    for key in ("hot", None, "cold"):
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1] is None, r[1] or start, r[2]))
        expected |= {(key, r[2]): i for i, r in enumerate(ordered, 1)}
    assert got == expected
