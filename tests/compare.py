"""Exact multiset comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6) if abs(value) > 10**15 else value.normalize()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def spark_rows(df):
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def assert_same_rows(actual, expected, limit=5):
    a, e = Counter(actual), Counter(expected)
    if a == e:
        return
    extra = list((a - e).elements())[:limit]
    missing = list((e - a).elements())[:limit]
    raise AssertionError(
        f"rows differ: {len(actual)} actual vs {len(expected)} expected\n"
        f"unexpected: {extra}\nmissing: {missing}")
