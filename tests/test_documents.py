"""Follow-up chains: pointer doubling against a step-by-step walk, cycles included."""

from __future__ import annotations

import pytest

from orderlens.plans import documents as D
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck


@pytest.mark.parametrize("scale", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", [
    (D.follow_up_chain_root, D.FOLLOW_UP_CHAIN_ROOT_SQL),
    (D.order_returns, D.ORDER_RETURNS_SQL),
], ids=["follow_up_chain_root", "order_returns"])
def test_matches_expected_sql(spark, request, scale, query, sql):
    location = request.getfixturevalue(scale)
    assert_same_rows(spark_rows(query(spark, location)), duck_rows(duck(location), sql))


def test_cycles_and_long_chains(spark):
    # A chain of 37 documents, a two-document cycle with a tail, a self-reference
    # and a dangling reference.
    rows = [(i, i - 1 if i > 0 else None) for i in range(37)]
    rows += [(100, 101), (101, 100), (102, 100), (200, 200), (300, 999)]
    doc = spark.createDataFrame(rows, "sid bigint, ref_order_sid bigint")
    got = {r.sid: (r.root_sid, r.depth) for r in D.chain_roots(doc).collect()}
    assert got[36] == (0, 36) and got[0] == (0, 0)
    assert got[100] == got[101] == got[102] == got[200] == (None, None)
    assert got[300] == (300, 0)
