"""Report summaries and data-quality checks against their expected-result SQL run by DuckDB."""

from __future__ import annotations

import pytest

from orderlens.plans import analytics as A
from tests.compare import assert_same_rows, spark_rows


def test_summaries_from_a_materialized_report(spark, sf001):
    import os
    import tempfile

    from orderlens.plans.report import materialize_detail
    path = os.path.join(tempfile.mkdtemp(prefix="orderlens-detail-"), "detail")
    detail = materialize_detail(spark, sf001, path)
    for query in (A.status_summary_by_store, A.monthly_branch_balance,
                  A.customer_outstanding_balance, A.order_rollup,
                  A.employee_fulfilment_summary, A.item_demand_by_month, A.top_items_by_branch,
                  A.stale_work_orders, A.negative_balance_lines, A.cancelled_delivered_orders,
                  A.undecided_backlog_aging):
        assert_same_rows(spark_rows(query(spark, sf001, detail=detail)),
                         spark_rows(query(spark, sf001)))
