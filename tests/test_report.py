"""Report queries against their expected-result SQL run by DuckDB on the generated tables."""

from __future__ import annotations

import pytest

from orderlens.plans import report as R
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck

CASES = [
    (R.eligible_order_headers, R.ELIGIBLE_HEADERS_SQL),
    (R.invoice_line_match, R.INVOICE_PAIRS_SQL),
    (R.latest_voucher_line, R.LATEST_VOUCHER_LINE_SQL),
    (R.order_follow_up_flag, R.FOLLOW_UP_FLAG_SQL),
    (R.order_gift_card, R.GIFT_CARD_SQL),
    (R.job_order_report_rows, R.REPORT_ROWS_SQL),
    (R.order_line_status, R.ORDER_LINE_STATUS_SQL),
    (R.order_line_balance, R.ORDER_LINE_BALANCE_SQL),
    (R.report_required_fields_check, R.REQUIRED_FIELDS_CHECK_SQL),
    (R.invoice_header_attach, R.INVOICE_HEADER_ATTACH_SQL),
    (R.order_exclusion_reasons, R.EXCLUSION_REASONS_SQL),
    (R.undecided_lookup_keys, R.UNDECIDED_KEYS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, query, sql):
    assert_same_rows(spark_rows(query(spark, sf001)), duck_rows(duck(sf001), sql))


def test_exactly_the_reachable_statuses_appear(spark, sf001):
    from orderlens.operators.status import STATUS_LABELS
    seen = {r.order_status for r in
            R.job_order_report_rows(spark, sf001).select("order_status").distinct().collect()}
    assert seen == set(STATUS_LABELS)
