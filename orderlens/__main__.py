"""Command line: run one job over a data folder and write its result.

    python -m orderlens JOB LOCATION OUTPUT [--format parquet|csv|json]
        [--package P] [--branch B] [--customer C] [--employee E] [--item I]
        [--from-date YYYY-M-D] [--to-date YYYY-M-D]

The filters apply to the report jobs (``report``, ``report-rows``, ``export``, ``workbooks``).
Under ``spark-submit`` the cluster's session settings are used as given.
"""

from __future__ import annotations

import argparse
import sys

from orderlens.operators.filters import ReportFilters
from orderlens.plans import (analytics, documents, export, quality, remote, report, requests,
                             status_store)
from orderlens.session import build_session
from orderlens.sinks.files import write_report

REPORT_JOBS = {
    "report": report.job_order_report,
    "report-rows": report.job_order_report_rows,
}
JOBS = {
    "batch-status": remote.batch_status_lookup,
    "remote-status": remote.remote_status_fetch,
    "request-summary": requests.order_request_summary,
    "status-by-store": analytics.status_summary_by_store,
    "order-rollup": analytics.order_rollup,
    "monthly-branch-balance": analytics.monthly_branch_balance,
    "undecided-backlog": analytics.undecided_backlog_aging,
    "refetch-needed": status_store.status_refetch_needed,
    "follow-up-roots": documents.follow_up_chain_root,
    "orphan-invoice-lines": quality.orphan_invoice_lines,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted([*REPORT_JOBS, *JOBS, "export", "workbooks"]))
    parser.add_argument("location", help="folder holding <table>.parquet files")
    parser.add_argument("output", help="folder to write the result to (replaced)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    for name in ("package", "branch", "customer", "employee", "item", "from-date", "to-date"):
        parser.add_argument(f"--{name}")
    args = parser.parse_args(argv)
    filters = ReportFilters(package=args.package, branch=args.branch, customer=args.customer,
                            employee=args.employee, item=args.item,
                            from_date=args.from_date, to_date=args.to_date)
    spark = build_session()
    if args.job == "export":
        rows = export.export_job_orders(spark, args.location, args.output, filters)
        print(f"exported {rows} rows to {args.output}")
        return 0
    if args.job == "workbooks":
        for file, rows in export.job_order_workbooks(spark, args.location, args.output,
                                                     filters=filters).toLocalIterator():
            print(f"{file}: {rows} rows")
        return 0
    if args.job in REPORT_JOBS:
        result = REPORT_JOBS[args.job](spark, args.location, filters)
    else:
        result = JOBS[args.job](spark, args.location)
    write_report(result, args.output, args.format)
    print(f"wrote {args.job} to {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
