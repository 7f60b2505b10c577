"""Which headers the report shows, and the optional request filters.

Filters are plain ``where`` clauses on raw, unwrapped columns so that Catalyst
pushes them into the Parquet scan (``PushedFilters``), and day bounds are
expressed as a half-open range on the creation timestamp rather than on a
derived day, which keeps them pushable as well.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, fields
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import day_start, parse_day

# Receipt type of a customer order; NULL receipt types are treated as orders too.
ORDER_RECEIPT_TYPE = 2
# Header status of a finalised document.
FINAL_STATUS = 4
# Stores whose orders never appear in the job-order report.
EXCLUDED_STORES = (48, 65)


def is_order() -> Column:
    """Receipt type 2 (order) or NULL."""
    rt = F.col("receipt_type")
    return (rt == ORDER_RECEIPT_TYPE) | rt.isNull()


def eligible_orders(document: DataFrame) -> DataFrame:
    """Order headers the job-order report may show.

    Receipt type 2 or NULL, status 4, an order number, and a store that is
    known and not excluded (a NULL store is dropped).
    """
    return document.where(
        is_order()
        & (F.col("status") == FINAL_STATUS)
        & F.col("order_doc_no").isNotNull()
        & F.col("store_no").isNotNull()
        & ~F.col("store_no").isin(*EXCLUDED_STORES)
    )


def exclusion_reason() -> Column:
    """Why an order header is left out: the first failing eligibility rule, else NULL."""
    return (F.when(F.col("status").isNull() | (F.col("status") != FINAL_STATUS), "status")
            .when(F.col("order_doc_no").isNull(), "no order number")
            .when(F.col("store_no").isNull(), "no store")
            .when(F.col("store_no").isin(*EXCLUDED_STORES), "excluded store"))


def _given(value: str | None) -> str | None:
    return None if value is None or value == "" else value


@dataclass(frozen=True)
class ReportFilters:
    """Optional filters of a report request; None or '' means "not given".

    Text filters match exactly (case and spaces matter).  Day bounds are
    inclusive, written year-month-day with optional zero padding; an
    impossible date is rejected when the filters are built, before any data
    is read.  ``status`` is accepted for compatibility and never applied.
    """

    package: str | None = None
    branch: str | None = None
    customer: str | None = None
    employee: str | None = None
    item: str | None = None
    from_date: str | dt.date | None = None
    to_date: str | dt.date | None = None
    status: str | None = None

    def __post_init__(self) -> None:
        for f in fields(self):
            value = getattr(self, f.name)
            if isinstance(value, str):
                object.__setattr__(self, f.name, _given(value))
        for name in ("from_date", "to_date"):
            value = getattr(self, name)
            if isinstance(value, str):
                object.__setattr__(self, name, parse_day(value))

    def header_predicates(self) -> list[Column]:
        """Filters on the order header: branch, customer and day bounds."""
        preds = []
        if self.branch is not None:
            preds.append(F.col("store_name") == F.lit(self.branch))
        if self.customer is not None:
            preds.append(F.col("bt_primary_phone_no") == F.lit(self.customer))
        if self.from_date is not None:
            preds.append(F.col("created_datetime") >= day_start(self.from_date))
        if self.to_date is not None and self.to_date < dt.date.max:
            preds.append(F.col("created_datetime") < day_start(self.to_date + dt.timedelta(days=1)))
        return preds

    def line_predicates(self) -> list[Column]:
        """Filters on the order line: package, employee and item code."""
        preds = []
        if self.package is not None:
            preds.append(F.col("package_no") == F.lit(self.package))
        if self.employee is not None:
            preds.append(F.col("employee1_login_name") == F.lit(self.employee))
        if self.item is not None:
            preds.append(F.col("alu") == F.lit(self.item))
        return preds


def apply_predicates(df: DataFrame, predicates: list[Column]) -> DataFrame:
    """AND the given predicates onto ``df``; no predicates leaves it unchanged."""
    if not predicates:
        return df
    return df.where(reduce(lambda a, b: a & b, predicates))
