"""Fulfilment status of a report row by fixed first-match rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Status labels, exact text.
DELIVERED = "Delivered"
DELIVERED_CANCELLED = "Delivered - SO Cancelled"
CANCELLED = "Cancelled Order"
PENDING_RECEIVING = "Pending for Receiving"
RETURN_TO_VENDOR = "Return to Vendor"
PENDING_DELIVERY = "Pending for Delivery"
WORK_ORDER_RAISED = "Work Order Raised"

# Voucher codes: status 3 pending, 4 complete; type 0 receipt, 1 return to vendor.
VOUCHER_PENDING, VOUCHER_COMPLETE = 3, 4
VOUCHER_RECEIPT, VOUCHER_RETURN = 0, 1

STATUS_LABELS = (DELIVERED, DELIVERED_CANCELLED, CANCELLED, PENDING_RECEIVING,
                 RETURN_TO_VENDOR, PENDING_DELIVERY, WORK_ORDER_RAISED)


def classify_status(invoiced: str, followed_up: str, cancel: str,
                    voucher_status: str, voucher_type: str) -> Column:
    """The first true rule gives the status.

    1-2. the line matched an invoice line: delivered (cancel flag 0 or 1);
    3-4. the order is followed up by another document: delivered likewise;
    5.   cancel flag 1: cancelled;
    6-8. cancel flag 0 and the latest voucher is a pending receipt, a complete
         return or a complete receipt;
    9.   otherwise the work order is still raised.

    A NULL or unknown cancel flag, a missing voucher, or NULL codes fall
    through to rule 9; a cancelled order never reaches the voucher rules.
    Inputs are column names (``invoiced`` and ``followed_up`` boolean).
    """
    return F.expr(STATUS_RULES_SQL.format(
        invoiced=_sql(invoiced), followed_up=_sql(followed_up), cancel=_sql(cancel),
        v_status=_sql(voucher_status), v_type=_sql(voucher_type)))


def _sql(col: Column | str) -> str:
    """A column reference (by name) for use inside a SQL expression."""
    if isinstance(col, str):
        return f"`{col}`"
    raise TypeError("status rule inputs are referenced by column name")


# The first-match rules as one SQL CASE (one expression to build and plan).
STATUS_RULES_SQL = f"""
CASE
  WHEN {{invoiced}} AND {{cancel}} = 0 THEN '{DELIVERED}'
  WHEN {{invoiced}} AND {{cancel}} = 1 THEN '{DELIVERED_CANCELLED}'
  WHEN {{followed_up}} AND {{cancel}} = 0 THEN '{DELIVERED}'
  WHEN {{followed_up}} AND {{cancel}} = 1 THEN '{DELIVERED_CANCELLED}'
  WHEN {{cancel}} = 1 THEN '{CANCELLED}'
  WHEN {{cancel}} = 0 AND {{v_status}} = {VOUCHER_PENDING} AND {{v_type}} = {VOUCHER_RECEIPT}
    THEN '{PENDING_RECEIVING}'
  WHEN {{cancel}} = 0 AND {{v_status}} = {VOUCHER_COMPLETE} AND {{v_type}} = {VOUCHER_RETURN}
    THEN '{RETURN_TO_VENDOR}'
  WHEN {{cancel}} = 0 AND {{v_status}} = {VOUCHER_COMPLETE} AND {{v_type}} = {VOUCHER_RECEIPT}
    THEN '{PENDING_DELIVERY}'
  ELSE '{WORK_ORDER_RAISED}'
END"""


def with_status(rows: DataFrame) -> DataFrame:
    """Add ``order_status`` from ``invoiced``, ``followed_up``, ``so_cancel_flag``,
    ``v_status`` and ``v_type``."""
    return rows.withColumn("order_status", classify_status(
        "invoiced", "followed_up", "so_cancel_flag", "v_status", "v_type"))


def is_delivered(status: Column) -> Column:
    return status.isin(DELIVERED, DELIVERED_CANCELLED)


def is_cancelled(status: Column) -> Column:
    return status.isin(CANCELLED, DELIVERED_CANCELLED)
