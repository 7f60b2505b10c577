"""Money columns of a report row, as exact decimals.

Unit prices and quantities are ``decimal(18,4)``; their products are exact at
scale 8 and reported as ``decimal(38,8)``.  Differences are taken before the
final cast so no digit of scale is lost to precision capping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AMOUNT = "decimal(38,8)"
MONEY = "decimal(18,4)"


def zero(dtype: str = AMOUNT) -> Column:
    return F.lit(0).cast(dtype)


def product_or_zero(a: Column, b: Column) -> Column:
    """a * b, or 0 when either is NULL."""
    return F.coalesce(a * b, zero("decimal(37,8)"))


def as_amount(c: Column) -> Column:
    return c.cast(AMOUNT)


def balance_due(invoiced: Column, order_amount: Column, deposit: Column) -> Column:
    """0 once an invoice line matched; otherwise the order value less the order deposit.

    ``order_amount`` is the unrounded line product and ``deposit`` the header
    deposit with NULL as 0.  The result can be negative.
    """
    return F.when(invoiced, zero()).otherwise(as_amount(order_amount - deposit))


def deposit_paid(invoiced: Column, order_amount: Column, deposit: Column) -> Column:
    """The line's order value once invoiced; otherwise the whole order's deposit."""
    return F.when(invoiced, as_amount(order_amount)).otherwise(as_amount(deposit))


def order_amounts(rows: DataFrame) -> DataFrame:
    """Add the order line's money: ``list_amount``, ``order_amount``, ``order_discount``.

    Inputs: ``orig_price``, ``price``, ``qty``, ``disc_amt`` of the order line.
    Products are 0 when a factor is NULL; the discount is not multiplied by the
    quantity.  ``line_value`` keeps the unrounded price*qty for later steps.
    """
    line = product_or_zero(F.col("price"), F.col("qty"))
    return rows.withColumns({
        "line_value": line,
        "list_amount": as_amount(product_or_zero(F.col("orig_price"), F.col("qty"))),
        "order_amount": as_amount(line),
        "order_discount": as_amount(F.coalesce(F.col("disc_amt"), zero(MONEY))),
    })


def invoice_amounts(rows: DataFrame) -> DataFrame:
    """Add the matched invoice line's ``invoice_amount`` and ``invoice_discount`` (0 unmatched).

    Inputs: ``i_sid``, ``i_price``, ``i_qty``, ``i_disc_amt``; also adds ``invoiced``.
    """
    return rows.withColumns({
        "invoiced": F.col("i_sid").isNotNull(),
        "invoice_amount": as_amount(product_or_zero(F.col("i_price"), F.col("i_qty"))),
        "invoice_discount": as_amount(product_or_zero(F.col("i_disc_amt"), F.col("i_qty"))),
    })


def balances(rows: DataFrame) -> DataFrame:
    """Add ``deposit`` (header deposit, NULL as 0), ``due`` and ``deposit_paid``.

    Inputs: ``invoiced``, ``line_value`` and the header's ``total_deposit_taken``.
    """
    deposit = F.coalesce(F.col("total_deposit_taken"), zero(MONEY))
    return rows.withColumns({
        "deposit": deposit,
        "due": balance_due(F.col("invoiced"), F.col("line_value"), deposit),
        "deposit_paid": deposit_paid(F.col("invoiced"), F.col("line_value"), deposit),
    })
