"""Small hand-built order tables written as Parquet under the declared schemas.

All names, phone numbers, packages and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from orderlens.sources import schemas


def D(value) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def base_header(**changes) -> dict:
    """An eligible order header: order 1001 at store 1, deposit 50, created 2024-03-10 23:30."""
    row = dict(sid=10, ref_order_sid=None, created_datetime=dt.datetime(2024, 3, 10, 23, 30),
               receipt_type=2, status=4, order_doc_no=1001, store_no=1, store_name="STORE_1",
               so_cancel_flag=0, total_deposit_taken=D(50), udf4_string="2024-03-20",
               bt_primary_phone_no="TEL1", bt_first_name="Ann")
    row.update(changes)
    return row


def base_line(**changes) -> dict:
    """One order line: item 7, package P1, qty 2, list 100, price 90, discount 10."""
    row = dict(sid=1, doc_sid=10, invn_sbs_item_sid=7, package_no="P1", alu="A1",
               employee1_login_name="emp1", qty=D(2), orig_price=D(100), price=D(90),
               disc_amt=D(10), udf5_string=None)
    row.update(changes)
    return row


def invoice_header(sid=20, **changes) -> dict:
    row = base_header(sid=sid, receipt_type=0, order_doc_no=None, created_datetime=dt.datetime(
        2024, 3, 12, 9, 0))
    row.update(changes)
    return row


def invoice_line(sid=2, doc_sid=20, **changes) -> dict:
    row = base_line(sid=sid, doc_sid=doc_sid, udf5_string="10")
    row.update(changes)
    return row


def write_tables(spark, **tables) -> str:
    """Write the given tables (lists of dicts); the other order tables are written empty."""
    root = tempfile.mkdtemp(prefix="orderlens-cases-")
    for name, schema in schemas.ALL_TABLES.items():
        rows = tables.get(name, [])
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root
