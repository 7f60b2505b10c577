"""Declared schemas of the point-of-sale extracts and the service logs.

Identifiers are 64-bit integers (never doubles, which lose 18-digit ids),
codes are integers, money and quantities are ``decimal(18,4)`` and times are
timestamps without a zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()
CODE = T.IntegerType()
MONEY = T.DecimalType(18, 4)
TS = T.TimestampNTZType()
TEXT = T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


DOCUMENT = _schema(
    ("sid", ID), ("ref_order_sid", ID), ("created_datetime", TS), ("receipt_type", CODE),
    ("status", CODE), ("order_doc_no", ID), ("store_no", CODE), ("store_name", TEXT),
    ("so_cancel_flag", CODE), ("total_deposit_taken", MONEY), ("udf4_string", TEXT),
    ("bt_primary_phone_no", TEXT), ("bt_first_name", TEXT),
)

DOCUMENT_ITEM = _schema(
    ("sid", ID), ("doc_sid", ID), ("invn_sbs_item_sid", ID), ("package_no", TEXT),
    ("alu", TEXT), ("employee1_login_name", TEXT), ("qty", MONEY), ("orig_price", MONEY),
    ("price", MONEY), ("disc_amt", MONEY), ("udf5_string", TEXT),
)

VOU_ITEM = _schema(
    ("item_sid", ID), ("vou_sid", ID), ("item_note1", TEXT), ("created_datetime", TS),
)

VOUCHER = _schema(
    ("sid", ID), ("status", CODE), ("vou_type", CODE), ("created_datetime", TS),
)

TENDER = _schema(
    ("sid", ID), ("doc_sid", ID), ("tender_name", TEXT), ("amount", MONEY),
)

STATUS_RESPONSE = _schema(
    ("fetch_id", ID), ("package_no", TEXT), ("fetched_at", TS), ("http_status", CODE),
    ("body", TEXT),
)

PACKAGE_REQUEST = T.StructType([
    T.StructField("request_id", ID, True),
    T.StructField("received_at", TS, True),
    T.StructField("package_numbers", T.ArrayType(TEXT, True), True),
])

ORDER_REQUEST = _schema(
    ("request_id", ID), ("received_at", TS), ("endpoint", TEXT), ("jde_search", TEXT),
    ("cust", TEXT), ("emp", TEXT), ("branch", TEXT), ("fdate", TEXT), ("tdate", TEXT),
    ("item", TEXT), ("jstatus", TEXT),
)

# The five tables the job-order report reads.
ORDER_TABLES = {
    "document": DOCUMENT,
    "document_item": DOCUMENT_ITEM,
    "vou_item": VOU_ITEM,
    "voucher": VOUCHER,
    "tender": TENDER,
}

ALL_TABLES = {
    **ORDER_TABLES,
    "status_response": STATUS_RESPONSE,
    "package_request": PACKAGE_REQUEST,
    "order_request": ORDER_REQUEST,
}
