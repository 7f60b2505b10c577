"""Status message extraction from the remote service's XML replies.

Spark's ``xpath_*`` functions cannot express the rules (they match namespaced
elements too, give '' for both an empty and an absent element, include child
text, and fail the whole job on one malformed body), so extraction runs in an
Arrow-batched pandas UDF over the standard library's XML parser.  Each batch
is a slice of one partition; nothing is gathered on the driver.
"""

from __future__ import annotations

import codecs
import re
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.text import APOSTROPHE, C1_APOSTROPHE
from orderlens.session import ship_package

PARSED_TYPE = T.StructType([
    T.StructField("message", T.StringType()),
    T.StructField("parse_error", T.BooleanType()),
    T.StructField("found", T.BooleanType()),
])


_DECLARED = re.compile(rb"""^\s*<\?xml[^>]*?encoding\s*=\s*["']([A-Za-z0-9._-]+)["']""")


def decode_reply(body: bytes) -> str:
    """Reply bytes as text: by byte-order mark, else the declared encoding, else UTF-8.

    Raises LookupError for an unknown encoding and ValueError for bytes that
    the encoding doesn't have.
    """
    if body.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return body.decode("utf-16")
    declared = None if body.startswith(codecs.BOM_UTF8) else _DECLARED.match(body)
    return body.decode(declared.group(1).decode("ascii") if declared else "utf-8-sig")


def extract_message(body: str | bytes | None) -> tuple[str | None, bool, bool]:
    """(message, parse_error, found) for one reply body.

    Text is parsed as it is, whatever encoding it declares; bytes are decoded
    first, by :func:`decode_reply`.  A body that can't be decoded or is not
    well-formed (empty or missing included) is a parse error.  Otherwise the first element named
    ``message`` in no namespace strictly below the root, in document order,
    gives the message: its text before its first child element, entities and
    CDATA resolved, untrimmed, U+0092 read as an apostrophe, NULL when empty.
    ``found`` is False when there is no such element.
    """
    if body is None:
        return None, True, False
    try:
        root = ET.fromstring(decode_reply(body) if isinstance(body, bytes) else body)
    except (ET.ParseError, LookupError, ValueError):
        return None, True, False
    first = next(root.iterfind(".//message"), None)
    if first is None:
        return None, False, False
    text = first.text
    if not text:
        return None, False, True
    return text.replace(C1_APOSTROPHE, APOSTROPHE), False, True


@F.pandas_udf(PARSED_TYPE)
def _parse_bodies(bodies: pd.Series) -> pd.DataFrame:
    parsed = [extract_message(b) for b in bodies]
    return pd.DataFrame(parsed, columns=["message", "parse_error", "found"])


def parse_reply(body: Column | str) -> Column:
    """Struct ``(message, parse_error, found)`` for a reply body column."""
    spark = SparkSession.getActiveSession()
    if spark is not None:
        ship_package(spark)
    c = F.col(body) if isinstance(body, str) else body
    return _parse_bodies(c)
