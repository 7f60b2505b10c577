"""Column-level text helpers, all JVM-side built-ins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Point-of-sale text encodes an apostrophe as the C1 control character U+0092
# (the Windows-1252 right single quote byte read as Latin-1).  Exports show it
# as a plain apostrophe U+0027; the typographic U+2019 is left alone.
C1_APOSTROPHE = "\u0092"
APOSTROPHE = "'"

# Status text used when the remote service has no message element for a key.
NOT_FOUND_MESSAGE = "Order not found in JDE"


def empty_as_null(col: Column | str) -> Column:
    """'' becomes NULL; every other value, spaces included, is kept as is."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(c, F.lit(""))


def clean_text(col: Column | str) -> Column:
    """Replace every U+0092 with an apostrophe."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, C1_APOSTROPHE, APOSTROPHE)


def clean_text_columns(df: DataFrame) -> DataFrame:
    """Apply :func:`clean_text` to every string column; other types pass through."""
    return df.select([
        clean_text(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType)
        else F.col(f.name)
        for f in df.schema.fields
    ])
