"""Day-bound parsing for report filters.

A bound is a real calendar date written year-month-day: a four-digit year, a
one- or two-digit month and day, and '-' separators ('2024-3-5' is valid;
'2023-06-31', '05/03/2024' and '2024-03-05 ' are not).
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_PATTERN = r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_DAY_RE = re.compile(DAY_PATTERN)


class InvalidDate(ValueError):
    """A filter bound is not a real year-month-day date."""


def parse_day(text: str | None) -> dt.date | None:
    """Parse a filter bound given as a parameter; None or '' means no bound."""
    if text is None or text == "":
        return None
    if not _DAY_RE.fullmatch(text):
        raise InvalidDate(f"not a year-month-day date: {text!r}")
    year, month, day = (int(part) for part in text.split("-"))
    try:
        return dt.date(year, month, day)
    except ValueError as exc:
        raise InvalidDate(f"not a calendar date: {text!r}") from exc


def day_column(col: Column | str) -> Column:
    """The same rule as :func:`parse_day` for a text column: NULL when invalid."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(rf"^{DAY_PATTERN}\z"), F.try_to_date(c, "yyyy-M-d"))


def day_start(day: dt.date) -> Column:
    """Midnight at the start of ``day`` as a zone-less timestamp literal."""
    return F.lit(day.isoformat() + " 00:00:00").cast("timestamp_ntz")


EPOCH_NTZ = "1970-01-01 00:00:00"


def epoch_micros(col: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, independent of session zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH_NTZ).cast("timestamp_ntz"), c)


def as_instant(col: Column | str) -> Column:
    """A zone-less timestamp as the zone-aware instant with the same UTC wall clock.

    Streaming watermarks need zone-aware timestamps; this conversion is exact
    and independent of the session time zone (unlike a plain cast).
    """
    return F.timestamp_micros(epoch_micros(col))


def as_wall_clock(col: Column | str) -> Column:
    """Inverse of :func:`as_instant`: the UTC wall clock of an instant, zone-less."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), F.lit(EPOCH_NTZ).cast("timestamp_ntz"))
