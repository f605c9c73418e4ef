"""Calendar helpers for reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.cleanse import col_of

# Reports are stated as of this day unless told otherwise.
DEFAULT_AS_OF = dt.date(2025, 1, 1)


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def month_start(c: Column | str) -> Column:
    return F.trunc(col_of(c), "month")


def year_start(c: Column | str) -> Column:
    return F.trunc(col_of(c), "year")


def months_between_calendar(first: Column | str, last: Column | str) -> Column:
    """12 x year difference + month difference, ignoring days."""
    a, b = col_of(first), col_of(last)
    return (F.lit(12) * (F.year(b) - F.year(a)) + (F.month(b) - F.month(a))).cast("int")


def padded_month_name(c: Column | str) -> Column:
    """English month name right-padded with spaces to nine characters."""
    return F.rpad(F.date_format(col_of(c), "MMMM"), 9, " ")
