"""Calendar parts of timestamps in UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(c: str | Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))


def utc_month(c: str | Column) -> Column:
    """The month of a timestamp as yyyy-MM."""
    return F.substring(utc_day(c).cast("string"), 1, 7)
