"""Rates and rounding used by the reports, and UTC calendar buckets of delivery times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from framewise.functions.text import col_


def ratio(num: str | Column, den: str | Column, scale: float = 1.0) -> Column:
    """``scale * num / den`` as a double; NULL when either side is NULL or den is 0."""
    n = col_(num).cast("double")
    d = col_(den).cast("double")
    value = F.try_divide(n * F.lit(float(scale)), d) if scale != 1.0 else F.try_divide(n, d)
    return F.when(d != 0, value)


def pct(num: str | Column, den: str | Column, digits: int = 3, scale: float = 100.0) -> Column:
    """``round(scale * num / den, digits)``, halves away from zero."""
    return F.round(ratio(num, den, scale), digits)


def decade(year: str | Column) -> Column:
    return (F.floor(col_(year) / 10) * 10).cast("int")


def count_when(cond: Column) -> Column:
    """Rows meeting ``cond``; 0 when none does."""
    return F.count_if(cond).cast("bigint")


def sum_when(cond: Column) -> Column:
    """Rows meeting ``cond``; NULL when none does."""
    return F.sum(F.when(cond, F.lit(1))).cast("bigint")


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start(ts: str | Column) -> Column:
    """The start of the whole UTC hour holding a timestamp, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_micros(col_(ts)) / F.lit(3_600_000_000)) * F.lit(3_600))
