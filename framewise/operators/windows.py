"""Series windows: moving averages, running maxima, running counts and prefix scans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def moving_average(value: str | Column, order: Sequence[str | Column], preceding: int,
                   partition: Sequence[str] = ()) -> Column:
    """Mean over this row and ``preceding`` earlier rows (fewer at the start)."""
    w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(-preceding, Window.currentRow)
    v = F.col(value) if isinstance(value, str) else value
    return F.avg(v.cast("double")).over(w)


def running_max(value: str | Column, order: Sequence[str | Column], partition: Sequence[str] = ()) -> Column:
    """Largest value so far, this row included."""
    w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    v = F.col(value) if isinstance(value, str) else value
    return F.max(v).over(w)


def running_count(cond: Column, order: Sequence[str | Column], partition: Sequence[str] = ()) -> Column:
    """Cumulative count of rows meeting ``cond`` in the default RANGE frame, so peers share a value."""
    w = Window.partitionBy(*partition).orderBy(*order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return F.count(F.when(cond, F.lit(1))).over(w)
