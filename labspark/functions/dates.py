"""Date helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: str | dt.date | Column) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(str(value)).cast("date")


def age_years(birth: Column, as_of: str | dt.date | Column) -> Column:
    """Completed years of life on ``as_of``.

    A 29 February birthday is reached on 1 March in non-leap years, because the
    month-day pair (2, 28) still sorts before (2, 29).
    """
    ref = as_date(as_of)
    before_birthday = (F.month(ref) < F.month(birth)) | (
        (F.month(ref) == F.month(birth)) & (F.dayofmonth(ref) < F.dayofmonth(birth))
    )
    return F.year(ref) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)


def month_start(c: Column) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(c, "month")


def check_period(start, end) -> None:
    """A period whose start lies after its end is a caller error."""
    if start is not None and end is not None and str(start) > str(end):
        raise ValueError(f"period start {start} lies after its end {end}")


def in_period(c: Column, start, end) -> Column:
    """Inclusive date range; a missing bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= as_date(start))
    if end is not None:
        cond = cond & (c <= as_date(end))
    return cond & c.isNotNull()


def in_list(c: Column, values) -> Column:
    """``None`` selects everything and an empty list selects nothing."""
    if values is None:
        return F.lit(True)
    values = list(values)
    if not values:
        return F.lit(False)
    return c.isin(values)
