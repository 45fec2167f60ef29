"""Flags, rounding and probability helpers as column expressions.

Thresholds are compared in exact decimal arithmetic; literals are built from
``Decimal`` so that no binary float enters a boundary test.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def dec(value: str | int) -> Column:
    """An exact decimal literal."""
    return F.lit(Decimal(str(value)))


def flag_deviation(value: Column, mean: Column, sd: Column, k: int | str = 2) -> Column:
    """``High`` when value - mean > k*sd, ``Low`` when < -k*sd, otherwise ``Normal``.

    Exactly k SD is ``Normal`` and a null input falls through to ``Normal``.
    """
    d = value - mean
    limit = sd * dec(k)
    return F.when(d > limit, "High").when(d < -limit, "Low").otherwise("Normal")


def flag_range(value: Column, low: Column, high: Column) -> Column:
    """``High`` above high, ``Low`` below low, otherwise ``Normal`` (bounds and nulls included)."""
    return F.when(value > high, "High").when(value < low, "Low").otherwise("Normal")


def round_half_up(c: Column, places: int) -> Column:
    """Round half away from zero, as SQL ``round`` does on exact numerics."""
    return F.round(c, places)


def round_half_even(c: Column, places: int) -> Column:
    """Round half to even, as pandas reports do."""
    return F.bround(c, places)


def t_tail_1df(x: Column) -> Column:
    """One-sided Student t tail of abs(x) with one degree of freedom.

    With one degree of freedom the t distribution is the Cauchy distribution,
    whose upper tail beyond |x| is atan2(1, |x|) / pi.
    """
    return F.atan2(F.lit(1.0), F.abs(x.cast("double"))) / F.lit(math.pi)


def violation(condition: Column) -> Column:
    """``VIOLATION`` when the condition holds; ``OK`` when it fails or is null."""
    return F.when(condition, "VIOLATION").otherwise("OK")


def mean_double(c: Column | str) -> Column:
    """Unrounded mean as a double: the exact decimal sum divided by the count.

    ``avg`` of a decimal rounds the mean to the column's scale plus four
    places first; this keeps the full precision of a double.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast("double") / F.count(col).cast("double")


def mean_exact(c: Column | str) -> Column:
    """Mean as a decimal with at least 14 places: the exact sum divided by the count.

    Used before rounding a mean to a few places, so that the result is the
    exact mean rounded once (``avg`` would round to 8 places first).
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col) / F.count(col).cast("decimal(20,0)")


def round_stat(c: Column, places: int, half_even: bool = False) -> Column:
    """Round a statistic: half away from zero (SQL reports) or half to even (pandas reports)."""
    return round_half_even(c, places) if half_even else round_half_up(c, places)
