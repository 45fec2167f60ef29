"""Westgard-style control rules as column expressions.

Every rule is decided on the exact decimal deviation ``d = value - mean``
and the width ``w = abs(range low - mean)``, which is two ``one_sd``: the
laboratory takes one SD as half the distance to the *low* end of the range,
also when the range is asymmetric.  Dividing only for display keeps the
boundary cases exact (a deviation of exactly 3 SD is not beyond 3 SD).
A comparison with a null gives ``OK``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from labspark.functions.stats import dec, violation


def deviation(value: Column, mean: Column) -> Column:
    return value - mean


def width(range_low: Column, mean: Column) -> Column:
    """Two ``one_sd``: abs(range low - mean), exact."""
    return F.abs(range_low - mean)


def one_sd(w: Column) -> Column:
    return w.cast("double") / 2.0


def sdi(d: Column, w: Column) -> Column:
    """Standard deviation index d / one_sd; null when one_sd is 0."""
    return F.when(w != 0, (d.cast("double") * 2.0) / w.cast("double"))


def delta_sdi(previous_sdi: Column, this_sdi: Column, has_previous: Column) -> Column:
    """Previous SDI minus this SDI; 0 on a series' first run."""
    return F.when(~has_previous, F.lit(0.0)).otherwise(previous_sdi - this_sdi)


def rule_1_2s(d: Column, w: Column) -> Column:
    """abs(d) > 2 one_sd."""
    return violation(F.abs(d) > w)


def rule_1_3s(d: Column, w: Column) -> Column:
    """abs(d) > 3 one_sd."""
    return violation(F.abs(d) * dec(2) > w * dec(3))


def _between_2_and_3(x: Column, w: Column) -> Column:
    return (x > w) & (x * dec(2) < w * dec(3))


def rule_2_2s(d: Column, previous_d: Column, w: Column) -> Column:
    """This run and the previous one both strictly between 2 and 3 one_sd, on the same side."""
    same_side = (_between_2_and_3(d, w) & _between_2_and_3(previous_d, w)) | (
        _between_2_and_3(-d, w) & _between_2_and_3(-previous_d, w)
    )
    return violation(same_side)


def rule_r_4s(d: Column, previous_d: Column, w: Column) -> Column:
    """abs(previous d - d) > 4 one_sd."""
    return violation(F.abs(previous_d - d) > w * dec(2))
