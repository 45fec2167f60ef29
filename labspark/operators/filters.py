"""Row selections shared by the reports: key lookups, periods and analyte lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labspark.functions.dates import check_period, in_list, in_period


def lookup_keys(df: DataFrame, key: str, ids: DataFrame | Sequence) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among ``ids``.

    ``ids`` may be a DataFrame with a ``key`` column (semi-joined, so any
    number of ids works) or a short list of values.
    """
    if isinstance(ids, DataFrame):
        return df.join(ids.select(key).distinct(), key, "left_semi")
    values = list(ids)
    return df.filter(F.col(key).isin(values)) if values else df.limit(0)


def select_period(df: DataFrame, date_col: str, start=None, end=None, analytes=None, analyte_col: str = "analyte_name") -> DataFrame:
    """Rows dated within an inclusive period, for the listed analytes.

    ``None`` means no bound or all analytes; an empty list selects nothing; a
    start after the end is an error.  The date filter reaches the Parquet
    reader when ``df`` is a scan.
    """
    check_period(start, end)
    return df.filter(in_period(F.col(date_col), start, end) & in_list(F.col(analyte_col), analytes))


def select_analytes(df: DataFrame, analytes=None, analyte_col: str = "analyte_name") -> DataFrame:
    """Rows of the listed analytes (``None`` all, empty list none)."""
    return df.filter(in_list(F.col(analyte_col), analytes))
