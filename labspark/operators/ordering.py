"""Sorting, top-k and one-row-per-key selections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labspark.operators.numbering import number_rows


def _asc(keys: Sequence[str | Column]) -> list[Column]:
    return [F.col(k).asc_nulls_last() if isinstance(k, str) else k for k in keys]


def sort_report(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Ascending sort on the keys with nulls last (Spark's default puts nulls first).

    A global sort: Spark range-partitions on the keys, so it scales with the data.
    """
    return df.orderBy(*_asc(keys))


def latest_rows(df: DataFrame, order_by: Sequence[str | Column], k: int = 1) -> DataFrame:
    """The ``k`` rows that sort last on ``order_by`` (the newest order, the highest id).

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps only its
    own best ``k`` rows, so only ``k`` rows per task reach the final merge.
    """
    keys = [F.col(c).desc_nulls_last() if isinstance(c, str) else c for c in order_by]
    return df.orderBy(*keys).limit(k)


def one_per_key(df: DataFrame, key: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """The first row of each key under ``order_by`` (ascending, nulls last).

    One shuffle on the key; a key with many rows is sorted within its task,
    and Spark applies the row limit before the shuffle as well.
    """
    w = Window.partitionBy(*key).orderBy(*_asc(order_by))
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def assign_keys(df: DataFrame, column: str, order_by: Sequence[str | Column], start: int) -> DataFrame:
    """Consecutive new ids ``start, start+1, ...`` in ``order_by`` order (continuing a stored sequence)."""
    return number_rows(df, order_by, column, start=start)
