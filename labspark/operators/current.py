"""Canonical, de-duplicated views of the fact tables.

The feeds repeat rows: an order may be written twice, a control run may arrive
again with its time written differently, and a test first arrives pending and
later resulted or corrected.  These operators reduce each feed to one row per
key.  Each is a single shuffle on a key that is evenly spread (order, run or
test id), so no group is ever larger than a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labspark.functions.timeofday import conform_time, normalize_time

TEST_COLUMNS = ["test_id", "employee_id", "analyte_id", "order_id", "result", "result_date", "result_time"]


def distinct_orders(lab_orders: DataFrame) -> DataFrame:
    """One row per order_id; repeated order rows are identical copies."""
    return lab_orders.dropDuplicates(["order_id"])


def distinct_runs(qc_values: DataFrame) -> DataFrame:
    """One row per control run (qc_value_id), with ``qc_time`` as ``HH:mm:ss``.

    A repeated run may write its time differently; after conforming the time
    the copies agree, and the earliest reading is kept deterministically.
    """
    conformed = qc_values.withColumn("qc_time", conform_time(F.col("qc_time")))
    w = Window.partitionBy("qc_value_id").orderBy(
        F.col("qc_date").asc_nulls_last(),
        F.col("qc_time").asc_nulls_last(),
        F.col("qc_value").asc_nulls_last(),
        F.col("qc_analyte_id").asc_nulls_last(),
    )
    return conformed.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def current_tests(customer_tests: DataFrame) -> DataFrame:
    """Merge the raw result feed into one current row per test_id.

    The row with the latest (result_date, result_time) wins; among rows tied on
    that, a non-null result beats a pending one, then the larger result wins.
    Times are read as ``H:mm[:ss]`` and written ``HH:mm:ss``.  The merge is
    idempotent and ignores input order, so merging its own output together with
    any part of the feed changes nothing.
    """
    # The canonical HH:mm:ss text sorts chronologically, so it is parsed once
    # and serves both as the ordering key and as the output value.
    canonical = normalize_time(F.col("result_time"))
    w = Window.partitionBy("test_id").orderBy(
        F.col("result_date").desc_nulls_last(),
        F.col("_canonical").desc_nulls_last(),
        F.col("result").isNotNull().desc(),
        F.col("result").desc_nulls_last(),
        F.col("employee_id").asc_nulls_last(),
        F.col("analyte_id").asc_nulls_last(),
        F.col("order_id").asc_nulls_last(),
    )
    # Shuffle on the test id first: the window needs exactly this distribution,
    # and the parsing and sorting then run in every reduce task rather than in
    # the scan tasks.
    by_test = customer_tests.select(*TEST_COLUMNS).repartition("test_id")
    ranked = by_test.select(*TEST_COLUMNS, canonical.alias("_canonical")).withColumn("_rn", F.row_number().over(w))
    return ranked.filter("_rn = 1").select(
        *[F.col(c) for c in TEST_COLUMNS if c != "result_time"],
        F.coalesce(F.col("_canonical"), F.col("result_time")).alias("result_time"),
    )
