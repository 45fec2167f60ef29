"""Where orders stand, and results that changed after they were reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labspark.functions.timeofday import moment
from labspark.operators.current import current_tests, distinct_orders
from labspark.sources.tables import LabTables


def order_tracking(lab_orders, samples, customer_tests) -> DataFrame:
    """For each order, when it was placed, collected and completed, and how many of its tests have results.

    The tube with the highest barcode counts as the order's sample.  An order is
    complete when it has tests and all have results; ``completed_at`` is the
    latest of them.  Samples and tests are reduced to one row an order before
    they meet the orders.
    """
    orders = distinct_orders(lab_orders).select("order_id", "customer_id", "panel_id", moment(F.col("order_date"), F.col("order_time")).alias("ordered_at"))
    collected = samples.groupBy("order_id").agg(F.max_by(F.struct("collection_date", "collection_time"), "barcode_id").alias("tube"))
    tests = current_tests(customer_tests).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_tests"), F.count("result").alias("n_resulted"),
        F.max(F.when(F.col("result").isNotNull(), moment(F.col("result_date"), F.col("result_time")))).alias("last"),
    )
    counted = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_tests", "n_resulted")]
    return orders.join(collected, "order_id", "left").join(tests, "order_id", "left").select(
        "order_id", "customer_id", "panel_id", "ordered_at", moment(F.col("tube.collection_date"), F.col("tube.collection_time")).alias("collected_at"),
        *counted, F.when(F.col("n_tests") == F.col("n_resulted"), F.col("last")).alias("completed_at"),
    )


def corrected_results(customer_tests) -> DataFrame:
    """Every reported result that differs from the one reported before it for the same test.

    A report is a distinct moment and value of a test; pending rows and repeated
    deliveries are none.  Reports follow each other by moment, then by value.
    A test has a handful of reports, so the window holds little at a time.
    """
    reports = (
        customer_tests.where("result is not null")
        .select("test_id", moment(F.col("result_date"), F.col("result_time")).alias("corrected_at"), "result")
        .distinct()
    )
    before = F.lag("result").over(Window.partitionBy("test_id").orderBy("corrected_at", "result"))
    return reports.withColumn("previous_result", before).where("result <> previous_result").select("test_id", "corrected_at", "previous_result", "result")


def order_tracking_job(spark: SparkSession, root: str) -> DataFrame:
    t = LabTables(spark, root)
    return order_tracking(t.lab_orders, t.samples, t.customer_tests)


def corrected_results_job(spark: SparkSession, root: str) -> DataFrame:
    return corrected_results(LabTables(spark, root).customer_tests)
