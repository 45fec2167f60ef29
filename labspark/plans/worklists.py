"""Operational worklists: tubes to collect, tube labels, contact cards, label
mismatches and staff workload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labspark.functions.dates import month_start
from labspark.functions.text import contact_lines, display_text
from labspark.functions.timeofday import hour_minute
from labspark.operators.current import current_tests, distinct_orders
from labspark.operators.numbering import number_rows
from labspark.sources.tables import LabTables

WORKLIST_COLUMNS = [
    "unique_id",
    "order_id",
    "customer_id",
    "first_name",
    "last_name",
    "panel_name",
    "barcode_id",
    "container_type",
    "container_color",
    "sample_type",
]


def orders_without_sample(lab_orders, samples) -> DataFrame:
    """Distinct orders that no tube has been collected for."""
    orders = distinct_orders(lab_orders).select("order_id", "customer_id", "panel_id")
    return orders.join(samples.select("order_id"), "order_id", "left_anti")


def worklist_rows(waiting, panels, patients, tests=None) -> DataFrame:
    """The tube that each waiting order needs, once per test of the order (once in all without ``tests``)."""
    if tests is not None:
        waiting = waiting.join(tests.select("order_id", "test_id"), "order_id", "left")
    else:
        waiting = waiting.withColumn("test_id", F.lit(None).cast("long"))
    tube = F.broadcast(panels.select("panel_id", "panel_name", "container_type", "container_color", "sample_type"))
    rows = waiting.join(tube, "panel_id", "left").join(
        patients.select("customer_id", "first_name", "last_name"), "customer_id", "left"
    )
    return rows.select(
        "order_id", "customer_id", "first_name", "last_name", "panel_name",
        F.lit(None).cast("long").alias("barcode_id"), "container_type", "container_color", "sample_type", "test_id",
    )


def collection_worklist(
    lab_orders, samples, panels, patients, customer_tests, one_per_order: bool = False, merged: bool = False
) -> DataFrame:
    """Orders still waiting for a sample, with the tube each needs.

    As the stored report does, an order appears once per test (the tests add
    no column); ``one_per_order=True`` skips that expansion.  ``barcode_id`` is
    always null, since no tube exists yet.  Rows are numbered by customer id,
    order id and test id (nulls last).
    """
    tests = None if one_per_order else customer_tests if merged else current_tests(customer_tests)
    rows = worklist_rows(orders_without_sample(lab_orders, samples), panels, patients, tests)
    return number_rows(rows, ["customer_id", "order_id", "test_id"]).select(*WORKLIST_COLUMNS)


def contact_cards(patients, contacts) -> DataFrame:
    """Every patient's contact card: name, street and city lines, phone and email.

    A missing part is written ``None``, as the laboratory's display does; the
    street and city lines put two spaces after their first field.  Patients
    without a matching contact get null contact lines.
    """
    rows = patients.select("customer_id", "contact_id", "first_name", "last_name").join(
        contacts.withColumn("_has_contact", F.lit(True)), "contact_id", "left"
    )
    has = F.col("_has_contact").isNotNull()
    rows = contact_lines(rows)
    return rows.select(
        "customer_id",
        "name_line",
        F.when(has, F.col("street_line")).alias("street_line"),
        F.when(has, F.col("city_line")).alias("city_line"),
        F.when(has, display_text(F.col("phone_number"))).alias("phone"),
        F.when(has, display_text(F.col("email"))).alias("email"),
    )


def sample_labels(samples: DataFrame) -> DataFrame:
    """The label record of each order's tube; the latest tube (highest barcode) wins.

    The date is written ``yyyy-MM-dd`` and the time ``HH:mm``; the payload
    encoded on the label is the order id as decimal text.
    """
    w = Window.partitionBy("order_id").orderBy(F.col("barcode_id").desc())
    last = samples.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    return last.select(
        "order_id",
        "barcode_id",
        "employee_id",
        "customer_id",
        F.date_format("collection_date", "yyyy-MM-dd").alias("collection_date"),
        hour_minute(F.col("collection_time")).alias("collection_time"),
        F.col("order_id").cast("string").alias("payload"),
    )


def sample_customer_mismatch(samples, lab_orders) -> DataFrame:
    """Tubes whose customer differs from their order's customer (also when the order has none)."""
    orders = distinct_orders(lab_orders).select("order_id", F.col("customer_id").alias("order_customer_id"))
    rows = samples.select("barcode_id", "order_id", F.col("customer_id").alias("sample_customer_id")).join(
        orders, "order_id", "inner"
    )
    return rows.filter(~F.col("sample_customer_id").eqNullSafe(F.col("order_customer_id"))).select(
        "barcode_id", "order_id", "sample_customer_id", "order_customer_id"
    )


def staff_workload(customer_tests, samples) -> DataFrame:
    """Results reported and tubes collected per employee and month.

    Both counts are partial aggregates (the busiest technologist handles a
    large share of rows); the two small results are then outer-joined.
    """
    results = (
        current_tests(customer_tests)
        .filter(F.col("result").isNotNull())
        .groupBy("employee_id", month_start(F.col("result_date")).alias("month"))
        .agg(F.count(F.lit(1)).alias("n_results"))
    )
    collections = samples.groupBy("employee_id", month_start(F.col("collection_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_collections")
    )
    out = results.join(collections, ["employee_id", "month"], "full")
    return out.select(
        "employee_id",
        "month",
        F.coalesce("n_results", F.lit(0)).cast("long").alias("n_results"),
        F.coalesce("n_collections", F.lit(0)).cast("long").alias("n_collections"),
    )


# --------------------------------------------------------------------------- jobs over a table root


def collection_worklist_job(spark: SparkSession, root: str) -> DataFrame:
    t = LabTables(spark, root)
    return collection_worklist(t.lab_orders, t.samples, t.panels, t.patients, t.customer_tests)


def contact_cards_job(spark: SparkSession, root: str) -> DataFrame:
    t = LabTables(spark, root)
    return contact_cards(t.patients, t.contacts)


def sample_labels_job(spark: SparkSession, root: str) -> DataFrame:
    return sample_labels(LabTables(spark, root).samples)


def sample_customer_mismatch_job(spark: SparkSession, root: str) -> DataFrame:
    t = LabTables(spark, root)
    return sample_customer_mismatch(t.samples, t.lab_orders)


def staff_workload_job(spark: SparkSession, root: str) -> DataFrame:
    t = LabTables(spark, root)
    return staff_workload(t.customer_tests, t.samples)
