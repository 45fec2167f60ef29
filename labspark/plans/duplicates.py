"""Merging of patient records that registered the same person twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labspark.functions.text import title_case
from labspark.sources.table_sets import newest_set, write_set
from labspark.sources.tables import read_table

MERGED_TABLES = ("patients", "lab_orders", "samples")


def retired_patients(patients: DataFrame) -> DataFrame:
    """(customer_id, surviving_id) of each record whose person has a record with a smaller id.

    A person is a first name, last name and birth date, as the order form
    identifies a patient: names compare in title case, white space counts, and a
    null matches nothing.
    """
    people = patients.select(
        "customer_id", title_case(F.col("first_name")).alias("first"), title_case(F.col("last_name")).alias("last"), F.col("date_of_birth").alias("born")
    ).dropna()
    survivors = people.groupBy("first", "last", "born").agg(F.min("customer_id").alias("surviving_id"))
    return people.join(survivors, ["first", "last", "born"]).where("customer_id > surviving_id").select("customer_id", "surviving_id").distinct()


def merge_duplicate_patients(patients, lab_orders, samples) -> tuple[dict[str, DataFrame], DataFrame]:
    """The three tables after the merge, and one row per retired record with what it carried.

    The record with the smallest id survives unchanged and takes over the orders
    and samples; no order or sample row is lost or added.
    """
    retired = retired_patients(patients)

    def moved(df: DataFrame) -> DataFrame:
        return df.join(retired, "customer_id", "left").withColumn("customer_id", F.coalesce("surviving_id", "customer_id")).select(df.columns)

    tables = {
        "patients": patients.join(retired, "customer_id", "left_anti").select(patients.columns),
        "lab_orders": moved(lab_orders),
        "samples": moved(samples),
    }
    orders = lab_orders.join(retired, "customer_id", "left_semi").groupBy("customer_id").agg(F.count_distinct("order_id").alias("n_orders"))
    tubes = samples.join(retired, "customer_id", "left_semi").groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_samples"))
    report = retired.join(orders, "customer_id", "left").join(tubes, "customer_id", "left").select(
        "customer_id", "surviving_id", F.coalesce("n_orders", F.lit(0)).alias("n_orders"), F.coalesce("n_samples", F.lit(0)).alias("n_samples")
    )
    return tables, report


def merge_duplicate_patients_to(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Merge the patients of ``target``, at first those of ``root``, and commit all changed tables together.

    Returns the records retired by this run.  A run that stops changes nothing
    for readers (:func:`labspark.sources.table_sets.newest_set`); the next one
    starts again from the same tables.  Once merged, a further run retires nobody.
    """
    source = newest_set(spark, target) or root
    tables, report = merge_duplicate_patients(*(read_table(spark, source, name) for name in MERGED_TABLES))
    return spark.read.parquet(f"{write_set(spark, target, {**tables, 'retired': report})}/retired.parquet")
