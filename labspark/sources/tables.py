"""Typed scans of the laboratory tables.

Tables live as Parquet under one root folder, ``<root>/<name>.parquet``.  Each
scan applies the declared schema, so Catalyst prunes columns and pushes filters
into the Parquet reader.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labspark.schemas import CATALOGUE_TABLES, TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


class LabTables:
    """Lazy accessors for every table under one root.

    Catalogue tables are marked for broadcast: their size is fixed by the
    laboratory's catalogue, not by the volume of orders or results.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.root, name)
        return F.broadcast(df) if name in CATALOGUE_TABLES else df

    @cached_property
    def analyzers(self) -> DataFrame:
        return self.read("analyzers")

    @cached_property
    def panels(self) -> DataFrame:
        return self.read("panels")

    @cached_property
    def analytes(self) -> DataFrame:
        return self.read("analytes")

    @cached_property
    def qc_analytes(self) -> DataFrame:
        return self.read("qc_analytes")

    @cached_property
    def employees(self) -> DataFrame:
        return self.read("employees")

    @cached_property
    def patients(self) -> DataFrame:
        return self.read("patients")

    @cached_property
    def contacts(self) -> DataFrame:
        return self.read("contacts")

    @cached_property
    def lab_orders(self) -> DataFrame:
        return self.read("lab_orders")

    @cached_property
    def samples(self) -> DataFrame:
        return self.read("samples")

    @cached_property
    def customer_tests(self) -> DataFrame:
        return self.read("customer_tests")

    @cached_property
    def qc_values(self) -> DataFrame:
        return self.read("qc_values")

    @cached_property
    def intake(self) -> DataFrame:
        return self.read("intake")
