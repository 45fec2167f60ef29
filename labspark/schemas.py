"""Declared schemas of the laboratory tables.

Every table is read with one of these schemas so that a file whose columns or
types drift fails loudly instead of being silently re-inferred.  Ids are 64-bit
integers, money is decimal(12,2), measurements are decimal(18,4) and times of
day are text (``HH:mm:ss``, sometimes written loosely as ``H:mm``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)
MEASURE = DecimalType(18, 4)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TABLE_SCHEMAS: dict[str, StructType] = {
    "analyzers": _schema(("serial_id", StringType()), ("make", StringType()), ("model", StringType())),
    "panels": _schema(
        ("panel_id", LongType()),
        ("panel_name", StringType()),
        ("container_id", LongType()),
        ("container_type", StringType()),
        ("container_color", StringType()),
        ("sample_type", StringType()),
        ("panel_charge", MONEY),
    ),
    "analytes": _schema(
        ("analyte_id", LongType()),
        ("serial_id", StringType()),
        ("panel_id", LongType()),
        ("analyte_name", StringType()),
        ("analyte_mean", MEASURE),
        ("analyte_sd", MEASURE),
        ("units_of_measure", StringType()),
    ),
    "qc_analytes": _schema(
        ("qc_analyte_id", LongType()),
        ("qc_panel_id", LongType()),
        ("analyte_id", LongType()),
        ("serial_id", StringType()),
        ("panel_id", LongType()),
        ("qc_level", StringType()),
        ("manager_id", StringType()),
        ("qc_range_low", MEASURE),
        ("qc_mean", MEASURE),
        ("qc_range_high", MEASURE),
    ),
    "employees": _schema(
        ("employee_id", LongType()),
        ("location_site", StringType()),
        ("certification", StringType()),
        ("contact_id", LongType()),
        ("record_id", LongType()),
        ("manager_id", StringType()),
        ("first_name", StringType()),
        ("last_name", StringType()),
        ("department", StringType()),
        ("salary", MONEY),
    ),
    "patients": _schema(
        ("customer_id", LongType()),
        ("contact_id", LongType()),
        ("first_name", StringType()),
        ("last_name", StringType()),
        ("date_of_birth", DateType()),
    ),
    "contacts": _schema(
        ("contact_id", LongType()),
        ("street_number", StringType()),
        ("street_name", StringType()),
        ("street_suffix", StringType()),
        ("city", StringType()),
        ("state", StringType()),
        ("zip", StringType()),
        ("phone_number", StringType()),
        ("email", StringType()),
    ),
    "lab_orders": _schema(
        ("order_id", LongType()),
        ("customer_id", LongType()),
        ("panel_id", LongType()),
        ("order_date", DateType()),
        ("order_time", StringType()),
    ),
    "samples": _schema(
        ("barcode_id", LongType()),
        ("order_id", LongType()),
        ("employee_id", LongType()),
        ("customer_id", LongType()),
        ("collection_date", DateType()),
        ("collection_time", StringType()),
    ),
    "customer_tests": _schema(
        ("test_id", LongType()),
        ("employee_id", LongType()),
        ("analyte_id", LongType()),
        ("order_id", LongType()),
        ("result", MEASURE),
        ("result_date", DateType()),
        ("result_time", StringType()),
    ),
    "qc_values": _schema(
        ("qc_value_id", LongType()),
        ("qc_analyte_id", LongType()),
        ("qc_value", MEASURE),
        ("qc_date", DateType()),
        ("qc_time", StringType()),
    ),
    "intake": _schema(
        ("request_id", LongType()),
        ("submitted_at", TimestampNTZType()),
        ("first_name", StringType()),
        ("last_name", StringType()),
        ("date_of_birth", StringType()),
        ("street_number", StringType()),
        ("street_name", StringType()),
        ("street_suffix", StringType()),
        ("city", StringType()),
        ("state", StringType()),
        ("zip", StringType()),
        ("email", StringType()),
        ("phone", StringType()),
        ("panel_ids", ArrayType(LongType())),
    ),
}

# Operational tables in load order (parents before children).
LAB_TABLES = [
    "analyzers",
    "panels",
    "analytes",
    "qc_analytes",
    "employees",
    "patients",
    "contacts",
    "lab_orders",
    "samples",
    "customer_tests",
    "qc_values",
    "intake",
]

# Time-of-day columns that are conformed to HH:mm:ss on load.
TIME_COLUMNS = {
    "lab_orders": "order_time",
    "samples": "collection_time",
    "customer_tests": "result_time",
    "qc_values": "qc_time",
}

# Tables of fixed size (catalogue and staff); safe to broadcast.
CATALOGUE_TABLES = {"analyzers", "panels", "analytes", "qc_analytes", "employees"}

# The eleven typed fields of a web order request.
INTAKE_FIELDS = [
    "first_name",
    "last_name",
    "date_of_birth",
    "street_number",
    "street_name",
    "street_suffix",
    "city",
    "state",
    "zip",
    "email",
    "phone",
]

# Request fields whose capitalisation the order form normalises.
TITLE_CASED_FIELDS = ["first_name", "last_name", "street_name", "street_suffix", "city", "state"]
