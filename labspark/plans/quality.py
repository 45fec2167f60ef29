"""Integrity of the laboratory schema: rule checks, orphan keys and cascading deletes.

The schema's constraints are re-expressed as table-wide jobs that return the
violations as rows instead of rejecting a statement.  Row-level rules of one
table (required, domain, range, pattern) share one scan: each row yields an
array of the rules it breaks, which is exploded.  Key rules aggregate the
keys first (partial aggregation) and then anti-join against the parent keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from labspark.schemas import TABLE_SCHEMAS
from labspark.sources import lake
from labspark.sources.tables import LabTables

# Foreign keys: (child table, column, parent table, parent key).
FOREIGN_KEYS = [
    ("lab_orders", "customer_id", "patients", "customer_id"),
    ("samples", "customer_id", "patients", "customer_id"),
    ("lab_orders", "panel_id", "panels", "panel_id"),
    ("analytes", "panel_id", "panels", "panel_id"),
    ("qc_analytes", "panel_id", "panels", "panel_id"),
    ("samples", "order_id", "lab_orders", "order_id"),
    ("customer_tests", "order_id", "lab_orders", "order_id"),
    ("samples", "employee_id", "employees", "employee_id"),
    ("customer_tests", "employee_id", "employees", "employee_id"),
    ("customer_tests", "analyte_id", "analytes", "analyte_id"),
    ("qc_analytes", "analyte_id", "analytes", "analyte_id"),
    ("patients", "contact_id", "contacts", "contact_id"),
    ("employees", "contact_id", "contacts", "contact_id"),
    ("qc_values", "qc_analyte_id", "qc_analytes", "qc_analyte_id"),
    ("analytes", "serial_id", "analyzers", "serial_id"),
    ("qc_analytes", "serial_id", "analyzers", "serial_id"),
]

CATALOGUE = ["analyzers", "panels", "analytes", "qc_analytes"]
VALIDATED_TABLES = [
    "analyzers", "panels", "analytes", "qc_analytes", "employees", "patients", "contacts", "lab_orders", "samples", "qc_values",
]


def _columns(name: str) -> list[str]:
    return [f.name for f in TABLE_SCHEMAS[name].fields]


def _string_columns(name: str) -> list[str]:
    return [f.name for f in TABLE_SCHEMAS[name].fields if isinstance(f.dataType, StringType)]


def required_columns(name: str) -> list[str]:
    """Columns that must be non-null."""
    cols = _columns(name)
    if name in CATALOGUE or name in ("samples", "qc_values"):
        return cols
    if name == "employees":
        return [c for c in cols if c not in ("certification", "department")]
    if name == "contacts":
        return [c for c in cols if c != "phone_number"]
    if name == "patients":
        return ["customer_id", "contact_id"]
    if name == "lab_orders":
        return ["order_id"]
    return []


def non_empty_columns(name: str) -> list[str]:
    """String columns whose text may not be empty (catalogue and staff)."""
    if name in CATALOGUE or name == "employees":
        return _string_columns(name)
    return []


# The strict rule set: id ranges and the fixed value lists of the original
# laboratory schema.  Its catalogue lists name that laboratory's instruments,
# tubes and sites, so the set is opt-in.
ID_LOW, ID_HIGH = 100000, 999999
STRICT_ID_RANGES = {
    "qc_analytes": {"qc_analyte_id": (100000, 100081), "qc_panel_id": (100000, 100027), "analyte_id": (100000, 100027), "panel_id": (100000, 100006)},
    "qc_values": {"qc_value_id": (ID_LOW, ID_HIGH), "qc_analyte_id": (100000, 100081)},
    "panels": {"panel_id": (100000, 100007), "container_id": (1000, 1040)},
    "analytes": {"analyte_id": (100000, 100027), "panel_id": (ID_LOW, ID_HIGH)},
    "samples": {"barcode_id": (ID_LOW, ID_HIGH), "order_id": (ID_LOW, ID_HIGH), "employee_id": (ID_LOW, ID_HIGH), "customer_id": (ID_LOW, ID_HIGH)},
    "employees": {"employee_id": (ID_LOW, ID_HIGH), "contact_id": (ID_LOW, ID_HIGH), "record_id": (ID_LOW, ID_HIGH)},
    "contacts": {"contact_id": (ID_LOW, ID_HIGH)},
}
# Instrument serial numbers, makes and models; tube types, colours and sample
# types; panel names; units; employee sites, managers and departments.
STRICT_SERIAL_IDS = ["SN100000", "SN100100", "SN100300", "SN100200"]
STRICT_MAKES = ["Roche", "ACL", "Sysmex"]
STRICT_MODELS = ["Cobas_C", "Cobas_I", "Tops", "H1000"]
STRICT_CONTAINER_TYPES = ["tube"]
STRICT_CONTAINER_COLORS = ["blue", "red", "lavendar"]
STRICT_SAMPLE_TYPES = ["plasma", "serum", "whole blood"]
STRICT_PANEL_NAMES = ["BMP", "LIVER", "RENAL", "DIABETES", "LIPID", "CBC", "COAG"]
STRICT_UNITS = ["mg/dL", "sec", "g/dL", "%", "U/L", "/mL", "mmol/L", "g/L", "mL/min/1.73 m²"]
STRICT_SITES = ["100541", "100542", "100543", "100544", "100545"]
STRICT_MANAGERS = ["Not Applicable", "100000", "100001"]
STRICT_DEPARTMENTS = ["specimen collection", "laboratory"]
STRICT_LISTS = {
    "analyzers": {"serial_id": STRICT_SERIAL_IDS, "make": STRICT_MAKES, "model": STRICT_MODELS},
    "qc_analytes": {"serial_id": STRICT_SERIAL_IDS},
    "analytes": {"serial_id": STRICT_SERIAL_IDS, "units_of_measure": STRICT_UNITS},
    "panels": {
        "container_type": STRICT_CONTAINER_TYPES, "container_color": STRICT_CONTAINER_COLORS,
        "sample_type": STRICT_SAMPLE_TYPES, "panel_name": STRICT_PANEL_NAMES,
    },
    "employees": {"location_site": STRICT_SITES, "manager_id": STRICT_MANAGERS, "department": STRICT_DEPARTMENTS},
}


def strict_rules(name: str) -> list[tuple[str, str, Column]]:
    """Opt-in id ranges, fixed lists and numeric-text checks."""
    rules: list[tuple[str, str, Column]] = []
    for col, (lo, hi) in STRICT_ID_RANGES.get(name, {}).items():
        rules.append(("range", col, ~F.col(col).between(lo, hi)))
    for col, values in STRICT_LISTS.get(name, {}).items():
        rules.append(("domain", col, ~F.col(col).isin(values)))
    if name == "qc_analytes":
        manager = F.col("manager_id").try_cast("long")
        rules.append(("range", "manager_id", F.col("manager_id").isNotNull() & (manager.isNull() | ~manager.between(ID_LOW, ID_HIGH))))
    return rules


# Row rules as (rule, column, predicate that flags a violation).
def row_rules(name: str) -> list[tuple[str, str, Column]]:
    rules: list[tuple[str, str, Column]] = []
    for c in required_columns(name):
        rules.append(("required", c, F.col(c).isNull()))
    for c in non_empty_columns(name):
        rules.append(("required", c, F.col(c) == ""))
    if name == "qc_analytes":
        rules.append(("domain", "qc_level", ~F.col("qc_level").isin("1", "2", "3")))
        for c in ("qc_range_low", "qc_mean", "qc_range_high"):
            rules.append(("range", c, F.col(c) <= 0))
    if name == "qc_values":
        rules.append(("range", "qc_value", F.col("qc_value") <= 0))
    if name == "panels":
        rules.append(("range", "panel_charge", F.col("panel_charge") <= 0))
    if name == "employees":
        rules.append(("range", "salary", F.col("salary") <= 20000))
        for c in ("first_name", "last_name"):
            rules.append(("pattern", c, ~F.col(c).rlike("^[A-Z]")))
    return rules


def _row_violations(df: DataFrame, name: str, strict: bool = False) -> DataFrame | None:
    rules = row_rules(name) + (strict_rules(name) if strict else [])
    if not rules:
        return None
    key = _columns(name)[0]
    found = F.array(
        *[F.when(pred, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"))) for rule, col, pred in rules]
    )
    hits = df.select(F.col(key).cast("string").alias("row_key"), F.filter(found, lambda x: x.isNotNull()).alias("_hits"))
    return hits.filter(F.size("_hits") > 0).select(
        F.lit(name).alias("table_name"),
        F.explode("_hits").alias("_h"),
        "row_key",
    ).select("table_name", F.col("_h.rule").alias("rule"), F.col("_h.column_name").alias("column_name"), "row_key")


def _unique_violations(df: DataFrame, name: str) -> DataFrame:
    key = _columns(name)[0]
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    bad = counts.filter(F.col(key).isNull() | (F.col("_n") > 1))
    return bad.select(
        F.lit(name).alias("table_name"), F.lit("unique").alias("rule"), F.lit(key).alias("column_name"),
        F.col(key).cast("string").alias("row_key"),
    )


def orphan_rows(tables: Mapping[str, DataFrame], child: str, column: str, parent: str, parent_key: str) -> DataFrame:
    """Child rows whose non-null key names no parent row."""
    keys = tables[parent].select(F.col(parent_key).alias(column)).filter(F.col(column).isNotNull()).distinct()
    rows = tables[child].filter(F.col(column).isNotNull())
    return rows.join(keys, column, "left_anti")


def find_orphans(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per child table, foreign-key column and missing parent key, with the number of rows carrying it.

    Child and parent keys are counted together, so each task holds one table of
    counts and neither side is sorted or joined.  Null keys are not orphans.
    """
    parts = []
    for child, column, parent, parent_key in FOREIGN_KEYS:
        carried = tables[child].select(F.col(column).alias("_key"), F.lit(1).alias("_child"), F.lit(None).cast("int").alias("_parent"))
        present = tables[parent].select(F.col(parent_key).alias("_key"), F.lit(None).cast("int").alias("_child"), F.lit(1).alias("_parent"))
        counted = carried.unionByName(present).filter(F.col("_key").isNotNull()).groupBy("_key").agg(
            F.count("_child").alias("n_rows"), F.count("_parent").alias("_parents")
        )
        parts.append(
            counted.filter("_parents = 0").select(
                F.lit(child).alias("table_name"), F.lit(column).alias("column_name"), F.col("_key").cast("string").alias("missing_key"), "n_rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_tables(tables: Mapping[str, DataFrame], strict: bool = False) -> DataFrame:
    """Every violation of the schema's rules as (table_name, rule, column_name, row_key).

    Rules: required (non-null, and non-empty text in catalogue and staff
    tables), domain (control level 1-3), range (positive measures and prices,
    salary above 20000), pattern (employee names start with A-Z), unique
    (first column non-null and once) and reference (foreign keys name an
    existing parent).  A rule that meets a null passes, except required.
    With ``strict`` the id ranges and fixed value lists of the original schema
    are checked too.  Exactly repeated rows give one row.
    """
    return _violations(tables, tables, strict)


def validate_new_rows(new: Mapping[str, DataFrame], parents: Mapping[str, DataFrame]) -> DataFrame:
    """The violations of :func:`validate_tables` among rows about to be appended.

    ``parents`` holds the tables that the new rows may refer to.  Only the new
    rows are checked, tests for their references alone.
    """
    return _violations(new, parents, strict=False, referring=[*VALIDATED_TABLES, "customer_tests"])


def _violations(
    tables: Mapping[str, DataFrame], parents: Mapping[str, DataFrame], strict: bool, referring: Sequence[str] = VALIDATED_TABLES
) -> DataFrame:
    parts: list[DataFrame] = []
    for name in VALIDATED_TABLES:
        if name not in tables:
            continue
        df = tables[name]
        rows = _row_violations(df, name, strict)
        if rows is not None:
            parts.append(rows)
        parts.append(_unique_violations(df, name))
    for child, column, parent, parent_key in FOREIGN_KEYS:
        if child not in referring or child not in tables:
            continue
        key = _columns(child)[0]
        orphans = orphan_rows({child: tables[child], parent: parents[parent]}, child, column, parent, parent_key)
        parts.append(
            orphans.select(
                F.lit(child).alias("table_name"), F.lit("reference").alias("rule"), F.lit(column).alias("column_name"),
                F.col(key).cast("string").alias("row_key"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def cascade_delete(tables: Mapping[str, DataFrame], customer_ids: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Remove the given patients and everything that depends on them.

    Removed are the patients, their orders, every sample of theirs or of a
    removed order, and every test of a removed order.  Returns the surviving
    tables and a report of rows removed and left per table (repeats counted).
    The key graph has no cycle, so parents are resolved before children.
    """
    ids = customer_ids.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    gone_customer = ids.withColumn("_gone_c", F.lit(True))
    patients = tables["patients"].join(gone_customer, "customer_id", "left")
    orders = tables["lab_orders"].join(gone_customer, "customer_id", "left")
    removed_orders = orders.filter(F.col("_gone_c").isNotNull()).select("order_id").distinct().withColumn("_gone_o", F.lit(True))
    samples = tables["samples"].join(gone_customer, "customer_id", "left").join(removed_orders, "order_id", "left")
    tests = tables["customer_tests"].join(removed_orders, "order_id", "left")
    flagged = {
        "patients": (patients, F.col("_gone_c").isNotNull()),
        "lab_orders": (orders, F.col("_gone_c").isNotNull()),
        "samples": (samples, F.col("_gone_c").isNotNull() | F.col("_gone_o").isNotNull()),
        "customer_tests": (tests, F.col("_gone_o").isNotNull()),
    }
    survivors: dict[str, DataFrame] = dict(tables)
    counts = []
    for name, (df, gone) in flagged.items():
        cols = _columns(name)
        survivors[name] = df.filter(~gone).select(*cols)
        counts.append(
            df.agg(
                F.sum(F.when(gone, 1).otherwise(0)).cast("long").alias("rows_removed"),
                F.sum(F.when(gone, 0).otherwise(1)).cast("long").alias("rows_left"),
            ).select(F.lit(name).alias("table_name"), "rows_removed", "rows_left")
        )
    report = counts[0]
    for c in counts[1:]:
        report = report.unionByName(c)
    return survivors, report.select(
        "table_name", F.coalesce("rows_removed", F.lit(0)).alias("rows_removed"), F.coalesce("rows_left", F.lit(0)).alias("rows_left")
    )


def cascade_delete_to(spark: SparkSession, root: str, customer_ids: DataFrame, out_root: str) -> DataFrame:
    """Cascade-delete and write every surviving table as a new version under ``out_root``.

    Returns the removal report, counted from the flagged tables.
    """
    t = LabTables(spark, root)
    tables = {name: t.read(name) for name in ("patients", "lab_orders", "samples", "customer_tests")}
    survivors, report = cascade_delete(tables, customer_ids)
    for name in tables:
        lake.write_version(survivors[name], f"{out_root.rstrip('/')}/{name}")
    rows = report.collect()
    return spark.createDataFrame(rows, "table_name string, rows_removed long, rows_left long")


# --------------------------------------------------------------------------- jobs over a table root


def _all_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    t = LabTables(spark, root)
    names = ["analyzers", "panels", "analytes", "qc_analytes", "employees", "patients", "contacts", "lab_orders", "samples", "customer_tests", "qc_values"]
    return {n: t.read(n) for n in names}


def find_orphans_job(spark: SparkSession, root: str) -> DataFrame:
    return find_orphans(_all_tables(spark, root))


def validate_tables_job(spark: SparkSession, root: str) -> DataFrame:
    return validate_tables(_all_tables(spark, root))
