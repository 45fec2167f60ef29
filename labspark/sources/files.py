"""Bulk file movement: typed loading of raw tables, delimited-text export, and
snapshots from an operational database over JDBC."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from labspark.functions.timeofday import normalize_time, time_is_valid
from labspark.functions.types import conform_types
from labspark.operators.numbering import range_count
from labspark.schemas import LAB_TABLES, TABLE_SCHEMAS, TIME_COLUMNS
from labspark.sources import lake
from labspark.sources.tables import table_path


class SchemaMismatch(ValueError):
    """A file's columns or types differ from the declared schema."""


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(spark: SparkSession, path: str, declared: StructType) -> None:
    """Fail when the file's own columns or types differ from the declared ones."""
    found = spark.read.parquet(path).schema
    if _shape(found) != _shape(declared):
        raise SchemaMismatch(f"{path}: expected {_shape(declared)}, found {_shape(found)}")


def conform_table(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Split a raw table into conformed rows and rejected rows.

    The time-of-day column (if the table has one) is rewritten ``HH:mm:ss``;
    a non-null time that is not ``H:mm`` or ``H:mm:ss`` with valid hour,
    minutes and seconds rejects its row.  Rejected rows keep their raw values
    and name the column at fault.
    """
    col = TIME_COLUMNS.get(name)
    if col is None:
        return df, df.limit(0).withColumn("rejected_column", F.lit(None).cast("string"))
    bad = F.col(col).isNotNull() & ~time_is_valid(F.col(col))
    kept = df.filter(~bad).withColumn(col, normalize_time(F.col(col)))
    rejected = df.filter(bad).withColumn("rejected_column", F.lit(col))
    return kept, rejected


def load_lab_tables(
    spark: SparkSession, source_root: str, target_root: str, names: Sequence[str] = tuple(LAB_TABLES)
) -> DataFrame:
    """Read raw tables with declared schemas, conform them, and write typed tables.

    Each table is written as a new version of ``<target>/<name>``; rejected
    rows go to ``<target>/_rejected/<name>``.  A rerun writes new versions and
    leaves everything else alone.  Returns rows read, written and rejected
    per table (``rows_in = rows_out + rows_rejected``).
    """
    counts = []
    for name in names:
        path = table_path(source_root, name)
        check_schema(spark, path, TABLE_SCHEMAS[name])
        raw = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
        kept, rejected = conform_table(raw, name)
        written = lake.write_version(kept, f"{target_root.rstrip('/')}/{name}")
        quarantined = lake.write_version(rejected, f"{target_root.rstrip('/')}/_rejected/{name}")
        rows_out = spark.read.parquet(written).count()
        rows_rejected = spark.read.parquet(quarantined).count()
        rows_in = raw.count()
        counts.append((name, rows_in, rows_out, rows_rejected))
    return spark.createDataFrame(counts, "table_name string, rows_in long, rows_out long, rows_rejected long")


# Header-less comma-separated text: a null is an empty field, empty text is a
# quoted empty field, quotes inside text are doubled, and spaces are kept.
_CSV_COMMON = {"header": "false", "sep": ",", "quote": '"', "escape": '"', "dateFormat": "yyyy-MM-dd"}
# Files stay short, since a file with line breaks inside fields is read by one task.
ROWS_PER_FILE = 1_000_000
CSV_WRITE_OPTIONS = {
    **_CSV_COMMON, "nullValue": "", "emptyValue": '""', "maxRecordsPerFile": str(ROWS_PER_FILE),
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
# On reading, a quoted empty field is first read as a NUL character (which
# text columns never hold) and then turned back into empty text, so that it
# stays distinct from an unquoted empty field, which is a null.
_EMPTY_MARK = "\u0000"
CSV_READ_OPTIONS = {**_CSV_COMMON, "multiLine": "true", "mode": "FAILFAST", "nullValue": "", "emptyValue": _EMPTY_MARK}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as header-less delimited text (see ``CSV_WRITE_OPTIONS``)."""
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD = rf"^{_FIELD}(?:,{_FIELD})*+$"


def csv_read_options(spark: SparkSession, path: str) -> dict[str, str]:
    """``CSV_READ_OPTIONS`` for these files, letting tasks share a file where that is safe.

    Spark can't split a file whose fields may hold line breaks.  So the lines are
    looked through first: when each one is a whole record and all end alike,
    the files are read line by line, and one task never reads more than a split.
    """
    line = F.col("value")
    unsafe = (line.contains('"') & ~line.rlike(_RECORD)) | line.rlike(r"(?s)\r.|^[\x00-\x20]+$")
    found = spark.read.option("lineSep", "\n").text(path).agg(
        F.max(unsafe).alias("unsafe"), F.min(line.endswith("\r")).alias("all_cr"), F.max(line.endswith("\r")).alias("any_cr")
    ).first()
    by_line = not found["unsafe"] and found["all_cr"] == found["any_cr"]
    return CSV_READ_OPTIONS | {"multiLine": "false" if by_line else "true"}


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read header-less delimited text written by :func:`write_csv` with a declared schema."""
    df = spark.read.schema(schema).options(**csv_read_options(spark, path)).csv(path)
    return df.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


EXPORTED_TABLES = [
    "analyzers", "panels", "analytes", "qc_analytes", "employees", "patients", "contacts", "lab_orders", "samples", "customer_tests", "qc_values",
]


def same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Whether two frames hold the same multiset of rows.

    Each row is counted +1 on the left and -1 on the right and the counts are
    summed per distinct row in a single shuffle.  Large tables are dealt over
    more tasks than the session's usual number, so that each keeps its size.
    """
    cols = left.columns
    tagged = left.select(*cols, F.lit(1).alias("_side")).unionByName(right.select(*cols, F.lit(-1).alias("_side")))
    tasks = left.count() // ROWS_PER_FILE
    if tasks > range_count(left):
        tagged = tagged.repartition(tasks, *cols)
    return tagged.groupBy(*cols).agg(F.sum("_side").alias("_net")).filter(F.col("_net") != 0).isEmpty()


def export_tables_csv(spark: SparkSession, root: str, target_root: str, names: Iterable[str] = EXPORTED_TABLES) -> DataFrame:
    """Export each table as header-less CSV in its own folder, then read it back and compare.

    The comparison is an exact multiset check (:func:`same_rows`), so a lost,
    duplicated or altered row fails the export.
    """
    results = []
    for name in names:
        schema = TABLE_SCHEMAS[name]
        df = spark.read.schema(schema).parquet(table_path(root, name))
        out = f"{target_root.rstrip('/')}/{name}"
        write_csv(df, out)
        back = read_csv(spark, out, schema)
        if not same_rows(df, back):
            raise ValueError(f"{name}: the exported text does not read back to the same rows")
        results.append((name, back.count()))
    return spark.createDataFrame(results, "table_name string, rows_written long")


def load_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Bulk-load a header-less CSV of one table, by column position, as its declared types.

    Every field is read as text and then conformed (:func:`conform_types`),
    so loose dates and times load and an unreadable value becomes null for
    validation to report instead of failing the load.
    """
    text_schema = StructType([StructField(f.name, StringType(), True) for f in TABLE_SCHEMAS[name].fields])
    return conform_types(read_csv(spark, path, text_schema), name)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    num_partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Read a database table; with a numeric key it is split into key ranges read in parallel.

    The bounds come from the table's own min and max of the key, so each range
    reads a similar share of rows.  The schema is discovered from the database.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b", properties=props
    ).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=num_partitions,
        properties=props,
    )


def snapshot_database(
    spark: SparkSession,
    url: str,
    tables: dict[str, str | None],
    target_root: str,
    num_partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Copy database tables into the lake with their discovered schemas, split by key ranges.

    ``tables`` maps each table to its numeric key column (or ``None``).  Each is
    written as a new version of ``<target>/<table>``.
    """
    rows = []
    for table, key in tables.items():
        df = read_jdbc(spark, url, table, key, num_partitions, properties)
        path = lake.write_version(df, f"{target_root.rstrip('/')}/{table}")
        rows.append((table, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table_name string, rows_copied long")
