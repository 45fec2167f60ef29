"""Bulk loading of header-less delimited text into typed tables, with rows that don't fit set aside."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from labspark.functions.timeofday import normalize_time
from labspark.schemas import TABLE_SCHEMAS, TIME_COLUMNS
from labspark.sources import lake
from labspark.sources.files import CSV_READ_OPTIONS, EXPORTED_TABLES, csv_read_options

_LINE = "_line"
#: How the reader marks a quoted empty field, which must not become a null.
_QUOTED_EMPTY = CSV_READ_OPTIONS["emptyValue"]


def _read_fields(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Every field as text, by position; ``_line`` holds the text of rows with a wrong number of fields."""
    fields = [StructField(f.name, StringType(), True) for f in TABLE_SCHEMAS[name].fields]
    options = csv_read_options(spark, path) | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _LINE}
    return spark.read.schema(StructType([*fields, StructField(_LINE, StringType(), True)])).options(**options).csv(path)


def _typed(name: str, field: StructField) -> Column:
    text = F.col(field.name)
    if field.name == TIME_COLUMNS.get(name):
        return normalize_time(text)
    if isinstance(field.dataType, StringType):
        return F.when(text == _QUOTED_EMPTY, "").otherwise(text)
    if isinstance(field.dataType, DateType):
        return F.try_to_date(text, "yyyy-M-d")
    return text.try_cast(field.dataType)


def convert_fields(fields: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """(typed rows, rejected rows) of one table's text fields.

    Dates may be padded or not, times H:mm or H:mm:ss; an empty field is null
    and a quoted empty one is empty text.  A row is rejected for a wrong number
    of fields or for a value that doesn't convert; ``reason`` names the fault and
    the fields stay as they were read.
    """
    schema = TABLE_SCHEMAS[name]
    unread = [F.when(F.col(f.name).isNotNull() & _typed(name, f).isNull(), f"cannot convert {f.name}") for f in schema.fields]
    reason = F.coalesce(F.when(F.col(_LINE).isNotNull(), "wrong number of fields"), *unread)
    judged = fields.withColumn("reason", reason)
    loaded = judged.where("reason is null").select(*[_typed(name, f).cast(f.dataType).alias(f.name) for f in schema.fields])
    as_read = [F.when(F.col(f.name) != _QUOTED_EMPTY, F.col(f.name)).otherwise(F.when(F.col(f.name).isNotNull(), "")).alias(f.name) for f in schema.fields]
    return loaded, judged.where("reason is not null").select("reason", F.col(_LINE).alias("line"), *as_read)


def load_csv_tables(spark: SparkSession, source_root: str, target_root: str, names: Iterable[str] = EXPORTED_TABLES) -> DataFrame:
    """Load ``<source>/<table>`` text folders as new versions of ``<target>/<table>``.

    Rejected rows go to ``<target>/_rejected/<table>``.  Returns per table the
    rows read, loaded and rejected, and all nulls loaded.  A table whose loaded
    and rejected rows don't add up to the rows read raises an error.
    """
    counts = []
    for name in names:
        fields = _read_fields(spark, f"{source_root.rstrip('/')}/{name}", name)
        loaded, rejected = convert_fields(fields, name)
        kept = spark.read.schema(TABLE_SCHEMAS[name]).parquet(lake.write_version(loaded, f"{target_root.rstrip('/')}/{name}"))
        aside = spark.read.parquet(lake.write_version(rejected, f"{target_root.rstrip('/')}/_rejected/{name}"))
        nulls = reduce(Column.__add__, [F.col(c).isNull().cast("long") for c in kept.columns])
        n_loaded, n_nulls = kept.agg(F.count(F.lit(1)), F.coalesce(F.sum(nulls), F.lit(0))).first()
        # all columns are needed to find rows with a wrong number of fields, so the rows are counted with them
        n_read, n_rejected = fields.select(F.hash(*fields.columns).alias("h")).agg(F.count(F.lit(1))).first()[0], aside.count()
        if n_read != n_loaded + n_rejected:
            raise ValueError(f"{name}: {n_read} rows read, but {n_loaded} loaded and {n_rejected} rejected")
        counts.append((name, n_read, n_loaded, n_rejected, n_nulls))
    return spark.createDataFrame(counts, "table_name string, rows_in long, rows_loaded long, rows_rejected long, nulls long")
