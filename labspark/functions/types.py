"""Conforming text fields to the declared column types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from labspark.functions.timeofday import conform_time
from labspark.schemas import TABLE_SCHEMAS, TIME_COLUMNS


def conform_types(df: DataFrame, name: str) -> DataFrame:
    """Cast every column to the table's declared type, reading loose text.

    Dates may be written ``yyyy-M-d`` (``1950-3-7``), times ``H:mm`` (``7:10``).
    A value that cannot be read becomes null instead of failing the job
    (``try_cast``), so a validation job can report it; empty text is null for
    every non-text column.
    """
    cols = []
    for field in TABLE_SCHEMAS[name].fields:
        c = F.col(field.name)
        if field.name == TIME_COLUMNS.get(name):
            cols.append(conform_time(c.cast("string")).alias(field.name))
        elif isinstance(field.dataType, StringType):
            cols.append(c.cast("string").alias(field.name))
        elif isinstance(field.dataType, DateType):
            text = F.trim(c.cast("string"))
            cols.append(F.try_to_date(text, "yyyy-M-d").alias(field.name))
        else:
            text = F.nullif(F.trim(c.cast("string")), F.lit(""))
            cols.append(text.try_cast(field.dataType).alias(field.name))
    return df.select(*cols)
