"""Several tables that change together: written apart, visible at once.

A set is a folder with one sub-folder per generation.  All tables of a
generation are written first; then an empty ``_COMMITTED`` file makes them
valid together.  Readers take the newest committed generation, so they never see
some tables from before a change and others from after it, and a job that stops
half-way leaves the set as it was.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

_MARK = "_COMMITTED"


def _children(spark: SparkSession, root: str) -> list[tuple[int, object]]:
    """(generation, folder) of every generation, finished or not, oldest first."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = [(s.getPath().getName(), s.getPath()) for s in fs.listStatus(path)]
    return sorted((int(name[1:]), folder) for name, folder in names if name[:1] == "g" and name[1:].isdigit())


def newest_set(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest committed generation, or ``None``."""
    fs = spark._jvm.org.apache.hadoop.fs.Path(root).getFileSystem(spark._jsc.hadoopConfiguration())
    for _, folder in reversed(_children(spark, root)):
        if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(folder, _MARK)):
            return folder.toString()
    return None


def write_set(spark: SparkSession, root: str, tables: Mapping[str, DataFrame]) -> str:
    """Write ``tables`` as the next generation and commit them together; returns its folder."""
    number = max((n for n, _ in _children(spark, root)), default=0) + 1
    folder = f"{root.rstrip('/')}/g{number:08d}"
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{name}.parquet")
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{_MARK}")
    mark.getFileSystem(spark._jsc.hadoopConfiguration()).create(mark, False).close()
    return folder
