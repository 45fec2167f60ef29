"""Each stream, drained over several micro-batches and a restart, equals its batch job.

The fed table is split into several files.  Half of them are drained first;
the rest then arrive and the same job is started again on the same
checkpoint, as after a stop.  Rows of the split arrive out of order, so late
rows and copies falling into different batches are covered.
"""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from labspark.plans import billing, qc
from labspark.sources.tables import LabTables
from labspark.streaming import orders as stream_orders
from labspark.streaming import qc as stream_qc

PARTS = 4


def _split(root: str, table: str, key: str) -> list[str]:
    """Write the table as PARTS files, assigning rows by a hash of ``key``, and return their paths."""
    data = pq.read_table(os.path.join(root, f"{table}.parquet"))
    keys = data.column(key).to_pylist()
    folder = tempfile.mkdtemp(prefix="run-split-", dir="/tmp")
    paths = []
    for part in range(PARTS):
        idx = [i for i, k in enumerate(keys) if (k * 2654435761) % PARTS == part]
        path = os.path.join(folder, f"{table}-{part}.parquet")
        pq.write_table(data.take(idx), path)
        paths.append(path)
    return paths


def _drain_twice(run, root: str, table: str, key: str, **kwargs):
    """Run the stream on the first half of the files, then again after the rest arrive."""
    parts = _split(root, table, key)
    source = tempfile.mkdtemp(prefix="run-source-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="run-work-", dir="/tmp")
    for p in parts[: PARTS // 2]:
        shutil.copy(p, os.path.join(source, os.path.basename(p)))
    run(source=source, work=work, **kwargs)
    for p in parts[PARTS // 2:]:
        shutil.copy(p, os.path.join(source, os.path.basename(p)))
    return run(source=source, work=work, **kwargs)


def _same(left, right, key: list[str]) -> None:
    cols = right.columns
    lrows = sorted((tuple(r) for r in left.select(*cols).collect()), key=lambda r: tuple(str(x) for x in r))
    rrows = sorted((tuple(r) for r in right.select(*cols).collect()), key=lambda r: tuple(str(x) for x in r))
    assert len(lrows) == len(rrows)
    assert lrows == rrows


@pytest.fixture(params=["small", "odd"])
def root(request, small_root, odd_root):
    return small_root if request.param == "small" else odd_root


def test_stream_qc_report_equals_batch(spark, root):
    got = _drain_twice(
        lambda source, work: stream_qc.stream_qc_report(spark, source, root, work, max_files_per_trigger=1),
        root, "qc_values", "qc_value_id",
    )
    t = LabTables(spark, root)
    want = qc.qc_report(t.qc_analytes, t.qc_values, t.analytes, t.analyzers).filter(F.col("qc_date").isNotNull())
    assert got.count() == got.select("qc_value_id").distinct().count() == t.qc_values.select("qc_value_id").distinct().count()
    _same(got.drop("qc_value_id"), want.drop("unique_id"), [])


def test_a_stream_reads_a_table_kept_as_a_folder(spark, small_root):
    source = tempfile.mkdtemp(prefix="run-source-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="run-work-", dir="/tmp")

    def run():
        return stream_qc.stream_qc_report(spark, source, small_root, work, file_glob="qc_values.parquet")

    assert run().count() == 0  # nothing has arrived yet
    spark.read.parquet(os.path.join(small_root, "qc_values.parquet")).repartition(3).write.parquet(f"{source}/qc_values.parquet")
    t = LabTables(spark, small_root)
    want = qc.qc_report(t.qc_analytes, t.qc_values, t.analytes, t.analyzers).filter(F.col("qc_date").isNotNull())
    _same(run().drop("qc_value_id"), want.drop("unique_id"), [])


def test_stream_qc_summary_equals_batch(spark, root):
    got = _drain_twice(
        lambda source, work: stream_qc.stream_qc_summary(spark, source, root, work, max_files_per_trigger=1),
        root, "qc_values", "qc_value_id",
    )
    t = LabTables(spark, root)
    _same(got, qc.qc_summary(t.qc_analytes, t.qc_values, t.analytes, t.analyzers).drop("unique_id"), [])


def test_stream_westgard_equals_batch(spark, root):
    got = _drain_twice(
        lambda source, work: stream_qc.stream_westgard(spark, source, root, work, max_files_per_trigger=1),
        root, "qc_values", "qc_value_id",
    )
    t = LabTables(spark, root)
    want = qc.westgard_report(t.qc_analytes, t.qc_values, t.analytes).filter(F.col("qc_value_id").isNotNull())
    _same(got, want, [])


def test_stream_charge_totals_equals_batch(spark, root):
    got = _drain_twice(
        lambda source, work: stream_orders.stream_charge_totals(spark, source, root, work, max_files_per_trigger=1),
        root, "lab_orders", "order_id",
    )
    t = LabTables(spark, root)
    _same(got, billing.charge_totals(t.lab_orders, t.panels, t.patients), [])
