"""Streaming quality control: flag runs on arrival, keep series statistics
current, and evaluate Westgard rules as runs arrive, late ones included.

There is no watermark: a late run always counts, exactly as a full rebuild
would count it.  Deduplication therefore keeps every run id seen in the state
store (a disk-backed RocksDB provider is the right choice at scale); the
aggregation state is one row per series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labspark.functions.stats import flag_range, mean_exact, round_half_up
from labspark.functions.timeofday import conform_time
from labspark.plans.qc import WESTGARD_COLUMNS, series_catalogue, westgard_runs
from labspark.schemas import TABLE_SCHEMAS
from labspark.sources import lake
from labspark.sources.tables import LabTables
from labspark.streaming.feeds import persisted_batch, run_available, stream_table

QC_STREAM_COLUMNS = [
    "qc_value_id", "qc_date", "qc_time", "qc_level", "analyte_name", "qc_value", "units_of_measure", "make", "model", "alert",
]


def _runs_stream(spark, source_dir, file_glob, max_files):
    runs = stream_table(spark, source_dir, "qc_values", file_glob, max_files)
    return runs.withColumn("qc_time", conform_time(F.col("qc_time"))).dropDuplicates(["qc_value_id"])


def stream_qc_report(
    spark: SparkSession, source_dir: str, catalogue_root: str, work_root: str,
    file_glob: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Flag each run against its series' range as it arrives; returns the flagged runs so far.

    A stateless stream-static join against the broadcast series catalogue,
    appended to a Parquet sink (exactly once through the sink's commit log).
    """
    t = LabTables(spark, catalogue_root)
    series = series_catalogue(t.qc_analytes, t.analytes, t.analyzers)
    runs = _runs_stream(spark, source_dir, file_glob, max_files_per_trigger)
    flagged = runs.join(series, "qc_analyte_id", "left").select(
        *[c for c in QC_STREAM_COLUMNS if c != "alert"],
        flag_range(F.col("qc_value"), F.col("qc_range_low"), F.col("qc_range_high")).alias("alert"),
    )
    out = f"{work_root.rstrip('/')}/qc_report"
    writer = flagged.writeStream.format("parquet").outputMode("append").option("path", out)
    run_available(writer, f"{work_root.rstrip('/')}/_checkpoints/qc_report")
    # the declared columns also serve while no run has arrived
    return spark.read.schema(flagged.schema).parquet(out)


def stream_qc_summary(
    spark: SparkSession, source_dir: str, catalogue_root: str, work_root: str,
    file_glob: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running mean and sample SD of each series; returns the latest snapshot.

    The streaming aggregate keeps one (count, sum, moments) row per series;
    each micro-batch writes the complete, catalogue-sized snapshot as a new
    version.
    """
    t = LabTables(spark, catalogue_root)
    series = series_catalogue(t.qc_analytes, t.analytes, t.analyzers)
    stats = _runs_stream(spark, source_dir, file_glob, max_files_per_trigger).groupBy("qc_analyte_id").agg(
        mean_exact("qc_value").alias("_mean"), F.stddev_samp("qc_value").alias("_sd")
    )
    target = f"{work_root.rstrip('/')}/qc_summary"

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        snapshot = batch.join(series, "qc_analyte_id", "inner").select(
            "qc_analyte_id", "qc_level", "analyte_name",
            round_half_up(F.col("_mean"), 1).cast("decimal(18,1)").alias("mean"),
            round_half_up(F.col("_sd"), 1).cast("double").alias("sd"),
            "units_of_measure", "make", "model",
        )
        lake.write_version(snapshot, target)

    writer = stats.writeStream.outputMode("complete").foreachBatch(persisted_batch(write_snapshot))
    run_available(writer, f"{work_root.rstrip('/')}/_checkpoints/qc_summary")
    latest = lake.read_latest(spark, target)
    if latest is None:
        return spark.createDataFrame([], "qc_analyte_id long, qc_level string, analyte_name string, mean decimal(18,1), sd double, units_of_measure string, make string, model string")
    return latest


def stream_westgard(
    spark: SparkSession, source_dir: str, catalogue_root: str, work_root: str,
    file_glob: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Westgard evaluation kept current as runs arrive; returns the latest evaluation.

    Each micro-batch appends its new runs (ids not seen before) and
    re-evaluates the series it touched over their stored history.  Only rows
    that are new or whose evaluation changed are written -- a late run and the
    run after it, whose delta and 2-2s values change -- so a batch's writes follow
    the batch, not the history.
    """
    t = LabTables(spark, catalogue_root)
    runs_dir = f"{work_root.rstrip('/')}/runs"
    target = f"{work_root.rstrip('/')}/westgard"
    run_schema = TABLE_SCHEMAS["qc_values"]
    key = ["qc_analyte_id", "qc_value_id"]
    empty = westgard_runs(t.qc_analytes, spark.createDataFrame([], run_schema), t.analytes).select(*WESTGARD_COLUMNS)
    schema = empty.schema
    stream = stream_table(spark, source_dir, "qc_values", file_glob, max_files_per_trigger)

    def evaluate(batch: DataFrame, batch_id: int) -> None:
        earlier = lake.read_batches(spark, runs_dir, run_schema, before=batch_id)
        fresh = batch.withColumn("qc_time", conform_time(F.col("qc_time"))).dropDuplicates(["qc_value_id"]).join(
            earlier.select("qc_value_id"), "qc_value_id", "left_anti"
        )
        lake.append_batch(fresh.select(*run_schema.fieldNames()), runs_dir, batch_id)
        stored = lake.read_batches(spark, runs_dir, run_schema, before=batch_id + 1)
        touched = fresh.select("qc_analyte_id").distinct()
        history = stored.join(touched, "qc_analyte_id", "left_semi")
        evaluated = westgard_runs(t.qc_analytes, history, t.analytes).select(*WESTGARD_COLUMNS)
        previous = lake.read_changes(spark, target, schema, key, before=batch_id, keys=evaluated)
        lake.append_changes(evaluated.exceptAll(previous), target, batch_id)

    writer = stream.writeStream.foreachBatch(persisted_batch(evaluate))
    run_available(writer, f"{work_root.rstrip('/')}/_checkpoints/westgard")
    return lake.read_changes(spark, target, schema, key)
