"""Quality-control reports: run flags, summaries, Levey-Jennings and Westgard rules.

A control *series* is one analyte at one level (a row of ``qc_analytes``); a
*run* is one measurement of a control sample (a row of ``qc_values``).  The
series catalogue has a fixed size and is broadcast; runs grow with time and
are only ever shuffled on evenly spread keys (run id, or a global position).
"""

from __future__ import annotations

import itertools

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labspark.functions.dates import check_period, in_list, in_period, month_start
from labspark.functions import westgard as wg
from labspark.functions.stats import dec, flag_range, mean_double, mean_exact, round_half_even, round_half_up
from labspark.functions.timeofday import time_seconds
from labspark.operators.current import distinct_runs
from labspark.operators.numbering import number_rows, number_small, reliable_checkpoint, with_previous
from labspark.sources.tables import LabTables

# Control levels proposed from an analyte's target mean: level -> factor.
QC_LEVEL_FACTORS = [("1", "0.8"), ("2", "1.0"), ("3", "1.2")]
QC_RANGE_LOW_FACTOR = "0.9"
QC_RANGE_HIGH_FACTOR = "1.1"


def series_catalogue(qc_analytes: DataFrame, analytes: DataFrame, analyzers: DataFrame) -> DataFrame:
    """Each series with its analyte name and units and the instrument running it.

    Built from three fixed-size catalogues, so the result is broadcast.
    """
    names = analytes.select("analyte_id", "analyte_name", "units_of_measure")
    instruments = analyzers.select("serial_id", "make", "model")
    series = (
        qc_analytes.select(
            "qc_analyte_id", "analyte_id", "serial_id", "qc_level", "qc_range_low", "qc_mean", "qc_range_high"
        )
        .join(F.broadcast(names), "analyte_id", "left")
        .join(F.broadcast(instruments), "serial_id", "left")
    )
    return F.broadcast(series)


def runs_with_series(qc_values: DataFrame, series: DataFrame) -> DataFrame:
    """Distinct runs joined to their series; a run of an unknown series keeps null series fields."""
    return distinct_runs(qc_values).join(series, "qc_analyte_id", "left")


def series_without_runs(qc_values: DataFrame, series: DataFrame) -> DataFrame:
    """Series that have no run yet.

    The distinct series ids of the runs are aggregated first (at most one row
    per series and partition), so the anti-join only ever sees small inputs.
    """
    seen = qc_values.select("qc_analyte_id").distinct()
    return series.join(seen, "qc_analyte_id", "left_anti")


# --------------------------------------------------------------------------- reports


def qc_report(qc_analytes, qc_values, analytes, analyzers) -> DataFrame:
    """Every run flagged against its series' assigned range, plus empty series.

    ``alert`` is High above ``qc_range_high``, Low below ``qc_range_low`` and
    Normal otherwise (bounds and nulls included), compared exactly.  Rows are
    numbered by level, analyte name and run id (nulls last).
    """
    series = series_catalogue(qc_analytes, analytes, analyzers)
    cols = ["qc_value_id", "qc_date", "qc_time", "qc_level", "analyte_name", "qc_value", "units_of_measure", "make", "model"]
    runs = runs_with_series(qc_values, series).select(
        *cols, flag_range(F.col("qc_value"), F.col("qc_range_low"), F.col("qc_range_high")).alias("alert")
    )
    empty = series_without_runs(qc_values, series).select(
        F.lit(None).cast("long").alias("qc_value_id"),
        F.lit(None).cast("date").alias("qc_date"),
        F.lit(None).cast("string").alias("qc_time"),
        "qc_level",
        "analyte_name",
        F.lit(None).cast("decimal(18,4)").alias("qc_value"),
        "units_of_measure",
        "make",
        "model",
        F.lit("Normal").alias("alert"),
    )
    report = number_rows(runs.unionByName(empty), ["qc_level", "analyte_name", "qc_value_id"])
    return report.select(
        "unique_id", "qc_date", "qc_time", "qc_level", "analyte_name", "qc_value", "units_of_measure", "make", "model", "alert"
    )


def qc_runs(qc_analytes, qc_values, analytes, analyzers, start=None, end=None, analyte_names=None) -> DataFrame:
    """The flagged runs of chosen analytes within an inclusive period, numbered as in the whole :func:`qc_report`.

    ``None`` selects all analytes, an empty list none.  A start after the end is an error.
    """
    check_period(start, end)
    report = qc_report(qc_analytes, qc_values, analytes, analyzers)
    dated = F.col("qc_date").isNotNull() & in_period(F.col("qc_date"), start, end)
    return report.filter(dated & in_list(F.col("analyte_name"), analyte_names))


def qc_summary(qc_analytes, qc_values, analytes, analyzers) -> DataFrame:
    """All-time mean and sample SD of each series with runs, rounded half away from zero to 1 place.

    The runs are aggregated per series before any join, so the shuffle carries
    one partial row per series and partition.
    """
    series = series_catalogue(qc_analytes, analytes, analyzers)
    stats = distinct_runs(qc_values).groupBy("qc_analyte_id").agg(
        mean_exact("qc_value").alias("_mean"), F.stddev_samp("qc_value").alias("_sd")
    )
    joined = stats.join(series, "qc_analyte_id", "inner").select(
        "qc_analyte_id",
        "qc_level",
        "analyte_name",
        round_half_up(F.col("_mean"), 1).cast("decimal(18,1)").alias("mean"),
        round_half_up(F.col("_sd"), 1).cast("double").alias("sd"),
        "units_of_measure",
        "make",
        "model",
    )
    # One row per series: bounded by the series catalogue.
    return number_small(joined, ["qc_level", "analyte_name", "qc_analyte_id"]).select(
        "unique_id", "qc_analyte_id", "qc_level", "analyte_name", "mean", "sd", "units_of_measure", "make", "model"
    )


def _period_runs(qc_analytes, qc_values, analytes, start, end, analyte_names) -> DataFrame:
    check_period(start, end)
    series = F.broadcast(
        qc_analytes.select("qc_analyte_id", "analyte_id", "qc_level").join(
            F.broadcast(analytes.select("analyte_id", "analyte_name")), "analyte_id", "left"
        )
    )
    runs = qc_values.filter(in_period(F.col("qc_date"), start, end))
    return distinct_runs(runs).join(series, "qc_analyte_id", "inner").filter(
        in_list(F.col("analyte_name"), analyte_names)
    )


def qc_cumulative(qc_analytes, qc_values, analytes, start=None, end=None, analyte_names=None) -> DataFrame:
    """Mean and sample SD of runs per analyte and level within a period, rounded half to even to 1 place."""
    runs = _period_runs(qc_analytes, qc_values, analytes, start, end, analyte_names)
    return runs.groupBy("analyte_name", "qc_level").agg(
        round_half_even(mean_exact("qc_value"), 1).cast("double").alias("mean"),
        round_half_even(F.stddev_samp("qc_value"), 1).cast("double").alias("std"),
    )


def levey_jennings(qc_analytes, qc_values, analytes, start=None, end=None, analyte_names=None, k: int = 2) -> DataFrame:
    """Chart data: every run in the period with its group's observed mean and mean +/- k SD.

    Groups are analyte name and level; their statistics (one row per group,
    bounded by the series catalogue) are broadcast back to the runs.
    """
    runs = _period_runs(qc_analytes, qc_values, analytes, start, end, analyte_names)
    stats = runs.groupBy("analyte_name", "qc_level").agg(
        mean_double("qc_value").alias("mean"), F.stddev_samp("qc_value").alias("_sd")
    )
    out = runs.join(F.broadcast(stats), ["analyte_name", "qc_level"], "inner")
    return out.select(
        "qc_value_id",
        "analyte_name",
        "qc_level",
        "qc_date",
        "qc_value",
        "mean",
        (F.col("mean") - F.lit(float(k)) * F.col("_sd")).alias("lower_limit"),
        (F.col("mean") + F.lit(float(k)) * F.col("_sd")).alias("upper_limit"),
    )


def runs_with_deviation(qc_analytes, qc_values, analytes=None) -> DataFrame:
    """Distinct runs with their series, the deviation ``_d``, the width ``_w`` (two ``one_sd``) and ``_secs`` of the day.

    Without ``analytes`` the analyte's name is left out.  A run of an unknown
    series keeps null series fields.
    """
    series = qc_analytes.select("qc_analyte_id", "analyte_id", "serial_id", "qc_level", "qc_mean", "qc_range_low")
    if analytes is not None:
        series = series.join(F.broadcast(analytes.select("analyte_id", "analyte_name")), "analyte_id", "left")
    else:
        series = series.withColumn("analyte_name", F.lit(None).cast("string"))
    return distinct_runs(qc_values).join(F.broadcast(series), "qc_analyte_id", "left").select(
        "*",
        wg.deviation(F.col("qc_value"), F.col("qc_mean")).alias("_d"),
        wg.width(F.col("qc_range_low"), F.col("qc_mean")).alias("_w"),
        time_seconds(F.col("qc_time")).alias("_secs"),
    )


#: The order of a series' runs: by date, time of day and run id.
RUN_ORDER = ["qc_date", "_secs", "qc_value_id"]


def westgard_runs(qc_analytes, qc_values, analytes=None) -> DataFrame:
    """Every run evaluated against the four Westgard-style rules, with series columns.

    ``one_sd`` is half the distance from the assigned mean to the *low* end of
    the range (also when the range is asymmetric).  ``d`` is the deviation from
    the assigned mean.  Rules are decided on ``d`` in exact decimals; the SDI is
    only for display:

    * 1-2s: abs(d) > 2 one_sd
    * 1-3s: abs(d) > 3 one_sd
    * 2-2s: this run and the previous one both strictly between 2 and 3 one_sd on the same side
    * R-4s: abs(previous d - d) > 4 one_sd

    The previous run is the one before in the series ordered by date, time of
    day and run id.  ``delta_sdi`` is previous SDI minus this SDI, 0 on a
    series' first run.
    """
    runs = runs_with_deviation(qc_analytes, qc_values, analytes).withColumn("sdi", wg.sdi(F.col("_d"), F.col("_w")))
    runs = with_previous(
        runs,
        ["qc_analyte_id"],
        RUN_ORDER,
        ["qc_value_id", "_d", "sdi"],
    )
    d, w, pd = F.col("_d"), F.col("_w"), F.col("prev__d")
    return runs.select(
        "qc_value_id",
        "qc_analyte_id",
        "analyte_id",
        "serial_id",
        "qc_level",
        "qc_date",
        "qc_time",
        "analyte_name",
        "qc_value",
        "qc_mean",
        wg.one_sd(w).alias("one_sd"),
        "sdi",
        wg.delta_sdi(F.col("prev_sdi"), F.col("sdi"), F.col("prev_qc_value_id").isNotNull()).alias("delta_sdi"),
        wg.rule_1_2s(d, w).alias("rule_1_2s"),
        wg.rule_2_2s(d, pd, w).alias("rule_2_2s"),
        wg.rule_1_3s(d, w).alias("rule_1_3s"),
        wg.rule_r_4s(d, pd, w).alias("rule_r_4s"),
    )


WESTGARD_COLUMNS = [
    "qc_value_id",
    "qc_analyte_id",
    "qc_level",
    "qc_date",
    "qc_time",
    "analyte_name",
    "qc_value",
    "qc_mean",
    "one_sd",
    "sdi",
    "delta_sdi",
    "rule_1_2s",
    "rule_2_2s",
    "rule_1_3s",
    "rule_r_4s",
]


def westgard_report(qc_analytes, qc_values, analytes, analyte_names=None) -> DataFrame:
    """Westgard evaluation of every run over its series' whole history, plus empty series.

    The analyte filter, when given, applies after the rules, so a series'
    history is never cut short.  A series without runs gives one row whose run
    fields are null and whose rules are OK.
    """
    evaluated = westgard_runs(qc_analytes, qc_values, analytes).select(*WESTGARD_COLUMNS)
    series = qc_analytes.select("qc_analyte_id", "analyte_id", "qc_level", "qc_mean", "qc_range_low").join(
        F.broadcast(analytes.select("analyte_id", "analyte_name")), "analyte_id", "left"
    )
    empty = series_without_runs(qc_values, F.broadcast(series)).select(
        F.lit(None).cast("long").alias("qc_value_id"),
        "qc_analyte_id",
        "qc_level",
        F.lit(None).cast("date").alias("qc_date"),
        F.lit(None).cast("string").alias("qc_time"),
        "analyte_name",
        F.lit(None).cast("decimal(18,4)").alias("qc_value"),
        "qc_mean",
        wg.one_sd(wg.width(F.col("qc_range_low"), F.col("qc_mean"))).alias("one_sd"),
        F.lit(None).cast("double").alias("sdi"),
        F.lit(None).cast("double").alias("delta_sdi"),
        *[F.lit("OK").alias(r) for r in ["rule_1_2s", "rule_2_2s", "rule_1_3s", "rule_r_4s"]],
    )
    out = evaluated.unionByName(empty)
    return out.filter(in_list(F.col("analyte_name"), analyte_names))


def westgard_series_summary(qc_analytes, qc_values, analytes) -> DataFrame:
    """Per control series: runs, violations of each rule, runs with any violation, and the last run date.

    A review summary of :func:`westgard_runs` over each series' whole
    history.  The counts are partial aggregates per series, so a series with
    a very long history adds one partial row per task.
    """
    runs = westgard_runs(qc_analytes, qc_values, analytes)
    rules = ["rule_1_2s", "rule_2_2s", "rule_1_3s", "rule_r_4s"]

    def hits(rule: str):
        return F.sum(F.when(F.col(rule) == "VIOLATION", 1).otherwise(0)).cast("long")

    flagged = F.array_contains(F.array(*rules), F.lit("VIOLATION"))
    return runs.groupBy("qc_analyte_id", "qc_level", "analyte_name").agg(
        F.count(F.lit(1)).alias("n_runs"),
        *[hits(r).alias(f"n_{r[5:]}") for r in rules],
        F.sum(F.when(flagged, 1).otherwise(0)).cast("long").alias("n_flagged"),
        F.max("qc_date").alias("last_run"),
    )


def derive_qc_targets(analytes: DataFrame) -> DataFrame:
    """Propose three control levels per analyte at 0.8, 1.0 and 1.2 times its target mean.

    Ranges are +/-10% of the rounded level mean; all values exact and rounded
    half away from zero to one place.
    """
    levels = F.array(*[F.struct(F.lit(lv).alias("qc_level"), dec(f).alias("f")) for lv, f in QC_LEVEL_FACTORS])
    expanded = analytes.select("analyte_id", "analyte_mean", F.explode(levels).alias("lv"))
    qc_mean = F.round(F.col("analyte_mean") * F.col("lv.f"), 1)
    with_mean = expanded.select("analyte_id", F.col("lv.qc_level").alias("qc_level"), qc_mean.alias("qc_mean"))
    return with_mean.select(
        "analyte_id",
        "qc_level",
        F.round(F.col("qc_mean") * dec(QC_RANGE_LOW_FACTOR), 1).cast("decimal(18,1)").alias("qc_range_low"),
        F.col("qc_mean").cast("decimal(18,1)").alias("qc_mean"),
        F.round(F.col("qc_mean") * dec(QC_RANGE_HIGH_FACTOR), 1).cast("decimal(18,1)").alias("qc_range_high"),
    )


def derive_analyte_sd(analytes: DataFrame, cv: str | Decimal = "0.01") -> DataFrame:
    """Propose each analyte's target SD as ``cv`` times its target mean, rounded to 2 places."""
    return analytes.select(
        "analyte_id", F.round(F.col("analyte_mean") * dec(str(cv)), 2).cast("decimal(18,2)").alias("analyte_sd")
    )


def qc_monthly_stats(qc_analytes, qc_values) -> DataFrame:
    """Monthly imprecision (CV %) and bias (%) of each series against its assigned mean. Unrounded."""
    stats = (
        distinct_runs(qc_values)
        .withColumn("month", month_start(F.col("qc_date")))
        .groupBy("qc_analyte_id", "month")
        .agg(
            F.count(F.lit(1)).alias("n_runs"),
            F.sum("qc_value").alias("_sum"),
            mean_double("qc_value").alias("mean"),
            F.stddev_samp("qc_value").alias("sd"),
        )
    )
    series = F.broadcast(qc_analytes.select("qc_analyte_id", "qc_mean"))
    joined = stats.join(series, "qc_analyte_id", "inner")
    # bias from the exact difference sum - n * assigned mean, divided once in doubles
    target = F.col("n_runs").cast("decimal(20,0)") * F.col("qc_mean")
    return joined.select(
        "qc_analyte_id",
        "month",
        "n_runs",
        "mean",
        "sd",
        (F.lit(100.0) * F.col("sd") / F.col("mean")).alias("cv_pct"),
        (F.lit(100.0) * (F.col("_sum") - target).cast("double") / target.cast("double")).alias("bias_pct"),
    )


def qc_violation_rates(qc_analytes, qc_values, analytes, analyzers) -> DataFrame:
    """Share of runs breaking any Westgard rule, per instrument and month."""
    runs = westgard_runs(qc_analytes, qc_values, analytes)
    flagged = F.array_contains(
        F.array("rule_1_2s", "rule_2_2s", "rule_1_3s", "rule_r_4s"), F.lit("VIOLATION")
    )
    agg = (
        runs.where("serial_id is not null")
        .withColumn("month", month_start(F.col("qc_date")))
        .groupBy("serial_id", "month")
        .agg(
            F.count(F.lit(1)).alias("n_runs"),
            F.sum(F.when(flagged, 1).otherwise(0)).cast("long").alias("n_flagged"),
            F.sum(F.when(F.col("rule_1_3s") == "VIOLATION", 1).otherwise(0)).cast("long").alias("n_1_3s"),
        )
    )
    out = agg.join(F.broadcast(analyzers.select("serial_id", "make", "model")), "serial_id", "left")
    return out.select(
        "serial_id", "month", "make", "model", "n_runs", "n_flagged", "n_1_3s",
        (F.col("n_flagged") / F.col("n_runs")).cast("double").alias("rate"),
    )


def qc_robust_limits(qc_values: DataFrame, k: int = 3) -> DataFrame:
    """Re-establish each series' mean and SD by repeatedly excluding runs beyond k SD.

    Each pass computes mean and sample SD over the runs still kept, then drops
    every kept run with abs(value - mean) > k SD; a series stops when the SD is
    null or 0 or nothing was dropped.  A run is kept after pass i exactly when
    it lies within the limits of every pass so far, so the only state carried
    between passes is the list of (mean, SD) per series.  That state has one
    row per control series -- bounded by the series catalogue, not by the
    runs -- and is held on the driver and broadcast into each pass, which is a
    single partially aggregated scan of the (checkpointed) runs.
    """
    spark = qc_values.sparkSession
    runs = reliable_checkpoint(
        distinct_runs(qc_values).select("qc_analyte_id", F.col("qc_value").cast("double").alias("v"), "qc_value")
    )
    n_runs = {r["qc_analyte_id"]: r["n"] for r in runs.groupBy("qc_analyte_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    limits: dict[int, list[tuple[float, float]]] = {sid: [] for sid in n_runs}
    last_n: dict[int, int | None] = {sid: None for sid in n_runs}
    done: dict[int, tuple] = {}
    state_schema = "qc_analyte_id long, limits array<struct<m:double,s:double>>"
    kk = float(k)
    for iteration in itertools.count(1):
        active = [(sid, [{"m": m, "s": sd} for m, sd in limits[sid]]) for sid in n_runs if sid not in done]
        if not active:
            break
        state = F.broadcast(spark.createDataFrame(active, state_schema))
        kept = runs.join(state, "qc_analyte_id").filter(
            F.forall("limits", lambda h: F.abs(F.col("v") - h["m"]) <= F.lit(kk) * h["s"])
        )
        stats = {
            r["qc_analyte_id"]: (r["n"], r["m"], r["s"])
            for r in kept.groupBy("qc_analyte_id")
            .agg(F.count(F.lit(1)).alias("n"), mean_double("qc_value").alias("m"), F.stddev_samp("qc_value").alias("s"))
            .collect()
        }
        for sid, _ in active:
            n, m, sd = stats.get(sid, (0, None, None))
            if last_n[sid] is not None and n == last_n[sid]:
                pm, ps = limits[sid][-1]
                done[sid] = (n, pm, ps, iteration - 1)
            elif sd is None or sd == 0:
                done[sid] = (n, m, sd, iteration)
            else:
                limits[sid].append((m, sd))
                last_n[sid] = n
    else:
        raise RuntimeError("robust limits did not converge")
    rows = [(sid, n_runs[sid], *done[sid]) for sid in n_runs]
    return spark.createDataFrame(rows, "qc_analyte_id long, n_runs long, n_kept long, mean double, sd double, iterations int")


# --------------------------------------------------------------------------- jobs over a table root

DEFAULT_CUMULATIVE_PERIOD = (dt.date(2024, 6, 1), dt.date(2024, 8, 31))
DEFAULT_LOOKUP_PERIOD = (dt.date(2024, 7, 1), dt.date(2024, 12, 31))
DEFAULT_LOOKUP_ANALYTES: Sequence[str] = ("SODIUM", "GLUCOSE", "HEMATOCRIT")
DEFAULT_CHART_PERIOD = (dt.date(2025, 1, 1), dt.date(2025, 3, 31))
DEFAULT_CHART_ANALYTES: Sequence[str] = ("SODIUM", "POTASSIUM")


def qc_report_job(spark: SparkSession, root: str) -> DataFrame:
    t = LabTables(spark, root)
    return qc_report(t.qc_analytes, t.qc_values, t.analytes, t.analyzers)


def qc_runs_job(spark: SparkSession, root: str, start=DEFAULT_LOOKUP_PERIOD[0], end=DEFAULT_LOOKUP_PERIOD[1], analyte_names=DEFAULT_LOOKUP_ANALYTES) -> DataFrame:
    t = LabTables(spark, root)
    return qc_runs(t.qc_analytes, t.qc_values, t.analytes, t.analyzers, start, end, analyte_names)


def qc_summary_job(spark: SparkSession, root: str) -> DataFrame:
    t = LabTables(spark, root)
    return qc_summary(t.qc_analytes, t.qc_values, t.analytes, t.analyzers)


def qc_cumulative_job(spark: SparkSession, root: str, start=DEFAULT_CUMULATIVE_PERIOD[0], end=DEFAULT_CUMULATIVE_PERIOD[1], analyte_names=None) -> DataFrame:
    t = LabTables(spark, root)
    return qc_cumulative(t.qc_analytes, t.qc_values, t.analytes, start, end, analyte_names)


def levey_jennings_job(spark: SparkSession, root: str, start=DEFAULT_CHART_PERIOD[0], end=DEFAULT_CHART_PERIOD[1], analyte_names=DEFAULT_CHART_ANALYTES) -> DataFrame:
    t = LabTables(spark, root)
    return levey_jennings(t.qc_analytes, t.qc_values, t.analytes, start, end, analyte_names)


def westgard_report_job(spark: SparkSession, root: str) -> DataFrame:
    t = LabTables(spark, root)
    return westgard_report(t.qc_analytes, t.qc_values, t.analytes)


def derive_qc_targets_job(spark: SparkSession, root: str) -> DataFrame:
    return derive_qc_targets(LabTables(spark, root).analytes)


def derive_analyte_sd_job(spark: SparkSession, root: str) -> DataFrame:
    return derive_analyte_sd(LabTables(spark, root).analytes)


def westgard_series_summary_job(spark: SparkSession, root: str) -> DataFrame:
    t = LabTables(spark, root)
    return westgard_series_summary(t.qc_analytes, t.qc_values, t.analytes)


def qc_monthly_stats_job(spark: SparkSession, root: str) -> DataFrame:
    t = LabTables(spark, root)
    return qc_monthly_stats(t.qc_analytes, t.qc_values)


def qc_violation_rates_job(spark: SparkSession, root: str) -> DataFrame:
    t = LabTables(spark, root)
    return qc_violation_rates(t.qc_analytes, t.qc_values, t.analytes, t.analyzers)


def qc_robust_limits_job(spark: SparkSession, root: str) -> DataFrame:
    return qc_robust_limits(LabTables(spark, root).qc_values)
