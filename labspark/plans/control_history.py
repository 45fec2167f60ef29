"""What the history of the control runs says: lasting shifts, and results measured while a rule was broken.

Both look back from a row to the latest event before it.  Rows are numbered
once in (series or analyte, time) order and looked back on in equal blocks of
positions, so the few dozen series never become a few dozen tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labspark.functions.stats import violation
from labspark.functions.timeofday import epoch_seconds
from labspark.operators.current import current_tests
from labspark.operators.numbering import carry_forward, number_rows
from labspark.plans.qc import RUN_ORDER, runs_with_deviation, westgard_runs
from labspark.sources.tables import LabTables


def qc_westgard_multirule(qc_analytes, qc_values, analytes) -> DataFrame:
    """The 4-1s and 10x rules over each series' whole history, one row per run.

    * 4-1s: this run and the three before it all deviate by more than one SD to the same side
    * 10x: this run and the nine before it all lie on the same side of the mean

    A streak's length is the distance to the last run that is not part of it, so
    runs that continue a streak are flagged too.  Comparisons are exact, and a
    run on the limit ends a streak.  Runs of an unknown series are OK.
    """
    runs = number_rows(runs_with_deviation(qc_analytes, qc_values, analytes), ["qc_analyte_id", *RUN_ORDER], "_seq")
    d, w = F.col("_d"), F.col("_w")
    streaks = {"_above_sd": d * 2 > w, "_below_sd": -d * 2 > w, "_above": d > 0, "_below": d < 0}
    ends = {name: F.when(~F.coalesce(inside, F.lit(False)), F.col("_seq")) for name, inside in streaks.items()}
    looked = carry_forward(runs, "_seq", ["qc_analyte_id"], ends)
    starts = runs.groupBy(F.col("qc_analyte_id").alias("_series")).agg((F.min("_seq") - 1).alias("_before"))
    looked = looked.join(starts, F.col("qc_analyte_id").eqNullSafe(F.col("_series")))

    def lasts(n: int, *names: str):
        return violation(F.greatest(*[F.col("_seq") - F.coalesce(name, "_before") for name in names]) >= n)

    return looked.select(
        "qc_value_id", "qc_analyte_id", "qc_level", "analyte_name", "qc_date", "qc_time", "qc_value",
        lasts(4, "_above_sd", "_below_sd").alias("rule_4_1s"), lasts(10, "_above", "_below").alias("rule_10x"),
    )


def qc_result_release(customer_tests, qc_values, qc_analytes) -> DataFrame:
    """For each current result, whether a control in force when it was measured had broken a rule.

    The control in force is the last run of each series of the result's analyte
    at or before the result's date and time.  2-2s, 1-3s and R-4s hold a result
    back; 1-2s only warns.  A result without any control, of an unknown analyte
    or without a readable time has none in force and is released.
    """
    of_analyte = Window.partitionBy("analyte_id").orderBy("qc_analyte_id")
    series = qc_analytes.where("analyte_id is not null").select(
        "analyte_id", "qc_analyte_id", F.row_number().over(of_analyte).alias("slot")
    )
    # One number from the fixed-size catalogue: the most series that an analyte has.
    slots = series.agg(F.max("slot")).first()[0] or 0
    stops = F.array_contains(F.array("rule_2_2s", "rule_1_3s", "rule_r_4s"), F.lit("VIOLATION"))
    runs = (
        westgard_runs(qc_analytes, qc_values)
        .select("qc_analyte_id", F.col("qc_value_id").alias("id"), epoch_seconds(F.col("qc_date"), F.col("qc_time")).alias("at"), stops.alias("broken"))
        .join(F.broadcast(series), "qc_analyte_id")
        .select("analyte_id", "at", F.lit(0).alias("kind"), "id", "slot", "broken")
        .where("at is not null")
    )
    results = current_tests(customer_tests).where("result is not null").select(
        "analyte_id", epoch_seconds(F.col("result_date"), F.col("result_time")).alias("at"), F.lit(1).alias("kind"),
        F.col("test_id").alias("id"), F.lit(None).cast("int").alias("slot"), F.lit(None).cast("boolean").alias("broken"),
    )
    events = number_rows(results.unionByName(runs), ["analyte_id", "at", "kind", "id"], "_seq")
    names = [f"_run_{k}" for k in range(1, slots + 1)]
    in_force = {name: F.when(F.col("slot") == k, F.col("broken")) for k, name in enumerate(names, 1)}
    looked = carry_forward(events, "_seq", ["analyte_id"], in_force).where("kind = 1")
    placed = F.col("analyte_id").isNotNull() & F.col("at").isNotNull()

    def count(hit):
        return F.when(placed, sum((F.when(hit(F.col(n)), 1).otherwise(0) for n in names), F.lit(0))).otherwise(0).cast("int")

    counted = looked.select(
        F.col("id").alias("test_id"), "analyte_id", count(lambda run: run.isNotNull()).alias("n_controls"), count(lambda run: run).alias("n_broken")
    )
    return counted.withColumn("hold", F.col("n_broken") > 0)


def qc_westgard_multirule_job(spark: SparkSession, root: str) -> DataFrame:
    t = LabTables(spark, root)
    return qc_westgard_multirule(t.qc_analytes, t.qc_values, t.analytes)


def qc_result_release_job(spark: SparkSession, root: str) -> DataFrame:
    t = LabTables(spark, root)
    return qc_result_release(t.customer_tests, t.qc_values, t.qc_analytes)
