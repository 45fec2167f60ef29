"""Streak rules, results held back by controls, and runs of unknown series, against plain loops."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from labspark.operators import numbering
from labspark.plans import control_history, qc
from labspark.sources.tables import LabTables
from tests.helpers import ANALYTES, ANALYZERS, D, day, table


def _seconds(text):
    parts = [int(x) for x in text.split(":")]
    return parts[0] * 3600 + parts[1] * 60 + (parts[2] if len(parts) > 2 else 0)


def _runs_by_series(t):
    series = {r.qc_analyte_id: r for r in t.qc_analytes.collect()}
    runs = defaultdict(dict)
    for r in t.qc_values.collect():
        runs[r.qc_analyte_id][r.qc_value_id] = (r.qc_date, _seconds(r.qc_time), r.qc_value_id, r.qc_value)
    return series, {k: sorted(v.values()) for k, v in runs.items()}


@pytest.fixture(params=["small_root", "odd_root"])
def lab(request, spark, monkeypatch):
    # small blocks, so that many streaks and controls reach over a border
    monkeypatch.setattr(numbering.carry_forward, "__defaults__", (37,))
    return LabTables(spark, request.getfixturevalue(request.param))


def test_streak_rules_equal_a_loop_over_each_series(lab):
    series, runs = _runs_by_series(lab)
    expected = {}
    for sid, history in runs.items():
        if sid not in series:
            expected |= {r[2]: ("OK", "OK") for r in history}
            continue
        mean, low = series[sid].qc_mean, series[sid].qc_range_low
        sd, d = abs(low - mean) / 2, [r[3] - mean for r in history]
        for i, run in enumerate(history):
            last4, last10 = d[max(i - 3, 0) : i + 1], d[max(i - 9, 0) : i + 1]
            four = len(last4) == 4 and (all(x > sd for x in last4) or all(x < -sd for x in last4))
            ten = len(last10) == 10 and (all(x > 0 for x in last10) or all(x < 0 for x in last10))
            expected[run[2]] = tuple("VIOLATION" if x else "OK" for x in (four, ten))
    rows = control_history.qc_westgard_multirule(lab.qc_analytes, lab.qc_values, lab.analytes).collect()
    assert len(rows) == len(expected)
    assert {r.qc_value_id: (r.rule_4_1s, r.rule_10x) for r in rows} == expected
    assert any("VIOLATION" in v for v in expected.values())


def test_released_results_equal_a_nested_loop(lab):
    from labspark.operators.current import current_tests

    evaluated = qc.westgard_runs(lab.qc_analytes, lab.qc_values, lab.analytes).collect()
    runs = defaultdict(lambda: defaultdict(list))
    for r in evaluated:
        broken = "VIOLATION" in (r.rule_2_2s, r.rule_1_3s, r.rule_r_4s)
        if r.analyte_id is not None:
            runs[r.analyte_id][r.qc_analyte_id].append(((r.qc_date, _seconds(r.qc_time), r.qc_value_id), broken))
    expected = {}
    for r in current_tests(lab.customer_tests).where("result is not null").collect():
        at = (r.result_date, _seconds(r.result_time), float("inf"))
        last = [max((x for x in history if x[0] <= at), default=None) for history in runs[r.analyte_id].values()]
        last = [x[1] for x in last if x]
        expected[r.test_id] = (r.analyte_id, len(last), sum(last), any(last))
    rows = control_history.qc_result_release(lab.customer_tests, lab.qc_values, lab.qc_analytes).collect()
    assert len(rows) == len(expected)
    assert {r.test_id: tuple(r)[1:] for r in rows} == expected
    assert any(v[3] for v in expected.values())


def test_runs_of_an_unknown_series_are_listed(spark):
    series = table(spark, "qc_analytes", [(1, 1, 100000, "SN-1", 100000, "1", "5", D(130), D(140), D(150))])
    runs = table(spark, "qc_values", [(10, 1, D(141), day("2024-05-01"), "08:00:00"), (11, 999, D(900), day("2024-05-02"), "9:30")])
    analytes, analyzers = table(spark, "analytes", ANALYTES), table(spark, "analyzers", ANALYZERS)
    flagged = {r.qc_date.day: (r.qc_level, r.alert, r.unique_id) for r in qc.qc_report(series, runs, analytes, analyzers).collect()}
    assert flagged == {1: ("1", "Normal", 1), 2: (None, "Normal", 2)}
    evaluated = {r.qc_value_id: (r.qc_level, r.rule_1_3s) for r in qc.westgard_report(series, runs, analytes).collect()}
    assert evaluated == {10: ("1", "OK"), 11: (None, "OK")}
    rates = qc.qc_violation_rates(series, runs, analytes, analyzers).collect()
    assert [(r.serial_id, r.n_runs) for r in rates] == [("SN-1", 1)]


def test_run_lookup_keeps_the_report_numbers(spark, small_root):
    found = qc.qc_runs_job(spark, small_root)
    report = qc.qc_report_job(spark, small_root)
    period = F.col("qc_date").between("2024-07-01", "2024-12-31") & F.col("analyte_name").isin("SODIUM", "GLUCOSE", "HEMATOCRIT")
    assert sorted(found.collect()) == sorted(report.where(period).collect()) and found.count()
    assert qc.qc_runs_job(spark, small_root, analyte_names=["NO SUCH"]).count() == 0
    with pytest.raises(ValueError):
        qc.qc_runs_job(spark, small_root, start=dt.date(2025, 1, 1), end=dt.date(2024, 1, 1))
