"""Hand-worked cases for thresholds, nulls and the laboratory's own formulas."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from helpers import ANALYTES, ANALYZERS, EMPLOYEES, PANELS, D, day, table, table_set
from labspark.functions.dates import age_years
from labspark.operators.numbering import number_rows, with_previous
from labspark.plans import billing, qc, quality, worklists

QC_ANALYTES = [
    # series 100000: low 90, mean 100, high 110 (one SD is 5)
    (100000, 100000, 100000, "SN-1", 100000, "1", "1", D(90), D(100), D(110)),
    # series 100001: asymmetric range, low 90, mean 100, high 120
    (100001, 100000, 100000, "SN-1", 100000, "2", "1", D(90), D(100), D(120)),
    # series 100002: no runs
    (100002, 100000, 100000, "SN-1", 100000, "3", "1", D(90), D(100), D(110)),
]
SERIES_VALUES = [100, 111, 112, 116, 89, 88, 110, 115, 95]
EXPECTED = [
    # sdi, delta, 1-2s, 2-2s, 1-3s, R-4s
    (0.0, 0.0, "OK", "OK", "OK", "OK"),
    (2.2, -2.2, "VIOLATION", "OK", "OK", "OK"),
    (2.4, -0.2, "VIOLATION", "VIOLATION", "OK", "OK"),
    (3.2, -0.8, "VIOLATION", "OK", "VIOLATION", "OK"),
    (-2.2, 5.4, "VIOLATION", "OK", "OK", "VIOLATION"),
    (-2.4, 0.2, "VIOLATION", "VIOLATION", "OK", "OK"),
    (2.0, -4.4, "OK", "OK", "OK", "VIOLATION"),
    (3.0, -1.0, "VIOLATION", "OK", "OK", "OK"),
    (-1.0, 4.0, "OK", "OK", "OK", "OK"),
]


def _runs(spark):
    rows = [
        (200000 + i, 100000, D(v), dt.date(2024, 1, 1 + i), "8:00" if i % 2 else "08:00:00")
        for i, v in enumerate(SERIES_VALUES)
    ]
    rows.append((300000, 100001, D(112), dt.date(2024, 1, 1), "09:00:00"))
    # a repeat of run 200003 whose time is written differently
    rows.append((200003, 100000, D(116), dt.date(2024, 1, 4), "8:00"))
    return table(spark, "qc_values", rows)


def test_westgard_golden_series(spark):
    t = table_set(spark, qc_analytes=QC_ANALYTES, analytes=ANALYTES, analyzers=ANALYZERS)
    out = qc.westgard_report(t.qc_analytes, _runs(spark), t.analytes)
    rows = {r["qc_value_id"]: r for r in out.collect()}
    for i, (sdi, delta, r12, r22, r13, r41) in enumerate(EXPECTED):
        r = rows[200000 + i]
        assert r["sdi"] == pytest.approx(sdi, abs=1e-9)
        assert r["delta_sdi"] == pytest.approx(delta, abs=1e-9)
        assert (r["rule_1_2s"], r["rule_2_2s"], r["rule_1_3s"], r["rule_r_4s"]) == (r12, r22, r13, r41), i
        assert r["one_sd"] == 5.0
    asym = rows[300000]
    assert asym["sdi"] == pytest.approx(2.4)
    assert asym["delta_sdi"] == 0.0 and asym["rule_r_4s"] == "OK" and asym["rule_1_2s"] == "VIOLATION"
    empty = [r for r in out.collect() if r["qc_value_id"] is None]
    assert len(empty) == 1 and empty[0]["qc_analyte_id"] == 100002
    assert all(empty[0][c] == "OK" for c in ("rule_1_2s", "rule_2_2s", "rule_1_3s", "rule_r_4s"))
    assert len(out.collect()) == len(SERIES_VALUES) + 2


def test_series_boundary_resets_delta(spark):
    catalogue = QC_ANALYTES + [(100003, 100000, 100000, "SN-1", 100000, "1", "1", D(90), D(100), D(110))]
    runs = table(spark, "qc_values", [
        (1, 100000, D(89), day("2024-01-01"), "08:00:00"),
        (2, 100003, D("117.5"), day("2024-01-02"), "08:00:00"),  # SDI 3.5, first of its series
    ])
    t = table_set(spark, qc_analytes=catalogue, analytes=ANALYTES)
    rows = {r["qc_value_id"]: r for r in qc.westgard_report(t.qc_analytes, runs, t.analytes).collect()}
    assert rows[2]["sdi"] == pytest.approx(3.5)
    assert rows[2]["delta_sdi"] == 0.0 and rows[2]["rule_r_4s"] == "OK"


def test_range_flag_bounds_are_normal(spark):
    t = table_set(spark, qc_analytes=QC_ANALYTES, analytes=ANALYTES, analyzers=ANALYZERS)
    runs = table(spark, "qc_values", [
        (1, 100000, D(110), day("2024-01-01"), "08:00:00"),
        (2, 100000, D("110.1"), day("2024-01-01"), "09:00:00"),
        (3, 100000, D(90), day("2024-01-01"), "10:00:00"),
        (4, 100000, D("89.9"), day("2024-01-01"), "11:00:00"),
        (5, 100001, D(112), day("2024-01-01"), "12:00:00"),
    ])
    out = qc.qc_report(t.qc_analytes, runs, t.analytes, t.analyzers)
    by_value = {r["qc_value"]: r["alert"] for r in out.collect() if r["qc_value"] is not None}
    assert by_value == {D(110): "Normal", D("110.1"): "High", D(90): "Normal", D("89.9"): "Low", D(112): "Normal"}
    assert sorted(r["unique_id"] for r in out.collect()) == list(range(1, out.count() + 1))


def test_leap_day_age(spark):
    df = spark.createDataFrame([(day("2000-02-29"), day("2023-02-28")), (day("2000-02-29"), day("2023-03-01"))], "b date, a date")
    assert [r[0] for r in df.select(age_years(F.col("b"), F.col("a"))).collect()] == [22, 23]


def test_billing_totals_match_itemised(spark):
    orders = [
        (500000, 100000, 100000, day("2024-01-01"), "08:00:00"),
        (500001, 100000, 100000, day("2024-01-02"), "08:00:00"),
        (500002, 100000, 100006, day("2024-01-03"), "08:00:00"),
        (500002, 100000, 100006, day("2024-01-03"), "08:00:00"),  # an exact repeat
        (500003, 100001, None, day("2024-01-03"), "08:00:00"),
    ]
    t = table_set(spark, lab_orders=orders, panels=PANELS)
    items = billing.itemized_charges(t.lab_orders, t.panels, t.patients)
    totals = {r["customer_id"]: r["total_charge"] for r in billing.charge_totals(t.lab_orders, t.panels, t.patients).collect()}
    assert items.count() == 4
    assert totals == {100000: D("119.97"), 100001: None}
    assert [r["unique_id"] for r in items.orderBy("order_id").collect()] == [1, 2, 3, 4]


def test_worklist_repeats_per_test(spark):
    orders = [(500000, 100000, 100000, day("2024-01-01"), "08:00:00")]
    tests = [(600000 + i, 100020, 100000 + i, 500000, None, day("2024-01-01"), "08:00:00") for i in range(6)]
    t = table_set(spark, lab_orders=orders, customer_tests=tests, panels=PANELS)
    full = worklists.collection_worklist(t.lab_orders, t.samples, t.panels, t.patients, t.customer_tests)
    single = worklists.collection_worklist(t.lab_orders, t.samples, t.panels, t.patients, t.customer_tests, one_per_order=True)
    assert full.count() == 6 and single.count() == 1
    assert full.filter(F.col("barcode_id").isNotNull()).count() == 0


def test_validation_finds_each_planted_fault(spark):
    employees = EMPLOYEES[:2] + [(100099, "Main", None, 900000, 1, "1", "ann", "Lee", None, D("20000.00"))]
    qc_series = QC_ANALYTES[:1] + [(100009, 100000, 100000, "SN-1", 100000, "4", "1", D(90), D(100), D(110))]
    runs = [(1, 100000, D(0), day("2024-01-01"), "08:00:00")]
    orders = [(500000, 123456, 100000, day("2024-01-01"), "08:00:00"), (500001, None, 100000, day("2024-01-01"), "08:00:00")]
    patients = [(100000, 900000, "A", "B", None), (100000, 900000, "A", "B", None)]
    contacts = [(900000, "1", "Oak", "St", "T", "C", "1", None, "e")]
    t = table_set(spark, employees=employees, qc_analytes=qc_series, qc_values=runs, lab_orders=orders,
                  patients=patients, contacts=contacts, panels=PANELS, analytes=ANALYTES, analyzers=ANALYZERS)
    found = {(r["table_name"], r["rule"], r["column_name"], r["row_key"]) for r in quality.validate_tables(vars(t)).collect()}
    assert ("qc_values", "range", "qc_value", "1") in found
    assert ("qc_analytes", "domain", "qc_level", "100009") in found
    assert ("employees", "range", "salary", "100099") in found
    assert ("employees", "pattern", "first_name", "100099") in found
    assert ("patients", "unique", "customer_id", "100000") in found
    assert ("lab_orders", "reference", "customer_id", "500000") in found
    assert not any(r[0] == "lab_orders" and r[3] == "500001" for r in found)


def test_cascade_removes_descendants(spark):
    patients = [(100000, 900000, "A", "B", None), (100001, 900001, "C", "D", day("1990-01-01"))]
    orders = [(500000, 100000, 100000, day("2024-01-01"), "08:00:00"), (500000, 100000, 100000, day("2024-01-01"), "08:00:00"),
              (500001, 100001, 100000, day("2024-01-01"), "08:00:00")]
    samples = [(700000, 500000, 100001, 100001, day("2024-01-01"), "08:00:00"), (700001, 500001, 100001, 100000, day("2024-01-01"), "08:00:00"),
               (700002, 500001, 100001, 100001, day("2024-01-01"), "08:00:00")]
    tests = [(600000, 100020, 100000, 500000, None, day("2024-01-01"), "08:00:00"), (600001, 100020, 100000, 500001, None, day("2024-01-01"), "08:00:00")]
    t = table_set(spark, patients=patients, lab_orders=orders, samples=samples, customer_tests=tests)
    ids = spark.createDataFrame([(100000,)], "customer_id long")
    survivors, report = quality.cascade_delete(vars(t), ids)
    counts = {r["table_name"]: (r["rows_removed"], r["rows_left"]) for r in report.collect()}
    assert counts == {"patients": (1, 1), "lab_orders": (2, 1), "samples": (2, 1), "customer_tests": (1, 1)}
    assert survivors["samples"].collect()[0]["barcode_id"] == 700002


def test_numbering_is_dense_with_a_hot_key(spark):
    # a third of the rows share one leading key
    rows = [(0 if i % 3 == 0 else i, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, id long")
    out = number_rows(df, ["k", "id"]).collect()
    ordered = sorted(out, key=lambda r: (r["k"], r["id"]))
    assert [r["unique_id"] for r in ordered] == list(range(1, 3001))


def test_previous_row_matches_window(spark):
    rows = [(g, i, (i * 37) % 11) for g in range(3) for i in range(50)]
    df = spark.createDataFrame(rows, "g long, i long, v long")
    got = {(r["g"], r["i"]): r["prev_v"] for r in with_previous(df, ["g"], ["i"], ["v"]).collect()}
    for g in range(3):
        for i in range(50):
            assert got[(g, i)] == (None if i == 0 else ((i - 1) * 37) % 11)


def test_strict_rules_are_opt_in(spark):
    t = table_set(spark, analyzers=ANALYZERS, panels=PANELS, analytes=ANALYTES, employees=EMPLOYEES)
    plain = quality.validate_tables(vars(t)).filter("table_name = 'analyzers'").count()
    strict = {(r["rule"], r["column_name"]) for r in quality.validate_tables(vars(t), strict=True).filter("table_name = 'analyzers'").collect()}
    assert plain == 0 and ("domain", "serial_id") in strict and ("domain", "make") in strict


def test_load_csv_conforms_loose_text(spark):
    import os
    import tempfile

    from labspark.sources import files

    path = os.path.join(tempfile.mkdtemp(prefix="run-csv-", dir="/tmp"), "orders.csv")
    with open(path, "w") as fh:
        fh.write("100000,100001,100002,1950-3-7,7:10\n100001,,x,2024-02-30,25:00\n")
    rows = files.load_csv(spark, path, "lab_orders").orderBy("order_id").collect()
    assert rows[0]["order_date"] == dt.date(1950, 3, 7) and rows[0]["order_time"] == "07:10:00"
    assert rows[1]["customer_id"] is None and rows[1]["panel_id"] is None and rows[1]["order_date"] is None
    assert rows[1]["order_time"] == "25:00"


def test_ordering_helpers(spark):
    from labspark.operators import ordering

    df = spark.createDataFrame([(1, None), (1, 3), (2, 1), (2, 5)], "k long, v long")
    assert [r["v"] for r in ordering.sort_report(df, ["v"]).collect()] == [1, 3, 5, None]
    assert [r["v"] for r in ordering.latest_rows(df, ["v"], 2).collect()] == [5, 3]
    assert {r["k"]: r["v"] for r in ordering.one_per_key(df, ["k"], ["v"]).collect()} == {1: 3, 2: 1}
    ids = ordering.assign_keys(df, "new_id", ["k", "v"], start=500).orderBy("new_id").collect()
    assert [r["new_id"] for r in ids] == [500, 501, 502, 503]


def test_lookup_and_period_helpers(spark):
    from labspark.operators import filters

    df = spark.createDataFrame(
        [(1, "SODIUM", day("2024-01-01")), (2, "GLUCOSE", day("2024-02-01")), (3, "SODIUM", None)],
        "order_id long, analyte_name string, result_date date",
    )
    ids = spark.createDataFrame([(1,), (3,), (9,)], "order_id long")
    assert sorted(r["order_id"] for r in filters.lookup_keys(df, "order_id", ids).collect()) == [1, 3]
    assert filters.lookup_keys(df, "order_id", []).count() == 0
    assert [r["order_id"] for r in filters.select_period(df, "result_date", "2024-01-01", "2024-01-31", None).collect()] == [1]
    assert filters.select_period(df, "result_date", None, None, []).count() == 0
    assert filters.select_analytes(df, ["GLUCOSE"]).count() == 1
    with pytest.raises(ValueError):
        filters.select_period(df, "result_date", "2024-02-01", "2024-01-01")


def test_format_date_time_and_rounding(spark):
    from labspark.functions.stats import round_stat
    from labspark.functions.timeofday import format_date_time

    df = spark.createDataFrame([(day("2024-03-05"), "7:05", D("2.345"))], "d date, t string, x decimal(18,4)")
    short = format_date_time(df, "d", "t").first()
    full = format_date_time(df, "d", "t", seconds=True).first()
    assert (short["d"], short["t"], full["t"]) == ("2024-03-05", "07:05", "07:05:00")
    r = df.select(round_stat(F.col("x"), 2).alias("up"), round_stat(F.col("x"), 2, half_even=True).alias("even")).first()
    assert (r["up"], r["even"]) == (D("2.35"), D("2.34"))
