"""Jobs without a plain-SQL statement, checked against brute force, exact round trips and laws."""

from __future__ import annotations

import math
import os
import statistics
import tempfile
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from labspark.operators.current import current_tests
from labspark.plans import billing, identity, qc, quality
from labspark.sources import files
from labspark.sources.tables import LabTables


@pytest.fixture(params=["small", "odd"])
def root(request, small_root, odd_root):
    return small_root if request.param == "small" else odd_root


def _title_case_reference(text):
    if text is None:
        return None
    out, prev_letter = [], False
    for ch in text:
        is_letter = unicodedata.category(ch).startswith("L")
        if is_letter:
            out.append(ch.lower() if prev_letter else ch.upper())
        else:
            out.append(ch)
        prev_letter = is_letter
    return "".join(out)


def test_identity_clusters_match_union_find(spark, root):
    t = LabTables(spark, root)
    patients = t.patients.collect()
    contacts = {c["contact_id"]: c for c in t.contacts.collect()}
    parent = {p["customer_id"]: p["customer_id"] for p in patients}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = defaultdict(list)
    for p in patients:
        cid = p["customer_id"]
        if p["first_name"] is not None and p["last_name"] is not None and p["date_of_birth"] is not None:
            groups[("n", p["first_name"], p["last_name"], p["date_of_birth"])].append(cid)
        if p["contact_id"] is not None:
            groups[("c", p["contact_id"])].append(cid)
            c = contacts.get(p["contact_id"])
            if c is not None and c["phone_number"] is not None:
                groups[("p", c["phone_number"])].append(cid)
            if c is not None and c["email"]:
                groups[("e", c["email"])].append(cid)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    clusters = defaultdict(list)
    for cid in parent:
        clusters[find(cid)].append(cid)
    want = {cid: (min(ms), len(ms)) for ms in clusters.values() for cid in ms}
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"]) for r in identity.patient_identity_clusters(t.patients, t.contacts).collect()}
    assert got == want


def test_robust_limits_match_brute_force(spark, root):
    t = LabTables(spark, root)
    runs = defaultdict(dict)
    for r in t.qc_values.collect():
        runs[r["qc_analyte_id"]].setdefault(r["qc_value_id"], float(r["qc_value"]))
    want = {}
    for series, by_id in runs.items():
        kept, iterations = list(by_id.values()), 0
        while True:
            iterations += 1
            mean = statistics.fmean(kept)
            sd = statistics.stdev(kept) if len(kept) > 1 else None
            if not sd:
                break
            new = [v for v in kept if not abs(v - mean) > 3 * sd]
            if len(new) == len(kept):
                break
            kept = new
        want[series] = (len(by_id), len(kept), mean, sd, iterations)
    got = {r["qc_analyte_id"]: r for r in qc.qc_robust_limits(t.qc_values).collect()}
    assert set(got) == set(want)
    for s, (n, k, mean, sd, it) in want.items():
        r = got[s]
        assert (r["n_runs"], r["n_kept"], r["iterations"]) == (n, k, it), s
        assert math.isclose(r["mean"], mean, rel_tol=1e-9)
        assert (r["sd"] is None and sd is None) or math.isclose(r["sd"], sd, rel_tol=1e-9)


def test_patients_per_month_estimate(spark, root):
    t = LabTables(spark, root)
    orders = t.lab_orders.dropDuplicates(["order_id"]).filter(
        F.col("customer_id").isNotNull() & F.col("panel_id").isNotNull() & F.col("order_date").isNotNull()
    )
    exact = {
        (r["panel_id"], r["month"]): (r["n"], r["p"])
        for r in orders.groupBy("panel_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.count("*").alias("n"), F.countDistinct("customer_id").alias("p")).collect()
    }
    got = billing.approx_patients_per_month(t.lab_orders).collect()
    assert len(got) == len(exact)
    close = 0
    for r in got:
        n, p = exact[(r["panel_id"], r["month"])]
        assert r["n_orders"] == n
        assert abs(r["approx_patients"] - p) <= 0.10 * p
        close += abs(r["approx_patients"] - p) <= 0.03 * p
    assert close >= 0.95 * len(got)


def test_upsert_is_idempotent_and_order_free(spark, root):
    feed = LabTables(spark, root).customer_tests
    once = current_tests(feed)
    again = current_tests(once.unionByName(feed.sample(fraction=0.3, seed=7)))
    shuffled = current_tests(feed.repartition(5, "result_date"))
    assert once.exceptAll(again).isEmpty() and again.exceptAll(once).isEmpty()
    assert once.exceptAll(shuffled).isEmpty() and once.count() == feed.select("test_id").distinct().count()


def test_load_fails_on_schema_mismatch(spark, small_root):
    bad_root = tempfile.mkdtemp(prefix="run-bad-", dir="/tmp")
    t = LabTables(spark, small_root)
    t.analyzers.withColumn("make", F.lit(1)).write.parquet(os.path.join(bad_root, "analyzers.parquet"))
    with pytest.raises(files.SchemaMismatch):
        files.load_lab_tables(spark, bad_root, tempfile.mkdtemp(prefix="run-typed-", dir="/tmp"), names=["analyzers"])


def test_cascade_delete_laws(spark, root):
    t = LabTables(spark, root)
    tables = {n: t.read(n) for n in ("patients", "lab_orders", "samples", "customer_tests")}
    ids = t.patients.filter(F.col("date_of_birth").isNull()).select("customer_id")
    survivors, report = quality.cascade_delete(tables, ids)
    for r in report.collect():
        assert r["rows_removed"] + r["rows_left"] == tables[r["table_name"]].count()
        assert survivors[r["table_name"]].count() == r["rows_left"]
    gone = {r["customer_id"] for r in ids.collect()}
    assert survivors["lab_orders"].filter(F.col("customer_id").isin(list(gone) or [-1])).isEmpty()
    left_orders = survivors["lab_orders"].select("order_id").distinct()
    removed_orders = tables["lab_orders"].select("order_id").distinct().join(left_orders, "order_id", "left_anti")
    assert survivors["customer_tests"].join(removed_orders, "order_id", "left_semi").isEmpty()
    assert survivors["samples"].join(removed_orders, "order_id", "left_semi").isEmpty()


def test_westgard_series_summary_counts_report_rows(spark, root):
    t = LabTables(spark, root)
    rows = [r for r in qc.westgard_report(t.qc_analytes, t.qc_values, t.analytes).collect() if r["qc_value_id"] is not None]
    want = defaultdict(lambda: [0, 0, 0, 0, 0, 0, None])
    rules = ["rule_1_2s", "rule_2_2s", "rule_1_3s", "rule_r_4s"]
    for r in rows:
        w = want[r["qc_analyte_id"]]
        w[0] += 1
        for i, rule in enumerate(rules):
            w[1 + i] += r[rule] == "VIOLATION"
        w[5] += any(r[rule] == "VIOLATION" for rule in rules)
        w[6] = r["qc_date"] if w[6] is None or r["qc_date"] > w[6] else w[6]
    got = {
        r["qc_analyte_id"]: [r["n_runs"], r["n_1_2s"], r["n_2_2s"], r["n_1_3s"], r["n_r_4s"], r["n_flagged"], r["last_run"]]
        for r in qc.westgard_series_summary(t.qc_analytes, t.qc_values, t.analytes).collect()
    }
    assert got == dict(want)


def test_orphans_are_counted_without_sorting_or_joining_the_tables(spark, odd_root):
    found = quality.find_orphans_job(spark, odd_root)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Sort" not in plan
    t = LabTables(spark, odd_root)
    known = {r.order_id for r in t.lab_orders.collect()}
    want = Counter(str(r.order_id) for r in t.customer_tests.collect() if r.order_id is not None and r.order_id not in known)
    assert {r.missing_key: r.n_rows for r in found.where("table_name = 'customer_tests' and column_name = 'order_id'").collect()} == want
