"""Order progress and customer statements on the small and the odd tables, against plain loops."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from labspark.operators.current import current_tests
from labspark.plans import billing, tracking
from labspark.sources.tables import LabTables


def _moment(day, text):
    if day is None or text is None:
        return None
    h, m, s = ([int(x) for x in text.split(":")] + [0])[:3]
    return dt.datetime.combine(day, dt.time(h, m, s))


@pytest.mark.parametrize("folder", ["small_root", "odd_root"])
def test_order_tracking(spark, folder, request):
    t = LabTables(spark, request.getfixturevalue(folder))
    tubes, tests = {}, defaultdict(list)
    for r in sorted(t.samples.collect(), key=lambda r: r.barcode_id):
        tubes[r.order_id] = _moment(r.collection_date, r.collection_time)
    for r in current_tests(t.customer_tests).collect():
        tests[r.order_id].append(_moment(r.result_date, r.result_time) if r.result is not None else None)
    want = {}
    for r in t.lab_orders.collect():
        done = tests[r.order_id]
        complete = max(done) if done and None not in done else None
        want[r.order_id] = (
            r.customer_id, r.panel_id, _moment(r.order_date, r.order_time), tubes.get(r.order_id), len(done), len(done) - done.count(None), complete
        )
    rows = tracking.order_tracking(t.lab_orders, t.samples, t.customer_tests).collect()
    assert len(rows) == len(want) and {r.order_id: tuple(r)[1:] for r in rows} == want


def test_the_last_correction_is_the_current_result(spark, odd_root):
    feed = LabTables(spark, odd_root).customer_tests
    last = {}
    for r in sorted(tracking.corrected_results(feed).collect(), key=lambda r: (r.corrected_at, r.result)):
        last[r.test_id] = r.result
    current = {r.test_id: r.result for r in current_tests(feed).where("result is not null").collect()}
    assert last and all(current.get(i, v) == v for i, v in last.items())


def test_statement_agrees_with_the_billing_reports(spark, small_root):
    t = LabTables(spark, small_root)
    lines = billing.customer_statement_job(spark, small_root).collect()
    items = billing.itemized_charges(t.lab_orders, t.panels, t.patients).where("customer_id = 100000").drop("unique_id").collect()
    assert sorted(tuple(r)[:5] for r in lines) == sorted(map(tuple, items)) and lines
    total = billing.charge_totals(t.lab_orders, t.panels, t.patients).where(F.col("customer_id") == 100000).first()
    assert {r.total_charge for r in lines} == {total.total_charge}
    assert billing.customer_statement_job(spark, small_root, customer_id=-1).count() == 0
