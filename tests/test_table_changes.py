"""Merged patients and loaded text files: whole results, odd rows and runs that stop half-way."""

from __future__ import annotations

import os
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from labspark.plans import duplicates
from labspark.sources import csv_load, files, table_sets
from labspark.sources.tables import LabTables, read_table
from tests.helpers import day


def _new_folder(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), name)


def _title(text: str) -> str:
    out = ""
    for i, c in enumerate(text):
        changed = c.lower() if i and text[i - 1].isalpha() else c.upper()
        out += changed if len(changed) == 1 else c
    return out


@pytest.mark.parametrize("folder", ["small_root", "odd_root"])
def test_merged_patients(spark, folder, request):
    root, target = request.getfixturevalue(folder), _new_folder("merged")
    report = {r.customer_id: tuple(r)[1:] for r in duplicates.merge_duplicate_patients_to(spark, root, target).collect()}
    t = LabTables(spark, root)
    people = defaultdict(list)
    for r in t.patients.collect():
        if None not in (r.first_name, r.last_name, r.date_of_birth):
            people[_title(r.first_name), _title(r.last_name), r.date_of_birth].append(r.customer_id)
    retired = {i: min(ids) for ids in people.values() for i in ids if i > min(ids)}
    orders = Counter(c for c, _ in {(r.customer_id, r.order_id) for r in t.lab_orders.collect()})
    tubes = Counter(r.customer_id for r in t.samples.collect())
    assert report == {i: (s, orders[i], tubes[i]) for i, s in retired.items()} and report

    merged = table_sets.newest_set(spark, target)
    for name in ("lab_orders", "samples"):
        moved = lambda r: tuple(retired.get(v, v) if c == "customer_id" else v for c, v in r.asDict().items())
        assert Counter(map(tuple, read_table(spark, merged, name).collect())) == Counter(map(moved, getattr(t, name).collect()))
    assert duplicates.merge_duplicate_patients_to(spark, root, target).count() == 0


def test_a_stop_between_tables_leaves_the_old_ones(spark, small_root, monkeypatch):
    target = _new_folder("merged")
    whole = duplicates.merge_duplicate_patients

    def stops(*tables):
        merged, report = whole(*tables)
        return merged | {"samples": merged["samples"].select(F.raise_error(F.lit("stopped")).alias("x"))}, report

    monkeypatch.setattr(duplicates, "merge_duplicate_patients", stops)
    with pytest.raises(Exception, match="stopped"):
        duplicates.merge_duplicate_patients_to(spark, small_root, target)
    assert table_sets.newest_set(spark, target) is None
    monkeypatch.undo()
    first = duplicates.merge_duplicate_patients_to(spark, small_root, target).collect()
    again = duplicates.merge_duplicate_patients_to(spark, small_root, _new_folder("merged")).collect()
    assert sorted(first) == sorted(again) and first


@pytest.mark.parametrize("city, broken", [("Oslo", False), ('The "Hague", NL', False), ("Two\nlines", True), ("Two\rlines", True)])
def test_tasks_share_a_text_file_unless_fields_hold_line_breaks(spark, city, broken):
    path = _new_folder("text")
    rows = [(i, city if i % 2 else "", None if i % 3 else "x") for i in range(6000)]
    table = spark.createDataFrame(rows, "id long, city string, note string")
    files.write_csv(table.coalesce(1), path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        back = files.read_csv(spark, path, table.schema)
        assert (back.rdd.getNumPartitions() == 1) == broken
        assert files.same_rows(table, back)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_exported_files_stay_short(spark, monkeypatch):
    monkeypatch.setitem(files.CSV_WRITE_OPTIONS, "maxRecordsPerFile", "100")
    path = _new_folder("text")
    files.write_csv(spark.range(1000).coalesce(1), path)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 10
    assert 0 < files.ROWS_PER_FILE <= 1_000_000


def test_text_with_windows_line_ends_loads_from_many_tasks(spark):
    source, target = _new_folder("texts"), _new_folder("loaded")
    os.makedirs(f"{source}/qc_values")
    with open(f"{source}/qc_values/part.csv", "w", newline="") as f:
        f.write("".join(f'{i},10,"5.5",2024-3-7,7:10\r\n' for i in range(3000)))  # made-up control runs
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        assert csv_load._read_fields(spark, f"{source}/qc_values", "qc_values").rdd.getNumPartitions() > 1
        assert tuple(csv_load.load_csv_tables(spark, source, target, ["qc_values"]).first()) == ("qc_values", 3000, 3000, 0, 0)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
