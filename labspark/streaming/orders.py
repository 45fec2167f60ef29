"""Streaming orders: fan new orders out to charges, samples and pending tests,
keep billing totals current, and place web requests as they arrive.

Each micro-batch only takes ids and prior state from *earlier* batches and
writes its output as batch folders keyed by the batch id, so a replayed batch
recomputes the same rows and appends nothing twice; a restart resumes from
the checkpoint.
"""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labspark.operators.current import current_tests, distinct_orders
from labspark.operators.numbering import reliable_checkpoint
from labspark.operators.staff import max_id
from labspark.plans import billing, intake, quality, refresh, worklists
from labspark.schemas import TABLE_SCHEMAS
from labspark.sources import lake
from labspark.sources.tables import LabTables
from labspark.streaming.feeds import persisted_batch, run_available, stream_table

CHARGE_SCHEMA = "charge_id long, order_id long, panel_id long, customer_id long"
TOTALS_SCHEMA = "customer_id long, first_name string, last_name string, total_charge decimal(22,2)"
PLACED_SCHEMA = (
    "request_id long, panel_id long, new_customer boolean, customer_id long, order_id long, order_date date, order_time string"
)


def _dir(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _with(stored: DataFrame, appended: DataFrame) -> DataFrame:
    return stored.unionByName(appended.select(*stored.columns))


def fan_out_orders(
    spark: SparkSession, t: LabTables, fresh: DataFrame, work_root: str, batch_id: int, test_start_floor: int
) -> dict[str, DataFrame]:
    """The charges, samples and pending tests of a batch of new orders, by folder name."""
    charges_dir, samples_dir, tests_dir = (_dir(work_root, n) for n in ("charges", "samples", "tests"))
    earlier_charges = lake.read_batches(spark, charges_dir, CHARGE_SCHEMA, before=batch_id)
    earlier_samples = lake.read_batches(spark, samples_dir, TABLE_SCHEMAS["samples"], before=batch_id)
    earlier_tests = lake.read_batches(spark, tests_dir, TABLE_SCHEMAS["customer_tests"], before=batch_id)
    charges = intake.derive_charges(fresh, start=max_id(earlier_charges, "charge_id") + 1)
    samples = intake.derive_samples(fresh, _with(t.samples, earlier_samples), t.employees)
    test_start = max(test_start_floor, max_id(earlier_tests, "test_id") + 1)
    tests = intake.expand_order_tests(fresh, t.analytes, t.employees, start=test_start)
    return {
        "charges": charges,
        "samples": samples.select(*TABLE_SCHEMAS["samples"].fieldNames()),
        "tests": tests.select(*TABLE_SCHEMAS["customer_tests"].fieldNames()),
    }


def stream_order_fanout(
    spark: SparkSession, source_dir: str, tables_root: str, work_root: str,
    file_glob: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """As orders arrive, create their charge, sample and pending tests, and keep the
    itemised-charges and collection reports current.

    A batch adds the report rows of its own orders to ``itemized_charges`` and
    ``collection_worklist`` (without the row numbers of the full reports).
    Returns one row per distinct order seen, with how many charges, samples and
    pending tests it received.
    """
    t = LabTables(spark, tables_root)
    orders_dir = _dir(work_root, "orders")
    test_floor = max_id(t.customer_tests, "test_id") + 1
    order_schema = TABLE_SCHEMAS["lab_orders"]
    stream = stream_table(spark, source_dir, "lab_orders", file_glob, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        earlier = lake.read_batches(spark, orders_dir, order_schema, before=batch_id)
        fresh = distinct_orders(batch).join(earlier.select("order_id"), "order_id", "left_anti")
        lake.append_batch(fresh.select(*order_schema.fieldNames()), orders_dir, batch_id)
        fresh = lake.read_batches(spark, orders_dir, order_schema, before=batch_id + 1).join(
            earlier.select("order_id"), "order_id", "left_anti"
        )
        for name, rows in fan_out_orders(spark, t, fresh, work_root, batch_id, test_floor).items():
            lake.append_batch(rows, _dir(work_root, name), batch_id)
        # Each order is new once, so its report rows are written once and never change.
        created = {n: lake.read_batches(spark, _dir(work_root, n), TABLE_SCHEMAS[table], before=batch_id + 1) for n, table in (("samples", "samples"), ("tests", "customer_tests"))}
        lake.append_batch(billing.itemized_rows(fresh, t.panels, t.patients), _dir(work_root, "itemized_charges"), batch_id)
        waiting = worklists.orders_without_sample(fresh, _with(t.samples, created["samples"]))
        tests = _with(t.customer_tests, created["tests"])
        ids = tests.join(waiting, "order_id", "left_semi").select("test_id")
        tests = current_tests(tests.join(ids, "test_id", "left_semi"))
        lake.append_batch(worklists.worklist_rows(waiting, t.panels, t.patients, tests), _dir(work_root, "collection_worklist"), batch_id)

    run_available(stream.writeStream.foreachBatch(persisted_batch(process)), _dir(work_root, "_checkpoints/order_fanout"))
    return order_fanout_counts(spark, work_root)


def order_fanout_counts(spark: SparkSession, work_root: str) -> DataFrame:
    """Per order seen by the fan-out: number of charges, samples and pending tests created."""
    orders = lake.read_batches(spark, _dir(work_root, "orders"), TABLE_SCHEMAS["lab_orders"]).select("order_id")
    charges = lake.read_batches(spark, _dir(work_root, "charges"), CHARGE_SCHEMA).groupBy("order_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_charges")
    )
    samples = lake.read_batches(spark, _dir(work_root, "samples"), TABLE_SCHEMAS["samples"]).groupBy("order_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_samples")
    )
    tests = lake.read_batches(spark, _dir(work_root, "tests"), TABLE_SCHEMAS["customer_tests"]).groupBy("order_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_pending_tests")
    )
    out = orders.join(charges, "order_id", "left").join(samples, "order_id", "left").join(tests, "order_id", "left")
    return out.select("order_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_charges", "n_samples", "n_pending_tests")])


def stream_charge_totals(
    spark: SparkSession, source_dir: str, tables_root: str, work_root: str,
    file_glob: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Each customer's running total of panel prices as orders arrive.

    A repeated order id counts once (also across batches); late orders always
    count.  The streaming aggregate keeps one row per customer and emits only
    the totals a batch changed, which are appended as plain Parquet (the latest
    total of each customer wins).
    """
    t = LabTables(spark, tables_root)
    target = _dir(work_root, "charge_totals")
    orders = stream_table(spark, source_dir, "lab_orders", file_glob, max_files_per_trigger).dropDuplicates(["order_id"])
    priced = orders.filter(F.col("customer_id").isNotNull()).join(
        F.broadcast(t.panels.select("panel_id", "panel_charge")), "panel_id", "left"
    )
    totals = priced.groupBy("customer_id").agg(F.sum("panel_charge").cast("decimal(22,2)").alias("total_charge"))
    names = t.patients.select("customer_id", "first_name", "last_name")

    schema = spark.createDataFrame([], TOTALS_SCHEMA).schema

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Only the customers whose totals this batch changed are written.
        updated = batch.join(names, "customer_id", "left").select("customer_id", "first_name", "last_name", "total_charge")
        lake.append_changes(updated, target, batch_id)

    run_available(totals.writeStream.outputMode("update").foreachBatch(persisted_batch(merge)), _dir(work_root, "_checkpoints/charge_totals"))
    return lake.read_changes(spark, target, schema, ["customer_id"])


PATIENT_COLUMNS = TABLE_SCHEMAS["patients"].fieldNames()
CONTACT_COLUMNS = TABLE_SCHEMAS["contacts"].fieldNames()


def place_request_batch(
    spark: SparkSession, t: LabTables, requests: DataFrame, work_root: str, batch_id: int, test_floor: int,
) -> None:
    """Place one batch of requests against the stored tables plus everything earlier batches added.

    Rejected requests are quarantined with a reason; new patients and
    contacts, orders, charges, samples and pending tests are appended as batch
    ``batch_id``; all new rows are validated before anything is appended, and a
    violation raises an error.  The batch is finished once its requests are
    stored; :func:`refresh_placed_reports` then brings the reports up to it.
    """
    seen = lake.read_batches(spark, _dir(work_root, "requests"), TABLE_SCHEMAS["intake"], before=batch_id)
    fresh = intake.distinct_requests(requests).join(seen.select("request_id"), "request_id", "left_anti")
    patients = _with(t.patients, lake.read_batches(spark, _dir(work_root, "patients"), TABLE_SCHEMAS["patients"], before=batch_id))
    contacts = _with(t.contacts, lake.read_batches(spark, _dir(work_root, "contacts"), TABLE_SCHEMAS["contacts"], before=batch_id))
    orders_before = _with(t.lab_orders, lake.read_batches(spark, _dir(work_root, "orders"), TABLE_SCHEMAS["lab_orders"], before=batch_id))
    placed, persons = intake.place_orders(fresh, patients, contacts, t.panels, orders_before)
    placed = reliable_checkpoint(placed)
    persons = reliable_checkpoint(persons)
    new_orders = placed.select("order_id", "customer_id", "panel_id", "order_date", "order_time")
    new_patients = persons.select(*PATIENT_COLUMNS)
    new_contacts = persons.select(*CONTACT_COLUMNS)
    created = {name: reliable_checkpoint(rows) for name, rows in fan_out_orders(spark, t, new_orders, work_root, batch_id, test_floor).items()}
    violations = quality.validate_new_rows(
        {"patients": new_patients, "contacts": new_contacts, "lab_orders": new_orders, "samples": created["samples"], "customer_tests": created["tests"]},
        {
            "patients": patients.unionByName(new_patients.select(patients.columns)), "contacts": new_contacts, "lab_orders": new_orders,
            "panels": t.panels, "analytes": t.analytes, "employees": t.employees,
        },
    )
    found = violations.limit(5).collect()
    if found or not created["charges"].where("charge_id is null or order_id is null").isEmpty():
        raise ValueError(f"new rows break the tables' rules; nothing was committed: {[tuple(r) for r in found]}")
    lake.append_batch(intake.rejected_requests(fresh, t.panels), _dir(work_root, "rejected_requests"), batch_id)
    lake.append_batch(new_contacts, _dir(work_root, "contacts"), batch_id)
    lake.append_batch(new_patients, _dir(work_root, "patients"), batch_id)
    lake.append_batch(new_orders, _dir(work_root, "orders"), batch_id)
    lake.append_batch(placed, _dir(work_root, "placed"), batch_id)
    for name, rows in created.items():
        lake.append_batch(rows, _dir(work_root, name), batch_id)
    lake.append_batch(fresh.select(*TABLE_SCHEMAS["intake"].fieldNames()), _dir(work_root, "requests"), batch_id)


def current_view(spark: SparkSession, t: LabTables, work_root: str, upto: int | None = None) -> SimpleNamespace:
    """The stored tables together with every row appended by committed batches."""
    def add(stored: DataFrame, name: str, table: str) -> DataFrame:
        return _with(stored, lake.read_batches(spark, _dir(work_root, name), TABLE_SCHEMAS[table], before=upto))

    return SimpleNamespace(
        analyzers=t.analyzers, panels=t.panels, analytes=t.analytes, qc_analytes=t.qc_analytes, employees=t.employees,
        qc_values=t.qc_values,
        patients=add(t.patients, "patients", "patients"),
        contacts=add(t.contacts, "contacts", "contacts"),
        lab_orders=add(t.lab_orders, "orders", "lab_orders"),
        samples=add(t.samples, "samples", "samples"),
        customer_tests=add(t.customer_tests, "tests", "customer_tests"),
    )


def refresh_placed_reports(spark: SparkSession, t: LabTables, work_root: str) -> list[str]:
    """Rebuild each report that doesn't cover the last finished batch yet; returns their names.

    Every stored report carries the number of the batch that it covers.  So a
    run that stops between or during reports is made good by the next one, which
    leaves those already current alone.
    """
    finished = lake.committed_batches(spark, _dir(work_root, "requests"))
    if not finished:
        return []
    last = max(finished)
    folder = lambda name: _dir(work_root, f"reports/{name}")
    touched = refresh.reports_touched({"lab_orders", "samples", "customer_tests", "patients"})
    stale = [name for name in touched if max(lake.committed_batches(spark, folder(name)), default=-1) < last]
    if stale:
        view = current_view(spark, t, work_root, upto=last + 1)
        tests = reliable_checkpoint(current_tests(view.customer_tests))
        for name in stale:
            report, keys = refresh.build_report(name, view, tests), refresh.REPORT_KEYS[name]
            if keys:
                report = report.repartitionByRange(*keys).sortWithinPartitions(*keys)
            lake.append_batch(report, folder(name), last)
    return stale


def placed_report(spark: SparkSession, work_root: str, name: str) -> DataFrame | None:
    """The newest stored version of a report over the placed orders, or ``None``."""
    versions = lake.committed_batches(spark, _dir(work_root, f"reports/{name}"))
    return spark.read.parquet(versions[max(versions)]) if versions else None


def place_orders_to(spark: SparkSession, root: str, work_root: str) -> DataFrame:
    """Place the requests of the intake table that are new to ``work_root``; returns all orders placed so far.

    New requests are stored first, as the next batch, and placed from there.  A
    batch that was interrupted is finished before a new one starts, so a rerun
    adds nothing twice and a later intake is never lost.  Then all reports that
    lag behind are rebuilt, also those that an earlier run left stale.
    """
    t = LabTables(spark, root)
    inbox, schema = _dir(work_root, "inbox"), TABLE_SCHEMAS["intake"]
    stored = lake.committed_batches(spark, inbox)
    fresh = intake.distinct_requests(t.intake).select(schema.fieldNames())
    fresh = fresh.join(lake.read_batches(spark, inbox, schema).select("request_id"), "request_id", "left_anti").select(schema.fieldNames())
    if not fresh.isEmpty():
        lake.append_batch(fresh, inbox, max(stored, default=-1) + 1)
    finished = lake.committed_batches(spark, _dir(work_root, "requests"))
    test_floor = max_id(t.customer_tests, "test_id") + 1
    for batch_id, path in sorted(lake.committed_batches(spark, inbox).items()):
        if batch_id not in finished:
            place_request_batch(spark, t, spark.read.schema(schema).parquet(path), work_root, batch_id, test_floor)
    refresh_placed_reports(spark, t, work_root)
    return lake.read_batches(spark, _dir(work_root, "placed"), PLACED_SCHEMA)


def stream_place_orders(
    spark: SparkSession, source_dir: str, tables_root: str, work_root: str,
    file_glob: str | None = None, max_files_per_trigger: int | None = None, refresh_each_batch: bool = False,
) -> DataFrame:
    """Place orders continuously as requests arrive; returns every order placed so far.

    Each request is matched against the stored tables plus the patients and
    contacts registered by earlier batches; a request id seen before is ignored.
    Reports are rebuilt after each batch only with ``refresh_each_batch``
    (a scheduled :func:`labspark.plans.refresh.refresh_reports` over the
    current view is the cheaper choice for a busy stream).
    """
    t = LabTables(spark, tables_root)
    test_floor = max_id(t.customer_tests, "test_id") + 1
    stream = stream_table(spark, source_dir, "intake", file_glob, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        place_request_batch(spark, t, batch, work_root, batch_id, test_floor)
        if refresh_each_batch:
            refresh_placed_reports(spark, t, work_root)

    run_available(stream.writeStream.foreachBatch(persisted_batch(process)), _dir(work_root, "_checkpoints/place_orders"))
    return lake.read_batches(spark, _dir(work_root, "placed"), PLACED_SCHEMA)
