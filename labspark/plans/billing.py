"""Billing reports: itemised charges, totals per customer, revenue and demand per panel.

Billing prices each order at its panel's *current* price from the panel
catalogue; the charges table carries no amount.  Totals are aggregated per key
before any name lookup, so the care-home account (a large share of all orders)
only ever contributes one partial row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labspark.functions.dates import month_start
from labspark.operators.current import distinct_orders
from labspark.operators.numbering import number_rows
from labspark.sources.tables import LabTables


def _prices(panels: DataFrame) -> DataFrame:
    return F.broadcast(panels.select("panel_id", "panel_charge"))


def itemized_rows(lab_orders, panels, patients) -> DataFrame:
    """One row per order with the patient's name and its panel's current price.

    Orders with a null or unknown customer or panel are kept with nulls.
    """
    orders = distinct_orders(lab_orders).select("order_id", "customer_id", "panel_id")
    rows = orders.join(_prices(panels), "panel_id", "left").join(
        patients.select("customer_id", "first_name", "last_name"), "customer_id", "left"
    )
    return rows.select("customer_id", "order_id", "first_name", "last_name", "panel_charge")


def itemized_charges(lab_orders, panels, patients) -> DataFrame:
    """The itemised charges of all orders (:func:`itemized_rows`), numbered by order id."""
    return number_rows(itemized_rows(lab_orders, panels, patients), ["order_id"]).select(
        "unique_id", "customer_id", "order_id", "first_name", "last_name", "panel_charge"
    )


def customer_statement(lab_orders, panels, patients, customer_id: int) -> DataFrame:
    """One customer's orders with the current price of each panel, and their exact total on every row.

    An order without a known panel is listed without a price; the total is null
    when no order has one.  The customer is picked out first, so only their rows
    are joined; the total is one value of one customer.
    """
    own = F.col("customer_id") == F.lit(customer_id)
    lines = itemized_rows(lab_orders.where(own), panels, patients.where(own))
    total = lines.agg(F.sum("panel_charge").cast("decimal(22,2)").alias("total_charge"))
    return lines.join(F.broadcast(total)).select("customer_id", "order_id", "first_name", "last_name", "panel_charge", "total_charge")


def charge_totals(lab_orders, panels, patients) -> DataFrame:
    """Sum of the current panel prices of every order of each customer.

    Orders with a null or unknown panel add nothing; a customer none of whose
    orders has a price gets a null total.  Customers without a patient row are
    kept with null names.
    """
    orders = distinct_orders(lab_orders).filter(F.col("customer_id").isNotNull()).select("customer_id", "panel_id")
    totals = (
        orders.join(_prices(panels), "panel_id", "left")
        .groupBy("customer_id")
        .agg(F.sum("panel_charge").cast("decimal(22,2)").alias("total_charge"))
    )
    out = totals.join(patients.select("customer_id", "first_name", "last_name"), "customer_id", "left")
    return out.select("customer_id", "first_name", "last_name", "total_charge")


def revenue_by_panel_month(lab_orders, panels) -> DataFrame:
    """Orders and billed revenue per panel and order month (known panels, dated orders)."""
    orders = distinct_orders(lab_orders).filter(F.col("order_date").isNotNull()).select("panel_id", "order_date")
    catalogue = F.broadcast(panels.select("panel_id", "panel_name", "panel_charge"))
    rows = orders.join(catalogue, "panel_id", "inner")
    agg = rows.groupBy("panel_id", month_start(F.col("order_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("panel_charge").cast("decimal(22,2)").alias("revenue")
    )
    return agg.join(F.broadcast(panels.select("panel_id", "panel_name")), "panel_id", "left").select(
        "panel_id", "month", "panel_name", "n_orders", "revenue"
    )


def approx_patients_per_month(lab_orders, relative_sd: float = 0.01) -> DataFrame:
    """Exact orders and estimated distinct patients per panel and month.

    The patient estimate is a HyperLogLog++ sketch (``approx_count_distinct``),
    merged across tasks, so no set of customer ids is ever gathered.
    """
    orders = distinct_orders(lab_orders).filter(
        F.col("customer_id").isNotNull() & F.col("panel_id").isNotNull() & F.col("order_date").isNotNull()
    )
    return orders.groupBy("panel_id", month_start(F.col("order_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.approx_count_distinct("customer_id", relative_sd).cast("long").alias("approx_patients"),
    )


# --------------------------------------------------------------------------- jobs over a table root

#: The care-home account, which places the most orders.
DEFAULT_CUSTOMER = 100000

def itemized_charges_job(spark: SparkSession, root: str) -> DataFrame:
    t = LabTables(spark, root)
    return itemized_charges(t.lab_orders, t.panels, t.patients)


def customer_statement_job(spark: SparkSession, root: str, customer_id: int = DEFAULT_CUSTOMER) -> DataFrame:
    t = LabTables(spark, root)
    return customer_statement(t.lab_orders, t.panels, t.patients, customer_id)


def charge_totals_job(spark: SparkSession, root: str) -> DataFrame:
    t = LabTables(spark, root)
    return charge_totals(t.lab_orders, t.panels, t.patients)


def revenue_by_panel_month_job(spark: SparkSession, root: str) -> DataFrame:
    t = LabTables(spark, root)
    return revenue_by_panel_month(t.lab_orders, t.panels)


def approx_patients_per_month_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_patients_per_month(LabTables(spark, root).lab_orders)
