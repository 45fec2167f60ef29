"""Small table sets built inside tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

from labspark.schemas import LAB_TABLES, TABLE_SCHEMAS


def D(x) -> Decimal:
    return Decimal(str(x))


def table(spark, name: str, rows: list[tuple] | None = None):
    return spark.createDataFrame(rows or [], TABLE_SCHEMAS[name])


def table_set(spark, **rows) -> SimpleNamespace:
    """Every laboratory table, empty unless rows are given for it."""
    return SimpleNamespace(**{name: table(spark, name, rows.get(name)) for name in LAB_TABLES})


# A tiny catalogue shaped like the laboratory's (made up for the tests).
ANALYZERS = [("SN-1", "Acme", "Chem 1"), ("SN-2", "Acme", "Heme 2")]
PANELS = [
    (100000, "BMP", 1000, "red top", "red", "serum", D("29.99")),
    (100006, "COAG", 1020, "blue top", "blue", "plasma", D("59.99")),
]
ANALYTES = [
    (100000 + i, "SN-1", 100000, name, D(mean), D(sd), "mmol/L")
    for i, (name, mean, sd) in enumerate(
        [("SODIUM", 140, "1.4"), ("POTASSIUM", 4, "0.04"), ("BICARBONATE", 25, "0.25"),
         ("CALCIUM", 9, "0.09"), ("CHLORIDE", 105, "1.05"), ("GLUCOSE", 130, "1.3")]
    )
] + [
    (100024, "SN-2", 100006, "PROTIME", D(12), D("0.12"), "s"),
    (100025, "SN-2", 100006, "APTT", D(16), D("0.16"), "s"),
]
EMPLOYEES = [
    (100000 + i, "Main", None, 900000 + i, 800000 + i, "1", f"Staff{i}", "Member", None, D("50000.00"))
    for i in range(40)
]


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)
