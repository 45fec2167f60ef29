"""Order placement over several intakes, and small rules that odd values once broke."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from labspark.streaming.orders import place_orders_to


def _tables_without(source: str, left_out: str) -> str:
    """A new folder that links to all tables of ``source`` but one."""
    root = tempfile.mkdtemp(prefix="run-intake-")
    for name in os.listdir(source):
        if name != f"{left_out}.parquet":
            os.symlink(os.path.join(source, name), os.path.join(root, name))
    return root


def test_a_second_intake_is_placed_and_a_rerun_adds_nothing(spark, small_root):
    root, work = _tables_without(small_root, "intake"), tempfile.mkdtemp(prefix="run-placed-")
    requests = spark.read.parquet(os.path.join(small_root, "intake.parquet"))
    counts = []
    for part in (F.col("request_id") % 2 == 0, F.lit(True), F.lit(True)):
        requests.where(part).coalesce(1).write.mode("overwrite").parquet(os.path.join(root, "intake.parquet"))
        placed = place_orders_to(spark, root, work)
        counts.append((placed.select("request_id").distinct().count(), placed.count(), placed.select("order_id").distinct().count()))
    assert 0 < counts[0][0] < counts[1][0] and counts[1] == counts[2]
    assert counts[2][1] == counts[2][2]


def test_a_row_that_breaks_a_rule_commits_nothing(spark, small_root):
    root, work = _tables_without(small_root, "intake"), tempfile.mkdtemp(prefix="run-placed-")
    requests = spark.read.parquet(os.path.join(small_root, "intake.parquet"))
    # made up: requests without a time, whose samples would have no collection date
    untimed = F.when(F.col("request_id") % 5 != 0, F.col("submitted_at"))
    requests.withColumn("submitted_at", untimed).write.parquet(os.path.join(root, "intake.parquet"))
    with pytest.raises(ValueError, match="nothing was committed"):
        place_orders_to(spark, root, work)
    assert sorted(os.listdir(work)) == ["inbox"]
