"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component): the smallest id reachable from each id in ``edges`` (a, b).

    Every step gives each id the smallest label among its neighbours, then the
    label of that label, so long chains shorten quickly.  It ends when a step
    changes nothing.  Each step is checkpointed, and keeps one row an id.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("id"), F.least("a", "low").alias("component")).checkpoint()
    while True:
        nearby = both.join(labels, both.b == labels.id).groupBy("a").agg(F.min("component").alias("nearby"))
        lower = labels.join(nearby, labels.id == nearby.a).select("id", F.least("component", "nearby").alias("to"), F.col("component").alias("old"))
        jump = labels.select(F.col("id").alias("to"), F.col("component").alias("jumped"))
        step = lower.join(jump, "to", "left").select("id", F.least("to", "jumped").alias("component"), "old").checkpoint()
        changed = step.where("component < old").limit(1).count()
        labels = step.drop("old")
        if not changed:
            return labels
