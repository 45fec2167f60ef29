"""Hard negatives against an exhaustive search over small made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from labspark.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, parts string, score long"


def _expected(rows, anchors, positives=5, negatives=10):
    usable = {}
    for i, v, y, *_ in rows:
        if i is None or y is None or v is None or any(x is None or not math.isfinite(x) for x in v):
            continue
        usable.setdefault(i, ([math.floor(256 * float(np.float32(x))) for x in v], y))
    score = lambda a, b: sum(x * y for x, y in zip(usable[a][0], usable[b][0]))
    out = set()
    for a in filter(anchors, usable):
        ranked = sorted((i for i in usable if i != a), key=lambda i: (-score(a, i), i))
        for p in [i for i in ranked if usable[i][1] == usable[a][1]][:positives]:
            fits = [i for i in ranked if usable[i][1] != usable[a][1] and 30 * score(a, p) <= 100 * score(a, i) <= 90 * score(a, p)]
            out |= {(a, p, k + 1, i, score(a, p), score(a, i)) for k, i in enumerate(fits[:negatives])}
    return out


def test_equal_to_an_exhaustive_search(spark):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0.1, 0.3) for _ in range(12)], rng.randrange(3), "other", 0) for i in range(300)]
    rows += [(300 + i, rows[i][1], rng.randrange(3), "other", 0) for i in range(20)]  # ties
    rows += [(400, None, 1, "", 0), (401, [0.5, None], 1, "", 0), (402, [float("nan")] * 12, 1, "", 0), (403, [0.5] * 12, None, "", 0)]
    rows += [(410, [], 1, "", 0), (411, [0.5, 0.25], 2, "", 0), (None, [0.5] * 12, 1, "", 0), (412, [0.1] * 12, 77, "", 0)]
    rows += [rows[10], rows[20]]  # repeated rows
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got))
    assert set(got) == _expected(rows, lambda i: i % 10 == 0) and got
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0


def test_many_blocks_of_anchors_change_nothing(spark, monkeypatch):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 1) for _ in range(5)], i % 2, "", 0) for i in range(120)]
    monkeypatch.setattr(hn, "ANCHORS_A_BLOCK", 7)
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 3 == 0)
    assert {tuple(r) for r in found.collect()} == _expected(rows, lambda i: i % 3 == 0)


def test_scores_of_large_components_are_exact():
    rng = np.random.default_rng(1)
    left, right = (rng.integers(-(1 << 29), 1 << 29, (9, 7)) for _ in range(2))
    left[0] = right[0] = 1 << 29
    moduli = hn.choose_moduli(7, 7 << 58)
    split = lambda m: np.stack([(m + p // 2) % p - p // 2 for p in moduli]).astype(np.float32)
    assert (hn.exact_scores(split(left), split(right), moduli) == left @ right.T).all()
