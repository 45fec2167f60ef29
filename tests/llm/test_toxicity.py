"""Toxicity on made-up texts: abusive ones are planted, some with wrong marks."""

from __future__ import annotations

import random

import numpy as np

from labspark.llm import toxicity as tx

DOCS = "doc_id long, text string, toxic int, score double"


def _rows(n: int = 400):
    rng = random.Random(2)
    plain = ["the", "end", "river", "stone", "über", "walks", "slowly", "home", "music", "paper"]
    insults = ["idiot", "Moron", "grobnik", "PATHETIC", "scum"]  # one of them made up, to be learned
    docs, truth = [], []
    for i in range(n):
        words = [rng.choice(plain) for _ in range(rng.randint(3, 120))]
        toxic = i % 5 == 0
        if toxic:
            for _ in range(rng.randint(1, 4)):
                words.insert(rng.randrange(len(words)), rng.choice(insults) + rng.choice(["", ",", "."]))
        docs.append((i, " ".join(words), 7, 0.5))
        truth.append(toxic)
    return docs, truth


def test_held_out_texts_are_told_apart(spark):
    docs, truth = _rows()
    odd = [(1000, None, 0, 0.0), (1001, "", 0, 0.0), (1002, "river stone " * 60_000, 0, 0.0), (1003, "river " * 200_000 + "you idiot", 0, 0.0)]
    documents = spark.createDataFrame(docs + odd + docs[:1], DOCS).repartition(3)
    wrong = {15, 22, 105, 203}
    marks = [(i, int(truth[i] != (i in wrong)), "x") for i in range(0, 300)] + [(5, None, "x"), (6, 9, "x"), (None, 1, "x"), (10, 1, "x")]
    model = tx.learn_toxicity(documents, spark.createDataFrame(marks, "doc_id long, toxic int, text string"))
    assert "grobnik" in model.learned
    scores = [(r.doc_id, r.score) for r in model.score(documents).collect()]
    assert len(scores) == len(docs) + len(odd) + 1
    by_id = dict(scores)
    assert [by_id[i] >= 0.5 for i in range(300, 400)] == truth[300:]
    assert by_id[1000] == by_id[1001] < 0.5 and by_id[1002] < 0.5 <= by_id[1003]


def test_without_marks_or_texts(spark):
    docs, _ = _rows(5)
    none = spark.createDataFrame([], "doc_id long, toxic int")
    documents = spark.createDataFrame(docs, DOCS)
    assert {r.score for r in tx.learn_toxicity(documents, none).score(documents).collect()} == {0.5}
    assert tx.learn_toxicity(documents.limit(0), none).score(documents.limit(0)).count() == 0


def test_voters_that_fire_together_are_not_two_witnesses():
    rng = np.random.default_rng(0)
    truth = rng.random(4000) < 0.3
    fires = lambda hit, false: np.where(truth, rng.random(4000) < hit, rng.random(4000) < false).astype(int)
    weak, good = fires(0.5, 0.2), fires(0.8, 0.03)
    marks = np.where(rng.random(4000) < 0.05, ~truth, truth).astype(int)
    once = tx.posterior_labels(np.column_stack([good, weak]), marks)
    thrice = tx.posterior_labels(np.column_stack([good, weak, weak, weak]), marks)
    assert np.abs(once - thrice).mean() < 0.02
    assert ((once > 0.5) == truth).mean() > 0.94
