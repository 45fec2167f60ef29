"""Collocations against a plain count of all phrases in small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from labspark.llm import collocations as co

SCHEMA = "doc_id long, text string, lang string, phrase string, a long"


def _expected(rows, least, covered, top):
    counts, total = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, tuple(words[i : i + n])) for n in range(1, 5) for i in range(len(words) - n + 1))
    found = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    hidden = {
        (lang, p[i : i + n])
        for (lang, p), a in found.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
        if 100 * a >= covered * counts[lang, p[i : i + n]]
    }
    ranked: dict = {}
    for (lang, p), a in found.items():
        if (lang, p) not in hidden:
            sides = [(counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p))]
            score, k = min((2000000 * a // (l + r), k) for k, (l, r) in enumerate(sides))
            ranked.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), sides[k]))
    return {
        (lang, i + 1, p.decode(), -a, *sides, total[lang], -s)
        for lang, rows in ranked.items() for i, (s, a, p, sides) in enumerate(sorted(rows)[:top])
    }


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = ["The", "end", "of", "é", "日本", "to", "new", "york", "x", "idea"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(n))
    copied = text(700)
    made = [(i, text(rng.randint(1, 300)), rng.choice(["en", "fr", None]), "other", 0) for i in range(40)]
    made += [(50 + i, text(i) + copied + text(5), "en", "", 0) for i in range(6)]
    made += [(60, None, "en", "", 0), (61, "", "en", "", 0), (62, " .\n!", "de", "", 0), (63, "one", "de", "", 0), (64, "x " * 3000, "en", "", 0)]
    return made + [made[3]] * 2


def test_equal_to_a_plain_count(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for least, covered, top in [(5, 80, 10_000), (30, 60, 7)]:
        got = [tuple(r) for r in co.collocations(docs, least, covered, top).collect()]
        assert len(got) == len(set(got)) and set(got) == _expected(rows, least, covered, top)


def test_chunks_of_any_length_count_alike(spark, rows, monkeypatch):
    monkeypatch.setattr(co, "_SPACING", 2)
    docs = spark.createDataFrame(rows, SCHEMA)
    assert {tuple(r) for r in co.collocations(docs, 5).collect()} == _expected(rows, 5, 80, 2000)


def test_a_table_without_rows_gives_none(spark):
    assert co.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
