"""Quality verdicts from text statistics and from lines that a host repeats.

All work is column expressions: no Python runs on the executors.  A line that
stands in many different documents of one host (menus, notices, footers) is
boilerplate.  It is taken out, and a document that loses most of its text that
way is rejected, as are very short and very repetitive ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labspark.llm.storage import finished

_SPACES = " \t\n\u000b\f\r"
_SYMBOLS = "#*$%&|<>"

#: A document needs this many words.
MIN_WORDS = 50
#: Largest percentage of words in repeated three-word runs.
MAX_REPEATED = 50
#: A line is boilerplate from this many documents of its host.
MIN_LINE_DOCUMENTS = 20
#: Parts that the documents of a boilerplate line are dealt over, as one line can stand in most documents.
_LINE_PARTS = 32
#: A document is rejected if boilerplate lines hold more than this share of it.
MAX_REMOVED_SHARE = 0.5


def let(value: Column, body) -> Column:
    """``body(value)``, with the value computed once a row."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def window_hashes(words: Column) -> Column:
    """A hash for each run of three words; none for shorter texts."""
    at = F.when(F.size(words) >= 3, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(F.array().cast("array<int>"))
    return F.transform(at, lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]))


def repeated_words(hashes: Column) -> Column:
    """Number of words inside three-word runs that the text holds twice or more."""

    def count(found: Column) -> Column:
        same = lambda x, i, j: F.coalesce(F.get(found, j)["h"] == x["h"], F.lit(False))
        again = F.filter(found, lambda x, i: same(x, i, i - 1) | same(x, i, i + 1))
        return F.size(F.array_distinct(F.flatten(F.transform(again, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    placed = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    # sorting is only needed where some run repeats
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(F.sort_array(placed), count))


def text_statistics(documents: DataFrame) -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (long) to each document."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: _without(line, _SPACES) != "")
    counted = let(words_of(text), lambda w: F.struct(F.size(w).alias("n"), let(window_hashes(w), repeated_words).alias("r")))
    return (
        documents.withColumn("_counted", counted)
        .withColumn("n_words", F.col("_counted.n").cast("long"))
        .withColumn("word_chars", F.length(_without(text, _SPACES)).cast("long"))
        .withColumn("n_symbols", (F.length(text) - F.length(_without(text, _SYMBOLS))).cast("long"))
        .withColumn("n_dup_lines", let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"))
        .withColumn("n_repeat_words", F.col("_counted.r").cast("long"))
        .drop("_counted")
    )


def _host_lines(host: Column, text: Column) -> Column:
    """(line, chars, place) of every non-blank line; ``line`` hashes it with its host, with case, spacing and digits levelled."""
    plain = lambda line: F.translate(F.lower(_without(line, _SPACES)), "123456789", "000000000")
    lines = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n"),
        lambda line, i: let(plain(line), lambda p: F.struct(F.xxhash64(host, p).alias("line"), F.length(p).alias("chars"), i.alias("place"))),
    )
    return F.filter(lines, lambda x: x["chars"] > 0)


def boilerplate_lines(documents: DataFrame, min_documents: int = MIN_LINE_DOCUMENTS) -> DataFrame:
    """(_key, boilerplate): the places and characters of lines that many different documents of the host hold.

    ``documents`` has _host, _key (one value a document) and text.  Documents
    with exactly the same text count as one.
    """
    lines = finished(documents.select("_key", F.xxhash64("text").alias("copy"), _host_lines(F.col("_host"), F.col("text")).alias("lines")))
    different = lines.select("copy", F.explode("lines.line").alias("line")).distinct()
    frequent = different.groupBy("line").count().where(F.col("count") >= min_documents)
    part = F.explode(F.sequence(F.lit(0), F.lit(_LINE_PARTS - 1))).alias("part")
    placed = lines.select("_key", F.pmod("_key", F.lit(_LINE_PARTS)).cast("int").alias("part"), F.inline("lines"))
    # a set, as rows given twice share their key
    return placed.join(frequent.select("line", part), ["line", "part"]).groupBy("_key").agg(F.collect_set(F.struct("place", "chars")).alias("boilerplate"))


def judge_documents(documents: DataFrame) -> DataFrame:
    """Every document with its statistics, verdict and text without boilerplate lines.

    ``documents`` needs ``doc_id``, ``text`` and ``source``.  Adds the columns of
    ``text_statistics``, base_failed, removed_chars (non-blank characters in
    boilerplate lines), kept and clean_text.  A null text has no words and fails;
    documents without source form one host.  Columns of these names are replaced.
    """
    added = ["boilerplate", "_host", "_key"]
    keyed = documents.drop(*added).withColumn("_host", F.coalesce("source", F.lit(""))).withColumn("_key", F.xxhash64("doc_id", "_host", "text"))
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    removed = F.aggregate("boilerplate", F.lit(0).cast("long"), lambda n, x: n + x["chars"])
    rest = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains(F.col("boilerplate.place"), i)), "\n")
    return (
        text_statistics(keyed)
        .withColumn("base_failed", base_failed)
        .join(boilerplate_lines(keyed), "_key", "left")
        .withColumn("removed_chars", F.coalesce(removed, F.lit(0).cast("long")))
        .withColumn("kept", ~F.col("base_failed") & (F.col("removed_chars") <= MAX_REMOVED_SHARE * F.col("word_chars")))
        .withColumn("clean_text", F.when(F.col("removed_chars") == 0, F.col("text")).otherwise(rest))
        .drop(*added)
    )


def quality_report(spark, root: str) -> DataFrame:
    """Statistics and verdict of every document of ``<root>/documents.parquet``."""
    judged = judge_documents(spark.read.parquet(f"{root}/documents.parquet"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed_chars"
    )
