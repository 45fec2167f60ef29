"""Secrets in texts: fixed patterns, and values that are hard to guess beside a credential word."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labspark.llm.guess_cost import COMMON_COSTS, COMMON_WORDS, guess_cost, word_costs
from labspark.llm.piece_model import default_model_path, whole_words

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Wider credential contexts, whose values count only if they are hard to guess.
_CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|(?:api|private|access|auth)[ _-]?key)["']?[ \t]*(?:[:=]|:=|=>)[ \t]*["']?([^\s"'<>,;|]{8,})""",
    re.ASCII | re.IGNORECASE,
)
#: What goes on after an assigned value, up to the characters that end a value in any context.
_REST = re.compile(r"""[^\s"'<>,;|]*""")
#: Values that take at least this many guesses (as a power of ten) are secrets.
MIN_GUESSES_LOG10 = 8.0

_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value_start", pa.int64()), ("guesses_log10", pa.float64())])
_KINDS = ("assign", "access", "hex", "guess")


_BRACKETS = {")": "(", "]": "[", "}": "{"}


def _without_closing(text: str, start: int, end: int, least: int) -> int:
    """The end of a value without closing brackets that were opened before it."""
    while end > least and (opening := _BRACKETS.get(text[end - 1])) and text.count(opening, start, end) < text.count(text[end - 1], start, end):
        end -= 1
    return end


def dictionary_costs(model_path: str | None = None) -> dict[str, float]:
    """Guessing costs of password words and of the whole words of a piece vocabulary, the frequent ones first."""
    return word_costs([*COMMON_WORDS, *whole_words(model_path or default_model_path())])


def secret_spans(text: str | None, words: dict[str, float] = COMMON_COSTS) -> list[dict]:
    """Spans (code points, end exclusive) of one text, by start and then kind.

    Kinds: assign (a credential word with a value of 6 or more characters),
    access (cloud access key ids), hex (24 or more hexadecimal digits) and guess
    (the whole value where an assigned one goes on with other characters, and any
    value in a credential context that is hard to guess and that no other span
    covers).  ``value_start`` is where the secret itself begins.
    """
    if not text:
        return []
    found = [("assign", *m.span(), m.start(2)) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span(), m.start()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span(), m.start()) for m in _HEX.finditer(text)]
    for kind, start, end, value in found[:]:
        if kind == "assign" and (whole := _without_closing(text, value, _REST.match(text, end).end(), end)) > end:
            found.append(("guess", start, whole, value))
    taken = sorted((start, end) for _, start, end, _ in found)
    at = reach = 0
    spans = [(kind, start, end, value, guess_cost(text[value:end], words)) for kind, start, end, value in found]
    for m in _CONTEXT.finditer(text):
        while at < len(taken) and taken[at][0] <= m.start(1):
            reach = max(reach, taken[at][1])
            at += 1
        end = _without_closing(text, m.start(1), m.end(), m.start(1))
        if reach < end and (cost := guess_cost(text[m.start(1) : end], words)) >= MIN_GUESSES_LOG10:
            spans.append(("guess", m.start(), end, m.start(1), cost))
    spans.sort(key=lambda s: (s[1], _KINDS.index(s[0])))
    return [dict(zip(("kind", "start", "end", "value_start", "guesses_log10"), s)) for s in spans]


def _scan(words: dict[str, float]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [secret_spans(t.as_py(), words) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, pa.list_(_SPAN))], [*batch.schema.names, "secrets"])

    return run


def _redact(words: dict[str, float]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text in batch["text"].to_pylist():
                parts, at = [], 0
                for span in secret_spans(text, words):
                    if span["end"] > at:
                        parts += [text[at : max(span["value_start"], at)], "[secret]" if span["value_start"] >= at else ""]
                        at = span["end"]
                texts.append(text if not parts else "".join([*parts, text[at:]]))
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, batch["text"].type))

    return run


def find_secrets(documents: DataFrame) -> DataFrame:
    """(doc_id, secrets) for every row; secrets are the spans of ``secret_spans``, none for a null text."""
    kind = "array<struct<kind: string, start: long, end: long, value_start: long, guesses_log10: double>>"
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(_scan(dictionary_costs()), f"doc_id long, text string, secrets {kind}").drop("text")


def redact_secrets(documents: DataFrame) -> DataFrame:
    """The same rows and columns, with each secret value in ``text`` replaced by ``[secret]``."""
    return documents.mapInArrow(_redact(dictionary_costs()), documents.schema)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_report(spark, root: str) -> DataFrame:
    """Counts and places of secrets in every document of ``<root>/documents.parquet``."""
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    fixed = F.filter("secrets", lambda s: s["kind"] != "guess")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(_joined(fixed), 256).alias("base_sha256"),
        _joined(F.col("secrets")).alias("spans"), F.array_max(F.transform("secrets", lambda s: s["guesses_log10"])).alias("max_guesses_log10"),
    )
