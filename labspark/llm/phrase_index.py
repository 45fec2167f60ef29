"""A positional inverted index of document words, and test-set search in it.

The index is split by documents: each row holds the sorted terms of a run of
documents with the positions of each term.  A phrase is found by taking the
positions of its rarest term, shifting them to the phrase's start, and keeping
those at which the next rarer terms stand at their own offsets.  Proximity
search asks for the terms within a distance of the rarest one instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labspark.llm import tokens
from labspark.llm.storage import ensure_checkpoint_dir

#: Phrases sent to the executors at once; larger test sets take several passes.
PHRASES_A_PASS = 200_000

_INDEX = "doc_ids array<long>, first array<int>, terms array<long>, offsets array<int>, positions array<int>"
_FOUND = "row long, text int, doc_id long, n_words long, spans array<struct<start: long, end: long>>, items array<string>"


def _list(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))


def _index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in tokens.slices(batch["text"]):
            words = tokens.Words(data, offsets, tokens.ALPHANUMERIC, lower=True)
            order = np.argsort(words.hashes, kind="stable")
            ordered = words.hashes[order]
            new = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else order
            ids = batch["doc_id"].slice(row, end - row)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                    _list(words.first, pa.int32()),
                    _list(ordered[new].view(np.int64), pa.int64()),
                    _list(np.append(new, len(order)), pa.int32()),
                    _list(order, pa.int32()),
                ],
                ["doc_ids", "first", "terms", "offsets", "positions"],
            )


def build_index(documents: DataFrame) -> DataFrame:
    """Stored postings of all words of ``documents`` (doc_id, text), ready for any number of searches.

    Words are runs of ASCII letters and digits and of non-ASCII characters, in
    lower case for A to Z.  Null and empty texts are listed without words.  The
    index lies in the session's checkpoint folder.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    index = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_index_rows, _INDEX)
    return index.checkpoint().withColumn("row", F.monotonically_increasing_id())


def _values(column: pa.Array, row: int) -> np.ndarray:
    return column[row].values.to_numpy(zero_copy_only=False)


def _occurrences(terms, offsets, positions, phrases: np.ndarray, reach: int | None) -> tuple[np.ndarray, np.ndarray]:
    """(phrase number, position) of each occurrence among the postings of one index row.

    The position is that of the phrase's first word, or of its rarest term if
    ``reach`` is given.
    """
    none = np.zeros(0, np.int64)
    if not len(terms):
        return none, none
    at = np.minimum(np.searchsorted(terms, phrases), len(terms) - 1)
    number = np.flatnonzero((terms[at] == phrases).all(axis=1))
    if not len(number):
        return none, none
    at = at[number]
    frequency = np.diff(offsets)
    rarest_first = np.argsort(frequency[at], axis=1, kind="stable")
    width = np.int64(len(positions) + 2 * (reach or 0) + at.shape[1] + 2)
    postings = np.repeat(np.arange(len(terms)), frequency) * width + positions  # sorted by term, then position
    pick = lambda k: (np.take_along_axis(at, rarest_first[:, k : k + 1], 1)[:, 0], rarest_first[:, k])
    term, shift = pick(0)
    which = np.repeat(np.arange(len(number)), frequency[term])
    place = positions[tokens.ranges(offsets[term], frequency[term])].astype(np.int64)
    if reach is None:
        place = place - shift[which]
        keep = place >= 0
        which, place = which[keep], place[keep]
    for k in range(1, at.shape[1]):
        term, shift = pick(k)
        low, high = (place + shift[which], place + shift[which]) if reach is None else (np.maximum(place - reach, 0), place + reach)
        base = term[which] * width
        next_posting = np.minimum(np.searchsorted(postings, base + low), len(postings) - 1)
        keep = (postings[next_posting] >= base + low) & (postings[next_posting] <= base + high)
        which, place = which[keep], place[keep]
    return number[which], place


def _search(by_length: list[tuple[np.ndarray, np.ndarray]], reach: int | None):
    """by_length: for each phrase length, the word hashes (one row a phrase) and the phrases' items."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                first = _values(batch["first"], row).astype(np.int64)
                terms = _values(batch["terms"], row).view(np.uint64)
                offsets, positions = (_values(batch[c], row).astype(np.int64) for c in ("offsets", "positions"))
                hit = np.zeros(first[-1], bool)
                text_items: list[set[str]] = [set() for _ in first[1:]]
                for phrases, items in by_length:
                    number, place = _occurrences(terms, offsets, positions, phrases, reach)
                    length = phrases.shape[1] if reach is None else 1
                    text = np.searchsorted(first, place, "right") - 1
                    inside = place + length <= first[text + 1]
                    number, place, text = number[inside], place[inside], text[inside]
                    hit |= tokens.covered(place, length, len(hit))
                    for t, item in {*zip(text.tolist(), items[number].tolist())}:
                        text_items[t].add(item)
                n = len(text_items)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(n, batch["row"][row].as_py())),
                        pa.array(np.arange(n), pa.int32()),
                        batch["doc_ids"][row].values,
                        pa.array(np.diff(first)),
                        tokens.span_lists(*tokens.runs(hit, first), first),
                        pa.array([sorted(x) for x in text_items], pa.list_(pa.string())),
                    ],
                    ["row", "text", "doc_id", "n_words", "spans", "items"],
                )

    return run


def item_phrases(items: DataFrame, size: int) -> DataFrame:
    """(item_id, words): each run of ``size`` words of an item, or its whole text if that is shorter."""
    words = F.regexp_extract_all(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"), 1)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))
    return (
        items.select(F.col("item_id").cast("string").alias("item_id"), words.alias("w"))
        .where("item_id is not null and size(w) > 0")
        .select("item_id", F.explode(F.transform(starts, lambda i: F.slice("w", i, size))).alias("words"))
        .distinct()
    )


def _passes(phrases: DataFrame) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    """Phrases as arrays of bounded size, grouped by length."""
    rows = phrases.toLocalIterator(prefetchPartitions=False)
    while block := list(islice(rows, PHRASES_A_PASS)):
        texts = pa.array([" ".join(r.words) for r in block])
        _, _, data, offsets = next(tokens.slices(texts, max_bytes=1 << 40))
        words = tokens.Words(data, offsets, tokens.ALPHANUMERIC, lower=True)
        lengths, ids = words.counts(), np.array([r.item_id for r in block], object)
        yield [
            (words.hashes[words.first[:-1][lengths == n][:, None] + np.arange(n)], ids[lengths == n])
            for n in np.unique(lengths)
        ]


def find_phrases(index: DataFrame, phrases: DataFrame, reach: int | None = None) -> DataFrame:
    """For every indexed document the phrases (item_id, words) that it holds.

    Returns doc_id, n_words, spans (word spans found, end exclusive, merged
    within a pass), n_hit (words in spans) and items (sorted ids).  Phrases match
    exactly and within one document.  With ``reach``, a phrase matches where all
    its terms stand within ``reach`` words of its rarest one, in any order; its
    span is then that word.  Without phrases, every document is clean.
    """
    found = None
    for block in _passes(phrases):
        matches = index.mapInArrow(_search(block, reach), _FOUND)
        found = matches if found is None else found.unionByName(matches)
    if found is None:
        found = index.mapInArrow(_search([], reach), _FOUND)
    places = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["end"] - 1)))
    return (
        found.groupBy("row", "text")
        .agg(
            F.first("doc_id").alias("doc_id"),
            F.first("n_words").alias("n_words"),
            F.flatten(F.collect_list("spans")).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
        .select("doc_id", "n_words", "spans", F.size(F.array_distinct(places)).cast("long").alias("n_hit"), "items")
    )


def contaminated_documents(documents: DataFrame, benchmark: DataFrame, size: int = 13, min_percent: int = 5) -> DataFrame:
    """Every document with the benchmark passages in it and whether they make it contaminated.

    A passage is ``size`` consecutive words of a benchmark item (item_id, text),
    or a whole shorter item.  A document is contaminated if passages hold at
    least ``min_percent`` percent of its words.  Null texts have no words.
    """
    found = find_phrases(build_index(documents), item_phrases(benchmark, size))
    return found.withColumn("contaminated", F.expr(f"n_hit > 0 and 100 * n_hit >= {min_percent} * n_words"))


def contamination_report(spark, root: str) -> DataFrame:
    """Benchmark passages in each document of ``<root>/documents.parquet``."""
    read = lambda name: spark.read.parquet(f"{root}/{name}.parquet")
    found = contaminated_documents(read("documents"), read("benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "spans",
    )
