"""Removal of passages that an earlier document already holds.

Every window of ``size`` consecutive words gets a Rabin-Karp hash.  Spark counts
the hashes, and each word of a window that starts in a document of smaller id
too is removed; overlapping windows merge into maximal removed spans.

Most windows occur once.  To keep those out of the shuffle, a first pass counts
the windows' anchors (the smallest hash of their 20-word runs, shared by
neighbouring windows); a window whose anchor is in no other document cannot
repeat.  The decision rests on all windows, none is skipped by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labspark.llm import tokens
from labspark.llm.shared_keys import keys_by_document

_GRAM = 20
_KEYS = "doc_id long, key long, n long"


def _key_batch(ids: pa.Array, text: np.ndarray, key: np.ndarray) -> pa.RecordBatch:
    text, key = tokens.distinct_pairs(text, key)
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(text)), pa.array(key.view(np.int64)), pa.array(np.ones(len(key), np.int64))],
        ["doc_id", "key", "n"],
    )


def _anchor_keys(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in tokens.slices(batch["text"]):
                words = tokens.Words(data, offsets)
                starts, _ = words.windows(size)
                found = tokens.anchors(words.hashes, starts, size, min(_GRAM, size))
                text = np.searchsorted(words.first, starts, "right") - 1
                new = np.ones(len(starts), bool)
                new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
                yield _key_batch(batch["doc_id"].slice(row, end - row), text[new], found[new])

    return run


def listed(lists: pa.Array, values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Whether each value is in the list of its text."""
    keys = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    if not len(keys) or not len(values):
        return np.zeros(len(values), bool)
    owner = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    spread = lambda h, t: h ^ tokens.mix((t + 1).astype(np.uint64))
    return np.isin(spread(values, text), spread(keys, owner))


def _window_keys(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch["keys"].is_valid())
            for row, end, data, offsets in tokens.slices(batch["text"]):
                words = tokens.Words(data, offsets)
                starts, hashes = words.windows(size)
                text = np.searchsorted(words.first, starts, "right") - 1
                found = tokens.anchors(words.hashes, starts, size, min(_GRAM, size))
                shared = listed(batch["keys"].slice(row, end - row), found, text)
                yield _key_batch(batch["doc_id"].slice(row, end - row), text[shared], hashes[shared])

    return run


def _remove(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in tokens.slices(batch["text"]):
                words = tokens.Words(data, offsets)
                starts, hashes = words.windows(size)
                text = np.searchsorted(words.first, starts, "right") - 1
                repeated = listed(batch["keys"].slice(row, end - row), hashes, text)
                gone = tokens.covered(starts[repeated], size, len(words))
                kept = ~gone
                # kept words, each followed by a space but the last of its text
                lengths = (words.ends - words.starts + 1)[kept]
                out = np.append(data, np.uint8(32))[np.minimum(tokens.ranges(words.starts[kept], lengths), len(data))]
                stops = np.cumsum(lengths)
                out[stops - 1] = 32
                kept_before = np.concatenate([[0], np.cumsum(kept)])[words.first]
                bounds = np.concatenate([[0], stops])[kept_before]
                last = bounds[1:][np.diff(bounds) > 0] - 1
                keep = np.ones(len(out), bool)
                keep[last] = False
                bounds = bounds - np.concatenate([[0], np.cumsum(np.diff(bounds) > 0)])
                n_words = words.counts()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(row, end - row),
                        pa.array(n_words),
                        pa.array(n_words - np.diff(kept_before)),
                        tokens.span_lists(*tokens.runs(gone, words.first), words.first),
                        tokens.strings(out[keep], bounds),
                    ],
                    ["doc_id", "n_words", "n_removed", "removed", "kept_text"],
                )

    return run


def remove_repeated_passages(documents: DataFrame, size: int = 50) -> DataFrame:
    """Each document without the words of windows that an earlier document holds.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns doc_id, n_words, n_removed, removed (word spans, end exclusive) and
    kept_text (kept words joined by one space).  A null or empty text has no
    words; a text shorter than ``size`` words keeps all.  Rows of one doc_id do
    not remove each other, and a row without doc_id keeps its text.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    named = docs.where("doc_id is not null")
    anchors = named.mapInArrow(_anchor_keys(size), _KEYS)
    windows = docs.join(keys_by_document(anchors), "doc_id", "left").mapInArrow(_window_keys(size), _KEYS)
    removable = keys_by_document(windows, only_later=True)
    return docs.join(removable, "doc_id", "left").mapInArrow(
        _remove(size),
        "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, kept_text string",
    )


def removed_passages_report(spark, root: str) -> DataFrame:
    """Per document of ``<root>/documents.parquet``: words, removed words and a digest of what is kept."""
    result = remove_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return result.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "removed")
