"""Removal of long byte strings that occur more than once, with suffix arrays in levels.

The index is a family of sorted suffix arrays.  Each new batch of documents gets
its own array.  Arrays of equal size merge, so a suffix is rewritten only a
logarithmic number of times; larger levels are scanned together with the new one.
Both read two arrays as one sorted sequence and find long matches as neighbours.

A match of 400 bytes always holds a sampled position with 201 matching bytes
after it (the smallest hash among 200 neighbours), so only the suffixes at those
positions are kept, about one in a hundred.  They are sorted by their first eight
bytes and a fingerprint of the first 201, so neighbours that agree in both have a
common start of at least 201 bytes.

An exact check of all 400-byte strings around the matches then decides what is
removed.  It looks for long runs of strings first, splits those that are not found
again as a whole, and counts single strings only where short runs still differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labspark.llm import tokens
from labspark.llm.repeated_passages import listed
from labspark.llm.storage import TextsByDocument, WrittenTable, finished, release_shuffles

_KEYS = "doc_id long, key long, n long"
_ARRAY = "head long, key long, n long"
#: Turns the key of a run into the mark that the run is to be split.
_SPLIT = 0x5A5A5A5A5A5A5A5A


def _counted(ids: pa.Array, text: np.ndarray, key: np.ndarray, **more: np.ndarray) -> pa.RecordBatch:
    """One row for each distinct key of a text, with its occurrences."""
    order = np.lexsort((key, text))
    text, key = text[order], key[order]
    new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (key[1:] != key[:-1])])) if len(key) else order
    columns = {"doc_id": ids.take(pa.array(text[new])), "key": pa.array(key[new].view(np.int64)), "n": pa.array(np.diff(np.append(new, len(key))))}
    columns |= {name: pa.array(values[order][new]) for name, values in more.items()}
    return pa.RecordBatch.from_pydict(columns)


def _grams(size: int) -> tuple[int, int, int]:
    """Lengths of the hashed parts by which strings form runs: long runs, short runs, single strings."""
    return size // 2 + 1, size - size // 25, size


class Windows:
    """All strings of ``size`` bytes in a slice of texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, size: int):
        self.sums, self.size = tokens.prefix_sums(tokens._VALUES[data]), size
        per_text = np.maximum(np.diff(offsets) - size + 1, 0)
        self.starts = tokens.ranges(offsets[:-1], per_text)
        self.text = np.repeat(np.arange(len(per_text)), per_text)

    def prints(self, gram: int) -> np.ndarray:
        at = np.arange(max(len(self.sums) - gram, 0))
        return tokens.span_hash(self.sums, at, at + gram)

    def runs(self, chosen: np.ndarray, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(lengths, texts, anchors, hashes) of runs of neighbouring ``chosen`` strings.

        The strings of a run share their anchor, the smallest hash of their parts
        of ``gram`` bytes.  Equal strings have equal anchors wherever they stand.
        """
        starts, text = self.starts[chosen], self.text[chosen]
        if gram == self.size or not len(starts):
            hashes = tokens.span_hash(self.sums, starts, starts + self.size)
            return np.ones(len(starts), np.int64), text, hashes, hashes
        anchor = tokens.window_minima(self.prints(gram), self.size - gram + 1)[starts]
        new = np.ones(len(starts), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (starts[1:] != starts[:-1] + 1)
        first = np.flatnonzero(new)
        lengths = np.diff(np.append(first, len(starts)))
        hashes = tokens.span_hash(self.sums, starts[first], starts[first + lengths - 1] + self.size)
        return lengths, text[first], anchor[first], hashes

    def places(self, starts: np.ndarray, lengths: np.ndarray, anchor: np.ndarray, gram: int) -> np.ndarray:
        """How often the anchor of each run stands in that run; periodic text repeats it."""
        if gram == self.size:
            return lengths
        spans = lengths + self.size - gram
        run = np.repeat(np.arange(len(spans)), spans)
        return np.bincount(run[self.prints(gram)[tokens.ranges(starts, spans)] == anchor[run]], minlength=len(spans))

    def sampled(self, gram: int) -> tuple[np.ndarray, np.ndarray]:
        """(positions, hashes) of the parts that are the smallest of some string of their own text."""
        prints, width = self.prints(gram), self.size - gram + 1
        if not len(self.starts):
            return self.starts, prints[:0]
        inside = np.zeros(len(prints) - width + 1, np.uint64)
        inside[self.starts] = tokens.window_minima(prints, width)[self.starts]
        edge = np.zeros(width - 1, np.uint64)
        highest = ~tokens.window_minima(~np.concatenate([edge, inside, edge]), width)
        at = np.flatnonzero(highest[: len(prints)] == prints)
        return at, prints[at]


def _suffixes(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in tokens.slices(batch["text"]):
                at, prints = Windows(data, offsets, size).sampled(_grams(size)[0])
                heads = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, 8)[at]).view(">u8").ravel() if len(at) else at
                text = np.searchsorted(offsets, at, "right") - 1
                yield _counted(batch["doc_id"].slice(row, end - row), text, prints, head=(heads.astype(np.uint64) ^ np.uint64(1 << 63)).view(np.int64))

    return run


def _join_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted suffixes, neighbours with a long common start made one row that counts both."""
    names = ["head", "key", "n"]
    held = [np.zeros(0, np.int64)] * 3
    for batch in batches:
        head, key, n = (np.concatenate([old, batch[c].to_numpy()]) for old, c in zip(held, names))
        if not len(head):
            continue
        first = np.flatnonzero(np.concatenate([[True], (head[1:] != head[:-1]) | (key[1:] != key[:-1])]))
        rows = [head[first], key[first], np.add.reduceat(n, first)]
        held = [column[-1:] for column in rows]
        yield pa.RecordBatch.from_arrays([pa.array(column[:-1]) for column in rows], names)
    yield pa.RecordBatch.from_arrays([pa.array(column) for column in held], names)


class SuffixLevels:
    """Suffix arrays of all batches so far.

    An array has one row a suffix and its number of occurrences, so a suffix of
    very many documents is no larger than others.  ``matches`` are the keys of
    suffixes that occur more than once.
    """

    def __init__(self, size: int = 400):
        self.size, self.levels, self.places, self.matches = size, [], [], None  # levels: (batches in it, array)

    def _scan(self, one: WrittenTable, other: WrittenTable) -> DataFrame:
        """Both arrays in one sorted order, with matching neighbours joined."""
        both = one.read().unionByName(other.read())
        return both.repartitionByRange("head", "key").sortWithinPartitions("head", "key").mapInArrow(_join_neighbours, _ARRAY)

    def add(self, documents: DataFrame) -> None:
        """Index a batch (doc_id, text) and note its long matches with itself and all levels."""
        places = WrittenTable(documents.mapInArrow(_suffixes(self.size), f"{_KEYS}, head long"))
        self.places.append(places)
        array = WrittenTable(places.read().groupBy("head", "key").agg(F.sum("n").alias("n")).sortWithinPartitions("head", "key"))
        batches = 1
        while self.levels and self.levels[-1][0] == batches:
            _, level = self.levels.pop()
            merged = WrittenTable(self._scan(level, array))
            level.remove()
            array.remove()
            array, batches = merged, 2 * batches
        found = array.read()
        for _, level in self.levels:
            found = found.unionByName(self._scan(level, array))
        found = found.where("n > 1").select("key")
        found = found if self.matches is None else found.unionByName(self.matches)
        self.matches = finished(found.distinct())
        self.levels.append((batches, array))

    def by_document(self) -> DataFrame:
        """(doc_id, keys): each document's suffixes that have a long match."""
        rows = self.places[0].read()
        for places in self.places[1:]:
            rows = rows.unionByName(places.read())
        return rows.join(self.matches, "key").groupBy("doc_id").agg(F.collect_set("key").alias("keys"))

    def remove(self) -> None:
        """Delete the stored arrays."""
        for table in [*self.places, *(level for _, level in self.levels)]:
            table.remove()


def _runs(size: int, depth: int):
    """Keys of the runs to look for: those at a matched suffix, or parts of the runs marked to be split."""
    grams = _grams(size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in tokens.slices(batch["text"]):
                found, part = Windows(data, offsets, size), batch.slice(row, end - row)
                chosen = np.arange(len(found.starts))
                for gram in grams[:depth]:
                    lengths, text, _, hashes = found.runs(chosen, gram)
                    chosen = chosen[np.repeat(listed(part["keys"], hashes ^ np.uint64(_SPLIT), text), lengths)]
                lengths, text, anchor, hashes = found.runs(chosen, grams[depth])
                first = chosen[np.cumsum(lengths) - lengths]
                if not depth:
                    matched = listed(part["keys"], anchor, text)
                    first, lengths, text, anchor, hashes = (column[matched] for column in (first, lengths, text, anchor, hashes))
                places = found.places(found.starts[first], lengths, anchor, grams[depth])
                yield _counted(part["doc_id"], text, hashes, anchor=anchor.view(np.int64), places=places)

    return run


def _again(runs: DataFrame) -> DataFrame:
    """The rows of ``runs`` with the total of their key and its first document."""
    return runs.join(runs.groupBy("key").agg(F.sum("n").alias("total"), F.min("doc_id").alias("first_doc")), "key")


def _to_split(rows: DataFrame) -> DataFrame:
    """(doc_id, key) of marks for runs that may hold repeated strings though they are not all repeated.

    That takes a run found once whose anchor stands in another place too.  Runs
    that do occur again may share strings with it if they have the same anchor,
    so the first document of each of those splits it as well.
    """
    anchors = rows.groupBy("anchor").agg(F.sum(F.col("n") * F.col("places")).alias("places"), F.min("total").alias("fewest"))
    unsure = anchors.where("places > 1 and fewest = 1").select("anchor")
    split = rows.where("total = 1 or doc_id = first_doc").join(unsure, "anchor", "left_semi")
    return split.select("doc_id", F.col("key").bitwiseXOR(F.lit(_SPLIT)).alias("key"))


def _repeated(found: Windows, keys: pa.Array) -> np.ndarray:
    """Starts of the strings in runs that occur again."""
    chosen, starts = np.arange(len(found.starts)), []
    for gram in _grams(found.size):
        lengths, text, _, hashes = found.runs(chosen, gram)
        starts.append(found.starts[chosen[np.repeat(listed(keys, hashes, text), lengths)]])
        chosen = chosen[np.repeat(listed(keys, hashes ^ np.uint64(_SPLIT), text), lengths)]
    return np.concatenate(starts)


def _remove(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            has_keys = batch["keys"].is_valid()
            for part_of_batch, search in ((batch.filter(has_keys), True), (batch.filter(pc.invert(has_keys)), False)):
                for row, end, data, offsets in tokens.slices(part_of_batch["text"]):
                    part = part_of_batch.slice(row, end - row)
                    starts = _repeated(Windows(data, offsets, size), part["keys"]) if search else offsets[:0]
                    gone = tokens.covered(starts, size, len(data))
                    kept = np.concatenate([[0], np.cumsum(~gone)])[offsets]
                    yield pa.RecordBatch.from_arrays(
                        [
                            part["doc_id"], pa.array(np.diff(offsets)), pa.array(np.diff(offsets) - np.diff(kept)),
                            tokens.span_lists(*tokens.runs(gone, offsets), offsets), tokens.strings(data[~gone], kept, pa.binary()),
                        ],
                        ["doc_id", "n_bytes", "n_removed", "removed", "kept"],
                    )

    return run


def remove_repeated_strings(documents: DataFrame, size: int = 400, batches: int = 4) -> DataFrame:
    """Each document without the bytes of ``size``-byte strings that start anywhere else too.

    ``documents`` needs doc_id (long) and text (UTF-8); they enter the index in
    ``batches`` parts.  Returns doc_id, n_bytes, n_removed, removed (byte spans,
    end exclusive) and kept (the other bytes; a cut may split a character).  All
    copies go, also within one document and in repeated rows.  Null and short
    texts keep all.  A row without doc_id is neither indexed nor changed.
    """
    texts = TextsByDocument(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    release_shuffles(documents.sparkSession)
    index = SuffixLevels(size)
    for k in range(batches):
        index.add(texts.read().where("doc_id is not null").where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == k))
    lists = finished(index.by_document())
    index.remove()
    decided, last = None, len(_grams(size)) - 1
    for depth in range(last + 1):
        runs = WrittenTable(texts.read().join(lists, "doc_id").mapInArrow(_runs(size, depth), f"{_KEYS}, anchor long, places long"))
        rows = _again(runs.read())
        found = rows.where("total > 1").select("doc_id", "key")
        if depth < last:
            found = found.unionByName(_to_split(rows))
        found = found.groupBy("doc_id").agg(F.collect_list("key").alias("keys"))
        if decided is not None:
            found = found.unionByName(decided).groupBy("doc_id").agg(F.flatten(F.collect_list("keys")).alias("keys"))
        lists = decided = finished(found)
        runs.remove()
    return texts.read().join(lists, "doc_id", "left").mapInArrow(
        _remove(size), "doc_id long, n_bytes long, n_removed long, removed array<struct<start: long, end: long>>, kept binary"
    )


def repeated_strings_report(spark, root: str) -> DataFrame:
    """Per document of ``<root>/documents.parquet``: bytes, removed bytes and a digest of the rest."""
    result = remove_repeated_strings(spark.read.parquet(f"{root}/documents.parquet"))
    return result.select(
        "doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), "removed"
    )
