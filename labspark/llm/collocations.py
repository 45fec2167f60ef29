"""Phrases whose words stand together far more often than apart, per language.

Prefix-free parsing: each text is cut where the hash of three consecutive words
meets a condition.  Neighbouring chunks share those three words, so every phrase
of up to four words lies whole in a chunk, and copied text gives the same chunks
wherever it stands.  Spark counts equal chunks; phrases are then counted once in
each different chunk and weighted by how often it occurs.  A phrase that lies
wholly in the words shared with the chunk before is left to that chunk.

Most phrases are rare, and a phrase can only be frequent if its parts are.  So
single words, then pairs, then runs of three are counted by hash first.  The
frequent hashes of each step fill a filter of fixed size, which may let rare phrases
pass to the next but drops no frequent one; what passes all is counted by its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labspark.llm import tokens
from labspark.llm.storage import WrittenTable, finished, release_shuffles

LONGEST = 4
#: Words shared by neighbouring chunks: all but one of the longest phrase.
_SHARED = LONGEST - 1
#: One in so many places ends a chunk.
_SPACING = 64
#: Bits of the filter (2**27 bits are 16 MB), whatever the size of the corpus.
_FILTER_BITS = 27
_SLICE_BYTES = 4 << 20

_WORD_BYTES = np.ones(256, bool)
_WORD_BYTES[[32, 9]] = False
#: Bytes that end a piece of text; no phrase runs over one.
_BREAKS = np.zeros(256, bool)
_BREAKS[np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8)] = True
_WORD_BYTES[_BREAKS] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE, _NEW_PIECE = 32, 10

_CHUNKS = "lang string, chunk binary, opens boolean, n_words long"


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of each text: lower-cased words, each followed by a space or, before a new piece, a line end."""
    for batch in batches:
        for row, end, data, offsets in tokens.slices(batch["text"], _SLICE_BYTES):
            words = tokens.Words(data, offsets, _WORD_BYTES, lower=True)
            if not len(words):
                continue
            breaks = np.concatenate([[0], np.cumsum(_BREAKS[data])])
            ends_piece = np.ones(len(words), bool)
            ends_piece[:-1] = breaks[words.starts[1:]] != breaks[words.ends[:-1]]
            # the words once more, one byte between them
            lengths = words.ends - words.starts + 1
            at = np.concatenate([[0], np.cumsum(lengths)])
            plain = _LOWER[data[np.minimum(tokens.ranges(words.starts, lengths), len(data) - 1)]]
            plain[at[1:] - 1] = np.where(ends_piece, _NEW_PIECE, _SPACE)
            marked = words.hashes ^ np.where(ends_piece, np.uint64(0x5851F42D4C957F2D), np.uint64(0))
            cuts, hashes = tokens.window_hashes(marked, words.first, _SHARED)
            text_of = np.searchsorted(words.first, cuts, "right") - 1
            # the last words of a text end its last chunk anyway
            chosen = (hashes % np.uint64(_SPACING) == 0) & (cuts + _SHARED < words.first[text_of + 1])
            cuts = cuts[chosen]
            filled = words.first[:-1][np.diff(words.first) > 0]
            starts = np.concatenate([filled, cuts])
            opens = np.concatenate([np.ones(len(filled), bool), np.zeros(len(cuts), bool)])
            order = np.argsort(starts, kind="stable")
            starts, opens = starts[order], opens[order]
            # a chunk ends with the shared words of the next, or with its text
            stops = np.append(starts[1:] + _SHARED, len(words))
            last = np.append(opens[1:], True)
            stops[last] = np.append(starts[1:], len(words))[last]
            sizes = at[stops] - at[starts]
            text = np.searchsorted(words.first, starts, "right") - 1
            chunk = tokens.strings(plain[tokens.ranges(at[starts], sizes)], np.concatenate([[0], np.cumsum(sizes)]), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch["lang"].slice(row, end - row).take(pa.array(text)), chunk, pa.array(opens), pa.array(stops - starts - np.where(opens, 0, _SHARED))],
                ["lang", "chunk", "opens", "n_words"],
            )


class _Phrases:
    """Words and phrases of a batch of chunks, without those that the chunk before counts."""

    def __init__(self, batch: pa.RecordBatch, row: int, end: int, data: np.ndarray, offsets: np.ndarray):
        self.data, self.row = data, row
        members = np.ones(256, bool)
        members[[_SPACE, _NEW_PIECE]] = False
        self.words = tokens.Words(data, offsets, members)
        first = self.words.first
        numbers = lambda name: batch[name].slice(row, end - row).to_numpy(zero_copy_only=False)
        self.weight, self.lang_key = numbers("weight"), numbers("lang_key").view(np.uint64)
        self.chunk = self.words.text_of_word()
        place = np.arange(len(self.words)) - first[self.chunk]
        #: Whether a phrase that ends with this word belongs to this chunk.
        self.own = (place >= _SHARED) | numbers("opens")[self.chunk]
        #: Number of the piece that each word belongs to; a piece never runs over a chunk's end.
        ends_piece = data[self.words.ends] == _NEW_PIECE
        ends_piece[first[1:][np.diff(first) > 0] - 1] = True
        self.piece = np.cumsum(ends_piece) - ends_piece

    def of(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(first word, key) of all phrases of ``size`` words, shared ones included."""
        starts = np.arange(max(len(self.words) - size + 1, 0))
        starts = starts[self.piece[starts] == self.piece[starts + size - 1]]
        sums = tokens.prefix_sums(self.words.hashes)
        return starts, tokens.mix(tokens.span_hash(sums, starts, starts + size) ^ self.lang_key[self.chunk[starts]] ^ np.uint64(size))


def _grouped(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(position of one member, key, summed weight) of each different key."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(keys) else order
    return order[new], ordered[new], np.add.reduceat(weights[order], new) if len(new) else weights[:0]


def _passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys >> np.uint64(64 - _FILTER_BITS)
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def _possible(phrases: _Phrases, size: int, bits: np.ndarray, part: int) -> tuple[np.ndarray, np.ndarray]:
    """Phrases of this chunk all of whose parts of ``part`` words pass the filter."""
    passing = np.zeros(len(phrases.words) + 1, bool)
    starts, keys = phrases.of(part)
    passing[starts] = _passes(bits, keys)
    starts, keys = phrases.of(size)
    good = phrases.own[starts + size - 1]
    for shift in range(size - part + 1):
        good &= passing[starts + shift]
    return starts[good], keys[good]


def _count_hashes(size: int, shared_bits):
    """Keys of the phrases of ``size`` words whose parts one word shorter may be frequent, with weighted counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if shared_bits is None else np.frombuffer(shared_bits.value, np.uint64)
        for batch in batches:
            for row, end, data, offsets in tokens.slices(batch["chunk"], _SLICE_BYTES):
                phrases = _Phrases(batch, row, end, data, offsets)
                if bits is None:
                    starts, keys = phrases.of(size)
                    own = phrases.own[starts + size - 1]
                    starts, keys = starts[own], keys[own]
                else:
                    starts, keys = _possible(phrases, size, bits, size - 1)
                _, keys, counts = _grouped(keys, phrases.weight[phrases.chunk[starts]])
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])

    return run


def _count_texts(filters):
    """Words and phrases that may be frequent, by their text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = [np.frombuffer(f.value, np.uint64) for f in filters]
        for batch in batches:
            for row, end, data, offsets in tokens.slices(batch["chunk"], _SLICE_BYTES):
                phrases = _Phrases(batch, row, end, data, offsets)
                for size in range(1, LONGEST + 1):
                    part = min(size, len(bits))
                    starts, keys = _possible(phrases, size, bits[part - 1], part)
                    member, _, counts = _grouped(keys, phrases.weight[phrases.chunk[starts]])
                    starts = starts[member]
                    from_byte, to_byte = phrases.words.starts[starts], phrases.words.ends[starts + size - 1]
                    text = data[tokens.ranges(from_byte, to_byte - from_byte)]
                    texts = tokens.strings(text, np.concatenate([[0], np.cumsum(to_byte - from_byte)]))
                    langs = batch["lang"].slice(row, end - row).take(pa.array(phrases.chunk[starts]))
                    yield pa.RecordBatch.from_arrays(
                        [langs, texts, pa.array(np.full(len(starts), size, np.int32)), pa.array(counts)], ["lang", "phrase", "size", "a"]
                    )

    return run


def _frequent_filter(counts: DataFrame, least: int):
    """A broadcast bit filter of the keys that occur at least ``least`` times.

    It has 2**27 bits at any number of keys; Spark joins the bits of a 64-bit
    word before any of them reaches the driver.
    """
    position = F.shiftrightunsigned("key", 64 - _FILTER_BITS)
    frequent = counts.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - _FILTER_BITS}) & 63 as int))")
    words = frequent.groupBy(F.shiftright(position, 6).alias("at")).agg(F.bit_or(bit).alias("bits"))
    found = words.toArrow()
    bits = np.zeros(1 << (_FILTER_BITS - 6), np.int64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy()
    return counts.sparkSession.sparkContext.broadcast(bits.tobytes())


def _words_from_to(phrase: str, start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def phrase_counts(documents: DataFrame, least: int = 30) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, size, a) of all words and phrases that occur ``least`` times, and (lang, n) of all words."""
    spark = documents.sparkSession
    docs = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    table = WrittenTable(
        docs.mapInArrow(_parse, _CHUNKS).groupBy("lang", "chunk", "opens").agg(F.count(F.lit(1)).alias("weight"), F.first("n_words").alias("n_words"))
    )
    chunks = table.read().withColumn("lang_key", F.xxhash64("lang"))
    totals = finished(chunks.groupBy("lang").agg(F.sum(F.col("weight") * F.col("n_words")).alias("n")))
    filters = []
    for size in range(1, LONGEST):
        release_shuffles(spark)
        shorter = filters[-1] if filters else None
        filters.append(_frequent_filter(chunks.mapInArrow(_count_hashes(size, shorter), "key long, n long"), least))
    counted = chunks.mapInArrow(_count_texts(filters), "lang string, phrase string, size int, a long")
    counts = finished(counted.groupBy("lang", "phrase", "size").agg(F.sum("a").alias("a")).where(F.col("a") >= least))
    table.remove()
    return counts, totals


def collocations(documents: DataFrame, least: int = 30, covered: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words of each language, by how firmly their words hold together.

    ``documents`` needs ``text`` and ``lang`` (null counts as ``und``); other
    columns are ignored.  ASCII letters are lower-cased; punctuation and line
    ends split a text into pieces, and no phrase runs over them.  A phrase needs
    ``least`` occurrences, overlapping ones included.  Cut after its first words
    into parts that occur l and r times, it scores floor(2000000 * a / (l + r));
    its weakest cut counts.  A phrase is left out if a longer one with ``covered``
    percent of its occurrences contains it.

    Returns lang, rank (from 1), phrase, a (occurrences), l, r, n (words of the
    language) and score.  Null and empty texts have no words; repeated rows
    count as often as they stand there.
    """
    counts, totals = phrase_counts(documents, least)
    phrases = counts.where("size > 1")
    cuts = phrases.select("lang", "phrase", "size", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "*", _words_from_to("phrase", 1, F.col("k")).alias("left"), _words_from_to("phrase", F.col("k") + 1, F.col("size") - F.col("k")).alias("right")
    )
    part = lambda name, number: counts.select("lang", F.col("phrase").alias(name), F.col("a").alias(number))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    score = F.expr("(cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0))) div (cast(l as decimal(19,0)) + cast(r as decimal(19,0)))")
    weakest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # phrases inside longer ones: every run of 2 to size - 1 words
    inner = phrases.where("size > 2").select(
        "lang", F.col("a").alias("longer"), "phrase", F.explode(F.expr(
            "flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1), s -> struct(s as s, n as n))))"
        )).alias("run"), F.split("phrase", " ").alias("words"),
    )
    inner = inner.select("lang", F.array_join(F.slice("words", F.col("run.s"), F.col("run.n")), " ").alias("phrase"), "longer")
    longest = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    hundredfold = lambda c, n: F.col(c).cast("decimal(19,0)") * F.lit(n)
    free = weakest.join(longest, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (hundredfold("longer", 100) < hundredfold("a", covered))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def collocations_report(spark, root: str) -> DataFrame:
    """The firmest phrases of each language of ``<root>/documents.parquet``."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))
