"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Scores are exact integer inner products.  Components are rounded down to
integers and kept as residues modulo several small primes.  One float32 matrix
product per prime is exact, as its sums stay below 2**24; the signed scores are
put together again by the Chinese remainder theorem (mixed radix digits).

Anchors are dealt into blocks of bounded size and the rows into a fixed number
of parts.  A task holds one block of anchors and streams one part of the rows
past it, keeping the best few of each anchor.  So memory does not grow with the
table, and no pair of rows is ever written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labspark.llm.storage import finished

#: Anchors held by one task, and parts of the rows for each block of anchors.
ANCHORS_A_BLOCK = 4096
PARTS = 16
#: Scores computed at once.
_CELLS = 1 << 21
#: Integers up to this are exact in float32.
_EXACT = 1 << 24
#: Scores must stay below this.
_LARGEST = 1 << 62

_ROWS = "vec_id long, label long, parts binary"
_HITS = "anchor_id long, place int, vec_id long, score long"


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % k for k in range(2, int(n**0.5) + 1))


def choose_moduli(length: int, largest: int) -> list[int]:
    """Primes for vectors of ``length`` components whose scores lie within +-``largest``.

    Each is small enough for exact float32 sums of centred residues.  Their product passes
    four times the largest score, so digits that rounding leaves just outside
    their range still give the right number.
    """
    candidate = 2 * int((_EXACT / max(length, 1)) ** 0.5) + 1
    moduli, product = [], 1
    while product <= 4 * largest + 4:
        while not _is_prime(candidate) or candidate == 2:
            candidate -= 1
            if candidate < 3:
                raise ValueError(f"vectors of {length} components are too long for exact scores")
        moduli.append(candidate)
        product *= candidate
        candidate -= 1
    return moduli


def _centred(values: np.ndarray, prime: int) -> np.ndarray:
    return values - np.float32(prime) * np.rint(values / np.float32(prime))


def exact_scores(left: np.ndarray, right: np.ndarray, moduli: list[int]) -> np.ndarray:
    """Inner products of all rows of ``left`` and ``right``: residues of shape (prime, row, component)."""
    digits: list[np.ndarray] = []
    total = None
    weight = 1
    for k, prime in enumerate(moduli):
        rest = _centred(left[k] @ right[k].T, prime)
        # subtract what the digits so far stand for, then divide by their weight
        step = 1
        for digit, earlier in zip(digits, moduli):
            factor = step % prime
            rest = _centred(rest - digit * np.float32(factor if 2 * factor < prime else factor - prime), prime)
            step *= earlier
        inverse = pow(weight, -1, prime)
        digit = _centred(rest * np.float32(inverse if 2 * inverse < prime else inverse - prime), prime)
        digits.append(digit)
        part = digit.astype(np.int64)
        if k:
            part *= np.int64((weight + (1 << 63)) % (1 << 64) - (1 << 63))
        total = part if total is None else total + part
        weight *= prime
    return total


def _components(column: pa.Array, length: int | None) -> tuple[np.ndarray, np.ndarray]:
    """(valid, values): rows without null or non-finite components, padded with zeros to one length."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = column.flatten().cast(pa.float64())
    values = flat.to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(column)), sizes)
    valid = column.is_valid().to_numpy(zero_copy_only=False).copy()
    valid[owner[~np.isfinite(values)]] = False  # nulls arrive as NaN
    length = int(sizes.max(initial=0)) if length is None else length
    out = np.zeros((len(column), length))
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    good = valid[owner]
    out[owner[good], place[good]] = values[good]
    return valid, out


def _sizes(scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            valid, values = _components(batch["embedding"], None)
            values = np.floor(values[valid] * scale)
            squares = np.square(values).sum(axis=1)
            found = [[values.shape[1]], [float(squares.max(initial=0))]]
            yield pa.RecordBatch.from_arrays([pa.array(found[0], pa.int64()), pa.array(found[1], pa.float64())], ["length", "square"])

    return run


def _residues(scale: int, length: int, moduli: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            valid, values = _components(batch["embedding"], length)
            whole = np.floor(values[valid] * scale).astype(np.int64)
            parts = np.empty((len(whole), len(moduli), length), np.int16)
            for k, prime in enumerate(moduli):
                rest = whole % prime
                parts[:, k] = np.where(2 * rest > prime, rest - prime, rest)
            width = parts[:1].nbytes if len(parts) else 0
            offsets = pa.py_buffer((np.arange(len(parts) + 1) * width).astype(np.int64).tobytes())
            packed = pa.Array.from_buffers(pa.large_binary(), len(parts), [None, offsets, pa.py_buffer(parts.tobytes())])
            chosen = pa.array(valid)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].filter(chosen), batch["label"].filter(chosen), packed.cast(pa.binary())],
                ["vec_id", "label", "parts"],
            )

    return run


class _Best:
    """The first ``count`` hits of each query: highest score first, then smallest id."""

    def __init__(self, queries: int, count: int):
        self.count = count
        self.query = self.ids = self.scores = np.zeros(0, np.int64)
        self.last = np.full(queries, np.iinfo(np.int64).min)

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        if not len(query):
            return
        query, ids, scores = (np.concatenate(x) for x in ((self.query, query), (self.ids, ids), (self.scores, scores)))
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = place < self.count
        self.query, self.ids, self.scores = query[kept], ids[kept], scores[kept]
        full = place[kept] == self.count - 1
        self.last[self.query[full]] = self.scores[full]


def _search(moduli: list[int], length: int, count: int, same_label: bool):
    """For each anchor and score range, the best rows of one cell (a block of anchors and a part of the rows)."""

    def unpack(batch: pa.RecordBatch) -> np.ndarray:
        data = np.frombuffer(b"".join(batch["parts"].to_pylist()), np.int16)
        return data.reshape(batch.num_rows, len(moduli), length).transpose(1, 0, 2).astype(np.float32)

    def numbers(column: pa.Array) -> np.ndarray:
        return column.to_numpy(zero_copy_only=False).astype(np.int64)

    def result(ids: np.ndarray, ranges: int, best: _Best) -> pa.RecordBatch:
        columns = [ids[best.query // ranges], (best.query % ranges).astype(np.int32), best.ids, best.scores]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "place", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held, best = None, [], None
        for batch in batches:
            cells, kinds = numbers(batch["cell"]), numbers(batch["kind"])
            cuts = np.flatnonzero((np.diff(cells) != 0) | (np.diff(kinds) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(cells)]):
                if start == end:
                    continue
                piece = batch.slice(start, end - start)
                if cells[start] != cell:
                    if best is not None:
                        yield result(ids, low.shape[1], best)
                    cell, held, best = cells[start], [], None
                if kinds[start] == 0:
                    held.append(piece)
                    continue
                if not held:  # a block that no anchor fell into
                    continue
                if best is None:
                    ids = np.concatenate([numbers(p["vec_id"]) for p in held])
                    labels = np.concatenate([numbers(p["label"]) for p in held])
                    vectors = np.concatenate([unpack(p) for p in held], axis=1)
                    # every range has a low and a high end; missing ones hold nothing
                    low, high = (np.concatenate([np.array(p[c].to_pylist(), np.int64) for p in held]) for c in ("low", "high"))
                    best = _Best(low.size, count)
                step = max(1, _CELLS // len(ids))
                for at in range(0, piece.num_rows, step):
                    rows = piece.slice(at, step)
                    row_ids, row_labels = numbers(rows["vec_id"]), numbers(rows["label"])
                    scores = exact_scores(vectors, unpack(rows), moduli)
                    allowed = (labels[:, None] == row_labels) == same_label
                    if same_label:
                        allowed &= ids[:, None] != row_ids
                    for k in range(low.shape[1]):
                        last = best.last.reshape(low.shape)[:, k]
                        fits = allowed & (scores >= np.maximum(low[:, k], last)[:, None]) & (scores <= high[:, k, None])
                        anchor, row = np.nonzero(fits)
                        best.add(anchor * low.shape[1] + k, row_ids[row], scores[anchor, row])
        if best is not None:
            yield result(ids, low.shape[1], best)

    return run


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
    lowest: int = 30, highest: int = 90, scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its positives, the rows of another label that score just below the positive.

    ``vectors`` needs vec_id, embedding (a list of numbers) and label; other
    columns are ignored.  A component x counts as floor(scale * x).  An anchor's
    positives are its ``positives`` best rows of the same label; the negatives
    of a positive score between ``lowest`` and ``highest`` percent of it.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score; higher scores come first, ties by smaller vec_id.  Rows
    with a null vec_id, label or vector, or with a null or non-finite component,
    take no part.  Of rows that share a vec_id only the smallest (label, then
    components) counts.  Shorter vectors are padded with zeros.  An anchor
    without positives, and a positive without negatives, gives no row.
    """
    usable = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding",
    ).where("vec_id is not null and label is not null and embedding is not null")
    sizes = usable.select("embedding").mapInArrow(_sizes(scale), "length long, square double").agg(F.max("length"), F.max("square")).first()
    length, largest = max(int(sizes[0] or 0), 1), int((sizes[1] or 0) * 1.001) + 1
    if largest >= _LARGEST:
        raise ValueError(f"scores of up to {largest} do not fit a 64-bit number")
    moduli = choose_moduli(length, largest)

    rows = usable.mapInArrow(_residues(scale, length, moduli), _ROWS)
    rows = finished(rows.groupBy("vec_id").agg(F.min(F.struct("label", "parts")).alias("row")).select("vec_id", "row.*"))
    anchors = rows.where(is_anchor)
    blocks = max(1, -(-anchors.count() // ANCHORS_A_BLOCK))

    def best(queries: DataFrame, count: int, same_label: bool) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
        part = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(PARTS))
        asked = queries.select(
            F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"), block.alias("block"), F.lit(0).alias("kind"), "vec_id", "label", "parts", "low", "high"
        )
        nothing = F.lit(None).cast("array<long>")
        searched = rows.select(
            part.alias("part"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(1).alias("kind"), "vec_id", "label", "parts",
            nothing.alias("low"), nothing.alias("high"),
        )
        cell = (F.col("block") * PARTS + F.col("part")).cast("long").alias("cell")
        dealt = asked.unionByName(searched).select(cell, "kind", "vec_id", "label", "parts", "low", "high")
        dealt = dealt.repartitionByRange(blocks * PARTS, "cell").sortWithinPartitions("cell", "kind")
        found = dealt.mapInArrow(_search(moduli, length, count, same_label), _HITS)
        first = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= count)

    whole_range = anchors.withColumn("low", F.array(F.lit(-_LARGEST))).withColumn("high", F.array(F.lit(_LARGEST)))
    nearest = finished(best(whole_range, positives, True).select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    # percentages of a score, rounded inwards; split at hundreds so that no product passes 64 bits
    hundreds, rest = F.floor(F.col("positive_score").cast("decimal(20,0)") / 100).cast("long"), F.pmod(F.col("positive_score"), F.lit(100))
    low = hundreds * lowest + F.ceil(rest * lowest / 100)
    high = hundreds * highest + F.floor(rest * highest / 100)
    ranges = nearest.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("place", low.alias("low"), high.alias("high")))).alias("ranges"))
    # an anchor with fewer positives has empty ranges in the free places
    filled = F.sequence(F.lit(0), F.lit(positives - 1))
    bound = lambda name, empty: F.transform(filled, lambda k: F.coalesce(F.get(F.col(f"ranges.{name}"), k), F.lit(empty)))
    queries = anchors.join(ranges, F.col("vec_id") == F.col("anchor_id")).withColumn("low", bound("low", 1)).withColumn("high", bound("high", 0))
    return best(queries, negatives, False).join(nearest, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )
