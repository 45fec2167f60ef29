"""Groups of documents whose five-word shingles overlap by 75 percent or more.

1. Documents with equal shingle sets become one text.
2. Texts that share a minimum hash are compared with the first such text (its
   centre).  This links large groups of near copies by one comparison a member.
3. All texts then go through an adaptive prefix join.  Shingles are put in one
   global order, rare ones first.  Two linked texts share a shingle among the
   first n - ceil(0.75 n) + 1 of each, or l shingles if both prefixes are l - 1
   longer.  Each text picks the l that its estimated candidates make cheapest.
   An entry also holds how large a partner can be, given the shingles before it.
   Groups of step 2 take part as one entry, so no list of near copies is
   expanded into pairs.
4. Centres of candidate groups are compared.  As the distance (1 - overlap) is a
   metric, members can link only where their distances to the centres bridge the
   gap.  The texts of such groups go through the prefix join once more, singly.

Before full shingle sets are sent anywhere, each pair is judged by two bitmaps of
hashed shingles.  A bit that only one text has stands for a shingle that the other
lacks, so the bitmaps bound the overlap from above; pairs that cannot link leave.
Every remaining link is verified on the full shingle sets, and none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labspark.llm import tokens
from labspark.llm.components import connected_components
from labspark.llm.storage import ensure_checkpoint_dir, finished

SHINGLE = 5
PERCENT = 75
_MINIMA = 4
#: Cells of the sketch that estimates how common a shingle is (4 bytes each).
_SKETCH_BITS = 18
_LEVELS = np.array([1, 2, 3, 5, 8])
_PAIRS_AT_ONCE = 1 << 20
#: An entry of a prefix: ``n`` is the text's size, ``reach`` the largest partner that could still
#: link if this shingle is among the first that the two share.
_ENTRY = ["shingle", "centre", "level", "n", "reach"]

_SEEDS = tokens.mix(np.arange(1, _MINIMA + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first): each text's distinct shingles in rising order; a shorter text is one shingle."""
    words = tokens.Words(data, offsets, lower=True)
    counts = words.counts()
    length = np.minimum(counts, SHINGLE)
    per_text = np.where(counts > 0, counts - length + 1, 0)
    starts = tokens.ranges(words.first[:-1], per_text)
    hashes = tokens.span_hash(tokens.prefix_sums(words.hashes), starts, starts + np.repeat(length, per_text))
    first = np.concatenate([[0], np.cumsum(per_text)])
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[first[:-1][per_text > 0]] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[first]


def _bitmaps(hashes: np.ndarray, first: np.ndarray) -> pa.Array:
    """For each text, the leading bits of its hashes as positions in a bitmap of four to eight bits a shingle."""
    n = np.diff(first)
    power = np.maximum(np.ceil(np.log2(np.maximum(4 * n, 1))), 6).astype(np.uint64)
    size = np.left_shift(np.uint64(1), power).astype(np.int64)
    start = np.concatenate([[0], np.cumsum(size)])
    flags = np.zeros(start[-1], np.uint8)
    flags[np.repeat(start[:-1], n) + (hashes >> np.repeat(np.uint64(64) - power, n)).astype(np.int64)] = 1
    return tokens.strings(np.packbits(flags), start // 8, pa.binary())


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row a text with its set's size, signature and minima; last, the partition's shingle counts."""
    names = ["doc_id", "n", "signature", "minima", "bits", "sketch"]
    sketch = np.zeros(1 << _SKETCH_BITS, np.int32)
    for batch in batches:
        for row, end, data, offsets in tokens.slices(batch["text"]):
            hashes, first = shingle_sets(data, offsets)
            sketch += np.bincount(hashes >> np.uint64(64 - _SKETCH_BITS), minlength=len(sketch)).astype(np.int32)
            n = np.diff(first)
            full = first[:-1][n > 0]
            reduce = lambda f, values: f.reduceat(values, full) if len(full) else np.zeros(0, np.uint64)
            signature, minima = np.zeros((len(n), 2), np.uint64), np.zeros((len(n), _MINIMA), np.uint64)
            for k in range(2):
                signature[n > 0, k] = reduce(np.add, tokens.mix(hashes + np.uint64(k)))
            for k, seed in enumerate(_SEEDS):
                minima[n > 0, k] = reduce(np.minimum, tokens.mix(hashes ^ seed))
            lists = lambda x: pa.FixedSizeListArray.from_arrays(pa.array(x.view(np.int64).ravel()), x.shape[1]).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(row, end - row), pa.array(n), lists(signature), lists(minima), _bitmaps(hashes, first), pa.nulls(len(n), pa.binary())], names
            )
    yield pa.RecordBatch.from_arrays(
        [pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.list_(pa.int64())), pa.nulls(1, pa.list_(pa.int64())), pa.nulls(1, pa.binary()), pa.array([sketch.tobytes()])], names
    )


def _add_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << _SKETCH_BITS, np.int64)
    for batch in batches:
        for sketch in batch["sketch"]:
            total += np.frombuffer(sketch.as_buffer(), np.int32 if len(sketch.as_buffer()) == 4 * len(total) else np.int64)
    yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sketch"])


def _rarity(described: DataFrame) -> np.ndarray:
    """Estimated extra documents of a shingle by sketch cell; eight arrays of fixed size reach the driver."""
    parts = described.where("sketch is not null").select("sketch").repartition(8).mapInArrow(_add_sketches, "sketch binary").collect()
    total = sum(np.frombuffer(p.sketch, np.int64) for p in parts)
    return np.maximum(total - int(np.median(total)) - 4 * int(np.sqrt(np.median(total)) + 1), 0)


def _prefixes(extra: np.ndarray, allowed: np.ndarray = _LEVELS):
    common = np.minimum(np.ceil(np.log2(extra + 1)), 30).astype(np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch["centre"].is_valid())
            for row, end, data, offsets in tokens.slices(batch["text"]):
                hashes, first = shingle_sets(data, offsets)
                cell = hashes >> np.uint64(64 - _SKETCH_BITS)
                order = (common[cell] << np.uint64(58)) | (hashes >> np.uint64(6))
                picked, reach = [], []
                n, level, size = np.diff(first), np.zeros(len(first) - 1, np.int64), np.zeros(len(first) - 1, np.int64)
                for t, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                    if a == b:
                        continue
                    needed, as_shorter = -(-PERCENT * (b - a) // 100), -(-2 * PERCENT * (b - a) // (100 + PERCENT))
                    levels = allowed[allowed <= needed]
                    longest = b - a - needed + int(levels[-1])
                    ranked = a + np.argsort(order[a:b], kind="stable")[:longest]
                    candidates = np.cumsum(extra[cell[ranked]])
                    sizes = b - a - needed + levels
                    best = int(np.argmin(sizes + candidates[np.minimum(b - a - as_shorter + levels, sizes) - 1] / levels))
                    level[t], size[t] = levels[best], sizes[best]
                    picked.append(ranked[: size[t]])
                    shared = np.minimum(b - a - np.arange(size[t]) + level[t] - 1, b - a)
                    reach.append((100 + PERCENT) * shared // PERCENT - (b - a))
                if not picked:
                    continue
                centre = np.repeat(batch["centre"].slice(row, end - row).to_numpy(), size)
                columns = _by_group(hashes[np.concatenate(picked)].view(np.int64), centre, np.repeat(level, size), np.repeat(n, size), np.concatenate(reach))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], _ENTRY)

    return run


def _by_group(shingle: np.ndarray, centre: np.ndarray, level: np.ndarray, n: np.ndarray, reach: np.ndarray) -> list[np.ndarray]:
    """One entry for each shingle and group, as permissive as the most permissive of its members."""
    order = np.lexsort((centre, shingle))
    shingle, centre = shingle[order], centre[order]
    new = np.ones(len(order), bool)
    new[1:] = (centre[1:] != centre[:-1]) | (shingle[1:] != shingle[:-1])
    new = np.flatnonzero(new)
    if not len(new):
        return [shingle, centre, level, n, reach]
    low = np.minimum.reduceat
    return [shingle[new], centre[new], low(level[order], new), low(n[order], new), np.maximum.reduceat(reach[order], new)]


def _best_of_others(shingle: np.ndarray, value: np.ndarray) -> np.ndarray:
    """For each row, the largest value among the other rows of its shingle; -2**62 if it is alone."""
    order = np.lexsort((-value, shingle))
    s, v = shingle[order], value[order]
    new = np.concatenate([[True], s[1:] != s[:-1]])
    top = np.flatnonzero(new)
    second = np.minimum(top + 1, len(s) - 1)
    runner_up = np.where((second > top) & (s[second] == s[top]), v[second], -(1 << 62))
    best = v[top][np.cumsum(new) - 1]
    best[top] = runner_up
    found = np.empty_like(best)
    found[order] = best
    return found


def _reachable(shingle: np.ndarray, centre: np.ndarray, level: np.ndarray, n: np.ndarray, reach: np.ndarray, part: np.ndarray) -> np.ndarray:
    """True for entries whose shingle another part holds too, with sizes that may link."""
    if not len(shingle):
        return np.zeros(0, bool)
    order = np.lexsort((part, shingle))
    s, p = shingle[order], part[order]
    new = np.concatenate([[True], (s[1:] != s[:-1]) | (p[1:] != p[:-1])])
    at, row = np.flatnonzero(new), np.cumsum(new) - 1
    farthest = _best_of_others(s[at], np.maximum.reduceat(reach[order], at))[row]
    smallest = -_best_of_others(s[at], -np.minimum.reduceat(n[order], at))[row]
    keep = np.empty(len(s), bool)
    keep[order] = (n[order] <= farthest) & (smallest <= reach[order])
    return keep


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of different groups in the list of one shingle; all rows of a shingle are in one partition.

    With a column ``part``, groups of one part are not paired.  Entries that no other part of the
    list can reach leave first.  The rest is sorted by size, so each meets only sizes within its reach.
    """
    columns, parts = [[] for _ in _ENTRY], []
    for batch in batches:
        for column, name in zip(columns, _ENTRY):
            column.append(batch[name].to_numpy())
        parts.append(batch["part" if "part" in batch.schema.names else "centre"].to_numpy())
    if not columns[0]:
        return
    known, at = np.unique(np.concatenate(columns[1]), return_index=True)
    part_of = np.concatenate(parts)[at]
    entries = _by_group(*map(np.concatenate, columns))
    del columns, parts
    entries.append(part_of[np.searchsorted(known, entries[1])])
    entries = [c[_reachable(*entries)] for c in entries]
    order = np.lexsort((entries[3], entries[0]))
    shingle, centre, level, n, reach, part = (c[order] for c in entries)
    place = np.cumsum(np.concatenate([[False], shingle[1:] != shingle[:-1]])) << 40
    partners = np.searchsorted(place + n, place + np.maximum(reach, 0), "right") - np.arange(len(n)) - 1
    partners = np.maximum(partners, 0)
    done = np.concatenate([[0], np.cumsum(partners)])
    row = 0
    while row < len(n):
        end = max(row + 1, int(np.searchsorted(done, done[row] + _PAIRS_AT_ONCE, "right")) - 1)
        left = np.repeat(np.arange(row, end), partners[row:end])
        right = tokens.ranges(np.arange(row, end) + 1, partners[row:end])
        fits = (n[left] <= reach[right]) & (part[left] != part[right])
        left, right = left[fits], right[fits]
        a, b = np.minimum(centre[left], centre[right]), np.maximum(centre[left], centre[right])
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(np.minimum(level[left], level[right]))], ["a", "b", "level"])
        row = end


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row with the shingle set for each partner of a text."""
    for batch in batches:
        batch = batch.filter(batch["partners"].is_valid())
        for row, end, data, offsets in tokens.slices(batch["text"]):
            hashes, first = shingle_sets(data, offsets)
            sets = tokens.strings(hashes.view(np.uint8), first * 8, pa.binary())
            partners = batch["partners"].slice(row, end - row)
            owner = pa.array(np.repeat(np.arange(len(sets)), partners.value_lengths().to_numpy()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(row, end - row).take(owner), partners.flatten(), sets.take(owner)], ["a", "b", "shingles"]
            )


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shared = [
            len(np.intersect1d(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64), assume_unique=True))
            for x, y in zip(batch["shingles"], batch["others"])
        ]
        size = [(len(x.as_buffer()) + len(y.as_buffer())) // 8 for x, y in zip(batch["shingles"], batch["others"])]
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(shared, pa.int64()), pa.array(size, pa.int64())], ["a", "b", "shared", "sizes"])


def least_distance(n: int, bits: np.ndarray, other_n: int, other_bits: np.ndarray) -> float:
    """A distance that two texts have at least, from their sizes and bitmaps."""
    while len(bits) != len(other_bits):  # neighbouring bits of the longer one become one
        if len(bits) < len(other_bits):
            n, bits, other_n, other_bits = other_n, other_bits, n, bits
        bits = np.packbits(np.unpackbits(bits).reshape(-1, 2).max(axis=1))
    both = int(np.bitwise_count(bits & other_bits).sum())
    shared = min(n - int(np.bitwise_count(bits).sum()) + both, other_n - int(np.bitwise_count(other_bits).sum()) + both)
    return 1 - shared / (n + other_n - shared)


def _within_reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = [[np.frombuffer(x.as_buffer(), np.uint8) for x in batch[c]] for c in ("a_bits", "b_bits")]
        sizes = [batch[c].to_pylist() for c in ("a_n", "b_n")]
        least = np.array([least_distance(*pair) for pair in zip(sizes[0], bits[0], sizes[1], bits[1])])
        kept = pa.array(least <= batch["limit"].to_numpy() + 1e-9)
        yield pa.RecordBatch.from_arrays([batch["a"].filter(kept), batch["b"].filter(kept)], ["a", "b"])


def possible_pairs(described: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose distance may be within their ``limit``, judged by bitmaps."""
    side = lambda name: described.select(F.col("doc_id").alias(name), F.col("n").alias(f"{name}_n"), F.col("bits").alias(f"{name}_bits"))
    joined = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "limit", "a_n", "b_n", "a_bits", "b_bits")
    return joined.where("a_n > 0 and b_n > 0").mapInArrow(_within_reach, "a long, b long").distinct()


def compare(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each pair (a, b) of ``texts`` with linked (at least 75 percent) and its distance (1 - overlap)."""
    fetch = lambda wanted: texts.join(wanted, "doc_id", "left").mapInArrow(_sets, "a long, b long, shingles binary")
    ours = fetch(pairs.groupBy(F.col("a").alias("doc_id")).agg(F.collect_list("b").alias("partners")))
    theirs = fetch(pairs.select(F.col("b").alias("doc_id")).distinct().withColumn("partners", F.array("doc_id")))
    joined = ours.join(theirs.select("b", F.col("shingles").alias("others")), "b").select("a", "b", "shingles", "others")
    found = joined.mapInArrow(_overlaps, "a long, b long, shared long, sizes long")
    return found.select(
        "a", "b", F.expr(f"100 * shared >= {PERCENT} * (sizes - shared)").alias("linked"), F.expr("1 - shared / (sizes - shared)").alias("distance")
    )


def similar_groups(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document; see the module's text for the method.

    ``documents`` needs doc_id (long) and text; words are lower-cased (A to Z) and
    split at spaces.  component_id is the smallest doc_id reachable by links, the
    document's own if it has none.  Null and empty texts have no shingles and no
    links.  Rows of one doc_id are linked with each other's links; a row without
    doc_id has no component.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    described = texts.mapInArrow(_describe, "doc_id long, n long, signature array<long>, minima array<long>, bits binary, sketch binary").checkpoint()
    extra = _rarity(described)
    described = described.where("sketch is null").drop("sketch")
    full = described.where("n > 0")
    copies = full.groupBy("n", "signature").agg(F.min("doc_id").alias("text_id"), F.first("minima").alias("minima"))
    copies = finished(copies)
    distinct = copies.groupBy("text_id").agg(F.max("n").alias("n"), F.first("minima").alias("minima"))

    # one centre for each minimum; a text is compared with the centres that two of its minima name
    minima = distinct.select("text_id", F.posexplode("minima").alias("k", "minimum"))
    centres = minima.groupBy("k", "minimum").agg(F.min("text_id").alias("centre"), F.count("*").alias("n")).where("n > 1").drop("n")
    near = (
        minima.join(centres, ["k", "minimum"]).where("text_id > centre")
        .groupBy(F.col("text_id").alias("a"), F.col("centre").alias("b")).count().where("count > 1").select("a", "b")
    )
    link_limit = F.lit(1 - PERCENT / 100)
    near = finished(possible_pairs(described, near.withColumn("limit", link_limit)))
    stars = finished(compare(texts, near).where("linked"))
    # a centre keeps its members only if it is not a member itself
    members = stars.join(stars.select(F.col("a").alias("b")).distinct(), "b", "left_anti")
    members = members.groupBy(F.col("a").alias("text_id")).agg(F.min(F.struct("b", "distance")).alias("m")).select("text_id", "m.b", "m.distance")
    grouped = finished(
        distinct.join(members, "text_id", "left")
        .select("text_id", "n", F.coalesce("b", "text_id").alias("centre"), F.coalesce("distance", F.lit(0.0)).alias("distance"))
    )

    entries = texts.join(grouped.select(F.col("text_id").alias("doc_id"), "centre"), "doc_id", "left").mapInArrow(
        _prefixes(extra), "shingle long, centre long, level long, n long, reach long"
    )
    candidates = (
        entries.repartition("shingle").mapInArrow(_pairs, "a long, b long, level long")
        .groupBy("a", "b").agg(F.count("*").alias("shared"), F.min("level").alias("level")).where("shared >= level").select("a", "b")
    )
    candidates = finished(candidates.join(stars.select("a", "b"), ["a", "b"], "left_anti").join(stars.select(F.col("a").alias("b"), F.col("b").alias("a")), ["a", "b"], "left_anti"))
    # members of two groups can link only if their distances to the centres bridge the gap
    spread = grouped.groupBy("centre").agg(F.max("distance").alias("spread"))
    side = lambda name: spread.select(F.col("centre").alias(name), F.col("spread").alias(f"{name}_spread"))
    limited = candidates.join(side("a"), "a").join(side("b"), "b").select("a", "b", (link_limit + F.col("a_spread") + F.col("b_spread")).alias("limit"))
    between = finished(compare(texts, finished(possible_pairs(described, limited))))
    links = stars.select("a", "b").unionByName(between.where("linked").select("a", "b"))

    # groups whose members may link take part in a second prefix join, text by text, without pairs
    # that are connected already
    known = connected_components(links)
    apart = between.where("not linked and distance < 1").join(side("a"), "a").join(side("b"), "b")
    apart = apart.where(f"a_spread + b_spread > 0 and a_spread + b_spread >= distance - {1 - PERCENT / 100} - 1e-9")
    # only members far enough from their centre, towards the other group's farthest member, can link
    needed = lambda name, other: F.struct(F.col(name).alias("centre"), (F.col("distance") - link_limit - F.col(f"{other}_spread")).alias("needed"))
    open_groups = apart.select(F.explode(F.array(needed("a", "b"), needed("b", "a"))).alias("g")).groupBy("g.centre").agg(F.min("g.needed").alias("needed"))
    unsettled = finished(
        grouped.join(open_groups, "centre").where("distance >= needed - 1e-9")
        .join(known, F.col("text_id") == F.col("id"), "left").select("text_id", F.coalesce("component", "text_id").alias("part"))
    )
    own = texts.join(unsettled.select(F.col("text_id").alias("doc_id"), F.col("text_id").alias("centre")), "doc_id", "left").mapInArrow(
        _prefixes(extra, _LEVELS[:1]), "shingle long, centre long, level long, n long, reach long"
    )
    own = own.join(unsettled.withColumnRenamed("text_id", "centre"), "centre")
    more = own.repartition("shingle").mapInArrow(_pairs, "a long, b long, level long").select("a", "b").distinct()
    more = finished(more.join(candidates, ["a", "b"], "left_anti"))
    more = finished(possible_pairs(described, more.withColumn("limit", link_limit)))
    if more.limit(1).count():
        links = connected_components(links.unionByName(compare(texts, more).where("linked").select("a", "b")))
    else:
        links = known

    named = copies.join(links, copies.text_id == links.id, "left").select("n", "signature", F.coalesce("component", "text_id").alias("component"))
    found = described.join(named, ["n", "signature"], "left")
    return found.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def similar_groups_report(spark, root: str) -> DataFrame:
    """Near-duplicate group of each document of ``<root>/documents.parquet``."""
    return similar_groups(spark.read.parquet(f"{root}/documents.parquet"))
