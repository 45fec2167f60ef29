"""Texts scored by a hierarchical Pitman-Yor language model of the corpus.

Every word is the context of the next one and has a restaurant of its own, whose
dishes are the words that follow it.  All of them share one parent, the restaurant
of single words.  New words come from a spelling model: a restaurant for each
context of preceding bytes, whose parent is that of the shorter context.

Seating (how many tables serve a dish) is sampled by blocked Gibbs steps: the
tables of all pairs of words given their context and parent, then those of the
parent, whose customers are the tables below it.  Each step averages several draws
for every dish; the small spelling model runs whole sweeps.  Draws depend on the
words alone, so the score of a text is the same however rows are partitioned.

The probability of a word w after u is A(u, w) + B(u) P(w), with A = 0 for a pair
that training texts lack.  Its logarithm is log B(u) + log P(w) + gain(u, w).  So
the score of a text is a sum over its words and a sum over its pairs, and both are
looked up apart: a block of texts asks for all its keys in arrays shuffled by hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from labspark.llm import tokens
from labspark.llm.storage import WrittenTable, ensure_checkpoint_dir, finished, release_shuffles

DISCOUNT, STRENGTH = 0.7, 1.0
SWEEPS, BURN_IN = 8, 3
#: Bits of a hashed three-byte context; with 256 bytes each, this bounds the spelling model.
_CONTEXT_BITS = 14
_BLOCK_BYTES = 2 << 20
#: Training tokens for each bucket of words in which texts look up their words.
_BUCKET_TOKENS = 4 << 20
#: The end of a text counts as a word; no word of a text has a space.
END_WORD = b" end"
_END = np.uint64(0x5EED0E4D)
#: The context of a text's first word.
_START = np.uint64(0x5EED057A)


class KeyedDraws:
    """Binomial draws that depend only on each row's own key and on how many came before."""

    def __init__(self, keys: np.ndarray):
        self.state = keys.copy()

    def _uniform(self) -> np.ndarray:
        self.state = tokens.mix(self.state + np.uint64(0x9E3779B97F4A7C15))
        return ((self.state >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)

    def binomial(self, n: np.ndarray, p: np.ndarray) -> np.ndarray:
        """By inversion for small means, by the normal distribution for large ones."""
        p = np.minimum(p, 1 - 1e-12)
        one, two, mean = self._uniform(), self._uniform(), n * p
        small = mean < 12
        term = np.where(small, np.exp(n * np.log1p(-p)), 1.0)
        below, drawn = term.copy(), np.zeros(len(n))
        for k in range(1, 60):
            more = small & (one > below) & (k <= n)
            if not more.any():
                break
            drawn += more
            term = term * np.maximum(n - k + 1, 0) / k * p / (1 - p)
            below += term
        normal = np.sqrt(-2 * np.log(one)) * np.cos(2 * np.pi * two)
        return np.where(small, drawn, np.clip(np.rint(mean + normal * np.sqrt(mean * (1 - p))), 0, n))


def seat(counts: np.ndarray, base: np.ndarray, tables: float | np.ndarray, rng: np.random.Generator | KeyedDraws) -> np.ndarray:
    """Sampled number of tables for dishes with ``counts`` customers and probability ``base``.

    ``tables`` is the restaurant's total.  Customers come in groups that double
    in size, so the most frequent dish takes few steps.
    """
    seated, taken = np.minimum(counts, 1).astype(np.float64), np.minimum(counts, 1).astype(np.float64)
    fresh = (STRENGTH + DISCOUNT * tables) * base
    while (left := counts - seated).any():
        group = np.minimum(left, np.maximum(seated, 1)).astype(np.int64)
        old = np.maximum(seated + group / 2 - DISCOUNT * taken, 1e-9)
        taken += np.where(group > 0, rng.binomial(group, np.clip(fresh / (fresh + old), 0, 1)), 0)
        seated += group
    return taken


def _restaurants(counts: np.ndarray, parent: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Predictive probability of every dish (column) in every restaurant (row)."""
    total, served = counts.sum(1, keepdims=True), tables.sum(1, keepdims=True)
    return (np.maximum(counts - DISCOUNT * tables, 0) + (STRENGTH + DISCOUNT * served) * parent) / (STRENGTH + total)


class Spelling:
    """Byte probabilities given the three, one or no bytes before, from customers by context cell."""

    def __init__(self, cells: np.ndarray, previous: np.ndarray, customers: np.ndarray, seed: int = 1):
        rng = np.random.default_rng(seed)
        context, byte = cells >> 8, cells & 255
        self.contexts = np.unique(context)
        row = np.searchsorted(self.contexts, context)
        counts = np.zeros((len(self.contexts), 256))
        parent_of = np.zeros(len(self.contexts), np.int64)
        np.add.at(counts, (row, byte), customers)
        parent_of[row] = previous
        used = np.nonzero(counts)
        deep, middle, root = counts > 0, np.zeros((256, 256)), np.zeros((1, 256))
        deep = deep.astype(np.float64)
        p_root = np.full((1, 256), 1 / 256)
        p_middle = np.full((256, 256), 1 / 256)
        self.deep, self.middle = np.zeros_like(counts), np.zeros((256, 256))
        for sweep in range(SWEEPS):
            # tables of a context are the customers of its parent
            totals = deep.sum(1)
            deep[used] = seat(counts[used], p_middle[parent_of[used[0]], used[1]], totals[used[0]], rng)
            middle_counts = np.zeros((256, 256))
            np.add.at(middle_counts, parent_of, deep)
            middle = seat(middle_counts, np.broadcast_to(p_root, (256, 256)), middle.sum(1, keepdims=True), rng)
            root_counts = middle.sum(0, keepdims=True)
            root = seat(root_counts, np.full((1, 256), 1 / 256), root.sum(), rng)
            p_root = _restaurants(root_counts, 1 / 256, root)
            p_middle = _restaurants(middle_counts, p_root, middle)
            if sweep >= BURN_IN:
                self.deep += _restaurants(counts, p_middle[parent_of], deep) / (SWEEPS - BURN_IN)
                self.middle += p_middle / (SWEEPS - BURN_IN)
        self.deep, self.middle = np.log10(self.deep).astype(np.float32), np.log10(self.middle).astype(np.float32)

    def log_probability(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """log10 probability of spelling each word data[start:end] and then ending it."""
        cells, previous, first = spelled_cells(data, starts, ends)
        if not len(cells):
            return np.zeros(0)
        if len(self.contexts):
            row = np.minimum(np.searchsorted(self.contexts, cells >> 8), len(self.contexts) - 1)
            known = self.contexts[row] == cells >> 8
            logs = np.where(known, self.deep[row, cells & 255], self.middle[previous, cells & 255])
        else:
            logs = self.middle[previous, cells & 255]
        return np.add.reduceat(logs.astype(np.float64), first)


def spelled_cells(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(context * 256 + byte, byte before, first letter of each word) for all letters and the end of each word."""
    lengths = ends - starts + 1
    first = np.concatenate([[0], np.cumsum(lengths)[:-1]]) if len(lengths) else lengths
    letters = np.append(data, np.uint8(32))[np.minimum(tokens.ranges(starts, lengths), len(data))].astype(np.int64)
    upper = (letters >= 65) & (letters <= 90)
    letters[upper] += 32
    if len(first):
        letters[first + lengths - 1] = 32
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    back = lambda k: np.where(place >= k, letters[np.maximum(np.arange(len(letters)) - k, 0)], 32)
    one, two, three = back(1), back(2), back(3)
    # the last byte stays readable, so that every context has one parent
    context = ((two * 31 + three * 17) % (1 << (_CONTEXT_BITS - 8))) << 8 | one
    return context << 8 | letters, one, first


def _blocks(batches: Iterator[pa.RecordBatch]):
    """Blocks of texts: rows, bytes and words."""
    for batch in batches:
        for row, end, data, offsets in tokens.slices(batch["text"], _BLOCK_BYTES):
            yield batch.slice(row, end - row), data, tokens.Words(data, offsets, lower=True)


def _neighbours(words: tokens.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, word before, word) of every token, with the start before each text and the end after it."""
    sizes = words.counts() + 1
    text, place = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(words)) + words.text_of_word()
    before, after = np.full(len(text), _START), np.full(len(text), _END)
    after[place], before[place + 1] = words.hashes, words.hashes
    return text, before, after


def _pair_keys(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    return before ^ (after << np.uint64(1) | after >> np.uint64(63))


def _arrays(table: pa.Table | pa.RecordBatch, **kinds: type) -> list[np.ndarray]:
    """The values of binary columns, all rows after one another."""
    return [np.frombuffer(b"".join(x for x in table[name].to_pylist() if x is not None), kind) for name, kind in kinds.items()]


class Grid:
    """Cells for pairs of words: the word before decides the row, the word after it the column.

    A cell needs the figures of only the words in its row and column, so pairs
    never move to meet them.  Cells are handled in ``PARTS`` groups of rows, of
    which one at a time is shuffled.
    """

    PARTS = 4
    #: Tokens of a cell, on average.
    TOKENS = 1 << 20

    def __init__(self, tokens_in_all: int):
        self.side = min(self.PARTS * int(np.ceil((tokens_in_all / self.TOKENS) ** 0.5 / self.PARTS + 1e-9)), 252)

    def cells(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        side = np.uint64(self.side)
        return (before % side * side + after % side).astype(np.uint16)

    def part(self, rows: DataFrame, part: int) -> DataFrame:
        return rows.where(F.floor(F.col("cell") / self.side) % self.PARTS == part)

    def spread(self, words: DataFrame, kind: int, part: int) -> DataFrame:
        """Columns hash and value of ``words`` for every cell of a part that needs them, as packed rows."""
        side, parts = self.side, self.PARTS

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = [(b["hash"].to_numpy().view(np.uint64), b["value"].to_numpy()) for b in batches]
            if not held:
                return
            hashes, values = (np.concatenate(column) for column in zip(*held))
            line = hashes % np.uint64(side)
            for k in range(part if kind == _CONTEXT else 0, side, parts if kind == _CONTEXT else 1):
                one, value = hashes[line == k].tobytes(), values[line == k].astype(np.float64).tobytes()
                cells = range(k * side, (k + 1) * side) if kind == _CONTEXT else [r * side + k for r in range(part, side, parts)]
                for cell in cells:
                    yield _packed(cell=[cell], kind=[kind], one=[one], value=[value])

        return words.mapInArrow(run, _PACKED)


#: Rows of a cell: its pairs, their tables, words as contexts, words as followers, and pairs that a block of texts asks for.
_PAIRS, _TABLES, _CONTEXT, _FOLLOWER, _ASKING = range(5)
_PACKED = "cell int, kind int, block long, doc_ids array<long>, marks array<long>, one binary, two binary, n binary, value binary"
_PACKED_TYPES = {"cell": pa.int32(), "kind": pa.int32(), "block": pa.int64(), "doc_ids": pa.list_(pa.int64()), "marks": pa.list_(pa.int64())} | {c: pa.binary() for c in ("one", "two", "n", "value")}


def _packed(**columns: list) -> pa.RecordBatch:
    rows = len(columns["cell"])
    return pa.RecordBatch.from_arrays([pa.array(columns.get(c, [None] * rows), t) for c, t in _PACKED_TYPES.items()], list(_PACKED_TYPES))


def _summed_pairs(before: np.ndarray, after: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs with their totals; pairs of one context stand together, which compresses well."""
    new = lambda x: np.concatenate([[True], x[1:] != x[:-1]])[: len(x)]
    keys = before >> np.uint64(40) << np.uint64(40) | _pair_keys(before, after) & np.uint64((1 << 40) - 1)
    order = np.argsort(keys)
    changed = new(before[order]) | new(after[order])
    if (changed & ~new(keys[order])).any():  # different pairs with one key may stand mixed
        order = np.lexsort((after, before))
        changed = new(before[order]) | new(after[order])
    before, after, first = before[order], after[order], np.flatnonzero(changed)
    return before[first], after[first], np.add.reduceat(n[order], first) if len(first) else n


def _by_cell(cells: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each cell with the places where it stands, in their order."""
    order = np.argsort(cells, kind="stable")
    edges = np.flatnonzero(np.diff(cells[order])) + 1
    for mine in np.split(order, edges) if len(order) else []:
        yield int(cells[mine[0]]), mine


def _count_pairs(grid: Grid):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, words in _blocks(batches):
            _, before, after = _neighbours(words)
            before, after, n = _summed_pairs(before, after, np.ones(len(before), np.int64))
            for cell, mine in _by_cell(grid.cells(before, after)):
                yield _packed(cell=[cell], kind=[_PAIRS], one=[before[mine].tobytes()], two=[after[mine].tobytes()], n=[n[mine].tobytes()])

    return run


def _add_pairs(table: pa.Table) -> pa.Table:
    """The pairs of one cell, each once."""
    before, after, n = _summed_pairs(*_arrays(table, one=np.uint64, two=np.uint64, n=np.int64))
    return pa.Table.from_batches([_packed(cell=[table["cell"][0].as_py()], kind=[_PAIRS], one=[before.tobytes()], two=[after.tobytes()], n=[n.tobytes()])])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, words in _blocks(batches):
        distinct, sample, number = np.unique(words.hashes, return_index=True, return_inverse=True)
        counts = np.bincount(number, minlength=len(distinct))
        lengths = words.ends[sample] - words.starts[sample]
        spelled = data[tokens.ranges(words.starts[sample], lengths)]
        spelled = spelled + 32 * ((spelled >= 65) & (spelled <= 90)).astype(np.uint8)
        texts = tokens.strings(spelled, np.concatenate([[0], np.cumsum(lengths)]), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(distinct, _END).view(np.int64)), pa.concat_arrays([texts, pa.array([END_WORD])]), pa.array(np.append(counts, len(rows)))],
            ["hash", "word", "n"],
        )


def _count_spellings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, data, offsets in tokens.slices(batch["word"]):
            cells, previous, _ = spelled_cells(data, offsets[:-1], offsets[1:])
            found, sample, n = np.unique(cells, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(previous[sample]), pa.array(n)], ["cell", "previous", "n"])


def _mean_tables(counts: np.ndarray, base: np.ndarray, tables: float | np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Number of tables of each dish, averaged over draws, in restaurants with ``tables`` tables."""
    mean, steps = np.zeros(len(counts)), np.ceil(np.log2(np.maximum(counts, 1)))
    tables = np.broadcast_to(tables, counts.shape)
    # most dishes have few customers and need few steps, so dishes of a like size are drawn together
    for size in np.unique(steps):
        mine = np.flatnonzero(steps == size)
        # each draw starts anew, since the steps of one depend on the largest count
        draws = [seat(counts[mine], base[mine], tables[mine], KeyedDraws(tokens.mix(keys[mine] + np.uint64(k)))) for k in range(SWEEPS - BURN_IN)]
        mean[mine] = np.mean(draws, axis=0)
    return mean


def _seat_words(spelling, tables: float):
    """Tables of each word in the parent restaurant, where ``tables`` are taken in all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, _, data, offsets = next(tokens.slices(batch["word"], 1 << 40), (0, 0, np.zeros(0, np.uint8), np.zeros(1, np.int64)))
            base = 10.0 ** spelling.value.log_probability(data, offsets[:-1], offsets[1:])
            mean = _mean_tables(batch["customers"].to_numpy().astype(np.float64), base, tables, batch["hash"].to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays([batch["hash"], batch["n"], batch["customers"], pa.array(mean), pa.array(base)], ["hash", "n", "customers", "tables", "spelled"])

    return run


def _totals(words: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct words with the sums of their values."""
    distinct, number = np.unique(words, return_inverse=True)
    return distinct, *(np.bincount(number, x, len(distinct)) for x in values)


def _successors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many different words follow each word in a cell."""
    for batch in batches:
        for k in range(len(batch)):
            words, taken = _totals(*_arrays(batch.slice(k, 1), one=np.uint64), None)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(taken.astype(np.float64))], ["hash", "value"])


def _looked_up(table: pa.Table, kind: int, wanted: np.ndarray) -> np.ndarray:
    """The values of ``wanted`` words, all of which the cell has."""
    words, values = _arrays(table.filter(pc.equal(table["kind"], kind)), one=np.uint64, value=np.float64)
    order = np.argsort(words)
    return values[order][np.searchsorted(words[order], wanted)]


_SEATS = "cell int, tables binary, before binary, taken binary, customers binary, after binary, served binary"


def _seat_pairs(table: pa.Table) -> pa.Table:
    """Tables of each word in the restaurants of the words before it, with their sums, for one cell.

    A pair seen once has one table, so only the others are drawn and kept.
    """
    before, after, n = _arrays(table.filter(pc.equal(table["kind"], _PAIRS)), one=np.uint64, two=np.uint64, n=np.int64)
    tables, again = np.ones(len(n)), n > 1
    if again.any():
        taken, base = _looked_up(table, _CONTEXT, before[again]), _looked_up(table, _FOLLOWER, after[again])
        tables[again] = _mean_tables(n[again].astype(np.float64), base, taken, _pair_keys(before[again], after[again])).astype(np.float32)
    columns = [tables[again].astype(np.float32), *_totals(before, tables, n), *_totals(after, tables)]
    names = [c.split()[0] for c in _SEATS.split(", ")]
    return pa.table({"cell": pa.array([table["cell"][0].as_py()], pa.int32())} | {c: pa.array([x.tobytes()], pa.binary()) for c, x in zip(names[1:], columns)})


def _unpacked(*names: str):
    """One row a word: its hash and the figures in the other columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                columns = _arrays(batch.slice(k, 1), **{c: np.float64 if j else np.int64 for j, c in enumerate(names)})
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], list(names))

    return run


_ASKED = "block long, bucket int, doc_ids array<long>, marks array<long>, lengths array<long>, words binary, spelling binary, text binary, word binary, times binary"


def _ask(spelling, buckets: int):
    """The distinct words of each block by hash bucket, with the texts that hold them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for rows, data, words in _blocks(batches):
            distinct, sample, number = np.unique(words.hashes, return_index=True, return_inverse=True)
            text = words.text_of_word()
            # all words of training texts are known, so only those of other texts may need their spelling
            logs, new = np.zeros(len(distinct), np.float32), np.zeros(len(distinct), bool)
            new[number[~rows["learned"].to_numpy(zero_copy_only=False)[text]]] = True
            logs[new] = spelling.value.log_probability(data, words.starts[sample[new]], words.ends[sample[new]])
            pairs, times = np.unique(text * (len(distinct) + 1) + number, return_counts=True)
            text, key = np.divmod(pairs, len(distinct) + 1)
            bucket = (distinct % np.uint64(buckets)).astype(np.int64)
            by_bucket = np.argsort(bucket, kind="stable")
            place = np.empty(len(distinct), np.int64)
            starts = np.searchsorted(bucket[by_bucket], np.arange(buckets + 1))
            place[by_bucket] = np.arange(len(distinct)) - starts[bucket[by_bucket]]
            order = np.argsort(bucket[key], kind="stable")
            pair_starts = np.searchsorted(bucket[key][order], np.arange(buckets + 1))
            ids, marks, lengths = rows["doc_id"].to_pylist(), rows["mark"].to_pylist(), (words.counts() + 1).tolist()
            out = []
            for b in range(buckets):
                mine, own = by_bucket[starts[b] : starts[b + 1]], order[pair_starts[b] : pair_starts[b + 1]]
                if b and not len(mine):
                    continue
                out.append((
                    block, b, *((ids, marks, lengths) if not b else [None] * 3), distinct[mine].tobytes(), logs[mine].tobytes(),
                    text[own].astype(np.int32).tobytes(), place[key[own]].astype(np.int32).tobytes(), times[own].astype(np.int32).tobytes(),
                ))
            block += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), _ASKED_TYPES)], _ASKED_NAMES)

    return run


_ASKED_NAMES = [c.split()[0] for c in _ASKED.split(", ")]
_ASKED_TYPES = [pa.int64(), pa.int32(), *[pa.list_(pa.int64())] * 3, *[pa.binary()] * 5]
_SUMS = "block long, doc_ids array<long>, marks array<long>, lengths array<long>, known array<long>, base array<double>, score array<double>, spelled array<double>"


def _answer(new: float, unseen: float):
    """Sums over the words of one bucket for every text that asked.

    ``new`` is the parent's probability of a new table, ``unseen`` that of all words no training text has.
    """

    def run(asked: pa.Table, counted: pa.Table) -> pa.Table:
        hashes = counted["hash"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        hashes, counts, known, back = hashes[order], *(counted[c].to_numpy()[order] for c in ("n", "p", "back"))
        out = []
        for row in asked.to_pylist():
            read = lambda name, kind: np.frombuffer(row[name], kind)
            words = read("words", np.uint64)
            at = np.minimum(np.searchsorted(hashes, words), max(len(hashes) - 1, 0))
            found = hashes[at] == words if len(hashes) else np.zeros(len(words), bool)
            n, p, b = (np.where(found, x[at], 0) if len(hashes) else np.zeros(len(words)) for x in (counts, known, back))
            score = np.log10(np.where(found, p, new * unseen)) + b
            spelled = np.where(found, score, np.log10(new) + read("spelling", np.float32))
            text, word, times = (read(c, np.int32) for c in ("text", "word", "times"))
            size = int(text.max()) + 1 if len(text) else 0
            total = lambda values: np.bincount(text, values[word] * times, minlength=size).tolist()
            out.append((row["block"], row["doc_ids"], row["marks"], row["lengths"], [int(x) for x in total(found)], total(np.log10(n + 0.1)), total(score), total(spelled)))
        kinds = [pa.int64(), *[pa.list_(pa.int64())] * 4, *[pa.list_(pa.float64())] * 3]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 8, kinds)], names=[c.split()[0] for c in _SUMS.split(", ")])

    return run


def _add_up(*names: str):
    """One row a text of a block: the columns of its first bucket and the sums of ``names`` over all buckets."""

    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        head = next(r for r in rows if r["doc_ids"] is not None)
        sums = {c: np.zeros(len(head["doc_ids"])) for c in names}
        for row in rows:
            for name, total in sums.items():
                total[: len(row[name])] += row[name]
        kept = {"doc_id": "doc_ids", "mark": "marks"} | ({"n_tokens": "lengths"} if "lengths" in head else {})
        return pa.table({c: pa.array(head[k], pa.int64()) for c, k in kept.items()} | sums)

    return run


def _ask_pairs(grid: Grid, part: int):
    """The pairs of words of each block by cell, in the order of its texts, and the texts themselves."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for rows, _, words in _blocks(batches):
            text, before, after = _neighbours(words)
            mine = np.flatnonzero(before % np.uint64(grid.side) % np.uint64(grid.PARTS) == part)
            text, before, after = text[mine], before[mine], after[mine]
            keys = _pair_keys(before, after)
            # the first row of a block says which texts it holds
            names = {"doc_ids": [rows["doc_id"].to_pylist()], "marks": [rows["mark"].to_pylist()]}
            for cell, mine in _by_cell(grid.cells(before, after)):
                first = np.flatnonzero(np.diff(text[mine], prepend=-1))
                sizes = np.diff(np.append(first, len(mine))).astype(np.int32)
                yield _packed(cell=[cell], kind=[_ASKING], block=[block], **names, one=[keys[mine].tobytes()], two=[text[mine][first].astype(np.int32).tobytes()], n=[sizes.tobytes()])
                names = {}
            block += 1

    return run


def _answer_pairs(table: pa.Table) -> pa.Table:
    """Summed gains over the pairs of one cell for every text that asked."""
    before, after, n = _arrays(table.filter(pc.equal(table["kind"], _PAIRS)), one=np.uint64, two=np.uint64, n=np.int64)
    tables = np.ones(len(n))
    tables[n > 1] = _arrays(table.filter(pc.equal(table["kind"], _TABLES)), value=np.float32)[0]
    fresh = (STRENGTH + DISCOUNT * _looked_up(table, _CONTEXT, before)) * _looked_up(table, _FOLLOWER, after) if len(n) else tables
    keys = _pair_keys(before, after)
    order = np.argsort(keys)
    # one entry more, without gain, stands for all pairs that are not known
    keys, gains = np.append(keys[order], np.uint64(0)), np.append(np.log10(1 + np.maximum((n - DISCOUNT * tables) / fresh, 0))[order], 0)
    out = []
    for row in table.filter(pc.equal(table["kind"], _ASKING)).to_pylist():
        pairs, sizes = np.frombuffer(row["one"], np.uint64), np.frombuffer(row["n"], np.int32)
        at = np.searchsorted(keys[:-1], pairs)
        gain = np.add.reduceat(np.where(keys[at] == pairs, gains[at], 0), np.cumsum(sizes) - sizes)
        out.append((row["block"], row["doc_ids"], row["marks"], row["two"], gain.tobytes()))
    kinds = [pa.int64(), *[pa.list_(pa.int64())] * 2, pa.binary(), pa.binary()]
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 5, kinds)], names=["block", "doc_ids", "marks", "texts", "gain"])


def _add_gains(table: pa.Table) -> pa.Table:
    """The gains of a block's texts over all cells."""
    texts, gains = _arrays(table, texts=np.int32, gain=np.float64)
    head = next(r for r in table.select(["doc_ids", "marks"]).to_pylist() if r["doc_ids"] is not None)
    sums = np.bincount(texts, gains, len(head["doc_ids"]))
    return pa.table({"doc_id": pa.array(head["doc_ids"], pa.int64()), "mark": pa.array(head["marks"], pa.int64()), "gain": sums})


def _written(df: DataFrame) -> WrittenTable:
    """``df`` as a table, once the shuffle files of earlier steps are gone."""
    release_shuffles(df.sparkSession)
    return WrittenTable(df)


class _Parent:
    """The restaurant of single words, whose customers are the tables of all contexts."""

    def __init__(self, counts: DataFrame, served: DataFrame, spelling, tables: float):
        customers = served.groupBy("hash").agg(F.round(F.sum("served")).cast("long").alias("customers"))
        self.stored = _written(counts.join(customers, "hash").mapInArrow(_seat_words(spelling, tables), "hash long, n long, customers long, tables double, spelled double"))
        total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("double")
        sums = self.stored.read().agg(total("customers").alias("customers"), total("tables").alias("tables"), total("spelled").alias("spelled")).first()
        self.customers, self.tables = sums.customers, sums.tables
        self.new = (STRENGTH + DISCOUNT * sums.tables) / (STRENGTH + sums.customers)
        self.unseen = max(1.0 - sums.spelled, 1e-6)

    def words(self) -> DataFrame:
        """hash, n and p, the probability of each word without context."""
        seated = F.greatest(F.col("customers") - DISCOUNT * F.col("tables"), F.lit(0.0)) / (STRENGTH + self.customers)
        return self.stored.read().select("hash", "n", (seated + self.new * F.col("spelled")).alias("p"))


def _union(*rows: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, rows)


class _Pairs:
    """All pairs of words in training texts by cell, and the restaurant of each word."""

    def __init__(self, learned: DataFrame, grid: Grid):
        self.grid = grid
        counted = learned.mapInArrow(_count_pairs(grid), _PACKED)
        self.stored = _written(counted.groupBy("cell").applyInArrow(_add_pairs, _PACKED))

    def _met(self, part: int, contexts: DataFrame, followers: DataFrame, *more: DataFrame) -> GroupedData:
        """The cells of a part with their pairs and the values of their words."""
        words = self.grid.spread(contexts, _CONTEXT, part), self.grid.spread(followers, _FOLLOWER, part)
        return _union(self.grid.part(self.stored.read(), part), *words, *more).groupBy("cell")

    def seat(self, shares: DataFrame) -> DataFrame:
        """Draw the tables of all pairs; ``shares`` are the words' first probabilities.  Returns the sums by cell."""
        # at first every pair has one table
        first = _written(self.stored.read().select("one").mapInArrow(_successors, "hash long, value double").groupBy("hash").agg(F.sum("value").alias("value")))
        self.seats = [_written(self._met(part, first.read(), shares).applyInArrow(_seat_pairs, _SEATS)) for part in range(Grid.PARTS)]
        first.remove()
        return _union(*(seats.read() for seats in self.seats))

    def drop_sums(self) -> None:
        """Keep only the tables of the pairs."""
        kept = _union(*(seats.read() for seats in self.seats)).select("cell", "tables")
        self.tables = _written(kept)
        for seats in self.seats:
            seats.remove()

    def gains(self, texts: DataFrame, contexts: DataFrame, followers: DataFrame) -> DataFrame:
        """(doc_id, mark, gain): what the known pairs of a text add to its score."""
        nothing = [F.lit(None).cast(t).alias(c) for c, t in (x.split() for x in _PACKED.split(", ")) if c not in ("cell", "kind", "value")]
        tables = self.tables.read().select("cell", F.lit(_TABLES).alias("kind"), F.col("tables").alias("value"), *nothing)
        parts = []
        for part in range(Grid.PARTS):
            asked = texts.mapInArrow(_ask_pairs(self.grid, part), _PACKED)
            answers = self._met(part, contexts, followers, self.grid.part(tables, part), asked).applyInArrow(
                _answer_pairs, "block long, doc_ids array<long>, marks array<long>, texts binary, gain binary"
            )
            by_text = answers.groupBy("block").applyInArrow(_add_gains, "doc_id long, mark long, gain double")
            # repeated rows have equal gains
            parts.append(finished(by_text.groupBy("doc_id", "mark").agg(F.first("gain").alias("gain"))))
        self.stored.remove()
        self.tables.remove()
        return _union(*parts).groupBy("doc_id", "mark").agg(F.sum("gain").alias("gain"))


def score_texts(documents: DataFrame, training: Column) -> DataFrame:
    """log10 probability of every text under a model of the rows for which ``training`` holds.

    ``documents`` needs doc_id (long) and text.  Tokens are words split at spaces,
    in lower case for A to Z, and one end a text; a null text has only its end.
    Repeated rows count each time in training, and each gets its score.
    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (word counts with 0.1 added), score (this model, in which all
    unseen words are one outcome, as in base_score) and spelled_score (the same,
    with each unseen word spelled out).  Without training rows every word is new.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("mark"), F.coalesce(training, F.lit(False)).alias("learned"))
    learned = documents.where(training).select("text")
    counts = WrittenTable(
        learned.mapInArrow(_count_words, "hash long, word binary, n long")
        .groupBy("hash").agg(F.first("word").alias("word"), F.sum("n").alias("n"))
    )
    cells = (
        counts.read().where(F.col("word") != F.lit(END_WORD)).select("word").mapInArrow(_count_spellings, "cell long, previous long, n long")
        .groupBy("cell").agg(F.first("previous").alias("previous"), F.sum("n").alias("n")).toPandas()
    )
    spelling = spark.sparkContext.broadcast(Spelling(*(cells[c].to_numpy(np.int64) for c in ("cell", "previous", "n"))))
    size = counts.read().agg(F.count("*").alias("words"), F.coalesce(F.sum("n"), F.lit(0)).alias("tokens")).first()
    pairs = _Pairs(learned, Grid(size.tokens))
    # at first every word has its share of all tokens
    seated = pairs.seat(counts.read().select("hash", (F.col("n") / F.lit(float(max(size.tokens, 1)))).alias("value")))
    served = seated.select(F.col("after").alias("hash"), "served").mapInArrow(_unpacked("hash", "served"), "hash long, served double")
    parent = _Parent(counts.read(), served, spelling, float(size.words))
    counts.remove()
    by_context = seated.select(F.col("before").alias("hash"), "taken", "customers").mapInArrow(
        _unpacked("hash", "taken", "customers"), "hash long, taken double, customers double"
    )
    sums = by_context.groupBy("hash").agg(F.sum("taken").alias("taken"), F.sum("customers").alias("customers"))
    # log10 probability of a new table in the restaurant of each word
    back = F.log10((STRENGTH + DISCOUNT * F.col("taken")) / (STRENGTH + F.col("customers")))
    contexts = _written(sums.select("hash", "taken", back.alias("back")))
    pairs.drop_sums()
    gained = pairs.gains(texts, contexts.read().select("hash", F.col("taken").alias("value")), parent.words().select("hash", F.col("p").alias("value")))

    buckets = max(8, size.tokens // _BUCKET_TOKENS)
    bucket = F.expr(f"cast(pmod(cast(hash as decimal(20)) + if(hash < 0, 18446744073709551616, 0), {buckets}) as int)")
    known = parent.words().join(contexts.read().select("hash", "back"), "hash", "left").fillna(0.0, ["back"])
    scored = finished(
        texts.mapInArrow(_ask(spelling, buckets), _ASKED).groupBy("bucket").cogroup(known.withColumn("bucket", bucket).groupBy("bucket"))
        .applyInArrow(_answer(parent.new, parent.unseen), _SUMS)
        .groupBy("block").applyInArrow(_add_up("known", "base", "score", "spelled"), "doc_id long, mark long, n_tokens long, known double, base double, score double, spelled double")
    )
    end = parent.words().where(F.col("hash") == int(_END)).first()
    opening = contexts.read().where(F.col("hash") == int(_START)).first()
    for table in (parent.stored, contexts):
        table.remove()
    ends = end.n if end else 0
    log_all = np.log10(size.tokens + 0.1 * (size.words + 1))
    # every text has one start, as a context, and one end, as a word
    frame = float(np.log10(end.p if end else parent.new * parent.unseen) + (opening.back if opening else 0.0))
    same = scored["doc_id"].eqNullSafe(gained["doc_id"]) & (scored["mark"] == gained["mark"])
    gain = F.coalesce("gain", F.lit(0.0))
    return scored.join(gained, same, "left").select(
        scored["doc_id"], "n_tokens", (F.col("known").cast("long") + F.lit(int(ends > 0))).alias("n_known"), F.lit(size.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.lit(float(np.log10(ends + 0.1))) - F.col("n_tokens") * F.lit(float(log_all))).alias("base_score"),
        (F.col("score") + gain + F.lit(frame)).alias("score"),
        (F.col("spelled") + gain + F.lit(frame)).alias("spelled_score"),
    )


def perplexity_report(spark, root: str) -> DataFrame:
    """Scores of each document of ``<root>/documents.parquet``; a tenth of them is held out of the training."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    held_out = lambda: F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    scored = score_texts(documents, ~held_out())
    return scored.select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "spelled_score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
