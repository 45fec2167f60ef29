"""Words of many texts at once, as NumPy arrays over one UTF-8 buffer.

Texts arrive as Arrow string columns.  A slice of rows is one byte buffer with
offsets, so finding words, hashing them and hashing every window of words are
array operations; no step loops over single words in Python.

Hashes are polynomials modulo 2**64 over random byte values with a final mix.
The hash of any span is a difference of two prefix sums (the rolling hash of
Rabin and Karp), so windows of every length cost the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer single text is a slice of its own.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64)


def _ascii_lower(values: np.ndarray) -> np.ndarray:
    lowered = values.copy()
    lowered[65:91] = values[97:123]
    return lowered


_LOWER_VALUES = _ascii_lower(_VALUES)

#: True for bytes that belong to words: all but space and the controls 9 to 13.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False
#: True for ASCII letters and digits and for every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the base and of its inverse, kept for later calls."""
    if len(_powers[0]) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        for k, factor in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (one-to-one)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums of values times rising powers; ``span_hash`` reads spans from them."""
    powers, _ = _power_tables(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for every pair; equal spans hash alike wherever they stand."""
    _, inverse = _power_tables(len(sums))
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def slices(column: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of runs of rows; a null text has no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()) if column.type != pa.large_binary() else column
    if not len(column):
        return
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


class Words:
    """Words of a slice of texts.

    ``starts`` and ``ends`` are byte positions, ``first`` holds each text's first
    word number (one more entry than texts), ``hashes`` one 64-bit hash a word.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, members: np.ndarray = NOT_SPACE, lower: bool = False):
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = members[data]
        edge = inside[1:] != inside[:-1]
        # a text boundary also ends a word: split words that run over one
        cuts = offsets[1:-1]
        cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
        cuts = cuts[inside[cuts] & inside[cuts + 1]]
        edges = np.flatnonzero(edge)
        if len(cuts):
            edges = np.sort(np.concatenate([edges, cuts, cuts]), kind="stable")
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.first = np.searchsorted(self.starts, offsets)
        values = (_LOWER_VALUES if lower else _VALUES)[data]
        self.hashes = span_hash(prefix_sums(values), self.starts, self.ends)

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(first word, hash) of every run of ``size`` words within one text."""
        return window_hashes(self.hashes, self.first, size)


def window_hashes(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(first item, hash) of every run of ``size`` items that stays within one group."""
    per_text = np.maximum(np.diff(first) - size + 1, 0)
    starts = ranges(first[:-1], per_text)
    return starts, span_hash(prefix_sums(hashes), starts, starts + size)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start+1, ... for every pair of start and length, one after another."""
    total = int(lengths.sum())
    shift = np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) if total else np.zeros(0, np.int64)
    return np.arange(total) + shift


def window_minima(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of every ``size`` consecutive values, by doubling spans."""
    low, span = values, 1
    while span * 2 <= size:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    rest = size - span
    return np.minimum(low[: len(low) - rest], low[rest:]) if rest else low


def anchors(items: np.ndarray, starts: np.ndarray, size: int, gram: int) -> np.ndarray:
    """For each window of ``size`` items at ``starts``, the smallest hash of its runs of ``gram`` items.

    Equal windows have equal anchors, and neighbouring windows mostly share
    theirs.  So a window can repeat only if its anchor does, and a text has far
    fewer anchors than windows.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    at = np.arange(len(items) - gram + 1)
    return window_minima(span_hash(prefix_sums(items), at, at + gram), size - gram + 1)[starts]


def distinct_pairs(group: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (group, key) pairs, sorted by group and key."""
    if not len(key):
        return group, key
    order = np.lexsort((key, group))
    group, key = group[order], key[order]
    new = np.concatenate([[True], (group[1:] != group[:-1]) | (key[1:] != key[:-1])])
    return group[new], key[new]


def runs(flags: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, end) of maximal runs of true flags that stay within one text."""
    edge = np.diff(np.concatenate([[0], flags.view(np.int8), [0]]))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    cuts = first[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(flags))])
    cuts = cuts[flags[cuts] & flags[cuts - 1]]
    return np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))


def covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """True for each of ``total`` items inside a window of ``length`` items at ``starts``."""
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    return np.cumsum(change[:-1]) > 0


def span_lists(starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> pa.Array:
    """Each text's spans as a list of (start, end), counted from the text's own start."""
    text = np.searchsorted(first, starts, "right") - 1
    offsets = np.searchsorted(text, np.arange(len(first)))
    base = first[text] if len(starts) else starts
    pairs = pa.StructArray.from_arrays(
        [pa.array(starts - base, pa.int64()), pa.array(ends - base, pa.int64())], ["start", "end"]
    )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs)


def strings(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """Arrow strings from one byte buffer and its offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64).tobytes()), pa.py_buffer(np.ascontiguousarray(data).tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(kind or pa.string())
