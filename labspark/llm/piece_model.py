"""Encoding texts into the pieces of a SentencePiece vocabulary, and back.

An Aho-Corasick automaton over all pieces reads each unit of text once.  At
every position it reports the pieces that end there, and each relaxes the best
score of a split up to that position (Viterbi).  Characters without a piece are
spelled in byte pieces, so decoding gives back the exact text.

A text can be cut between two bytes that stand side by side in no piece, as no
piece reaches over such a place.  The units between cuts are mostly words, and
each distinct unit of a slice is encoded once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labspark.llm import tokens

_SPACE = "▁"
#: Units kept from earlier slices by each Python worker.
_KEPT_UNITS = 400_000


def default_model_path() -> str:
    """The piece model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def whole_words(path: str) -> list[str]:
    """Lower-case words of four letters or more that are one piece of a vocabulary, the frequent ones first."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = sorted(((-model.get_score(i), model.id_to_piece(i)) for i in range(model.get_piece_size())))
    return [piece[1:] for _, piece in pieces if re.fullmatch(f"{_SPACE}[a-z]{{4,}}", piece)]


def log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Scores whose sum can rank splits.

    Models of merges score a piece by its rank (0, -1, -2, ...), the more
    frequent first.  By Zipf's law a piece of rank r has a probability in
    proportion to 1 / (r + 1).  Other scores are log probabilities already.
    """
    if len(scores) < 2 or (scores != np.round(scores)).any():
        return scores
    rank = scores.max() - scores + 1
    return -np.log(rank) - np.log(np.sum(1 / rank))


class PieceModel:
    """Pieces with their log probabilities; ``path`` is a SentencePiece model file with byte pieces."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.pieces: list[tuple[int, str, float]] = []
        self.bytes_ids = [0] * 256
        self.spelled = []  # the bytes that each id stands for
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes_ids[int(piece[3:5], 16)] = i
                self.spelled.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.spelled.append(b"")
            else:
                self.pieces.append((i, piece, model.get_score(i)))
                self.spelled.append(piece.replace(_SPACE, " ").encode())
        scores = log_probabilities(np.array([score for _, _, score in self.pieces]))
        self.pieces = [(i, piece, float(score)) for (i, piece, _), score in zip(self.pieces, scores)]
        # pairs of bytes inside pieces or characters: no cut between them
        self.joined = np.zeros((256, 256), bool)
        self.joined[:, 0x80:0xC0] = True
        for spelled in self.spelled:
            self.joined[list(spelled[:-1]), list(spelled[1:])] = True
        self.unknown = min(score for _, _, score in self.pieces) - 10.0
        self._automaton = None
        self._known: dict[bytes, list[int]] = {}

    def __getstate__(self):
        return self.__dict__ | {"_automaton": None, "_known": {}}

    def automaton(self):
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for i, piece, score in self.pieces:
                self._automaton.add_word(piece, (len(piece), score, i))
            self._automaton.make_automaton()
        return self._automaton

    def best_split(self, text: str) -> list[int]:
        """Ids of the split of ``text`` (spaces as U+2581) with the highest sum of scores."""
        unknown, size = self.unknown, len(text)
        best, last = [0.0] * (size + 1), [None] * (size + 1)  # by position: best score, and the last piece
        at = 0
        for end, piece in self.automaton().iter(text):
            while at <= end:  # without a piece, the next character is spelled in bytes
                at += 1
                best[at] = best[at - 1] + unknown
            length, score, _ = piece
            if (total := best[at - length] + score) > best[at]:
                best[at], last[at] = total, piece
        for at in range(at + 1, size + 1):
            best[at] = best[at - 1] + unknown
        ids, at = [], len(text)
        while at:
            if (piece := last[at]) is None:
                ids += [self.bytes_ids[b] for b in reversed(text[at - 1].encode())]
                at -= 1
            else:
                ids.append(piece[2])
                at -= piece[0]
        return ids[::-1]

    def encode_unit(self, unit: bytes) -> list[int]:
        text = unit.decode()
        if _SPACE not in text:
            return self.best_split(text.replace(" ", _SPACE))
        ids: list[int] = []
        for part in re.split(f"({_SPACE})", text):
            # U+2581 in the text itself is spelled in bytes: as a piece it would mean a space
            ids += [self.bytes_ids[b] for b in part.encode()] if part == _SPACE else self.best_split(part.replace(" ", _SPACE))
        return ids

    def encode_slice(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, offsets) of a slice of texts."""
        texts = np.flatnonzero(np.diff(offsets))
        data = np.insert(data, offsets[texts], 32)  # every text that is not empty starts with a space of its own
        offsets = offsets + np.searchsorted(texts, np.arange(len(offsets)))
        begins = np.ones(len(data), bool)
        begins[1:] = ~self.joined[data[:-1], data[1:]]
        begins[offsets[texts]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        hashes = tokens.span_hash(tokens.prefix_sums(tokens._VALUES[data]), starts, ends)
        _, sample, unit = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._known) > _KEPT_UNITS:
            self._known.clear()
        whole, encoded = data.tobytes(), []
        for start, end in zip(starts[sample].tolist(), ends[sample].tolist()):
            key = whole[start:end]
            if (ids := self._known.get(key)) is None:
                ids = self._known[key] = self.encode_unit(key)
            encoded.append(ids)
        lengths = np.array([len(x) for x in encoded], np.int64)
        flat = np.fromiter((i for x in encoded for i in x), np.int32, int(lengths.sum()))
        at = np.concatenate([[0], np.cumsum(lengths)])
        out = flat[tokens.ranges(at[unit], lengths[unit])] if len(unit) else flat
        stops = np.concatenate([[0], np.cumsum(lengths[unit])]) if len(unit) else np.zeros(1, np.int64)
        return out, stops[np.searchsorted(starts, offsets)]


def _encode(model: PieceModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in tokens.slices(batch["text"]):
                ids, stops = model.encode_slice(data, offsets)
                part = batch.slice(row, end - row)
                yield part.append_column("pieces", pa.ListArray.from_arrays(pa.array(stops, pa.int32()), pa.array(ids)))

    return run


def _decode(model: PieceModel):
    lengths = np.array([len(x) for x in model.spelled], np.int64)
    at = np.concatenate([[0], np.cumsum(lengths)])
    spelled = np.frombuffer(b"".join(model.spelled), np.uint8)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, len(batch), 500):
                part = batch.slice(row, 500)
                ids = part["pieces"].flatten().to_numpy(zero_copy_only=False)
                counts = part["pieces"].value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                data = spelled[tokens.ranges(at[ids], lengths[ids])]
                stops = np.concatenate([[0], np.cumsum(lengths[ids])])[np.concatenate([[0], np.cumsum(counts)])]
                full = np.diff(stops) > 0
                keep = np.ones(len(data), bool)
                keep[stops[:-1][full]] = False  # the space put before each text
                text = tokens.strings(data[keep], stops - np.concatenate([[0], np.cumsum(full)]))
                yield part.append_column("decoded", text)

    return run


def _with(rows: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*rows.schema.fields, T.StructField(name, kind)])


def encode_texts(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """Adds ``pieces`` (ids of the best split) to each row of ``documents``; a null or empty text has none."""
    model, rows = PieceModel(model_path or default_model_path()), documents.drop("pieces")
    return rows.mapInArrow(_encode(model), _with(rows, "pieces", T.ArrayType(T.IntegerType())))


def decode_pieces(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Adds ``decoded``, the text that ``pieces`` stand for; it is empty where there are none."""
    model, rows = PieceModel(model_path or default_model_path()), encoded.drop("decoded")
    return rows.mapInArrow(_decode(model), _with(rows, "decoded", T.StringType()))


def pieces_report(spark, root: str) -> DataFrame:
    """Pieces of every document of ``<root>/documents.parquet``, and whether they decode to its exact text."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    decoded = decode_pieces(encode_texts(documents))
    exact = F.coalesce("text", F.lit("")) == F.col("decoded")
    return decoded.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), exact.alias("exact"), "pieces")
