"""Languages of words in mixed texts, by a linear-chain conditional random field.

A word's scores come from its byte n-grams, its first and last bytes and the
whole word (a learned lexicon), all hashed into one weight table.  Learned
transitions between neighbouring words smooth the labels, and forward-backward
gives each word's probability of every language.  A text's language is the one
with the largest total.

Training texts are cut and mixed, so that the transitions learn how text goes on
after a switch.  Words are labelled in chains of up to 64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labspark.llm import tokens

#: Labelled texts that training reads at most, spread over the languages.
TRAINING_TEXTS = 2000
CHAIN = 64
_BITS = 15
_STEPS = 60


def _features(data: np.ndarray, words: tokens.Words) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Features that each word has one of, by kind; then those of all byte n-grams, with each word's start and end."""
    low = data.astype(np.uint64)
    low[(data >= 65) & (data <= 90)] += 32
    padded = np.concatenate([low, np.full(3, 32, np.uint64)])
    cell = lambda x, kind: (tokens.mix(x + np.uint64(kind << 40)) >> np.uint64(64 - _BITS)).astype(np.int32)
    pair = padded[:-2] << np.uint64(8) | padded[1:-1]
    triple = (pair[:-1] << np.uint64(8) | padded[2:-1])[: len(low)]
    starts, ends = words.starts, words.ends
    start = cell(triple[starts], 1)
    last = cell(triple[np.maximum(ends - 3, starts)], 2)
    whole = cell(words.hashes & np.uint64((1 << 40) - 1), 3)
    return [start, last, whole], cell(triple, 4), starts, np.maximum(ends - 2, starts)


def _scores(features, weights: np.ndarray, n: int) -> np.ndarray:
    """Sum of the weights of each word's features, one column a language."""
    single, grams, starts, ends = features
    total = np.zeros((n, weights.shape[1]), np.float32)
    for k in range(weights.shape[1]):
        column = np.ascontiguousarray(weights[:, k])
        sums = np.concatenate([[0.0], np.cumsum(column[grams], dtype=np.float64)])
        total[:, k] = sums[ends] - sums[starts] + sum(column[number] for number in single)
    return total


def _chains(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, length) of runs of up to CHAIN words, longest first."""
    counts = np.diff(first)
    pieces = -(-counts // CHAIN)
    step = tokens.ranges(np.zeros(len(counts), np.int64), pieces) * CHAIN
    starts = np.repeat(first[:-1], pieces) + step
    lengths = np.minimum(np.repeat(counts, pieces) - step, CHAIN)
    order = np.argsort(-lengths, kind="stable")
    return starts[order], lengths[order]


def forward_backward(scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray, lengths: np.ndarray, pairs: bool = False):
    """Probability of each label for each word of the chains; with ``pairs``, also the expected transitions."""
    emit = np.exp(scores - scores.max(1, keepdims=True)).astype(np.float64) if len(scores) else scores
    move = np.exp(transitions)
    forward, backward = np.zeros(scores.shape), np.zeros(scores.shape)
    longest = int(lengths[0]) if len(lengths) else 0
    active = [int(np.searchsorted(-lengths, -t, "left")) for t in range(longest + 1)]  # chains longer than t
    scale = lambda x: x / x.sum(1, keepdims=True)
    state = None
    for t in range(longest):
        at = starts[: active[t]] + t
        state = scale(emit[at] if t == 0 else (state[: active[t]] @ move) * emit[at])
        forward[at] = state
    expected = np.zeros_like(transitions, dtype=np.float64)
    for t in range(longest - 1, -1, -1):
        at = starts[: active[t]] + t
        back = np.ones((len(at), scores.shape[1]))
        if active[t + 1]:
            following = at[: active[t + 1]] + 1
            ahead = emit[following] * backward[following]
            back[: active[t + 1]] = scale(ahead @ move.T)
            if pairs:
                before = forward[at[: active[t + 1]]]
                expected += move * (before / np.einsum("ij,jk,ik->i", before, move, ahead)[:, None]).T.dot(ahead)
        backward[at] = back
    marginal = forward * backward
    marginal /= np.maximum(marginal.sum(1, keepdims=True), 1e-300)
    return (marginal, expected) if pairs else marginal


class LanguageModel:
    """Weights learned from texts with one language each."""

    def __init__(self, texts: list[str], languages: list[str], seed: int = 1):
        self.languages = sorted(set(languages))
        n_labels = max(len(self.languages), 1)
        self.weights, self.transitions = np.zeros((1 << _BITS, n_labels), np.float32), np.zeros((n_labels, n_labels))
        if not texts:
            return
        rng = np.random.default_rng(seed)
        label = np.array([self.languages.index(x) for x in languages])
        _, _, data, offsets = next(tokens.slices(pa.array(texts), 1 << 40))
        words = tokens.Words(data, offsets, lower=True)
        # a few short runs of each text, mixed into chains of one to four languages; texts of fewer words are one run
        size = CHAIN // 4
        runs = [
            (s, min(size, b - a), t)
            for t, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])) if b > a
            for s in rng.permutation(np.arange(a, max(b - size, a) + 1, size))[:8]
        ]
        if not runs:
            return
        order = np.concatenate([np.arange(len(runs)), rng.permutation(len(runs))])
        first_word, length, text = np.array(runs)[order].T
        chosen = tokens.ranges(first_word, length)
        gold = np.repeat(label[text], length)
        single, grams, begin, end = _features(data, words)
        starts, lengths = _chains(np.arange(0, len(chosen) + CHAIN, CHAIN).clip(max=len(chosen)))
        count = (end - begin)[chosen]
        number = np.concatenate([*(x[chosen] for x in single), grams[tokens.ranges(begin[chosen], count)]])
        owner = np.concatenate([*[np.arange(len(chosen))] * len(single), np.repeat(np.arange(len(chosen)), count)])
        target = np.eye(n_labels)[gold]
        inside = np.ones(len(gold), bool)
        inside[starts] = False
        follow = np.flatnonzero(inside)
        seen = np.zeros_like(self.transitions)
        np.add.at(seen, (gold[follow - 1], gold[follow]), 1)
        weights = np.zeros((1 << _BITS, n_labels))
        speed_w, speed_t = np.full(weights.shape, 1e-8), np.full(seen.shape, 1e-8)
        for _ in range(_STEPS):  # AdaGrad on the full sample
            scores = np.stack([np.bincount(owner, weights[number, k], len(chosen)) for k in range(n_labels)], 1)
            marginal, expected = forward_backward(scores, self.transitions, starts, lengths, pairs=True)
            error = target - marginal
            slope = np.stack([np.bincount(number, error[owner, k], 1 << _BITS) for k in range(n_labels)], 1) / len(chosen) - 1e-6 * weights
            turn = (seen - expected) / len(chosen) - 1e-4 * self.transitions
            speed_w += slope**2
            speed_t += turn**2
            weights += 0.3 * slope / np.sqrt(speed_w)
            self.transitions += 0.3 * turn / np.sqrt(speed_t)
        self.weights = weights.astype(np.float32)

    def word_probabilities(self, data: np.ndarray, words: tokens.Words) -> np.ndarray:
        scores = _scores(_features(data, words), self.weights, len(words))
        return forward_backward(scores, self.transitions, *_chains(words.first))


def train(documents: DataFrame, texts: int = TRAINING_TEXTS) -> LanguageModel:
    """A model of ``documents`` (doc_id, text, lang), fitted on at most ``texts`` rows, as many of each language, and one at least."""
    labelled = documents.where("text is not null and lang is not null")
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], [])
    most = max(texts // len(counts), 1)
    # a draw of somewhat more than needed keeps the sort small
    share = {lang: min(1.0, (2 * most + 20) / n) for lang, n in counts.items()}
    chance = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])[F.col("lang")]
    draw = F.pmod(F.xxhash64("doc_id", "text", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    drawn = labelled.select("text", "lang", draw.alias("draw")).where(F.col("draw") < chance)
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    rows = drawn.withColumn("place", place).where(F.col("place") <= most).select("text", "lang").collect()
    return LanguageModel([r.text for r in rows], [r.lang for r in rows])


def _label(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = np.array([*model.value.languages, "und"], object)
        for batch in batches:
            for row, end, data, offsets in tokens.slices(batch["text"]):
                words = tokens.Words(data, offsets, lower=True)
                sums = np.concatenate([np.zeros((1, len(languages) - 1 or 1)), np.cumsum(model.value.word_probabilities(data, words), axis=0)])
                total = np.diff(sums[words.first], axis=0) / np.maximum(words.counts(), 1)[:, None]
                rows = batch.slice(row, end - row)
                known = rows["has_letter"].to_numpy(zero_copy_only=False).astype(bool) & (len(languages) > 1)
                best = np.where(known, total.argmax(1), len(languages) - 1)
                score = np.where(known, total.max(1).clip(0, 1), 0.0)
                shares = pa.ListArray.from_arrays(pa.array(np.arange(len(total) + 1) * total.shape[1], pa.int32()), pa.array(total.ravel()))
                yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(languages[best], pa.string()), pa.array(score), shares], ["doc_id", "lang_pred", "score", "shares"])

    return run


def label_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, shares) of every row of ``documents`` (doc_id, text).

    ``shares`` holds the part of the text in each of the model's languages, in
    their order, and ``score`` the largest.  A text that is null or has no letter
    is ``und`` with score 0, as is every text if the model has no language.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return rows.mapInArrow(_label(shared), "doc_id long, lang_pred string, score double, shares array<double>")


def languages_report(spark, root: str) -> DataFrame:
    """Language of each document of ``<root>/documents.parquet``; a quarter of them is held out of the training."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    held_out: Column = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labelled = label_languages(documents.select("doc_id", "text"), train(documents.where(~held_out)))
    return labelled.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "shares")
