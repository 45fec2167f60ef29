"""Toxicity of texts, learned from many weak signs instead of from marks alone.

Lists of abusive words, patterns of abusive writing and words that marked texts
favour are *voters*: each says only whether it found something.  The given
marks are one more voter of stated reliability, as people err too.  A generative
model of two hidden classes estimates how often each voter fires in either class, and which voters
fire together: every voter may depend on one other (the tree of the strongest
ties), so two lists that share words don't count as two witnesses.  Its
posterior labels train a linear classifier, which scores all texts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labspark.llm import tokens

#: Abusive words by kind, in lower case; a starting point that learned words complete.
WORD_LISTS = {
    "insults": """idiot idiots moron morons stupid dumb imbecile fool clown loser losers jerk dimwit halfwit
        idiota estúpido estúpida imbécil tonto payaso idiote stupide imbécile crétin abruti dumm dummkopf trottel""",
    "contempt": """worthless pathetic scum trash garbage vermin filth disgusting vile parasite subhuman
        basura escoria asqueroso ordure déchet dégoûtant minable abschaum dreck widerlich wertlos""",
    "profanity": "damn crap bastard bitch asshole shit fuck fucking mierda cabrón merde connard putain scheiße arschloch",
    "hostility": "hate kill die hurt destroy despise odio matar muere tuer haine crève hasse sterben töten",
}
_ADDRESS = "you your youre ur tú tu eres vous toi du dich euch ihr"
#: Bytes that show an insult written around a filter, a dismissal, and repeated shouting.
PATTERNS = {
    "masked word": re.compile(rb"[A-Za-z][*#@$%]{2,}[A-Za-z]"),
    "dismissal": re.compile(rb"(?i)\b(shut up|go to hell|drop dead|kill yourself|get lost|screw you|piss off)\b"),
    "shouting": re.compile(rb"[A-Z]{4,}[ ,]+[A-Z]{4,}[ ,]+[A-Z]{4,}|!{3,}"),
}
#: Learned words used by the classifier, and those among them that vote.
LEARNED_WORDS = 200
VOTING_WORDS = 24
#: A word must be tied to the marks this strongly (log-likelihood ratio) to be learned.
_LEAST_TIE = 15.0
_REACH = 3


def _hashes(words: str) -> np.ndarray:
    data = np.frombuffer(words.encode(), np.uint8)
    return tokens.Words(data, np.array([0, len(data)]), tokens.ALPHANUMERIC, lower=True).hashes


class Signs:
    """Finds the signs of a text: word lists, patterns, abuse of a person addressed, and learned words."""

    def __init__(self, learned: list[str]):
        self.names = [*WORD_LISTS, "addressed", *PATTERNS, *learned]
        listed = [(h, k) for k, words in enumerate(WORD_LISTS.values()) for h in _hashes(words)]
        base = len(WORD_LISTS) + 1 + len(PATTERNS)
        listed += [(_hashes(word)[0], base + k) for k, word in enumerate(learned)]
        listed.sort()
        self.hashes = np.array([h for h, _ in listed], np.uint64)
        self.signs = np.array([k for _, k in listed], np.int64)
        self.address = np.sort(_hashes(_ADDRESS))

    def find(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (text, sign) pairs of a slice of texts."""
        words = tokens.Words(data, offsets, tokens.ALPHANUMERIC, lower=True)
        text = words.text_of_word()
        low, high = (np.searchsorted(self.hashes, words.hashes, side) for side in ("left", "right"))
        hit = np.flatnonzero(high > low)
        found = [(text[hit].repeat((high - low)[hit]), self.signs[tokens.ranges(low[hit], (high - low)[hit])])]
        # a listed word soon after a word that addresses someone
        abusive = hit[self.signs[low[hit]] < len(WORD_LISTS)]
        for back in range(1, _REACH + 1):
            near = abusive[abusive >= back]
            near = near[(text[near] == text[near - back]) & np.isin(words.hashes[near - back], self.address)]
            found.append((text[near], np.full(len(near), len(WORD_LISTS))))
        raw = data.tobytes()
        for k, pattern in enumerate(PATTERNS.values()):
            spans = np.array([m.span() for m in pattern.finditer(raw)], np.int64).reshape(-1, 2)
            owner = np.searchsorted(offsets, spans[:, 0], "right") - 1
            inside = spans[:, 1] <= offsets[owner + 1]
            found.append((owner[inside], np.full(int(inside.sum()), len(WORD_LISTS) + 1 + k)))
        return tokens.distinct_pairs(np.concatenate([t for t, _ in found]), np.concatenate([s for _, s in found]))


def _words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Different words of each marked text, with a sketch that near copies mostly share.

    The sketch is the smallest hash of the text's runs of three words.
    """
    for batch in batches:
        for row, end, data, offsets in tokens.slices(batch["text"]):
            words = tokens.Words(data, offsets, tokens.ALPHANUMERIC, lower=True)
            order = np.lexsort((words.hashes, words.text_of_word()))
            text, hashes = words.text_of_word()[order], words.hashes[order]
            order = order[np.concatenate([[True], (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])])] if len(order) else order
            lengths = (words.ends - words.starts)[order]
            lowered = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
            found = tokens.strings(lowered[tokens.ranges(words.starts[order], lengths)], np.concatenate([[0], np.cumsum(lengths)]))
            owner = pa.array(words.text_of_word()[order])
            starts, runs = words.windows(3)
            sketch = np.full(end - row, np.iinfo(np.uint64).max)
            np.minimum.at(sketch, words.text_of_word()[starts], runs)
            marks = batch["toxic"].slice(row, end - row).take(owner)
            yield pa.RecordBatch.from_arrays([found, marks, pa.array(sketch.view(np.int64)).take(owner)], ["word", "toxic", "sketch"])


def learned_words(marked: DataFrame, count: int = LEARNED_WORDS) -> list[str]:
    """The words most tied to texts marked toxic, by log-likelihood ratio; ties by the word itself.

    Near copies count once, so that the words of one much copied text don't stand out.
    """
    n_toxic, n_clean = (int(x or 0) for x in marked.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first())
    if not n_toxic or not n_clean:
        return []
    found = marked.mapInArrow(_words_of, "word string, toxic int, sketch long").groupBy("word").agg(
        *(F.count_distinct(F.when(F.col("toxic") == mark, F.col("sketch"))).alias(name) for name, mark in (("a", 1), ("b", 0)))
    )
    share = (F.col("a") + F.col("b")) / float(n_toxic + n_clean)
    term = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    tie = 2 * (
        term(F.col("a"), n_toxic * share) + term(F.col("b"), n_clean * share)
        + term(n_toxic - F.col("a"), n_toxic * (1 - share)) + term(n_clean - F.col("b"), n_clean * (1 - share))
    )
    over = F.col("a") * float(n_clean) > F.col("b") * float(n_toxic)
    best = found.where(over & (F.col("a") >= 3)).withColumn("tie", tie).where(F.col("tie") >= _LEAST_TIE)
    return [r.word for r in best.orderBy(F.desc("tie"), "word").limit(count).collect()]


def _pair_tables(votes: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Smoothed joint probabilities of each pair of voters, shape (2, 2, voter, voter)."""
    one = votes * weight[:, None]
    both = one.T @ votes
    single, total = one.sum(axis=0), weight.sum()
    table = np.array([[total - single[:, None] - single + both, single - both], [single[:, None] - both, both]])
    return (np.maximum(table, 0) + 0.25) / (total + 1)


def _strongest_tree(votes: np.ndarray, posterior: np.ndarray) -> list[tuple[int, int]]:
    """(voter, voter it depends on) along the tree of most shared information within the classes; -1 for the root."""
    shared = np.zeros((votes.shape[1],) * 2)
    for weight in (posterior, 1 - posterior):
        joint = _pair_tables(votes, weight)
        apart = joint.sum(axis=1, keepdims=True) * joint.sum(axis=0, keepdims=True)
        shared += weight.mean() * (joint * np.log(joint / apart)).sum(axis=(0, 1))
    tree, best, parent = [(0, -1)], shared[0].copy(), np.zeros(len(shared), int)
    best[0] = -np.inf
    while len(tree) < len(shared):
        k = int(np.argmax(best))
        tree.append((k, int(parent[k])))
        closer = (shared[k] > best) & (best > -np.inf)
        best[closer], parent[closer] = shared[k][closer], k
        best[k] = -np.inf
    return tree


def posterior_labels(votes: np.ndarray, marks: np.ndarray, reliability: float = 0.95, rounds: int = 25) -> np.ndarray:
    """Probability of the toxic class for each text, from its votes and its mark.

    A mark is right with the given ``reliability``; what the votes are worth is estimated.
    """
    odds = math.log(reliability / (1 - reliability))
    seen = votes.astype(int)
    posterior = np.where(marks > 0, reliability, 1 - reliability)
    for _ in range(rounds):
        tree = _strongest_tree(votes, posterior)
        belief = []
        for weight in (posterior, 1 - posterior):
            joint = _pair_tables(votes, weight)
            log = np.full(len(votes), math.log((weight.sum() + 1) / (len(votes) + 2)))
            for voter, other in tree:
                if other < 0:
                    log += np.log(joint[:, :, voter, voter].sum(axis=1))[seen[:, voter]]
                else:
                    given = joint[:, :, voter, other] / joint[:, :, voter, other].sum(axis=0)
                    log += np.log(given)[seen[:, voter], seen[:, other]]
            belief.append(log)
        updated = 1 / (1 + np.exp(-np.clip(belief[0] - belief[1] + np.where(marks > 0, odds, -odds), -50, 50)))
        if np.abs(updated - posterior).max() < 1e-4:
            return updated
        posterior = updated
    return posterior


def fit_classifier(signs: np.ndarray, labels: np.ndarray, learned: int) -> np.ndarray:
    """Weights (the last is the constant) of a logistic regression on labels between 0 and 1.

    The last ``learned`` signs are held closer to zero: a word that the marks
    suggest needs more evidence than a list made by people.
    """
    inputs = np.column_stack([signs, np.ones(len(signs))]).astype(float)
    ridge = np.full(inputs.shape[1], 0.01)
    ridge[-1 - learned : -1] = 0.03
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (p - labels) + ridge * weights
        curve = (inputs * (p * (1 - p) + 1e-6)[:, None]).T @ inputs + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1.0, 4 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return weights


class ToxicityModel:
    """Scores texts between 0 and 1; the signs and their weights are all it holds."""

    def __init__(self, learned: list[str], weights: np.ndarray):
        self.learned, self.weights = learned, weights

    def score(self, documents: DataFrame) -> DataFrame:
        """(doc_id, score) of every row; a null or empty text shows no signs."""
        learned, weights = self.learned, self.weights

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            signs = Signs(learned)
            for batch in batches:
                for row, end, data, offsets in tokens.slices(batch["text"]):
                    text, sign = signs.find(data, offsets)
                    total = weights[-1] + np.bincount(text, weights[sign], minlength=end - row)
                    yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, end - row), pa.array(1 / (1 + np.exp(-total)))], ["doc_id", "score"])

        return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")


def learn_toxicity(documents: DataFrame, marks: DataFrame, sample: int = 20_000) -> ToxicityModel:
    """Learn from the texts that ``marks`` (doc_id, toxic 0 or 1) covers.

    At most ``sample`` marks are used, chosen by a hash of doc_id; null and other
    marks are left out.  Of repeated marks of a document the highest counts.
    Without both kinds of marks every text scores 0.5.
    """
    usable = marks.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
    chosen = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    marked = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic")
    learned = learned_words(marked)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signs = Signs(learned)
        for batch in batches:
            for row, end, data, offsets in tokens.slices(batch["text"]):
                text, sign = signs.find(data, offsets)
                at = np.searchsorted(text, np.arange(end - row + 1))
                lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(sign.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*(batch[c].slice(row, end - row) for c in ("doc_id", "toxic")), lists], ["doc_id", "toxic", "signs"])

    found = marked.mapInArrow(run, "doc_id long, toxic int, signs array<int>").orderBy("doc_id", "signs").toArrow()
    names = Signs(learned).names
    signs = np.zeros((found.num_rows, len(names)))
    owner = np.repeat(np.arange(found.num_rows), found["signs"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)) if found.num_rows else []
    signs[owner, found["signs"].combine_chunks().flatten().to_numpy() if found.num_rows else []] = 1
    toxic = found["toxic"].to_numpy()
    if not len(toxic) or toxic.min() == toxic.max():
        return ToxicityModel([], np.zeros(len(Signs([]).names) + 1))
    voters = signs[:, : len(names) - len(learned) + VOTING_WORDS]
    return ToxicityModel(learned, fit_classifier(signs, posterior_labels(voters, toxic), len(learned)))


def toxicity_report(spark, root: str) -> DataFrame:
    """Toxicity of every text of ``<root>/documents.parquet``; one mark in five is held out from learning."""
    documents, marks = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = learn_toxicity(documents, marks.where(~held_out))
    return model.score(documents).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
