"""Toxicity scores learned from toxic examples and unlabelled text.

The classifier never sees a text marked as harmless.  Unlabelled texts stand in
for them: the share of toxic texts among the unlabelled is known as the class
prior, and the risk on negatives is the risk on the unlabelled minus what the
toxic ones contribute, kept from going below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.storage import keep
from tidepool.llm.words import hash_words, slices

# Toxic examples that weights are fitted on at most.
MOST = 8_000
# So many ids at most are sent to every task; more meet their documents in a shuffle.
SENT_IDS = 1_000_000
# Toxic texts that must use a word for it to count, or for its weight to be fitted on them.
LEAST_TEXTS = 3
WORDS_AT_ONCE = 2_000_000


@dataclass
class ToxicityModel:
    #: Hashes of the words that count, sorted, and their weights.
    words: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        found = hash_words(texts)
        at = np.minimum(np.searchsorted(self.words, found.hashes), len(self.words) - 1)
        known = self.words[at] == found.hashes if len(self.words) else np.zeros(len(at), dtype=bool)
        text = np.repeat(np.arange(len(texts)), found.counts)[known]
        # A word counts once per text, however often it is repeated.
        pairs = np.unique(text * len(self.words) + at[known])
        text, word = np.divmod(pairs, max(1, len(self.words)))
        sums = np.bincount(text, self.weights[word], minlength=len(texts)) + self.bias
        return sigmoid(sums)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def sample(rows: DataFrame, most: int) -> DataFrame:
    """All rows if there are at most ``most``, else about so many, picked at random."""
    share = most / max(1, rows.count())
    return rows if share >= 1 else rows.where(F.rand(0) < share)


def examples(documents: DataFrame, toxic_ids: DataFrame) -> DataFrame:
    """The documents with an id in ``toxic_ids``."""
    ids = toxic_ids.select("doc_id").distinct()
    return documents.join(F.broadcast(ids) if ids.count() <= SENT_IDS else ids, "doc_id", "left_semi")


def word_sets(texts: DataFrame) -> DataFrame:
    """The hashes of the distinct words of each text, as ``words``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = hash_words(batch["text"].to_pylist())
            sets = np.split(found.hashes, np.cumsum(found.counts)[:-1])
            words = pa.array([np.unique(s).view(np.int64) for s in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([words], names=["words"])

    return texts.select("text").mapInArrow(hashed, "words array<long>")


def text_counts(texts: DataFrame) -> DataFrame:
    """How many texts use each ``word``, as ``n``, in parts to add up; a null word stands for all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, total = [], 0, 0
        for batch in slices(batches):
            found = hash_words(batch["text"].to_pylist())
            waiting += [np.unique(s) for s in np.split(found.hashes, np.cumsum(found.counts)[:-1])]
            size += len(found.hashes)
            total += batch.num_rows
            if size >= WORDS_AT_ONCE:
                yield summed(waiting)
                waiting, size = [], 0
        if waiting:
            yield summed(waiting)
        yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()), pa.array([total])], names=["word", "n"])

    return texts.select("text").mapInArrow(count, "word long, n long")


def summed(sets: list[np.ndarray]) -> pa.RecordBatch:
    words, counts = np.unique(np.concatenate(sets), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])


def telling_words(toxic: DataFrame, unlabelled: DataFrame, prior: float, least_excess: float = 4.5) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the words that tell toxic texts from the others, and their log-odds.

    Toxic texts use such a word more often than unlabelled ones by at least
    ``least_excess`` standard errors, and three of them use it.  Every text counts.
    """
    both = text_counts(toxic).withColumn("toxic", F.lit(True)).union(text_counts(unlabelled).withColumn("toxic", F.lit(False)))
    uses = both.groupBy("word").agg(
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("in_toxic"),
        F.sum(F.when(F.col("toxic"), 0).otherwise(F.col("n"))).alias("in_others"),
    )
    uses = keep(uses.where(F.col("word").isNull() | (F.col("in_toxic") >= LEAST_TEXTS)), "word-uses")
    total = uses.where(F.col("word").isNull()).first()
    positives, others = (total["in_toxic"], total["in_others"]) if total else (0, 0)
    share, usual = F.col("in_toxic") / max(1, positives), (F.col("in_others") + 1) / (others + 2)
    excess = (share - usual) / F.sqrt(usual * (1 - usual) / max(1, positives))
    # A word's uses beyond those in toxic texts, which the prior gives, are in harmless ones.
    # Three more are added: so many are still likely where none was seen.
    harmless = (F.greatest(usual - prior * share, F.lit(0.0)) + 3 / (others + 2)) / (1 - prior)
    rows = uses.where(F.col("word").isNotNull() & (excess >= least_excess)).select("word", F.log(share / harmless).alias("odds")).collect()
    words = np.array([row["word"] for row in rows], dtype=np.int64).view(np.uint64)
    order = np.argsort(words)
    return words[order], np.array([row["odds"] for row in rows], dtype=float)[order]


def uses_of(words: np.ndarray, sets: DataFrame) -> list[np.ndarray]:
    """Which of ``words`` each text has, as positions, toxic texts first."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["words"].to_pylist()
            at = [np.flatnonzero(np.isin(words, np.array(t, dtype=np.int64).view(np.uint64))) for t in texts]
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array([a.astype("<i4").tobytes() for a in at])], names=["toxic", "at"])

    rows = sets.select("toxic", "words").mapInArrow(found, "toxic boolean, at binary").collect()
    return [np.frombuffer(row["at"], "<i4") for row in sorted(rows, key=lambda row: (not row["toxic"], row["at"]))]


def fit(texts: list[np.ndarray], positives: int, odds: np.ndarray, prior: float,
        steps: int = 200, rate: float = 0.1, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative positive-unlabelled risk.

    ``texts`` holds which words each text has; the first ``positives`` of them
    are toxic, the others unlabelled.  A word that fewer than three of these
    toxic texts use keeps its log-odds among all texts (``odds``) as weight.
    """
    count = len(odds)
    word = np.concatenate(texts)
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    is_positive = np.arange(len(texts)) < positives
    unlabelled = max(1, len(texts) - positives)
    fitted = np.bincount(word[is_positive[text]], minlength=count) >= LEAST_TEXTS
    weights, bias = np.where(fitted, 0.0, odds), float(np.log(prior / (1 - prior)))
    first, second = np.zeros(count + 1), np.zeros(count + 1)
    for step in range(1, steps + 1):
        chance = sigmoid(np.bincount(text, weights[word], minlength=len(texts)) + bias)
        as_negative = -np.log1p(-np.minimum(chance, 1 - 1e-12))
        negative_risk = as_negative[~is_positive].sum() / unlabelled - prior * as_negative[is_positive].mean()
        # Gradients of the mean losses with respect to each text's sum.
        negative = np.where(is_positive, -prior * chance / positives, chance / unlabelled)
        if negative_risk >= 0:
            slope = negative + np.where(is_positive, prior * (chance - 1) / positives, 0)
        else:
            slope = -negative
        by_word = np.bincount(word, slope[text], minlength=count) + penalty * weights * prior
        gradient = np.append(by_word * fitted, slope.sum())
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        move = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights, float(bias)


def train(toxic: DataFrame, unlabelled: DataFrame, prior: float, most: int = MOST) -> ToxicityModel | None:
    """Learn from the ``text`` of toxic examples and of unlabelled documents.

    All texts decide which words count.  The weights are fitted on about
    ``most`` toxic texts and twice as many unlabelled ones, or all if there are
    fewer; nulls are left out.  Without toxic examples there is no model.
    """
    positive = word_sets(sample(toxic, most).select("text").dropna()).withColumn("toxic", F.lit(True))
    others = word_sets(sample(unlabelled, 2 * most).select("text").dropna()).withColumn("toxic", F.lit(False))
    sets = keep(positive.union(others), "word-sets")
    sizes = {row["toxic"]: row["count"] for row in sets.groupBy("toxic").count().collect()}
    if True not in sizes:
        return None
    prior = min(max(prior, 1e-4), 0.5)
    words, odds = telling_words(toxic.select("text").dropna(), unlabelled.select("text").dropna(), prior)
    weights, bias = fit(uses_of(words, sets), sizes[True], odds, prior)
    return ToxicityModel(words, weights, bias)


def score(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from a score of one half) of every row.

    A null text scores as an empty one, and every text scores 0 without a model.
    """

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch["text"].to_pylist()
            found = model.scores(texts) if model else np.zeros(len(texts))
            predicted = pa.array((found >= 0.5).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found), predicted], names=["doc_id", "score", "predicted"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(rate, "doc_id long, score double, predicted int")
