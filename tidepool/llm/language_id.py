"""Language identification: sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed one- to three-character grams.  The
weights are learned with follow-the-regularised-leader under elastic-net
penalties, which leaves most of them at zero, and a temperature fitted on rows
kept out of the training turns the outputs into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.words import mix

DIMENSIONS = 1 << 15
UNDETERMINED = "und"
# Characters whose grams are counted together; longer texts take several turns.
CHARACTERS_AT_ONCE = 250_000


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        used = np.flatnonzero(counts)
        return softmax(tf_idf(counts[used], self.idf[used]) @ self.weights[used] / self.temperature)


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def gram_counts(text: str) -> np.ndarray:
    """How often each hashed gram of one to three characters occurs in the whole text."""
    every = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), dtype=np.uint32)
    counts = np.zeros(DIMENSIONS, dtype=np.int64)
    for start in range(0, len(every) - 1, CHARACTERS_AT_ONCE):
        # Two more characters complete the grams that start in this part.
        points = every[start : start + CHARACTERS_AT_ONCE + 2].astype(np.uint64)
        pairs = points[:-1] * np.uint64(0x110000) + points[1:]
        triples = pairs[:-1] * np.uint64(0x110000) + points[2:]
        last = start + CHARACTERS_AT_ONCE + 2 >= len(every)
        singles = points[1:-1]
        pairs = pairs if last else pairs[:-1]
        grams = np.concatenate([singles, pairs, triples])
        counts += np.bincount((mix(grams) % np.uint64(DIMENSIONS)).astype(np.int64), minlength=DIMENSIONS)
        if last:
            break
    return counts


def tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vector = np.log1p(counts) * idf
    return vector / max(float(np.linalg.norm(vector)), 1e-12)


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of all texts each gram occurs, and the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(DIMENSIONS + 1, dtype=np.int64)
        for batch in batches:
            for text in batch["text"].to_pylist():
                found[:-1] += gram_counts(text) > 0
                found[-1] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(DIMENSIONS + 1)), pa.array(found)], names=["gram", "n"])

    totals = texts.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    found = np.zeros(DIMENSIONS + 1, dtype=np.int64)
    for row in totals.collect():
        found[row["gram"]] = row["n"]
    return found[:-1], int(found[-1])


def follow_the_leader(
    examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int,
    epochs: int = 3, rate: float = 0.5, l1: float = 0.05, l2: float = 0.1, seed: int = 0,
) -> np.ndarray:
    """Weights of a multinomial logistic regression, updated one sparse example at a time."""
    gradients, squares = np.zeros((DIMENSIONS, classes)), np.zeros((DIMENSIONS, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2))

    for example in np.random.default_rng(seed).permuted(np.tile(np.arange(len(examples)), (epochs, 1)), axis=1).ravel():
        at, values = examples[example]
        z, n = gradients[at], squares[at]
        w = weights(z, n)
        error = softmax(values @ w)
        error[labels[example]] -= 1
        step = values[:, None] * error
        grown = n + step**2
        gradients[at] = z + step - (np.sqrt(grown) - np.sqrt(n)) / rate * w
        squares[at] = grown
    return weights(gradients, squares)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which the true labels are likeliest."""
    choices = np.geomspace(0.05, 5, 60)
    losses = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(losses))])


def train(labelled: DataFrame, per_language: int = 1_000) -> LanguageModel | None:
    """Learn from ``text`` and ``lang``; rows with a null in either are left out.

    Gram frequencies cover all rows.  The weights are fitted on at most
    ``per_language`` different texts of each language, picked by a hash, and a
    fifth of them sets the temperature.  Without any row there is no model.
    """
    rows = labelled.select("text", "lang").dropna()
    frequencies, total = document_frequencies(rows)
    if not total:
        return None
    # A threshold on the hash leaves about twice the wanted texts of each language,
    # so only those move, however many a common language has.
    hashed = rows.withColumn("_order", F.xxhash64("text"))
    sizes = F.broadcast(hashed.groupBy("lang").agg(F.approx_count_distinct("_order").alias("_texts")))
    near = F.pmod("_order", F.lit(1 << 30)) * F.col("_texts") < 2.0 * per_language * (1 << 30)
    order = Window.partitionBy("lang").orderBy("_order", "text")
    picked = hashed.join(sizes, "lang").where(near).distinct().withColumn("_row", F.row_number().over(order))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, found = [], []
            for text in batch["text"].to_pylist():
                # Only the grams present are kept; the whole array takes 256 kB a text.
                counts = gram_counts(text)
                used = np.flatnonzero(counts)
                at.append(used.astype("<i4").tobytes())
                found.append(counts[used].astype("<i4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["lang"], pa.array(at, pa.binary()), pa.array(found, pa.binary())], names=["lang", "grams", "counts"]
            )

    sample = picked.where(F.col("_row") <= per_language).select("text", "lang")
    found = sample.mapInArrow(vectors, "lang string, grams binary, counts binary").collect()
    found.sort(key=lambda row: (row["lang"], row["grams"], row["counts"]))
    languages = sorted({row["lang"] for row in found})
    labels = np.array([languages.index(row["lang"]) for row in found])
    idf = np.log((1 + total) / (1 + frequencies)) + 1
    examples = []
    for row in found:
        at = np.frombuffer(row["grams"], "<i4")
        vector = np.log1p(np.frombuffer(row["counts"], "<i4")) * idf[at]
        examples.append((at, vector / np.linalg.norm(vector)))
    aside = np.arange(len(found)) % 5 == 4 if len(found) >= 20 else np.zeros(len(found), dtype=bool)
    learned = np.flatnonzero(~aside)
    weights = follow_the_leader([examples[i] for i in learned], labels[learned], len(languages))
    kept = np.flatnonzero(aside)
    scores = np.array([examples[i][1] @ weights[examples[i][0]] for i in kept])
    return LanguageModel(languages, idf, weights, fit_temperature(scores, labels[kept]) if len(kept) else 1.0)


def predict(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language.

    The whole ``text`` counts.  A text that is null or has no letter is
    ``und`` with score 0, and so is every text without a model.  Other columns
    stay as they are, except older ones of the two added names.
    """

    @F.pandas_udf("lang_pred string, score double")
    def classify(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            if model is None or text is None or not any(map(str.isalpha, text)):
                rows.append((UNDETERMINED, 0.0))
                continue
            chances = model.probabilities(gram_counts(text))
            best = int(chances.argmax())
            rows.append((model.languages[best], float(chances[best])))
        return pd.DataFrame(rows, columns=["lang_pred", "score"])

    kept = documents.drop("lang_pred", "score")
    return kept.withColumn("_found", classify("text")).select(*kept.columns, "_found.lang_pred", "_found.score")
