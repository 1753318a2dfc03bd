"""A class-based bigram language model over whole collections.

Frequent words are sorted into classes by exchange: each word moves to the
class under which the sequence of classes becomes likeliest.  Every other word
of the training documents then joins the class that its own neighbours, over
all these documents, make likeliest.  The number of classes grows with the
vocabulary.  A word's probability is that of its class after the previous
word's class, times its share of the class; counts cover all training documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.storage import keep
from tidepool.llm.words import hash_words, slices

#: Classes that words start in by their last byte, where words unseen in training stay.
ENDINGS = 64
# Least shares of all tokens.  There are at most 2**14 and 2**18 such words.
CLUSTERED_SHARE = 2.0**-14
FREQUENT_SHARE = 2.0**-18
WORDS_AT_ONCE = 2_000_000
# Uses of words that are classed together on average, whatever the collection's size.
GROUP_USES = 250_000
# Marks the place of a word that isn't frequent in a sequence of classes.
RARE = 1 << 15
#: A use of a word: its hash, and the classes before and after it.
USE = np.dtype([("word", "<i8"), ("before", "<u2"), ("after", "<u2")])


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (a hash), ``ending`` and the number of its uses, over every text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in slices(batches):
            found = hash_words(batch["text"].to_pylist())
            waiting.append(found)
            size += len(found.hashes)
            if size >= WORDS_AT_ONCE:
                yield summed(waiting)
                waiting, size = [], 0
        if size:
            yield summed(waiting)

    counted = texts.select("text").mapInArrow(count, "word long, ending int, n long")
    return counted.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))


def summed(found: list) -> pa.RecordBatch:
    words, at, counts = np.unique(np.concatenate([f.hashes for f in found]), return_index=True, return_counts=True)
    endings = np.concatenate([f.last_bytes for f in found])[at] % ENDINGS
    columns = [pa.array(words.view(np.int64)), pa.array(endings.astype(np.int32)), pa.array(counts)]
    return pa.RecordBatch.from_arrays(columns, names=["word", "ending", "n"])


@dataclass
class Vocabulary:
    """Totals of the training tokens, and the frequent words sorted by hash."""

    tokens: int
    types: int
    documents: int
    words: np.ndarray
    counts: np.ndarray
    #: A word's number among the frequent ones, the clustered ones first.
    codes: np.ndarray
    clustered: int
    #: What each code counts as while clustering: its number, or that of the clustered words plus its ending.
    groups: np.ndarray

    @property
    def learned(self) -> int:
        """The number of classes without those of the endings and the edge."""
        return 2 * math.ceil(self.types ** (1 / 3))

    @property
    def classes(self) -> int:
        return self.learned + ENDINGS + 1

    @property
    def edge(self) -> int:
        """The class of a document's start and end."""
        return self.classes - 1


def read_vocabulary(counted: DataFrame, documents: int) -> Vocabulary:
    """Collects only frequent words, of which there is a fixed number at most."""
    total = counted.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("uses"), F.count(F.lit(1)).alias("types")).first()
    tokens, types = total["uses"] + documents, total["types"] + (documents > 0)
    frequent = counted.where(F.col("n") >= FREQUENT_SHARE * tokens).toPandas().sort_values("word")
    words = frequent["word"].to_numpy(np.int64)
    counts, endings = frequent["n"].to_numpy(np.int64), frequent["ending"].to_numpy(np.int64)
    many = counts >= CLUSTERED_SHARE * tokens
    clustered = int(many.sum())
    codes = np.where(many, np.cumsum(many) - 1, clustered + np.cumsum(~many) - 1)
    groups = np.concatenate([np.arange(clustered), clustered + endings[~many], clustered + np.arange(ENDINGS + 1)])
    return Vocabulary(tokens, types, documents, words, counts, codes, clustered, groups)


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each document as word codes, with what frequent words add to its base score.

    Adds ``codes`` (32-bit numbers; a word that isn't frequent has one for its
    ending), ``rare`` (hashes of the words that aren't frequent), ``n_tokens``,
    ``known`` and ``base`` to the other columns.
    """
    names = [c for c in documents.columns if c != "text"]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs = np.log10(vocabulary.counts + 1)
        for batch in slices(batches):
            found = hash_words(batch["text"].to_pylist())
            hashes = found.hashes.view(np.int64)
            at = np.searchsorted(vocabulary.words, hashes).clip(max=max(0, len(vocabulary.words) - 1))
            known = vocabulary.words[at] == hashes if len(vocabulary.words) else np.zeros(len(at), dtype=bool)
            codes = (found.last_bytes % ENDINGS).astype("<u4") + np.uint32(len(vocabulary.words))
            codes[known] = vocabulary.codes[at[known]]
            text = np.repeat(np.arange(batch.num_rows), found.counts)
            ends = np.cumsum(found.counts)[:-1]
            rare = [h[~k].tobytes() for h, k in zip(np.split(hashes, ends), np.split(known, ends))]
            columns = [
                *(batch[name] for name in names),
                pa.array([c.tobytes() for c in np.split(codes, ends)]),
                pa.array(rare),
                pa.array(found.counts + 1, pa.int64()),
                pa.array(np.bincount(text[known], minlength=batch.num_rows).astype(np.int64)),
                pa.array(np.bincount(text[known], logs[at[known]], minlength=batch.num_rows).astype(float)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "codes", "rare", "n_tokens", "known", "base"])

    added = "codes binary, rare binary, n_tokens long, known long, base double"
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema if f.name != "text")
    return documents.mapInArrow(code, f"{schema}, {added}")


def joined(batch: pa.RecordBatch, column: str, edge: int, kind: str) -> np.ndarray:
    """The numbers of all texts in a row, with edges between them."""
    mark = np.array([edge], dtype=kind).tobytes()
    return np.frombuffer(mark + b"".join(c + mark for c in batch[column].to_pylist()), kind)


def totals(cells: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Add up counts (``cell``, ``n``) into an array of ``shape``."""
    found, total = cells.groupBy("cell").agg(F.sum("n").alias("n")).toPandas(), np.zeros(np.prod(shape))
    total[found["cell"].to_numpy(np.int64)] = found["n"]
    return total.reshape(shape)


def used_cells(cells: np.ndarray) -> pa.RecordBatch:
    used = np.flatnonzero(cells)
    return pa.RecordBatch.from_arrays([pa.array(used), pa.array(cells[used])], names=["cell", "n"])


def neighbour_counts(encoded: DataFrame, vocabulary: Vocabulary, classes: np.ndarray) -> np.ndarray:
    """How often each group of codes stands before and after each class: ``[2, groups, classes]``."""
    count_of, groups = vocabulary.classes, vocabulary.groups
    shape = (2, len(classes), count_of)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(shape, dtype=np.int64).ravel()
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                own = groups[joined(batch.slice(start, 500), "codes", len(groups) - 1, "<u4")]
                found = classes[own]
                after = own[:-1] * count_of + found[1:]
                before = (own[1:] + len(classes)) * count_of + found[:-1]
                cells += np.bincount(np.concatenate([after, before]), minlength=len(cells))
        yield used_cells(cells)

    return totals(encoded.select("codes").mapInArrow(count, "cell long, n long"), shape)


def x_log_x(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(classes: np.ndarray, vocabulary: Vocabulary, counts: np.ndarray) -> np.ndarray:
    """Move each clustered word, the most frequent first, to the class that raises the likelihood most."""
    classes = classes.copy()
    after, before = counts
    learned = vocabulary.learned
    table = np.zeros((vocabulary.classes, vocabulary.classes))
    np.add.at(table, classes, after)
    for word in np.argsort(-after[: vocabulary.clustered].sum(axis=1), kind="stable"):
        own, right, left = classes[word], after[word], before[word]
        table[own] -= right
        table[:, own] -= left
        sizes = np.maximum(table[:learned], 0).sum(axis=1)
        gain = -2 * (x_log_x(sizes + right.sum()) - x_log_x(sizes))
        # Only the classes that the word has as neighbours change the sums.
        for cells, more in ((table[:learned], right), (table[:, :learned].T, left)):
            used = np.flatnonzero(more)
            some = np.maximum(cells[:, used], 0)
            gain += (x_log_x(some + more[used]) - x_log_x(some)).sum(axis=1)
        best = int(gain.argmax())
        classes[word] = best
        table[best] += right
        table[:, best] += left
    return classes


def cluster(encoded: DataFrame, vocabulary: Vocabulary, passes: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The class of each group of codes, and the counts of class pairs.

    Every pass counts neighbours over all training documents in parallel and
    then exchanges words on the sums.
    """
    learned = vocabulary.learned
    classes = np.concatenate([np.arange(vocabulary.clustered) % learned, learned + np.arange(ENDINGS + 1)])
    for _ in range(passes):
        classes = exchange(classes, vocabulary, neighbour_counts(encoded, vocabulary, classes))
    table = np.zeros((vocabulary.classes, vocabulary.classes))
    np.add.at(table, classes, neighbour_counts(encoded, vocabulary, classes)[0])
    return classes, table


def class_gains(table: np.ndarray, own: np.ndarray, weight: float = 50.0) -> np.ndarray:
    """How much likelier, in log10, a class is after another class than on its own (``own``: uses of each)."""
    share = (own + 1) / (own + 1).sum()
    return np.log10((table + weight * share) / (table.sum(axis=1, keepdims=True) + weight) / share)


def class_words(encoded: DataFrame, vocabulary: Vocabulary, classes: np.ndarray, gains: np.ndarray) -> DataFrame:
    """``word``, ``n`` and ``class`` of every training word that isn't clustered.

    A word's uses all meet in one group, with the classes before and after
    them, and the word gets the class that makes these likeliest.
    """
    groups, first, size = vocabulary.groups, vocabulary.clustered, vocabulary.classes
    by_code = np.zeros(len(vocabulary.words), dtype=np.int64)
    by_code[vocabulary.codes] = vocabulary.words
    parts = max(1, -(-vocabulary.tokens // GROUP_USES))
    # A word can join every class but the edge.
    both = np.concatenate([gains.T, gains]).astype(np.float32)[:, :-1]

    def dealt(waiting: list[np.ndarray]) -> pa.RecordBatch:
        # Each word is sent once per part, followed by the classes around its uses.
        uses = np.concatenate(waiting)
        part = uses["word"].view(np.uint64) % np.uint64(parts)
        order = np.lexsort((uses["word"], part))
        uses, part = uses[order], part[order]
        first = np.flatnonzero(np.diff(uses["word"], prepend=~uses["word"][:1]))
        own, starts = np.unique(part[first], return_index=True)
        split = lambda values, at: pa.array([v.tobytes() for v in np.split(values, at[1:])])
        columns = [
            pa.array(own.astype(np.int64)),
            split(uses["word"][first], starts),
            split(np.diff(first, append=len(uses)).astype("<u4"), starts),
            split(uses["before"], first[starts]),
            split(uses["after"], first[starts]),
        ]
        return pa.RecordBatch.from_arrays(columns, names=["part", "words", "counts", "before", "after"])

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                codes = joined(batch, "codes", len(groups) - 1, "<u4")
                found = classes[groups[codes]]
                at = np.flatnonzero((codes >= first) & (codes < len(groups) - 1))
                uses = np.zeros(len(at), dtype=USE)
                rare = codes[at] >= len(by_code)
                uses["word"][~rare] = by_code[codes[at[~rare]]]
                uses["word"][rare] = np.frombuffer(b"".join(batch["rare"].to_pylist()), np.int64)
                uses["before"], uses["after"] = found[at - 1], found[at + 1]
                waiting.append(uses)
                held += len(uses)
                if held >= WORDS_AT_ONCE:
                    yield dealt(waiting)
                    waiting, held = [], 0
        if held:
            yield dealt(waiting)

    def choose(group: pa.Table) -> pa.Table:
        together = lambda column, kind: np.frombuffer(b"".join(group[column].to_pylist()), kind)
        uses = np.zeros(len(together("before", "<u2")), dtype=USE)
        uses["word"] = np.repeat(together("words", "<i8"), together("counts", "<u4"))
        uses["before"], uses["after"] = together("before", "<u2"), together("after", "<u2")
        uses = uses[np.argsort(uses["word"], kind="stable")]
        words, starts, counts = np.unique(uses["word"], return_index=True, return_counts=True)
        chosen = np.zeros(len(words), dtype=np.int32)
        number = np.repeat(np.arange(len(words)), counts)
        for start in range(0, len(words), 500):
            end = min(start + 500, len(words))
            some = slice(starts[start], starts[end] if end < len(words) else None)
            row = (number[some] - start) * (2 * size)
            cells = np.concatenate([row + uses["after"][some], row + size + uses["before"][some]])
            seen = np.bincount(cells, minlength=(end - start) * 2 * size).reshape(end - start, 2 * size)
            chosen[start:end] = (seen.astype(np.float32) @ both).argmax(axis=1)
        return pa.table({"word": words, "n": counts, "class": chosen})

    uses = encoded.select("codes", "rare").mapInArrow(
        neighbours, "part long, words binary, counts binary, before binary, after binary"
    )
    return uses.groupBy("part").applyInArrow(choose, "word long, n long, class int")


def score(documents: DataFrame, learned: str = "learned") -> DataFrame:
    """Score every document with a model of those whose ``learned`` column is true.

    Reads ``doc_id``, ``text`` (null: empty) and ``learned`` (null: false).
    Returns them without the text, and ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (single words with one added to
    each count) and ``score`` (the class model), both log10 probabilities.
    Repeated rows are scored one by one.  If nothing is learned, every score is 0.
    """
    texts = documents.select("doc_id", F.coalesce(learned, F.lit(False)).alias("learned"), "text")
    training = texts.where("learned")
    vocabulary = read_vocabulary(keep(count_words(training), "word-counts"), training.count())
    encoded = keep(encode(texts, vocabulary).withColumn("row", F.monotonically_increasing_id()), "encoded")
    clustered, table = cluster(encoded.where("learned"), vocabulary)
    gains = class_gains(table, table.sum(axis=0))
    classed = keep(class_words(encoded.where("learned"), vocabulary, clustered, gains), "word-classes")

    sequences = keep(class_sequences(encoded, vocabulary, clustered, classed), "class-sequences")
    size = vocabulary.classes
    table = pair_counts(sequences.where("learned"), size)
    # One is added to each word's count, so a class counts for its uses and its words.
    own = table.sum(axis=0) + np.bincount(clustered[: vocabulary.clustered], minlength=size)
    for row in classed.groupBy("class").count().collect():
        own[row["class"]] += row["count"]
    gains = class_gains(table, own)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for classes in batch["classes"].to_pylist():
                own = np.concatenate([[size - 1], np.frombuffer(classes, "<u2"), [size - 1]])
                found.append(float(gains[own[:-1], own[1:]].sum()))
            columns = [*(batch[c] for c in scored), pa.array(found, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*scored, "gain"])

    scored = ["doc_id", "learned", "n_tokens", "known", "base"]
    rated = sequences.select(*scored, "classes").mapInArrow(
        rate, "doc_id long, learned boolean, n_tokens long, known long, base double, gain double"
    )
    total = float(np.log10(vocabulary.tokens + vocabulary.types + 1))
    base = F.col("base") + float(np.log10(vocabulary.documents + 1)) - F.col("n_tokens") * total
    return rated.select(
        "doc_id",
        "learned",
        "n_tokens",
        (F.col("known") + int(vocabulary.documents > 0)).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (base + F.col("gain")).alias("score"),
    )


def class_sequences(encoded: DataFrame, vocabulary: Vocabulary, clustered: np.ndarray, classed: DataFrame) -> DataFrame:
    """Each document as the classes of its words (``classes``, 16-bit numbers), with its base score complete."""
    groups, frequent = vocabulary.groups, len(vocabulary.words)
    classes = clustered[groups]
    often = F.col("n") >= FREQUENT_SHARE * vocabulary.tokens
    found = classed.where(often).select("word", "class").toPandas()
    classes[vocabulary.codes[np.searchsorted(vocabulary.words, found["word"].to_numpy(np.int64))]] = found["class"]
    classes[frequent:-1] += RARE
    classes = classes.astype("<u2")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                words = [np.frombuffer(rare, np.int64) for rare in batch["rare"].to_pylist()]
                rows = np.repeat(batch["row"].to_numpy(), [len(w) for w in words])
                places = np.concatenate([np.arange(len(w)) for w in words])
                columns = [pa.array(rows), pa.array(places), pa.array(np.concatenate(words))]
                yield pa.RecordBatch.from_arrays(columns, names=["row", "place", "word"])

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outlines = [classes[np.frombuffer(codes, "<u4")].tobytes() for codes in batch["codes"].to_pylist()]
            kept = batch.drop_columns(["codes"])
            yield kept.append_column("outline", pa.array(outlines, pa.binary()))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            filled = []
            for outline, places in zip(batch["outline"].to_pylist(), batch["places"]):
                outline = np.frombuffer(outline, "<u2")
                own = outline % RARE
                if places.is_valid:
                    place, kind = np.divmod(places.values.to_numpy(), 1 << 16)
                    own[np.flatnonzero(outline >= RARE)[place]] = kind
                filled.append(own.tobytes())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), pa.array(filled, pa.binary())], names=[*names, "classes"])

    # Rare words meet their classes in a join; no rare word can be a hot key.
    rare = encoded.select("row", "rare").mapInArrow(unpack, "row long, place long, word long")
    from_rare = rare.join(classed.where(~often), "word").groupBy("row").agg(
        F.collect_list(F.col("place") * (1 << 16) + F.col("class")).alias("places"),
        F.sum(F.log10(F.col("n") + 1)).alias("rare_base"),
    )
    names = ["doc_id", "learned", "n_tokens", "known", "base"]
    outlined = encoded.select("row", *names, "codes").mapInArrow(
        outline, "row long, doc_id long, learned boolean, n_tokens long, known long, base double, outline binary"
    )
    return (
        outlined.join(from_rare, "row", "left")
        .withColumn("known", F.col("known") + F.coalesce(F.array_size("places"), F.lit(0)))
        .withColumn("base", F.col("base") + F.coalesce("rare_base", F.lit(0.0)))
        .select(*names, "outline", "places")
        .mapInArrow(fill, "doc_id long, learned boolean, n_tokens long, known long, base double, classes binary")
    )


def pair_counts(sequences: DataFrame, size: int) -> np.ndarray:
    """How often each class follows each other class."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(size * size, dtype=np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                found = joined(batch.slice(start, 500), "classes", size - 1, "<u2").astype(np.int64)
                cells += np.bincount(found[:-1] * size + found[1:], minlength=len(cells))
        yield used_cells(cells)

    return totals(sequences.select("classes").mapInArrow(count, "cell long, n long"), (size, size))
