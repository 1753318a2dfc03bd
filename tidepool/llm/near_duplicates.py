"""Near-duplicate documents by bottom-k sketches and exact Jaccard similarity.

A document's sketch holds the smallest hashes of its word shingles.  Inverted
lists of the retained values show which documents overlap, the sketch of a
pair's union estimates its similarity, and full shingle sets decide.  Equal
sets are one node throughout, so exact copies cost nothing after the first step.

Values on short lists yield pairs directly.  A value on a long list may stand
for a popular passage, which says little, or for a large group of near copies.
Two similar documents share most of their sketches, so only documents whose
sketches consist mostly of such values are compared by them, in cells of
bounded size that skip what is already connected.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.blocks import deal_cells, smallest_ids
from tidepool.llm.storage import keep
from tidepool.llm.words import BASE, hash_words, mix, slices

RETAINED = 32
SHORT_LIST = 16
# Of two sketches with a true similarity of 0.8 or more, less than this share
# agrees about once in a hundred thousand pairs.
LEAST_AGREEMENT = 0.5
# Values on long lists by which a document is compared.
LONG_LISTS = 12
BLOCK_ROWS = 500


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's shingles; a shorter text is one shingle."""
    found = hash_words(texts)
    factors = [np.uint64(pow(BASE, i, 2**64)) for i in range(words)]
    sets = []
    for own in np.split(found.hashes, np.cumsum(found.counts)[:-1]):
        count = max(min(1, len(own)), len(own) - words + 1)
        sums = np.full(count, min(len(own), words), dtype=np.uint64)
        for i, factor in enumerate(factors[: len(own)]):
            sums += own[i : i + count] * factor
        sets.append(np.unique(mix(sums)))
    return sets


def sketch(documents: DataFrame, words: int, retained: int = RETAINED) -> DataFrame:
    """``doc_id, n_shingles, node`` (equal for equal sets, null for empty ones) and ``values``."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch["text"].to_pylist(), words)
            nodes = [int.from_bytes(hashlib.blake2b(s, digest_size=8).digest(), "little", signed=True) for s in sets]
            columns = [
                batch["doc_id"],
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([node if len(s) else None for node, s in zip(nodes, sets)], pa.int64()),
                pa.array([s[:retained].view(np.int64) for s in sets], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "node", "values"])

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(describe, "doc_id long, n_shingles long, node long, values array<long>")


def full_sets(documents: DataFrame, chosen: DataFrame, words: int) -> DataFrame:
    """``node, shingles`` for the nodes in ``chosen``, each from one document (``doc_id``)."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch["text"].to_pylist(), words)
            nodes = [int.from_bytes(hashlib.blake2b(s, digest_size=8).digest(), "little", signed=True) for s in sets]
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array([s.tobytes() for s in sets])], names=["node", "shingles"])

    texts = documents.select(F.col("doc_id").cast("long"), "text").join(chosen.select("doc_id"), "doc_id", "left_semi")
    built = texts.select("text").mapInArrow(build, "node long, shingles binary")
    # Rows may share an id but not a text; only the chosen sets are wanted, once.
    return built.join(chosen.select("node"), "node", "left_semi").dropDuplicates(["node"])


def short_list_pairs(shared: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs ``a, b`` on a common short list whose union sketch shows enough agreement."""
    lists = shared.where(F.col("n") <= SHORT_LIST).groupBy("value").agg(F.sort_array(F.collect_set("node")).alias("on"))
    heads = lists.select(F.posexplode("on").alias("at", "a"), "on")
    pairs = heads.select("a", F.explode(F.slice("on", F.col("at") + 2, SHORT_LIST)).alias("b")).distinct()
    side = lambda name: nodes.select(F.col("node").alias(name), F.col("values").alias(f"of_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    union = F.slice(F.array_sort(F.array_union("of_a", "of_b")), 1, F.least(F.lit(RETAINED), F.greatest(F.size("of_a"), F.size("of_b"))))
    common = F.array_intersect(union, F.array_intersect("of_a", "of_b"))
    return both.where(F.size(common) >= LEAST_AGREEMENT * F.size(union)).select("a", "b")


def long_list_members(shared: DataFrame, nodes: DataFrame) -> DataFrame:
    """``value, node`` for documents whose sketches consist mostly of values on long lists."""
    on_long = shared.where(F.col("n") > SHORT_LIST).groupBy("node").agg(F.sort_array(F.collect_set("value")).alias("long"))
    mostly = nodes.select("node", F.size("values").alias("size")).join(on_long, "node")
    return mostly.where(F.size("long") >= LEAST_AGREEMENT * F.col("size")).select(
        F.explode(F.slice("long", 1, LONG_LISTS)).alias("value"), "node"
    )


def similar(common: np.ndarray, one: int, other: np.ndarray, percent: int) -> np.ndarray:
    return 100 * common >= percent * (one + other - common)


def link_cell(sets: list[np.ndarray], blocks: np.ndarray, percent: int) -> np.ndarray:
    """For each member the first one connected to it, comparing no two that are connected already.

    Members are taken one at a time and compared with all others.  Once those
    not yet taken are all connected with each other, nothing can be added.
    Members of one block meet in that block's own cell.
    """
    label, sizes = np.arange(len(sets)), np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    marked, waiting = np.zeros(codes.max() + 1, dtype=np.int64), np.ones(len(sets), dtype=bool)
    across = len(np.unique(blocks)) > 1
    while waiting.any():
        labels, counts = np.unique(label[waiting], return_counts=True)
        if len(labels) == 1:
            break
        one = int(np.flatnonzero(waiting & (label == labels[counts.argmin()]))[0])
        waiting[one] = False
        own = codes[starts[one] : starts[one] + sizes[one]]
        marked[own] = 1
        common = np.add.reduceat(marked[codes], starts)
        marked[own] = 0
        found = similar(common, sizes[one], sizes, percent) & (label != label[one])
        joined = np.unique(label[found & (blocks != blocks[one]) if across else found])
        label[np.isin(label, joined) | (label == label[one])] = min([label[one], *joined])
    return label


def link_long_lists(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that connect the similar members of every long list."""

    def link(cell: pd.DataFrame) -> pd.DataFrame:
        # In the same order everywhere, the lists of one group name the same first member.
        cell = cell.sort_values("node")
        nodes = cell["node"].to_numpy()
        first = link_cell([np.frombuffer(s, np.uint64) for s in cell["shingles"]], cell["block"].to_numpy(), percent)
        moved = np.flatnonzero(first != np.arange(len(first)))
        return pd.DataFrame({"a": nodes[moved], "b": nodes[first[moved]]})

    cells = deal_cells(members, ["value"], "node", BLOCK_ROWS).join(sets, "node")
    return cells.groupBy("value", "first", "second").applyInPandas(link, "a long, b long")


def verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""

    @F.pandas_udf("boolean")
    def enough(ones: pd.Series, others: pd.Series) -> pd.Series:
        found = []
        for one, other in zip(ones, others):
            a, b = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
            found.append(bool(similar(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b), percent)))
        return pd.Series(found, dtype=bool)

    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"of_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(enough("of_a", "of_b")).select("a", "b")


def group_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row.

    Two documents are linked if their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100.  ``component_id`` is the smallest
    ``doc_id`` reachable over links, and ``kept`` tells whether it is the row's own.
    A text without words has no shingles and no links.  Rows that repeat a
    ``doc_id`` are documents of their own.
    """
    described = keep(sketch(documents, words), "sketches")
    with_words = described.where(F.col("node").isNotNull())
    nodes = keep(
        with_words.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("values").alias("values")), "nodes"
    )
    lists = nodes.select("node", F.explode("values").alias("value"))
    lengths = lists.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = keep(lists.join(lengths, "value"), "shared-values")
    pairs = keep(short_list_pairs(shared, nodes), "pairs")
    members = keep(long_list_members(shared, nodes), "long-lists")
    compared = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).union(members.select("node")).distinct()
    sets = keep(full_sets(documents, nodes.join(compared, "node", "left_semi"), words), "shingle-sets")
    links = keep(verify(pairs, sets, percent).union(link_long_lists(members, sets, percent)).distinct(), "links")
    own = smallest_ids(nodes, links, "doc_id")
    return described.join(own, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    ).withColumn("kept", F.col("doc_id") == F.col("component_id"))
