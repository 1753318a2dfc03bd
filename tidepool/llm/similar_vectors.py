"""Embeddings with a high cosine similarity, by binary codes with correction factors.

A vector's code is the signs of its coordinates after a random rotation, and its
factor tells how well the code matches the vector.  Together they give an
unbiased estimate of the inner product with any other vector and a bound on
its error; only pairs whose bound reaches the threshold are computed exactly.
The estimate needs the other vector to four bits a coordinate only, so whole
vectors travel just to where such a pair was found.

Vectors are compared where some short key of further signs agrees.  There are as
many keys as it takes to bring together all but one in a thousand pairs at the
threshold, and the keys get longer as the table grows, so a vector meets about
as many others in a large table as in a small one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.blocks import deal_cells, smallest_ids
from tidepool.llm.storage import keep

MISSED_PAIRS = 1e-3
VECTORS_PER_KEY = 2_000
BLOCK_ROWS = 1_000
# Standard errors that the estimate may be off before a similar pair is overlooked.
CONFIDENCE = 4.5
PAIRS_AT_ONCE = 50_000
# Steps from a vector's least to its greatest coordinate in its coarse form, four bits each.
STEPS = 15


def rotation(size: int, seed: int) -> np.ndarray:
    """A random rotation that every task derives from the same seed."""
    return np.linalg.qr(np.random.default_rng([size, seed]).standard_normal((size, size)))[0]


def plan_keys(vectors: int, cosine: float) -> tuple[int, int]:
    """How many signs a key has, and how many keys there are."""
    signs = max(0, math.ceil(math.log2(max(1, vectors) / VECTORS_PER_KEY)))
    agree = (1 - math.acos(cosine) / math.pi) ** signs
    return signs, 1 if agree == 1 else math.ceil(math.log(MISSED_PAIRS) / math.log(1 - agree))


def key_type(signs: int) -> np.dtype:
    """The smallest integers that hold so many signs."""
    return np.min_scalar_type((1 << signs) - 1)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    rows = vectors.astype(np.float64)
    # Scaling first keeps the squares of very large or small numbers in range.
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def key_signs(units: np.ndarray, signs: int, keys: int) -> np.ndarray:
    """One number per vector and key, made of the signs of further rotations."""
    if not signs:
        return np.zeros((len(units), keys), dtype=np.int64)
    size = units.shape[1]
    turns = np.concatenate([rotation(size, 1 + i) for i in range(-(-signs * keys // size))])[: signs * keys]
    bits = (units @ turns.T > 0).reshape(len(units), keys, signs)
    return bits @ (1 << np.arange(signs, dtype=np.int64))


def coarse_rows(turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The coordinates in ``STEPS`` steps, two to a byte, and each row's greatest absolute one."""
    scale = np.abs(turned).max(axis=1)
    steps = np.rint((turned / scale[:, None] + 1) * (STEPS / 2)).astype(np.uint8)
    steps = np.pad(steps, ((0, 0), (0, steps.shape[1] % 2)))
    return steps[:, ::2] << 4 | steps[:, 1::2], scale


def from_coarse(packed: np.ndarray, scale: np.ndarray, size: int) -> np.ndarray:
    steps = np.stack([packed >> 4, packed & 15], axis=2).reshape(len(packed), -1)[:, :size]
    return (steps.astype(np.float32) * np.float32(2 / STEPS) - 1) * scale[:, None].astype(np.float32)


def encode(distinct: DataFrame, signs: int, keys: int) -> DataFrame:
    """``node, weight, size, vector`` with the vector's code, its factor, its coarse form and its keys."""
    schema = (
        "node long, weight long, size int, vector binary, "
        "code binary, factor double, coarse binary, scale double, keys binary"
    )

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, raw = batch["size"].to_numpy(), batch["vector"].to_pylist()
            factors, scales = np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            codes, coarse, found = ([b""] * batch.num_rows for _ in range(3))
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                units = unit_rows(np.frombuffer(b"".join(raw[i] for i in at), np.float64).reshape(-1, size))
                turned = units @ rotation(size, 0).T
                factors[at] = np.abs(turned).sum(axis=1) / math.sqrt(size)
                packed, scales[at] = coarse_rows(turned)
                signed = np.packbits(turned > 0, axis=1)
                own = key_signs(units, signs, keys).astype(key_type(signs))
                for row, i in enumerate(at):
                    codes[i], coarse[i], found[i] = signed[row].tobytes(), packed[row].tobytes(), own[row].tobytes()
            added = [pa.array(codes), pa.array(factors), pa.array(coarse), pa.array(scales), pa.array(found)]
            names = [*batch.schema.names, "code", "factor", "coarse", "scale", "keys"]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=names)

    return distinct.select("node", "weight", "size", "vector").mapInArrow(describe, schema)


def possible_pairs(cell: pd.DataFrame, signs: int, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of pairs that may be similar and have no earlier key in common, some at a time."""
    size, key = int(cell["size"].iloc[0]), int(cell["key"].iloc[0])
    bytes_of = lambda name, kind: np.frombuffer(b"".join(cell[name]), kind).reshape(len(cell), -1)
    keys = bytes_of("keys", key_type(signs))
    codes = (np.unpackbits(bytes_of("code", np.uint8), axis=1, count=size).astype(np.float32) * 2 - 1) / math.sqrt(size)
    factor, scale, blocks = (cell[name].to_numpy() for name in ("factor", "scale", "block"))
    first = np.flatnonzero(blocks == cell["first"].iloc[0])
    second = np.flatnonzero(blocks == cell["second"].iloc[0])
    turned = from_coarse(bytes_of("coarse", np.uint8)[second], scale[second], size)
    error = np.sqrt(np.maximum(0, 1 - factor**2) / max(1, size - 1))
    # A coordinate is off by up to one part in STEPS of the scale, evenly spread.
    rounding = scale[second] / STEPS / math.sqrt(3)
    reach = codes[first] @ turned.T + CONFIDENCE * (error[first, None] + rounding)
    a, b = np.nonzero(reach >= (cosine - 1e-5) * factor[first, None])
    a, b = first[a], second[b]
    if cell["first"].iloc[0] == cell["second"].iloc[0]:
        a, b = a[a < b], b[a < b]
    for start in range(0, len(a), PAIRS_AT_ONCE):
        one, other = a[start : start + PAIRS_AT_ONCE], b[start : start + PAIRS_AT_ONCE]
        new = ~(keys[one, :key] == keys[other, :key]).any(axis=1)
        yield one[new], other[new]


def similar_pairs(cell: pd.DataFrame, signs: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the cell's similar pairs that have no earlier key in common."""
    units = unit_rows(np.frombuffer(b"".join(cell["vector"]), np.float64).reshape(len(cell), -1))
    found = [(np.zeros(0, np.int64),) * 2]
    for one, other in possible_pairs(cell, signs, cosine):
        close = np.einsum("ij,ij->i", units[one], units[other]) >= cosine
        found.append((one[close], other[close]))
    return tuple(np.concatenate(side) for side in zip(*found))


def smallest_labels(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each position the smallest one connected to it."""
    labels = np.arange(size)
    while True:
        new = labels.copy()
        np.minimum.at(new, a, labels[b])
        np.minimum.at(new, b, labels[a])
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new


def link_vectors(embeddings: DataFrame, cosine: float = 0.9) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding``.

    ``n_links`` counts the other rows with a cosine of at least ``cosine``,
    ``component_id`` is the smallest ``vec_id`` reachable over links, and ``kept`` tells
    whether it is the row's own.  Vectors that are null, empty or zero, or that hold
    nulls or non-finite numbers, have no links; vectors of different lengths are not
    compared.  Equal vectors are compared once and counted as often as they occur.
    """
    numbers = F.col("embedding").cast("array<double>")
    broken = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = F.coalesce(F.exists(numbers, lambda x: x != 0) & ~F.exists(numbers, lambda x: F.coalesce(broken(x), F.lit(True))), F.lit(False))

    @F.pandas_udf("binary")
    def as_bytes(vectors: pd.Series) -> pd.Series:
        # Adding zero turns negative zeros into positive ones.
        return vectors.map(lambda v: (np.asarray(v, np.float64) + 0.0).tobytes())

    rows = embeddings.select(F.col("vec_id").cast("long"), numbers.alias("embedding"), usable.alias("usable"))
    written = rows.where("usable").select("vec_id", F.size("embedding").alias("size"), as_bytes("embedding").alias("vector"))
    marked = keep(written.withColumn("node", F.xxhash64("vector")), "vectors")
    distinct = keep(
        marked.groupBy("node").agg(
            F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("weight"),
            F.first("size").alias("size"), F.first("vector").alias("vector"),
        ),
        "distinct-vectors",
    )
    signs, keys = plan_keys(distinct.count(), cosine)
    encoded = keep(encode(distinct, signs, keys), "vector-codes")

    @F.pandas_udf("array<long>")
    def numbers_of(keys: pd.Series) -> pd.Series:
        return keys.map(lambda k: np.frombuffer(k, key_type(signs)).astype(np.int64))

    codes = ["code", "factor", "coarse", "scale", "keys"]
    members = encoded.select("node", "size", *codes, F.posexplode(numbers_of("keys")).alias("key", "value"))
    cell_keys = ["size", "key", "value", "first", "second"]

    def undecided(cell: pd.DataFrame) -> pd.DataFrame:
        in_pair = np.zeros(len(cell), dtype=bool)
        for one, other in possible_pairs(cell, signs, cosine):
            in_pair[one] = in_pair[other] = True
        return cell.loc[in_pair, [*cell_keys, "block", "node"]]

    def link(cell: pd.DataFrame) -> pd.DataFrame:
        a, b = similar_pairs(cell, signs, cosine)
        nodes, weights = cell["node"].to_numpy(), cell["weight"].to_numpy()
        counts = np.bincount(a, weights[b], len(cell)) + np.bincount(b, weights[a], len(cell))
        root = smallest_labels(len(cell), a, b)
        own = np.flatnonzero(counts)
        return pd.DataFrame({"a": nodes[own], "b": nodes[root[own]], "n": counts[own].astype(np.int64)})

    cells = deal_cells(members, ["size", "key", "value"], "node", BLOCK_ROWS).groupBy(*cell_keys)
    chosen = cells.applyInPandas(undecided, "size int, key int, value long, first int, second int, block int, node long")
    whole = keep(chosen, "undecided-vectors").join(encoded.select("node", "weight", "vector", *codes), "node")
    # One row per vector and cell, however many pairs the cell links.
    found = keep(whole.groupBy(*cell_keys).applyInPandas(link, "a long, b long, n long"), "vector-links")
    ids = smallest_ids(distinct, found.where("a != b").select("a", "b").distinct(), "vec_id")
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    of_nodes = distinct.select("node", "weight").join(ids, "node").join(counts, "node", "left").select(
        "node", "component_id", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links")
    )
    linked = marked.select("vec_id", "node").join(of_nodes, "node").select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
