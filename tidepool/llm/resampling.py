"""Importance resampling: draw the documents that read most like a target collection.

Words and word pairs fall into a fixed number of buckets by checksum.  A bucket
that is commoner in the target than in the documents gains, others lose, and a
document weighs the mean of its features' gains.  Adding Gumbel noise to the
weights and taking the highest sums draws without replacement, each document
with a chance that grows with its weight.

Documents with null, empty or wordless texts weigh 0 and are never drawn when
``least_words`` is positive.  Rows that repeat an id count and rank one by one.
A null id draws its noise as an empty one.  Other columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.byte_words import split_words, utf8
from tidepool.llm.storage import keep, number_kept_rows

BUCKETS = 10_000
LONGEST_RUN = 2


def checksums(words: list[bytes], longest: int) -> list[int]:
    """CRC-32 of every run of 1 to ``longest`` words, joined by one space.

    A run's checksum continues from that of the run without its last word.
    """
    found = runs = [crc32(word) for word in words]
    spaced = [b" " + word for word in words]
    for size in range(1, longest):
        runs = [crc32(word, run) for word, run in zip(spaced[size:], runs)]
        found = found + runs
    return found


def count_buckets(texts: DataFrame, buckets: int, longest: int) -> list[int]:
    """How many features of all texts fall into each bucket.

    Every task adds up its own texts first, so at most ``buckets`` rows leave it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in utf8(batch["text"]):
                counts.update([run % buckets for run in checksums(split_words(text), longest)])
        yield pa.RecordBatch.from_pydict(
            {"bucket": pa.array(counts.keys(), pa.int32()), "uses": pa.array(counts.values(), pa.int64())}
        )

    counted = texts.select("text").mapInArrow(count, "bucket int, uses long")
    uses = dict(counted.groupBy("bucket").agg(F.sum("uses")).collect())
    return [uses.get(bucket, 0) for bucket in range(buckets)]


def bucket_gains(documents: list[int], target: list[int]) -> list[int]:
    """Thousandths of the log-ratio of each bucket's share in the target to that in the documents."""
    every_document, every_target = sum(documents) + len(documents), sum(target) + len(target)
    return [
        math.floor(1000 * math.log((t + 1) * every_document / ((s + 1) * every_target)))
        for s, t in zip(documents, target)
    ]


def weigh(documents: DataFrame, gains: list[int], longest: int) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every document."""
    per_bucket = np.array(gains, dtype=np.int64)

    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in utf8(batch["text"]):
                words = split_words(text)
                runs = np.array(checksums(words, longest), dtype=np.int64)
                total = int(per_bucket[runs % len(per_bucket)].sum())
                rows.append((len(words), len(runs), total // max(1, len(runs))))
            columns = [pa.array(column, pa.int64()) for column in zip(*rows)] or [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *columns], names=["doc_id", "n_words", "n_features", "weight"]
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_words long, n_features long, weight long"
    return documents.select("doc_id", "text").mapInArrow(weights, schema)


def gumbel_noise(seed: int) -> Column:
    """Thousandths of a Gumbel draw that depends on the seed and the document's id only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 2.0**32)))


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 25,
    least_words: int = 20,
    seed: int = 7,
    buckets: int = BUCKETS,
    longest: int = LONGEST_RUN,
) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words, favouring those like ``target``.

    ``documents`` has ``doc_id`` and ``text``, ``target`` has ``text``.  Returns
    ``doc_id, n_words, n_features, weight, score, rank`` for every document;
    ``rank`` counts the drawn ones from 1, highest score first, ties by smaller
    id, and is null for the others.
    """
    gains = bucket_gains(count_buckets(documents, buckets, longest), count_buckets(target, buckets, longest))
    scored = weigh(documents, gains, longest).withColumn("score", F.col("weight") + gumbel_noise(seed))
    weighed = keep(scored.withColumn("long_enough", F.col("n_words") >= least_words), "weights")
    draws = weighed.where("long_enough").count() * percent // 100
    order = [F.desc("long_enough"), F.desc("score"), F.asc("doc_id")]
    placed = number_kept_rows(
        keep(weighed.repartitionByRange(*order).sortWithinPartitions(*order), "by-score"), "place"
    )
    rank = F.when(F.col("place") < draws, F.col("place") + 1).alias("rank")
    return placed.select("doc_id", "n_words", "n_features", "weight", "score", rank)
