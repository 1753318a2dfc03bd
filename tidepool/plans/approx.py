"""Approximate aggregates with bounded error and bounded memory, and sampling."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import fields
from tidepool.plans.tables import activities

# Relative standard deviation of the distinct-count sketch (HyperLogLog++);
# 1% keeps every estimate well inside a 5% error bound.
DISTINCT_RSD = 0.01

# The frequent-items sketch tracks this many items for each that can reach the
# wanted share, which keeps its count error far below a quarter of the share.
ITEMS_PER_HEAVY_HITTER = 100

# Quantile sketch accuracy: rank error at most 1 / accuracy of the values.
QUANTILE_ACCURACY = 10000


def approx_distinct_authors_per_rule(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct authors per rule tag, from one mergeable sketch per tag."""
    return (
        activities(spark, tables)
        .select(
            F.explode(F.array_distinct(fields.rule_tags("gnip"))).alias("tag"),
            fields.numeric_id(F.col("actor.id")).alias("user_id"),
        )
        .groupBy("tag")
        .agg(F.approx_count_distinct("user_id", DISTINCT_RSD).alias("authors_estimate"))
    )


def approx_top_hashtags(spark: SparkSession, tables: str, share: float = 0.01) -> DataFrame:
    """Hashtags used at least ``share`` of all times, found in one pass with a frequent-items sketch.

    The total number of uses is counted in the same aggregation.  Items are
    kept above three quarters of ``share``: with the sketch's small count
    error this keeps every hashtag at or above ``share`` and none below half.
    """
    tags = activities(spark, tables).select(
        F.explode(F.col("twitter_entities.hashtags.text")).alias("text")
    ).where(F.col("text").isNotNull()).select(fields.lower_hashtag("text").alias("hashtag"))
    top_k = max(1, int(2 / share) + 1)
    summary = tags.agg(
        F.count(F.lit(1)).alias("total"),
        F.expr(f"approx_top_k(hashtag, {top_k}, {math.ceil(ITEMS_PER_HEAVY_HITTER / share)})").alias("items"),
    )
    return (
        summary.select("total", F.explode("items").alias("it"))
        .select(F.col("it.item").alias("hashtag"), F.col("it.count").cast("bigint").alias("uses_estimate"), "total")
        .where(F.col("uses_estimate") >= F.col("total") * F.lit(share * 0.75))
        .select("hashtag", F.greatest("uses_estimate", F.lit(0)).cast("bigint").alias("uses_estimate"))
    )


def approx_retweet_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate p50, p90 and p99 of retweet counts per rule tag, with the exact count."""
    values = activities(spark, tables).select(
        F.explode(F.array_distinct(fields.rule_tags("gnip"))).alias("tag"),
        F.col("retweetCount").alias("v"),
    ).where(F.col("tag").isNotNull() & F.col("v").isNotNull())
    return (
        values.groupBy("tag")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("v", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
        )
        .select(
            "tag",
            "n",
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
            F.col("q")[2].cast("bigint").alias("p99"),
        )
    )


def keep_with_probability(key, fraction: float, seed: int):
    """A reproducible coin per row: hash of ``(seed, key)`` mapped to [0, 1) below ``fraction``.

    It depends only on the row's key, never on partitioning or order.
    """
    unit = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 53)).cast("double") / float(1 << 53)
    return unit < F.lit(fraction)


def sample_archive(spark: SparkSession, tables: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each activity kept independently with probability ``fraction``; the same seed gives the same rows."""
    return (
        activities(spark, tables)
        .where(keep_with_probability(F.col("line_id"), fraction, seed))
        .select("line_id", "raw")
    )
