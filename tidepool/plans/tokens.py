"""Tokenization queries: entity tokens, stripped bodies, plain words and token tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import text
from tidepool.operators import tokens as ops
from tidepool.plans.tables import activities


def entity_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Hashtag, mention and link tokens of each post, in entity order."""
    acts = activities(spark, tables).select("line_id", text.entity_tokens(F.col("twitter_entities")).alias("t"))
    return ops.positioned(acts, "t", "token")


def strip_entities(spark: SparkSession, tables: str) -> DataFrame:
    """Each body with its entity tokens blanked out."""
    return (
        ops.with_tokens(activities(spark, tables).where(F.col("body").isNotNull()))
        .select("line_id", "stripped")
    )


def word_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Plain words of each body: split on ASCII punctuation and spaces."""
    acts = activities(spark, tables).where(F.col("body").isNotNull()).select(
        "line_id", text.plain_words(F.col("body")).alias("w")
    )
    return ops.positioned(acts, "w", "token")


def tokenize(spark: SparkSession, tables: str) -> DataFrame:
    """The full token list of each activity: entity tokens, then stripped-body words."""
    return ops.with_tokens(activities(spark, tables)).select("line_id", "tokens")


def token_table(spark: SparkSession, tables: str) -> DataFrame:
    """One row per token of each activity with its position."""
    return ops.positioned(ops.with_tokens(activities(spark, tables)), "tokens", "token")
