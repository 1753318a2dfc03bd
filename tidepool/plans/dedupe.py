"""Delivery queries: de-duplication, re-delivery report and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import fields
from tidepool.plans.tables import activities


def dedupe_activities(spark: SparkSession, tables: str) -> DataFrame:
    """One line per activity id: the last delivered one (greatest line_id), with the copy count.

    ``max`` over ``(line_id, raw)`` keeps one candidate per id and task before
    the shuffle, so an id delivered a million times moves one row per task.
    """
    return (
        activities(spark, tables)
        .groupBy("id")
        .agg(F.max(F.struct("line_id", "raw")).alias("last"), F.count(F.lit(1)).alias("copies"))
        .select("id", F.col("last.line_id").alias("line_id"), F.col("last.raw").alias("raw"), "copies")
    )


def duplicate_ids_report(spark: SparkSession, tables: str) -> DataFrame:
    """Ids held by two or more lines: line count, distinct raw texts, first and last line_id."""
    per_text = (
        activities(spark, tables)
        # A digest stands for the text, so no line's text is shuffled.
        .groupBy("id", F.sha2("raw", 256).alias("text"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("line_id").alias("lo"), F.max("line_id").alias("hi"))
    )
    return (
        per_text.groupBy("id")
        .agg(
            F.sum("n").alias("lines"),
            F.count(F.lit(1)).alias("variants"),
            F.min("lo").alias("first_line_id"),
            F.max("hi").alias("last_line_id"),
        )
        .where(F.col("lines") >= 2)
    )


def arrival_start(file_name):
    """The UTC minute an archive file starts at, from its ``YYYYMMDDHHMM_activities`` name."""
    stamp = F.regexp_extract(file_name, r"(\d{12})_activities", 1)
    return F.when(F.length(stamp) == 12, F.try_to_timestamp(stamp, F.lit("yyyyMMddHHmm")))


def late_arrivals(spark: SparkSession, tables: str, max_delay: int = 3600) -> DataFrame:
    """Activities whose file started more than ``max_delay`` seconds after they were posted."""
    acts = activities(spark, tables).select(
        "line_id",
        "id",
        fields.utc_instant("postedTime").alias("posted_time"),
        arrival_start(F.col("file_name")).alias("arrival_start"),
    )
    delay_us = F.unix_micros("arrival_start") - F.unix_micros("posted_time")
    return (
        acts.where(F.col("posted_time").isNotNull() & (delay_us > F.lit(max_delay * 1_000_000)))
        .select(
            "line_id",
            "id",
            "posted_time",
            "arrival_start",
            (delay_us / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
        )
    )
