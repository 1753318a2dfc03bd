"""Sources: archive lines and the plain-text side files jobs take.

An archive arrives either as JSON-lines text files (often gzipped, one file
per few minutes of collection) or as a table of ``(line_id, file_name, raw)``
rows.  Both end up as a DataFrame with those three columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def spread(lines: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread lines over at least ``min_partitions`` tasks (default: the cluster's cores).

    Parsing JSON dominates the cost of every job, and a scan of few large
    row groups or gzipped files yields fewer tasks than cores.  Only then are
    the lines redistributed; a large archive already scans into many tasks
    and is left alone, so no shuffle is added at scale.
    """
    target = min_partitions or lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < target:
        return lines.repartition(target)
    return lines


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_archive_text(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Archive lines from JSON-lines text files (a file, folder or glob; gzip is read as is).

    ``file_name`` is the file the line came from.  ``line_id`` orders lines
    within a file and is unique across the archive.  Gzipped files cannot be
    split, so a large archive of few files may be spread with ``partitions``
    before the parse.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("raw"),
        F.monotonically_increasing_id().alias("line_id"),
    )
    if partitions:
        lines = lines.repartition(partitions)
    return lines.select("line_id", "file_name", "raw")


def read_keys(spark: SparkSession, path: str) -> DataFrame:
    """A key file, one key per line, untrimmed and deduplicated."""
    return spark.read.text(path).select(F.col("value").alias("key")).distinct()


def read_query_file(spark: SparkSession, path: str) -> DataFrame:
    """A query file as ``(line_no, query)``, one query per line, numbered from 1."""
    # Query files hold a handful of lines, so numbering them in one ordered
    # window is cheap; the archive itself is never numbered this way.
    text = spark.read.text(path).select(F.col("value").alias("query"))
    order = Window.orderBy(F.monotonically_increasing_id())
    return text.select(F.row_number().over(order).cast("int").alias("line_no"), "query")
