"""Loading the archive folder: raw lines, parsed activities and side tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators.ingest import parse_activities
from tidepool.sources.archive import read_table, spread

ARCHIVE_LINES = "archive_lines"
ID_KEYS = "id_keys"
RULE_KEYS = "rule_keys"
QUERY_LINES = "query_lines"


def archive_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The archive's lines, spread over the cluster's cores when the scan yields too few tasks."""
    return spread(read_table(spark, tables, ARCHIVE_LINES))


def activities(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted activities of the archive, parsed once, with ``line_id``, ``file_name`` and ``raw``."""
    return parse_activities(archive_lines(spark, tables))


def id_keys(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, ID_KEYS)


def rule_keys(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, RULE_KEYS)


def query_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, QUERY_LINES)
