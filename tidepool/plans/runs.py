"""Jobs over a table folder that write their results and return the main one.

Each run writes to a folder of its own in the session's shared folder, logs what
it reports, and reads the returned rows back from what it wrote.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import ingest, search
from tidepool.plans import jobs
from tidepool.plans.tables import archive_lines, id_keys, query_lines, rule_keys
from tidepool.session import work_dir


def new_output(spark: SparkSession, name: str) -> str:
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def ingest_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Write typed activities and the quarantined lines, report the counts; returns the activities."""
    out = new_output(spark, "ingest")
    jobs.ingest_job(archive_lines(spark, tables), out)
    return ingest.typed_summary(jobs.read_ingested_activities(spark, out))


def count_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Write the matches per rule tag and their report, report the activity count."""
    out = new_output(spark, "count-rules")
    jobs.count_rules_job(archive_lines(spark, tables), out)
    return spark.read.parquet(f"{out}-counts")


def select_rules(spark: SparkSession, tables: str, list_name: str = "storm_desk") -> DataFrame:
    """Write the lines of activities with any tag of one tag list."""
    out = new_output(spark, "select-rules")
    keys = rule_keys(spark, tables).where(F.col("list_name") == list_name)
    jobs.select_rules_job(archive_lines(spark, tables), keys, out)
    return spark.read.parquet(f"{out}-rows")


def select_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Write the lines of activities whose full id is in the id list."""
    out = new_output(spark, "select-ids")
    jobs.select_ids_job(archive_lines(spark, tables), id_keys(spark, tables), out)
    return spark.read.parquet(f"{out}-rows")


def purge_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Write the archive without withdrawn posts and their shares; reports what each withdrawn id removed."""
    out = new_output(spark, "purged-archive")
    jobs.purge_archive_job(archive_lines(spark, tables), id_keys(spark, tables), out)
    return spark.read.parquet(f"{out}-rows")


def extract_geo(spark: SparkSession, tables: str) -> DataFrame:
    """Write the lines of geotagged activities."""
    out = new_output(spark, "extract-geo")
    jobs.extract_geo_job(archive_lines(spark, tables), out)
    return spark.read.parquet(f"{out}-rows")


def search_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Report refused query lines, then write the lines of posts matching any other."""
    out = new_output(spark, "search")
    jobs.search_job(spark, archive_lines(spark, tables), query_lines(spark, tables), out)
    return spark.read.parquet(f"{out}-rows")


def search_posts_verbatim(spark: SparkSession, tables: str) -> DataFrame:
    """As ``search_posts``, with the words of the query file compared exactly as typed."""
    out = new_output(spark, "verbatim-search")
    jobs.search_job(spark, archive_lines(spark, tables), query_lines(spark, tables), out, analyze_queries=False)
    return spark.read.parquet(f"{out}-rows")


def rebuild_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Write one line per activity, filed by hour of posting; returns kept and dropped lines per hour."""
    out = new_output(spark, "rebuilt-archive")
    jobs.rebuild_archive_job(archive_lines(spark, tables), out)
    return spark.read.parquet(f"{out}-rows").groupBy("hour").agg(
        F.count(F.lit(1)).alias("activities"), F.sum(F.col("copies") - 1).alias("dropped")
    )


def select_period(
    spark: SparkSession,
    tables: str,
    period_start: datetime = datetime(2016, 8, 13, 6, tzinfo=timezone.utc),
    period_end: datetime = datetime(2016, 8, 14, 18, tzinfo=timezone.utc),
) -> DataFrame:
    """File the activities by day of posting, then write the lines of a period from that table."""
    out = new_output(spark, "select-period")
    jobs.file_by_day(archive_lines(spark, tables), f"{out}-days")
    jobs.select_period_job(spark, f"{out}-days", period_start, period_end, out)
    return spark.read.parquet(f"{out}-rows")


def catalog_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Write one record per known post, also of originals that only shares hold."""
    out = new_output(spark, "post-catalog")
    jobs.post_catalog_job(archive_lines(spark, tables), out)
    return spark.read.parquet(out)


def profile_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Which fields the archive's JSON holds and with which types; reports where the schema expects others."""
    out = new_output(spark, "field-profile")
    jobs.field_profile_job(archive_lines(spark, tables), out)
    return spark.read.parquet(f"{out}-fields")


def export_geojson(spark: SparkSession, tables: str) -> DataFrame:
    """Write the geotagged activities as GeoJSON features; returns their positions."""
    out = new_output(spark, "geojson")
    jobs.geojson_job(archive_lines(spark, tables), out)
    return spark.read.parquet(f"{out}-rows")


def query_clauses(spark: SparkSession, tables: str) -> DataFrame:
    """The query file as search clauses; refused lines are reported with their numbers."""
    lines = query_lines(spark, tables)
    jobs.report_rejected_queries(lines, new_output(spark, "query-clauses"))
    return search.clause_table(lines)


def mention_graph(spark: SparkSession, tables: str, min_degree: int = 0) -> DataFrame:
    """Write the mention graph as vertices, edges and a GEXF document; returns the edges."""
    out = new_output(spark, "mention-graph")
    jobs.mention_graph_job(archive_lines(spark, tables), out, min_degree)
    return spark.read.parquet(f"{out}/edges")


def normalize_statuses(spark: SparkSession, tables: str) -> DataFrame:
    """Write every activity as a status record."""
    out = new_output(spark, "statuses")
    jobs.normalize_statuses_job(archive_lines(spark, tables), out)
    return spark.read.parquet(out)


def token_table(spark: SparkSession, tables: str) -> DataFrame:
    """Write one row per token of every activity."""
    out = new_output(spark, "tokens")
    jobs.token_table_job(archive_lines(spark, tables), out)
    return spark.read.parquet(out)
