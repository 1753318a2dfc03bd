"""End-to-end jobs: read an archive, compute, write results, report counts.

Each job parses the archive once.  Counts that a job reports alongside its
output (total activities, accepted and rejected lines) are collected with an
``Observation`` on the same pass that writes the output, not by a second
scan.  Outputs are written through Spark's committers, so a job that is
retried after losing executors leaves no partial or doubled files.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import fields
from tidepool.operators import catalog, geojson, graph, ingest, profile, query_match, removal, rules, search, status, tokens
from tidepool.sources.sinks import write_gexf, write_lines, write_table

log = logging.getLogger(__name__)

SECONDS_PER_DAY = 86_400


def _observed_activities(lines: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    observation = Observation(name)
    acts = ingest.parse_activities(lines).observe(observation, F.count(F.lit(1)).alias("activities"))
    return acts, observation


def ingest_job(lines: DataFrame, out: str) -> dict:
    """Write the typed activity table and the quarantine in one pass, partitioned by ``line_kind``.

    ``<out>/line_kind=activity`` holds every schema field nested as in the
    source plus ``raw``; ``line_kind=malformed`` and ``line_kind=not_activity``
    hold the rejected lines.  Returns the line counts per kind.
    """
    observation = Observation("ingest")
    kind = F.col("line_kind")
    classified = ingest.classify_lines(lines).observe(
        observation,
        F.count(F.when(kind == ingest.ACTIVITY_KIND, 1)).alias("activities"),
        F.count(F.when(kind == ingest.MALFORMED, 1)).alias("malformed"),
        F.count(F.when(kind == ingest.NOT_ACTIVITY, 1)).alias("not_activity"),
        F.count(F.when(kind == ingest.EMPTY, 1)).alias("empty"),
    )
    records = classified.where(kind != ingest.EMPTY).select(
        "line_id",
        "file_name",
        "raw",
        "line_kind",
        F.when(kind == ingest.ACTIVITY_KIND, F.col("_parsed")).alias("activity"),
    )
    write_table(records, out, partition_by=["line_kind"])
    counts = dict(observation.get)
    log.warning("ingested %s", counts)
    return counts


def read_ingested_activities(spark: SparkSession, out: str) -> DataFrame:
    """Activities from an ingested table, with the same columns as a fresh parse."""
    table = spark.read.parquet(f"{out.rstrip('/')}/line_kind={ingest.ACTIVITY_KIND}")
    return table.select("line_id", "file_name", "raw", "activity.*")


def _reported(observation: Observation) -> int:
    total = observation.get["activities"]
    log.warning("activities: %d", total)
    return total


def count_rules_job(lines: DataFrame, out: str) -> int:
    """Write matches per tag to the table ``<out>-counts`` and as ``Rule: <tag>, Count: <n>`` lines
    to ``out``; return the total activity count."""
    acts, observation = _observed_activities(lines, "count_rules")
    write_table(rules.rule_counts(acts), f"{out}-counts")
    counts = lines.sparkSession.read.parquet(f"{out}-counts")
    rules.rule_report_lines(counts).write.mode("overwrite").text(out)
    return _reported(observation)


def write_selection(selected: DataFrame, out: str) -> None:
    """Write the selected lines to the table ``<out>-rows``, and from it as gzipped text to ``out``."""
    write_table(selected.select("line_id", "raw"), f"{out}-rows")
    write_lines(selected.sparkSession.read.parquet(f"{out}-rows"), out)


def select_rules_job(lines: DataFrame, keys: DataFrame, out: str) -> int:
    """Write the activities with any tag in ``keys``; return the activity count."""
    acts, observation = _observed_activities(lines, "select_rules")
    write_selection(rules.select_by_rules(acts.select("line_id", "raw", "gnip"), keys), out)
    return _reported(observation)


def select_ids_job(lines: DataFrame, ids: DataFrame, out: str) -> int:
    """Write the activities whose full id is in ``ids``; return the activity count."""
    acts, observation = _observed_activities(lines, "select_ids")
    write_selection(rules.select_by_ids(acts, ids), out)
    return _reported(observation)


def purge_archive_job(lines: DataFrame, ids: DataFrame, out: str) -> None:
    """Write the activities that neither are nor hold a post with an id in ``ids``.

    The table ``<out>-removed`` tells how many lines each of these ids removed.
    """
    write_table(removal.withdrawn_lines(lines, ids), f"{out}-found")
    found = lines.sparkSession.read.parquet(f"{out}-found")
    write_table(removal.removal_counts(found, ids), f"{out}-removed")
    log.warning("lines removed: %d, counted by id in %s-removed", found.select("line_id").distinct().count(), out)
    write_selection(removal.remaining_lines(lines, found), out)


def post_catalog_job(lines: DataFrame, out: str) -> None:
    """Write one up-to-date record of every post that the archive delivers or shares."""
    write_table(catalog.post_catalog(ingest.parse_activities(lines)), out)


def extract_geo_job(lines: DataFrame, out: str) -> None:
    """Write the geotagged activities."""
    write_selection(rules.select_geo(ingest.parse_activities(lines)), out)


def report_rejected_queries(query_lines: DataFrame, out: str) -> DataFrame:
    """Write the refused query lines to the table ``<out>-rejected`` and return them as ``line_no, query``."""
    write_table(search.rejected_queries(query_lines), f"{out}-rejected")
    rejected = query_lines.sparkSession.read.parquet(f"{out}-rejected")
    log.warning("query lines refused for operator syntax: %d, listed in %s-rejected", rejected.count(), out)
    return rejected


def search_job(
    spark: SparkSession, lines: DataFrame, query_lines: DataFrame, out: str, analyze_queries: bool = True
) -> DataFrame:
    """Report refused query lines, then write the posts matching any other; returns the refused lines."""
    rejected = report_rejected_queries(query_lines, out)
    posts = search.posts(ingest.parse_activities(lines))
    write_selection(query_match.matching_lines(lines, posts, search.clause_table(query_lines, analyze_queries)), out)
    return rejected


def rebuild_archive_job(lines: DataFrame, out: str) -> None:
    """Write the last delivered line of every activity as gzipped text, in a folder per UTC hour of posting.

    The table ``<out>-rows`` holds the same lines as ``hour, raw, copies``.
    Lines without a readable time go to a folder of their own.
    """
    posted = fields.utc_instant("postedTime")
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(posted) / 3600) * 3600).alias("hour")
    last = ingest.parse_activities(lines).groupBy("id").agg(
        F.max(F.struct("line_id", "raw", hour)).alias("last"), F.count(F.lit(1)).alias("copies")
    )
    write_table(last.select("last.hour", "last.raw", "copies"), f"{out}-rows")
    kept = lines.sparkSession.read.parquet(f"{out}-rows")
    folder = F.date_format(F.to_utc_timestamp("hour", F.current_timezone()), "yyyy-MM-dd-HH")
    # Few hours per task, and a busy hour over several tasks.
    dealt = kept.repartitionByRange("hour", F.xxhash64("raw")).select("raw", folder.alias("posted_hour"))
    dealt.write.mode("overwrite").partitionBy("posted_hour").option("compression", "gzip").text(out)


def file_by_day(lines: DataFrame, table: str) -> None:
    """Write the activities as ``line_id, created_at, raw`` in a folder per UTC day of posting.

    Activities without a readable time go to a folder of their own.
    """
    created = ingest.parse_activities(lines).select("line_id", fields.utc_instant("postedTime").alias("created_at"), "raw")
    days = F.floor(F.unix_seconds("created_at") / SECONDS_PER_DAY).cast("int")
    dated = created.withColumn("posted_day", F.date_add(F.lit("1970-01-01").cast("date"), days))
    # Few days per task, and a busy day over several tasks.
    write_table(dated.repartitionByRange("posted_day", "line_id"), table, partition_by=["posted_day"])


def read_period(spark: SparkSession, table: str, start: datetime, end: datetime) -> DataFrame:
    """Activities of a table by day that were posted from ``start`` until before ``end``; reads only the days between."""
    start, end = start.astimezone(timezone.utc), end.astimezone(timezone.utc)
    created = F.col("created_at")
    return (
        spark.read.parquet(table)
        .where(F.col("posted_day").between(F.lit(start.date()), F.lit(end.date())))
        .where((created >= F.lit(start)) & (created < F.lit(end)))
        .select("line_id", "created_at", "raw")
    )


def select_period_job(spark: SparkSession, table: str, start: datetime, end: datetime, out: str) -> None:
    """Write the lines of a period as the table ``<out>-rows`` and as gzipped text."""
    write_table(read_period(spark, table, start, end), f"{out}-rows")
    write_lines(spark.read.parquet(f"{out}-rows"), out)


def field_profile_job(lines: DataFrame, out: str) -> None:
    """Write which fields the lines hold (``<out>-fields``) and where the schema expects others (``<out>-findings``)."""
    write_table(profile.field_profile(lines), f"{out}-fields")
    found = profile.schema_findings(lines.sparkSession.read.parquet(f"{out}-fields"))
    write_table(found, f"{out}-findings")
    for row in lines.sparkSession.read.parquet(f"{out}-findings").orderBy("path").toLocalIterator():
        log.warning("%s: %s", row["path"], row["finding"])


def geojson_job(lines: DataFrame, out: str, axis_order: str = "lat_lon") -> None:
    """Write geotagged activities as GeoJSON features, one a line, and as the table ``<out>-rows``."""
    write_table(geojson.geotagged_positions(ingest.parse_activities(lines), axis_order), f"{out}-rows")
    rows = lines.sparkSession.read.parquet(f"{out}-rows")
    rows.select(geojson.feature().alias("feature")).write.mode("overwrite").text(out)


def mention_graph_job(lines: DataFrame, out: str, min_degree: int = 0, gexf_partitions: int | None = None) -> None:
    """Write the kept vertex table, the kept edge table and a GEXF document.

    The aggregated edges are checkpointed once, so the three outputs share
    one parse of the archive.
    """
    named = graph.named_edges(graph.mention_pairs(ingest.parse_activities(lines))).checkpoint(eager=True)
    vertices = graph.vertices_from_named_edges(named)
    edges = named.select("src", "dst", "weight")
    kept, kept_edges = graph.prune_by_degree(vertices, edges, min_degree)
    write_table(kept.select("id", "name"), f"{out}/vertices")
    write_table(kept_edges, f"{out}/edges")
    spark = named.sparkSession
    write_gexf(
        spark.read.parquet(f"{out}/vertices"),
        spark.read.parquet(f"{out}/edges"),
        f"{out}/graph.gexf",
        gexf_partitions,
    )


def normalize_statuses_job(lines: DataFrame, out: str) -> None:
    """Write the status table: nineteen fields with nested user and entity records."""
    write_table(status.to_statuses(ingest.parse_activities(lines)), out)


def token_table_job(lines: DataFrame, out: str) -> None:
    """Write one row per token of each activity: ``line_id, pos, token``."""
    table = tokens.positioned(tokens.with_tokens(ingest.parse_activities(lines)), "tokens", "token")
    write_table(table, out)
