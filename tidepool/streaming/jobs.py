"""Streaming jobs: ingest, geo extraction, search, running aggregates, de-duplication.

Exactly-once output comes from one of two mechanisms:

* the Parquet file sink, whose commit log records every finished batch, for
  stateless appends (geo extraction);
* ``foreachBatch`` writing each micro-batch into its own ``batch_id=<n>``
  folder with overwrite, so a batch replayed after a failure replaces its own
  earlier attempt instead of adding to it.  Running aggregates are written
  as a changelog of updated rows; the current value of a key is its row in
  the greatest batch.

Aggregation state lives in the checkpoint folder and is partitioned by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.functions import fields
from tidepool.operators import graph, ingest, query_match, search

LINE_SCHEMA = "line_id bigint, file_name string, raw string"


def archive_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Archive lines from Parquet files arriving in ``landing``, oldest files first."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _batch_writer(out: str, partition_by: list[str] | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        writer = batch.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{out}/batch_id={batch_id}")

    return write


# ------------------------------------------------------------------ ingest


def start_ingest(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Parse arriving lines once; activities and rejected lines go to one table by ``line_kind``."""
    # Empty lines go before the parse; a filter on ``line_kind`` would check every line twice.
    classified = ingest.classify_lines(lines.where(F.col("raw").isNull() | (F.length("raw") > 0)))
    records = classified.select(
        "line_id",
        "file_name",
        "raw",
        "line_kind",
        F.when(F.col("line_kind") == ingest.ACTIVITY_KIND, F.col("_parsed"))
        .alias("activity"),
    )
    writer = records.writeStream.foreachBatch(_batch_writer(out, ["line_kind"]))
    return _start(writer, checkpoint, available_now)


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    """The typed activity table written by :func:`start_ingest`."""
    table = spark.read.parquet(out).where(F.col("line_kind") == ingest.ACTIVITY_KIND)
    acts = table.select("line_id", "file_name", "raw", "activity.*")
    return ingest.typed_summary(acts)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    table = spark.read.parquet(out).where(F.col("line_kind") != ingest.ACTIVITY_KIND)
    return table.select("line_id", "raw", F.col("line_kind").alias("reason"))


# ------------------------------------------------------------- geo extract


def start_geo_extract(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the raw lines of geotagged activities to a Parquet folder, exactly once."""
    geo = ingest.parse_activities(lines).where(F.col("geo").isNotNull()).select("line_id", "raw")
    writer = geo.writeStream.format("parquet").option("path", out).outputMode("append")
    return _start(writer, checkpoint, available_now)


# ----------------------------------------------------------------- search


def start_search(
    lines: DataFrame, clauses: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Match each arriving post against a fixed clause table; write each matching line once.

    A post's match depends on the post alone, so every micro-batch is
    searched as a static table with the batch search plan.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        posts = search.posts(ingest.parse_activities(batch))
        selected = query_match.matching_lines(batch, posts, clauses)
        selected.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return _start(lines.writeStream.foreachBatch(write), checkpoint, available_now)


# ------------------------------------------------------ running aggregates


def start_hourly_rule_counts(
    lines: DataFrame, out: str, checkpoint: str, allowed_lateness_hours: int = 49, available_now: bool = True
) -> StreamingQuery:
    """Rule matches per tag and posting hour, kept current as lines arrive.

    Event time is the post time; the watermark trails the latest post time
    by ``allowed_lateness_hours``, which bounds the hours kept in state.
    """
    matches = (
        ingest.parse_activities(lines)
        .select(fields.utc_instant("postedTime").alias("created_at"), F.explode(fields.rule_tags("gnip")).alias("tag"))
        .where(F.col("created_at").isNotNull())
        .withWatermark("created_at", f"{allowed_lateness_hours} hours")
    )
    counts = matches.groupBy("tag", F.window("created_at", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("n"))
    rows = counts.select("tag", F.col("w.start").alias("hour"), "n")
    writer = rows.writeStream.outputMode("update").foreachBatch(_batch_writer(out))
    return _start(writer, checkpoint, available_now)


def start_mention_edges(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Weighted mention edges as a running count per ordered pair."""
    # A pair needs the ``id_str`` of a mentioned user, so lines without that name are not parsed.
    mentioning = lines.where(ingest.may_name(F.col("raw"), "id_str"))
    pairs = graph.mention_pairs(ingest.parse_activities(mentioning))
    counts = pairs.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))
    writer = counts.writeStream.outputMode("update").foreachBatch(_batch_writer(out))
    return _start(writer, checkpoint, available_now)


def read_changelog(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """Current rows of a running aggregate: per key, the row written by the latest batch."""
    log = spark.read.parquet(out)
    latest = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return log.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1).drop("_r", "batch_id")


# ---------------------------------------------------------- de-duplication

def start_dedupe(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Name the line of each activity id that passes: the smallest ``line_id`` of the batch where it first appears.

    The stream's state holds every id with the times of its first and latest
    batch, so a batch looks up its own ids only.  A row whose two times agree is new.
    """
    # In a stream, the current time is that of the batch, also when a batch is repeated.
    seen = ingest.parse_activities(lines).select("id", "line_id", F.current_timestamp().alias("_batch")).groupBy("id").agg(
        F.min("line_id").alias("line_id"), F.min("_batch").alias("_first"), F.max("_batch").alias("_latest")
    )
    new = seen.where(F.col("_first") == F.col("_latest")).select("id", "line_id")
    return _start(new.writeStream.outputMode("update").foreachBatch(_batch_writer(out)), checkpoint, available_now)


def read_firsts(spark: SparkSession, out: str, lines: DataFrame) -> DataFrame:
    """``id, line_id, raw`` of the lines that :func:`start_dedupe` passed on, taken from ``lines``."""
    return spark.read.parquet(out).drop("batch_id").join(lines.select("line_id", "raw"), "line_id").select("id", "line_id", "raw")
