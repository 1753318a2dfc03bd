"""Mention-graph queries: pairs, edges, vertices, degrees, pruning and algorithms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions import fields
from tidepool.functions.xml import escape_xml
from tidepool.operators import graph as ops
from tidepool.plans.tables import activities


def _pairs(spark: SparkSession, tables: str) -> DataFrame:
    return ops.mention_pairs(activities(spark, tables))


def _named_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregated edges with end names, checkpointed once to the shared folder.

    Queries that need vertices, degrees and edges together read this table
    several times; the checkpoint keeps that to a single parse of the archive.
    """
    return ops.named_edges(_pairs(spark, tables)).checkpoint(eager=True)


def _graph(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    named = _named_edges(spark, tables)
    return ops.vertices_from_named_edges(named), named.select("src", "dst", "weight")


def mention_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """One row per resolved mention: who mentioned whom, with both names."""
    return _pairs(spark, tables)


def mention_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Weighted directed edges: mentions per ordered pair of users."""
    return ops.edges_from_pairs(_pairs(spark, tables))


def reply_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Weighted directed edges between screen names: how often one user replied to another."""
    replies = activities(spark, tables).select(
        F.col("actor.preferredUsername").alias("src"), fields.reply_screen_name("inReplyTo.link").alias("dst")
    )
    return ops.edges_from_pairs(replies.where(F.col("src").isNotNull() & F.col("dst").isNotNull()))


def share_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Weighted directed edges: how often one user shared another's posts, and how many different ones."""
    shares = activities(spark, tables).where(fields.is_share("verb")).select(
        fields.numeric_id("actor.id").alias("src"),
        fields.numeric_id("object.actor.id").alias("dst"),
        fields.numeric_id("object.id").alias("original"),
    )
    return (
        shares.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("weight"), F.count_distinct("original").alias("originals"))
    )


def mention_vertices(spark: SparkSession, tables: str) -> DataFrame:
    """Users of the mention graph with their least non-null name."""
    return ops.vertices_from_pairs(_pairs(spark, tables))


def mention_degrees(spark: SparkSession, tables: str) -> DataFrame:
    """Degree of every user over the aggregated edges, ignoring weight."""
    return ops.degrees(mention_edges(spark, tables))


def prune_by_degree(spark: SparkSession, tables: str, min_degree: int = 0) -> DataFrame:
    """Users of degree above ``min_degree`` with the number of kept edges touching them."""
    vertices, edges = _graph(spark, tables)
    kept, kept_edges = ops.prune_by_degree(vertices, edges, min_degree)
    return (
        kept.join(ops.touching_counts(kept_edges), "id", "left")
        .select("id", "name", F.coalesce("n", F.lit(0)).cast("bigint").alias("kept_edges"))
    )


def mention_graph(spark: SparkSession, tables: str, min_degree: int = 0) -> DataFrame:
    """Edges of the graph pruned once by degree (nothing is pruned at 0)."""
    vertices, edges = _graph(spark, tables)
    return ops.prune_by_degree(vertices, edges, min_degree)[1]


def xml_safe_names(spark: SparkSession, tables: str) -> DataFrame:
    """User names escaped for XML: the five entities and control characters."""
    return (
        mention_vertices(spark, tables)
        .where(F.col("name").isNotNull())
        .select("id", "name", escape_xml(F.col("name")).alias("escaped"))
    )


def top_mentioned_users(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """The ``k`` users mentioned most, ties broken by id."""
    named = _named_edges(spark, tables)
    counts = named.groupBy(F.col("dst").alias("id")).agg(F.sum("weight").alias("mentions"))
    top = counts.orderBy(F.desc("mentions"), F.asc("id")).limit(k)
    names = ops.vertices_from_named_edges(named)
    order = Window.orderBy(F.desc("mentions"), F.asc("id"))
    return (
        top.join(names, "id", "left")
        .select(F.row_number().over(order).cast("int").alias("rank"), "id", "name", "mentions")
    )


def mention_components(spark: SparkSession, tables: str) -> DataFrame:
    """Weakly connected components with their size."""
    vertices, edges = _graph(spark, tables)
    labels = ops.connected_components(vertices, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("id", "component", "size")


def mention_kcore(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """The k-core of the mention graph with each user's degree inside it."""
    vertices, edges = _graph(spark, tables)
    core = ops.k_core(vertices, edges, k)
    return core.join(vertices, "id").select("id", "name", "core_degree")


def mention_communities(spark: SparkSession, tables: str, steps: int = 5) -> DataFrame:
    """Label-propagation communities after ``steps`` synchronous rounds."""
    vertices, edges = _graph(spark, tables)
    return ops.label_propagation(vertices, edges, steps)


def mention_pagerank(spark: SparkSession, tables: str, damping: float = 0.85) -> DataFrame:
    """How much influence each user has: mentions by influential users count for more."""
    vertices, edges = _graph(spark, tables)
    return ops.page_rank(vertices, edges, damping).join(vertices, "id").select("id", "name", "score")


def conversation_threads(spark: SparkSession, tables: str) -> DataFrame:
    """Statuses joined by replies, directly or through others, with their conversation and its size."""
    answered = F.regexp_extract("inReplyTo.link", r"(?s)^.*?/statuses/(.*)$", 1)
    statuses = (
        activities(spark, tables)
        .select(
            fields.numeric_id("id").alias("src"),
            F.when(answered.rlike(r"^[0-9]+\z"), answered.try_cast("bigint")).alias("dst"),
        )
        .where(F.col("src").isNotNull())
        .distinct()
        .checkpoint(eager=True)
    )
    replies = statuses.where(F.col("dst").isNotNull())
    ends = replies.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    threads = ops.connected_components(ends, replies)
    sizes = threads.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    present = statuses.select(F.col("src").alias("id"), F.lit(True).alias("present")).distinct()
    return (
        threads.join(sizes, "component")
        .join(present, "id", "left")
        .select(
            F.col("id").alias("status_id"),
            F.col("component").alias("conversation"),
            "size",
            F.coalesce("present", F.lit(False)).alias("in_archive"),
        )
    )
