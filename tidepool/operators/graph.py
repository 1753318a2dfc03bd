"""The weighted who-mentions-whom graph as vertex and edge DataFrames.

Vertices are ``(id, name)`` and edges ``(src, dst, weight)``, one per ordered
pair.  Aggregations combine partially before their shuffle, so a heavily
mentioned account moves one row per task, not one per mention.  Iterative
algorithms (components, k-core, label propagation) run as repeated joins and
aggregations; each round's result is checkpointed to the session's shared
checkpoint folder, which keeps plans short and lets a lost executor recompute
only the current round.  Components and ranks sort and merge in every round:
a broadcast would send all vertices through the driver each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions import fields


def mention_pairs(activities: DataFrame) -> DataFrame:
    """One row per resolved mention: ``line_id, pos, src, src_name, dst, dst_name``.

    Authorless activities are skipped; mentions without an ``id_str`` are
    unresolved; rows whose ends are not valid longs are dropped.
    """
    mentions = F.coalesce(F.col("twitter_entities.user_mentions"), F.array())
    return (
        activities.where(F.col("actor").isNotNull())
        .select(
            "line_id",
            fields.actor_number(F.col("actor.id")).alias("src"),
            F.col("actor.preferredUsername").alias("src_name"),
            F.posexplode(mentions).alias("pos", "m"),
        )
        .where(F.length(F.col("m.id_str")) > 0)
        .select(
            "line_id",
            F.col("pos").cast("int").alias("pos"),
            "src",
            "src_name",
            F.col("m.id_str").try_cast("bigint").alias("dst"),
            F.col("m.screen_name").alias("dst_name"),
        )
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    )


def named_edges(pairs: DataFrame) -> DataFrame:
    """Edges with the least names seen at each end: ``src, dst, weight, src_name, dst_name``.

    Vertices and edges both derive from this one aggregation, so a plan that
    needs both reuses one shuffle and parses the archive once.
    """
    return pairs.groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("weight"), F.min("src_name").alias("src_name"), F.min("dst_name").alias("dst_name")
    )


def vertices_from_named_edges(edges: DataFrame) -> DataFrame:
    """One row per user at either end of an edge, with its least non-null name."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("id"), F.col("src_name").alias("name")),
        F.struct(F.col("dst").alias("id"), F.col("dst_name").alias("name")),
    )).alias("v")).select("v.id", "v.name")
    return ends.groupBy("id").agg(F.min("name").alias("name"))


def edges_from_pairs(pairs: DataFrame) -> DataFrame:
    """Weight = number of mentions per ordered (src, dst); self-loops kept."""
    return pairs.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def vertices_from_pairs(pairs: DataFrame) -> DataFrame:
    """Both ends of every mention, one row per user with its least non-null name."""
    ends = pairs.select(F.explode(F.array(
        F.struct(F.col("src").alias("id"), F.col("src_name").alias("name")),
        F.struct(F.col("dst").alias("id"), F.col("dst_name").alias("name")),
    )).alias("v")).select("v.id", "v.name")
    return ends.groupBy("id").agg(F.min("name").alias("name"))


def degrees(edges: DataFrame) -> DataFrame:
    """In-degree plus out-degree over aggregated edges; a self-loop adds 2."""
    return (
        edges.select(F.explode(F.array("src", "dst")).alias("id"))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("degree"))
    )


def prune_by_degree(vertices: DataFrame, edges: DataFrame, min_degree: int) -> tuple[DataFrame, DataFrame]:
    """One pass: keep vertices with degree strictly above ``min_degree`` and the
    edges whose two ends are kept.  Returns ``(vertices with degree, edges)``."""
    kept = vertices.join(degrees(edges), "id", "left").where(F.coalesce("degree", F.lit(0)) > min_degree)
    ids = kept.select("id")
    kept_edges = (
        edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
        .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
        .select("src", "dst", "weight")
    )
    return kept, kept_edges


def touching_counts(edges: DataFrame) -> DataFrame:
    """Per vertex, the number of edges touching it, a self-loop counting once."""
    return (
        edges.select(F.explode(F.array_distinct(F.array("src", "dst"))).alias("id"))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def undirected_links(edges: DataFrame) -> DataFrame:
    """Each edge between two different users as links both ways: ``(id, other)``."""
    e = edges.where(F.col("src") != F.col("dst"))
    return e.select(F.col("src").alias("id"), F.col("dst").alias("other")).unionByName(
        e.select(F.col("dst").alias("id"), F.col("src").alias("other"))
    )


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Weakly connected components: ``id, component`` = smallest id connected to it.

    Each round a vertex takes the least label among itself and its neighbours,
    then jumps to its label's label, which roughly halves long chains per
    round.  Rounds stop when no label changes.
    """
    links = undirected_links(edges).distinct().checkpoint(eager=True)
    labels = vertices.select("id", F.col("id").alias("component")).checkpoint(eager=True)
    changed = 1
    while changed:
        # Each vertex's previous label rides along as ``old``, so the
        # convergence test reads the checkpointed round without another join.
        from_neighbours = links.join(labels.withColumnRenamed("id", "other").hint("merge"), "other").select(
            "id", "component", F.lit(None).cast("bigint").alias("old")
        )
        own = labels.select("id", "component", F.col("component").alias("old"))
        best = from_neighbours.unionByName(own).groupBy("id").agg(
            F.min("component").alias("component"), F.max("old").alias("old")
        )
        # Labels that stand for themselves lead nowhere; the others are few.
        hop = best.where(F.col("component") != F.col("id")).select(
            F.col("id").alias("component"), F.col("component").alias("jump")
        )
        new = (
            best.join(hop.hint("merge"), "component", "left")
            .select("id", F.least("component", F.coalesce("jump", "component")).alias("component"), "old")
            .checkpoint(eager=True)
        )
        changed = new.where(F.col("component") != F.col("old")).limit(1).count()
        labels = new.select("id", "component")
    return labels


def k_core(vertices: DataFrame, edges: DataFrame, k: int) -> DataFrame:
    """The k-core: repeatedly drop vertices of degree below ``k`` (self-loops count 2).

    Returns ``id, core_degree`` for the remaining vertices.
    """
    alive = vertices.select("id").checkpoint(eager=True)
    alive_count = alive.count()
    live_edges = edges.select("src", "dst").checkpoint(eager=True)
    while True:
        deg = alive.join(degrees(live_edges), "id", "left").select(
            "id", F.coalesce("degree", F.lit(0)).alias("degree")
        )
        survivors = deg.where(F.col("degree") >= k).checkpoint(eager=True)
        survivor_count = survivors.count()
        removed = alive_count - survivor_count
        alive_count = survivor_count
        ids = survivors.select("id")
        live_edges = (
            live_edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
            .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
            .checkpoint(eager=True)
        )
        alive = ids
        if removed == 0:
            return survivors.withColumnRenamed("degree", "core_degree")


def label_propagation(vertices: DataFrame, edges: DataFrame, steps: int) -> DataFrame:
    """Synchronous label propagation: ``id, community`` after ``steps`` rounds.

    Every vertex with links takes the label most common among its links'
    other ends (a mutual pair counts twice), the smallest on a tie.
    """
    links = undirected_links(edges).checkpoint(eager=True)
    labels = vertices.select("id", F.col("id").alias("community")).checkpoint(eager=True)
    for _ in range(steps):
        votes = (
            links.join(labels.withColumnRenamed("id", "other"), "other")
            .groupBy("id", "community")
            .agg(F.count(F.lit(1)).alias("votes"))
        )
        best = votes.groupBy("id").agg(
            F.max(F.struct(F.col("votes"), (-F.col("community")).alias("neg"))).alias("b")
        ).select("id", (-F.col("b.neg")).alias("winner"))
        labels = (
            labels.join(best, "id", "left")
            .select("id", F.coalesce("winner", "community").alias("community"))
            .checkpoint(eager=True)
        )
    return labels


def page_rank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, precision: float = 0.001) -> DataFrame:
    """Weighted PageRank: ``id, score``, every score within ``precision`` of the exact one; they sum to 1.

    What vertices without outgoing edges hold goes to all alike, which only
    scales the scores.  So the rounds leave it out and the end divides by the sum.
    """
    totals = edges.groupBy("src").agg(F.sum("weight").alias("_total"))
    shares = edges.join(totals.hint("merge"), "src").select("src", "dst", (damping * F.col("weight") / F.col("_total")).alias("share"))
    shares = shares.checkpoint(eager=True)
    scores = vertices.select("id", F.lit(1 / (1 - damping)).alias("score")).checkpoint(eager=True)
    change = 1.0
    # Every vertex receives 1 besides its shares.  A change of at most e times
    # that bounds the relative error of every score by e; the sum errs as much again.
    while change > precision / 2:
        received = shares.join(scores.withColumnRenamed("id", "src").hint("merge"), "src").select(
            F.col("dst").alias("id"), (F.col("share") * F.col("score")).alias("part"), F.lit(None).cast("double").alias("old")
        )
        own = scores.select("id", F.lit(1.0).alias("part"), F.col("score").alias("old"))
        new = received.unionByName(own).groupBy("id").agg(F.sum("part").alias("score"), F.max("old").alias("old"))
        new = new.checkpoint(eager=True)
        change = new.agg(F.max(F.abs(F.col("score") - F.col("old")))).first()[0] or 0.0
        scores = new.select("id", "score")
    total = scores.agg(F.sum("score")).first()[0] or 1.0
    return scores.withColumn("score", F.col("score") / total)
