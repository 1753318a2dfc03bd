"""Comparisons within groups of any size, spread over tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.graph import connected_components


def deal_cells(members: DataFrame, keys: list[str], row: str, block_rows: int) -> DataFrame:
    """Deal the members of each group to cells of at most about two blocks.

    A group is cut into blocks of about ``block_rows`` rows by a hash of
    ``row``, and each two blocks meet in one cell, so every two members meet
    exactly once: in cell ``(first, second)`` of their ``block`` numbers.  Groups of
    one member are left out.
    """
    sizes = members.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / block_rows)
    others = F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int"))).alias("_other")
    dealt = members.join(sizes, keys).withColumn("block", F.pmod(F.xxhash64(row), blocks).cast("int"))
    cells = dealt.select(*members.columns, "block", others)
    return cells.withColumns(
        {"first": F.least("block", "_other"), "second": F.greatest("block", "_other")}
    ).drop("_other")


def smallest_ids(nodes: DataFrame, links: DataFrame, id_column: str) -> DataFrame:
    """``node, component_id``: the smallest id among all nodes reachable over ``links`` (``a, b``)."""
    linked = links.select(F.col("a").alias("id")).union(links.select("b")).distinct()
    groups = connected_components(linked, links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    named = nodes.select("node", id_column).join(groups.withColumnRenamed("id", "node"), "node")
    smallest = named.groupBy("component").agg(F.min(id_column).alias("_smallest"))
    in_groups = named.join(smallest, "component").select("node", "_smallest")
    return nodes.select("node", id_column).join(in_groups, "node", "left").select(
        "node", F.coalesce("_smallest", id_column).alias("component_id")
    )
