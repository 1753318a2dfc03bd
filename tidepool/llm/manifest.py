"""A Merkle manifest of a dataset: one root digest that every row can be checked against.

Rows are the leaves.  Those of one group ascend by id; every eight consecutive
digests are hashed together, and so on until one is left, the group's subroot.
The subroots, in order of their groups, are hashed up to the root alike.  The
levels are stored as rows that name their parent, and a recursive query climbs
from every row to the root to see whether its present content still leads there.

A null group is a group of its own and comes first, null ids come first in
their group, and repeated ids keep the order of their digests.  An empty table
has no root and gives no rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.storage import keep, number_kept_rows

RUN = 8
# Rows whose climbs may meet in one task at the same node.  Nodes further up
# are stored once for every so many rows below them, so none is a hot key.
LANE = 256
# The tree over the subroots; others go by the number of their first row.
TOP = -1
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

CLIMB = """
WITH RECURSIVE climb AS (
    SELECT leaves, lane, parent, place, hash AS reached, subroot, siblings FROM {runs}
    UNION ALL
    SELECT
        transform(leaves, leaf -> named_struct(
            'doc_id', leaf.doc_id, 'leaf', leaf.leaf, 'beside', leaf.beside,
            'folded', unhex(sha2(lower(concat(
                hex(substring(node.children, 1, 32 * climb.place)),
                hex(leaf.folded),
                hex(substring(node.children, 32 * climb.place + 33))
            )), 256))
        )),
        climb.lane,
        node.parent,
        node.place,
        node.hash,
        coalesce(climb.subroot, node.subroot),
        concat(
            climb.siblings,
            substring(node.children, 1, 32 * climb.place),
            substring(node.children, 32 * climb.place + 33)
        )
    FROM climb JOIN {nodes} AS node ON climb.parent = node.node AND climb.lane = node.lane
)
SELECT inline(leaves), reached AS root, subroot, siblings FROM climb WHERE parent IS NULL
"""


def digest(fields: list[Column]) -> Column:
    """SHA-256 over all fields, each as its size in bytes, a colon and its value, or ``-`` for null."""
    texts = [field.cast("string") for field in fields]
    sized = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*sized), 256)


def joined(digests: Column) -> Column:
    """An array of binary digests as one binary."""
    return F.unhex(F.array_join(F.transform(digests, F.hex), ""))


def hashed(digests: Column) -> Column:
    """The digest of several joined digests, which are hashed as lower-case hex text."""
    return F.unhex(F.sha2(F.lower(F.hex(digests)), 256))


def order_leaves(leaves: DataFrame) -> DataFrame:
    """Number all rows by group and id: ``number``, and by ``tree``, ``index`` and ``size`` the place in their group."""
    order = ["group", "doc_id", "leaf", "received"]
    sorted_rows = keep(keep(leaves, "leaves").repartitionByRange(*order).sortWithinPartitions(*order), "ordered-leaves")
    numbered = number_kept_rows(sorted_rows, "number")
    groups = numbered.groupBy("group").agg(F.min("number").alias("tree"), F.count(F.lit(1)).alias("size"))
    placed = numbered.alias("row").join(groups.alias("of"), F.expr("row.group <=> of.group"))
    return placed.select("doc_id", "leaf", "received", "number", "tree", "size", (F.col("number") - F.col("tree")).alias("index"))


def first_runs(ordered: DataFrame) -> DataFrame:
    """Hash runs of leaves; each run keeps its leaves and folds what was received for each into its digest.

    A leaf that is alone in its group is its subroot, without being hashed again.
    """
    others = lambda leaf: F.filter("members", lambda other: other["index"] != leaf["index"])
    replaced = lambda leaf: F.transform(
        "members", lambda other: F.when(other["index"] == leaf["index"], leaf["received"]).otherwise(other["leaf"])
    )
    alone = F.col("leaf_count") == 1
    runs = ordered.groupBy("tree", F.expr("index div 8").alias("index"), F.col("size").alias("leaf_count")).agg(
        F.min("number").alias("first"),
        F.max("number").alias("last"),
        F.array_sort(F.collect_list(F.struct("index", "doc_id", "leaf", "received"))).alias("members"),
    )
    leaves = F.transform(
        "members",
        lambda leaf: F.struct(
            leaf["doc_id"].alias("doc_id"),
            leaf["leaf"].alias("leaf"),
            joined(F.transform(others(leaf), lambda other: other["leaf"])).alias("beside"),
            F.when(alone, leaf["received"]).otherwise(hashed(joined(replaced(leaf)))).alias("folded"),
        ),
    )
    children = joined(F.transform("members", lambda leaf: leaf["leaf"]))
    return runs.select(
        "tree", "index", F.ceil(F.col("leaf_count") / RUN).alias("size"), "first", "last",
        F.when(alone, children).otherwise(hashed(children)).alias("hash"), leaves.alias("leaves"),
    )


def next_level(level: DataFrame) -> DataFrame:
    """Hash runs of a level's nodes into their parents."""
    nodes = level.where("size > 1")
    runs = nodes.groupBy("tree", F.expr("index div 8").alias("index"), F.ceil(F.col("size") / RUN).alias("size")).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.array_sort(F.collect_list(F.struct("index", "hash"))).alias("members"),
    )
    children = runs.withColumn("children", joined(F.transform("members", lambda node: node["hash"]))).drop("members")
    return children.withColumn("hash", hashed(F.col("children")))


def levels_above(level: DataFrame) -> list[DataFrame]:
    """All levels over ``level``, the lowest first, until every tree has one node left."""
    found = []
    widest = level.agg(F.max("size")).first()[0] or 0
    while widest > 1:
        level = keep(next_level(level), "level")
        found.append(level)
        widest = -(-widest // RUN)
    return found


def linked(level: DataFrame, height: int, subroots: DataFrame | None = None) -> DataFrame:
    """Name each node's parent and its place there; a subroot's parent is in the tree over the subroots."""
    node = lambda tree, index, up: F.struct(tree.alias("tree"), F.lit(up).alias("height"), index.alias("index"))
    own = node(F.col("tree"), F.col("index"), height).alias("node")
    none = F.lit(None).cast("binary").alias("subroot")
    inner = level.where("size > 1").select(
        "*", own, node(F.col("tree"), F.expr("index div 8"), height + 1).alias("parent"),
        (F.col("index") % RUN).cast("int").alias("place"), none,
    )
    ends = level.where("size = 1")
    if subroots is None:
        nowhere = F.lit(None).cast(inner.schema["parent"].dataType).alias("parent")
        return inner.union(ends.select("*", own, nowhere, F.lit(0).alias("place"), none))
    links = subroots.select("tree", F.col("index").alias("_at"), F.col("size").alias("_of"))
    above = F.when(F.col("_of") > 1, node(F.lit(TOP).cast("long"), F.expr("_at div 8"), 1)).alias("parent")
    place = (F.col("_at") % RUN).cast("int").alias("place")
    subroot = F.col("hash").alias("subroot")
    return inner.union(ends.join(links, "tree").select(*level.columns, own, above, place, subroot))


def verify(leaves: DataFrame) -> DataFrame:
    """Climb from what was received for every row to the root.

    ``leaves`` has ``doc_id``, ``group``, ``leaf`` (the digest when the manifest
    was made, as hex text) and ``received`` (the digest now).  Returns per row
    ``doc_id, leaf, subroot, root``, ``siblings`` (the digests that prove the
    row, from the bottom up, joined), ``folded_root`` (where ``received``
    leads) and ``verified`` (whether that is the root).
    """
    spark = leaves.sparkSession
    binary = leaves.select("group", "doc_id", F.unhex("leaf").alias("leaf"), F.unhex("received").alias("received"))
    runs = keep(first_runs(order_leaves(binary)), "runs")
    upper = levels_above(runs)
    ends = reduce(DataFrame.union, [
        level.where("size = 1").select("tree", "first", "last", "hash") for level in [runs, *upper]
    ])
    subroots = number_kept_rows(keep(ends.repartitionByRange("first").sortWithinPartitions("first"), "subroots"), "index")
    subroots = subroots.withColumn("size", F.lit(subroots.count()))
    top = levels_above(subroots.withColumn("tree", F.lit(TOP).cast("long")))
    nodes = [linked(level, height, subroots) for height, level in enumerate(upper, 2)]
    nodes += [linked(level, height) for height, level in enumerate(top, 1)]
    starts = linked(runs, 1, subroots).withColumns(
        {"lane": F.expr(f"first div {LANE}"), "siblings": F.lit(b"")}
    )
    if nodes:
        lanes = F.explode(F.expr(f"sequence(first div {LANE}, last div {LANE})")).alias("lane")
        stored = keep(
            reduce(DataFrame.unionByName, nodes).select("node", "parent", "place", "hash", "subroot", "children", lanes),
            "nodes",
        )
        limit = spark.conf.get(ROW_LIMIT)
        spark.conf.set(ROW_LIMIT, -1)
        try:
            climbed = keep(spark.sql(CLIMB, runs=starts, nodes=stored), "climbed")
        finally:
            spark.conf.set(ROW_LIMIT, limit)
    else:
        climbed = starts.selectExpr("inline(leaves)", "hash AS root", "subroot", "siblings")
    text = lambda name: F.lower(F.hex(name)).alias(name)
    return climbed.select(
        "doc_id", text("leaf"), text("subroot"), text("root"),
        F.lower(F.hex(F.concat("beside", "siblings"))).alias("siblings"),
        text("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"),
    )
