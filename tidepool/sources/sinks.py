"""Sinks: raw archive lines, tables and text reports."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_lines(df: DataFrame, path: str, column: str = "raw", compression: str = "gzip") -> None:
    """Write one column as text lines, gzipped, so selected lines read back as an archive."""
    df.select(column).write.mode("overwrite").option("compression", compression).text(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a Parquet table, replacing what is there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


GEXF_HEADER = [
    '<?xml version="1.0" encoding="UTF-8"?>',
    '<gexf xmlns="http://www.gexf.net/1.2draft" version="1.2">',
    '  <graph mode="static" defaultedgetype="directed">',
    '    <attributes class="node">',
    '      <attribute id="0" title="userId" type="long"/>',
    '      <attribute id="1" title="screenname" type="string"/>',
    "    </attributes>",
    "    <nodes>",
]
# Characters that an XML 1.0 document can't hold, not even as references.
NOT_IN_XML = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"
GEXF_MIDDLE = ["    </nodes>", "    <edges>"]
GEXF_FOOTER = ["    </edges>", "  </graph>", "</gexf>"]


def write_gexf(vertices: DataFrame, edges: DataFrame, path: str, partitions: int | None = None) -> None:
    """Export a directed graph as one GEXF document written by many tasks.

    ``vertices`` has ``id, name`` and ``edges`` has ``src, dst, weight``.
    Every node and edge becomes one text line; frame lines are tagged with a
    section number, and all lines are range-partitioned and sorted by
    ``(section, key)``, so the part files read in name order form the
    document.  Names are escaped for XML exactly once, here.  Use
    ``partitions=1`` for a single file.
    """
    from pyspark.sql import functions as F

    from tidepool.functions.xml import escape_xml

    spark = vertices.sparkSession
    label = F.coalesce(escape_xml(F.regexp_replace("name", NOT_IN_XML, "")), F.lit(""))
    node_lines = vertices.select(
        F.lit(1).alias("section"),
        F.col("id").alias("k1"),
        F.lit(0).cast("bigint").alias("k2"),
        F.format_string(
            '      <node id="%d" label="%s"><attvalues><attvalue for="0" value="%d"/>'
            '<attvalue for="1" value="%s"/></attvalues></node>',
            F.col("id"), label, F.col("id"), label,
        ).alias("line"),
    )
    edge_lines = edges.select(
        F.lit(3).alias("section"),
        F.col("src").alias("k1"),
        F.col("dst").alias("k2"),
        F.format_string(
            '      <edge id="%d-%d" source="%d" target="%d" label="mentions" weight="%d"/>',
            F.col("src"), F.col("dst"), F.col("src"), F.col("dst"), F.col("weight"),
        ).alias("line"),
    )
    frame = [(0, i, line) for i, line in enumerate(GEXF_HEADER)]
    frame += [(2, i, line) for i, line in enumerate(GEXF_MIDDLE)]
    frame += [(4, i, line) for i, line in enumerate(GEXF_FOOTER)]
    frame_lines = spark.createDataFrame(frame, "section int, k1 bigint, line string").select(
        "section", "k1", F.lit(0).cast("bigint").alias("k2"), "line"
    )
    lines = node_lines.unionByName(edge_lines).unionByName(frame_lines)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        lines.repartitionByRange(n, "section", "k1", "k2")
        .sortWithinPartitions("section", "k1", "k2")
        .select("line")
        .write.mode("overwrite")
        .option("encoding", "UTF-8")
        .text(path)
    )
