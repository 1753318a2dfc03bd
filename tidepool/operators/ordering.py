"""Distributed global ranking.

A window ordered over a whole table runs in one task.  Instead, the distinct
keys are range-partitioned, each partition's row total is counted (one small
row per partition), and each key's rank is its partition's offset plus the
rows of smaller keys inside the partition.  Only one number per partition
reaches the driver, however large the table.

Ranks are computed over distinct keys with their row counts, so a key
repeated on a third of all rows is one row when ranking; the ranks then
join back to the rows, a join whose skewed side adaptive execution splits.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_by(
    df: DataFrame, key: str, rank_col: str = "rank", partitions: int | None = None, unique: bool = False
) -> DataFrame:
    """Add ``rank_col`` = 1 + the number of rows with a smaller ``key`` (ties share a rank).

    Rows with a NULL key must be removed first.  With ``unique`` the caller
    promises one row per key, which skips counting and joining back.  The
    range-partitioned keys are checkpointed, so offsets and ranks are
    computed from the same rows; give this the narrow columns to rank.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if unique:
        counted = df.withColumn("_n", F.lit(1).cast("long"))
    else:
        # Counting keys and joining ranks back both read the rows; materialize
        # them once so the plan above (a parse of the archive) runs once.
        df = df.checkpoint(eager=True)
        counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    ranged = (
        counted.repartitionByRange(n, key)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    sizes = {r["_part"]: r["n"] for r in ranged.groupBy("_part").agg(F.sum("_n").alias("n")).collect()}
    parts = sorted(sizes)
    offsets = dict(zip(parts, accumulate([0] + [sizes[p] for p in parts[:-1]])))
    spark = df.sparkSession
    offset_table = spark.createDataFrame([(p, offsets[p]) for p in parts], "_part int, _offset long")
    before = Window.partitionBy("_part").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    ranked = ranged.join(F.broadcast(offset_table), "_part").withColumn(
        rank_col, (F.col("_offset") + F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1).cast("bigint")
    )
    if unique:
        return ranked.drop("_part", "_offset", "_n")
    return df.join(ranked.select(key, rank_col), key).select(*df.columns, rank_col)
