"""Shared helpers: tables kept between steps, files in the shared folder, row numbers."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.session import work_dir

# Rows that one numbering group holds on average, whatever the table's size.
GROUP_ROWS = 50_000
# A table of at most so many files has its list of files sent to every executor.
LISTED_FILES = 100_000
# Rows handed to a Python worker at once.  Texts run to megabytes, so Spark's
# default of 10,000 rows could fill the memory beside an executor's heap.
BATCH_ROWS = 1_000
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Let the session's Python functions take at most ``BATCH_ROWS`` rows and about ``BATCH_BYTES`` at once."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
        spark.conf.set(name, BATCH_ROWS)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", f"{BATCH_BYTES}b")


def fix_partitions(spark: SparkSession) -> None:
    """Let files be split alike in every later read, also after executors come or go."""
    name = "spark.sql.files.minPartitionNum"
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, spark.sparkContext.defaultParallelism)


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the cluster's shared folder that nothing else uses."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    Later steps then read only the columns they need, and a lost executor
    costs a re-read instead of a recomputation.
    """
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_path(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared path, usable in tasks, and the path within it."""
    return fs.FileSystem.from_uri(uri.removeprefix("file:") if uri.startswith("file:/") else uri)


def number_rows(df: DataFrame, order: list[str], within: list[str], rows: int, name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... in every group of equal ``within`` values, without gaps.

    Each group is dealt by a hash of the ``order`` columns into so many parts
    that a part keeps about the same size however large the table or the group
    is; a part's numbers start where the parts before it end.  ``rows`` is the
    table's row count.  ``df`` is read twice and must give the same rows both
    times, as a kept table does.
    """
    parts = max(1, -(-rows // GROUP_ROWS))
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    keys = [*within, "_part"]
    before = Window.partitionBy(*within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(*keys, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    numbered = dealt.withColumn("_row", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return (
        numbered.join(starts, keys)
        .withColumn(name, (F.col("_start") + F.col("_row") - 1).cast("long"))
        .select(*df.columns, name)
    )


def number_kept_rows(kept: DataFrame, name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... over all rows of a table that ``keep`` returned, without gaps.

    A row's number is its place in its file plus the rows of the files before
    it, so no row has to move to get one.
    """
    placed = kept.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    starts = sizes.select("_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    if len(kept.inputFiles()) <= LISTED_FILES:
        starts = F.broadcast(starts)
    return placed.join(starts, "_file").select(*kept.columns, (F.col("_start") + F.col("_row")).alias(name))
