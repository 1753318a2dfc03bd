"""Removal of withdrawn posts, also where shares hold a copy of them.

A share carries the shared post under ``object``, which may itself be a share.
The archive's schema reads one such level; deeper ones are read from the line's
text, only for lines that hold a post at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators import ingest


def deeper_ids(text: Column) -> Column:
    """Ids of all posts held below the ``object`` of the post in ``text``, to any depth."""
    none = F.array().cast("array<string>")
    start = F.struct(F.get_json_object(text, "$.object.object").alias("post"), none.alias("ids"))

    def descend(state: Column, _: Column) -> Column:
        ids = F.concat(state["ids"], F.array(F.get_json_object(state["post"], "$.id")))
        return F.struct(F.get_json_object(state["post"], "$.object").alias("post"), ids.alias("ids"))

    # Each level opens a brace, so their number bounds the depth.
    levels = F.sequence(F.lit(1), F.regexp_count(text, F.lit(r"\{")))
    found = F.aggregate(levels, start, descend, lambda state: state["ids"])
    return F.when(start["post"].isNotNull(), found).otherwise(none)


def held_ids(lines: DataFrame) -> DataFrame:
    """``line_id`` and ``id`` of every activity and of every post that it holds."""
    deeper = F.when(F.col("object").isNotNull(), deeper_ids(F.col("raw")))
    own = F.array("id", "object.id")
    ids = F.concat(own, F.coalesce(deeper, F.array().cast("array<string>")))
    return ingest.parse_activities(lines).select("line_id", F.explode(F.array_distinct(F.array_compact(ids))).alias("id"))


def withdrawn_ids(keys: DataFrame) -> DataFrame:
    return keys.select(F.col("key").alias("id")).where(F.col("id").isNotNull()).distinct()


def withdrawn_lines(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """``line_id`` and ``id`` wherever an activity is or holds a post with an id among ``keys``, compared exactly."""
    return held_ids(lines).join(withdrawn_ids(keys), "id").select("line_id", "id")


def remaining_lines(lines: DataFrame, found: DataFrame) -> DataFrame:
    """``line_id`` and ``raw`` of the activities that aren't among the ``found`` lines."""
    activities = ingest.parse_activities(lines).select("line_id", "raw")
    return activities.join(found.select("line_id"), "line_id", "left_anti")


def removal_counts(found: DataFrame, keys: DataFrame) -> DataFrame:
    """How many lines each withdrawn id removed, 0 included: ``id, removed``."""
    counts = found.groupBy("id").agg(F.count(F.lit(1)).alias("lines"))
    return withdrawn_ids(keys).join(counts, "id", "left").select("id", F.coalesce("lines", F.lit(0)).alias("removed"))
