"""One up-to-date record of every post that an archive shows.

A share carries the shared post under ``object``, so originals that were never
delivered themselves are still known from their shares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions import fields


def _record(at: str, archived: bool) -> Column:
    """The post whose fields start with ``at``; of two records, the greater one is the more recent."""
    return F.struct(
        "line_id",
        F.lit(archived).alias("archived"),
        F.col(f"{at}id").alias("id"),
        F.substring_index(F.col(f"{at}actor.id"), ":", -1).try_cast("bigint").alias("actor_id"),
        fields.utc_instant(f"{at}postedTime").alias("posted_time"),
        F.col(f"{at}body").alias("body"),
        F.col(f"{at}retweetCount").alias("retweet_count"),
    )


def post_catalog(activities: DataFrame) -> DataFrame:
    """One row per post id: the values of the last line that shows the post, ``archived`` and ``shares``.

    ``archived`` tells whether the post was delivered itself, ``shares`` counts
    the activities that share it.  Where a post shares itself, its own values
    hold.  Each task first reduces its own lines, so a post that is shared over
    and over costs one record a task.
    """
    held = F.when(fields.is_share() & F.col("object.id").isNotNull(), _record("object.", False))
    shown = activities.select(F.explode(F.array_compact(F.array(_record("", True), held))).alias("post"))
    latest = shown.groupBy("post.id").agg(
        F.max("post").alias("latest"),
        F.bool_or("post.archived").alias("archived"),
        F.count_if(~F.col("post.archived")).alias("shares"),
    )
    values = [f"latest.{name}" for name in ("line_id", "actor_id", "posted_time", "body", "retweet_count")]
    return latest.select("id", *values, "archived", "shares")
