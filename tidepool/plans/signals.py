"""Signals in the archive: words that suddenly become frequent, and accounts that act together."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions import fields
from tidepool.operators import search
from tidepool.plans.tables import activities

HOUR = 3600
HOURS_BEFORE = 24


def trending_terms(spark: SparkSession, tables: str, factor: float = 3, min_posts: int = 5) -> DataFrame:
    """Terms used by more than ``factor`` times as many posts in an hour as the 24 hours before it suggest.

    Each activity counts once, as last delivered, in the UTC hour in which it
    was posted.  ``expected`` is the hour's number of posts times the term's
    share of posts in the 24 hours before, with one added to both counts.
    """
    hour = F.floor(F.unix_seconds(fields.utc_instant("postedTime")) / HOUR)
    delivered = activities(spark, tables).groupBy("id").agg(F.max(F.struct("line_id", "body", hour.alias("hour"))).alias("last"))
    posts = search.posts(delivered.select("last.body", "last.hour").where(F.col("hour").isNotNull()))
    # A null term stands for the whole post, so one count gives terms and totals.
    marked = F.concat(F.array(F.lit(None).cast("string")), F.array_distinct("terms"))
    counts = posts.select("hour", F.explode(marked).alias("term")).groupBy("hour", "term").agg(F.count(F.lit(1)).alias("posts"))
    day_before = Window.partitionBy("term").orderBy("hour").rangeBetween(-HOURS_BEFORE, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("posts").over(day_before), F.lit(0))).checkpoint()

    totals = counts.where(F.col("term").isNull()).select("hour", F.col("posts").alias("all"), F.col("before").alias("all_before"))
    found = counts.where(F.col("term").isNotNull() & (F.col("posts") >= min_posts)).join(totals, "hour")
    # The comparison multiplies whole numbers, so nothing is rounded.
    times, parts = Decimal(str(factor)).as_integer_ratio()
    whole = lambda number: number.cast("decimal(19,0)")
    seen = whole(F.col("posts") * parts) * whole(F.col("all_before") + 1)
    usual = whole(F.col("all") * times) * whole(F.col("before") + 1)
    return found.where(seen > usual).select(
        F.timestamp_seconds(F.col("hour") * HOUR).alias("hour"),
        "term",
        "posts",
        (F.col("all") * (F.col("before") + 1.0) / (F.col("all_before") + 1)).alias("expected"),
    )


def coordinated_sharing(spark: SparkSession, tables: str, window: float = 30) -> DataFrame:
    """Pairs of users who shared the same posts at most ``window`` seconds apart, with the number of such posts."""
    width = round(window * 1_000_000)
    shares = (
        activities(spark, tables)
        .where(fields.is_share("verb"))
        .select(
            fields.numeric_id("object.id").alias("post"),
            fields.numeric_id("actor.id").alias("user"),
            F.unix_micros(fields.utc_instant("postedTime")).alias("at"),
        )
        .dropna()
        .distinct()
        .withColumn("slot", F.floor(F.col("at") / (width + 1)))
        .checkpoint()
    )
    # A slot is as long as the window, so the later share is in the same slot or the next.
    earlier = shares.select("post", "user", "at", F.explode(F.array("slot", F.col("slot") + 1)).alias("slot"))
    later = shares.select("post", "slot", F.col("user").alias("other"), F.col("at").alias("other_at"))
    together = earlier.join(later, ["post", "slot"]).where(
        (F.col("user") != F.col("other")) & (F.col("other_at") - F.col("at")).between(0, width)
    )
    pairs = together.select(F.least("user", "other").alias("user_a"), F.greatest("user", "other").alias("user_b"), "post")
    return pairs.distinct().groupBy("user_a", "user_b").agg(F.count(F.lit(1)).alias("posts"))
