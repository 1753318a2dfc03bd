"""Archive analytics: counts per rule, language, hour, author, client, host and media type.

Every query is one pass over the parsed activities followed by grouped
aggregations.  Counts combine partially inside each task before the shuffle,
so a hot key (a tag holding a third of all matches, an account posting a
tenth of all lines) costs one shuffled row per task.  Distinct counts are
computed as a de-duplication on ``(key, value)`` followed by a count, which
also pre-aggregates before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions import fields
from tidepool.plans.tables import activities


def _count(name: str = "posts"):
    return F.count(F.lit(1)).alias(name)


def rule_language_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Activities per (rule tag, language); each tag counted once per activity."""
    return (
        activities(spark, tables)
        .select(
            F.explode(F.array_distinct(fields.rule_tags("gnip"))).alias("tag"),
            fields.language("gnip").alias("lang"),
        )
        .groupBy("tag", "lang")
        .agg(_count())
    )


def hourly_rule_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rule matches per tag and UTC hour of posting (NULL hour when the time is unknown)."""
    return (
        activities(spark, tables)
        .select(
            F.explode(fields.rule_tags("gnip")).alias("tag"),
            F.date_trunc("hour", fields.utc_instant("postedTime")).alias("hour"),
        )
        .groupBy("tag", "hour")
        .agg(_count("n"))
    )


def author_activity_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per author: posts, shares, first and last posting time."""
    acts = activities(spark, tables).select(
        fields.numeric_id(F.col("actor.id")).alias("user_id"),
        fields.is_share("verb").alias("share"),
        fields.utc_instant("postedTime").alias("t"),
    )
    return (
        acts.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            _count(),
            F.count(F.when(F.col("share"), 1)).alias("shares"),
            F.min("t").alias("first_post"),
            F.max("t").alias("last_post"),
        )
    )


def retweet_counts_by_original(spark: SparkSession, tables: str) -> DataFrame:
    """Per shared original: shares, distinct sharers and the highest retweet count seen."""
    shares = (
        activities(spark, tables)
        .where(fields.is_share("verb"))
        .select(
            fields.numeric_id(F.col("object.id")).alias("retweeted_status_id"),
            fields.numeric_id(F.col("actor.id")).alias("user_id"),
            F.col("retweetCount").alias("retweet_count"),
        )
        .where(F.col("retweeted_status_id").isNotNull())
    )
    per_user = shares.groupBy("retweeted_status_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("retweet_count").alias("m")
    )
    return per_user.groupBy("retweeted_status_id").agg(
        F.sum("n").alias("shares"),
        F.count("user_id").alias("sharers"),
        F.max("m").alias("max_retweet_count"),
    )


def distinct_authors_per_rule(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct authors and distinct activity ids behind each rule tag.

    Both distinct counts come from one aggregation over one parse; Spark
    de-duplicates ``(tag, value)`` pairs inside each task before the shuffle.
    """
    return (
        activities(spark, tables)
        .select(
            F.explode(F.array_distinct(fields.rule_tags("gnip"))).alias("tag"),
            fields.numeric_id(F.col("actor.id")).alias("user_id"),
            "id",
        )
        .groupBy("tag")
        .agg(F.count_distinct("user_id").alias("authors"), F.count_distinct("id").alias("posts"))
    )


def counted_values(values: Column) -> Column:
    """An array's distinct values, each as ``(value, n)`` with its number of uses."""
    values = F.coalesce(values, F.array().cast("array<string>"))
    uses = lambda value: F.size(F.filter(values, lambda x: x.eqNullSafe(value)))
    return F.transform(F.array_distinct(values), lambda v: F.struct(v.alias("value"), uses(v).alias("n")))


def uses_and_posts(posts: DataFrame, values: Column, name: str, uses: str) -> DataFrame:
    """Per value: its uses, and the activities that use it.

    Repeats within an activity are counted in its own array, so the only
    shuffle moves one partial sum per value and task.
    """
    return (
        posts.select(F.explode(counted_values(values)).alias("v"))
        .groupBy(F.col("v.value").alias(name))
        .agg(F.sum("v.n").alias(uses), _count())
    )


def media_type_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Media attachments per type and the activities carrying that type."""
    return uses_and_posts(activities(spark, tables), F.col("twitter_entities.media.type"), "type", "items")


def top_hashtags(spark: SparkSession, tables: str, k: int = 50) -> DataFrame:
    """The ``k`` most used hashtags (lowercased), with uses and posts."""
    tags = F.transform("twitter_entities.hashtags.text", fields.lower_hashtag)
    counts = uses_and_posts(activities(spark, tables), tags, "hashtag", "uses").where(F.col("hashtag").isNotNull())
    top = counts.orderBy(F.desc("uses"), F.asc("hashtag")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("uses"), F.asc("hashtag"))).cast("int").alias("rank"),
        "hashtag",
        "uses",
        "posts",
    )


def pairs_within_posts(posts: DataFrame, values: Column, first: str, second: str) -> DataFrame:
    """Unordered pairs of different values of one post, and how many posts hold both.

    A post's values are sorted, and each is paired with those after it, so the
    pairs come from within posts and no two posts are ever joined.
    """
    held = F.array_sort(F.array_distinct(F.filter(values, lambda v: v.isNotNull())))
    heads = posts.select(held.alias("held")).select("held", F.posexplode("held").alias("at", first))
    later = F.slice("held", F.col("at") + 2, F.size("held"))
    return heads.select(first, F.explode(later).alias(second)).groupBy(first, second).agg(_count())


def hashtag_cooccurrence(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of hashtags (lowercased) used in the same post, for topic maps."""
    tags = F.transform("twitter_entities.hashtags.text", fields.lower_hashtag)
    return pairs_within_posts(activities(spark, tables), tags, "hashtag_a", "hashtag_b")


def rule_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of rule tags that match the same activities, to find redundant rules."""
    return pairs_within_posts(activities(spark, tables), fields.rule_tags("gnip"), "tag_a", "tag_b")


def hashtag_counts_by_rule(spark: SparkSession, tables: str) -> DataFrame:
    """Posts per (rule tag, hashtag) pair, each counted once per activity."""
    acts = activities(spark, tables).select(
        F.array_distinct(F.filter(fields.rule_tags("gnip"), lambda t: t.isNotNull())).alias("tags"),
        F.array_distinct(
            F.filter(
                F.transform(F.coalesce(F.col("twitter_entities.hashtags.text"), F.array()), fields.lower_hashtag),
                lambda h: h.isNotNull(),
            )
        ).alias("hashtags"),
    )
    return (
        acts.where((F.size("tags") > 0) & (F.size("hashtags") > 0))
        .select(F.explode("tags").alias("tag"), "hashtags")
        .select("tag", F.explode("hashtags").alias("hashtag"))
        .groupBy("tag", "hashtag")
        .agg(_count())
    )


def url_domain_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Links and linking activities per web host (links and media, expanded URLs)."""
    urls = F.concat(
        F.coalesce(F.col("twitter_entities.urls.expanded_url"), F.array()),
        F.coalesce(F.col("twitter_entities.media.expanded_url"), F.array()),
    )
    hosts = F.transform(urls, fields.url_host)
    return uses_and_posts(activities(spark, tables), hosts, "host", "links").where(F.col("host").isNotNull())


def source_client_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Posts and shares per posting client (NULL client its own group)."""
    return (
        activities(spark, tables)
        .select(F.col("generator.displayName").alias("source"), fields.is_share("verb").alias("share"))
        .groupBy("source")
        .agg(_count(), F.count(F.when(F.col("share"), 1)).alias("shares"))
    )
