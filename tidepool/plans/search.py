"""Search queries: terms, single-query matches, query files, scores and the search job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.fields import rule_tags
from tidepool.operators import query_match
from tidepool.operators import search as ops
from tidepool.operators.tokens import positioned
from tidepool.plans.tables import activities, archive_lines, query_lines


def _posts(spark: SparkSession, tables: str) -> DataFrame:
    return ops.posts(activities(spark, tables))


def search_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Search terms of every post: lowercased words without stop words, with positions."""
    return positioned(_posts(spark, tables), "terms", "term")


def match_term(spark: SparkSession, tables: str, term: str = "storm") -> DataFrame:
    """Posts containing the analyzed term(s), with the first term's frequency."""
    wanted = ops.analyze(spark, term)
    posts = _posts(spark, tables)
    if not wanted:
        return posts.where(F.lit(False)).select("line_id", F.lit(0).cast("bigint").alias("tf"))
    return posts.where(ops.all_terms(F.col("terms"), wanted)).select(
        "line_id", ops.term_frequency(F.col("terms"), wanted[0]).cast("bigint").alias("tf")
    )


def match_boolean(
    spark: SparkSession,
    tables: str,
    must: tuple[str, ...] = ("storm",),
    should: tuple[str, ...] = (),
    must_not: tuple[str, ...] = ("rt",),
) -> DataFrame:
    """Posts with every must term, no must_not term, and (without must) some should term."""

    def terms_of(values) -> list[str]:
        return [t for v in values for t in ops.analyze(spark, v)]

    cond = ops.boolean_match(F.col("terms"), terms_of(must), terms_of(should), terms_of(must_not))
    return _posts(spark, tables).where(cond).select("line_id")


def match_phrase(spark: SparkSession, tables: str, phrase: str = "stay safe") -> DataFrame:
    """Posts whose words contain the phrase words consecutively."""
    words = ops.analyze(spark, phrase, keep_stop_words=True)
    return _posts(spark, tables).where(ops.phrase_match(F.col("words"), words)).select("line_id")


def match_proximity(spark: SparkSession, tables: str, phrase: str = "road closed", slop: int = 2) -> DataFrame:
    """Posts with the phrase words in order, at most ``slop`` extra words apart in total."""
    words = ops.analyze(spark, phrase, keep_stop_words=True)
    return _posts(spark, tables).where(ops.phrase_match(F.col("words"), words, slop)).select("line_id")


def match_wildcard(spark: SparkSession, tables: str, pattern: str = "stor*") -> DataFrame:
    """Posts with a term matching a wildcard ('*' any run, '?' one character)."""
    regex = ops.wildcard_regex(pattern.lower())
    return _posts(spark, tables).where(ops.any_term_matches_regex(F.col("terms"), regex)).select("line_id")


def match_regex(spark: SparkSession, tables: str, regex: str = "storms?") -> DataFrame:
    """Posts with a term wholly matching a regular expression (checked before running)."""
    ops.check_regex(spark, regex)
    return _posts(spark, tables).where(
        ops.any_term_matches_regex(F.col("terms"), ops.whole_regex(regex))
    ).select("line_id")


def match_fuzzy(spark: SparkSession, tables: str, word: str = "storm", max_edits: int = 2) -> DataFrame:
    """Posts with a term within ``max_edits`` (at most 2) edits of ``word``."""
    edits = min(max_edits, 2)
    return _posts(spark, tables).where(ops.fuzzy_match(F.col("terms"), word.lower(), edits)).select("line_id")


def match_range(
    spark: SparkSession, tables: str, lower: str = "f", upper: str = "g", inclusive: bool = True
) -> DataFrame:
    """Posts with a term inside a lexicographic range (code point order)."""
    cond = ops.range_match(F.col("terms"), lower.lower(), upper.lower(), inclusive)
    return _posts(spark, tables).where(cond).select("line_id")


def match_all(spark: SparkSession, tables: str, field: str = "content") -> DataFrame:
    """All posts with text for the 'content' field (or '*:*'); none for other fields."""
    return _posts(spark, tables).where(F.lit(field in ("content", "*:*"))).select("line_id")


def query_clause_table(spark: SparkSession, tables: str) -> DataFrame:
    """Query-file lines as term clauses; blank and operator-syntax lines are left out."""
    return ops.clause_table(query_lines(spark, tables))


def rejected_query_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Query-file lines rejected for operator syntax, with their line numbers."""
    return ops.rejected_queries(query_lines(spark, tables))


def match_query_table(spark: SparkSession, tables: str) -> DataFrame:
    """Every (post, query) pair where the query of the query file matches the post."""
    clauses = ops.clause_table(query_lines(spark, tables))
    return query_match.match_clauses(_posts(spark, tables), clauses)


def relevance_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Relevance of each matching post for each query, computed on the post alone."""
    clauses = ops.clause_table(query_lines(spark, tables))
    return query_match.relevance(_posts(spark, tables), clauses)


def total_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Each post's relevance summed over all queries, and how many queries scored it."""
    clauses = ops.clause_table(query_lines(spark, tables))
    return query_match.total_scores(_posts(spark, tables), clauses)


def scored_search(spark: SparkSession, tables: str, threshold: float = 0.0) -> DataFrame:
    """Posts whose summed relevance exceeds ``threshold``, with their raw lines."""
    clauses = ops.clause_table(query_lines(spark, tables))
    scored = query_match.total_scores(_posts(spark, tables), clauses).where(F.col("total_score") > threshold)
    return archive_lines(spark, tables).join(scored, "line_id").select("line_id", "total_score", "raw")


def search_job(spark: SparkSession, tables: str) -> DataFrame:
    """Archive lines of posts matching at least one accepted line of the query file."""
    posts = _posts(spark, tables)
    clauses = ops.clause_table(query_lines(spark, tables))
    return query_match.matching_lines(archive_lines(spark, tables), posts, clauses)


def query_hit_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per accepted query line: matching posts and distinct matching post ids."""
    lines = ops.query_line_status(query_lines(spark, tables)).where(F.col("status") == "accepted")
    posts = _posts(spark, tables)
    matches = query_match.match_clauses(posts, ops.clause_table(query_lines(spark, tables)), keep=["id"])
    counts = matches.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("id").alias("distinct_ids")
    )
    return (
        lines.join(counts, lines.line_no.cast("bigint") == counts.query_id, "left")
        .select(
            "line_no",
            "query",
            F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"),
            F.coalesce("distinct_ids", F.lit(0)).cast("bigint").alias("distinct_ids"),
        )
    )


def search_hits_by_rule(spark: SparkSession, tables: str) -> DataFrame:
    """How many search results fall under each rule tag (NULL tag its own group)."""
    posts = _posts(spark, tables).withColumn("tags", F.array_distinct(rule_tags("gnip")))
    clauses = ops.clause_table(query_lines(spark, tables))
    return (
        query_match.select_matching(posts, clauses, keep=["tags"])
        .select(F.explode("tags").alias("tag"))
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def rule_keywords(spark: SparkSession, tables: str) -> DataFrame:
    """Terms more frequent under a rule tag than overall, scored by how far they set its posts apart."""
    # A null tag stands for all posts and a null term for a whole post, so one
    # count gives the pairs, both margins and the total.
    everything = F.array(F.lit(None).cast("string"))
    tags = F.array_distinct(F.filter(rule_tags("gnip"), lambda t: t.isNotNull()))
    pairs = (
        _posts(spark, tables)
        .select(F.concat(everything, tags).alias("tags"), F.concat(everything, F.array_distinct("terms")).alias("terms"))
        .select(F.explode("tags").alias("tag"), "terms")
        .select("tag", F.explode("terms").alias("term"))
    )
    counts = pairs.groupBy("tag", "term").agg(F.count(F.lit(1)).alias("posts")).checkpoint(eager=True)
    whole = counts.where(F.col("tag").isNull() & F.col("term").isNull()).first()
    exact = lambda n: n.cast("decimal(19,0)")
    total = exact(F.lit(whole["posts"] if whole else 0))
    both = exact(F.col("posts")) * total
    expected = exact(F.col("_tagged")) * exact(F.col("_using"))
    return (
        counts.join(counts.where(F.col("term").isNull()).select("tag", F.col("posts").alias("_tagged")), "tag")
        .join(counts.where(F.col("tag").isNull()).select("term", F.col("posts").alias("_using")), "term")
        .where(both > expected)
        .select("tag", "term", "posts", (F.col("posts") * F.log(both.cast("double") / expected.cast("double"))).alias("score"))
    )
