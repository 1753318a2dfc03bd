"""Full-text search over post bodies: analysis, single queries as predicates, and query files.

Single queries are Column predicates over each post's analyzed terms, built
once on the driver and evaluated inside the JVM.  Query files become a clause
table, which ``query_match`` joins with the posts' terms.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import text

# Inverse document frequency of a term in a one-post index: 1 + ln(1 / 2).
IDF = 1.0 + math.log(0.5)

# Query-file lines holding any of these characters, or a word starting with
# + - ! or equal to AND OR NOT && ||, use operator syntax and are rejected.
OPERATOR_CHARS = r"[\"*?~^:\[\]{}()/\\]"
OPERATOR_WORD = r"(^|\s)([+\-!]|(AND|OR|NOT|&&|\|\|)(\s|$))"


def posts(activities: DataFrame) -> DataFrame:
    """Searchable posts (non-empty body) with ``terms`` and ``words`` columns."""
    # The word split and the stop-word filter each run inside a generator,
    # so the optimizer cannot copy them into every predicate that reads them.
    return (
        activities.where(F.length("body") > 0)
        .select("*", F.explode(F.array(text.search_words(F.col("body")))).alias("words"))
        .select("*", F.explode(F.array(text.drop_stop_words(F.col("words")))).alias("terms"))
    )


def analyze(spark: SparkSession, value: str, keep_stop_words: bool = False) -> list[str]:
    """Analyze a query string with the same expression as post bodies."""
    expr = text.search_words(F.lit(value)) if keep_stop_words else text.search_terms(F.lit(value))
    return list(spark.range(1).select(expr.alias("t")).first()["t"])


def _literal(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def has_term(terms: Column, term: str) -> Column:
    return F.array_contains(terms, F.lit(term))


def term_frequency(terms: Column, term: str) -> Column:
    return F.size(F.filter(terms, lambda t: t == F.lit(term)))


def all_terms(terms: Column, wanted: list[str]) -> Column:
    if not wanted:
        return F.lit(False)
    return F.forall(_literal(wanted), lambda w: F.array_contains(terms, w))


def boolean_match(terms: Column, must: list[str], should: list[str], must_not: list[str]) -> Column:
    """All ``must`` terms, none of ``must_not``; with no ``must``, at least one ``should``."""
    if not must and not should:
        return F.lit(False)
    cond = all_terms(terms, must) if must else F.exists(_literal(should), lambda w: F.array_contains(terms, w))
    if must_not:
        cond = cond & ~F.exists(_literal(must_not), lambda w: F.array_contains(terms, w))
    return cond


def phrase_match(words: Column, phrase: list[str], slop: int = 0) -> Column:
    """The phrase words appear in order at positions spanning at most ``slop`` extra words."""
    if not phrase:
        return F.lit(False)
    if slop == 0 or len(phrase) == 1:
        joined = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
        return F.contains(joined, F.lit(" " + " ".join(phrase) + " "))
    span = slop + len(phrase) - 1
    last = F.size(words) - 1
    rest = _literal(phrase[1:])

    def chain_end(start: Column) -> Column:
        # Greedy: each next phrase word at its earliest position after the
        # previous one, inside the window; -1 once a word is missing.
        limit = F.least(start + span, last)

        def step(acc: Column, w: Column) -> Column:
            found = F.get(F.filter(F.sequence(acc + 1, limit), lambda j: F.get(words, j) == w), 0)
            return F.when((acc < 0) | (acc + 1 > limit), F.lit(-1)).otherwise(F.coalesce(found, F.lit(-1)))

        return F.aggregate(rest, start, step)

    return F.exists(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
        lambda i: (F.get(words, i) == F.lit(phrase[0])) & (chain_end(i) >= 0),
    )


def wildcard_regex(pattern: str) -> str:
    """Java regex for a wildcard: '*' any run, '?' one character, the rest literal."""
    parts = []
    for ch in pattern:
        if ch == "*":
            parts.append(".*")
        elif ch == "?":
            parts.append(".")
        else:
            parts.append(re.escape(ch))
    return "(?s)^" + "".join(parts) + "$"


def any_term_matches_regex(terms: Column, java_regex: str) -> Column:
    return F.exists(terms, lambda t: t.rlike(java_regex))


def whole_regex(regex: str) -> str:
    return "(?s)^(?:" + regex + ")$"


def check_regex(spark: SparkSession, regex: str) -> None:
    """Raise ValueError when Spark's (Java) regex engine rejects the expression."""
    try:
        # The bare expression too: wrapping it may pair up stray parentheses.
        spark.range(1).select(F.lit("x").rlike(regex), F.lit("x").rlike(whole_regex(regex))).collect()
    except Exception as err:
        raise ValueError(f"invalid regular expression: {regex!r}") from err


def fuzzy_match(terms: Column, word: str, max_edits: int) -> Column:
    """A term within ``max_edits`` insertions, deletions or substitutions of ``word``."""
    return F.exists(terms, lambda t: F.levenshtein(t, F.lit(word), max_edits) >= 0)


def range_match(terms: Column, lower: str, upper: str, inclusive: bool) -> Column:
    lo, hi = F.lit(lower), F.lit(upper)
    if inclusive:
        return F.exists(terms, lambda t: (t >= lo) & (t <= hi))
    return F.exists(terms, lambda t: (t > lo) & (t < hi))


# ---------------------------------------------------------------- query files


def query_line_status(query_lines: DataFrame) -> DataFrame:
    """Classify query-file lines: 'blank', 'rejected' (operator syntax) or 'accepted'."""
    q = F.col("query")
    return query_lines.withColumn(
        "status",
        F.when(F.length(F.trim(q, F.lit(" \t\r\n\f\u000b"))) == 0, F.lit("blank"))
        .when(q.rlike(OPERATOR_CHARS) | q.rlike(OPERATOR_WORD), F.lit("rejected"))
        .otherwise(F.lit("accepted")),
    )


def rejected_queries(query_lines: DataFrame) -> DataFrame:
    """Lines using query operator syntax, with their line number, to report before running."""
    return query_line_status(query_lines).where(F.col("status") == "rejected").select("line_no", "query")


def typed_words(query: Column) -> Column:
    """The words of a query line exactly as typed, split at white space only."""
    return F.filter(F.split(query, r"\s+"), lambda w: F.length(w) > 0)


def clause_table(query_lines: DataFrame, analyze_queries: bool = True) -> DataFrame:
    """Accepted query lines as term clauses: every search term of a line must match.

    With ``analyze_queries=False`` the words are compared as typed, so one with
    a capital letter or a hyphen, or a stop word, matches nothing.
    """
    accepted = query_line_status(query_lines).where(F.col("status") == "accepted")
    terms = text.search_terms if analyze_queries else typed_words
    return accepted.select(
        F.col("line_no").cast("bigint").alias("query_id"),
        F.posexplode(terms(F.col("query"))).alias("clause_id", "value"),
    ).select(
        "query_id",
        F.lit(0).alias("group_id"),
        F.col("clause_id").cast("int").alias("clause_id"),
        F.lit("must").alias("occur"),
        F.lit("term").alias("kind"),
        "value",
        F.lit(None).cast("string").alias("upper"),
        F.lit(None).cast("boolean").alias("inclusive"),
        F.lit(None).cast("int").alias("distance"),
        F.lit(1.0).alias("boost"),
    )


def norm(term_count: Column) -> Column:
    """Length norm of a post with ``term_count`` terms, kept to three significant bits."""
    x = F.lit(1.0) / F.sqrt(F.greatest(term_count, F.lit(1)).cast("double"))
    unit = F.pow(F.lit(2.0), F.floor(F.log2(x)) - 2)
    return F.when(term_count > 0, F.floor(x / unit) * unit).otherwise(F.lit(0.0))
