"""Query files of any size, matched with posts by joins on terms.

A clause table has ``query_id, group_id, clause_id, occur ('must' or
'must_not'), kind ('term', 'phrase', 'wildcard', 'regex', 'fuzzy', 'range',
'all'), value, upper, inclusive, distance, boost``, one row per
``(query_id, group_id, clause_id)``.  A query matches when any of its groups
does; a group matches when all its must clauses hold and none of its must_not
clauses; a group without must clauses matches nothing.

Patterns, fuzzy words and ranges are first compared with the distinct terms of
all posts, so every clause ends up as terms to look up, and phrases as words
with their places.  One join with the posts' terms then serves all kinds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidepool.functions import text
from tidepool.operators.search import IDF, norm

CLAUSE_SCHEMA = (
    "query_id bigint, group_id int, clause_id int, occur string, kind string, value string, "
    "upper string, inclusive boolean, distance int, boost double"
)
KINDS = {"term", "phrase", "wildcard", "regex", "fuzzy", "range", "all"}
EXPANDED_KINDS = {"wildcard", "regex", "fuzzy", "range"}

# Names of the match-everything query.
EVERYTHING = ["", "content", "*:*"]
MOST_EDITS = 2
# Two words within two edits still are after cutting both to so many characters.
FUZZY_PREFIX = 7
# Characters at the start of a pattern that a matching term must share.
PATTERN_PREFIX = 3
# Parts into which the terms are dealt when many of them meet the same patterns.
PATTERN_SLOTS = 64

CLAUSE = ["query_id", "group_id", "clause_id"]
WEIGHTS = ["occur", "kind", "boost", "required", "positive", "weight_sq"]
LOOKUP = ["field", "token", "place", "size", "slop"]


# ------------------------------------------------ clauses that stand for many terms


def vocabulary(searchable: DataFrame) -> DataFrame:
    """The distinct terms of all posts, in ranges: ``term, part``."""
    terms = searchable.select(F.explode("terms").alias("term")).distinct()
    return terms.repartitionByRange("term").withColumn("part", F.spark_partition_id()).checkpoint(eager=True)


def wildcard_pattern(value: Column) -> Column:
    """A regular expression for a wildcard: ``*`` any run, ``?`` one character, the rest literal."""
    quoted = value
    for sign, meaning in (("\\", r"\\"), ("*", ".*"), ("?", ".")):
        quoted = F.replace(quoted, F.lit(sign), F.lit(rf"\E{meaning}\Q"))
    return F.concat(F.lit(r"\Q"), quoted, F.lit(r"\E"))


def whole(pattern: Column) -> Column:
    return F.concat(F.lit("(?s)^(?:"), pattern, F.lit(")$"))


def required_start(clause_kind: Column, value: Column) -> Column:
    """Characters that every term matching a pattern starts with, possibly none."""
    in_wildcard = F.regexp_extract(value, r"^[^*?\\]*", 0)
    in_regex = F.when(F.contains(value, F.lit("|")), "").otherwise(
        F.regexp_extract(value, r"^[\p{L}\p{Nd}_]*(?![?*{])", 0)
    )
    return F.substring(F.when(clause_kind == "wildcard", in_wildcard).otherwise(in_regex), 1, PATTERN_PREFIX)


def check_patterns(clauses: DataFrame) -> None:
    """Raise ValueError when the table holds a regular expression that can't be compiled."""
    values = clauses.where("kind = 'regex'").select("value")
    try:
        # The bare expression too: wrapping it may pair up stray parentheses.
        values.where(F.rlike(F.lit("x"), F.col("value")) | F.rlike(F.lit("x"), whole(F.col("value")))).count()
    except Exception as err:
        raise ValueError("invalid regular expression in the clause table") from err


def pattern_terms(clauses: DataFrame, terms: DataFrame) -> DataFrame:
    """``clause columns, term`` for wildcards and regular expressions.

    A pattern meets only terms that start as it does.  Those that may start
    with anything meet all terms, which are dealt to slots for that.
    """
    value = F.when(F.col("kind") == "wildcard", F.lower("value")).otherwise(F.col("value"))
    pattern = F.when(F.col("kind") == "wildcard", wildcard_pattern(value)).otherwise(value)
    slots = F.explode(F.sequence(F.lit(0), F.lit(PATTERN_SLOTS - 1))).alias("slot")
    patterns = clauses.where("kind IN ('wildcard', 'regex')").select(
        *CLAUSE, required_start(F.col("kind"), value).alias("start"), whole(pattern).alias("pattern"), slots
    )
    starts = F.array_distinct(F.transform(F.sequence(F.lit(0), F.lit(PATTERN_PREFIX)), lambda n: F.substring("term", F.lit(1), n)))
    dealt = terms.select(
        "term", F.pmod(F.xxhash64("term"), F.lit(PATTERN_SLOTS)).cast("int").alias("slot"), F.explode(starts).alias("start")
    )
    return dealt.join(patterns, ["slot", "start"]).where(F.rlike("term", F.col("pattern"))).select(*CLAUSE, "term")


def without_characters(word: Column, most: int) -> Column:
    """``word`` cut to its first characters, and all that is left of it after deleting up to ``most`` of them."""

    def one_less(piece: Column) -> Column:
        places = F.filter(F.sequence(F.lit(0), F.length(piece)), lambda at: at > 0)
        return F.transform(
            places, lambda at: F.concat(F.substring(piece, F.lit(1), at - 1), F.substring(piece, at + 1, F.lit(FUZZY_PREFIX)))
        )

    found = layer = F.array(F.substring(word, 1, FUZZY_PREFIX))
    for _ in range(most):
        layer = F.array_distinct(F.flatten(F.transform(layer, one_less)))
        found = F.concat(found, layer)
    return F.array_distinct(found)


def fuzzy_terms(clauses: DataFrame, terms: DataFrame) -> DataFrame:
    """``clause columns, term`` for fuzzy words: words within two edits share what is left after two deletions."""
    edits = F.least(F.coalesce("distance", F.lit(MOST_EDITS)), F.lit(MOST_EDITS)).alias("edits")
    words = clauses.where("kind = 'fuzzy'").select(*CLAUSE, F.lower("value").alias("word"), edits)
    keyed = lambda rows, name: rows.select("*", F.explode(without_characters(F.col(name), MOST_EDITS)).alias("left"))
    near = keyed(words, "word").join(keyed(terms.select("term"), "term"), "left")
    return near.where(F.levenshtein("word", "term") <= F.col("edits")).select(*CLAUSE, "term").distinct()


def range_terms(clauses: DataFrame, terms: DataFrame) -> DataFrame:
    """``clause columns, term`` for ranges, which meet only the parts of the vocabulary that they reach into."""
    bounds = terms.groupBy("part").agg(F.min("term").alias("first"), F.max("term").alias("last")).collect()
    parts = F.array(*[F.struct(*[F.lit(row[name]).alias(name) for name in ("part", "first", "last")]) for row in bounds])
    lower, upper = F.lower("value"), F.coalesce(F.lower("upper"), F.lit(""))
    ranges = clauses.where("kind = 'range'").select(
        *CLAUSE, lower.alias("lower"), upper.alias("upper"), F.coalesce("inclusive", F.lit(True)).alias("inclusive")
    )
    if not bounds:
        return ranges.select(*CLAUSE, F.col("lower").alias("term")).limit(0)
    reached = F.filter(parts, lambda part: (part["first"] <= F.col("upper")) & (part["last"] >= F.col("lower")))
    inside = F.when(F.col("inclusive"), F.col("term").between(F.col("lower"), F.col("upper"))).otherwise(
        (F.col("term") > F.col("lower")) & (F.col("term") < F.col("upper"))
    )
    return ranges.select("*", F.explode(reached["part"]).alias("part")).join(terms, "part").where(inside).select(*CLAUSE, "term")


# -------------------------------------------------------------------- matching


def weighted(clauses: DataFrame) -> DataFrame:
    """Clauses with what scoring and matching need to know about their group and query."""
    group, query = Window.partitionBy("query_id", "group_id"), Window.partitionBy("query_id")
    positive, boost = F.col("occur") != "must_not", F.coalesce("boost", F.lit(1.0))
    return clauses.withColumns({
        "boost": boost,
        "required": F.count(F.when(F.col("occur") == "must", 1)).over(group),
        "positive": F.count(F.when(positive, 1)).over(query),
        "weight_sq": F.sum(F.when(positive & (F.col("kind") == "term"), F.pow(boost * IDF, 2))).over(query),
    })


def lookups(searchable: DataFrame, clauses: DataFrame, kinds: set[str]) -> DataFrame:
    """Each clause as tokens to look up in the posts; ``place`` is a word's in its phrase of ``size`` words."""
    known = weighted(clauses)
    base = [*CLAUSE, *WEIGHTS]
    tokens = lambda rows, field, token: rows.select(
        *base, F.lit(field).alias("field"), token.alias("token"), F.lit(0).alias("place"), F.lit(1).alias("size"), F.lit(0).alias("slop")
    )
    found = [tokens(known.where("kind = 'term'"), "term", F.col("value"))]
    if kinds & EXPANDED_KINDS:
        terms = vocabulary(searchable)
        expanded = []
        if kinds & {"wildcard", "regex"}:
            check_patterns(clauses)
            expanded.append(pattern_terms(clauses, terms))
        if "fuzzy" in kinds:
            expanded.append(fuzzy_terms(clauses, terms))
        if "range" in kinds:
            expanded.append(range_terms(clauses, terms))
        found.append(tokens(known.join(reduce(DataFrame.union, expanded), CLAUSE), "term", F.col("term")))
    if "all" in kinds:
        found.append(tokens(known.where((F.col("kind") == "all") & F.coalesce("value", F.lit("")).isin(EVERYTHING)), "post", F.lit("")))
    if "phrase" in kinds:
        phrases = known.where("kind = 'phrase'").withColumn("words", text.search_words(F.col("value")))
        found.append(
            phrases.select(*base, F.size("words").alias("size"), F.coalesce("distance", F.lit(0)).alias("slop"), F.posexplode("words").alias("place", "token"))
            .select(*base, F.lit("word").alias("field"), "token", "place", "size", "slop")
        )
    return reduce(DataFrame.unionByName, found)


def postings(kinds: set[str]) -> Column:
    """The tokens of a post that clauses of these kinds can ask for, as ``field, token, position``."""
    token = lambda field, value, position: F.struct(
        F.lit(field).alias("field"), value.alias("token"), position.alias("position")
    )
    found = [F.transform("terms", lambda term: token("term", term, F.lit(0)))]
    if "phrase" in kinds:
        found.append(F.transform("words", lambda word, at: token("word", word, at)))
    if "all" in kinds:
        found.append(F.array(token("post", F.lit(""), F.lit(0))))
    return F.concat(*found)


def in_order(places: Column, size: Column, slop: Column) -> Column:
    """Whether the words of a phrase stand in order with at most ``slop`` others between them."""
    at = lambda place, after: F.array_min(
        F.transform(F.filter(places, lambda p: (p["place"] == place) & (p["position"] > after)), lambda p: p["position"])
    )
    later = F.filter(F.sequence(F.lit(0), size - 1), lambda place: place > 0)
    starts = F.filter(places, lambda p: p["place"] == 0)
    end = lambda start: F.aggregate(later, start, lambda reached, place: at(place, reached))
    return F.exists(starts, lambda p: F.coalesce(end(p["position"]) - p["position"] - size + 1 <= slop, F.lit(False)))


def query_hits(searchable: DataFrame, clauses: DataFrame, keep: list[str]) -> DataFrame:
    """``line_id, *keep, query_id, weighed, holding, positive, weight_sq`` of every matching post and query.

    ``keep`` columns travel with a post's tokens, of which only those that some
    clause asks for survive the join, so posts are read and analyzed once.
    """
    kinds = {row["kind"] for row in clauses.select("kind").distinct().collect()}
    if kinds - KINDS:
        raise ValueError(f"unknown clause kinds: {sorted(map(str, kinds - KINDS))}")
    post = ["line_id", *keep]
    posted = searchable.select(*post, F.explode(postings(kinds)).alias("_posting")).select(*post, "_posting.*")
    # Dealt by post once; the three steps below then need no further shuffle.
    found = posted.join(lookups(searchable, clauses, kinds), ["field", "token"]).repartition("line_id")
    clause = [*post, *CLAUSE, *WEIGHTS]
    if "phrase" in kinds:
        places = F.collect_list(F.when(F.col("kind") == "phrase", F.struct("place", "position")))
        holds = (F.col("kind") != "phrase") | in_order(F.col("_places"), F.col("size"), F.col("slop"))
        held = found.groupBy(*clause, "size", "slop").agg(F.count(F.lit(1)).alias("_uses"), places.alias("_places")).where(holds)
    else:
        held = found.groupBy(*clause).agg(F.count(F.lit(1)).alias("_uses"))
    positive = F.col("occur") != "must_not"
    weight = F.when(positive & (F.col("kind") == "term"), F.sqrt(F.col("_uses").cast("double")) * F.lit(IDF * IDF) * F.col("boost"))
    groups = held.groupBy(*post, "query_id", "group_id", "required", "positive", "weight_sq").agg(
        F.count(F.when(F.col("occur") == "must", 1)).alias("_matched"),
        F.count(F.when(~positive, 1)).alias("_forbidden"),
        F.sum(weight).alias("_weighed"),
        F.count(F.when(positive, 1)).alias("_holding"),
    )
    matches = (F.col("required") > 0) & (F.col("_matched") == F.col("required")) & (F.col("_forbidden") == 0)
    return (
        groups.groupBy(*post, "query_id", "positive", "weight_sq")
        .agg(F.max(matches).alias("_matches"), F.sum("_weighed").alias("weighed"), F.sum("_holding").alias("holding"))
        .where("_matches")
        .drop("_matches")
    )


def match_clauses(searchable: DataFrame, clauses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per (line_id, query_id) whose query matches the post, plus the ``keep`` columns."""
    return query_hits(searchable, clauses, keep or []).select("line_id", "query_id", *(keep or []))


def select_matching(searchable: DataFrame, clauses: DataFrame, keep: list[str]) -> DataFrame:
    """``line_id`` and the ``keep`` columns of posts that match at least one query, each once."""
    return query_hits(searchable, clauses, keep).select("line_id", *keep).distinct()


def matching_lines(lines: DataFrame, searchable: DataFrame, clauses: DataFrame) -> DataFrame:
    """``line_id, raw`` of the archive lines whose post matches at least one query."""
    return lines.select("line_id", "raw").join(select_matching(searchable, clauses, []), "line_id", "left_semi")


def relevance(searchable: DataFrame, clauses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Classic TF-IDF score of each matching (post, query), computed on the post alone.

    score = coord * qn * sum over term clauses of sqrt(tf) * idf^2 * boost * norm,
    with coord = holding positive clauses / positive clauses and
    qn = 1 / sqrt(sum over term clauses of (idf * boost)^2).  Queries whose
    terms all weigh nothing score no post.
    """
    keep = keep or []
    sized = searchable.withColumn("_norm", norm(F.size("terms")))
    coord = F.col("holding") / F.col("positive")
    score = F.when(F.col("weight_sq") > 0, coord * F.col("weighed") * F.col("_norm") / F.sqrt("weight_sq"))
    hits = query_hits(sized, clauses, [*keep, "_norm"])
    return hits.select("line_id", "query_id", *keep, score.alias("score")).where("score > 0")


def total_scores(searchable: DataFrame, clauses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Posts with ``total_score``, their relevance summed over all queries, and ``matched``, how many scored them."""
    return relevance(searchable, clauses, keep).groupBy("line_id", *(keep or [])).agg(
        F.sum("score").alias("total_score"), F.count(F.lit(1)).alias("matched")
    )
