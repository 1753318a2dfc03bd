"""Query files with clauses of every kind, against a plain-Python search of made-up posts."""

import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidepool.operators import query_match
from tidepool.operators.search import IDF

STOP = {"the", "is", "a"}
WORDS = "storm storms strom stormy flood floods floodwater road roads closed is the a wind window é été 1st 22 x".split()


def made_up_posts(seed, count):
    rng = random.Random(seed)
    return {i: rng.choices(WORDS, k=rng.randint(1, 14)) for i in range(count)}


def frame(spark, posts):
    rows = [(i, words, [w for w in words if w not in STOP], f"raw {i}") for i, words in posts.items()]
    return spark.createDataFrame(rows, "line_id long, words array<string>, terms array<string>, raw string")


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def near_in_order(words, phrase, slop):
    def ends(start, rest):
        if not rest:
            yield start
        for at in range(start + 1, len(words)):
            if rest and words[at] == rest[0]:
                yield from ends(at, rest[1:])

    starts = [at for at, word in enumerate(words) if phrase and word == phrase[0]]
    return any(end - at - len(phrase) + 1 <= slop for at in starts for end in ends(at, phrase[1:]))


def holds(words, clause):
    _, _, _, _, kind, value, upper, inclusive, distance, _ = clause
    terms = {word for word in words if word not in STOP}
    if kind == "term":
        return value in terms
    if kind == "phrase":
        return near_in_order(words, re.findall(r"\w+", value.lower()), distance or 0)
    if kind == "wildcard":
        pattern = "".join({"*": ".*", "?": "."}.get(sign, re.escape(sign)) for sign in value.lower())
        return any(re.fullmatch(pattern, term) for term in terms)
    if kind == "regex":
        return any(re.fullmatch(value, term) for term in terms)
    if kind == "fuzzy":
        return any(edits(term, value.lower()) <= (2 if distance is None else min(distance, 2)) for term in terms)
    if kind == "range":
        return any(value.lower() <= term <= upper if inclusive in (None, True) else value.lower() < term < upper for term in terms)
    return value in (None, "", "content", "*:*")


def expected(posts, clauses):
    queries = defaultdict(lambda: defaultdict(list))
    for clause in clauses:
        queries[clause[0]][clause[1]].append(clause)
    matches, scores = set(), {}
    for line, words in posts.items():
        for query, groups in queries.items():
            if not any(
                any(c[3] == "must" for c in group) and all(holds(words, c) == (c[3] == "must") for c in group)
                for group in groups.values()
            ):
                continue
            matches.add((line, query))
            positive = [c for group in groups.values() for c in group if c[3] == "must"]
            weigh = lambda c: 1.0 if c[9] is None else c[9]
            terms = [c for c in positive if c[4] == "term"]
            squares = sum((IDF * weigh(c)) ** 2 for c in terms)
            if squares:
                count = sum(word not in STOP for word in words)
                x = 1 / math.sqrt(max(count, 1))
                unit = 2.0 ** (math.floor(math.log2(x)) - 2)
                norm = math.floor(x / unit) * unit if count else 0.0
                raw = sum(math.sqrt(words.count(c[5])) * IDF**2 * weigh(c) for c in terms if c[5] not in STOP)
                score = sum(holds(words, c) for c in positive) / len(positive) * raw * norm / math.sqrt(squares)
                if score > 0:
                    scores[line, query] = score
    return matches, scores


KIND_CLAUSES = [
    ("term", "storm", None, None, None), ("term", "the", None, None, None),
    ("phrase", "Road closed", None, None, None), ("phrase", "road is closed", None, None, 2), ("phrase", "the the", None, None, 1),
    ("phrase", "storm", None, None, 0), ("phrase", "...", None, None, 0),
    ("wildcard", "STO*", None, None, None), ("wildcard", "*d?", None, None, None), ("wildcard", "*", None, None, None),
    ("wildcard", "?t?", None, None, None), ("wildcard", "x\\E.*\\Q", None, None, None),
    ("regex", "storms?", None, None, None), ("regex", "flood|wind", None, None, None), ("regex", ".*o.*", None, None, None),
    ("regex", "fl[^a]+", None, None, None), ("regex", "roads{0,1}", None, None, None),
    ("fuzzy", "strom", None, None, None), ("fuzzy", "floodwaters", None, None, 1), ("fuzzy", "y", None, None, 2), ("fuzzy", "road", None, None, 0),
    ("range", "f", "g", True, None), ("range", "storm", "storms", False, None), ("range", "storm", "storms", None, None), ("range", "z", "a", True, None),
    ("all", "content", None, None, None), ("all", "body", None, None, None), ("all", None, None, None, None),
]


def clause_rows():
    """Each kind alone, then each with a term, without one, and as one of two groups."""
    rows = []
    for number, (kind, *rest) in enumerate(KIND_CLAUSES):
        one = lambda query, group, place, occur, boost=1.0: (query, group, place, occur, kind, *rest, boost)
        rows.append(one(4 * number, 0, 0, "must"))
        rows += [one(4 * number + 1, 0, 0, "must", None), (4 * number + 1, 0, 1, "must", "term", "wind", None, None, None, 2.5)]
        rows += [one(4 * number + 2, 0, 0, "must_not"), (4 * number + 2, 0, 1, "must", "term", "flood", None, None, None, None)]
        rows += [one(4 * number + 3, 0, 0, "must", 0.0), (4 * number + 3, 1, 0, "must", "term", "x", None, None, None, 0.0)]
    return rows


def check(spark, posts, clauses):
    table, queries = frame(spark, posts), spark.createDataFrame(clauses, query_match.CLAUSE_SCHEMA)
    matches, scores = expected(posts, clauses)
    found = [tuple(row) for row in query_match.match_clauses(table, queries).collect()]
    assert len(found) == len(set(found)) and set(found) == matches
    scored = {(row.line_id, row.query_id): row.score for row in query_match.relevance(table, queries).collect()}
    assert scored.keys() == scores.keys()
    assert all(scored[key] == pytest.approx(score, rel=1e-12) for key, score in scores.items())
    return table, queries, matches, scores


def test_every_kind_of_clause(spark):
    table, queries, matches, scores = check(spark, made_up_posts(1, 80), clause_rows())
    selected = query_match.select_matching(table, queries, ["raw"]).collect()
    assert sorted(tuple(row) for row in selected) == sorted({(line, f"raw {line}") for line, _ in matches})
    totals = defaultdict(list)
    for (line, _), score in scores.items():
        totals[line].append(score)
    found = {row.line_id: (row.total_score, row.matched) for row in query_match.total_scores(table, queries).collect()}
    assert found == {line: (pytest.approx(sum(each)), len(each)) for line, each in totals.items()}


def test_thousands_of_mixed_clauses(spark):
    rng = random.Random(3)
    clauses = []
    for number in range(5000):
        word = rng.choice(WORDS) + rng.choice(["", "", "s", "x1"])
        at = rng.randrange(len(word))
        kind, value, upper, distance = rng.choice([
            ("wildcard", word[:at] + "*", None, None), ("regex", word[:at] + ".?" + word[at:], None, None),
            ("fuzzy", word, None, rng.randint(0, 2)), ("range", word, word + "t", None),
            ("phrase", f"{word} {rng.choice(WORDS)}", None, rng.randint(0, 3)),
        ])
        clauses.append((number, 0, 0, "must", kind, value, upper, None, distance, 1.0))
    posts = made_up_posts(4, 12)
    queries = spark.createDataFrame(clauses, query_match.CLAUSE_SCHEMA)
    found = {tuple(row) for row in query_match.match_clauses(frame(spark, posts), queries).collect()}
    assert found == expected(posts, clauses)[0]


def test_no_clauses_no_posts_and_wrong_clauses(spark):
    rows = clause_rows()
    table = frame(spark, made_up_posts(1, 5))
    queries = spark.createDataFrame(rows, query_match.CLAUSE_SCHEMA)
    assert query_match.match_clauses(table, queries.limit(0)).count() == 0
    assert query_match.match_clauses(table.limit(0), queries).count() == 0
    with pytest.raises(ValueError, match="regular expression"):
        query_match.match_clauses(table, queries.where("kind = 'regex'").withColumn("value", F.lit("a)|(b")))
    with pytest.raises(ValueError, match="unknown clause kinds"):
        query_match.match_clauses(table, queries.withColumn("kind", F.lit("soundex")))


def test_no_nested_loops(spark, capsys):
    queries = spark.createDataFrame(clause_rows(), query_match.CLAUSE_SCHEMA)
    query_match.match_clauses(frame(spark, made_up_posts(1, 5)), queries).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "NestedLoop" not in plan and "Cartesian" not in plan
