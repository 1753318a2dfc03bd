"""Expected values on the hand-written nine-line archive."""

import datetime as dt

import pytest
from fixture_archive import NINE_LINES, write_tables

from tidepool.plans import graph, search, tokens

ID = "tag:search.twitter.com,2005:"


@pytest.fixture(scope="module")
def nine(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("nine"))
    return write_tables(
        folder,
        NINE_LINES,
        rule_keys=[("both", "weather"), ("both", "dc"), ("upper", "Weather")],
        id_keys=[ID + "101", "102"],
        queries=["storm", "storm dc", "storm -rt", "flood"],
    )


def ids(df, col="line_id"):
    return sorted(r[col] for r in df.collect())


def test_mention_graph(spark, nine):
    edges = sorted(tuple(r) for r in graph.mention_edges(spark, nine).collect())
    assert edges == [(1, 2, 1), (2, 1, 1), (4, 1, 1), (5000000000, 2, 2), (5000000000, 5000000000, 1)]
    names = dict(tuple(r) for r in graph.mention_vertices(spark, nine).collect())
    assert names == {1: "alice", 2: "bob", 4: "d&<e>", 5000000000: "carol"}
    degrees = dict(tuple(r) for r in graph.mention_degrees(spark, nine).collect())
    assert degrees == {1: 3, 2: 3, 4: 1, 5000000000: 3}
    for k, n_vertices, n_edges in [(0, 4, 5), (1, 3, 4), (2, 3, 4), (3, 0, 0)]:
        assert graph.prune_by_degree(spark, nine, k).count() == n_vertices
        assert graph.mention_graph(spark, nine, k).count() == n_edges
    escaped = {r.id: r.escaped for r in graph.xml_safe_names(spark, nine).collect()}
    assert escaped[4] == "d&amp;&lt;e&gt;"


def test_tokens(spark, nine):
    toks = {r.line_id: r.tokens for r in tokens.tokenize(spark, nine).collect()}
    assert toks[1] == [
        "#DC", "#DCwx", "@bob", "http://example.com/storm", "Storm", "hits", "wx", "stay", "safe",
        "https", "t", "co", "a1",
    ]
    assert toks[2] == ["@alice", "RT", "the", "storm", "the", "STORM"]
    assert toks[3] == ["@bob", "@bob", "@carol", "@ghost", "http://example.com/p/1", "flood"]
    assert toks[4] == ["@alice_new", "don", "t", "panic…", "café", "storms"]
    assert toks[5] == []


def test_search_terms(spark, nine):
    terms = {}
    for r in search.search_terms(spark, nine).orderBy("line_id", "pos").collect():
        terms.setdefault(r.line_id, []).append(r.term)
    assert terms[1] == ["storm", "hits", "dc", "dcwx", "stay", "safe", "bob", "https", "t.co", "a1"]
    assert terms[2] == ["rt", "alice", "storm", "storm"]
    assert terms[4] == ["alice_new", "don't", "panic", "café", "storms"]


def test_matches(spark, nine):
    assert ids(search.match_term(spark, nine, "The STORM")) == [1, 2]
    assert ids(search.match_boolean(spark, nine, must=("storm", "dc"), must_not=())) == [1]
    assert ids(search.match_boolean(spark, nine)) == [1]
    assert ids(search.match_boolean(spark, nine, must=(), should=("flood", "dc"), must_not=())) == [1, 3]
    assert ids(search.match_phrase(spark, nine)) == [1]
    assert ids(search.match_wildcard(spark, nine)) == [1, 2, 4]
    assert ids(search.match_regex(spark, nine)) == [1, 2, 4]
    assert ids(search.match_fuzzy(spark, nine, "storm", 1)) == [1, 2, 4]
    assert ids(search.match_range(spark, nine)) == [3]
    assert ids(search.match_all(spark, nine)) == [1, 2, 3, 4]
    assert ids(search.match_all(spark, nine, "body")) == []


def test_relevance_of_one_term(spark, nine):
    scores = {(r.line_id, r.query_id): r.score for r in search.relevance_scores(spark, nine).collect()}
    assert scores[(1, 1)] == pytest.approx(0.095892, abs=1e-6)
    assert scores[(2, 1)] == pytest.approx(0.216978, abs=1e-6)
    assert ids(search.search_job(spark, nine)) == [1, 2, 3]
    rejected = [r.line_no for r in search.rejected_query_lines(spark, nine).collect()]
    assert rejected == [3]
