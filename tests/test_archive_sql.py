"""The Spark queries agree with their DuckDB statements on two table folders."""

import math
import os

import duckdb
import pytest

import tidepool.plans.archive_sql as archive_sql
from tidepool.plans import analytics, dedupe, graph

QUERIES = {
    "source_client_counts": analytics.source_client_counts,
    "dedupe_activities": dedupe.dedupe_activities,
    "duplicate_ids_report": dedupe.duplicate_ids_report,
    "mention_edges": graph.mention_edges,
    "media_type_counts": analytics.media_type_counts,
    "distinct_authors_per_rule": analytics.distinct_authors_per_rule,
    "rule_language_counts": analytics.rule_language_counts,
    "hashtag_counts_by_rule": analytics.hashtag_counts_by_rule,
    "retweet_counts_by_original": analytics.retweet_counts_by_original,
    "mention_vertices": graph.mention_vertices,
    "mention_degrees": graph.mention_degrees,
    "url_domain_counts": analytics.url_domain_counts,
    "top_hashtags": analytics.top_hashtags,
    "top_mentioned_users": graph.top_mentioned_users,
    "prune_by_degree": graph.prune_by_degree,
    "author_activity_counts": analytics.author_activity_counts,
    "hourly_rule_counts": analytics.hourly_rule_counts,
    "mention_pairs": graph.mention_pairs,
}


def _normal(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for name in ("archive_lines", "rule_keys", "id_keys"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def test_every_statement_is_registered():
    assert set(archive_sql.BY_QUERY) == set(QUERIES)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, folder, duck, name):
    expected = duck.execute(archive_sql.BY_QUERY[name]).fetchall()
    got = QUERIES[name](spark, folder).collect()
    assert _normal(got) == _normal(expected)
    assert not any(isinstance(v, float) and math.isnan(v) for r in expected for v in r)
