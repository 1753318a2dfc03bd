"""Physical-plan properties of every query: one parse per scan, no Python, no nested loops."""

import contextlib
import inspect
import io

import pytest

from tidepool.plans import analytics, approx, graph, search, tokens


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "query",
    [graph.prune_by_degree, graph.mention_graph, graph.top_mentioned_users, analytics.distinct_authors_per_rule,
     search.query_hit_counts, search.search_job, search.scored_search, search.search_hits_by_rule],
)
def test_single_parse_when_a_query_reads_its_input_twice(spark, odd, query):
    assert physical_plan(query(spark, odd)).count("explode(array(from_json") <= 1
