"""Iterative graph algorithms don't send their vertices through the driver in every round."""

import pytest

from tidepool.operators import graph


@pytest.fixture
def joins(spark, monkeypatch):
    """The executed plans of all tables checkpointed after a join."""
    frame, plans = type(spark.range(0)), []
    checkpoint = frame.checkpoint

    def recorded(df, eager=True):
        result = checkpoint(df, eager)
        plan = df._jdf.queryExecution().executedPlan().toString()
        if "Join" in plan:
            plans.append(plan)
        return result

    monkeypatch.setattr(frame, "checkpoint", recorded)
    return plans


@pytest.fixture
def chain(spark):
    edges = spark.createDataFrame([(i, i + 1, 1) for i in range(1, 9)], "src long, dst long, weight long")
    return spark.range(1, 10), edges


def test_page_rank_joins_without_broadcasts(chain, joins):
    assert graph.page_rank(*chain).count() == 9
    assert len(joins) > 2 and not [plan for plan in joins if "Broadcast" in plan]


def test_components_join_without_broadcasts(chain, joins):
    assert {row.component for row in graph.connected_components(*chain).collect()} == {1}
    assert len(joins) > 1 and not [plan for plan in joins if "Broadcast" in plan]
