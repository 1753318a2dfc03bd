"""Period selection, field profile and user rank against plain-Python versions.  All lines are made up for the test."""

import gzip
import json
import os
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from conftest import rows_of
from pyspark.sql import functions as F

from tidepool.operators import graph
from tidepool.plans import graph as graph_plans
from tidepool.plans import jobs, runs

START, END = datetime(2016, 8, 13, 6, tzinfo=timezone.utc), datetime(2016, 8, 14, 18, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def by_day(spark, odd, tmp_path_factory):
    table = str(tmp_path_factory.mktemp("days") / "table")
    jobs.file_by_day(runs.archive_lines(spark, odd), table)
    return table


def seconds(df):
    return sorted((r[0], r[1], r[2]) for r in df.select("line_id", F.unix_micros("created_at"), "raw").collect())


def test_adjoining_periods_time_zones_and_empty_periods(spark, by_day):
    middle = START + timedelta(hours=11, microseconds=1)
    whole = seconds(jobs.read_period(spark, by_day, START, END))
    parts = [jobs.read_period(spark, by_day, *period) for period in ((START, middle), (middle, END))]
    assert whole == sorted(seconds(parts[0]) + seconds(parts[1]))
    assert jobs.read_period(spark, by_day, END, START).count() == jobs.read_period(spark, by_day, START, START).count() == 0
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert seconds(jobs.read_period(spark, by_day, START, END)) == whole
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_only_the_wanted_days_are_read(spark, by_day):
    day = jobs.read_period(spark, by_day, START, START + timedelta(hours=2))
    read = {os.path.basename(os.path.dirname(r[0])) for r in day.select(F.input_file_name()).distinct().collect()}
    assert read == {"posted_day=2016-08-13"}
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(posted_day" in plan
    assert any("HIVE_DEFAULT" in name for name in os.listdir(by_day))


def test_selected_lines_read_back(spark, by_day, tmp_path):
    out = str(tmp_path / "period")
    jobs.select_period_job(spark, by_day, START, END, out)
    texts = [gzip.open(os.path.join(out, n), "rt", encoding="utf-8", newline="\n").read() for n in os.listdir(out) if n.endswith(".gz")]
    assert sum(text.count("\n") for text in texts) == spark.read.parquet(f"{out}-rows").count()


LINES = [
    '{"id":"a","actor":{"id":1,"n":null},"list":[{"x":1},{"x":"1"},[true,[]],null]}',
    '{"i\\u0064":"b","list":[],"actor":5,"a.b":1.5,"a":{"b":{}}} \r',
    '[{"id":"a"}]', '{"id":"cut', "7", "", '{"x":NaN}', '{"id":"a"} {"id":"b"}',
]


def test_field_profile_of_the_archive(spark, odd):
    found = {row.path: row for row in runs.profile_fields(spark, odd).collect()}
    records = []
    for row in rows_of(odd):
        try:
            records.append(json.loads(row["raw"]))
        except ValueError:
            pass
    records = [record for record in records if isinstance(record, dict)]
    assert found["id"].lines == sum("id" in record for record in records)
    assert found["retweetCount"].strings == sum(isinstance(record.get("retweetCount"), str) for record in records) > 0


def solve(ids, edges, damping):
    place, n = {i: at for at, i in enumerate(ids)}, len(ids)
    weights = np.zeros((n, n))
    for src, dst, weight in edges:
        weights[place[dst], place[src]] = weight
    out = weights.sum(axis=0)
    moves = np.where(out > 0, weights / np.maximum(out, 1e-300), 1 / n)
    return dict(zip(ids, np.linalg.solve(np.eye(n) - damping * moves, np.full(n, (1 - damping) / n))))


@pytest.mark.parametrize("edges", [
    [(1, 2, 3), (2, 3, 1), (3, 1, 1), (1, 1, 2), (4, 1, 5), (5, 6, 1)],
    [(i, 0, 1) for i in range(1, 40)] + [(0, 99, 7)],
])
def test_page_rank_equals_a_direct_solution(spark, edges):
    ids = sorted({i for src, dst, _ in edges for i in (src, dst)})
    vertices = spark.createDataFrame([(i,) for i in ids], "id long")
    for factor in (1, 10):
        table = spark.createDataFrame([(s, d, w * factor) for s, d, w in edges], "src long, dst long, weight long")
        found = {row.id: row.score for row in graph.page_rank(vertices, table).collect()}
        expected = solve(ids, edges, 0.85)
        assert found.keys() == expected.keys() and sum(found.values()) == pytest.approx(1)
        assert all(found[i] == pytest.approx(score, rel=1e-3) for i, score in expected.items())


def test_rank_of_the_archive_and_of_nothing(spark, odd):
    vertices, edges = graph_plans._graph(spark, odd)
    expected = solve([r.id for r in vertices.collect()], [tuple(r) for r in edges.select("src", "dst", "weight").collect()], 0.85)
    found = {row.id: row.score for row in graph_plans.mention_pagerank(spark, odd).collect()}
    assert found == {i: pytest.approx(score, rel=1e-3) for i, score in expected.items()}
    assert graph.page_rank(vertices.limit(0), edges.limit(0)).count() == 0
