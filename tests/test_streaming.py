"""Streaming jobs resume from their checkpoints without losing or repeating lines."""

import contextlib
import io
import os

import pyarrow as pa
import pyarrow.parquet as pq
from fixture_archive import NINE_LINES

from tidepool.operators import graph, ingest
from tidepool.streaming import jobs


def _land(folder, name, rows, stamp):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    pq.write_table(
        pa.table({
            "line_id": pa.array([r[0] for r in rows], pa.int64()),
            "file_name": ["2016/08/13/12/201608131200_activities_c000.json.gz"] * len(rows),
            "raw": [r[1] for r in rows],
        }),
        path,
    )
    os.utime(path, (stamp, stamp))


def _run(spark, start, root):
    query = start(jobs.archive_stream(spark, f"{root}/landing", 1), f"{root}/out", f"{root}/checkpoint")
    query.awaitTermination()
    return query


def _plan(query):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        query.explain()
    return out.getvalue()


def test_ingest_and_dedupe_across_restarts(spark, tmp_path):
    rows = list(enumerate(NINE_LINES, start=1))
    # The second wave re-delivers post 101 under a later line id.
    second = rows[5:] + [(10, NINE_LINES[0])]
    for start, name in [(jobs.start_ingest, "ingest"), (jobs.start_dedupe, "dedupe")]:
        root = str(tmp_path / name)
        _land(f"{root}/landing", "a.parquet", rows[:5], 1_600_000_000)
        _run(spark, start, root)
        _run(spark, start, root)
        _land(f"{root}/landing", "b.parquet", second, 1_600_000_100)
        _run(spark, start, root)

    ingested = jobs.read_ingested(spark, str(tmp_path / "ingest" / "out"))
    assert sorted(r.line_id for r in ingested.collect()) == [1, 2, 3, 4, 5, 10]
    rejected = jobs.read_quarantine(spark, str(tmp_path / "ingest" / "out"))
    assert sorted((r.line_id, r.reason) for r in rejected.collect()) == [
        (6, "not_activity"), (7, "malformed"), (9, "malformed"),
    ]
    firsts = jobs.read_firsts(spark, str(tmp_path / "dedupe" / "out"), spark.read.parquet(f"{root}/landing"))
    assert sorted((r.id[-3:], r.line_id) for r in firsts.collect()) == [
        ("101", 1), ("102", 2), ("103", 3), ("104", 4), ("105", 5),
    ]


def test_ingest_checks_each_line_once(spark, tmp_path):
    root = str(tmp_path)
    # Made-up deliveries: empty and missing text, and a post that comes twice.
    rows = [(1, NINE_LINES[0]), (1, NINE_LINES[0]), (2, ""), (3, None), (4, " "), (None, NINE_LINES[1]), (5, NINE_LINES[5])]
    _land(f"{root}/landing", "a.parquet", rows, 1_600_000_000)
    plan = _plan(_run(spark, jobs.start_ingest, root))
    assert plan.count("regexp_extract_all(raw") == 1

    ingested = jobs.read_ingested(spark, f"{root}/out").collect()
    assert sorted((r.id[-3:], r.line_id) for r in ingested) == [("101", 1), ("101", 1), ("102", None)]
    rejected = jobs.read_quarantine(spark, f"{root}/out").collect()
    assert sorted((r.line_id, r.raw, r.reason) for r in rejected) == [
        (3, None, "malformed"), (4, " ", "malformed"), (5, NINE_LINES[5], "not_activity"),
    ]


def test_running_counts_keep_latest_value(spark, tmp_path):
    rows = list(enumerate(NINE_LINES, start=1))
    root = str(tmp_path / "counts")
    _land(f"{root}/landing", "a.parquet", rows[:2], 1_600_000_000)
    _run(spark, jobs.start_hourly_rule_counts, root)
    _land(f"{root}/landing", "b.parquet", rows[2:], 1_600_000_100)
    _run(spark, jobs.start_hourly_rule_counts, root)
    counts = {(r.tag, r.hour.hour): r.n for r in jobs.read_changelog(spark, f"{root}/out", ["tag", "hour"]).collect()}
    assert counts == {("weather", 12): 3, ("dc", 12): 2, (None, 12): 1}


def test_mention_edges_parse_only_lines_that_may_mention(spark, tmp_path):
    root = str(tmp_path)
    # Made-up deliveries: an escaped field name, a mention in a rejected line, missing and empty text, and a repeat.
    escaped = NINE_LINES[0].replace('"id_str"', '"id\\u005Fstr"')
    assert escaped != NINE_LINES[0]
    lines = [*NINE_LINES, escaped, NINE_LINES[2], NINE_LINES[2][:-1], None]
    rows = list(enumerate(lines, start=1))
    _land(f"{root}/landing", "a.parquet", rows[:4], 1_600_000_000)
    _run(spark, jobs.start_mention_edges, root)
    _land(f"{root}/landing", "b.parquet", rows[4:], 1_600_000_100)
    plan = _plan(_run(spark, jobs.start_mention_edges, root))
    # The plan lists the last step first.
    assert "Contains(raw" in plan[plan.index("from_json"):]

    edges = jobs.read_changelog(spark, f"{root}/out", ["src", "dst"]).collect()
    archive = spark.createDataFrame([(i, "", raw) for i, raw in rows], jobs.LINE_SCHEMA)
    expected = graph.edges_from_pairs(graph.mention_pairs(ingest.parse_activities(archive))).collect()
    assert expected and sorted(map(tuple, edges)) == sorted(map(tuple, expected))
