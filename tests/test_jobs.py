"""Jobs that write: outputs read back as valid input, counts, the GEXF document."""

import gzip
import glob
import os
import xml.etree.ElementTree as ET

import pytest
from fixture_archive import NINE_LINES, write_tables

from tidepool.operators.ingest import parse_activities
from tidepool.plans import jobs
from tidepool.sources.archive import read_archive_text, read_keys, read_query_file


@pytest.fixture(scope="module")
def lines(spark, tmp_path_factory):
    folder = write_tables(str(tmp_path_factory.mktemp("nine")), NINE_LINES)
    return spark.read.parquet(os.path.join(folder, "archive_lines.parquet"))


def _text_lines(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        opener = gzip.open if part.endswith(".gz") else open
        with opener(part, "rt", encoding="utf-8") as f:
            out.extend(f.read().splitlines())
    return out


def test_ingest_job_counts_and_tables(spark, lines, tmp_path):
    out = str(tmp_path / "ingested")
    counts = jobs.ingest_job(lines, out)
    assert counts == {"activities": 5, "malformed": 2, "not_activity": 1, "empty": 1}
    acts = jobs.read_ingested_activities(spark, out)
    assert sorted(r.line_id for r in acts.collect()) == [1, 2, 3, 4, 5]
    assert acts.where("line_id = 3").first().twitter_entities.media[0].sizes["large"].resize == "crop"
    rejected = spark.read.parquet(out).where("line_kind <> 'activity'")
    assert sorted((r.line_id, r.line_kind) for r in rejected.collect()) == [
        (6, "not_activity"), (7, "malformed"), (9, "malformed"),
    ]


def test_count_rules_job(spark, lines, tmp_path):
    out = str(tmp_path / "report")
    assert jobs.count_rules_job(lines, out) == 5
    assert sorted(_text_lines(out)) == ["Rule: dc, Count: 2", "Rule: null, Count: 1", "Rule: weather, Count: 3"]


def test_selected_lines_round_trip(spark, lines, tmp_path):
    keys_file = tmp_path / "tags.txt"
    keys_file.write_text("weather\ndc\n", encoding="utf-8")
    out = str(tmp_path / "selected")
    assert jobs.select_rules_job(lines, read_keys(spark, str(keys_file)), out) == 5
    written = _text_lines(out)
    assert sorted(written) == sorted(NINE_LINES[i] for i in (0, 1, 3))
    again = parse_activities(read_archive_text(spark, out))
    assert again.count() == 3

    ids_file = tmp_path / "ids.txt"
    ids_file.write_text("tag:search.twitter.com,2005:101\n102\n", encoding="utf-8")
    out_ids = str(tmp_path / "ids")
    jobs.select_ids_job(lines, read_keys(spark, str(ids_file)), out_ids)
    assert _text_lines(out_ids) == [NINE_LINES[0]]

    out_geo = str(tmp_path / "geo")
    jobs.extract_geo_job(lines, out_geo)
    assert sorted(_text_lines(out_geo)) == sorted([NINE_LINES[0], NINE_LINES[2]])


def test_search_job_reports_rejected_queries(spark, lines, tmp_path):
    queries = tmp_path / "queries.txt"
    queries.write_text("storm\n  \nstorm -rt\nflood\n", encoding="utf-8")
    out = str(tmp_path / "hits")
    refused = jobs.search_job(spark, lines, read_query_file(spark, str(queries)), out)
    rejected = [tuple(r) for r in refused.collect()]
    assert rejected == [(3, "storm -rt")]
    assert sorted(_text_lines(out)) == sorted(NINE_LINES[i] for i in (0, 1, 2))


def test_mention_graph_export(spark, lines, tmp_path):
    out = str(tmp_path / "graph")
    jobs.mention_graph_job(lines, out, gexf_partitions=3)
    assert spark.read.parquet(f"{out}/edges").count() == 5
    assert spark.read.parquet(f"{out}/vertices").count() == 4
    document = "\n".join(_text_lines(f"{out}/graph.gexf"))
    root = ET.fromstring(document)
    ns = {"g": "http://www.gexf.net/1.2draft"}
    nodes = root.findall(".//g:node", ns)
    edges = root.findall(".//g:edge", ns)
    assert len(nodes) == 4 and len(edges) == 5
    labels = {n.get("id"): n.get("label") for n in nodes}
    assert labels["4"] == "d&<e>"
    assert {e.get("id") for e in edges} >= {"5000000000-2", "1-2"}
    assert all(e.get("label") == "mentions" for e in edges)


def test_status_and_token_tables(spark, lines, tmp_path):
    jobs.normalize_statuses_job(lines, str(tmp_path / "statuses"))
    statuses = spark.read.parquet(str(tmp_path / "statuses"))
    assert statuses.count() == 5 and "retweeted_status" in statuses.columns
    jobs.token_table_job(lines, str(tmp_path / "tokens"))
    assert spark.read.parquet(str(tmp_path / "tokens")).where("line_id = 2").count() == 6
