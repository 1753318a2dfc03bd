"""Jobs over a table folder: what they write, return and report."""

import glob
import gzip
import logging
import xml.etree.ElementTree as ET

import pytest
from fixture_archive import NINE_LINES, write_tables

from tidepool.operators import search
from tidepool.plans import runs
from tidepool.sources.sinks import write_gexf


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = write_tables(str(tmp_path_factory.mktemp("runs")), NINE_LINES)
    spark.createDataFrame([("storm_desk", "weather"), ("storm_desk", "dc")], "list_name string, key string").write.parquet(f"{folder}/rule_keys.parquet", mode="overwrite")
    return folder


def text_of(rows):
    folder = rows.inputFiles()[0].rpartition("/")[0].removeprefix("file://").removesuffix("-rows").removesuffix("-counts")
    opened = [gzip.open(p, "rt") if p.endswith(".gz") else open(p) for p in glob.glob(f"{folder}/part-*")]
    return sorted(line.rstrip("\n") for file in opened for line in file)


def test_rule_counts_are_written_and_reported(spark, tables, caplog):
    with caplog.at_level(logging.WARNING):
        counts = runs.count_rules(spark, tables)
    assert {r["tag"]: r["n"] for r in counts.collect()} == {"dc": 2, "weather": 3, None: 1}
    assert text_of(counts) == ["Rule: dc, Count: 2", "Rule: null, Count: 1", "Rule: weather, Count: 3"]
    assert "activities: 5" in caplog.text


def test_selected_lines_are_written_as_text(spark, tables, caplog):
    with caplog.at_level(logging.WARNING):
        rows = runs.select_rules(spark, tables)
    assert text_of(rows) == sorted(r["raw"] for r in rows.collect()) == sorted(NINE_LINES[i] for i in (0, 1, 3))
    assert "activities: 5" in caplog.text
    assert text_of(runs.extract_geo(spark, tables)) == sorted([NINE_LINES[0], NINE_LINES[2]])


def test_ingest_writes_activities_and_quarantine(spark, tables):
    found = runs.ingest_archive(spark, tables)
    assert sorted(r["line_id"] for r in found.collect()) == [1, 2, 3, 4, 5]
    assert found.inputFiles()[0].count("line_kind=activity")


def test_graph_document_with_control_characters(spark, tmp_path):
    vertices = spark.createDataFrame([(1, "a\x01&b\x7f")], "id long, name string")
    write_gexf(vertices, spark.createDataFrame([], "src long, dst long, weight long"), str(tmp_path / "g"), 1)
    (part,) = glob.glob(str(tmp_path / "g" / "part-*"))
    (node,) = ET.parse(part).getroot().iter("{http://www.gexf.net/1.2draft}node")
    assert node.get("label") == "a&b\x7f"


def test_unbalanced_regex_is_refused(spark):
    with pytest.raises(ValueError):
        search.check_regex(spark, "a)|(b")
