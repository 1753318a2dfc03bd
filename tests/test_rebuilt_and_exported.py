"""Archive rebuild, GeoJSON export, verbatim search, rule keywords and conversations in plain Python."""

import glob
import gzip
import json
import math
import re
from collections import Counter, defaultdict

import brute
import pytest
from conftest import rows_of

from tidepool.operators import geojson
from tidepool.operators.ingest import parse_activities
from tidepool.plans import graph, runs, search
from tidepool.plans.tables import activities
from tidepool.sources.archive import read_archive_text


@pytest.fixture(scope="module")
def accepted(odd):
    return brute.activities(rows_of(odd))


def written(rows):
    return rows.inputFiles()[0].rpartition("/")[0].removeprefix("file://").removesuffix("-rows")


def test_rebuilt_archive_keeps_each_activity_once(spark, odd, accepted):
    last, copies = {}, Counter()
    for line_id, _, raw, post in accepted:
        last[post["id"]] = max(last.get(post["id"], (-1, "", None)), (line_id, raw, post.get("postedTime")), key=lambda v: v[:2])
        copies[post["id"]] += 1
    kept, dropped = Counter(), Counter()
    for key, (_, _, posted) in last.items():
        time = brute.instant(posted)
        hour = time and time.replace(minute=0, second=0, microsecond=0)
        kept[hour] += 1
        dropped[hour] += copies[key] - 1
    rows = runs.rebuild_archive(spark, odd)
    folder = written(rows)
    assert {r.hour: (r.activities, r.dropped) for r in rows.collect()} == {h: (n, dropped[h]) for h, n in kept.items()}
    files = [gzip.open(name, "rt", encoding="utf-8", newline="\n") for name in glob.glob(f"{folder}/*/*.gz")]
    assert sorted(line.removesuffix("\n") for file in files for line in file) == sorted(v[1] for v in last.values())
    again = parse_activities(read_archive_text(spark, f"{folder}/*/*.gz"))
    assert sorted(r.id for r in again.select("id").collect()) == sorted(last)


def test_geojson_positions_and_features(spark, odd, accepted):
    expected = []
    for line_id, _, _, post in accepted:
        kind, given = brute.g(post, "geo", "type"), brute.g(post, "geo", "coordinates")
        if kind in ("Point", "point") and given:
            expected.append((line_id, "Point", [[given[1], given[0]]]))
        elif kind == "Polygon" and given:
            ring = [[p[1], p[0]] for r in given for p in r]
            expected.append((line_id, "Polygon", ring + ring[:1] * (ring[0] != ring[-1])))
    rows = runs.export_geojson(spark, odd)
    found = rows.collect()
    assert expected and sorted((r.line_id, r.geometry, r.positions) for r in found) == sorted(expected)
    features = [json.loads(line) for name in glob.glob(f"{written(rows)}/part-*") for line in open(name, encoding="utf-8")]
    assert sorted(f["properties"]["id"] for f in features) == sorted(r.id for r in found)
    assert all(f["geometry"]["type"] == "Point" or len(f["geometry"]["coordinates"]) == 1 for f in features)
    swapped = geojson.geotagged_positions(activities(spark, odd), "lon_lat").collect()
    assert sorted((r.line_id, [p[::-1] for p in r.positions]) for r in swapped) == sorted((r.line_id, r.positions) for r in found)


def test_verbatim_words_match_terms_as_typed(spark, odd, accepted):
    refused = {r.line_no for r in search.rejected_query_lines(spark, odd).collect()}
    lines = [set(r["query"].split()) for r in rows_of(odd, "query_lines") if r["query"] and r["line_no"] not in refused]
    wanted = [line for line in lines if line]
    posts = [(line_id, raw, set(brute.terms(post["body"]))) for line_id, _, raw, post in accepted if post.get("body")]
    expected = sorted((line_id, raw) for line_id, raw, terms in posts if any(line <= terms for line in wanted))
    assert expected and sorted(tuple(r) for r in runs.search_posts_verbatim(spark, odd).collect()) == expected


def test_rule_keywords(spark, odd, accepted):
    posts = [(set(brute.tags(p)) - {None}, set(brute.terms(p["body"]))) for *_, p in accepted if p.get("body")]
    tagged = Counter(tag for tags, _ in posts for tag in tags)
    using = Counter(term for _, terms in posts for term in terms)
    both = Counter((tag, term) for tags, terms in posts for tag in tags for term in terms)
    expected = {
        pair: (n, n * math.log(n * len(posts) / (tagged[pair[0]] * using[pair[1]])))
        for pair, n in both.items()
        if n * len(posts) > tagged[pair[0]] * using[pair[1]]
    }
    found = {(r.tag, r.term): (r.posts, r.score) for r in search.rule_keywords(spark, odd).collect()}
    assert expected and found.keys() == expected.keys()
    assert all(found[k] == (n, pytest.approx(score)) for k, (n, score) in expected.items())


def test_conversations(spark, odd, accepted):
    links, present = defaultdict(set), set()
    for *_, post in accepted:
        status, link = brute.status_number(post["id"]), brute.g(post, "inReplyTo", "link") or ""
        answered = link.partition("/statuses/")[2]
        if status is None:
            continue
        present.add(status)
        if re.fullmatch("[0-9]+", answered) and int(answered) < 2**63:
            links[status].add(int(answered))
            links[int(answered)].add(status)
    expected = {}
    for start in sorted(links):
        if start not in expected:
            reached, ahead = {start}, [start]
            while ahead:
                new = links[ahead.pop()] - reached
                reached |= new
                ahead += new
            expected |= {s: (start, len(reached), s in present) for s in reached}
    assert expected and {r[0]: tuple(r)[1:] for r in graph.conversation_threads(spark, odd).collect()} == expected


def test_positions_with_further_items(spark):
    rows = [
        (1, "a", ("Point", '[1, 2, "x"]')), (2, "b", ("Polygon", '[[[1, 2, {"z": 3}], [3, 4], [5, 6, null]]]')),
        (3, "c", ("Point", '["x", 2]')), (4, "d", ("Point", "[1]")), (5, "e", ("Point", None)),
    ]
    table = spark.createDataFrame(rows, "line_id long, id string, geo struct<type string, coordinates string>")
    found = {row.line_id: row.positions for row in geojson.geotagged_positions(table).collect()}
    assert found == {1: [[2.0, 1.0]], 2: [[2.0, 1.0], [4.0, 3.0], [6.0, 5.0], [2.0, 1.0]]}
