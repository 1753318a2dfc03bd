"""The catalogue of posts against a plain-Python version."""

import json
from datetime import timezone

import brute
from conftest import rows_of
from fixture_archive import write_tables
from pyspark.sql import functions as F

from tidepool.plans import runs


def expected_catalog(posts):
    found = {}
    for line, _, _, post in sorted(posts, key=lambda p: p[0]):
        shared = post.get("object") if post.get("verb") == "share" else None
        for own, shown in ((False, shared), (True, post)):
            if shown and shown.get("id") is not None:
                before = found.get(shown["id"], (None,) * 5 + (False, 0))
                at = brute.instant(shown.get("postedTime"))
                found[shown["id"]] = (
                    line, brute.to_long((brute.g(shown, "actor", "id") or "").rsplit(":", 1)[-1]),
                    at and round(at.replace(tzinfo=timezone.utc).timestamp() * 1e6),
                    shown.get("body"), shown.get("retweetCount"), before[5] or own, before[6] + (not own),
                )
    return found


def catalog(spark, tables):
    rows = runs.catalog_posts(spark, tables).withColumn("posted_time", F.unix_micros("posted_time")).collect()
    found = {row.id: tuple(row)[1:] for row in rows}
    assert len(found) == len(rows)
    return found


def test_catalog_of_an_archive(spark, sf001):
    found = catalog(spark, sf001)
    assert found == expected_catalog(brute.activities(rows_of(sf001)))
    assert any(shares > 1 for *_, shares in found.values())


def test_a_post_known_from_shares_only(spark, tmp_path):
    # Made-up posts: "a" arrives by itself and in a later share, "b" only in shares, and "c" shares itself.
    share = lambda name, **held: json.dumps({"id": name, "verb": "share", "object": held})
    lines = [
        '{"id":"a","body":"old","retweetCount":1}', share("s1", id="a", retweetCount=7), share("s2", id="b", body="x"),
        share("s3", id="b", object={"id": "deep"}), '{"id":"s4","verb":"post","object":{"id":"no share"}}',
        '{"id":"c","verb":"share","body":"own","object":{"id":"c","body":"held"}}', share("s5", body="no id"),
    ]
    found = catalog(spark, write_tables(str(tmp_path / "some"), lines))
    assert set(found) == {"a", "b", "c", "s1", "s2", "s3", "s4", "s5"}
    assert found["a"] == (2, None, None, None, 7, True, 1)
    assert found["b"] == (4, None, None, None, None, False, 2)
    assert found["c"] == (6, None, None, "own", None, True, 1)
    assert catalog(spark, write_tables(str(tmp_path / "none"), [])) == {}
