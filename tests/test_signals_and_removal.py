"""Withdrawn posts, trending terms and coordinated sharing against plain-Python versions."""

import json
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import brute
import pytest
from conftest import rows_of
from fixture_archive import write_tables

from tidepool.operators import removal
from tidepool.plans import runs, signals


def held(post):
    while isinstance(post, dict):
        yield post.get("id")
        post = post.get("object")


def test_withdrawn_posts_go_with_their_shares(spark, odd):
    keys = {r["key"] for r in rows_of(odd, "id_keys")}
    posts = brute.activities(rows_of(odd))
    left = Counter((line, raw) for line, _, raw, post in posts if not keys & set(held(post)))
    found = runs.purge_archive(spark, odd)
    assert 0 < left.total() < len(posts) and Counter(map(tuple, found.collect())) == left


def test_removal_reaches_any_depth(spark, tmp_path):
    # Made-up posts: each shares the one before it, and the last only answers one.
    post, lines = {"id": "p0"}, []
    for depth in range(5):
        lines.append(json.dumps(post))
        post = {"id": f"p{depth + 1}", "verb": "share", "object": post}
    lines += [lines[0].replace("p0", " p0"), '{"id":"q","inReplyTo":{"link":"p0"},"body":"p0 {{"}', '{"id":"p0","body":5}']
    ids = ["p0", "p0", "p3", "none"]
    tables = write_tables(str(tmp_path), lines, id_keys=ids)
    assert {r.line_id for r in runs.purge_archive(spark, tables).collect()} == {6, 7}
    archive, keys = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("archive_lines", "id_keys"))
    counts = removal.removal_counts(removal.withdrawn_lines(archive, keys), keys)
    assert {r.id: r.removed for r in counts.collect()} == {"p0": 5, "p3": 2, "none": 0}
    assert runs.purge_archive(spark, write_tables(str(tmp_path / "all"), lines, id_keys=[])).count() == 7


def trending(posts, factor, least):
    last = {}
    for line, _, _, post in sorted(posts, key=lambda p: p[0]):
        last[post["id"]] = post
    counts = defaultdict(Counter)
    for post in last.values():
        at = brute.instant(post.get("postedTime"))
        if post.get("body") and at:
            counts[at.replace(minute=0, second=0, microsecond=0)].update({None, *brute.terms(post["body"])})
    for hour, own in counts.items():
        before = sum((counts.get(hour - timedelta(hours=h), Counter()) for h in range(1, 25)), Counter())
        for term, n in own.items():
            if term is not None and n >= least and n * (before[None] + 1) > factor * own[None] * (before[term] + 1):
                yield (hour, term), (n, pytest.approx(own[None] * (before[term] + 1) / (before[None] + 1)))


@pytest.mark.parametrize("factor, least", [(3, 5), (2, 1)])
def test_trending_terms(spark, odd, factor, least):
    expected = dict(trending(brute.activities(rows_of(odd)), factor, least))
    found = signals.trending_terms(spark, odd, factor, least).selectExpr(
        "date_format(to_utc_timestamp(hour, current_timezone()), 'yyyy-MM-dd HH:mm:ss') AS hour", "term", "posts", "expected"
    )
    assert least > 1 or expected
    assert {(r.hour, r.term): (r.posts, r.expected) for r in found.collect()} == {(str(h), t): v for (h, t), v in expected.items()}


@pytest.mark.parametrize("window", [0, 30, 7200.5])
def test_coordinated_sharing(spark, odd, window):
    shares = defaultdict(set)
    for _, _, _, post in brute.activities(rows_of(odd)):
        user, at = brute.status_number(brute.g(post, "actor", "id")), brute.instant(post.get("postedTime"))
        original = brute.status_number(brute.g(post, "object", "id"))
        if post.get("verb") == "share" and None not in (user, at, original):
            shares[original].add((user, at))
    expected = Counter()
    for own in shares.values():
        near = (a for a in combinations(own, 2) if abs(a[0][1] - a[1][1]) <= timedelta(seconds=window))
        expected.update({tuple(sorted((a[0], b[0]))) for a, b in near if a[0] != b[0]})
    assert window < 60 or expected
    assert {(r.user_a, r.user_b): r.posts for r in signals.coordinated_sharing(spark, odd, window).collect()} == expected
