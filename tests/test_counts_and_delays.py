"""Counts per tag, author, original, host and media type, link records and delays against plain Python."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from urllib.parse import urlsplit

import brute
import pytest
from conftest import rows_of

from tidepool.plans import analytics, dedupe


@pytest.fixture(scope="module")
def posts(odd):
    return [(line, file, post) for line, file, _, post in brute.activities(rows_of(odd))]


def entities(post, kind, field):
    return [e.get(field) if isinstance(e, dict) else None for e in brute.g(post, "twitter_entities", kind) or []]


def counted(values_of, posts):
    """How often each value is used, and by how many posts."""
    uses, users = Counter(), Counter()
    for _, _, post in posts:
        own = values_of(post)
        uses.update(own)
        users.update(set(own))
    return {value: (uses[value], users[value]) for value in uses}


def test_counts_per_tag(spark, odd, posts):
    languages, hashtags = Counter(), Counter()
    for _, _, post in posts:
        tags = set(brute.tags(post))
        languages.update((tag, brute.language(post)) for tag in tags)
        texts = {t.removeprefix("#").lower() for t in entities(post, "hashtags", "text") if t is not None}
        hashtags.update((tag, text) for tag in tags - {None} for text in texts)
    assert {(r.tag, r.lang): r.posts for r in analytics.rule_language_counts(spark, odd).collect()} == languages
    assert {(r.tag, r.hashtag): r.posts for r in analytics.hashtag_counts_by_rule(spark, odd).collect()} == hashtags


def test_counts_per_media_type_and_host(spark, odd, posts):
    types = counted(lambda post: entities(post, "media", "type"), posts)
    assert types and {r.type: (r["items"], r.posts) for r in analytics.media_type_counts(spark, odd).collect()} == types

    def hosts(post):
        links = entities(post, "urls", "expanded_url") + entities(post, "media", "expanded_url")
        return [urlsplit(link).hostname or "" for link in links if link and "://" in link]

    found = {r.host: (r.links, r.posts) for r in analytics.url_domain_counts(spark, odd).collect()}
    assert found and found == counted(hosts, posts)


def test_authors_and_originals(spark, odd, posts):
    authors, originals = defaultdict(list), defaultdict(list)
    for _, _, post in posts:
        user, share = brute.status_number(brute.g(post, "actor", "id")), post.get("verb") == "share"
        authors[user].append((share, brute.instant(post.get("postedTime"))))
        if share:
            originals[brute.status_number(brute.g(post, "object", "id"))].append((user, post.get("retweetCount")))
    del authors[None]
    originals.pop(None, None)
    known = lambda values: [v for v in values if v is not None]
    span = lambda own: (min(known(t for _, t in own), default=None), max(known(t for _, t in own), default=None))
    times = ["date_format(to_utc_timestamp({0}, current_timezone()), 'yyyy-MM-dd HH:mm:ss.SSSSSS') AS {0}".format(c) for c in ("first_post", "last_post")]
    read = lambda text: text and datetime.fromisoformat(text)
    found = analytics.author_activity_counts(spark, odd).selectExpr("user_id", "posts", "shares", *times).collect()
    assert {r.user_id: (r.posts, r.shares, read(r.first_post), read(r.last_post)) for r in found} == {
        user: (len(own), sum(share for share, _ in own), *span(own)) for user, own in authors.items()
    }
    found = analytics.retweet_counts_by_original(spark, odd).collect()
    assert {r.retweeted_status_id: (r.shares, r.sharers, r.max_retweet_count) for r in found} == {
        original: (len(own), len(set(known(u for u, _ in own))), max(known(n for _, n in own), default=None))
        for original, own in originals.items()
    }


def test_late_arrivals(spark, odd, posts):
    expected = Counter()
    for line, file, post in posts:
        posted, stamp = brute.instant(post.get("postedTime")), (file or "").rpartition("/")[2].partition("_activities")[0]
        if posted and stamp.isdigit() and len(stamp) == 12:
            delay = datetime.strptime(stamp, "%Y%m%d%H%M") - posted
            if delay > timedelta(hours=1):
                expected[line, post["id"], delay // timedelta(seconds=1)] += 1
    found = dedupe.late_arrivals(spark, odd).select("line_id", "id", "delay_seconds").collect()
    assert expected and Counter(map(tuple, found)) == expected
