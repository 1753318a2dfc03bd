"""Pairs within posts, reply edges and share edges against plain-Python counts."""

from collections import Counter, defaultdict
from itertools import combinations

import brute
import pytest
from conftest import rows_of

from tidepool.plans import analytics, graph


@pytest.fixture(scope="module")
def posts(odd):
    return [a[3] for a in brute.activities(rows_of(odd))]


def found(df):
    return {tuple(r)[:2]: tuple(r)[2:] for r in df.collect()}


def test_pairs_within_posts(spark, odd, posts):
    tags, hashtags = Counter(), Counter()
    for post in posts:
        tags.update(combinations(sorted({t for t in brute.tags(post) if t is not None}), 2))
        texts = [h.get("text") for h in brute.g(post, "twitter_entities", "hashtags") or []]
        hashtags.update(combinations(sorted({t.removeprefix("#").lower() for t in texts if t is not None}), 2))
    assert tags and found(analytics.rule_overlap(spark, odd)) == {k: (n,) for k, n in tags.items()}
    assert hashtags and found(analytics.hashtag_cooccurrence(spark, odd)) == {k: (n,) for k, n in hashtags.items()}


def test_reply_and_share_edges(spark, odd, posts):
    replies, shares, originals = Counter(), Counter(), defaultdict(set)
    for post in posts:
        name, link = brute.g(post, "actor", "preferredUsername"), brute.g(post, "inReplyTo", "link")
        if name is not None and link is not None:
            replies[name, link.rpartition("twitter.com/")[2].partition("/statuses/")[0]] += 1
        pair = tuple(brute.status_number(brute.g(post, *path)) for path in (("actor", "id"), ("object", "actor", "id")))
        if post.get("verb") == "share" and None not in pair:
            shares[pair] += 1
            originals[pair] |= {brute.status_number(brute.g(post, "object", "id"))} - {None}
    assert replies and found(graph.reply_edges(spark, odd)) == {k: (n,) for k, n in replies.items()}
    assert shares and found(graph.share_edges(spark, odd)) == {k: (n, len(originals[k])) for k, n in shares.items()}
