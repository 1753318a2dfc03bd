"""Error bounds of the approximate queries and held-out accuracy of the classifier."""

from collections import Counter, defaultdict

import brute
from conftest import rows_of

from tidepool.operators import language
from tidepool.plans import approx
from tidepool.plans.tables import activities


def test_approximate_aggregates_within_bounds(spark, sf001):
    acts = brute.activities(rows_of(sf001))

    authors = defaultdict(set)
    for a in acts:
        uid = brute.status_number((a[3].get("actor") or {}).get("id"))
        for tag in set(brute.tags(a[3])):
            authors[tag]
            if uid is not None:
                authors[tag].add(uid)
    est = {r.tag: r.authors_estimate for r in approx.approx_distinct_authors_per_rule(spark, sf001).collect()}
    assert est.keys() == authors.keys()
    for tag, users in authors.items():
        exact = len(users)
        if exact <= 1:
            assert est[tag] == exact
        else:
            assert abs(est[tag] - exact) <= 0.05 * exact

    uses = Counter()
    for a in acts:
        for h in (a[3].get("twitter_entities") or {}).get("hashtags") or []:
            if h.get("text") is not None:
                t = h["text"].lower()
                uses[t[1:] if t.startswith("#") else t] += 1
    total = sum(uses.values())
    got = {r.hashtag: r.uses_estimate for r in approx.approx_top_hashtags(spark, sf001).collect()}
    assert {h for h, n in uses.items() if n >= 0.01 * total} <= got.keys()
    assert all(uses[h] >= 0.005 * total for h in got)
    assert all(abs(n - uses[h]) <= 0.001 * total for h, n in got.items())

    values = defaultdict(list)
    for a in acts:
        rc = a[3].get("retweetCount")
        for tag in set(brute.tags(a[3])):
            if tag is not None and rc is not None:
                values[tag].append(rc)
    for r in approx.approx_retweet_quantiles(spark, sf001).collect():
        vs = sorted(values[r.tag])
        assert r.n == len(vs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in vs if x < v)
            hi = sum(1 for x in vs if x <= v)
            assert lo - 0.01 * len(vs) <= q * len(vs) <= hi + 0.01 * len(vs) + 1


def test_language_model_holds_out_a_fifth(spark, sf001, tmp_path):
    model = language.train(activities(spark, sf001), str(tmp_path / "model"))
    assert model.held_out_accuracy >= 0.9
    labelled = model.posts.where(model.posts.lang.isin(language.LANGUAGES))
    share = labelled.where(language.held_out(labelled.id)).count() / labelled.count()
    assert 0.15 < share < 0.25
    assert (tmp_path / "model" / "stages").exists()
    scored = language.predict(model.model, model.posts).select("predicted_lang", "confidence").collect()
    assert all(r.predicted_lang in language.LANGUAGES and 0 <= r.confidence <= 1 for r in scored)
