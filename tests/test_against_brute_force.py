"""Spark plans against a plain-Python model, on the small table with odd rows."""

from collections import Counter, defaultdict

import brute
import pytest
from conftest import rows_of

from tidepool.plans import analytics, dedupe, graph, search, tokens


@pytest.fixture(scope="module")
def model(odd):
    rows = rows_of(odd)
    return rows, brute.activities(rows)


def test_graph(spark, odd, model):
    _, acts = model
    pairs = brute.mention_pairs(acts)
    assert sorted(tuple(r) for r in graph.mention_pairs(spark, odd).collect()) == sorted(pairs)
    weights = Counter((p[2], p[4]) for p in pairs)
    assert {(r.src, r.dst): r.weight for r in graph.mention_edges(spark, odd).collect()} == dict(weights)
    names = defaultdict(list)
    for p in pairs:
        names[p[2]].append(p[3])
        names[p[4]].append(p[5])
    expected_names = {v: min((n for n in ns if n is not None), default=None) for v, ns in names.items()}
    assert dict(tuple(r) for r in graph.mention_vertices(spark, odd).collect()) == expected_names
    degree = Counter()
    for a, b in weights:
        degree[a] += 1
        degree[b] += 1
    assert dict(tuple(r) for r in graph.mention_degrees(spark, odd).collect()) == dict(degree)

    comp = brute.components(list(names), list(weights))
    got = {r.id: (r.component, r.size) for r in graph.mention_components(spark, odd).collect()}
    sizes = Counter(comp.values())
    assert got == {v: (c, sizes[c]) for v, c in comp.items()}

    core = brute.k_core(list(names), list(weights), 5)
    assert {r.id: r.core_degree for r in graph.mention_kcore(spark, odd).collect()} == core

    labels = brute.label_propagation(list(names), list(weights), 5)
    assert {r.id: r.community for r in graph.mention_communities(spark, odd).collect()} == labels

    kept = {v for v, d in degree.items() if d > 18}
    kept_edges = [(a, b) for a, b in weights if a in kept and b in kept]
    touching = Counter(v for a, b in kept_edges for v in {a, b})
    pruned = {r.id: r.kept_edges for r in graph.prune_by_degree(spark, odd, 18).collect()}
    assert pruned == {v: touching[v] for v in kept}

    top = [(r.rank, r.id, r.mentions) for r in graph.top_mentioned_users(spark, odd).collect()]
    received = Counter(p[4] for p in pairs)
    ranked = sorted(received.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    assert sorted(top) == [(i + 1, v, n) for i, (v, n) in enumerate(ranked)]


def test_tokens(spark, odd, model):
    _, acts = model
    got = {r.line_id: r.tokens for r in tokens.tokenize(spark, odd).collect()}
    assert got == {a[0]: brute.tokenize(a[3]) for a in acts}
    words = defaultdict(list)
    for r in tokens.word_tokens(spark, odd).orderBy("line_id", "pos").collect():
        words[r.line_id].append(r.token)
    expected = {a[0]: brute.plain_words(a[3]["body"]) for a in acts if a[3].get("body") is not None}
    assert dict(words) == {k: v for k, v in expected.items() if v}


def test_search(spark, odd, model):
    _, acts = model
    terms = defaultdict(list)
    for r in search.search_terms(spark, odd).orderBy("line_id", "pos").collect():
        terms[r.line_id].append(r.term)
    posts = {a[0]: brute.terms(a[3]["body"]) for a in acts if a[3].get("body")}
    assert dict(terms) == {k: v for k, v in posts.items() if v}

    queries = rows_of(odd, "query_lines")
    clauses = search.query_clause_table(spark, odd).collect()
    accepted = {c.query_id for c in clauses}
    by_query = defaultdict(list)
    for c in clauses:
        by_query[c.query_id].append(c.value)
    expected = {
        (line, q)
        for q, want in by_query.items()
        for line, t in posts.items()
        if all(w in t for w in want)
    }
    got = {(r.line_id, r.query_id) for r in search.match_query_table(spark, odd).collect()}
    assert got == expected
    assert {r.line_id for r in search.search_job(spark, odd).collect()} == {line for line, _ in expected}
    assert accepted <= {q["line_no"] for q in queries}

    scores = {(r.line_id, r.query_id): r.score for r in search.relevance_scores(spark, odd).collect()}
    idf = 1 + brute.math.log(0.5)
    for (line, q) in list(expected)[:300]:
        want = by_query[q]
        tf = Counter(posts[line])
        total = sum(brute.math.sqrt(tf[w]) * idf * idf for w in want)
        score = total / brute.math.sqrt(len(want) * idf * idf) * brute.lucene_norm(len(posts[line]))
        assert scores[(line, q)] == pytest.approx(score, rel=1e-9)


def test_analytics(spark, odd, model):
    _, acts = model
    src = Counter((a[3].get("generator") or {}).get("displayName") for a in acts)
    got = {r.source: r.posts for r in analytics.source_client_counts(spark, odd).collect()}
    assert got == dict(src)

    uses, posts = Counter(), Counter()
    for a in acts:
        hs = [h["text"].lower()[1:] if h["text"].lower().startswith("#") else h["text"].lower()
              for h in (a[3].get("twitter_entities") or {}).get("hashtags") or [] if h.get("text") is not None]
        uses.update(hs)
        posts.update(set(hs))
    ranked = sorted(uses.items(), key=lambda kv: (-kv[1], kv[0]))[:50]
    got = [(r.rank, r.hashtag, r.uses, r.posts) for r in analytics.top_hashtags(spark, odd).collect()]
    assert sorted(got) == [(i + 1, h, n, posts[h]) for i, (h, n) in enumerate(ranked)]

    hourly = Counter()
    for a in acts:
        t = brute.instant(a[3].get("postedTime"))
        hour = t.replace(minute=0, second=0, microsecond=0) if t else None
        for tag in brute.tags(a[3]):
            hourly[(tag, hour)] += 1
    got = {(r.tag, r.hour): r.n for r in analytics.hourly_rule_counts(spark, odd).collect()}
    assert got == dict(hourly)

    authors = defaultdict(set)
    for a in acts:
        uid = brute.status_number((a[3].get("actor") or {}).get("id"))
        for tag in set(brute.tags(a[3])):
            if uid is not None:
                authors[tag].add(uid)
            authors.setdefault(tag, set())
    got = {r.tag: r.authors for r in analytics.distinct_authors_per_rule(spark, odd).collect()}
    assert got == {t: len(u) for t, u in authors.items()}


def test_delivery(spark, odd, model):
    _, acts = model
    copies = Counter(a[3]["id"] for a in acts)
    last = {}
    for a in acts:
        if a[3]["id"] not in last or a[0] > last[a[3]["id"]]:
            last[a[3]["id"]] = a[0]
    got = {r.id: (r.line_id, r.copies) for r in dedupe.dedupe_activities(spark, odd).collect()}
    assert got == {i: (last[i], copies[i]) for i in copies}
    dup = {r.id: (r.lines, r.variants) for r in dedupe.duplicate_ids_report(spark, odd).collect()}
    texts = defaultdict(set)
    for a in acts:
        texts[a[3]["id"]].add(a[2])
    assert dup == {i: (n, len(texts[i])) for i, n in copies.items() if n > 1}


def test_sampling_is_reproducible(spark, odd, model):
    from tidepool.plans import approx

    _, acts = model
    a = {r.line_id for r in approx.sample_archive(spark, odd, 0.2, 7).collect()}
    b = {r.line_id for r in approx.sample_archive(spark, odd, 0.2, 7).repartition(5).collect()}
    assert a == b
    n = len(acts)
    assert abs(len(a) - n * 0.2) <= 5 * (n * 0.2 * 0.8) ** 0.5
