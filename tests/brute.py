"""Plain-Python model of the archive rules, used to check the Spark plans.

It parses each line with the standard ``json`` module and applies the field
type rules directly, row by row.  It is slow and only meant for the small
tables the tests use.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from datetime import datetime, timezone

STR, INT, BOOL, ANY = "str", "int", "bool", "any"


def _obj(**fields):
    return ("obj", fields)


def _arr(elem):
    return ("arr", elem)


_INDICES = _arr(INT)
_CORE = dict(
    id=STR, verb=STR, postedTime=STR, body=STR, retweetCount=INT,
    generator=_obj(displayName=STR),
    inReplyTo=_obj(link=STR),
    geo=_obj(type=STR, coordinates=ANY),
    gnip=_obj(matching_rules=_arr(_obj(tag=STR)), language=_obj(value=STR)),
    actor=_obj(
        id=STR, preferredUsername=STR, displayName=STR, image=STR, link=STR, summary=STR,
        postedTime=STR, twitterTimeZone=STR, utcOffset=ANY, verified=BOOL, languages=_arr(STR),
        listedCount=INT, followersCount=INT, friendsCount=INT, statusesCount=INT,
    ),
    twitter_entities=_obj(
        hashtags=_arr(_obj(text=STR, indices=_INDICES)),
        user_mentions=_arr(_obj(id=INT, id_str=STR, screen_name=STR, name=STR, indices=_INDICES)),
        urls=_arr(_obj(url=STR, expanded_url=STR, display_url=STR, indices=_INDICES)),
        media=_arr(_obj(
            id=ANY, id_str=STR, type=STR, media_url=STR, media_url_https=STR, url=STR,
            expanded_url=STR, display_url=STR, indices=_INDICES,
            sizes=("map", _obj(w=INT, h=INT, resize=STR)),
        )),
    ),
)
SPEC = ("obj", dict(_CORE, object=("obj", _CORE)))


def _ok(value, spec) -> bool:
    if value is None or spec == ANY:
        return True
    if spec == STR:
        return isinstance(value, str)
    if spec == INT:
        return isinstance(value, int) and not isinstance(value, bool) and -(2**63) <= value < 2**63
    if spec == BOOL:
        return isinstance(value, bool)
    kind, inner = spec
    if kind == "arr":
        return isinstance(value, list) and all(_ok(v, inner) for v in value)
    if kind == "map":
        return isinstance(value, dict) and all(_ok(v, inner) for v in value.values())
    if not isinstance(value, dict):
        return False
    return all(_ok(value[k], s) for k, s in inner.items() if k in value)


def classify(raw: str):
    """('empty'|'malformed'|'not_activity'|'activity', parsed object or None)."""
    if raw == "":
        return "empty", None
    try:
        obj = json.loads(raw)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict) or not _ok(obj, SPEC):
        return "malformed", None
    if obj.get("id") is None:
        return "not_activity", obj
    return "activity", obj


def activities(rows):
    """[(line_id, file_name, raw, obj)] of accepted lines."""
    out = []
    for r in rows:
        kind, obj = classify(r["raw"])
        if kind == "activity":
            out.append((r["line_id"], r["file_name"], r["raw"], obj))
    return out


def g(obj, *path):
    for p in path:
        if not isinstance(obj, dict):
            return None
        obj = obj.get(p)
    return obj


def tags(obj):
    rules = g(obj, "gnip", "matching_rules") or []
    return [r.get("tag") if isinstance(r, dict) else None for r in rules]


_ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$")


def instant(text):
    if not isinstance(text, str) or not _ISO.match(text):
        return None
    t = text.replace("Z", "+00:00")
    m = re.match(r"^(.*T\d{2}:\d{2}:\d{2})(\.\d+)?([+-]\d{2}:\d{2})$", t)
    frac = (m.group(2) or ".0")[1:7].ljust(6, "0")
    try:
        dt = datetime.fromisoformat(m.group(1) + "." + frac + m.group(3))
    except ValueError:
        return None
    return dt.astimezone(timezone.utc).replace(tzinfo=None)


def to_long(text):
    if not isinstance(text, str) or not re.fullmatch(r"\s*[+-]?\d+\s*", text):
        return None
    v = int(text)
    return v if -(2**63) <= v < 2**63 else None


def status_number(text):
    if text is None:
        return None
    part = text.rsplit(":", 1)[-1] if text.count(":") >= 2 else text
    return to_long(part)


def rule_counts(acts):
    c = Counter()
    for _, _, _, o in acts:
        for t in tags(o):
            c[t] += 1
    return c


def mention_pairs(acts):
    out = []
    for line_id, _, _, o in acts:
        actor = o.get("actor")
        if actor is None:
            continue
        aid = actor.get("id")
        src = to_long(aid.replace("id:twitter.com:", "")) if isinstance(aid, str) else None
        for pos, m in enumerate(g(o, "twitter_entities", "user_mentions") or []):
            ids = m.get("id_str")
            if ids is None or ids == "":
                continue
            dst = to_long(ids)
            if src is None or dst is None:
                continue
            out.append((line_id, pos, src, actor.get("preferredUsername"), dst, m.get("screen_name")))
    return out


STOP = set("a an and are as at be but by for if in into is it no not of on or such that the their then there these they this to was will with".split())


def words(text):
    """Unicode words as the search analyzer splits them (Han and Hiragana one per character)."""
    import regex

    pat = regex.compile(
        r"[\p{Han}\p{Hiragana}]|[\p{L}\p{M}\p{Nd}_--[\p{Han}\p{Hiragana}]]+"
        r"(?:(?:(?<=\p{L})[.:'’](?=\p{L})|(?<=\p{Nd})[.,;'’](?=\p{Nd}))[\p{L}\p{M}\p{Nd}_--[\p{Han}\p{Hiragana}]]+)*",
        regex.V1,
    )
    return pat.findall(text.lower())


def terms(text):
    return [w for w in words(text) if w not in STOP]


def lucene_norm(n_terms):
    x = 1 / math.sqrt(n_terms)
    u = 2.0 ** (math.floor(math.log2(x)) - 2)
    return math.floor(x / u) * u




def language(o):
    gn = o.get("gnip")
    if isinstance(gn, dict) and gn.get("language") is not None:
        return gn["language"].get("value")
    return "und"


def entity_tokens(o):
    te = o.get("twitter_entities") or {}
    out = ["#" + h["text"] for h in te.get("hashtags") or [] if h.get("text") is not None]
    out += ["@" + m["screen_name"] for m in te.get("user_mentions") or [] if m.get("screen_name") is not None]
    out += [u["expanded_url"] for u in te.get("urls") or [] if u.get("expanded_url") is not None]
    out += [m["expanded_url"] for m in te.get("media") or [] if m.get("expanded_url") is not None]
    return out


_PUNCT = set('!"#$%&\'()*+,-./:;<=>?@[\\]^_`{|}~\n\t')


def plain_words(text):
    return [w for w in "".join(" " if c in _PUNCT else c for c in text).split(" ") if w]


def tokenize(o):
    ents = entity_tokens(o)
    body = o.get("body")
    if body is None:
        return ents
    for t in ents:
        if t:
            body = body.replace(t, " ")
    return ents + plain_words(body)


def components(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in vertices}


def k_core(vertices, edges, k):
    alive = set(vertices)
    while True:
        deg = Counter()
        for a, b in edges:
            if a in alive and b in alive:
                deg[a] += 1
                deg[b] += 1
        drop = {v for v in alive if deg[v] < k}
        if not drop:
            return {v: deg[v] for v in alive}
        alive -= drop


def label_propagation(vertices, edges, steps):
    links = {v: [] for v in vertices}
    for a, b in edges:
        if a != b:
            links[a].append(b)
            links[b].append(a)
    labels = {v: v for v in vertices}
    for _ in range(steps):
        new = {}
        for v in vertices:
            if not links[v]:
                new[v] = labels[v]
                continue
            c = Counter(labels[u] for u in links[v])
            top = max(c.values())
            new[v] = min(lab for lab, n in c.items() if n == top)
        labels = new
    return labels
