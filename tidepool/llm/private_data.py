"""Personal data in texts: fixed patterns, and further spans chosen by boosted trees.

E-mail and IP addresses, card and phone numbers in their usual form are always
found.  High-recall generators also propose unusual forms (an address spelled
with "at" and "dot", a card number with odd separators, a phone number without
its plus sign), and gradient-boosted trees on format and context decide about
them.  The trees learn from what the fixed patterns accept and reject.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]
LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

SPELLED_EMAIL = re.compile(
    r"[A-Za-z0-9._%+-]{1,64} ?[(\[{ ](?:at|AT)[)\]} ] ?[A-Za-z0-9-]{1,63}(?: ?[(\[{ ](?:dot|DOT)[)\]} ] ?[A-Za-z0-9-]{1,63})+"
)
ODD_CARD = re.compile(r"(?<![0-9])[0-9]{4}(?:[ ._/–-]{1,3}[0-9]{2,7}){2,4}(?![0-9])")
BARE_PHONE = re.compile(r"(?<![0-9+.-])(?:\([0-9]{3}\) ?|00[1-9])[0-9](?:[ .-]?[0-9]){5,12}(?![0-9])")

# Words that announce personal data when they stand before it.
HINTS = re.compile(r"(?i)\b(?:e-?mail|mail|contact|ip|host|card|visa|phone|tel|call|fax|mobile)\b\W*$")
BINS = 32
# Examples taken from one training document.
EXAMPLES = 50
Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def accepts(kind: int, span: str) -> bool:
    """Whether a span in a kind's usual form holds a valid value."""
    if kind == 0:
        return True
    if kind == 1:
        parts = [part.lstrip("0") for part in span.split(".")]
        return all(len(part) <= 3 and int(part or "0") <= 255 for part in parts)
    digits = "".join(DIGIT.findall(span))
    return 13 <= len(digits) <= 19 and passes_luhn(digits) if kind == 2 else 9 <= len(digits) <= 15


def emails(text: str) -> list[Span]:
    """E-mail addresses, found from each at sign outwards, in time linear in the text."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            found.append((0, start, match.end()))
        free = match.end() if match else at + 1
        at = text.find("@", free)
    return found


def usual_forms(text: str) -> list[Span]:
    """Every span in the usual form of a kind, valid or not."""
    spans = emails(text) if "@" in text else []
    if DIGIT.search(text):
        for kind, pattern in ((1, IP), (2, CARD), (3, PHONE)):
            spans += [(kind, *match.span()) for match in pattern.finditer(text)]
    return spans


def unusual_forms(text: str) -> list[Span]:
    spans = [(0, *m.span()) for m in SPELLED_EMAIL.finditer(text)] if re.search("(?i)[^a-z]dot[^a-z]", text) else []
    if DIGIT.search(text):
        for kind, pattern in ((2, ODD_CARD), (3, BARE_PHONE)):
            spans += [(kind, *match.span()) for match in pattern.finditer(text)]
    return spans


def features(text: str, span: Span) -> list[int]:
    """Small whole numbers that describe a span's format and what stands around it."""
    kind, start, end = span
    found = text[start:end]
    groups = re.findall("[0-9]+", found)
    digits = "".join(groups)
    before, after = text[start - 1 : start], text[end : end + 1]
    values = [
        kind,
        len(digits),
        len(digits) > 1 and passes_luhn(digits),
        len(groups),
        max(map(len, groups), default=0),
        max((len(g.lstrip("0")) for g in groups), default=0) if kind == 1 else 0,
        kind == 1 and all(len(g) <= 3 and int(g) <= 255 for g in groups),
        sum(c.isalpha() for c in found),
        before.isalnum(),
        after.isalnum(),
        bool(HINTS.search(text, max(0, start - 20), start)),
    ]
    return [min(int(v), BINS - 1) for v in values]


@dataclass
class BoostedTrees:
    """Trees of depth two: a root split, then a split on each side."""

    splits: list[tuple[tuple[int, int], tuple[int, int], tuple[int, int]]]
    leaves: list[np.ndarray]
    #: The least score at which a span of each kind is taken.
    thresholds: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for splits, leaves in zip(self.splits, self.leaves):
            total += leaves[leaf_of(rows, splits)]
        return 1 / (1 + np.exp(-total))


def leaf_of(rows: np.ndarray, splits: tuple[tuple[int, int], ...]) -> np.ndarray:
    (root, root_at), *below = splits
    right = rows[:, root] > root_at
    nested = [rows[:, feature] > at for feature, at in below]
    return 2 * right + np.where(right, nested[1], nested[0])


def best_split(rows: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple[int, int]:
    """The feature and value whose two sides fit the gradients best."""
    best, found = -1.0, (0, BINS)
    for feature in range(rows.shape[1]):
        g = np.cumsum(np.bincount(rows[:, feature], slope, BINS))
        h = np.cumsum(np.bincount(rows[:, feature], curve, BINS))
        gain = g**2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1)
        if gain.max() > best:
            best, found = float(gain.max()), (feature, int(gain.argmax()))
    return found


def boost(rows: np.ndarray, labels: np.ndarray, trees: int = 40, rate: float = 0.3, precision: float = 0.99) -> BoostedTrees:
    """Fit trees on four fifths of the examples and set each kind's threshold on the rest.

    A threshold is the least score from which on ``precision`` of the examples
    kept aside are right; a kind without such a score takes no further spans.
    """
    aside = np.arange(len(rows)) % 5 == 4
    x, y = rows[~aside], labels[~aside]
    model, total = BoostedTrees([], [], np.full(len(KINDS), np.inf)), np.zeros(len(x))
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = chance - y, chance * (1 - chance)
        root = best_split(x, slope, curve)
        right = x[:, root[0]] > root[1]
        splits = (root, *(best_split(x[side], slope[side], curve[side]) for side in (~right, right)))
        leaf = leaf_of(x, splits)
        model.splits.append(splits)
        model.leaves.append(-rate * np.bincount(leaf, slope, 4) / (np.bincount(leaf, curve, 4) + 1))
        total += model.leaves[-1][leaf]
    scores = model.scores(rows[aside])
    for kind in range(len(KINDS)):
        own = rows[aside][:, 0] == kind
        order = np.argsort(-scores[own], kind="stable")
        right = np.cumsum(labels[aside][own][order]) / np.arange(1, own.sum() + 1)
        good = np.flatnonzero(right >= precision)
        if len(good):
            model.thresholds[kind] = max(0.5, scores[own][order][good[-1]])
    return model


def train(documents: DataFrame, most: int = 20_000) -> BoostedTrees | None:
    """Learn from the spans in usual form of about ``most`` documents, picked by a hash of the text.

    Copies of a text count once.  Valid spans are the positive examples, invalid ones the negative.  Without
    examples of both there is no model.
    """
    share = min(1.0, most / max(1, documents.count()))

    @F.pandas_udf("array<array<int>>")
    def examples(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [[*features(t, s), int(accepts(s[0], t[s[1] : s[2]]))] for s in usual_forms(t)[:EXAMPLES]])

    picked = documents.select("text").where(
        F.col("text").rlike("[0-9@]") & (F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30))
    ).distinct()
    found = sorted(tuple(e) for row in picked.select(examples("text").alias("e")).collect() for e in row["e"])
    if not found or len({e[-1] for e in found}) < 2:
        return None
    table = np.random.default_rng(0).permutation(np.array(found))
    return boost(table[:, :-1], table[:, -1])


def spans_of(text: str | None, model: BoostedTrees | None) -> tuple[list[Span], list[Span]]:
    """The spans of the fixed patterns, and the further ones that the model takes."""
    if not text:
        return [], []
    base = [s for s in usual_forms(text) if accepts(s[0], text[s[1] : s[2]])]
    proposed = unusual_forms(text) if model else []
    if not proposed:
        return base, []
    rows = np.array([features(text, s) for s in proposed])
    scores = model.scores(rows)
    added: list[Span] = []
    for i in np.argsort(-scores, kind="stable"):
        kind, start, end = proposed[i]
        free = all(end <= s[1] or s[2] <= start for s in base + added)
        if scores[i] >= model.thresholds[kind] and free:
            added.append(proposed[i])
    return base, added


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in sorted(spans))


def find(documents: DataFrame, model: BoostedTrees | None) -> DataFrame:
    """Add ``base_spans`` and ``spans``: ``kind:start:end``, comma-joined, in code points.

    ``spans`` holds the spans of the fixed patterns and those the model adds.
    A null or empty text has none.  Other columns stay, except older ones of
    the two added names.
    """

    @F.pandas_udf("base_spans string, spans string")
    def search(texts: pd.Series) -> pd.DataFrame:
        found = [spans_of(text, model) for text in texts]
        return pd.DataFrame({"base_spans": [written(b) for b, _ in found], "spans": [written(b + a) for b, a in found]})

    kept = documents.drop("base_spans", "spans")
    return kept.withColumn("_found", search("text")).select(*kept.columns, "_found.base_spans", "_found.spans")


def redact(documents: DataFrame, model: BoostedTrees | None) -> DataFrame:
    """Replace every span found in ``text`` by its kind in angle brackets; all else stays.

    Overlapping spans are replaced together, under the kind of the first.
    """

    @F.pandas_udf("string")
    def hide(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: hidden(text, model), na_action="ignore")

    return documents.withColumn("text", hide("text"))


def hidden(text: str, model: BoostedTrees | None) -> str:
    base, added = spans_of(text, model)
    parts, done = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in base + added):
        if start >= done:
            parts += [text[done:start], f"<{KINDS[kind]}>"]
        done = max(done, end)
    return "".join(parts) + text[done:]
