"""Licence notices in texts, found by matching against all known wordings at once.

The wordings form one suffix automaton over words.  Reading a text through it
gives, at every word, the longest run ending there that any wording holds.
Long runs that follow each other in a text as they do in a wording are chained
into a span, which may skip or change a few words; a span that covers enough of
its wording is a notice.  Short phrases count wherever their words stand in a row.

Null, empty and wordless texts hold nothing.  Rows are treated one by one, so
repeated rows give repeated results; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from tidepool.llm.byte_words import split_words, utf8
from tidepool.llm.license_texts import PHRASES, TEMPLATES

# Words of a run worth chaining, words that a chain may skip on either side, and
# the share of a wording's words that a notice has.
LONG_RUN = 3
LARGEST_GAP = 8
LEAST_SHARE = 0.8

FOUND = pa.struct([("label", pa.string()), ("start", pa.int64())])
SPAN = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("share", pa.float64())])
SPANS_TYPE = "array<struct<label: string, start: long, end: long, share: double>>"


@dataclass
class State:
    """All runs of words that end at the same places of the wordings."""

    length: int
    link: int
    steps: dict[bytes, int] = field(default_factory=dict)
    #: The wordings and places where these runs end.
    ends: set[tuple[int, int]] = field(default_factory=set)
    #: The phrases that these runs end with.
    phrases: list[tuple[str, int]] = field(default_factory=list)


class Wordings:
    """A suffix automaton over several sequences of words."""

    def __init__(self, templates: list[tuple[str, str]], phrases: dict[str, str]):
        texts = [*templates, *phrases.items()]
        self.states = [State(0, -1)]
        self.labels = [label for label, _ in texts]
        self.sizes = []
        for number, (_, text) in enumerate(texts):
            words, last = split_words(text.encode()), 0
            self.sizes.append(len(words))
            for place, word in enumerate(words):
                last = self.extend(last, word)
                self.states[last].ends.add((number, place + 1))
        by_length = sorted(range(1, len(self.states)), key=lambda state: self.states[state].length)
        for state in reversed(by_length):
            self.states[self.states[state].link].ends |= self.states[state].ends
        self.states[0].ends.clear()
        for label, text in phrases.items():
            words = split_words(text.encode())
            self.states[self.follow(words)].phrases.append((label, len(words)))
        for state in by_length:
            self.states[state].phrases += self.states[self.states[state].link].phrases

    def follow(self, words: list[bytes]) -> int:
        """The state of a run that some wording holds."""
        state = 0
        for word in words:
            state = self.states[state].steps[word]
        return state

    def split(self, state: int, word: bytes, target: int) -> int:
        """Give the runs that ``state`` leads to by ``word`` a state of their own, unless they have one."""
        states = self.states
        if states[target].length == states[state].length + 1:
            return target
        copy = len(states)
        states.append(State(states[state].length + 1, states[target].link, dict(states[target].steps)))
        states[target].link = copy
        while state >= 0 and states[state].steps.get(word) == target:
            states[state].steps[word] = copy
            state = states[state].link
        return copy

    def extend(self, last: int, word: bytes) -> int:
        """Add ``word`` after the sequence that ends at state ``last``."""
        states = self.states
        known = states[last].steps.get(word)
        if known is not None:
            return self.split(last, word, known)
        new = len(states)
        states.append(State(states[last].length + 1, 0))
        while last >= 0 and word not in states[last].steps:
            states[last].steps[word] = new
            last = states[last].link
        if last >= 0:
            states[new].link = self.split(last, word, states[last].steps[word])
        return new


def matches(words: list[bytes], known: Wordings) -> Iterator[tuple[int, int, int]]:
    """``(end, state, length)`` at every word of a text that ends a run which some wording holds."""
    states = known.states
    steps = [state.steps for state in states]
    first, state, length = steps[0], 0, 0
    for end, word in enumerate(words, 1):
        if word not in first:
            state = length = 0
            continue
        while word not in steps[state]:
            state = states[state].link
            length = states[state].length
        state, length = steps[state][word], length + 1
        yield end, state, length


def scan(words: list[bytes], known: Wordings, least_share: float) -> tuple[list, list]:
    """The phrases ``(label, start)`` and notices ``(label, start, end, share)`` of a text, in its order."""
    phrases, notices, open_chains = [], [], {}

    def close(wording: int) -> None:
        start, end, _, covered = open_chains.pop(wording)
        share = covered / known.sizes[wording]
        if share >= least_share:
            notices.append((start, end, covered, share, known.labels[wording]))

    def chain(end: int, state: int, length: int) -> None:
        """Add a run to the chains of every wording that holds it after what the chain has."""
        for wording, place in sorted(known.states[state].ends):
            if wording in open_chains:
                start, so_far, reached, covered = open_chains[wording]
                new = min(length, end - so_far, place - reached)
                if 0 < new and end - new - so_far <= LARGEST_GAP and place - new - reached <= LARGEST_GAP:
                    open_chains[wording] = (start, end, place, covered + new)
                    continue
                if place - length > 0 and end - so_far <= LARGEST_GAP:
                    continue
                close(wording)
            open_chains[wording] = (end - length, end, place, length)

    pending = None
    for end, state, length in matches(words, known):
        phrases += [(label, end - size) for label, size in known.states[state].phrases if size <= length]
        if pending and (end, length) != (pending[0] + 1, pending[2] + 1):
            chain(*pending)
        pending = (end, state, length) if length >= LONG_RUN else None
    if pending:
        chain(*pending)
    for wording in list(open_chains):
        close(wording)
    return sorted(phrases, key=lambda found: found[1]), best_notices(notices)


def best_notices(notices: list) -> list[tuple[str, int, int, float]]:
    """Of notices that overlap, such as those of two versions of a licence, the one with more words in common."""
    kept = []
    for notice in sorted(notices):
        start, _, *quality = notice
        if kept and start < kept[-1][1]:
            if quality > list(kept[-1][2:]):
                kept[-1] = notice
        else:
            kept.append(notice)
    return [(label, start, end, share) for start, end, _, share, label in kept]


def find_notices(
    documents: DataFrame,
    templates: list[tuple[str, str]] = TEMPLATES,
    phrases: dict[str, str] = PHRASES,
    least_share: float = LEAST_SHARE,
) -> DataFrame:
    """``doc_id, n_words, phrases, notices`` of every document.

    ``phrases`` lists ``label, start`` and ``notices`` ``label, start, end, share``,
    in words from 0, end exclusive; ``share`` is how much of its wording a notice has.
    Notices don't overlap.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Wordings(templates, phrases)
        for batch in batches:
            sizes, places, spans = [], [], []
            for text in utf8(batch["text"]):
                words = split_words(text)
                in_text, notices = scan(words, known, least_share)
                sizes.append(len(words))
                places.append([{"label": label, "start": start} for label, start in in_text])
                spans.append([dict(zip(("label", "start", "end", "share"), notice)) for notice in notices])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(places, pa.list_(FOUND)), pa.array(spans, pa.list_(SPAN))],
                names=["doc_id", "n_words", "phrases", "notices"],
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_words long, phrases array<struct<label: string, start: long>>, notices {SPANS_TYPE}"
    return documents.select("doc_id", "text").mapInArrow(find, schema)
