"""Licence notices: the automaton against all runs of words, and notices in made-up texts."""

import random

from tidepool.llm import licenses
from tidepool.llm.license_texts import PHRASES, TEMPLATES

MIT = next(text for label, text in TEMPLATES if label == "mit" and len(text) > 200)


def test_matching_statistics_equal_a_search_for_every_run():
    rng = random.Random(4)
    for _ in range(100):
        templates = [(str(i), " ".join(rng.choices("abc", k=rng.randint(1, 9)))) for i in range(4)]
        phrases = {"two": " ".join(rng.choices("abc", k=2)), "three": " ".join(rng.choices("abc", k=3))}
        known = licenses.Wordings(templates, phrases)
        sequences = [text.encode().split() for text in [*dict(templates).values(), *phrases.values()]]
        text = [rng.choice([b"a", b"b", b"c", b"d"]) for _ in range(40)]
        found = {end: (state, length) for end, state, length in licenses.matches(text, known)}
        for end in range(1, len(text) + 1):
            longest, places = 0, set()
            for size in range(1, end + 1):
                run = text[end - size : end]
                ends = {(i, at + size) for i, s in enumerate(sequences) for at in range(len(s)) if s[at : at + size] == run}
                if ends:
                    longest, places = size, ends
            state, length = found.get(end, (0, 0))
            assert (length, known.states[state].ends) == (longest, places)
        in_text, _ = licenses.scan(text, known, 0.8)
        assert sorted(in_text) == sorted(
            (label, at)
            for label, phrase in phrases.items()
            for at in range(len(text))
            if text[at : at + len(phrase.split())] == phrase.encode().split()
        )


def found_in(spark, texts):
    rows = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, notices string")
    return {row.doc_id: row for row in licenses.find_notices(rows).collect()}


def test_notices_whole_changed_and_partial(spark):
    words = MIT.split()
    changed = " ".join("someone" if i in (30, 60) else word for i, word in enumerate(words))
    texts = [f"Before. {MIT} After.", changed, " ".join(words[:40]), "We granted a permission, free of charge.", MIT + " " + MIT]
    found = found_in(spark, texts)
    assert [(n.label, n.start, n.share) for n in found[0].notices] == [("mit", 1, 1.0)]
    assert [n.label for n in found[1].notices] == ["mit"] and 0.9 < found[1].notices[0].share < 1
    assert found[2].notices == found[3].notices == []
    assert len(found[4].notices) == 2


def test_versions_are_told_apart_and_phrases_counted(spark):
    gpl = "Licensed under the GNU General Public License, version 3. GENERAL PUBLIC LICENSE"
    found = found_in(spark, [gpl, "cc-by cc by; cc\nBY", None, "", "all rights", "All rights reserved"])
    assert [n.label for n in found[0].notices][0] == "gpl-3.0"
    assert [(p.label, p.start) for p in found[0].phrases] == [("gpl", 4), ("gpl", 9)]
    assert [p.start for p in found[1].phrases] == [0, 2, 4]
    assert [found[i].n_words for i in range(2, 6)] == [0, 0, 2, 3]
    assert not any(found[i].phrases or found[i].notices for i in (2, 3, 4))
    assert [p.label for p in found[5].phrases] == ["reserved"]


def test_an_empty_table_and_every_wording(spark):
    assert found_in(spark, []) == {}
    for label, text in TEMPLATES:
        _, notices = licenses.scan(licenses.split_words(text.encode()), licenses.Wordings(TEMPLATES, PHRASES), 0.8)
        assert notices == [(label, 0, len(licenses.split_words(text.encode())), 1.0)]
