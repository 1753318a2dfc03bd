"""Repeated page ids, texts without letters, and long texts.  All rows are made up for the tests."""

import random

import numpy as np

from tidepool.llm import archives, language_id


def test_a_repeated_page_id_keeps_each_payload(spark):
    own, shared = "own payload " * 20, "shared payload " * 20
    rows = [(1, "u1", shared), (5, "u5", shared), (5, "u5", own)]
    found = archives.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    kinds = sorted((row.page_id, row.record_type, row.refers_to, row.payload_bytes) for row in found)
    assert kinds == [(1, "response", None, len(shared)), (5, "response", None, len(own)), (5, "revisit", 1, len(shared))]


def test_fractions_and_digits_are_no_letters(spark):
    languages = [("a b c d e", "x"), ("é è ê ë à", "y")] * 3
    model = language_id.train(spark.createDataFrame(languages, "text string, lang string"))
    texts = [(0, "½ ² 12 _"), (1, "½ a"), (2, None), (3, ""), (4, "é")]
    found = language_id.predict(spark.createDataFrame(texts, "doc_id long, text string"), model).collect()
    assert {row.doc_id: row.lang_pred for row in found} == {0: "und", 1: "x", 2: "und", 3: "und", 4: "y"}


def test_long_texts_have_the_same_grams_in_parts(monkeypatch):
    text = "".join(random.Random(1).choices("abc é", k=500))
    whole = language_id.gram_counts(text)
    assert whole.sum() == 500 + 501 + 500
    for size in (1, 7, 499, 500, 501, 502):
        monkeypatch.setattr(language_id, "CHARACTERS_AT_ONCE", size)
        assert np.array_equal(language_id.gram_counts(text), whole)
