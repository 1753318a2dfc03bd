"""Text functions: search terms, plain words and entity tokens.

Two analyzers live here.  The *search* analyzer lowercases text and splits
it into Unicode words (approximating UAX #29 word breaks), then drops English
stop words.  The *token* analyzer keeps case and stop words: it blanks ASCII
punctuation and splits on spaces, after entity tokens (hashtags, mentions and
links) were taken out whole.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: a run of letters, marks, digits and '_', where one of . : ' ’ between
# two letters, or one of . , ; ' ’ between two digits, stays inside the word.
# Each Han or Hiragana character is a word by itself.
WORD_PATTERN = (
    r"[\p{IsHan}\p{IsHiragana}]"
    r"|[\p{L}\p{M}\p{Nd}_&&[^\p{IsHan}\p{IsHiragana}]]+"
    r"(?:(?:(?<=\p{L})[.:'’](?=\p{L})|(?<=\p{Nd})[.,;'’](?=\p{Nd}))"
    r"[\p{L}\p{M}\p{Nd}_&&[^\p{IsHan}\p{IsHiragana}]]+)*"
)

# English stop words removed from search terms (the classic list of 33).
STOP_WORDS = (
    "a an and are as at be but by for if in into is it no not of on or such "
    "that the their then there these they this to was will with"
).split()

# ASCII punctuation, newline and tab: the characters that separate plain words.
PUNCTUATION = r"[\p{Punct}\n\t]"


def search_words(text: Column) -> Column:
    """Lowercased Unicode words, stop words kept (phrase matching uses these)."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0), F.array().cast("array<string>"))


def drop_stop_words(words: Column) -> Column:
    stop = F.array(*[F.lit(w) for w in STOP_WORDS])
    return F.filter(words, lambda w: ~F.array_contains(stop, w))


def search_terms(text: Column) -> Column:
    """Lowercased Unicode words without stop words, in order, repeats kept."""
    return drop_stop_words(search_words(text))


def plain_words(text: Column) -> Column:
    """ASCII punctuation, newline and tab become spaces; split on spaces; no empty pieces."""
    spaced = F.regexp_replace(text, PUNCTUATION, " ")
    return F.coalesce(F.filter(F.split(spaced, " "), lambda w: F.length(w) > 0), F.array().cast("array<string>"))


def entity_tokens(entities: Column) -> Column:
    """Hashtags ('#' + text), mentions ('@' + screen name), then expanded link and
    media URLs, each group in its array order; NULL texts are skipped."""
    empty = F.array().cast("array<string>")

    def strings(arr: Column, make) -> Column:
        return F.coalesce(F.filter(F.transform(arr, make), lambda t: t.isNotNull()), empty)

    return F.concat(
        strings(entities.getField("hashtags"), lambda h: F.concat(F.lit("#"), h.getField("text"))),
        strings(entities.getField("user_mentions"), lambda m: F.concat(F.lit("@"), m.getField("screen_name"))),
        strings(entities.getField("urls"), lambda u: u.getField("expanded_url")),
        strings(entities.getField("media"), lambda m: m.getField("expanded_url")),
    )


def strip_tokens(text: Column, tokens: Column) -> Column:
    """Replace every literal occurrence of each token, in list order, with one space."""
    return F.aggregate(tokens, text, lambda acc, t: F.replace(acc, t, F.lit(" ")))
