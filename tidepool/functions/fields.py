"""Column expressions that turn raw activity fields into typed values.

Every function here is a composition of built-in Spark functions, so it runs
inside the JVM, takes part in whole-stage code generation and never calls
back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instants as the archive writes them: seconds, optional fraction and
# a zone of Z or +HH:MM / -HH:MM.  Anything else is not an instant.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"

# The prefix of author ids in the archive format.
ACTOR_ID_PREFIX = "id:twitter.com:"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def numeric_id(c: Column | str) -> Column:
    """The number that ends a colon-separated id (``tag:host,2005:101`` -> 101).

    The part after the last colon is taken when the id holds at least two
    colons; otherwise the whole text is read.  Text that is not a long gives
    NULL.
    """
    c = _col(c)
    digits = F.when(F.size(F.split(c, ":")) >= 3, F.substring_index(c, ":", -1)).otherwise(c)
    return digits.try_cast("bigint")


def actor_number(c: Column | str) -> Column:
    """An author id with the format's literal prefix removed, as a long."""
    return F.replace(_col(c), F.lit(ACTOR_ID_PREFIX), F.lit("")).try_cast("bigint")


def utc_instant(c: Column | str) -> Column:
    """An ISO-8601 date-time honouring its zone, as a UTC timestamp, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_INSTANT), c.try_cast("timestamp"))


def first_of(arr: Column | str) -> Column:
    """First element of an array, NULL when empty or absent."""
    return F.get(_col(arr), 0)


def last_of(arr: Column | str) -> Column:
    """Last element of an array, NULL when empty or absent."""
    return F.try_element_at(_col(arr), F.lit(-1))


def as_int(c: Column | str) -> Column:
    return _col(c).try_cast("int")


def rule_tags(activity_gnip: Column | str = "gnip") -> Column:
    """Tags of the matching rules in order, repeats and NULLs kept, never NULL."""
    rules = _col(activity_gnip).getField("matching_rules")
    return F.coalesce(F.transform(rules, lambda r: r.getField("tag")), F.array().cast("array<string>"))


def language(gnip: Column | str = "gnip") -> Column:
    """Detected language, or 'und' when the activity states none."""
    g = _col(gnip)
    return F.when(g.getField("language").isNotNull(), g.getField("language").getField("value")).otherwise(F.lit("und"))


def is_share(verb: Column | str = "verb") -> Column:
    return F.coalesce(_col(verb) == F.lit("share"), F.lit(False))


def reply_screen_name(link: Column | str) -> Column:
    """Screen name of a reply link: cut through the last 'twitter.com/' and from '/statuses/'."""
    c = _col(link)
    after_host = F.when(
        F.instr(c, "twitter.com/") > 0, F.substring_index(c, "twitter.com/", -1)
    ).otherwise(c)
    return F.when(
        F.instr(after_host, "/statuses/") > 0, F.substring_index(after_host, "/statuses/", 1)
    ).otherwise(after_host)


def lower_hashtag(text: Column | str) -> Column:
    """A hashtag lowercased with one leading '#' removed."""
    return F.lower(F.regexp_replace(_col(text), "^#", ""))


def url_host(url: Column | str) -> Column:
    """Host part of a URL: after '://' up to '/', '?', '#' or ':'; NULL without '://'."""
    c = _col(url)
    return F.when(
        F.instr(c, "://") > 0,
        F.lower(F.regexp_extract(c, r"(?s)^.*?://([^/?#:]*)", 1)),
    )
