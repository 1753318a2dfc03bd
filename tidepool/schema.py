"""The activity schema: every field of an archived post that the library reads.

Archive lines are JSON objects in the Activity Streams shape a collector
delivers.  The schema is fixed (no inference), so a field with the wrong JSON
type marks the whole line as malformed instead of silently changing types.

Three fields are kept as JSON text because their shape varies from line to
line: ``geo.coordinates`` (a point, a ring list or a line), ``actor.utcOffset``
and ``media.id`` (quoted or bare numbers).  Every integer is read as BIGINT so
that large user ids survive; narrower output columns are cast later.
"""

from __future__ import annotations

from pyspark.sql import types as T

CORRUPT_COLUMN = "_corrupt_record"

_S = T.StringType()
_L = T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_INDICES = T.ArrayType(_L)

HASHTAG = _struct(("text", _S), ("indices", _INDICES))
MENTION = _struct(("id", _L), ("id_str", _S), ("screen_name", _S), ("name", _S), ("indices", _INDICES))
URL = _struct(("url", _S), ("expanded_url", _S), ("display_url", _S), ("indices", _INDICES))
MEDIA_SIZE = _struct(("w", _L), ("h", _L), ("resize", _S))
MEDIA = _struct(
    ("id", _S),
    ("id_str", _S),
    ("type", _S),
    ("media_url", _S),
    ("media_url_https", _S),
    ("url", _S),
    ("expanded_url", _S),
    ("display_url", _S),
    ("indices", _INDICES),
    ("sizes", T.MapType(_S, MEDIA_SIZE)),
)

ACTOR = _struct(
    ("id", _S),
    ("preferredUsername", _S),
    ("displayName", _S),
    ("image", _S),
    ("link", _S),
    ("summary", _S),
    ("postedTime", _S),
    ("twitterTimeZone", _S),
    ("utcOffset", _S),
    ("verified", T.BooleanType()),
    ("languages", T.ArrayType(_S)),
    ("listedCount", _L),
    ("followersCount", _L),
    ("friendsCount", _L),
    ("statusesCount", _L),
)

_CORE_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("id", _S),
    ("verb", _S),
    ("postedTime", _S),
    ("body", _S),
    ("retweetCount", _L),
    ("generator", _struct(("displayName", _S))),
    ("inReplyTo", _struct(("link", _S))),
    ("geo", _struct(("type", _S), ("coordinates", _S))),
    (
        "gnip",
        _struct(
            ("matching_rules", T.ArrayType(_struct(("tag", _S)))),
            ("language", _struct(("value", _S))),
        ),
    ),
    ("actor", ACTOR),
    (
        "twitter_entities",
        _struct(
            ("hashtags", T.ArrayType(HASHTAG)),
            ("user_mentions", T.ArrayType(MENTION)),
            ("urls", T.ArrayType(URL)),
            ("media", T.ArrayType(MEDIA)),
        ),
    ),
)

# A shared post carries the shared activity under ``object`` with the same keys.
SHARED_ACTIVITY = _struct(*_CORE_FIELDS)

ACTIVITY = _struct(*_CORE_FIELDS, ("object", SHARED_ACTIVITY))

# A line is read as the item of a list; a slot beside it receives the text of one that failed.
LINE_SCHEMA = _struct(("line", T.ArrayType(ACTIVITY)), (CORRUPT_COLUMN, _S))
