"""Parse archive lines into typed activities and set the other lines aside.

``from_json`` runs inside a generator
(``explode`` over a one-element array) so that the optimizer can neither
duplicate the parse into several filter expressions nor prune the schema;
pruning would skip the type checks of unread fields and accept lines whose
fields have the wrong type.

The JSON reader takes a number or an object for text where the schema wants a
string.  Lines in which that may have happened, going by the text that came out,
are parsed a second time and get their text fields checked one by one.

A line is an *activity* when it is one JSON object whose fields all have
their schema types and whose ``id`` is a non-null string.  Other non-empty
lines are *malformed* (not JSON, not an object, truncated, a field of the
wrong type, white space only) or *not_activity* (well-typed JSON without an
id, such as collector control messages).  Empty lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions import fields
from tidepool.schema import ACTIVITY, CORRUPT_COLUMN, LINE_SCHEMA

EMPTY = "empty"
ACTIVITY_KIND = "activity"
MALFORMED = "malformed"
NOT_ACTIVITY = "not_activity"

_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "allowSingleQuotes": "false",
}

# Fields read as text that may hold any JSON value, by the record they stand in.
ANY_VALUE = {("geo", "coordinates"), ("actor", "utcOffset"), ("media", "id")}

ACTIVITY_FIELDS = [f.name for f in ACTIVITY.fields]

def _text_names(schema: T.DataType, parent: str = "") -> tuple[set[str], set[str]]:
    """Names of fields that are always text, and names that are something else somewhere."""
    if isinstance(schema, T.ArrayType):
        return _text_names(schema.elementType, parent)
    if isinstance(schema, T.MapType):
        return _text_names(schema.valueType, parent)
    text, other = set(), set()
    for field in schema.fields if isinstance(schema, T.StructType) else []:
        strict = isinstance(field.dataType, T.StringType) and (parent, field.name) not in ANY_VALUE
        (text if strict else other).add(field.name)
        below = _text_names(field.dataType, field.name)
        text, other = text | below[0], other | below[1]
    return text - other, other


# Names in front of values that are neither strings nor null.  Quotes inside
# JSON strings are escaped, so this only finds field names.
_OTHER_VALUE = r'"([A-Za-z_]++)"\s*+:\s*+[^"n\s]'
# An escaped ASCII character, which may hide a name.
_ESCAPED_NAME = r"\\u00[2-7]"
_ALWAYS_TEXT = sorted(_text_names(ACTIVITY)[0])
_BETWEEN = "\x00"
# What the JSON reader makes of a number, a boolean, a list or an object where text should be.
_NOT_A_STRING = rf"{_BETWEEN}(?:-?[0-9.]+(?:[eE][+-]?[0-9]+)?{_BETWEEN}|true{_BETWEEN}|false{_BETWEEN}|[\[{{])"


def _text_paths(schema: T.DataType, path: str = "$", name: str = "", parent: str = "") -> list[tuple[str, str]]:
    """Where text stands: ``(path, "")``, or a list's path and the path within its items."""
    if isinstance(schema, T.StringType):
        return [] if (parent, name) in ANY_VALUE else [(path, "")]
    if isinstance(schema, T.ArrayType):
        return [(path, inside) for inside, _ in _text_paths(schema.elementType, "$", name, parent)]
    if isinstance(schema, T.MapType):
        sizes = [_text_paths(schema.valueType, f"{path}.{size}", size, name) for size in PICTURE_SIZES]
        return [found for paths in sizes for found in paths]
    fields = schema.fields if isinstance(schema, T.StructType) else []
    return [found for f in fields for found in _text_paths(f.dataType, f"{path}.{f.name}", f.name, name)]


# Names under which a picture's sizes are given.
PICTURE_SIZES = ["thumb", "small", "medium", "large"]


def _text_is_text() -> str:
    """SQL that tells whether a line holds strings (or nulls) wherever the schema has text."""
    is_text = "coalesce(schema_of_variant(try_variant_get({0}, {1}, 'variant')) IN ('STRING', 'VOID'), true)"
    paths = _text_paths(ACTIVITY)
    # Lists as one literal each keep the plan small.
    single = " ".join(path for path, inside in paths if not inside)
    listed = " ".join(f"{path}|{inside}" for path, inside in paths if inside)
    items = (
        "forall(try_variant_get(line, substring_index(at, '|', 1), 'array<variant>'), "
        f"item -> {is_text.format('item', 'substring_index(at, \'|\', -1)')})"
    )
    # Inside ``forall`` a line is parsed again at most once.
    return (
        f"forall(array(try_parse_json(raw)), line -> forall(split('{single}', ' '), at -> {is_text.format('line', 'at')})"
        f" AND forall(split('{listed}', ' '), at -> coalesce({items}, true)))"
    )


def _wrong_text(raw: Column, parsed: Column) -> Column:
    """Whether a text field holds another kind of value; looks closely only where that may be."""
    records = [parsed, parsed["object"]]
    # These names also stand for numbers or lists elsewhere, so their values tell.
    values = [value for record in records for value in (record["id"], record["actor"]["id"], record["actor"]["languages"])]
    odd = (
        F.arrays_overlap(F.regexp_extract_all(raw, F.lit(_OTHER_VALUE), 1), F.split(F.lit(" ".join(_ALWAYS_TEXT)), " "))
        | F.concat_ws(_BETWEEN, F.lit(""), *values, F.lit("")).rlike(_NOT_A_STRING)
        | raw.rlike(_ESCAPED_NAME)
    )
    return F.when(odd, ~F.expr(_text_is_text())).otherwise(F.lit(False))


def _line_kind(raw: Column, read: Column, parsed: Column) -> Column:
    one_object = read.getField(CORRUPT_COLUMN).isNull() & (F.size(read.getField("line")) == 1) & parsed.isNotNull()
    return (
        F.when(F.length(raw) == 0, F.lit(EMPTY))
        .when(~F.coalesce(one_object, F.lit(False)) | _wrong_text(raw, parsed), F.lit(MALFORMED))
        .when(parsed.getField("id").isNull(), F.lit(NOT_ACTIVITY))
        .otherwise(F.lit(ACTIVITY_KIND))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse every line once; add ``line_kind`` and the parsed struct ``_parsed``.

    ``lines`` needs a string column ``raw``; all its other columns are kept.
    """
    # As the only item of a list, a line with more than one object shows.
    listed = F.concat(F.lit('{"line":['), F.col("raw"), F.lit("]}"))
    read = lines.select("*", F.explode(F.array(F.from_json(listed, LINE_SCHEMA, _JSON_OPTIONS))).alias("_read"))
    parsed = F.get(F.col("_read.line"), 0)
    kind = _line_kind(F.col("raw"), F.col("_read"), parsed)
    return read.select(*lines.columns, parsed.alias("_parsed"), kind.alias("line_kind"))


def parse_activities(lines: DataFrame) -> DataFrame:
    """The accepted lines as activities: the line's own columns plus every
    activity field as a top-level column (``id``, ``verb``, ``actor``, ...)."""
    classified = classify_lines(lines)
    keep = [c for c in lines.columns]
    return classified.where(F.col("line_kind") == ACTIVITY_KIND).select(
        *keep, *[F.col("_parsed").getField(n).alias(n) for n in ACTIVITY_FIELDS]
    )


def may_name(raw: Column, name: str) -> Column:
    """Whether a line may hold a field called ``name``, told from its text before any parse."""
    return raw.contains(name) | raw.rlike(_ESCAPED_NAME)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines that are not activities, with the reason."""
    classified = classify_lines(lines)
    return classified.where(F.col("line_kind").isin(MALFORMED, NOT_ACTIVITY)).select(
        "line_id", "raw", F.col("line_kind").alias("reason")
    )


def line_census(lines: DataFrame) -> DataFrame:
    """Per archive file: lines, empty lines, activities and each kind of rejection.

    One parse and one aggregation; the partial aggregate runs before the
    shuffle, so the shuffle carries one row per file and task.
    """
    kind = F.col("line_kind")

    def n(value: str) -> Column:
        return F.count(F.when(kind == value, 1)).alias(value if value != EMPTY else "empty_lines")

    return (
        classify_lines(lines.select("file_name", "raw"))
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            n(EMPTY),
            F.count(F.when(kind == ACTIVITY_KIND, 1)).alias("activities"),
            n(MALFORMED),
            n(NOT_ACTIVITY),
        )
    )


def typed_summary(activities: DataFrame) -> DataFrame:
    """The flat typed view of activities used across the library."""
    return activities.select(
        "line_id",
        "id",
        "verb",
        fields.utc_instant("postedTime").alias("posted_time"),
        "body",
        F.col("retweetCount").alias("retweet_count"),
        F.substring_index(F.col("actor.id"), ":", -1).try_cast("bigint").alias("actor_id"),
        fields.rule_tags("gnip").alias("tags"),
        F.col("gnip.language.value").alias("lang"),
        "raw",
    )
