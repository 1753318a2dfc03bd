"""DuckDB SQL stating what several archive queries return, used to check the Spark plans.

Each constant is one complete statement over the views ``archive_lines``,
``rule_keys`` and ``id_keys``.  The ``accepted`` CTE states the acceptance
rule of an archive line independently of Spark's JSON reader: valid JSON, an
object, every known field of its JSON type, and a non-null id.
"""

# Line kinds: empty, malformed (invalid JSON, not an object or a field of the
# wrong type), not_activity (no id) and activity.
LINE_KINDS = """
WITH kinds AS (
  SELECT line_id, file_name, raw,
    CASE
      WHEN length(raw) = 0 THEN 'empty'
      WHEN NOT coalesce(json_valid(raw), false) OR json_type(raw) <> 'OBJECT' THEN 'malformed'
      WHEN NOT (
        coalesce(json_type(raw, '$.id') IN ('VARCHAR','NULL'), true)
        AND coalesce(json_type(raw, '$.verb') IN ('VARCHAR','NULL'), true)
        AND coalesce(json_type(raw, '$.postedTime') IN ('VARCHAR','NULL'), true)
        AND coalesce(json_type(raw, '$.body') IN ('VARCHAR','NULL'), true)
        AND coalesce(json_type(raw, '$.retweetCount') IN ('BIGINT','UBIGINT','NULL'), true)
        AND coalesce(json_type(raw, '$.generator') IN ('OBJECT','NULL'), true)
        AND coalesce(json_type(raw, '$.generator.displayName') IN ('VARCHAR','NULL'), true)
        AND coalesce(json_type(raw, '$.inReplyTo') IN ('OBJECT','NULL'), true)
        AND coalesce(json_type(raw, '$.inReplyTo.link') IN ('VARCHAR','NULL'), true)
        AND coalesce(json_type(raw, '$.geo') IN ('OBJECT','NULL'), true)
        AND coalesce(json_type(raw, '$.geo.type') IN ('VARCHAR','NULL'), true)
        AND coalesce(json_type(raw, '$.gnip') IN ('OBJECT','NULL'), true)
        AND coalesce(json_type(raw, '$.gnip.matching_rules') IN ('ARRAY','NULL'), true)
        AND list_bool_and(list_transform(json_type(raw, '$.gnip.matching_rules[*]'), lambda t: t IS NULL OR t IN ('OBJECT','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.gnip.matching_rules[*].tag'), lambda t: t IS NULL OR t IN ('VARCHAR','NULL')))
        AND coalesce(json_type(raw, '$.gnip.language') IN ('OBJECT','NULL'), true)
        AND coalesce(json_type(raw, '$.gnip.language.value') IN ('VARCHAR','NULL'), true)
        AND coalesce(json_type(raw, '$.actor') IN ('OBJECT','NULL'), true)
        AND coalesce(json_type(raw, '$.actor.id') IN ('VARCHAR','NULL'), true)
        AND coalesce(json_type(raw, '$.actor.preferredUsername') IN ('VARCHAR','NULL'), true)
        AND coalesce(json_type(raw, '$.actor.displayName') IN ('VARCHAR','NULL'), true)
        AND coalesce(json_type(raw, '$.actor.image') IN ('VARCHAR','NULL'), true)
        AND coalesce(json_type(raw, '$.actor.link') IN ('VARCHAR','NULL'), true)
        AND coalesce(json_type(raw, '$.actor.summary') IN ('VARCHAR','NULL'), true)
        AND coalesce(json_type(raw, '$.actor.postedTime') IN ('VARCHAR','NULL'), true)
        AND coalesce(json_type(raw, '$.actor.twitterTimeZone') IN ('VARCHAR','NULL'), true)
        AND coalesce(json_type(raw, '$.actor.verified') IN ('BOOLEAN','NULL'), true)
        AND coalesce(json_type(raw, '$.actor.languages') IN ('ARRAY','NULL'), true)
        AND list_bool_and(list_transform(json_type(raw, '$.actor.languages[*]'), lambda t: t IS NULL OR t IN ('VARCHAR','NULL')))
        AND coalesce(json_type(raw, '$.actor.listedCount') IN ('BIGINT','UBIGINT','NULL'), true)
        AND coalesce(json_type(raw, '$.actor.followersCount') IN ('BIGINT','UBIGINT','NULL'), true)
        AND coalesce(json_type(raw, '$.actor.friendsCount') IN ('BIGINT','UBIGINT','NULL'), true)
        AND coalesce(json_type(raw, '$.actor.statusesCount') IN ('BIGINT','UBIGINT','NULL'), true)
        AND coalesce(json_type(raw, '$.twitter_entities') IN ('OBJECT','NULL'), true)
        AND coalesce(json_type(raw, '$.twitter_entities.hashtags') IN ('ARRAY','NULL'), true)
        AND list_bool_and(list_transform(json_type(raw, '$.twitter_entities.hashtags[*]'), lambda t: t IS NULL OR t IN ('OBJECT','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.twitter_entities.hashtags[*].text'), lambda t: t IS NULL OR t IN ('VARCHAR','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.twitter_entities.hashtags[*].indices'), lambda t: t IS NULL OR t IN ('ARRAY','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.twitter_entities.hashtags[*].indices[*]'), lambda t: t IS NULL OR t IN ('BIGINT','UBIGINT','NULL')))
        AND coalesce(json_type(raw, '$.twitter_entities.user_mentions') IN ('ARRAY','NULL'), true)
        AND list_bool_and(list_transform(json_type(raw, '$.twitter_entities.user_mentions[*]'), lambda t: t IS NULL OR t IN ('OBJECT','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.twitter_entities.user_mentions[*].id'), lambda t: t IS NULL OR t IN ('BIGINT','UBIGINT','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.twitter_entities.user_mentions[*].id_str'), lambda t: t IS NULL OR t IN ('VARCHAR','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.twitter_entities.user_mentions[*].screen_name'), lambda t: t IS NULL OR t IN ('VARCHAR','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.twitter_entities.user_mentions[*].name'), lambda t: t IS NULL OR t IN ('VARCHAR','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.twitter_entities.user_mentions[*].indices'), lambda t: t IS NULL OR t IN ('ARRAY','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.twitter_entities.user_mentions[*].indices[*]'), lambda t: t IS NULL OR t IN ('BIGINT','UBIGINT','NULL')))
        AND coalesce(json_type(raw, '$.twitter_entities.urls') IN ('ARRAY','NULL'), true)
        AND list_bool_and(list_transform(json_type(raw, '$.twitter_entities.urls[*]'), lambda t: t IS NULL OR t IN ('OBJECT','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.twitter_entities.urls[*].url'), lambda t: t IS NULL OR t IN ('VARCHAR','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.twitter_entities.urls[*].expanded_url'), lambda t: t IS NULL OR t IN ('VARCHAR','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.twitter_entities.urls[*].display_url'), lambda t: t IS NULL OR t IN ('VARCHAR','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.twitter_entities.urls[*].indices'), lambda t: t IS NULL OR t IN ('ARRAY','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.twitter_entities.urls[*].indices[*]'), lambda t: t IS NULL OR t IN ('BIGINT','UBIGINT','NULL')))
        AND coalesce(json_type(raw, '$.twitter_entities.media') IN ('ARRAY','NULL'), true)
        AND list_bool_and(list_transform(json_type(raw, '$.twitter_entities.media[*]'), lambda t: t IS NULL OR t IN ('OBJECT','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.twitter_entities.media[*].id_str'), lambda t: t IS NULL OR t IN ('VARCHAR','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.twitter_entities.media[*].type'), lambda t: t IS NULL OR t IN ('VARCHAR','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.twitter_entities.media[*].media_url'), lambda t: t IS NULL OR t IN ('VARCHAR','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.twitter_entities.media[*].media_url_https'), lambda t: t IS NULL OR t IN ('VARCHAR','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.twitter_entities.media[*].url'), lambda t: t IS NULL OR t IN ('VARCHAR','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.twitter_entities.media[*].expanded_url'), lambda t: t IS NULL OR t IN ('VARCHAR','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.twitter_entities.media[*].display_url'), lambda t: t IS NULL OR t IN ('VARCHAR','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.twitter_entities.media[*].indices'), lambda t: t IS NULL OR t IN ('ARRAY','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.twitter_entities.media[*].indices[*]'), lambda t: t IS NULL OR t IN ('BIGINT','UBIGINT','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.twitter_entities.media[*].sizes'), lambda t: t IS NULL OR t IN ('OBJECT','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.twitter_entities.media[*].sizes.*'), lambda t: t IS NULL OR t IN ('OBJECT','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.twitter_entities.media[*].sizes.*.w'), lambda t: t IS NULL OR t IN ('BIGINT','UBIGINT','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.twitter_entities.media[*].sizes.*.h'), lambda t: t IS NULL OR t IN ('BIGINT','UBIGINT','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.twitter_entities.media[*].sizes.*.resize'), lambda t: t IS NULL OR t IN ('VARCHAR','NULL')))
        AND coalesce(json_type(raw, '$.object') IN ('OBJECT','NULL'), true)
        AND coalesce(json_type(raw, '$.object.id') IN ('VARCHAR','NULL'), true)
        AND coalesce(json_type(raw, '$.object.verb') IN ('VARCHAR','NULL'), true)
        AND coalesce(json_type(raw, '$.object.postedTime') IN ('VARCHAR','NULL'), true)
        AND coalesce(json_type(raw, '$.object.body') IN ('VARCHAR','NULL'), true)
        AND coalesce(json_type(raw, '$.object.retweetCount') IN ('BIGINT','UBIGINT','NULL'), true)
        AND coalesce(json_type(raw, '$.object.generator') IN ('OBJECT','NULL'), true)
        AND coalesce(json_type(raw, '$.object.generator.displayName') IN ('VARCHAR','NULL'), true)
        AND coalesce(json_type(raw, '$.object.inReplyTo') IN ('OBJECT','NULL'), true)
        AND coalesce(json_type(raw, '$.object.inReplyTo.link') IN ('VARCHAR','NULL'), true)
        AND coalesce(json_type(raw, '$.object.geo') IN ('OBJECT','NULL'), true)
        AND coalesce(json_type(raw, '$.object.geo.type') IN ('VARCHAR','NULL'), true)
        AND coalesce(json_type(raw, '$.object.gnip') IN ('OBJECT','NULL'), true)
        AND coalesce(json_type(raw, '$.object.gnip.matching_rules') IN ('ARRAY','NULL'), true)
        AND list_bool_and(list_transform(json_type(raw, '$.object.gnip.matching_rules[*]'), lambda t: t IS NULL OR t IN ('OBJECT','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.object.gnip.matching_rules[*].tag'), lambda t: t IS NULL OR t IN ('VARCHAR','NULL')))
        AND coalesce(json_type(raw, '$.object.gnip.language') IN ('OBJECT','NULL'), true)
        AND coalesce(json_type(raw, '$.object.gnip.language.value') IN ('VARCHAR','NULL'), true)
        AND coalesce(json_type(raw, '$.object.actor') IN ('OBJECT','NULL'), true)
        AND coalesce(json_type(raw, '$.object.actor.id') IN ('VARCHAR','NULL'), true)
        AND coalesce(json_type(raw, '$.object.actor.preferredUsername') IN ('VARCHAR','NULL'), true)
        AND coalesce(json_type(raw, '$.object.actor.displayName') IN ('VARCHAR','NULL'), true)
        AND coalesce(json_type(raw, '$.object.actor.image') IN ('VARCHAR','NULL'), true)
        AND coalesce(json_type(raw, '$.object.actor.link') IN ('VARCHAR','NULL'), true)
        AND coalesce(json_type(raw, '$.object.actor.summary') IN ('VARCHAR','NULL'), true)
        AND coalesce(json_type(raw, '$.object.actor.postedTime') IN ('VARCHAR','NULL'), true)
        AND coalesce(json_type(raw, '$.object.actor.twitterTimeZone') IN ('VARCHAR','NULL'), true)
        AND coalesce(json_type(raw, '$.object.actor.verified') IN ('BOOLEAN','NULL'), true)
        AND coalesce(json_type(raw, '$.object.actor.languages') IN ('ARRAY','NULL'), true)
        AND list_bool_and(list_transform(json_type(raw, '$.object.actor.languages[*]'), lambda t: t IS NULL OR t IN ('VARCHAR','NULL')))
        AND coalesce(json_type(raw, '$.object.actor.listedCount') IN ('BIGINT','UBIGINT','NULL'), true)
        AND coalesce(json_type(raw, '$.object.actor.followersCount') IN ('BIGINT','UBIGINT','NULL'), true)
        AND coalesce(json_type(raw, '$.object.actor.friendsCount') IN ('BIGINT','UBIGINT','NULL'), true)
        AND coalesce(json_type(raw, '$.object.actor.statusesCount') IN ('BIGINT','UBIGINT','NULL'), true)
        AND coalesce(json_type(raw, '$.object.twitter_entities') IN ('OBJECT','NULL'), true)
        AND coalesce(json_type(raw, '$.object.twitter_entities.hashtags') IN ('ARRAY','NULL'), true)
        AND list_bool_and(list_transform(json_type(raw, '$.object.twitter_entities.hashtags[*]'), lambda t: t IS NULL OR t IN ('OBJECT','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.object.twitter_entities.hashtags[*].text'), lambda t: t IS NULL OR t IN ('VARCHAR','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.object.twitter_entities.hashtags[*].indices'), lambda t: t IS NULL OR t IN ('ARRAY','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.object.twitter_entities.hashtags[*].indices[*]'), lambda t: t IS NULL OR t IN ('BIGINT','UBIGINT','NULL')))
        AND coalesce(json_type(raw, '$.object.twitter_entities.user_mentions') IN ('ARRAY','NULL'), true)
        AND list_bool_and(list_transform(json_type(raw, '$.object.twitter_entities.user_mentions[*]'), lambda t: t IS NULL OR t IN ('OBJECT','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.object.twitter_entities.user_mentions[*].id'), lambda t: t IS NULL OR t IN ('BIGINT','UBIGINT','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.object.twitter_entities.user_mentions[*].id_str'), lambda t: t IS NULL OR t IN ('VARCHAR','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.object.twitter_entities.user_mentions[*].screen_name'), lambda t: t IS NULL OR t IN ('VARCHAR','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.object.twitter_entities.user_mentions[*].name'), lambda t: t IS NULL OR t IN ('VARCHAR','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.object.twitter_entities.user_mentions[*].indices'), lambda t: t IS NULL OR t IN ('ARRAY','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.object.twitter_entities.user_mentions[*].indices[*]'), lambda t: t IS NULL OR t IN ('BIGINT','UBIGINT','NULL')))
        AND coalesce(json_type(raw, '$.object.twitter_entities.urls') IN ('ARRAY','NULL'), true)
        AND list_bool_and(list_transform(json_type(raw, '$.object.twitter_entities.urls[*]'), lambda t: t IS NULL OR t IN ('OBJECT','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.object.twitter_entities.urls[*].url'), lambda t: t IS NULL OR t IN ('VARCHAR','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.object.twitter_entities.urls[*].expanded_url'), lambda t: t IS NULL OR t IN ('VARCHAR','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.object.twitter_entities.urls[*].display_url'), lambda t: t IS NULL OR t IN ('VARCHAR','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.object.twitter_entities.urls[*].indices'), lambda t: t IS NULL OR t IN ('ARRAY','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.object.twitter_entities.urls[*].indices[*]'), lambda t: t IS NULL OR t IN ('BIGINT','UBIGINT','NULL')))
        AND coalesce(json_type(raw, '$.object.twitter_entities.media') IN ('ARRAY','NULL'), true)
        AND list_bool_and(list_transform(json_type(raw, '$.object.twitter_entities.media[*]'), lambda t: t IS NULL OR t IN ('OBJECT','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.object.twitter_entities.media[*].id_str'), lambda t: t IS NULL OR t IN ('VARCHAR','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.object.twitter_entities.media[*].type'), lambda t: t IS NULL OR t IN ('VARCHAR','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.object.twitter_entities.media[*].media_url'), lambda t: t IS NULL OR t IN ('VARCHAR','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.object.twitter_entities.media[*].media_url_https'), lambda t: t IS NULL OR t IN ('VARCHAR','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.object.twitter_entities.media[*].url'), lambda t: t IS NULL OR t IN ('VARCHAR','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.object.twitter_entities.media[*].expanded_url'), lambda t: t IS NULL OR t IN ('VARCHAR','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.object.twitter_entities.media[*].display_url'), lambda t: t IS NULL OR t IN ('VARCHAR','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.object.twitter_entities.media[*].indices'), lambda t: t IS NULL OR t IN ('ARRAY','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.object.twitter_entities.media[*].indices[*]'), lambda t: t IS NULL OR t IN ('BIGINT','UBIGINT','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.object.twitter_entities.media[*].sizes'), lambda t: t IS NULL OR t IN ('OBJECT','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.object.twitter_entities.media[*].sizes.*'), lambda t: t IS NULL OR t IN ('OBJECT','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.object.twitter_entities.media[*].sizes.*.w'), lambda t: t IS NULL OR t IN ('BIGINT','UBIGINT','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.object.twitter_entities.media[*].sizes.*.h'), lambda t: t IS NULL OR t IN ('BIGINT','UBIGINT','NULL')))
        AND list_bool_and(list_transform(json_type(raw, '$.object.twitter_entities.media[*].sizes.*.resize'), lambda t: t IS NULL OR t IN ('VARCHAR','NULL')))
      ) THEN 'malformed'
      WHEN json_type(raw, '$.id') IS NULL OR json_type(raw, '$.id') = 'NULL' THEN 'not_activity'
      ELSE 'activity'
    END AS kind
  FROM archive_lines
),
accepted AS (
  SELECT line_id, file_name, raw,
    json_extract_string(raw, '$.id') AS id,
    json_extract_string(raw, '$.gnip.matching_rules[*].tag') AS tags
  FROM kinds WHERE kind = 'activity'
)
"""

COUNT_ACTIVITIES = LINE_KINDS + "SELECT count(*) AS n FROM accepted"

REJECTED_LINES = LINE_KINDS + """
SELECT line_id, raw, kind AS reason FROM kinds WHERE kind IN ('malformed', 'not_activity')
"""

ARCHIVE_LINE_CENSUS = LINE_KINDS + """
SELECT file_name,
       count(*) AS lines,
       count(*) FILTER (WHERE kind = 'empty') AS empty_lines,
       count(*) FILTER (WHERE kind = 'activity') AS activities,
       count(*) FILTER (WHERE kind = 'malformed') AS malformed,
       count(*) FILTER (WHERE kind = 'not_activity') AS not_activity
FROM kinds GROUP BY file_name
"""

RULE_COUNTS = LINE_KINDS + """
SELECT tag, count(*) AS n
FROM (SELECT unnest(coalesce(tags, []::VARCHAR[])) AS tag FROM accepted)
GROUP BY tag
"""

RULE_REPORT = LINE_KINDS + """
SELECT 'Rule: ' || coalesce(tag, 'null') || ', Count: ' || CAST(n AS VARCHAR) AS line
FROM (SELECT tag, count(*) AS n
      FROM (SELECT unnest(coalesce(tags, []::VARCHAR[])) AS tag FROM accepted) GROUP BY tag)
"""

RULE_MATCHES = LINE_KINDS + """
SELECT line_id, CAST(i - 1 AS INTEGER) AS pos, tags[i] AS tag
FROM (SELECT line_id, tags, generate_subscripts(tags, 1) AS i FROM accepted WHERE len(tags) > 0)
"""

SELECT_BY_RULE = LINE_KINDS + """
SELECT line_id, id FROM accepted WHERE list_contains(tags, 'weather')
"""

SELECT_RULES = LINE_KINDS + """
SELECT line_id, raw FROM accepted a
WHERE EXISTS (SELECT 1 FROM rule_keys k
              WHERE k.list_name = 'storm_desk' AND list_contains(a.tags, k.key))
"""

SELECT_IDS = LINE_KINDS + """
SELECT line_id, raw FROM accepted WHERE id IN (SELECT key FROM id_keys)
"""

GEO_LINES = LINE_KINDS + """
SELECT line_id, raw FROM accepted
WHERE json_type(raw, '$.geo') IS NOT NULL AND json_type(raw, '$.geo') <> 'NULL'
"""

SOURCE_CLIENT_COUNTS = LINE_KINDS + """
SELECT json_extract_string(raw, '$.generator.displayName') AS source,
       count(*) AS posts,
       count(*) FILTER (WHERE json_extract_string(raw, '$.verb') = 'share') AS shares
FROM accepted GROUP BY 1
"""

POST_LANGUAGES = LINE_KINDS + """
SELECT line_id,
       CASE WHEN coalesce(json_type(raw, '$.gnip.language'), 'NULL') <> 'NULL'
            THEN json_extract_string(raw, '$.gnip.language.value') ELSE 'und' END AS lang
FROM accepted
"""

DEDUPE_ACTIVITIES = LINE_KINDS + """
SELECT id, max(line_id) AS line_id, arg_max(raw, line_id) AS raw, count(*) AS copies
FROM accepted GROUP BY id
"""

DUPLICATE_IDS_REPORT = LINE_KINDS + """
SELECT id, count(*) AS lines, count(DISTINCT raw) AS variants,
       min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM accepted GROUP BY id HAVING count(*) >= 2
"""

MENTION_EDGES = LINE_KINDS + """
SELECT src, dst, count(*) AS weight
FROM (
  SELECT TRY_CAST(replace(json_extract_string(raw, '$.actor.id'), 'id:twitter.com:', '') AS BIGINT) AS src,
         TRY_CAST(unnest(json_extract_string(raw, '$.twitter_entities.user_mentions[*].id_str')) AS BIGINT) AS dst,
         unnest(json_extract_string(raw, '$.twitter_entities.user_mentions[*].id_str')) AS id_str
  FROM accepted
  WHERE coalesce(json_type(raw, '$.actor'), 'NULL') <> 'NULL'
)
WHERE length(id_str) > 0 AND src IS NOT NULL AND dst IS NOT NULL
GROUP BY src, dst
"""

MEDIA_TYPE_COUNTS = LINE_KINDS + """
SELECT type, count(*) AS items, count(DISTINCT line_id) AS posts
FROM (SELECT line_id, unnest(json_extract_string(raw, '$.twitter_entities.media[*].type')) AS type
      FROM accepted WHERE json_type(raw, '$.twitter_entities.media') = 'ARRAY')
GROUP BY type
"""

def _numeric(text: str) -> str:
    """The status-id rule in SQL: the part after the last colon given two colons, as a long."""
    return (
        f"TRY_CAST(CASE WHEN length({text}) - length(replace({text}, ':', '')) >= 2 "
        f"THEN regexp_extract({text}, '[^:]*$') ELSE {text} END AS BIGINT)"
    )


_ACTOR_ID = "json_extract_string(raw, '$.actor.id')"
_HAS_ACTOR = "coalesce(json_type(raw, '$.actor'), 'NULL') <> 'NULL'"
_LANG = (
    "CASE WHEN coalesce(json_type(raw, '$.gnip.language'), 'NULL') <> 'NULL' "
    "THEN json_extract_string(raw, '$.gnip.language.value') ELSE 'und' END"
)

STATUS_IDS = LINE_KINDS + f"""
SELECT line_id, {_numeric("json_extract_string(raw, '$.id')")} AS status_id, {_numeric(_ACTOR_ID)} AS user_id
FROM accepted
"""

DISTINCT_AUTHORS_PER_RULE = LINE_KINDS + f"""
SELECT tag, count(DISTINCT user_id) AS authors, count(DISTINCT id) AS posts
FROM (SELECT unnest(coalesce(tags, []::VARCHAR[])) AS tag, {_numeric(_ACTOR_ID)} AS user_id, id FROM accepted)
GROUP BY tag
"""

RULE_LANGUAGE_COUNTS = LINE_KINDS + f"""
SELECT tag, lang, count(*) AS posts
FROM (SELECT DISTINCT line_id, tag, lang
      FROM (SELECT line_id, unnest(coalesce(tags, []::VARCHAR[])) AS tag, {_LANG} AS lang FROM accepted))
GROUP BY tag, lang
"""

HASHTAG_COUNTS_BY_RULE = LINE_KINDS + """
SELECT tag, hashtag, count(*) AS posts
FROM (
  SELECT DISTINCT t.line_id, t.tag, h.hashtag
  FROM (SELECT line_id, unnest(coalesce(tags, []::VARCHAR[])) AS tag FROM accepted) t
  JOIN (SELECT line_id,
               lower(regexp_replace(unnest(json_extract_string(raw, '$.twitter_entities.hashtags[*].text')), '^#', ''))
                 AS hashtag
        FROM accepted) h
    ON t.line_id = h.line_id
  WHERE t.tag IS NOT NULL AND h.hashtag IS NOT NULL
)
GROUP BY tag, hashtag
"""

RETWEET_COUNTS_BY_ORIGINAL = LINE_KINDS + f"""
SELECT original AS retweeted_status_id, count(*) AS shares, count(DISTINCT user_id) AS sharers,
       max(retweets) AS max_retweet_count
FROM (SELECT {_numeric("json_extract_string(raw, '$.object.id')")} AS original,
             {_numeric(_ACTOR_ID)} AS user_id,
             TRY_CAST(json_extract_string(raw, '$.retweetCount') AS BIGINT) AS retweets
      FROM accepted WHERE json_extract_string(raw, '$.verb') = 'share')
WHERE original IS NOT NULL
GROUP BY original
"""

# Resolved mentions with both names (the mention_pairs rule), as a subquery.
_MENTION_PAIRS = f"""
(SELECT src, src_name, TRY_CAST(id_str AS BIGINT) AS dst, dst_name
 FROM (SELECT TRY_CAST(replace({_ACTOR_ID}, 'id:twitter.com:', '') AS BIGINT) AS src,
              json_extract_string(raw, '$.actor.preferredUsername') AS src_name,
              json_extract_string(m, '$.id_str') AS id_str,
              json_extract_string(m, '$.screen_name') AS dst_name
       FROM (SELECT raw, unnest(json_extract(raw, '$.twitter_entities.user_mentions[*]')) AS m
             FROM accepted WHERE {_HAS_ACTOR}))
 WHERE length(id_str) > 0 AND src IS NOT NULL AND TRY_CAST(id_str AS BIGINT) IS NOT NULL)
"""

MENTION_VERTICES = LINE_KINDS + f"""
SELECT id, min(name) AS name
FROM (SELECT src AS id, src_name AS name FROM {_MENTION_PAIRS}
      UNION ALL SELECT dst AS id, dst_name AS name FROM {_MENTION_PAIRS})
GROUP BY id
"""

MENTION_DEGREES = LINE_KINDS + f"""
SELECT id, count(*) AS degree
FROM (SELECT src AS id FROM (SELECT DISTINCT src, dst FROM {_MENTION_PAIRS})
      UNION ALL SELECT dst AS id FROM (SELECT DISTINCT src, dst FROM {_MENTION_PAIRS}))
GROUP BY id
"""

SELECT_BY_RULES_PER_LIST = LINE_KINDS + """
SELECT DISTINCT k.list_name, t.line_id
FROM (SELECT line_id, unnest(coalesce(tags, []::VARCHAR[])) AS tag FROM accepted) t
JOIN rule_keys k ON k.key = t.tag
"""

URL_DOMAIN_COUNTS = LINE_KINDS + """
SELECT host, count(*) AS links, count(DISTINCT line_id) AS posts
FROM (SELECT line_id, lower(regexp_extract(url, '(?s)^.*?://([^/?#:]*)', 1)) AS host
      FROM (SELECT line_id,
                   unnest(list_concat(
                     coalesce(json_extract_string(raw, '$.twitter_entities.urls[*].expanded_url'), []::VARCHAR[]),
                     coalesce(json_extract_string(raw, '$.twitter_entities.media[*].expanded_url'), []::VARCHAR[])))
                     AS url
            FROM accepted)
      WHERE url IS NOT NULL AND strpos(url, '://') > 0)
GROUP BY host
"""

_MENTION_VERTICES = f"""
(SELECT id, min(name) AS name
 FROM (SELECT src AS id, src_name AS name FROM {_MENTION_PAIRS}
       UNION ALL SELECT dst AS id, dst_name AS name FROM {_MENTION_PAIRS})
 GROUP BY id)
"""

_HASHTAGS = """
(SELECT line_id,
        lower(regexp_replace(unnest(json_extract_string(raw, '$.twitter_entities.hashtags[*].text')), '^#', ''))
          AS hashtag
 FROM accepted)
"""

TOP_HASHTAGS = LINE_KINDS + f"""
SELECT CAST(row_number() OVER (ORDER BY uses DESC, hashtag ASC) AS INTEGER) AS rank, hashtag, uses, posts
FROM (SELECT hashtag, count(*) AS uses, count(DISTINCT line_id) AS posts
      FROM {_HASHTAGS} WHERE hashtag IS NOT NULL GROUP BY hashtag)
QUALIFY rank <= 50
"""

TOP_MENTIONED_USERS = LINE_KINDS + f"""
SELECT CAST(row_number() OVER (ORDER BY c.mentions DESC, c.id ASC) AS INTEGER) AS rank, c.id, v.name, c.mentions
FROM (SELECT dst AS id, count(*) AS mentions FROM {_MENTION_PAIRS} GROUP BY dst) c
JOIN {_MENTION_VERTICES} v ON v.id = c.id
QUALIFY rank <= 20
"""

PRUNE_BY_DEGREE = LINE_KINDS + f""",
edges AS (SELECT DISTINCT src, dst FROM {_MENTION_PAIRS}),
degrees AS (SELECT id, count(*) AS degree
            FROM (SELECT src AS id FROM edges UNION ALL SELECT dst AS id FROM edges) GROUP BY id),
kept AS (SELECT v.id, v.name FROM {_MENTION_VERTICES} v JOIN degrees d ON d.id = v.id WHERE d.degree > 0),
kept_edges AS (SELECT src, dst FROM edges
               WHERE src IN (SELECT id FROM kept) AND dst IN (SELECT id FROM kept)),
touching AS (SELECT id, count(*) AS n
             FROM (SELECT unnest(list_distinct([src, dst])) AS id FROM kept_edges) GROUP BY id)
SELECT k.id, k.name, coalesce(t.n, 0) AS kept_edges FROM kept k LEFT JOIN touching t ON t.id = k.id
"""

REPLY_TARGETS = LINE_KINDS + """
SELECT line_id,
       regexp_replace(regexp_replace(link, '(?s)^.*twitter\\.com/', ''), '(?s)/statuses/.*$', '')
         AS in_reply_to_screen_name
FROM (SELECT line_id, json_extract_string(raw, '$.inReplyTo.link') AS link FROM accepted)
WHERE link IS NOT NULL
"""

HASHTAG_ENTITIES = LINE_KINDS + """
SELECT line_id, CAST(i - 1 AS INTEGER) AS pos,
       TRY_CAST(json_extract_string(hs[i], '$.indices[*]')[1] AS INTEGER) AS start,
       TRY_CAST(json_extract_string(hs[i], '$.indices[*]')[-1] AS INTEGER) AS "end",
       regexp_replace(json_extract_string(hs[i], '$.text'), '^#', '') AS text
FROM (SELECT line_id, hs, generate_subscripts(hs, 1) AS i
      FROM (SELECT line_id, json_extract(raw, '$.twitter_entities.hashtags[*]') AS hs FROM accepted)
      WHERE len(hs) > 0)
"""

def _instant(text: str) -> str:
    """An ISO-8601 date-time with its zone as a UTC timestamp, NULL for any other text."""
    return (
        f"CASE WHEN regexp_full_match({text}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?(Z|[+-]\\d{{2}}:\\d{{2}})') "
        f"THEN TRY_CAST({text} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END"
    )


_POSTED = "json_extract_string(raw, '$.postedTime')"
_IS_SHARE = "coalesce(json_extract_string(raw, '$.verb') = 'share', false)"

POSTED_TIMES = LINE_KINDS + f"""
SELECT line_id, {_instant(_POSTED)} AS created_at,
       {_instant("json_extract_string(raw, '$.actor.postedTime')")} AS user_created_at
FROM accepted
"""

AUTHOR_ACTIVITY_COUNTS = LINE_KINDS + f"""
SELECT user_id, count(*) AS posts, count(*) FILTER (WHERE share) AS shares,
       min(t) AS first_post, max(t) AS last_post
FROM (SELECT {_numeric(_ACTOR_ID)} AS user_id, {_IS_SHARE} AS share, {_instant(_POSTED)} AS t FROM accepted)
WHERE user_id IS NOT NULL
GROUP BY user_id
"""

HOURLY_RULE_COUNTS = LINE_KINDS + f"""
SELECT tag, date_trunc('hour', t) AS hour, count(*) AS n
FROM (SELECT unnest(coalesce(tags, []::VARCHAR[])) AS tag, {_instant(_POSTED)} AS t FROM accepted)
GROUP BY tag, hour
"""

RETWEETS = LINE_KINDS + f"""
SELECT line_id, {_IS_SHARE} AS is_retweet,
       CASE WHEN {_IS_SHARE} THEN {_numeric("json_extract_string(raw, '$.object.id')")} END AS retweeted_status_id,
       CASE WHEN {_IS_SHARE} THEN {_numeric("json_extract_string(raw, '$.object.actor.id')")} END
         AS retweeted_user_id,
       CASE WHEN {_IS_SHARE} THEN json_extract_string(raw, '$.object.body') END AS retweeted_text
FROM accepted
"""

URL_ENTITIES = LINE_KINDS + """
SELECT line_id, CAST(i - 1 AS INTEGER) AS pos,
       TRY_CAST(json_extract_string(us[i], '$.indices[*]')[1] AS INTEGER) AS start,
       TRY_CAST(json_extract_string(us[i], '$.indices[*]')[-1] AS INTEGER) AS "end",
       json_extract_string(us[i], '$.url') AS url,
       json_extract_string(us[i], '$.url') AS text,
       json_extract_string(us[i], '$.expanded_url') AS expanded_url,
       json_extract_string(us[i], '$.display_url') AS display_url
FROM (SELECT line_id, us, generate_subscripts(us, 1) AS i
      FROM (SELECT line_id, json_extract(raw, '$.twitter_entities.urls[*]') AS us FROM accepted)
      WHERE len(us) > 0)
"""

MENTION_PAIRS = LINE_KINDS + f"""
SELECT line_id, pos, src, src_name, TRY_CAST(id_str AS BIGINT) AS dst, dst_name
FROM (SELECT line_id, CAST(i - 1 AS INTEGER) AS pos,
             TRY_CAST(replace({_ACTOR_ID}, 'id:twitter.com:', '') AS BIGINT) AS src,
             json_extract_string(raw, '$.actor.preferredUsername') AS src_name,
             json_extract_string(ms[i], '$.id_str') AS id_str,
             json_extract_string(ms[i], '$.screen_name') AS dst_name
      FROM (SELECT line_id, raw, ms, generate_subscripts(ms, 1) AS i
            FROM (SELECT line_id, raw, json_extract(raw, '$.twitter_entities.user_mentions[*]') AS ms
                  FROM accepted WHERE {_HAS_ACTOR})
            WHERE len(ms) > 0))
WHERE length(id_str) > 0 AND src IS NOT NULL AND TRY_CAST(id_str AS BIGINT) IS NOT NULL
"""

# Query name -> statement.
BY_QUERY = {
    "source_client_counts": SOURCE_CLIENT_COUNTS,
    "dedupe_activities": DEDUPE_ACTIVITIES,
    "duplicate_ids_report": DUPLICATE_IDS_REPORT,
    "mention_edges": MENTION_EDGES,
    "media_type_counts": MEDIA_TYPE_COUNTS,
    "distinct_authors_per_rule": DISTINCT_AUTHORS_PER_RULE,
    "rule_language_counts": RULE_LANGUAGE_COUNTS,
    "hashtag_counts_by_rule": HASHTAG_COUNTS_BY_RULE,
    "retweet_counts_by_original": RETWEET_COUNTS_BY_ORIGINAL,
    "mention_vertices": MENTION_VERTICES,
    "mention_degrees": MENTION_DEGREES,
    "url_domain_counts": URL_DOMAIN_COUNTS,
    "top_hashtags": TOP_HASHTAGS,
    "top_mentioned_users": TOP_MENTIONED_USERS,
    "prune_by_degree": PRUNE_BY_DEGREE,
    "author_activity_counts": AUTHOR_ACTIVITY_COUNTS,
    "hourly_rule_counts": HOURLY_RULE_COUNTS,
    "mention_pairs": MENTION_PAIRS,
}
