"""Which lines count as activities.  All lines are made up for the test."""

import pytest

from tidepool.operators import ingest

MALFORMED = [
    '{"id":"a","verb":5}',
    '{"id":5}',
    '{"id":"a","body":{"x":1}}',
    "{'id':'a'}",
    '{"id":"a"} {"id":"b"}',
    '{"id":"a"},{"id":"b"}',
    '{"id":"a"} junk }',
    '{"id":"a","actor":{"id":7}}',
    '{"id":"a","actor":{"languages":["en",5]}}',
    '{"id":"a","gnip":{"matching_rules":[{"tag":"x"},{"tag":true}]}}',
    '{"id":"a","object":{"body":1.5}}',
    '{"id":"a","twitter_entities":{"media":[{"sizes":{"thumb":{"resize":1}}}]}}',
    '{"id":"a","retweetCount":"many"}',
    '["a"]',
    '[{"id":"a"}]',
    "null",
    '{"id":"a"},',
    '{"id":"a","b\\u006fdy":5}',
    '{"id":"a","twitter_entities":{"hashtags":[{"text":"x"},{"text":7}]}}',
    '{"id":"a","twitter_entities":{"user_mentions":[{"id_str":7}]}}',
    " ",
]
ACCEPTED = [
    '{"id":"a"}',
    '{"id":"5","body":"{\\"id\\":5} \\"verb\\":7"} \r',
    '{"id":"a","provider":{"link":5,"text":[1]},"favoritesCount":{}}',
    '{"id":"a","verb":null,"actor":{"utcOffset":-3600,"languages":["en",null]},"geo":{"coordinates":[1,2]}}',
    '{"id":"a","body":"[1] true","actor":{"displayName":"12"},"b\\u006fdy":"true"}',
    '{"id":"a","twitter_entities":{"user_mentions":[{"id":7,"id_str":"7"}],"media":[{"id":7},{"id":"7"}]}}',
]


@pytest.mark.parametrize("kind, lines", [("malformed", MALFORMED), ("activity", ACCEPTED), ("not_activity", ['{"info":1}', '{"id":null}'])])
def test_line_kind(spark, kind, lines):
    found = ingest.classify_lines(spark.createDataFrame([(line,) for line in lines], "raw string"))
    assert {r["raw"]: r["line_kind"] for r in found.collect()} == dict.fromkeys(lines, kind)
