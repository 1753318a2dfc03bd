"""A hand-written nine-line archive and helpers to lay it out as a table folder.

All posts, users and links here are made up for the tests.  Line 1 is a post
with a point; 2 a share with a repeated tag and no language; 3 a reply with a
polygon, media, a null tag and repeated, self and id-less mentions; 4 mentions
a renamed user; 5 has an empty body and no actor; 6 is a control message; 7
is truncated; 8 is empty; 9 has a badly typed field.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

NINE_LINES = [
    '{"id":"tag:search.twitter.com,2005:101","verb":"post","postedTime":"2016-08-13T12:00:00.000Z","body":"Storm hits #DC #DCwx, stay safe @bob! https://t.co/a1","retweetCount":3,"generator":{"displayName":"Web"},"geo":{"type":"Point","coordinates":[38.9,-77.0]},"gnip":{"matching_rules":[{"tag":"weather"},{"tag":"dc"}],"language":{"value":"en"}},"actor":{"id":"id:twitter.com:1","preferredUsername":"alice","displayName":"Alice","image":"http://example.com/a.png","link":"http://www.twitter.com/alice","summary":"bio","postedTime":"2009-01-02T03:04:05.000Z","twitterTimeZone":"Quito","utcOffset":"-18000","verified":true,"languages":["en","fr"],"listedCount":1,"followersCount":20,"friendsCount":30,"statusesCount":400},"twitter_entities":{"hashtags":[{"text":"DC","indices":[11,14]},{"text":"DCwx","indices":[15,20]}],"user_mentions":[{"id":2,"id_str":"2","screen_name":"bob","name":"Bob","indices":[32,36]}],"urls":[{"url":"https://t.co/a1","expanded_url":"http://example.com/storm","display_url":"example.com/storm","indices":[38,53]}]}}',
    '{"id":"tag:search.twitter.com,2005:102","verb":"share","postedTime":"2016-08-13T08:05:00.000-04:00","body":"RT @alice: the storm, the STORM","retweetCount":1,"gnip":{"matching_rules":[{"tag":"weather"},{"tag":"weather"}]},"actor":{"id":"id:twitter.com:2","preferredUsername":"bob","utcOffset":3600,"languages":[]},"twitter_entities":{"user_mentions":[{"id":1,"id_str":"1","screen_name":"alice","indices":[3,9]}]},"object":{"id":"tag:search.twitter.com,2005:100","verb":"post","body":"the storm, the STORM","actor":{"id":"id:twitter.com:1","preferredUsername":"alice"}}}',
    '{"id":"tag:search.twitter.com,2005:103","verb":"post","postedTime":"2016-08-13T12:10:00.000Z","body":"@bob @bob @carol @ghost flood http://example.com/p/1","inReplyTo":{"link":"http://twitter.com/bob/statuses/102"},"geo":{"type":"Polygon","coordinates":[[[1.0,2.0],[1.0,3.0],[4.0,3.0],[4.0,2.0]]]},"gnip":{"matching_rules":[{"tag":null}],"language":{"value":"es"}},"actor":{"id":"id:twitter.com:5000000000","preferredUsername":"carol"},"twitter_entities":{"user_mentions":[{"id":2,"id_str":"2","screen_name":"bob","indices":[0,4]},{"id":2,"id_str":"2","screen_name":"bob","indices":[5,9]},{"id":5000000000,"id_str":"5000000000","screen_name":"carol","indices":[10,16]},{"id":null,"id_str":null,"screen_name":"ghost","indices":[17,23]}],"media":[{"id":77,"type":"photo","media_url":"http://example.com/m.jpg","media_url_https":"https://example.com/m.jpg","expanded_url":"http://example.com/p/1","display_url":"example.com/p/1","indices":[30,52],"sizes":{"thumb":{"w":150,"h":150,"resize":"crop"},"small":{"w":340,"h":200,"resize":"FIT"},"medium":{"w":600,"h":400,"resize":"fit"},"large":{"w":1024,"h":700,"resize":"crop"}}}]}}',
    '{"id":"tag:search.twitter.com,2005:104","verb":"post","postedTime":"2016-08-13T12:15:00.000Z","body":"@alice_new don\'t panic… café storms","gnip":{"matching_rules":[{"tag":"dc"}]},"actor":{"id":"id:twitter.com:4","preferredUsername":"d&<e>"},"twitter_entities":{"user_mentions":[{"id":1,"id_str":"1","screen_name":"alice_new","indices":[0,10]}],"urls":[{"url":"https://t.co/z","expanded_url":null,"indices":[0,0]}]}}',
    '{"id":"tag:search.twitter.com,2005:105","verb":"post","body":"","gnip":{"matching_rules":[]},"twitter_entities":{}}',
    '{"info":{"message":"Replay Request Completed","activity_count":5}}',
    '{"id":"tag:search.twitter.com,2005:107","body":"cut of',
    '',
    '{"id":"tag:search.twitter.com,2005:109","body":"storm","retweetCount":"many"}',
]


def write_tables(folder: str, raw_lines: list[str], rule_keys=None, id_keys=None, queries=None) -> str:
    """Write ``raw_lines`` (line_id = position + 1) and optional side tables as Parquet."""
    os.makedirs(folder, exist_ok=True)
    n = len(raw_lines)
    pq.write_table(
        pa.table({
            "line_id": pa.array(range(1, n + 1), pa.int64()),
            "file_name": pa.array(["2016/08/13/12/201608131200_activities_c000.json.gz"] * n),
            "raw": pa.array(raw_lines, pa.string()),
        }),
        os.path.join(folder, "archive_lines.parquet"),
    )
    if rule_keys is not None:
        pq.write_table(
            pa.table({"list_name": [r[0] for r in rule_keys], "key": [r[1] for r in rule_keys]}),
            os.path.join(folder, "rule_keys.parquet"),
        )
    if id_keys is not None:
        pq.write_table(pa.table({"key": pa.array(id_keys, pa.string())}), os.path.join(folder, "id_keys.parquet"))
    if queries is not None:
        pq.write_table(
            pa.table({"line_no": pa.array(range(1, len(queries) + 1), pa.int32()), "query": queries}),
            os.path.join(folder, "query_lines.parquet"),
        )
    return folder
