"""Payload parsing and JSON classification."""

import json

from pyspark.sql import functions as F

from storyfeed.functions.dates import post_day
from storyfeed.functions.json import json_kind
from storyfeed.operators.parsing import flatten_post, flatten_user, parse_news, parse_post, parse_user


def messages(spark, payloads):
    rows = [(0, i, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "partition int, offset long, value string")


def test_news_fields_fail_alone(spark):
    rows = [
        ('{"id": 5, "title": NaN, "author": "N/A", "date": "2017-01-02", "year": 2017.0, "month": NaN, "url": null}',),
        ('{"id": 123.0, "title": "x", "date": "2017/01/02", "year": "2017", "month": 1}',),
        ('{"id": 99999999999, "date": "2017-1-2", "year": 2017, "month": 1.0, "Unnamed: 0": 4}',),
        ('{"id": 7, "date": "2017-02-30", "content": "a\\nb \\u00e9 \\"q\\""}',),
        ("{bad",),
        ("",),
        (None,),
    ]
    out = parse_news(messages(spark, [r[0] for r in rows])).orderBy("offset").drop("partition", "offset").collect()
    assert (out[0].id, out[0].title, out[0].author, out[0].month, out[0].url) == (5, None, "N/A", None, None)
    assert str(out[0].date) == "2017-01-02" and out[0].year == 2017.0
    assert (out[1].id, out[1].title, out[1].date, out[1].year, out[1].month) == (None, "x", None, None, 1.0)
    assert (out[2].id, out[2].date, out[2].month) == (None, None, 1.0)
    assert out[3].date is None and out[3].content == 'a\nb é "q"'
    for r in out[4:]:
        assert all(v is None for v in r)


def test_json_kind(spark):
    rows = [('{"a": 1}',), ('  {"a": NaN}',), ('{"delete": {"status": {"id": 1}}}',), ("",), ("   ",), (None,),
            ("null",), ("[]",), ("42",), ('{"a": 1, "b',), ('{"a": [1, 2}',)]
    kinds = [r.k for r in spark.createDataFrame(rows, "v string").select(json_kind(F.col("v")).alias("k")).collect()]
    assert kinds == ["object", "object", "object", "empty", "empty", "null", "not_object", "not_object",
                     "not_object", "malformed", "malformed"]


def test_post_and_user(spark):
    payload = (
        '{"id": 830000500000000006, "created_at": "Wed Mar 01 01:11:12 +0200 2017", "text": "hi \\ud83d\\ude00",'
        ' "favorite_count": 3, "entities": {"hashtags": [{"text": "X"}]},'
        ' "user": {"id": 12345678901234567890, "name": "A \\u00e9", "friends_count": 9, "verified": true}}'
    )
    df = messages(spark, [payload, '{"delete": {"status": {"id": 1}}}'])
    posts = parse_post(df).orderBy("offset")
    first, deletion = posts.drop("partition", "offset").collect()
    assert first.id == 830000500000000006 and first.favourite_count == 3 and first.text == "hi 😀"
    assert all(v is None for v in deletion)
    user = parse_user(df).first()
    assert (user.user_id, user.name, user.friend_count, user.verified) == ("12345678901234567890", "A é", 9, True)
    day = posts.select(post_day(F.col("created_at")).alias("d")).first().d
    assert day == "2017-02-28"


def test_only_one_whole_value_counts(spark):
    rows = [('{"id":6} {"id":7}',), ("42}x",), ('1,"a":2',), ('{"id":6}]x',), ("1 2",), ('{"id":6}',), (" [1, 2] ",)]
    df = spark.createDataFrame(rows, "v string")
    kinds = [r.k for r in df.select(json_kind(F.col("v")).alias("k")).collect()]
    assert kinds == ["malformed"] * 5 + ["object", "not_object"]
    ids = parse_news(messages(spark, [r[0] for r in rows])).orderBy("offset").collect()
    assert [r.id for r in ids] == [None] * 5 + [6, None]


def test_day_names_are_checked(spark):
    df = spark.createDataFrame([("Foo Mar 01 01:11:12 +0000 2017",), ("Wed Mar 01 01:11:12 +0000 2017",)], "v string")
    assert [r.d for r in df.select(post_day(F.col("v")).alias("d")).collect()] == [None, "2017-03-01"]


def test_text_fields_hold_strings_only(spark):
    # Made-up payloads with numbers, lists and objects where text belongs.
    news = ['{"id": 1, "title": 42, "author": true, "content": ["Pier fire"]}', '{"id": 2, "title": "42", "content": "[1]", "url": {"a": 1}}']
    rows = parse_news(messages(spark, news)).orderBy("offset").collect()
    assert [(r.id, r.title, r.author, r.url, r.content) for r in rows] == [(1, None, None, None, None), (2, "42", None, None, "[1]")]
    post = '{"id": 3, "text": 7, "created_at": "x", "user": {"id": "12", "name": 5}}'
    found = flatten_user(messages(spark, [post])).first()
    assert (found.post_id, found.text, found.date, found.user_id, found.name) == (3, None, "x", None, None)


def test_flattened_posts_keep_their_own_id(spark):
    # A made-up post, a deletion notice and two posts in one payload.
    post = '{"id": 3, "text": "a", "created_at": "Wed", "favourite_count": 2, "retweet_count": 1, "entities": {"urls": []}, "user": {"id": 8}}'
    rows = flatten_post(messages(spark, [post, '{"delete": {}}', post + post])).orderBy("offset").collect()
    first = rows[0].asDict()
    assert json.loads(first.pop("user")) == {"id": 8} and json.loads(first.pop("entities")) == {"urls": []}
    assert first == {"partition": 0, "offset": 0, "topic": "twitter", "date": "Wed", "text": "a", "favourite_count": 2, "retweet_count": 1, "post_id": 3}
    assert [(r.topic, r.post_id, r.text, r.user) for r in rows[1:]] == [("twitter", None, None, None)] * 2
