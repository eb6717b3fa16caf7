"""The consumer end to end on made-up messages, and its invariants."""

import json
from datetime import date, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storyfeed.functions.json import encode_json, news_fields, news_json
from storyfeed.operators.quality import corrupt_messages
from storyfeed.plans import consumer
from tests.helpers import as_bag

PHRASES = ["Tarnmoor Flood", "12th Governor", "N.W.-Valdora corridor"]
SCHEMA = "topic string, partition int, offset long, timestamp timestamp, value binary"


def log(spark, rows):
    ts = datetime(2020, 2, 3)
    data = [(t, p, o, ts, None if v is None else v.encode("utf-8")) for t, p, o, v in rows]
    return spark.createDataFrame(data, SCHEMA)


def article(id_, content, date_="2017-01-05", year=2017.0, month=1.0, author="A"):
    # Made-up article record; NaN marks a missing cell as data-frame producers write it.
    fields = {"Unnamed: 0": 1, "id": id_, "title": "T", "publication": "P", "author": author, "date": date_,
              "year": year, "month": month, "url": None, "content": content}
    return json.dumps(fields).replace("null", "NaN", 1) if date_ is None else json.dumps(fields)


def post(id_, user_id, text, created_at="Wed Mar 01 01:11:12 +0200 2017"):
    # Made-up post record.
    body = {"created_at": created_at, "text": text, "retweet_count": 1}
    if id_ is not None:
        body["id"] = id_
    if user_id is not None:
        body["user"] = {"id": user_id, "name": f"user {user_id}", "friends_count": 3, "verified": False}
    return json.dumps(body)


MESSAGES = [
    ("news", 0, 0, article(7, "on the Tarnmoor Flood")),
    ("news", 0, 1, article(8, "the 12th Governor", date_=None)),
    ("news", 0, 2, article(9, "the Tarnmoor Flood", month=10.0)),
    ("news", 1, 0, article(10, "the NxWx-Valdora corridor and Tarnmoor Flood")),
    ("twitter", 0, 0, post(100, 7, "the Tarnmoor Flood again")),
    ("twitter", 0, 1, post(101, 7, "more Tarnmoor Flood")),
    ("twitter", 1, 0, post(None, None, "no id Tarnmoor Flood")),
    ("twitter", 1, 1, '{"created_at": "Wed Mar 01 01:11:12 +0200 2017", "te'),
    ("twitter", 1, 2, None),
    ("twitter", 1, 3, post(12345678901234, 98765432109876543, "12th Governor here")),
]


def test_items_in_both_modes(spark):
    messages = log(spark, MESSAGES)
    items = consumer.log_items(messages, PHRASES)
    got = {(r.topic, r.id): (r.keyword, r.date) for r in items.collect()}
    assert got == {
        ("news", 7): ("Tarnmoor Flood", "2017-01-05"),
        ("news", 8): ("12th Governor", None),
        ("news", 10): ("Tarnmoor Flood", "2017-01-05"),
        ("twitter", 100): ("Tarnmoor Flood", "2017-02-28"),
        ("twitter", 101): ("Tarnmoor Flood", "2017-02-28"),
        ("twitter", None): ("Tarnmoor Flood", "2017-02-28"),
        ("twitter", 12345678901234): ("12th Governor", "2017-02-28"),
    }
    literal = consumer.log_items(messages, PHRASES, compat=True)
    got = {(r.topic, r.id): (r.keyword, r.date) for r in literal.collect()}
    assert got == {
        ("news", 7): ("Tarnmoor Flood", "2017-01-05"),
        ("news", 8): ("12th Governor", "None"),
        ("news", 9): ("Tarnmoor Flood", "2017-01-05"),
        ("twitter", 7): ("Tarnmoor Flood", "Wed Mar 01 01:11:12 +0200 2017"),
        ("twitter", 98765432109876543): ("12th Governor", "Wed Mar 01 01:11:12 +0200 2017"),
        ("twitter", None): ("Tarnmoor Flood", "Wed Mar 01 01:11:12 +0200 2017"),
    }


def test_a_broken_post_is_set_aside_and_gives_no_item(spark):
    # Made-up payloads: two posts in one message, and a post with text after it.
    two = post(6, 1, "Tarnmoor Flood") + " " + post(7, 1, "Tarnmoor Flood")
    messages = log(spark, [("twitter", 0, 0, two), ("twitter", 0, 1, post(8, 1, "Tarnmoor Flood") + "x"), ("twitter", 0, 2, post(9, 1, "Tarnmoor Flood"))])
    assert [r.id for r in consumer.log_items(messages, PHRASES).collect()] == [9]
    assert sorted(r.offset for r in corrupt_messages(messages).collect()) == [0, 1]


def test_literal_tagging_hides_a_phrase_behind_a_near_match(spark):
    messages = log(spark, [("twitter", 0, 0, post(1, 5, "NxWx-Valdora corridor, then Tarnmoor Flood"))])
    assert consumer.tagged_posts(messages, PHRASES, compat=True).count() == 0
    assert [r.keyword for r in consumer.tagged_posts(messages, PHRASES).collect()] == ["Tarnmoor Flood"]


def test_store_and_quarantine(spark, scratch):
    messages = log(spark, MESSAGES)
    store, bad = f"{scratch}/store", f"{scratch}/bad"
    consumer.consume_batch(messages, PHRASES, store, 0, bad)
    consumer.consume_batch(messages, PHRASES, store, 0, bad)
    current = consumer.read_log_store(spark, store)
    assert sorted((r.topic, r.id) for r in current.collect()) == [
        ("news", 7), ("news", 8), ("news", 10), ("twitter", 100), ("twitter", 101), ("twitter", 12345678901234)]
    reasons = sorted((r.source, r.partition, r.offset, r.reason) for r in spark.read.parquet(bad).collect())
    assert reasons == [("twitter", 1, 0, "missing id"), ("twitter", 1, 1, "malformed"), ("twitter", 1, 2, "null")]
    literal_store = f"{scratch}/literal"
    consumer.consume_batch(messages, PHRASES, literal_store, 0, compat=True)
    literal = consumer.read_log_store(spark, literal_store, compat=True).collect()
    # The article with id 7 and the post by author 7 share one literal key; the post is newer.
    assert sorted((r.keyword, r.id, r.topic) for r in literal) == [
        ("12th Governor", 8, "news"), ("12th Governor", 98765432109876543, "twitter"),
        ("Tarnmoor Flood", 7, "twitter"), ("Tarnmoor Flood", 9, "news")]


def test_results_do_not_depend_on_partitioning(spark):
    messages = log(spark, MESSAGES)
    one = consumer.log_items(messages.coalesce(1), PHRASES).collect()
    many = consumer.log_items(messages.repartition(7), PHRASES).collect()
    assert as_bag(one) == as_bag(many)


TEXT = st.one_of(st.none(), st.text(max_size=30))
RECORD = st.fixed_dictionaries({
    "id": st.one_of(st.none(), st.integers(-2**31, 2**31 - 1)),
    "title": TEXT, "publication": TEXT, "author": TEXT,
    "date": st.one_of(st.none(), st.dates(date(1990, 1, 1), date(2030, 12, 31))),
    "year": st.one_of(st.none(), st.integers(1990, 2030).map(float)),
    "month": st.one_of(st.none(), st.integers(1, 12).map(float)),
    "url": TEXT, "content": TEXT,
})


@settings(max_examples=10, deadline=None)
@given(st.lists(RECORD, min_size=1, max_size=8))
def test_encode_then_parse_is_identity(spark, records):
    schema = ("id int, title string, publication string, author string, date date, year float, month float, "
              "url string, content string")
    keys = ("id", "title", "publication", "author", "date", "year", "month", "url", "content")
    df = spark.createDataFrame([tuple(r[k] for k in keys) for r in records], schema)
    text = df.select(encode_json(*df.columns).alias("v"))
    back = text.select(news_json(F.col("v")).alias("j")).select(*news_fields(F.col("j")))
    assert as_bag(back.collect()) == as_bag(df.collect())
