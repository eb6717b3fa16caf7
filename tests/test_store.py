"""Item store: whole-row replacement, idempotent batches, merged schemas, pruning."""

import json
import os

import pytest
from pyspark.sql import functions as F

from storyfeed.operators import store
from storyfeed.operators.feed import feed_page, feed_view, lookup
from storyfeed.plans.message_jobs import upsert_items
from storyfeed.plans.store_jobs import PURGE_RETIRED_KEYWORDS_SQL, purge_retired_keywords
from storyfeed.sources.item_store import read_items, retire_keywords, store_schema, write_batch, write_store
from storyfeed.sources.topics import read_story_phrases
from tests.conftest import duck
from tests.helpers import as_bag

SCHEMA = "keyword string, topic string, id bigint, date string, title string, publication string, author string, content string, partition int, offset bigint"


def test_later_version_replaces_whole_row(spark):
    rows = [
        ("k", "news", 1, "2017-01-01", "Title", "Pub", "A", "c1", 0, 5),
        ("k", "news", 1, "2017-01-02", None, "Pub", None, "c2", 0, 9),
        ("k", "news", 1, "2017-01-02", None, "Pub", None, "c2", 0, 9),
        ("k", "twitter", 1, "2017-01-03", None, None, "B", "p", 1, 3),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    current = store.latest(df, store.ITEM_KEY, store.LOG_ORDER).orderBy("topic").collect()
    assert [(r.topic, r.title, r.author, r.content) for r in current] == [("news", None, None, "c2"), ("twitter", None, "B", "p")]
    compat = store.latest(df.withColumn("batch_id", F.lit(0)), ("keyword", "id"), ("offset", "topic", "partition")).collect()
    assert [(r.topic, r.content) for r in compat] == [("news", "c2")]


def test_batches_replay_and_schema_evolution(spark, scratch):
    path = f"{scratch}/store"
    first = spark.createDataFrame([("007", "news", 1, None, None, None, None, "a", 0, 1)], SCHEMA)
    write_batch(first, path, 0)
    write_batch(first, path, 0)
    later = spark.createDataFrame(
        [("007", "news", 1, None, None, None, None, "b", 0, 2, "en")], SCHEMA + ", lang string"
    )
    write_batch(later, path, 1)
    items = read_items(spark, path)
    assert dict(items.dtypes)["keyword"] == "string"
    assert sorted((r.batch_id, r.content, r.lang) for r in items.collect()) == [(0, "a", None), (1, "b", "en")]
    current = store.resolve(items).collect()
    assert [(r.keyword, r.content) for r in current] == [("007", "b")]


def test_lookup_prunes_keyword_partitions(spark, scratch):
    path = f"{scratch}/store"
    rows = spark.createDataFrame(
        [(k, "news", i, None, None, None, None, "x", 0, i) for k in ("Mayor Quill's", "N.W.-Valdora corridor") for i in range(3)],
        SCHEMA,
    )
    write_batch(rows, path, 0)
    found = lookup(store.resolve(read_items(spark, path)), "Mayor Quill's")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "Mayor Quill" in plan
    assert found.count() == 3
    assert lookup(read_items(spark, path), None).count() == 0


def test_merge_is_idempotent(spark):
    existing = spark.createDataFrame([("k", "news", 1, "a"), ("k", "news", 2, "b")], "keyword string, topic string, id bigint, content string")
    incoming = spark.createDataFrame([("k", "news", 2, None), ("k", "twitter", 2, "p")], "keyword string, topic string, id bigint, content string")
    once = store.merge(existing, incoming)
    twice = store.merge(once, incoming)
    expected = [("k", "news", 1, "a"), ("k", "news", 2, None), ("k", "twitter", 2, "p")]
    assert sorted(tuple(r) for r in once.collect()) == expected
    assert sorted(tuple(r) for r in twice.collect()) == expected


def test_feed_view_and_page(spark):
    items = spark.createDataFrame(
        [("k", "news" if i % 2 else "twitter", i, "2017-01-01", None, None, "a", "c") for i in range(45)],
        "keyword string, topic string, id bigint, date string, title string, publication string, author string, content string",
    )
    view = feed_view(items)
    assert view.columns == ["topic", "keyword", "date", "publication", "title", "content", "author", "name", "text", "id"]
    page = feed_page(items, "k", page=2).collect()
    assert [r.position for r in page] == [40, 41, 42, 43, 44]
    assert [r.id for r in page] == [40, 41, 42, 43, 44]


def test_a_replayed_batch_leaves_no_old_keyword(spark, scratch):
    path = f"{scratch}/store"
    for keyword in ("old", "new"):
        write_batch(spark.createDataFrame([(keyword, "news", 1, None, None, None, None, "a", 0, 1)], SCHEMA), path, 3)
    assert [(r.keyword, r.batch_id) for r in read_items(spark, path).collect()] == [("new", 3)]


def test_upsert_runs_again_at_the_same_path(spark, tables_dir, scratch):
    first, second = ({tuple(r) for r in upsert_items(spark, tables_dir, f"{scratch}/store").collect()} for _ in range(2))
    assert first and first == second


def data_files(path):
    return {f: os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_a_purge_writes_retired_keywords_only(spark, data_root, scratch, tables):
    path = f"{scratch}/store"
    write_store(spark.read.parquet(f"{data_root}/{tables}/item_store.parquet"), path)
    before, phrases = data_files(path), read_story_phrases(spark, f"{data_root}/{tables}/story_topics.parquet").all
    left = purge_retired_keywords(spark, path, phrases)
    assert as_bag(left.collect()) == as_bag(duck(f"{data_root}/{tables}").execute(PURGE_RETIRED_KEYWORDS_SQL).fetchall())
    assert data_files(path) == before
    (marker,) = (name for name in os.listdir(f"{path}/_retired") if name.endswith(".json"))
    with open(f"{path}/_retired/{marker}", encoding="utf-8") as f:
        assert list(json.load(f)) == ["Dockside Fire"]


def test_a_retired_keyword_can_come_back(spark, scratch):
    path, row = f"{scratch}/store", ("news", 1, None, None, None, None, "a", 0, 1)
    write_batch(spark.createDataFrame([("old", *row), ("kept", *row)], SCHEMA), path, 0)
    retire_keywords(spark, path, ["old", "unknown"])
    assert [r.keyword for r in read_items(spark, path).collect()] == ["kept"]
    write_batch(spark.createDataFrame([("old", *row)], SCHEMA), path, 1)
    assert sorted((r.keyword, r.batch_id) for r in read_items(spark, path).collect()) == [("kept", 0), ("old", 1)]


def test_a_written_store_tells_its_schema_without_its_files(spark, scratch):
    path, row = f"{scratch}/store", ("k", "news", 1, None, None, None, None, "a", 0, 1)
    write_batch(spark.createDataFrame([row], SCHEMA), path, 0)
    write_batch(spark.createDataFrame([(*row, "en")], SCHEMA + ", lang string"), path, 1)
    known = store_schema(spark, path)
    inferred = spark.read.option("mergeSchema", "true").parquet(path).schema
    assert {f.name: f.dataType.simpleString() for f in known} == {f.name: f.dataType.simpleString() for f in inferred} | {"batch_id": "bigint"}
