"""Streams: same result as batch, checkpointed restarts read only new data."""

from pyspark.sql import functions as F

from storyfeed.plans import consumer
from storyfeed.session import table_path, write_text
from storyfeed.sources.message_log import publish, read_messages
from storyfeed.sources.topics import read_story_phrases
from storyfeed.streaming import consumer as stream
from tests.helpers import as_bag


def test_stream_with_restart_equals_batch(spark, tables_dir, scratch):
    phrases = read_story_phrases(spark, table_path(tables_dir, "story_topics")).default
    messages = read_messages(spark, table_path(tables_dir, "messages"))
    log, store, checkpoint = f"{scratch}/log", f"{scratch}/store", f"{scratch}/checkpoint"
    halves = messages.withColumn("_half", F.col("offset") >= 100)
    for half in (False, True):
        part = halves.where(F.col("_half") == half).drop("_half")
        part.write.mode("append").partitionBy("topic").parquet(log)
        query = stream.start_item_store_stream(spark, log, phrases, store, checkpoint, available_now=True, max_files_per_trigger=1)
        assert query.awaitTermination(300)
        assert query.exception() is None
    streamed = stream.read_store(spark, store).collect()
    batch_store = f"{scratch}/batch-store"
    consumer.consume_batch(messages, phrases, batch_store, 0)
    assert as_bag(streamed) == as_bag(consumer.read_log_store(spark, batch_store).collect())
    # A restart with nothing new changes nothing.
    query = stream.start_item_store_stream(spark, log, phrases, store, checkpoint, available_now=True)
    assert query.awaitTermination(300)
    assert as_bag(stream.read_store(spark, store).collect()) == as_bag(streamed)


def test_publish_appends_with_increasing_offsets(spark, scratch):
    log = f"{scratch}/log"
    records = spark.createDataFrame([(f'{{"n": {i}}}',) for i in range(10)], "value string")
    publish(records, log, "twitter")
    publish(records, log, "twitter")
    back = read_messages(spark, log, topics=["twitter"])
    assert back.count() == 20
    assert back.select("partition", "offset").distinct().count() == 20
    assert back.where(F.col("key").isNotNull()).count() == 0


def test_offsets_go_on_after_a_broken_append(spark, scratch):
    log, records = f"{scratch}/log", spark.createDataFrame([("x",)] * 6, "value string")
    publish(records, log, "news")
    write_text(spark, f"{log}/_offsets/news/next", "unfinished")  # as a lost driver leaves it
    for _ in range(2):
        publish(records, log, "news")
    publish(records.limit(0), log, "news")
    publish(records, log, "news")
    assert read_messages(spark, log).select("offset").distinct().count() == 24


def test_archive_stream_reads_each_object_once(spark, scratch):
    import os

    from storyfeed.plans.ingest import read_twitter_topic
    from storyfeed.streaming.folders import start_archive_stream

    root, log, quarantine, checkpoint = (f"{scratch}/{n}" for n in ("archive", "log", "bad", "checkpoint"))

    def write(key, text):
        path = os.path.join(root, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as handle:
            handle.write(text)

    # Made-up archive objects arriving in two waves; the second holds a hidden name.
    write("d1/00.json", '{"id": 1}\n{"id": 2}\n{cut')
    query = start_archive_stream(spark, root, log, quarantine, checkpoint, available_now=True)
    assert query.awaitTermination(300) and query.exception() is None
    write("d2/01.json", '{"id": 3}\n')
    write("d2/_manifest.json", '{"id": 4}\n[]\n')
    query = start_archive_stream(spark, root, log, quarantine, checkpoint, available_now=True)
    assert query.awaitTermination(300) and query.exception() is None
    # Then an object with a hidden name arrives alone.
    write("d3/_x.json", '{"id": 5}')
    query = start_archive_stream(spark, root, log, quarantine, checkpoint, available_now=True)
    assert query.awaitTermination(300) and query.exception() is None
    published = sorted((r.object_key, r.line_index, r.value) for r in read_twitter_topic(spark, log).collect())
    assert published == [
        ("d1/00.json", 0, '{"id": 1}'),
        ("d1/00.json", 1, '{"id": 2}'),
        ("d2/01.json", 0, '{"id": 3}'),
        ("d2/_manifest.json", 0, '{"id": 4}'),
        ("d3/_x.json", 0, '{"id": 5}'),
    ]
    reasons = sorted((r.object_key, r.reason) for r in spark.read.parquet(quarantine).collect())
    assert reasons == [("d1/00.json", "malformed"), ("d2/_manifest.json", "not_object")]


def test_news_folder_stream_reads_each_file_once(spark, scratch):
    import json
    import os

    from storyfeed.plans.ingest import read_news_topic
    from storyfeed.streaming.folders import start_news_folder_stream

    folder, log, checkpoint = f"{scratch}/news", f"{scratch}/log", f"{scratch}/checkpoint"
    os.makedirs(folder)

    def write(name, header, rows):
        # Made-up article files; the second orders its columns differently.
        with open(os.path.join(folder, name), "w", encoding="utf-8") as handle:
            handle.write(header + "\n" + "".join(r + "\n" for r in rows))

    write("a.csv", ",id,title,publication,author,date,year,month,url,content",
          ['0,1,T1,P,N/A,2017-01-02,2017.0,1.0,,"two\nlines"', "1,2,T2,P,B,2017-01-03,2017.0,1.0,u,c"])
    query = start_news_folder_stream(spark, folder, log, checkpoint, available_now=True)
    assert query.awaitTermination(300) and query.exception() is None
    write("b.csv", ",title,id,content,publication,author,date,year,month,url", ["0,T3,3,body,P,C,,,,"])
    query = start_news_folder_stream(spark, folder, log, checkpoint, available_now=True)
    assert query.awaitTermination(300) and query.exception() is None
    got = sorted((r.source_file, r.row_num, r.id, json.loads(r.value)["title"], json.loads(r.value)["content"],
                  json.loads(r.value)["author"]) for r in read_news_topic(spark, log).collect())
    assert got == [
        ("a.csv", 0, 1, "T1", "two\nlines", None),
        ("a.csv", 1, 2, "T2", "c", "B"),
        ("b.csv", 0, 3, "T3", "body", "C"),
    ]


def test_log_consumer_resumes_at_the_same_store(spark, tables_dir, scratch):
    from storyfeed.plans.message_jobs import message_log_to_item_store

    # Made-up growth: the log's second half arrives after the first run.
    read_topics = spark.read.parquet(table_path(tables_dir, "story_topics"))
    read_topics.write.parquet(table_path(scratch, "story_topics"))
    messages = read_messages(spark, table_path(tables_dir, "messages"))
    store = f"{scratch}/store"
    for late in (False, True):
        messages.where((F.col("offset") >= 100) == late).write.mode("append").parquet(table_path(scratch, "messages"))
        found = as_bag(message_log_to_item_store(spark, scratch, store).collect())
    batches = {r.batch_id for r in spark.read.parquet(store).select("batch_id").distinct().collect()}
    assert len(batches) == 2
    assert found == as_bag(message_log_to_item_store(spark, tables_dir).collect())
    # Nothing new arrived, so a third run adds no batch.
    assert as_bag(message_log_to_item_store(spark, scratch, store).collect()) == found
    assert {r.batch_id for r in spark.read.parquet(store).select("batch_id").distinct().collect()} == batches


def test_publish_hands_its_options_to_the_broker(spark, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    seen = {}
    monkeypatch.setattr(DataFrameWriter, "format", lambda self, name: seen.update(format=name) or self)
    monkeypatch.setattr(DataFrameWriter, "options", lambda self, **options: seen.update(options) or self)
    monkeypatch.setattr(DataFrameWriter, "save", lambda self: seen.update(columns=self._df.columns))
    options = {"kafka.bootstrap.servers": "broker:9092"}
    publish(spark.createDataFrame([("{}",)], "value string"), "", "twitter", format="kafka", **options)
    assert seen == {"format": "kafka", **options, "columns": ["topic", "value", "headers"]}


def test_a_replayed_archive_batch_publishes_nothing_twice(spark, scratch, monkeypatch):
    import os

    import pytest
    from pyspark.errors import StreamingQueryException

    from storyfeed.plans.ingest import read_twitter_topic
    from storyfeed.streaming import folders

    root, log, quarantine, checkpoint = (f"{scratch}/{n}" for n in ("archive", "log", "bad", "checkpoint"))
    os.makedirs(root)
    with open(f"{root}/00.json", "w", encoding="utf-8") as handle:
        handle.write('{"id": 1}\n{"id": 2}\n{cut')

    def publish_then_fail(*args, **options):
        publish(*args, **options)
        raise RuntimeError("made-up failure after the messages were written")

    with monkeypatch.context() as broken:
        broken.setattr(folders, "publish", publish_then_fail)
        with pytest.raises(StreamingQueryException):
            folders.start_archive_stream(spark, root, log, quarantine, checkpoint, available_now=True).awaitTermination(300)
    assert read_twitter_topic(spark, log).count() == 2
    assert folders.start_archive_stream(spark, root, log, quarantine, checkpoint, available_now=True).awaitTermination(300)
    assert read_twitter_topic(spark, log).count() == 2 and spark.read.parquet(quarantine).count() == 1


def test_archive_stream_classifies_lines_once_and_scans_the_log_once(spark, scratch, monkeypatch):
    import os

    from storyfeed.plans.ingest import read_twitter_topic
    from storyfeed.streaming import folders

    root, log, quarantine, checkpoint = (f"{scratch}/{n}" for n in ("archive", "log", "bad", "checkpoint"))
    os.makedirs(root)
    published, kept = [], []

    def plan(df):
        return df._jdf.queryExecution().optimizedPlan().toString()

    def watched_publish(records, *args, **options):
        published.append(plan(records))
        publish(records, *args, **options)

    def watched_cut(df):
        kept.append(plan(df))
        return cut(df)

    cut = folders.cut_lineage
    monkeypatch.setattr(folders, "publish", watched_publish)
    monkeypatch.setattr(folders, "cut_lineage", watched_cut)
    # Made-up objects in two waves: equal lines, empty, blank and broken ones, and an object without any line.
    waves = {"a.json": '{"id": 1}\n{"id": 1}\n\n \n[]', "b.json": ""}, {"c.json": '{cut\n{"id": 1}'}
    for wave in waves:
        for name, text in wave.items():
            with open(f"{root}/{name}", "w", encoding="utf-8") as handle:
                handle.write(text)
        assert folders.start_archive_stream(spark, root, log, quarantine, checkpoint, available_now=True).awaitTermination(300)
    found = sorted((r.object_key, r.line_index, r.value) for r in read_twitter_topic(spark, log).collect())
    assert found == [("a.json", 0, '{"id": 1}'), ("a.json", 1, '{"id": 1}'), ("c.json", 1, '{"id": 1}')]
    reasons = sorted((r.object_key, r.line_index, r.reason) for r in spark.read.parquet(quarantine).collect())
    assert reasons == [("a.json", 2, "empty"), ("a.json", 3, "empty"), ("a.json", 4, "not_object"), ("c.json", 0, "malformed")]
    # What is kept between the two writes holds the kind of each line, so neither write parses a line.
    assert len(published) == 2 and not any("from_json" in p.partition("InMemoryRelation")[0] for p in published)
    # After the restart the log's positions are read in one scan, and no raw line is read to look for them.
    positions = [p for p in kept if "headers" in p]
    assert len(positions) == 1 and positions[0].count("parquet") == 1 and "InMemoryRelation" not in positions[0]
