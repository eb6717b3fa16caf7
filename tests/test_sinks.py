"""Sinks: the foreach writer delivers one item per row, one client per partition and epoch."""

import glob
import json
import os
from functools import partial

from storyfeed.streaming.sinks import ItemWriter, start_item_export, start_item_sink, start_preview, to_store_item


class RecordingClient:
    """A made-up key-value client that remembers what it was given."""

    opened = []

    def __init__(self, folder, partition_id, epoch_id):
        self.path = f"{folder}/{epoch_id}-{partition_id}.jsonl"
        self.items = []
        RecordingClient.opened.append((partition_id, epoch_id))

    def put(self, item):
        self.items.append(item)

    def close(self):
        with open(self.path, "w", encoding="utf-8") as handle:
            handle.writelines(json.dumps(i) + "\n" for i in self.items)


def test_store_items_keep_only_present_attributes():
    assert to_store_item({"topic": "twitter", "id": 5, "keyword": "k", "date": "d", "text": "t", "name": None}) == {
        "id": 5, "topic": "twitter", "keyword": "k", "date": "d", "content": "t"}
    news = {"topic": "news", "id": 1, "keyword": "k", "date": None, "title": "T", "publication": "P",
            "author": "A", "content": "c"}
    assert to_store_item(news) == {"id": 1, "topic": "news", "keyword": "k", "title": "T", "publication": "P",
                                   "author": "A", "content": "c"}


def test_item_sink_delivers_every_row(spark, scratch):
    source, folder = f"{scratch}/rows", f"{scratch}/service"
    rows = [("twitter", i, "k", "2017-01-01", f"text {i}", f"user {i}") for i in range(25)]
    spark.createDataFrame(rows, "topic string, id long, keyword string, date string, text string, name string") \
        .repartition(3).write.parquet(source)
    stream = spark.readStream.schema(spark.read.parquet(source).schema).parquet(source)
    os.makedirs(folder)
    query = start_item_sink(stream, partial(RecordingClient, folder), f"{scratch}/checkpoint", available_now=True)
    assert query.awaitTermination(300) and query.exception() is None
    items = [json.loads(line) for path in glob.glob(f"{folder}/*.jsonl") for line in open(path, encoding="utf-8")]
    assert sorted(i["id"] for i in items) == list(range(25))
    assert {i["author"] for i in items} == {f"user {i}" for i in range(25)}


def test_writer_reraises_on_close(scratch):
    writer = ItemWriter(lambda p, e: RecordingClient(scratch, p, e))
    assert writer.open(0, 0)
    try:
        writer.close(ValueError("boom"))
    except ValueError:
        pass
    else:
        raise AssertionError("the error was swallowed")


def test_a_restart_exports_each_item_once(spark, scratch):
    source, output, checkpoint = f"{scratch}/rows", f"{scratch}/delivered", f"{scratch}/checkpoint"
    for first in (0, 10):
        spark.range(first, first + 10).repartition(2).write.mode("append").parquet(source)
        stream = spark.readStream.schema("id long").option("maxFilesPerTrigger", "1").parquet(source)
        query = start_item_export(stream, output, checkpoint, available_now=True)
        assert query.awaitTermination(300) and query.exception() is None
    delivered = spark.read.parquet(output)
    assert sorted(r.id for r in delivered.collect()) == list(range(20)) and delivered.select("batch_id").distinct().count() == 4


def test_a_preview_prints_schema_and_first_rows(spark, scratch, capsys):
    source, output = f"{scratch}/rows", f"{scratch}/previewed"
    spark.createDataFrame([(k, "a rather long made-up text") for k in range(5)], "id long, text string").coalesce(1).write.parquet(source)
    stream = spark.readStream.schema("id long, text string").parquet(source)
    query = start_preview(stream, output, f"{scratch}/checkpoint", num_rows=2, truncate=True, available_now=True)
    assert query.awaitTermination(300) and query.exception() is None
    printed = capsys.readouterr().out
    assert "|-- text: string" in printed and "micro-batch 0" in printed and "only showing top 2 rows" in printed
    assert "a rather long mad..." in printed and spark.read.parquet(output).count() == 5
