"""Sinks for tagged rows: a console preview, a folder of epochs and an outside key-value service."""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storyfeed.functions.dates import post_day
from storyfeed.session import ship_package


def start_preview(
    rows: DataFrame,
    output: str,
    checkpoint: str,
    num_rows: int = 20,
    truncate: bool = True,
    available_now: bool = False,
) -> StreamingQuery:
    """Print the schema, then the first rows of every micro-batch, and keep
    each micro-batch's rows in ``output`` (one folder per batch) for review."""
    rows.printSchema()

    def show(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            print(f"-------- micro-batch {batch_id} --------")
            batch.show(num_rows, truncate)
            _write_epoch(batch, output, batch_id)
        finally:
            batch.unpersist()

    writer = rows.writeStream.foreachBatch(show).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _write_epoch(batch: DataFrame, output: str, epoch: int) -> None:
    """Write a micro-batch into its own folder; if it runs again, the folder is replaced."""
    batch.drop("batch_id").write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{output}/batch_id={epoch}")


def start_item_export(items: DataFrame, output: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Hand every item over once, for a service that loads files: one folder of Parquet files per epoch.

    Executors write their partitions themselves.  A replayed epoch replaces
    its own folder, so nothing is delivered twice.
    """
    writer = items.writeStream.foreachBatch(lambda batch, epoch: _write_epoch(batch, output, epoch)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


class KeyValueClient(Protocol):
    """What a key-value service client offers the writer."""

    def put(self, item: dict) -> None: ...

    def close(self) -> None: ...


class ItemWriter:
    """``foreach`` writer that puts each row as one item into a key-value service.

    A client is opened once per partition and epoch on the executor, every
    row of the partition is put as an item (None fields left out, as a
    sparse store keeps them), and an error is re-raised on close so that the
    epoch fails and is retried.
    """

    def __init__(self, connect: Callable[[int, int], KeyValueClient], to_item: Callable[[dict], dict] | None = None):
        self.connect = connect
        self.to_item = to_item or (lambda row: {k: v for k, v in row.items() if v is not None})

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self.client = self.connect(partition_id, epoch_id)
        return True

    def process(self, row) -> None:
        self.client.put(self.to_item(row.asDict()))

    def close(self, error) -> None:
        client = getattr(self, "client", None)
        if client is not None:
            client.close()
        if error:
            raise error


def to_store_item(row: dict) -> dict:
    """The stored form of a tagged row: posts keep text as content and the
    author's name as author; articles keep their own fields."""
    if row.get("topic") == "twitter":
        item = {
            "id": row.get("id"),
            "topic": "twitter",
            "keyword": row.get("keyword"),
            "date": row.get("date"),
            "content": row.get("text"),
            "author": row.get("name"),
        }
    else:
        item = {k: row.get(k) for k in ("id", "topic", "keyword", "date", "title", "publication", "author", "content")}
        item["date"] = None if item["date"] is None else str(item["date"])
    return {k: v for k, v in item.items() if v is not None}


def start_item_sink(
    rows: DataFrame, connect: Callable[[int, int], KeyValueClient], checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Deliver every tagged row from the executors to the service that ``connect(partition, epoch)`` opens.

    Dates arrive as ``yyyy-MM-dd`` for articles and posts alike.  A restart
    on the same checkpoint continues where the last run ended.
    """
    ship_package(rows.sparkSession)
    date = F.col("date").cast("string")
    rows = rows.withColumn("date", F.coalesce(post_day(date), date))
    writer = rows.writeStream.foreach(ItemWriter(connect, to_store_item)).outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
