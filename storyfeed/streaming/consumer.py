"""The consumer as one checkpointed stream.

One query reads both topics and writes both sources through
``foreachBatch``, so a failure anywhere stops the whole job and a restart on
the same checkpoint resumes after the last committed micro-batch.  Each
micro-batch is written as its own store batch and replaces exactly that
batch if it is replayed, so the store is the same however often a batch
runs.  There is no watermark: a message with a late timestamp is processed
like any other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storyfeed.operators.feed import feed_view
from storyfeed.plans import consumer
from storyfeed.sources.message_log import stream_messages


def _start(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_item_store_stream(
    spark: SparkSession,
    log: str,
    phrases: Sequence[str],
    store_path: str,
    checkpoint: str,
    quarantine_path: str | None = None,
    keyword: str | None = None,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    year: int = consumer.DEFAULT_PERIOD[0],
    months: Sequence[int] = consumer.DEFAULT_PERIOD[1],
    compat: bool = False,
    sinks: Sequence[Callable[[DataFrame, int], None]] = (),
    source_format: str = "parquet",
    **source_options: str,
) -> StreamingQuery:
    """Start the consumer: log to keyword-partitioned store, upserting per micro-batch.

    With ``keyword`` only that story's items are written (a live feed);
    ``sinks`` also receive each micro-batch's items.  ``available_now``
    processes what is there in several micro-batches and stops; otherwise
    the query runs until stopped (``awaitTermination``).
    """
    messages = stream_messages(
        spark, log, format=source_format, max_files_per_trigger=max_files_per_trigger, **source_options
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        consumer.consume_batch(
            batch, phrases, store_path, batch_id, quarantine_path,
            compat=compat, keyword=keyword, year=year, months=months, sinks=sinks,
        )

    writer = messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


def read_feed(spark: SparkSession, store_path: str) -> DataFrame:
    """The current items of a stream-written store in feed columns."""
    return feed_view(consumer.read_log_store(spark, store_path))


def start_tagged_stream(
    spark: SparkSession,
    log: str,
    phrases: Sequence[str],
    output: str,
    checkpoint: str,
    source: str = "news",
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    source_format: str = "parquet",
    **source_options: str,
) -> StreamingQuery:
    """Run one branch of the consumer and append its rows to a Parquet folder.

    The file sink commits each micro-batch exactly once.
    """
    messages = stream_messages(
        spark, log, format=source_format, max_files_per_trigger=max_files_per_trigger, **source_options
    )
    if source == "news":
        rows = consumer.tagged_news(messages, phrases).select(*consumer.TAGGED_NEWS_COLUMNS)
    else:
        rows = consumer.tagged_post_rows(consumer.tagged_posts(messages, phrases))
    writer = rows.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


def start_message_copy(
    spark: SparkSession, log: str, output: str, checkpoint: str, available_now: bool = False,
    max_files_per_trigger: int | None = None, source_format: str = "parquet", **source_options: str,
) -> StreamingQuery:
    """Subscribe to both topics from the earliest offset and append every message to a folder."""
    messages = stream_messages(
        spark, log, format=source_format, max_files_per_trigger=max_files_per_trigger, **source_options
    ).select(
        "topic", "partition", "offset", "timestamp", "value"
    )
    writer = messages.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


def start_keyword_counts(
    spark: SparkSession,
    log: str,
    phrases: Sequence[str],
    output: str,
    checkpoint: str,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    source_format: str = "parquet",
    **source_options: str,
) -> StreamingQuery:
    """Running counts of tagged rows per (keyword, topic), kept in checkpointed state.

    Each micro-batch's changed counts are written as that batch's rows;
    ``read_keyword_counts`` takes the newest count of every key.
    """
    messages = stream_messages(
        spark, log, format=source_format, max_files_per_trigger=max_files_per_trigger, **source_options
    )
    news = consumer.tagged_news(messages, phrases).select("keyword", "topic")
    posts = consumer.tagged_posts(messages, phrases).select("keyword", "topic")
    counts = news.unionByName(posts).groupBy("keyword", "topic").agg(F.count("*").alias("rows"))

    return start_counts(counts, output, checkpoint, available_now)


def start_counts(counts: DataFrame, output: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Write the counts that each micro-batch changes as that batch's rows; a replay replaces them."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(output)
        )

    writer = counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


def read_keyword_counts(spark: SparkSession, output: str) -> DataFrame:
    """The newest running count of every (keyword, topic)."""
    from storyfeed.operators.store import latest

    counts = spark.read.parquet(output)
    return latest(counts, ["keyword", "topic"], ["batch_id"]).select("keyword", "topic", "rows")


def read_store(spark: SparkSession, store_path: str, compat: bool = False) -> DataFrame:
    """The current items of a stream-written store (``compat`` for the literal key)."""
    return consumer.read_log_store(spark, store_path, compat=compat)
