"""Stories that are suddenly talked about more than usual, hour by hour.

The stream keeps one count per story and clock hour of the messages'
timestamps.  A late message still counts in its own hour: there is no
watermark, and the state has one small row per story and hour.  What is
unusual is worked out from the counts when they are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storyfeed.operators.store import latest
from storyfeed.plans import consumer
from storyfeed.sources.message_log import stream_messages
from storyfeed.streaming.consumer import start_counts

HOUR = 3600
# The hours before an hour that say what is usual.
USUAL_HOURS = 24


def start_hourly_counts(
    spark: SparkSession, log: str, phrases: Sequence[str], output: str, checkpoint: str, available_now: bool = False,
    max_files_per_trigger: int | None = None, source_format: str = "parquet", **source_options: str,
) -> StreamingQuery:
    """Keep the number of tagged messages per story and hour in ``output``, repeated payloads included."""
    messages = stream_messages(spark, log, format=source_format, max_files_per_trigger=max_files_per_trigger, **source_options)
    news = consumer.tagged_news(messages, phrases, carry=["timestamp"]).select("keyword", "timestamp")
    posts = consumer.tagged_posts(messages, phrases, carry=["timestamp"]).select("keyword", "timestamp")
    hour = F.floor(F.unix_seconds("timestamp") / HOUR).alias("hour")
    return start_counts(news.union(posts).groupBy("keyword", hour).agg(F.count("*").alias("rows")), output, checkpoint, available_now)


def trends(counts: DataFrame) -> DataFrame:
    """``(keyword, hour, rows, usual, rise, trend_rank)`` from ``counts(keyword, hour, rows)``, hours since 1970.

    ``usual`` is the hourly mean of the 24 hours before, hours without rows
    included.  Stories of an hour are ranked by how far they rise above it;
    ranks compare whole numbers, so equal rises tie exactly.
    """
    day_before = Window.partitionBy("keyword").orderBy("hour").rangeBetween(-USUAL_HOURS, -1)
    before = F.coalesce(F.sum("rows").over(day_before), F.lit(0))
    risen = counts.withColumn("before", before).withColumn("risen", F.col("rows") * USUAL_HOURS - F.col("before"))
    return risen.select(
        "keyword",
        F.timestamp_seconds(F.col("hour") * HOUR).alias("hour"),
        "rows",
        (F.col("before") / USUAL_HOURS).alias("usual"),
        (F.col("rows") - F.col("before") / USUAL_HOURS).alias("rise"),
        F.rank().over(Window.partitionBy("hour").orderBy(F.desc("risen"))).alias("trend_rank"),
    )


def read_trends(spark: SparkSession, output: str) -> DataFrame:
    """The trends as of the newest counts of a stream started by ``start_hourly_counts``."""
    return trends(latest(spark.read.parquet(output), ["keyword", "hour"], ["batch_id"]).select("keyword", "hour", "rows"))
