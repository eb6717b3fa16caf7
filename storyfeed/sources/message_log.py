"""The two-topic message log.

The log is read the way a broker source delivers it: one row per message with
topic, partition, offset, timestamp, key, value and headers.  With a broker
(``format="kafka"``) the options go straight to Spark's connector; that path
needs the connector on the classpath.  Without one, the log is a Parquet
folder partitioned by topic.  Publishing goes to either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from storyfeed.schemas import MESSAGE_SCHEMA
from storyfeed.session import is_file, path_exists, read_texts, write_text

DEFAULT_TOPICS = ("news", "twitter")
# Where a log notes the next offset of each topic, and what it says while an append is under way.
OFFSETS, UNFINISHED = "_offsets", "unfinished"


def read_messages(
    spark: SparkSession,
    source: str,
    topics: Sequence[str] | None = None,
    format: str = "parquet",
    **options: str,
) -> DataFrame:
    """The whole log as a batch DataFrame, optionally only some topics."""
    if format == "kafka":
        reader = spark.read.format("kafka").option("startingOffsets", "earliest")
        if topics:
            reader = reader.option("subscribe", ",".join(topics))
        return reader.options(**options).load()
    df = spark.read.schema(MESSAGE_SCHEMA).options(**options).parquet(source)
    return df.where(F.col("topic").isin(list(topics))) if topics else df


def stream_messages(
    spark: SparkSession,
    source: str,
    topics: Sequence[str] = DEFAULT_TOPICS,
    format: str = "parquet",
    max_files_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """The log as an unbounded stream subscribed to ``topics``, from the earliest offset."""
    if format == "kafka":
        return (
            spark.readStream.format("kafka")
            .option("subscribe", ",".join(topics))
            .option("startingOffsets", "earliest")
            .options(**options)
            .load()
        )
    reader = spark.readStream.schema(MESSAGE_SCHEMA).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, source):
        # A stream watches a folder or a pattern; this pattern matches the one file.
        source = f"{source[:-1]}[{source[-1]}]"
    return reader.parquet(source).where(F.col("topic").isin(list(topics)))


def header(name: str) -> Column:
    """The text of one message header, or null."""
    found = F.filter("headers", lambda h: h["key"] == F.lit(name))
    return F.when(F.size(found) > 0, F.element_at(found, 1)["value"].cast("string"))


def _next_offset(spark: SparkSession, log: str, topic: str) -> int:
    """The offset that continues a topic: as its last append left it, else from the messages themselves."""
    if not path_exists(spark, log):
        return 0
    noted = read_texts(spark, f"{log}/{OFFSETS}/{topic}")
    if noted and noted[0] != UNFINISHED:
        return int(noted[0])
    top = spark.read.schema(MESSAGE_SCHEMA).parquet(log).where(F.col("topic") == topic).agg(F.max("offset")).first()[0]
    return 0 if top is None else int(top) + 1


def publish(
    records: DataFrame,
    log: str,
    topic: str,
    value: str | Column = "value",
    headers: Sequence[str] = (),
    num_partitions: int = 3,
    format: str = "parquet",
    **options: str,
) -> None:
    """Append one keyless message per record to ``topic`` of a log.

    ``value`` becomes the UTF-8 payload; the named ``headers`` columns travel
    as message headers.  Offsets continue after the topic's last offset and
    grow in write order within each partition; earlier messages are never
    rewritten.  Where the next append goes on is noted beside the log; only
    after an append that broke off is the topic searched for its last offset.

    With ``format="kafka"`` the ``options`` name the brokers, which assign
    partitions and offsets; ``log`` and ``num_partitions`` play no part.
    """
    value_col = F.col(value) if isinstance(value, str) else value
    header_col = (
        F.array(*[F.struct(F.lit(h).alias("key"), F.col(h).cast("string").cast("binary").alias("value")) for h in headers])
        if headers
        else F.lit(None).cast(MESSAGE_SCHEMA["headers"].dataType)
    )
    if format == "kafka":
        messages = records.select(F.lit(topic).alias("topic"), value_col.cast("binary").alias("value"), header_col.alias("headers"))
        messages.write.format("kafka").options(**options).save()
        return
    base = _next_offset(records.sparkSession, log, topic)
    messages = records.select(
        F.lit(topic).alias("topic"),
        F.pmod(F.spark_partition_id(), F.lit(num_partitions)).cast("int").alias("partition"),
        (F.lit(base) + F.monotonically_increasing_id()).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(None).cast("binary").alias("key"),
        value_col.cast("binary").alias("value"),
        header_col.alias("headers"),
    )
    note, written = f"{log}/{OFFSETS}/{topic}/next", Observation()
    write_text(records.sparkSession, note, UNFINISHED)
    messages = messages.observe(written, F.max("offset").alias("last"))
    messages.write.mode("append").options(**options).partitionBy("topic").parquet(log)
    last = written.get["last"]
    write_text(records.sparkSession, note, str(base if last is None else last + 1))
