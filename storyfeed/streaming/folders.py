"""Watching folders of source files and publishing new files to the message log.

The stream's checkpoint records which files were processed, so a restart on
the same checkpoint reads only files that arrived since.  A micro-batch that
failed half-way is replayed when its stream starts again.  So the first batch
after a start leaves out what the log already has, by the position in its
file that every message carries.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from storyfeed.plans.backfill import classify_lines
from storyfeed.plans.ingest import archive_messages, news_messages
from storyfeed.session import cut_lineage, path_exists, ship_package
from storyfeed.sources import archive, archive_objects, news_csv
from storyfeed.sources.message_log import header, publish, read_messages


# Spark lists a micro-batch's new files with one task per file unless told
# otherwise; the folder streams cap that at two tasks per core.
LISTING_TASKS_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _listing_session(spark: SparkSession) -> SparkSession:
    """A session for a folder stream: the caller's SQL settings, listings capped.

    The stream's file source plans every micro-batch with the session it was
    created in, so the cap lives in a separate session (same context, same
    cache) and the caller's session is left as it was.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.sql.") and key != LISTING_TASKS_CONF:
            try:
                session.conf.set(key, value)
            except Exception:  # static settings are shared already
                pass
    session.conf.set(LISTING_TASKS_CONF, str(spark.sparkContext.defaultParallelism * 2))
    return session


def _not_published(messages: DataFrame, files: DataFrame, log: str, topic: str, position: tuple[str, str]) -> DataFrame:
    """Messages whose file position isn't in the log yet.  ``files`` names all files that they come from."""
    spark = messages.sparkSession
    if not path_exists(spark, log):
        return messages
    name, line = position
    known = read_messages(spark, log, topics=[topic]).select(header(name).alias(name), header(line).cast("bigint").alias(line))
    return messages.join(cut_lineage(known.join(files.select(name), name, "left_semi")), [name, line], "left_anti")


# Columns of Spark's binary file source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def start_news_folder_stream(
    spark: SparkSession,
    folder: str,
    log: str,
    checkpoint: str,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Publish the rows of each CSV file arriving in ``folder`` to topic 'news'.

    The stream watches names only; each micro-batch reads the headers and
    rows of the files that it brings.
    """
    spark = _listing_session(spark)
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(folder).select("path")
    first_batch = True

    def write(batch: DataFrame, batch_id: int) -> None:
        nonlocal first_batch
        names = [row["path"].rpartition("/")[2] for row in batch.collect()]
        messages = news_messages(news_csv.read_news_cells(batch.sparkSession, folder, names))
        if first_batch:
            messages = _not_published(messages, messages.select("source_file").distinct(), log, "news", ("source_file", "row_num"))
        publish(messages, log, "news", headers=("source_file", "row_num"))
        first_batch = False

    writer = files.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _register_source(spark: SparkSession) -> None:
    """Make the stream source known to the session, code included.

    The process that plans a stream's batches doesn't get the packages that
    executors are given, so the source travels as a value.
    """
    modules = (archive, archive_objects)
    for module in modules:
        cloudpickle.register_pickle_by_value(module)
    try:
        spark.dataSource.register(archive_objects.ArchiveObjects)
    finally:
        for module in modules:
            cloudpickle.unregister_pickle_by_value(module)


def start_archive_stream(
    spark: SparkSession, root: str, log: str, quarantine: str, checkpoint: str, suffix: str = ".json", available_now: bool = False
) -> StreamingQuery:
    """Publish the JSON object lines of each archive object arriving under ``root``.

    The stream delivers the places of new objects, whatever their names (see
    ``sources.archive_objects``); each micro-batch then reads them in ranges
    inside tasks.
    """
    ship_package(spark)
    _register_source(spark)
    ledger = f"{checkpoint.rstrip('/')}-objects"
    objects = spark.readStream.format(archive_objects.ArchiveObjects.name()).options(root=root, suffix=suffix, ledger=ledger).load()
    first_batch = True

    def write(batch: DataFrame, batch_id: int) -> None:
        nonlocal first_batch
        session = batch.sparkSession
        arrived = cut_lineage(batch)
        lines = classify_lines(archive.read_lines(session, root, suffix, arrived)).persist()
        try:
            good, bad = archive_messages(lines)
            if first_batch:
                good = _not_published(good, arrived, log, "twitter", ("object_key", "line_index"))
                if path_exists(session, quarantine):
                    known = cut_lineage(session.read.schema(bad.schema).parquet(quarantine).select("object_key", "line_index"))
                    bad = bad.join(known, ["object_key", "line_index"], "left_anti")
            bad.write.mode("append").parquet(quarantine)
            publish(good, log, "twitter", headers=("object_key", "line_index"))
        finally:
            lines.unpersist()
        first_batch = False

    writer = objects.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
