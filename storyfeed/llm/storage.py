"""Intermediate tables that outlive a lost executor, and text in batches that fit into a task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storyfeed.session import scratch_path, ship_package

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_PER_BATCH = 1500


def prepare_text_tasks(spark: SparkSession) -> None:
    """Ship the package to the executors and let Python tasks get texts in small batches.

    Spark hands Python up to 10,000 rows at a time, which may be a gigabyte of
    long documents.  The session's own limit stands if it's lower.
    """
    ship_package(spark)
    if not 0 < int(spark.conf.get(BATCH_ROWS)) <= TEXTS_PER_BATCH:
        spark.conf.set(BATCH_ROWS, str(TEXTS_PER_BATCH))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the cluster's shared checkpoint folder and read from there.

    Unlike a checkpoint it's compressed and columnar, which suits wide rows of
    which later steps read a few columns.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
