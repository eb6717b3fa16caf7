"""The keyword-partitioned item store.

Layout: ``<store>/batch_id=<n>/keyword=<phrase>/part-*.parquet``.  Each write
batch is one folder and replaces it as a whole, so nothing of an earlier run
of the same batch stays, not even under keywords that it no longer has.  Items with different
attributes share the table and columns may be added later, so the store is
read with a merged schema; ``keyword`` is always read as text, so a phrase
such as ``007`` is not turned into a number.

Names that start with ``_`` are no data to Spark: ``_schemas`` holds the
schemas that were written, ``_retired`` the keywords that were removed.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from storyfeed.schemas import STORE_SCHEMA
from storyfeed.session import path_exists, read_texts, write_text

SCHEMAS, RETIRED = "_schemas", "_retired"
FIXED_TYPES = {"keyword": StringType(), "batch_id": LongType()}


def store_schema(spark: SparkSession, path: str) -> StructType:
    """The merged schema of every batch in the store, with fixed key types.

    Each write leaves its schema beside the data, one small file per distinct
    schema.  A store without such files was written by others; its schema is
    merged from the footers of all its files.
    """
    written = [StructType.fromJson(json.loads(text)) for text in read_texts(spark, f"{path}/{SCHEMAS}")]
    if not written:
        if not path_exists(spark, path):
            return STORE_SCHEMA
        try:
            written = [spark.read.option("mergeSchema", "true").parquet(path).schema]
        except Exception as error:  # an empty store has no files to infer from
            if "UNABLE_TO_INFER_SCHEMA" in str(error):
                return STORE_SCHEMA
            raise
    fields = {f.name: f.dataType for schema in sorted(written, key=len) for f in schema.fields}
    return StructType([StructField(name, FIXED_TYPES.get(name, kind), True) for name, kind in fields.items()])


def _keep_schema(items: DataFrame, path: str) -> None:
    text = items.schema.json()
    write_text(items.sparkSession, f"{path}/{SCHEMAS}/{hashlib.sha256(text.encode()).hexdigest()[:16]}.json", text)


def read_items(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Every written item version of a store, all batches, merged schema, without what has been retired."""
    schema = store_schema(spark, path) if schema is None else schema
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    items = spark.read.schema(schema).option("mergeSchema", "true").parquet(path)
    for marker in map(json.loads, read_texts(spark, f"{path}/{RETIRED}")):
        for keyword, last_batch in marker.items():
            gone = F.col("keyword").eqNullSafe(keyword)
            if last_batch is not None and "batch_id" in schema.names:
                gone &= F.col("batch_id") <= last_batch
            items = items.where(~gone)
    return items


def retire_keywords(spark: SparkSession, path: str, keywords: Sequence[str]) -> None:
    """Remove all present items of ``keywords`` from the store.

    A marker names each keyword and its last batch; readers skip what it
    covers by partition, so nothing else is read or written.  Items that
    later batches file under the keyword are visible again.
    """
    if keywords:
        items = read_items(spark, path).where(F.col("keyword").isin(list(keywords)))
        last = F.max("batch_id") if "batch_id" in items.columns else F.lit(None).cast("long")
        marker = {r["keyword"]: r["last"] for r in items.groupBy("keyword").agg(last.alias("last")).collect()}
        write_text(spark, f"{path}/{RETIRED}/{uuid.uuid4().hex}.json", json.dumps(marker))


def write_batch(items: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch of items; a replay of the same batch replaces it exactly.

    Rows are rebalanced by keyword first: adaptive execution merges small
    output partitions and splits a hot keyword over several tasks, so each
    keyword folder gets a few well-sized files.
    """
    items = items.drop("batch_id")
    _keep_schema(items.withColumn("batch_id", F.lit(batch_id).cast("long")), path)
    (
        items
        .hint("rebalance", "keyword")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("keyword")
        .parquet(f"{path}/batch_id={batch_id}")
    )


def write_store(items: DataFrame, path: str) -> None:
    """Write a whole resolved store to a new location, partitioned by keyword."""
    if path_exists(items.sparkSession, path):
        raise ValueError(f"there is a store at {path} already")
    _keep_schema(items, path)
    items.hint("rebalance", "keyword").write.mode("append").partitionBy("keyword").parquet(path)
