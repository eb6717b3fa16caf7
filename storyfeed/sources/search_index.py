"""The search index of an item store, kept as Parquet.

Layout: ``<index>/postings/shard=<n>/`` holds the inverted index, dealt into
shards by word and sorted by word within each file, so a search opens the
shards of its words and skips most row groups there.  ``<index>/items`` has
each item's title, and ``<index>/totals`` one row about all items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storyfeed.functions.words import words
from storyfeed.operators import search
from storyfeed.operators.store import ITEM_KEY
from storyfeed.session import path_exists

SHARDS = 64


def _shard(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(SHARDS)).cast("int")


def build(items: DataFrame, path: str) -> None:
    """Index current items at ``path``, a new location.  ``totals`` comes last and marks a complete index."""
    worded = search.with_words(items)
    worded.select(*ITEM_KEY, "title", F.size("words").alias("length")).write.mode("overwrite").parquet(f"{path}/items")
    postings = search.postings(worded).withColumn("shard", _shard(F.col("word")))
    # Adaptive execution splits the shard of a very common word over several tasks.
    postings = postings.hint("rebalance", "shard").sortWithinPartitions("shard", "word")
    postings.write.mode("overwrite").partitionBy("shard").parquet(f"{path}/postings")
    totals = items.sparkSession.read.parquet(f"{path}/items").agg(F.count("*").alias("items"), F.avg("length").alias("mean_length"))
    totals.write.mode("overwrite").parquet(f"{path}/totals")


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether an index has been built at ``path``."""
    return path_exists(spark, f"{path}/totals/_SUCCESS")


def query_words(spark: SparkSession, query: str) -> list[tuple[str, int]]:
    """The distinct words of a query with their shards, cut as items are."""
    asked = spark.range(1).select(F.explode(F.array_distinct(words(F.lit(query)))).alias("word"))
    return [tuple(r) for r in asked.select("word", _shard(F.col("word"))).collect()]


def find(spark: SparkSession, path: str, query: str) -> DataFrame:
    """``(keyword, topic, id, title, score)`` of every item that uses a word of ``query``."""
    totals = spark.read.parquet(f"{path}/totals").first()
    asked = query_words(spark, query)
    found = spark.read.parquet(f"{path}/postings").where(F.col("shard").isin([shard for _, shard in asked]))
    found = found.where(search.any_of([word for word, _ in asked]))
    scores = search.rank_items(found, totals["items"], totals["mean_length"] or 1.0)
    titles = spark.read.parquet(f"{path}/items").select(*ITEM_KEY, "title")
    return titles.join(scores, list(ITEM_KEY)).select(*ITEM_KEY, "title", "score")
