"""Backfill the item store straight from article CSV files and the post archive.

No message log is involved: article rows and archive lines are tagged and
turned into items directly.  A repeated article keeps the row with the
greatest (source_file, row_num); a repeated post the line with the greatest
(object_key, line_index).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storyfeed.functions.dates import post_day
from storyfeed.functions.json import json_kind, string_value
from storyfeed.functions.once import compute_once
from storyfeed.operators import feed, store
from storyfeed.operators.tagging import filter_period, keep_tagged, tag
from storyfeed.schemas import ITEM_COLUMNS, POST_WITH_USER_DDL
from storyfeed.sources import archive, news_csv
from storyfeed.sources.item_store import read_items, write_store

FILE_ORDER = ("_file", "_line")


def article_items(rows: DataFrame, phrases: Sequence[str], year: int = 2017, months=(1, 2)) -> DataFrame:
    """Items of article rows in the period, tagged on their body (id may be null)."""
    tagged = keep_tagged(tag(filter_period(rows, year, months), "content", phrases), phrases)
    return tagged.select(
        "keyword",
        F.lit("news").alias("topic"),
        F.col("id").cast("bigint").alias("id"),
        F.col("date").cast("string").alias("date"),
        "title",
        "publication",
        "author",
        "content",
        F.col("source_file").alias("_file"),
        F.col("row_num").alias("_line"),
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Archive lines with ``_kind``: what each line is as JSON."""
    return compute_once(lines, _kind=json_kind(F.col("line")))


def post_items(lines: DataFrame, phrases: Sequence[str]) -> DataFrame:
    """Items of classified archive lines that are posts with text, tagged on their text."""
    objects = lines.where(F.col("_kind") == "object")
    posts = objects.select("object_key", "line_index", F.inline(F.array(F.from_json("line", POST_WITH_USER_DDL))))
    posts = posts.withColumns({"text": string_value(F.col("text")), "created_at": string_value(F.col("created_at"))})
    posts = posts.where(F.col("text").isNotNull())
    tagged = keep_tagged(tag(posts, "text", phrases), phrases)
    return tagged.select(
        "keyword",
        F.lit("twitter").alias("topic"),
        F.col("id").alias("id"),
        post_day(F.col("created_at")).alias("date"),
        F.lit(None).cast("string").alias("title"),
        F.lit(None).cast("string").alias("publication"),
        string_value(F.col("user.name")).alias("author"),
        F.col("text").alias("content"),
        F.col("object_key").alias("_file"),
        F.col("line_index").alias("_line"),
    )


def tagged_file_items(articles: DataFrame, lines: DataFrame, phrases: Sequence[str]) -> DataFrame:
    """Items of article rows and classified archive lines, with their file position."""
    return article_items(articles, phrases).unionByName(post_items(lines, phrases))


def file_items(items: DataFrame) -> DataFrame:
    """One item per (keyword, topic, id), ids present; the last in file order wins."""
    return store.latest(items.where(F.col("id").isNotNull()), store.ITEM_KEY, FILE_ORDER).select(*ITEM_COLUMNS)


def unreadable_lines(lines: DataFrame) -> DataFrame:
    """The file position of classified archive lines that aren't objects, with a reason."""
    return lines.where(F.col("_kind") != "object").select(
        F.lit("twitter").alias("topic"),
        F.col("object_key").alias("_file"),
        F.col("line_index").alias("_line"),
        F.when(F.col("_kind") == "null", F.lit("empty")).otherwise(F.col("_kind")).alias("_reason"),
    )


def files_to_item_store(
    spark: SparkSession,
    news_folder: str,
    archive_root: str,
    phrases: Sequence[str],
    store_path: str,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Write the store from files, partitioned by keyword, and return its items.

    Items and the positions of unreadable lines are kept (memory, then disk)
    between the store write and the quarantine write; raw lines never are.
    """
    lines = classify_lines(archive.read_lines(spark, archive_root))
    items = tagged_file_items(news_csv.scan_news(spark, news_folder), lines, phrases)
    if quarantine_path is None:
        write_store(file_items(items), store_path)
        return read_items(spark, store_path).select(*ITEM_COLUMNS)
    reason = F.when(F.col("id").isNull(), F.lit("missing id"))
    outcomes = items.withColumn("_reason", reason).unionByName(unreadable_lines(lines), allowMissingColumns=True)
    outcomes = outcomes.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_store(file_items(outcomes.where(F.col("_reason").isNull())), store_path)
        set_aside = outcomes.where(F.col("_reason").isNotNull()).select(
            F.col("topic").alias("source"), F.col("_file").alias("location"), F.col("_line").alias("position"), F.col("_reason").alias("reason")
        )
        set_aside.write.mode("overwrite").parquet(quarantine_path)
    finally:
        outcomes.unpersist()
    return read_items(spark, store_path).select(*ITEM_COLUMNS)


def files_to_keyword_feed(
    spark: SparkSession, news_folder: str, archive_root: str, phrases: Sequence[str], keyword: str
) -> DataFrame:
    """The feed of one story built straight from the files."""
    lines = classify_lines(archive.read_lines(spark, archive_root))
    items = tagged_file_items(news_csv.scan_news(spark, news_folder), lines, phrases)
    return feed.feed_view(feed.lookup(file_items(items), keyword))
