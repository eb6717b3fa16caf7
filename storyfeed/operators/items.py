"""Store items from tagged rows, and the union of both sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyfeed.functions.dates import post_day
from storyfeed.schemas import ITEM_COLUMNS

POSITION = ("partition", "offset")


def news_items(tagged_news: DataFrame, compat: bool = False) -> DataFrame:
    """Eight-column items of tagged articles (id may still be null).

    ``date`` is yyyy-MM-dd text, null when absent; ``compat=True`` writes a
    missing date as the text 'None', as a consumer calling ``str()`` did.
    """
    date = F.col("date").cast("string")
    if compat:
        date = F.coalesce(date, F.lit("None"))
    return tagged_news.select(
        *POSITION,
        "keyword",
        F.lit("news").alias("topic"),
        F.col("id").cast("bigint").alias("id"),
        date.alias("date"),
        "title",
        "publication",
        "author",
        "content",
    )


def post_items(tagged_posts: DataFrame, compat: bool = False) -> DataFrame:
    """Items of tagged posts: text becomes content, the author's name becomes author.

    ``id`` is the post's own id and ``date`` the UTC day of created_at.
    ``compat=True`` keys the item by the author's id and keeps created_at
    unchanged, as a legacy consumer did.
    """
    if compat:
        item_id = F.when(F.col("user_id").rlike("^-?[0-9]+$"), F.col("user_id").try_cast("bigint"))
        date = F.col("date")
    else:
        item_id = F.col("post_id")
        date = post_day(F.col("date"))
    return tagged_posts.select(
        *POSITION,
        "keyword",
        F.lit("twitter").alias("topic"),
        item_id.cast("bigint").alias("id"),
        date.alias("date"),
        F.lit(None).cast("string").alias("title"),
        F.lit(None).cast("string").alias("publication"),
        F.col("name").alias("author"),
        F.col("text").alias("content"),
    )


def unify(*parts: DataFrame) -> DataFrame:
    """Stack item tables by column name; columns one side lacks are null."""
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def with_id(items: DataFrame) -> DataFrame:
    """Items that can be stored: those with an id."""
    return items.where(F.col("id").isNotNull())


def rejected(items: DataFrame) -> DataFrame:
    """Items set aside because their id is missing: source, partition, offset, reason."""
    return items.where(F.col("id").isNull()).select(
        F.col("topic").alias("source"), *POSITION, F.lit("missing id").alias("reason")
    )


STORE_ITEM_COLUMNS = (*ITEM_COLUMNS, *POSITION)
