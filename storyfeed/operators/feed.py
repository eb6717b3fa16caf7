"""Feeds: what a reader of one story sees."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storyfeed.operators import ranking
from storyfeed.schemas import FEED_COLUMNS, ITEM_COLUMNS, ITEM_TYPES

PAGE_SIZE = 20


def feed_view(items: DataFrame, columns: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """Items projected to the feed columns; attributes an item lacks are null."""
    present = set(items.columns)
    # `name` and `text` were renamed to author and content before storage.
    blank = {"name", "text"}
    return items.select(
        *[
            F.col(c) if c in present and c not in blank else F.lit(None).cast(ITEM_TYPES[c]).alias(c)
            for c in columns
        ]
    )


def lookup(items: DataFrame, keyword: str | None) -> DataFrame:
    """Items filed under exactly this keyword (case, spaces and punctuation matter).

    On a keyword-partitioned store the filter prunes to one partition.
    An unknown keyword or None gives no rows.
    """
    if keyword is None:
        return items.where(F.lit(False))
    return items.where(F.col("keyword") == F.lit(keyword))


def lookup_many(items: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Items filed under any of the keywords."""
    return items.where(F.col("keyword").isin(list(keywords)))


def feed_page(items: DataFrame, keyword: str, page: int = 0, size: int = PAGE_SIZE) -> DataFrame:
    """One page of a keyword's feed ordered by id then topic, with its position.

    Only the first ``(page + 1) * size`` rows of each task are kept before
    the final merge, so a page costs a top-k, not a full sort.
    """
    start = page * size
    rows = feed_view(lookup(items, keyword)).orderBy("id", "topic").limit(start + size).offset(start)
    w = Window.orderBy("id", "topic")
    return rows.withColumn("position", (F.row_number().over(w) - 1 + F.lit(start)).cast("bigint"))


def interleave_outlets(items: DataFrame, keyword: str) -> DataFrame:
    """A keyword's articles ordered so that outlets take turns.

    ``turn`` is an article's rank within its outlet by id; the order is turn,
    outlet (null last), id, and ``position`` counts from 0.  Ranks and
    positions are computed without putting one outlet in one task.
    """
    news = lookup(items, keyword).where(F.col("topic") == "news").select("publication", "id", "title")
    turned = ranking.row_number(news, ["publication"], [F.col("id").asc()], "turn")
    ordered = ranking.row_number(
        turned, [], [F.col("turn").asc(), F.col("publication").asc_nulls_last(), F.col("id").asc()], "position"
    )
    return ordered.select(
        (F.col("position") - 1).cast("bigint").alias("position"),
        F.col("turn").cast("bigint").alias("turn"),
        "publication",
        "id",
        "title",
    )


def item_view(items: DataFrame) -> DataFrame:
    """The eight item columns."""
    return items.select(*ITEM_COLUMNS)
