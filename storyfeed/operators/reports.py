"""Reports over the item store and over tagged posts.

Every report aggregates with partial (map-side) aggregation, so a keyword
holding a third of all items only adds rows to per-task partial counts.
Per-keyword top-k lists use ``row_number() <= k``, which Spark limits inside
each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storyfeed.functions.json import is_iso_day
from storyfeed.functions.tagging import first_phrase
from storyfeed.operators.store import latest

NEWS, POSTS = "news", "twitter"


def dated(items: DataFrame) -> DataFrame:
    """Items whose date is a valid yyyy-MM-dd text."""
    return items.where(is_iso_day(F.col("date")))


def coverage_by_source(items: DataFrame) -> DataFrame:
    """Items per (keyword, topic)."""
    return items.groupBy("keyword", "topic").agg(F.count("*").alias("items"))


def coverage_by_outlet(items: DataFrame) -> DataFrame:
    """Articles per (keyword, publication); a null publication is its own group."""
    return (
        items.where(F.col("topic") == NEWS)
        .groupBy("keyword", "publication")
        .agg(F.count("*").alias("articles"))
    )


def outlet_share(items: DataFrame) -> DataFrame:
    """Per (keyword, publication): articles and their share of the keyword's articles.

    Counting is partial per task; the share is computed over the small
    per-(keyword, publication) result.
    """
    counts = coverage_by_outlet(items)
    total = F.sum("articles").over(Window.partitionBy("keyword"))
    return counts.select("keyword", "publication", "articles", (F.col("articles") / total).cast("double").alias("share"))


def author_spread(posts: DataFrame) -> DataFrame:
    """Per author id: distinct stories posted about, posts, and the author's latest name."""
    with_author = posts.where(F.col("user_id").isNotNull())
    return with_author.groupBy("user_id").agg(
        F.count_distinct("keyword").alias("stories"),
        F.count("*").alias("posts"),
        F.max_by("name", F.struct("offset", "partition")).alias("name"),
    )


def daily_volume(items: DataFrame) -> DataFrame:
    """Items per (keyword, date, topic), counting only valid dates."""
    return dated(items).groupBy("keyword", "date", "topic").agg(F.count("*").alias("items"))


def overlap_days(items: DataFrame) -> DataFrame:
    """(keyword, date) pairs covered by at least one article and one post."""
    counts = dated(items).groupBy("keyword", "date").agg(
        F.count_if(F.col("topic") == NEWS).alias("news_items"),
        F.count_if(F.col("topic") == POSTS).alias("post_items"),
    )
    return counts.where((F.col("news_items") > 0) & (F.col("post_items") > 0))


def first_coverage(items: DataFrame) -> DataFrame:
    """Per keyword, the first day each source covered it and which came first."""
    firsts = dated(items).groupBy("keyword").agg(
        F.min(F.when(F.col("topic") == NEWS, F.col("date"))).alias("first_news"),
        F.min(F.when(F.col("topic") == POSTS, F.col("date"))).alias("first_post"),
    )
    n, p = F.col("first_news"), F.col("first_post")
    first = (
        F.when(p.isNull() | (n < p), F.lit("news"))
        .when(n.isNull() | (p < n), F.lit("twitter"))
        .otherwise(F.lit("both"))
    )
    return firsts.select("keyword", "first_news", "first_post", first.alias("first_source"))


def outlet_first_coverage(items: DataFrame) -> DataFrame:
    """Per (keyword, publication): the outlet's first dated article and its lag in
    days behind the keyword's first dated article."""
    firsts = dated(items).where(F.col("topic") == NEWS).groupBy("keyword", "publication").agg(
        F.min("date").alias("first_date")
    )
    story_first = F.min("first_date").over(Window.partitionBy("keyword"))
    lag = F.datediff(F.to_date("first_date"), F.to_date(story_first))
    return firsts.select("keyword", "publication", "first_date", lag.cast("int").alias("days_behind"))


def retag(items: DataFrame, phrases: Sequence[str]) -> DataFrame:
    """Items whose content, tagged afresh, gets another keyword, '' or null."""
    fresh = items.select("keyword", "topic", "id", first_phrase(F.col("content"), phrases).alias("new_keyword"))
    nk = F.col("new_keyword")
    return fresh.where(nk.isNull() | (nk == "") | (nk != F.col("keyword")))


def latest_posts(tagged_posts: DataFrame) -> DataFrame:
    """One row per post id: the copy from the greatest offset, then partition."""
    return latest(tagged_posts.where(F.col("post_id").isNotNull()), ["post_id"], ["offset", "partition"])


def top_posts(posts: DataFrame, k: int = 10) -> DataFrame:
    """The k most re-shared posts of each keyword (retweets desc, null last, id)."""
    w = Window.partitionBy("keyword").orderBy(F.col("retweet_count").desc_nulls_last(), F.col("post_id").asc())
    ranked = posts.select("keyword", "post_id", "retweet_count", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select(
        "keyword", F.col("rank").cast("int"), F.col("post_id").alias("id"), "retweet_count"
    )


def verified_share(posts: DataFrame) -> DataFrame:
    """Posts per keyword, those by verified accounts, and their share."""
    counts = posts.groupBy("keyword").agg(
        F.count("*").alias("posts"),
        F.count_if(F.coalesce(F.col("verified"), F.lit(False))).alias("verified_posts"),
    )
    return counts.select(
        "keyword", "posts", "verified_posts", (F.col("verified_posts") / F.col("posts")).cast("double").alias("share")
    )


def approx_authors(posts: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct author ids per keyword (HyperLogLog++)."""
    return posts.groupBy("keyword").agg(
        F.approx_count_distinct("user_id", relative_error).cast("double").alias("authors")
    )


def top_hashtags(posts: DataFrame, k: int = 10) -> DataFrame:
    """The k most used hashtags per keyword, lower-cased, once per post."""
    tags = posts.select(
        "keyword", "post_id", F.explode(F.array_distinct(F.transform("hashtags", F.lower))).alias("hashtag")
    ).where(F.col("hashtag").isNotNull())
    counts = tags.groupBy("keyword", "hashtag").agg(F.count("*").alias("posts"))
    w = Window.partitionBy("keyword").orderBy(F.col("posts").desc(), F.col("hashtag").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("keyword", F.col("rank").cast("int"), "hashtag", "posts")
