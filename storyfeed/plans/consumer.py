"""The consumer: messages to tagged rows, items and the item store.

The same functions serve a batch over the whole log and each micro-batch of
a stream (``streaming.consumer`` calls ``consume_batch`` from
``foreachBatch``).  Both branches are narrow: no shuffle happens until the
store is resolved.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyfeed.operators import items as item_ops
from storyfeed.operators import quality, store
from storyfeed.operators.feed import lookup
from storyfeed.operators.parsing import decode, flatten_news, flatten_user, route
from storyfeed.operators.tagging import filter_period, keep_tagged, tag
from storyfeed.session import spread
from storyfeed.sources import item_store

DEFAULT_PERIOD = (2017, (1, 2))
# Output columns of the two branches.
TAGGED_NEWS_COLUMNS = (
    "partition", "offset", "id", "date", "topic", "title", "publication", "author", "year", "month", "url",
    "content", "keyword",
)
TAGGED_POST_COLUMNS = (
    "partition", "offset", "id", "user_id", "date", "topic", "text", "favourite_count", "retweet_count", "name",
    "friend_count", "verified", "followers_count", "keyword",
)


def tagged_post_rows(tagged: DataFrame) -> DataFrame:
    """Tagged posts in their output columns, the post's own id as ``id``."""
    return tagged.withColumnRenamed("post_id", "id").select(*TAGGED_POST_COLUMNS)


def tagged_news(
    messages: DataFrame,
    phrases: Sequence[str],
    year: int = DEFAULT_PERIOD[0],
    months: Sequence[int] = DEFAULT_PERIOD[1],
    compat: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """The news branch: route, decode, parse, period filter, flatten, tag, keep tagged.

    The period filter runs on the parsed month before any projection, so the
    real url and month both survive.
    """
    news = flatten_news(decode(route(messages, "news"), carry), carry=carry)
    news = filter_period(news, year, months, compat=compat)
    return keep_tagged(tag(news, "content", phrases, compat=compat), phrases)


def tagged_posts(
    messages: DataFrame, phrases: Sequence[str], compat: bool = False, with_hashtags: bool = False, carry: Sequence[str] = ()
) -> DataFrame:
    """The post branch: route, decode, parse post and author, tag, keep tagged.

    ``post_id`` is the post's own id and ``user_id`` its author's.
    """
    posts = flatten_user(decode(route(messages, "twitter"), carry), with_hashtags, carry)
    return keep_tagged(tag(posts, "text", phrases, compat=compat), phrases)


def log_items(
    messages: DataFrame,
    phrases: Sequence[str],
    compat: bool = False,
    year: int = DEFAULT_PERIOD[0],
    months: Sequence[int] = DEFAULT_PERIOD[1],
) -> DataFrame:
    """Items of both branches, with their message position; id may be null."""
    news = item_ops.news_items(tagged_news(messages, phrases, year, months, compat=compat), compat=compat)
    posts = item_ops.post_items(tagged_posts(messages, phrases, compat=compat), compat=compat)
    return item_ops.unify(news, posts)


def log_order(compat: bool) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """(key, version order) of a store built from the message log."""
    if compat:
        return ("keyword", "id"), ("offset", "topic", "partition")
    return store.ITEM_KEY, store.LOG_ORDER


def consume_batch(
    messages: DataFrame,
    phrases: Sequence[str],
    store_path: str,
    batch_id: int,
    quarantine_path: str | None = None,
    compat: bool = False,
    keyword: str | None = None,
    year: int = DEFAULT_PERIOD[0],
    months: Sequence[int] = DEFAULT_PERIOD[1],
    sinks: Sequence[Callable[[DataFrame, int], None]] = (),
) -> None:
    """Tag one batch of messages and write its items as store batch ``batch_id``.

    Items without an id and payloads that are not JSON objects are written
    to ``quarantine_path`` with a reason instead of failing the write.  With
    ``keyword`` only that keyword's items are written.  Each of ``sinks``
    also receives the batch's items (e.g. a console preview).  Writing the
    same batch again replaces exactly what it wrote before.

    One pass turns messages into outcomes, an item or a reason for having
    none, and only those are kept between the writes.
    """
    messages = spread(messages)
    outcomes = log_items(messages, phrases, compat=compat, year=year, months=months)
    if keyword is not None:
        outcomes = lookup(outcomes, keyword)
    item_columns = outcomes.columns
    outcomes = outcomes.withColumn("reason", F.lit(None).cast("string"))
    if quarantine_path is not None:
        outcomes = outcomes.unionByName(quality.corrupt_messages(messages), allowMissingColumns=True)
    outcomes = outcomes.persist()
    items = outcomes.where(F.col("reason").isNull()).select(*item_columns)
    try:
        item_store.write_batch(
            item_ops.with_id(items).select(*item_ops.STORE_ITEM_COLUMNS), store_path, batch_id
        )
        if quarantine_path is not None:
            set_aside = item_ops.rejected(items).unionByName(
                outcomes.where(F.col("reason").isNotNull()).select(F.col("topic").alias("source"), "partition", "offset", "reason")
            )
            (
                set_aside.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(quarantine_path)
            )
        for sink in sinks:
            sink(items, batch_id)
    finally:
        outcomes.unpersist()


def read_log_store(spark, store_path: str, compat: bool = False) -> DataFrame:
    """The current items of a store written by ``consume_batch``."""
    key, order = log_order(compat)
    current = store.latest(item_store.read_items(spark, store_path), key, order)
    return store.item_columns(current)
