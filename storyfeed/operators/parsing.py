"""From raw messages to flat article and post rows.

Every function takes and returns a DataFrame and works the same on a batch
and on a stream.  Messages keep ``partition`` and ``offset`` throughout, so
that later steps can tell which copy of a repeated item is the newest, and
any further message columns that the caller names in ``carry``.  Each payload
is parsed once per row (see ``compute_once``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyfeed.functions.json import (
    news_fields,
    news_json,
    object_fields,
    payload_text,
    post_fields,
    post_json,
    string_value,
    user_fields,
    user_json,
)
from storyfeed.functions.once import compute_once
from storyfeed.schemas import POST_WITH_USER_DDL

POSITION = ["partition", "offset"]


def route(messages: DataFrame, pattern: str) -> DataFrame:
    """Messages whose topic contains a match of ``pattern`` anywhere."""
    return messages.where(F.col("topic").rlike(pattern))


def decode(messages: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """topic, partition, offset and the payload as UTF-8 text."""
    return messages.select("topic", *POSITION, *carry, payload_text("value").alias("value"))


def parse_news(decoded: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """partition, offset and the nine typed article fields of each payload."""
    parsed = compute_once(decoded.select(*POSITION, *carry, "value"), _j=news_json(F.col("value")))
    return parsed.select(*POSITION, *carry, *news_fields(F.col("_j")))


def flatten_news(decoded: DataFrame, compat: bool = False, carry: Sequence[str] = ()) -> DataFrame:
    """Article columns with topic 'news'.

    A legacy consumer aliased the month as ``url`` and dropped the real url;
    ``compat=True`` keeps that projection.
    """
    parsed = parse_news(decoded, carry).withColumn("topic", F.lit("news"))
    if compat:
        return parsed.select(
            *POSITION, *carry, "id", "date", "topic", "title", "publication", "author", "year",
            F.col("month").alias("url"), "content",
        )
    return parsed.select(
        *POSITION, *carry, "id", "date", "topic", "title", "publication", "author", "year", "month", "url", "content"
    )


def parse_post(decoded: DataFrame) -> DataFrame:
    """partition, offset and the top-level post fields; entities and user as JSON text."""
    parsed = compute_once(decoded.select(*POSITION, "value"), _j=post_json(F.col("value")))
    return parsed.select(*POSITION, *post_fields(F.col("_j")))


def parse_user(decoded: DataFrame) -> DataFrame:
    """The five author fields of each post that has a user object."""
    # `user` holds the JSON text of the subtree; only objects have author fields.
    posts = parse_post(decoded).where(F.ltrim("user").startswith("{"))
    parsed = compute_once(posts.select(*POSITION, "user"), _u=user_json(F.col("user")))
    return parsed.select(*POSITION, *user_fields(F.col("_u")))


def flatten_post(decoded: DataFrame) -> DataFrame:
    """Post columns; created_at becomes date unchanged; the post's own id is carried."""
    return parse_post(decoded).select(
        *POSITION,
        F.lit("twitter").alias("topic"),
        "user",
        F.col("created_at").alias("date"),
        "text",
        "entities",
        "favourite_count",
        "retweet_count",
        F.col("id").alias("post_id"),
    )


def flatten_user(decoded: DataFrame, with_hashtags: bool = False, carry: Sequence[str] = ()) -> DataFrame:
    """Post rows with the author's fields lifted out; entities are dropped.

    The post and its author object are parsed in one pass.
    """
    parsed = compute_once(decoded.select(*POSITION, *carry, "value"), _j=object_fields(F.col("value"), POST_WITH_USER_DDL))
    j = F.col("_j")
    user = dict(zip(["user_id", "name", "friend_count", "verified", "followers_count"], user_fields(j["user"])))
    cols = [
        *POSITION,
        *carry,
        user["user_id"],
        string_value(j["created_at"]).alias("date"),
        F.lit("twitter").alias("topic"),
        string_value(j["text"]).alias("text"),
        F.coalesce(j["favourite_count"], j["favorite_count"]).alias("favourite_count"),
        j["retweet_count"].alias("retweet_count"),
        user["name"],
        user["friend_count"],
        user["verified"],
        user["followers_count"],
        j["id"].alias("post_id"),
    ]
    if with_hashtags:
        cols.append(F.transform(j["entities"]["hashtags"], lambda h: h["text"]).alias("hashtags"))
    return parsed.select(*cols)

