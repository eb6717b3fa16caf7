"""Source quality: bad payloads, bad lines, field gaps and producer retries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyfeed.functions.json import json_kind, news_field_problems, news_json, news_raw_json, payload_text
from storyfeed.functions.once import compute_once
from storyfeed.operators.parsing import parse_news, parse_post
from storyfeed.schemas import NEWS_FIELDS

POST_REPORT_FIELDS = ("id", "created_at", "text", "favourite_count", "retweet_count", "user")


def with_payload_kind(messages: DataFrame) -> DataFrame:
    """Messages with ``kind``: what their payload is as JSON (see ``json_kind``)."""
    return compute_once(messages, kind=json_kind(payload_text("value")))


def corrupt_messages(messages: DataFrame) -> DataFrame:
    """Messages whose payload is not a readable JSON object, with a reason.

    reason is 'null' for an absent value, 'empty' for an empty or blank one
    and 'malformed' for anything else that is not an object.
    """
    kinds = with_payload_kind(messages.select("topic", "partition", "offset", "value"))
    return kinds.where(F.col("kind") != "object").select(
        "topic",
        "partition",
        "offset",
        F.when(F.col("kind").isin("null", "empty"), F.col("kind")).otherwise(F.lit("malformed")).alias("reason"),
    )


def object_messages(messages: DataFrame) -> DataFrame:
    """Messages whose payload is a JSON object."""
    return with_payload_kind(messages).where(F.col("kind") == "object").drop("kind")


def bad_lines(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Lines that are not JSON objects, with reason 'empty', 'malformed' or 'not_object'."""
    kinds = compute_once(lines, reason=json_kind(F.col(text_col)))
    return kinds.where(F.col("reason") != "object").withColumn(
        "reason", F.when(F.col("reason") == "null", F.lit("empty")).otherwise(F.col("reason"))
    )


def object_lines(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Lines that are JSON objects."""
    return lines.where(json_kind(F.col(text_col)) == "object")


def news_payload_problems(decoded_news: DataFrame) -> DataFrame:
    """Per article payload that is a JSON object: fields missing and fields invalid."""
    objects = decoded_news.where(json_kind(F.col("value")) == "object").select("partition", "offset", "value")
    parsed = compute_once(objects, _raw=news_raw_json(F.col("value")), _typed=news_json(F.col("value")))
    missing, invalid = news_field_problems(F.col("_raw"), F.col("_typed"))
    return (
        parsed.select("partition", "offset", missing.alias("missing"), invalid.alias("invalid"))
        .where((F.size("missing") > 0) | (F.size("invalid") > 0))
    )


def field_report(decoded: DataFrame) -> DataFrame:
    """Per topic and parsed field: parsed messages and those leaving the field null.

    Counting happens per topic first, so only one small row per topic is
    unpivoted.
    """
    objects = decoded.where(json_kind(F.col("value")) == "object")

    def counts(parsed: DataFrame, topic: str, fields) -> DataFrame:
        agg = parsed.agg(
            F.count("*").alias("rows"), *[F.count_if(F.col(f).isNull()).alias(f) for f in fields]
        )
        stacked = agg.select(
            F.lit(topic).alias("topic"),
            "rows",
            F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("null_rows")) for f in fields])).alias("s"),
        )
        return stacked.select("topic", "s.field", "rows", "s.null_rows")

    news = counts(parse_news(objects.where(F.col("topic") == "news")), "news", NEWS_FIELDS)
    posts = counts(parse_post(objects.where(F.col("topic") == "twitter")), "twitter", POST_REPORT_FIELDS)
    return news.unionByName(posts).select(
        "topic", "field", F.col("rows").cast("bigint"), F.col("null_rows").cast("bigint")
    )


def redelivered(messages: DataFrame) -> DataFrame:
    """Messages repeating an earlier message's exact payload on the same topic.

    "Earlier" orders by timestamp, partition, offset; first_partition and
    first_offset name the earliest message with that payload.  The first
    copy of each payload is found by a partial aggregation (one small row per
    payload and task) and joined back.  Payloads are told apart by length and
    SHA-256, so they don't move themselves, and one that is repeated many
    times is split by the adaptive skew-join handling.
    """
    candidates = messages.where(F.col("value").isNotNull() & (F.length("value") > 0)).select(
        "topic", "partition", "offset", "timestamp", F.length("value").alias("_length"), F.sha2("value", 256).alias("_digest")
    )
    firsts = candidates.groupBy("topic", "_length", "_digest").agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("_first")
    )
    joined = candidates.join(firsts, ["topic", "_length", "_digest"])
    first = F.col("_first")
    return joined.where(
        (F.col("partition") != first["partition"]) | (F.col("offset") != first["offset"])
    ).select(
        "topic",
        "partition",
        "offset",
        first["partition"].alias("first_partition"),
        first["offset"].alias("first_offset"),
    )
