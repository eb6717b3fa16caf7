"""Loading sources into the message log, and jobs on article CSV folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


from storyfeed.functions.json import news_json, payload_text
from storyfeed.operators import articles, coverage
from storyfeed.operators.tagging import keep_tagged
from storyfeed.plans.backfill import classify_lines
from storyfeed.session import cut_lineage
from storyfeed.sources import archive, news_csv
from storyfeed.sources.message_log import header, publish, read_messages


def scan_news_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Typed article rows of every CSV file in ``folder``."""
    return news_csv.scan_news(spark, folder)


def news_csv_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Article rows whose present cells fail their types."""
    return news_csv.bad_cells(news_csv.read_news_cells(spark, folder))


def head_rows_per_file(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` data rows of each article CSV file."""
    return articles.head_rows(news_csv.scan_news(spark, folder), n)


def encode_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each typed article row as a JSON object text."""
    return articles.encode_records(news_csv.scan_news(spark, folder))


def dedupe_news_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per article id across all files."""
    return articles.dedupe_by_id(news_csv.scan_news(spark, folder))


def tag_articles(spark: SparkSession, folder: str, phrases: Sequence[str], compat: bool = False) -> DataFrame:
    """Every article row with the phrase that occurs first in its body."""
    return articles.tag_rows(news_csv.scan_news(spark, folder), phrases, compat=compat)


def keep_tagged_articles(spark: SparkSession, folder: str, phrases: Sequence[str]) -> DataFrame:
    """Article rows whose literal regular-expression tag is exactly a phrase."""
    return keep_tagged(tag_articles(spark, folder, phrases, compat=True), phrases)


def article_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Which articles were changed after publication, and in which fields."""
    return coverage.revisions(news_csv.scan_news(spark, folder))


def quotation_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Quotations that several outlets printed, and who had them first."""
    return coverage.quotation_spread(coverage.current_articles(news_csv.scan_news(spark, folder)))


def underreported_stories(spark: SparkSession, folder: str, phrases: Sequence[str]) -> DataFrame:
    """Whether each outlet reports each story as often as all outlets together do."""
    return coverage.reporting_ratio(coverage.current_articles(news_csv.scan_news(spark, folder)), phrases)


def headline_echoes(spark: SparkSession, folder: str) -> DataFrame:
    """Articles that repeat an earlier headline of another outlet word for word."""
    return coverage.headline_echoes(cut_lineage(coverage.current_articles(news_csv.scan_news(spark, folder))))


def news_messages(cells: DataFrame) -> DataFrame:
    """Article messages of a batch of text cells, with their file position."""
    return articles.encode_cells(cells).select(
        F.lit("news").alias("topic"), "source_file", "row_num", "id", "value"
    )


def read_news_topic(spark: SparkSession, log: str) -> DataFrame:
    """The news topic of a log, with the file position its headers carry."""
    messages = read_messages(spark, log, topics=["news"])
    value = payload_text("value")
    return messages.select(
        "topic",
        header("source_file").alias("source_file"),
        header("row_num").cast("bigint").alias("row_num"),
        news_json(value)["id"].alias("id"),
        value.alias("value"),
    )


def news_csv_to_message_log(spark: SparkSession, folder: str, log: str) -> DataFrame:
    """Publish every data row of every CSV file as one message on topic 'news'.

    Returns the news topic of the log afterwards.
    """
    messages = news_messages(news_csv.read_news_cells(spark, folder))
    publish(messages, log, "news", headers=("source_file", "row_num"))
    return read_news_topic(spark, log)


def archive_messages(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(JSON object lines as twitter messages, other lines with a reason), of classified archive lines."""
    good = lines.where(F.col("_kind") == "object").select(
        F.lit("twitter").alias("topic"), "object_key", "line_index", F.col("line").alias("value")
    )
    bad = lines.where(F.col("_kind") != "object").select(
        "object_key",
        "line_index",
        F.when(F.col("_kind") == "null", F.lit("empty")).otherwise(F.col("_kind")).alias("reason"),
    )
    return good, bad


def read_twitter_topic(spark: SparkSession, log: str) -> DataFrame:
    """The twitter topic of a log, with the archive position its headers carry."""
    messages = read_messages(spark, log, topics=["twitter"])
    return messages.select(
        "topic",
        header("object_key").alias("object_key"),
        header("line_index").cast("bigint").alias("line_index"),
        payload_text("value").alias("value"),
    )


def tweet_archive_to_message_log(
    spark: SparkSession, root: str, log: str, quarantine: str, suffix: str = ".json"
) -> DataFrame:
    """Publish every JSON object line of the archive's objects on topic 'twitter'.

    Lines that are empty, cut off or not objects are written to
    ``quarantine`` with a reason; the load goes on.  Each of the two writes
    reads the archive, by one listing, so that no raw line has to be kept.
    Returns the twitter topic of the log afterwards.
    """
    good, bad = archive_messages(classify_lines(archive.read_lines(spark, root, suffix)))
    bad.write.mode("append").parquet(quarantine)
    publish(good, log, "twitter", headers=("object_key", "line_index"))
    return read_twitter_topic(spark, log)


def list_source_files(spark: SparkSession, root: str, suffix: str = ".json") -> DataFrame:
    """The archive's objects ending in ``suffix`` at any depth, with line counts."""
    return archive.object_line_counts(spark, root, suffix)


def scan_posts_jsonl(spark: SparkSession, root: str, suffix: str = ".json") -> DataFrame:
    """Every line of the archive's objects as raw text."""
    return archive.read_lines(spark, root, suffix)
