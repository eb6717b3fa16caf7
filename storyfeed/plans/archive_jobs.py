"""Jobs over archive lines kept as a table (``tweet_lines``).

The table holds one row per line of each archive object: object_key,
line_no (increasing within an object) and the line as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storyfeed.operators import influence, quality
from storyfeed.session import cut_lineage, scratch_path, spread, table_path
from storyfeed.sources.message_log import publish, read_messages

ARCHIVE_SUFFIX = ".json"
POST_LINE_DDL = "id bigint, user struct<id:bigint, name:string>"


def archive_lines(spark: SparkSession, tables_dir: str, suffix: str = ARCHIVE_SUFFIX) -> DataFrame:
    """Lines of archive objects whose name ends in ``suffix``."""
    lines = spread(spark.read.parquet(table_path(tables_dir, "tweet_lines")))
    return lines.where(F.col("object_key").endswith(suffix))


def tweet_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive lines that are not JSON objects, with a reason."""
    return quality.bad_lines(archive_lines(spark, tables_dir)).select("object_key", "line_no", "reason")


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    objects = quality.object_lines(archive_lines(spark, tables_dir))
    parsed = objects.select("object_key", "line_no", F.inline(F.array(F.from_json("line", POST_LINE_DDL))))
    return parsed.where(F.col("id").isNotNull())


def author_post_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct posts per author id, with the name on the author's newest post.

    Counting is partial per task before the shuffle, so an automated
    account that writes a tenth of the stream does not load one task.
    """
    posts = _posts(spark, tables_dir).where(F.col("user.id").isNotNull())
    return posts.groupBy(F.col("user.id").alias("user_id")).agg(
        F.count_distinct("id").alias("posts"),
        F.max_by("user.name", "id").alias("name"),
    )


def tweet_redelivery_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per post id: where it first appeared and how many lines carry it."""
    posts = _posts(spark, tables_dir)
    first = posts.groupBy("id").agg(
        F.min(F.struct("object_key", "line_no")).alias("first"),
        F.count("*").alias("copies"),
    )
    return first.select("id", "first.object_key", "first.line_no", "copies")


def account_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each account is re-shared by others, over the whole archive."""
    return influence.account_influence(influence.reshares(archive_lines(spark, tables_dir)))


def publish_messages(spark: SparkSession, tables_dir: str, log: str | None = None, appends: int = 2) -> DataFrame:
    """Publish the archive's JSON object lines to a fresh log ``appends`` times
    and read the topic back, counting the copies of each payload.

    For several appends the lines are classified once and checkpointed, so
    that each append reads only the lines that it publishes.
    """
    lines = quality.object_lines(archive_lines(spark, tables_dir)).select(F.col("line").alias("value"))
    log = log or scratch_path(spark, "message-log")
    if appends > 1:
        lines = cut_lineage(lines)
    for _ in range(appends):
        publish(lines, log, "twitter")
    messages = read_messages(spark, log, topics=["twitter"]).select("topic", F.col("value").cast("string").alias("value"))
    messages = messages.withColumn("digest", F.sha2("value", 256))
    copies = messages.groupBy("topic", "digest").agg(F.count("*").alias("copies"))
    return messages.join(copies, ["topic", "digest"]).select("topic", "value", "copies")


# Reference SQL (DuckDB) for the jobs above.
ARCHIVE_OBJECT_LINES_CTE = """
WITH lines AS (SELECT * FROM tweet_lines WHERE suffix(object_key, '.json')),
objects AS (SELECT * FROM lines WHERE coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false)),
posts AS (
    SELECT object_key, line_no, TRY_CAST(json_extract(line, '$.id') AS BIGINT) AS id,
           TRY_CAST(json_extract(line, '$.user.id') AS BIGINT) AS user_id,
           json_extract_string(line, '$.user.name') AS name
    FROM objects
)
"""

TWEET_LINE_QUARANTINE_SQL = ARCHIVE_OBJECT_LINES_CTE + """
SELECT object_key, line_no,
       CASE WHEN trim(line) = '' THEN 'empty'
            WHEN NOT json_valid(line) THEN 'malformed'
            ELSE 'not_object' END AS reason
FROM lines WHERE NOT (coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false))
"""

AUTHOR_POST_COUNTS_SQL = ARCHIVE_OBJECT_LINES_CTE + """
SELECT user_id, count(DISTINCT id) AS posts, arg_max(name, id) AS name
FROM posts WHERE id IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id
"""

TWEET_REDELIVERY_DEDUPE_SQL = ARCHIVE_OBJECT_LINES_CTE + """
SELECT id, arg_min(object_key, (object_key, line_no)) AS object_key,
       arg_min(line_no, (object_key, line_no)) AS line_no, count(*) AS copies
FROM posts WHERE id IS NOT NULL GROUP BY id
"""

PUBLISH_MESSAGES_SQL = ARCHIVE_OBJECT_LINES_CTE + """
SELECT 'twitter' AS topic, value, count(*) OVER (PARTITION BY value) AS copies
FROM (SELECT line AS value FROM objects UNION ALL SELECT line AS value FROM objects)
"""
