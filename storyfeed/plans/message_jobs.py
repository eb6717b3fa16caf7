"""Jobs over the message log (``messages``) and the story phrases (``story_topics``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storyfeed.functions.dates import post_day
from storyfeed.functions.json import object_fields
from storyfeed.functions.tagging import all_phrases, first_phrase
from storyfeed.operators import items as item_ops
from storyfeed.operators import parsing, quality, reports, store, viewpoints
from storyfeed.operators import tagging as tagging_ops
from storyfeed.plans import consumer
from storyfeed.session import path_exists, scratch_path, spread, table_path
from storyfeed.sources.item_store import read_items, write_batch
from storyfeed.sources.message_log import read_messages
from storyfeed.sources.topics import read_story_phrases
from storyfeed.streaming.consumer import start_item_store_stream

ITEM_ROW_COLUMNS = ("partition", "offset", "keyword", "topic", "id", "date", "title", "publication", "author", "content")


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_messages(spark, table_path(tables_dir, "messages")))


def _phrases(spark: SparkSession, tables_dir: str):
    return read_story_phrases(spark, table_path(tables_dir, "story_topics"))


def _lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "sentiment_words"))


def _decoded(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    return parsing.decode(parsing.route(_messages(spark, tables_dir), topic))


def route_by_topic(spark: SparkSession, tables_dir: str, pattern: str = "news") -> DataFrame:
    """Messages whose topic matches ``pattern`` anywhere, value untouched."""
    return parsing.route(_messages(spark, tables_dir), pattern).select("topic", "partition", "offset", "value")


def decode_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message with its payload decoded as UTF-8 text."""
    return parsing.decode(_messages(spark, tables_dir))


def parse_news(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every news message parsed into the nine article fields."""
    return parsing.parse_news(_decoded(spark, tables_dir, "news"))


def parse_post(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post message parsed into its top-level fields."""
    return parsing.parse_post(_decoded(spark, tables_dir, "twitter"))


def parse_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The author fields of every post message that has a user object."""
    return parsing.parse_user(_decoded(spark, tables_dir, "twitter"))


def flatten_news(spark: SparkSession, tables_dir: str, compat: bool = False) -> DataFrame:
    """Article columns of every news message whose payload is a JSON object."""
    decoded = quality.object_messages(_decoded(spark, tables_dir, "news"))
    return parsing.flatten_news(decoded, compat=compat)


def flatten_news_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consumer's literal projection: the month in the url column."""
    return flatten_news(spark, tables_dir, compat=True)


def flatten_post(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post columns of every post message."""
    return parsing.flatten_post(_decoded(spark, tables_dir, "twitter"))


def flatten_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post rows with the author's fields lifted out."""
    return parsing.flatten_user(_decoded(spark, tables_dir, "twitter"))


def _period(spark: SparkSession, tables_dir: str, year: int, months, compat: bool) -> DataFrame:
    news = parsing.parse_news(_decoded(spark, tables_dir, "news"))
    return tagging_ops.filter_period(news, year, months, compat=compat).select("partition", "offset", "id", "year", "month")


def filter_period(spark: SparkSession, tables_dir: str, year: int = 2017, months=(1, 2)) -> DataFrame:
    """News whose year and month fields fall in the period."""
    return _period(spark, tables_dir, year, months, False)


def filter_period_compat(spark: SparkSession, tables_dir: str, year: int = 2017, months=(1, 2)) -> DataFrame:
    """News passing the consumer's text test on year and month."""
    return _period(spark, tables_dir, year, months, True)


def tag_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post message with the default phrase that occurs first in its text."""
    phrases = _phrases(spark, tables_dir).default
    posts = parsing.parse_post(_decoded(spark, tables_dir, "twitter"))
    return tagging_ops.tag(posts, "text", phrases).select("partition", "offset", "keyword")


def tagged_news(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The news branch of the consumer."""
    phrases = _phrases(spark, tables_dir).default
    return consumer.tagged_news(_messages(spark, tables_dir), phrases).select(*consumer.TAGGED_NEWS_COLUMNS)


def tagged_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The post branch of the consumer."""
    phrases = _phrases(spark, tables_dir).default
    return consumer.tagged_post_rows(consumer.tagged_posts(_messages(spark, tables_dir), phrases))


def news_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store items of tagged articles with an id."""
    phrases = _phrases(spark, tables_dir).default
    rows = item_ops.news_items(consumer.tagged_news(_messages(spark, tables_dir), phrases))
    return item_ops.with_id(rows).select(*ITEM_ROW_COLUMNS)


def post_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store items of tagged posts with a post id."""
    phrases = _phrases(spark, tables_dir).default
    rows = item_ops.post_items(consumer.tagged_posts(_messages(spark, tables_dir), phrases))
    return item_ops.with_id(rows).select(*ITEM_ROW_COLUMNS)


def post_items_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consumer's literal post items: keyed by the author's id, created_at kept."""
    phrases = _phrases(spark, tables_dir).default
    rows = item_ops.post_items(consumer.tagged_posts(_messages(spark, tables_dir), phrases, compat=True), compat=True)
    return item_ops.with_id(rows).select(*ITEM_ROW_COLUMNS)


def item_dates_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article item dates as the consumer wrote them: text, or 'None' when missing."""
    phrases = _phrases(spark, tables_dir).default
    rows = item_ops.news_items(consumer.tagged_news(_messages(spark, tables_dir), phrases, compat=True), compat=True)
    return rows.select("partition", "offset", "date")


def coerce_item_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post payload that is a JSON object with one integer id and a UTC day."""
    posts = parsing.parse_post(quality.object_messages(_decoded(spark, tables_dir, "twitter")))
    return posts.select("partition", "offset", "id", post_day(F.col("created_at")).alias("date"))


def rejected_item_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tagged rows that cannot become items because their id is missing."""
    phrases = _phrases(spark, tables_dir).default
    return item_ops.rejected(consumer.log_items(_messages(spark, tables_dir), phrases))


def unify_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """News items and post items stacked by column name."""
    return item_ops.unify(news_items(spark, tables_dir), post_items(spark, tables_dir))


def corrupt_message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose payload is not a readable JSON object, with a reason."""
    return quality.corrupt_messages(_messages(spark, tables_dir))


def news_payload_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """News payloads with missing or invalid article fields, named in field order."""
    return quality.news_payload_problems(_decoded(spark, tables_dir, "news"))


def payload_field_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and field, how many parsed messages leave the field empty."""
    return quality.field_report(parsing.decode(_messages(spark, tables_dir)))


def redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages repeating an earlier payload of the same topic."""
    return quality.redelivered(_messages(spark, tables_dir))


def all_keyword_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every default phrase occurring in each post, in slot order."""
    phrases = _phrases(spark, tables_dir).default
    posts = parsing.parse_post(_decoded(spark, tables_dir, "twitter"))
    found = posts.select("partition", "offset", all_phrases(F.col("text"), phrases).alias("keywords"))
    return found.where(F.size("keywords") > 0)


def multi_keyword_search(spark: SparkSession, tables_dir: str, story: str = "flood") -> DataFrame:
    """News and posts about one story through any of its phrases, synonyms included.

    ``matched`` is the story phrase starting earliest (ties to the lower
    slot); a repeated (topic, id) keeps the match of its newest message.
    """
    phrases = [p for _, p in sorted(_phrases(spark, tables_dir).of_story(story))]
    if not phrases:
        return spark.createDataFrame([], "topic string, id bigint, matched string")
    messages = _messages(spark, tables_dir)
    posts = parsing.parse_post(parsing.decode(parsing.route(messages, "twitter"))).select(
        F.lit("twitter").alias("topic"), "partition", "offset", "id", F.col("text").alias("body")
    )
    news = tagging_ops.filter_period(parsing.parse_news(parsing.decode(parsing.route(messages, "news"))), 2017, (1, 2)).select(
        F.lit("news").alias("topic"), "partition", "offset", F.col("id").cast("bigint").alias("id"),
        F.col("content").alias("body"),
    )
    candidates = posts.unionByName(news).where(F.col("id").isNotNull())
    matched = candidates.withColumn("matched", first_phrase(F.col("body"), phrases)).where(F.col("matched") != "")
    return store.latest(matched, ["topic", "id"], ["offset", "partition"]).select("topic", "id", "matched")


def _latest_posts(spark: SparkSession, tables_dir: str, with_hashtags: bool = False) -> DataFrame:
    phrases = _phrases(spark, tables_dir).default
    posts = consumer.tagged_posts(_messages(spark, tables_dir), phrases, with_hashtags=with_hashtags)
    return reports.latest_posts(posts)


def top_posts_per_keyword(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten most re-shared posts of each story."""
    return reports.top_posts(_latest_posts(spark, tables_dir), k)


def verified_share_per_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per story, the share of posts written by verified accounts."""
    return reports.verified_share(_latest_posts(spark, tables_dir))


def approx_distinct_authors_per_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per story, the estimated number of distinct posting accounts."""
    return reports.approx_authors(_latest_posts(spark, tables_dir))


def hashtags_per_keyword(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per story, the ten most used hashtags."""
    return reports.top_hashtags(_latest_posts(spark, tables_dir, with_hashtags=True), k)


def author_keyword_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per posting account: how many stories it posts about and how many tagged posts.

    Accounts that push every story stand out; counts are over the newest
    copy of each post.
    """
    return reports.author_spread(_latest_posts(spark, tables_dir))


def article_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good or bad the tone of every tagged article and post is, per story.

    ``score`` is the share of good words less that of bad ones; 0 without words.
    """
    phrases = _phrases(spark, tables_dir).default
    messages = _messages(spark, tables_dir)
    news = consumer.tagged_news(messages, phrases).select(
        "keyword", "topic", "partition", "offset", F.col("id").cast("bigint").alias("id"), F.col("content").alias("body")
    )
    posts = consumer.tagged_posts(messages, phrases).select(
        "keyword", "topic", "partition", "offset", F.col("post_id").alias("id"), F.col("text").alias("body")
    )
    key = ["keyword", "topic", "partition", "offset", "id"]
    toned = viewpoints.tone(news.unionByName(posts), "body", _lexicon(spark, tables_dir), key)
    return toned.withColumn("score", F.coalesce(viewpoints.tone_share(), F.lit(0.0)))


def story_viewpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each outlet and the public speak about every story, from the message log to one table."""
    return viewpoints.story_viewpoints(message_log_to_item_store(spark, tables_dir), _lexicon(spark, tables_dir))


def message_log_to_item_store(
    spark: SparkSession,
    tables_dir: str,
    store_path: str | None = None,
    quarantine_path: str | None = None,
    compat: bool = False,
) -> DataFrame:
    """Consume the log, write the keyword-partitioned store, return its current items.

    Progress is kept next to the store, in ``<store_path>-progress``: a later
    run at the same path takes only what the log has gained since, and a run
    that was interrupted goes on with the batch that it left unfinished.
    """
    phrases = _phrases(spark, tables_dir).default
    store_path = store_path or scratch_path(spark, "item-store")
    quarantine_path = quarantine_path or f"{store_path}-quarantine"
    query = start_item_store_stream(
        spark, table_path(tables_dir, "messages"), phrases, store_path, f"{store_path}-progress", quarantine_path,
        available_now=True, compat=compat,
    )
    query.awaitTermination()
    return consumer.read_log_store(spark, store_path, compat=compat)


def message_log_to_item_store_compat(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """The consumer's literal store: text month test, unescaped phrases, author ids, key (keyword, id)."""
    return message_log_to_item_store(spark, tables_dir, store_path, compat=True)


def withdrawn_posts(messages: DataFrame) -> DataFrame:
    """``id`` of every post that a deletion notice in the log withdraws."""
    notices = parsing.decode(parsing.route(messages, "twitter")).select(
        object_fields(F.col("value"), "delete struct<status:struct<id:bigint>>")["delete"]["status"]["id"].alias("id")
    )
    return notices.where(F.col("id").isNotNull()).distinct()


def withdraw_deleted_posts(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Build the item store without the posts that their authors have deleted.

    All notices of the log count, wherever they stand, and are applied before
    anything is written, so the store never holds a withdrawn post.
    """
    messages = _messages(spark, tables_dir)
    items = item_ops.with_id(consumer.log_items(messages, _phrases(spark, tables_dir).default))
    withdrawn = withdrawn_posts(messages).select(F.lit("twitter").alias("topic"), "id")
    kept = items.join(withdrawn, ["topic", "id"], "left_anti")
    store_path = store_path or scratch_path(spark, "store-without-deleted")
    write_batch(kept.select(*item_ops.STORE_ITEM_COLUMNS), store_path, 0)
    return consumer.read_log_store(spark, store_path)


def upsert_items(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Merge the log's items into the existing store as whole-row keyed puts.

    A new store starts with the existing items as batch 0.  The log's current
    items follow as batch 1; a later run at the same path replaces that batch
    alone.  Readers take the latest batch of each item.
    """
    store_path = store_path or scratch_path(spark, "merged-store")
    if not path_exists(spark, f"{store_path}/batch_id=0/_SUCCESS"):
        existing = store.item_columns(store.resolve(spark.read.parquet(table_path(tables_dir, "item_store"))))
        write_batch(existing, store_path, 0)
    write_batch(message_log_to_item_store(spark, tables_dir), store_path, 1)
    items = read_items(spark, store_path)
    current = store.latest(items, store.ITEM_KEY, ("batch_id",))
    return current.select(*store.ITEM_KEY, "date", "title", "publication", "author", "content")


# Reference SQL (DuckDB) for the jobs above, over the tables registered as
# views under their names.  A bare NaN token is turned into null before the
# JSON functions see it; typed fields accept only JSON values of their type.
MESSAGES_CTE = r"""
WITH defaults AS (SELECT slot, phrase FROM story_topics WHERE is_default),
msgs AS (
    SELECT topic, partition, "offset", timestamp, value,
           regexp_replace(decode(value), '(:\s*)NaN(\s*[,}])', '\1null\2', 'g') AS j0
    FROM messages
),
objs AS (
    SELECT *, CASE WHEN trim(j0) <> '' AND json_valid(j0) AND json_type(j0) = 'OBJECT' THEN j0 END AS j FROM msgs
),
news AS (
    SELECT partition, "offset",
           CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.id') AS INTEGER) END AS id,
           CASE WHEN json_type(j, '$.title') = 'VARCHAR' THEN json_extract_string(j, '$.title') END AS title,
           CASE WHEN json_type(j, '$.publication') = 'VARCHAR' THEN json_extract_string(j, '$.publication') END AS publication,
           CASE WHEN json_type(j, '$.author') = 'VARCHAR' THEN json_extract_string(j, '$.author') END AS author,
           CASE WHEN regexp_full_match(json_extract_string(j, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(json_extract_string(j, '$.date'), '%Y-%m-%d') AS DATE) END AS date,
           CASE WHEN json_type(j, '$.year') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.year') AS FLOAT) END AS year,
           CASE WHEN json_type(j, '$.month') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.month') AS FLOAT) END AS month,
           CASE WHEN json_type(j, '$.url') = 'VARCHAR' THEN json_extract_string(j, '$.url') END AS url,
           CASE WHEN json_type(j, '$.content') = 'VARCHAR' THEN json_extract_string(j, '$.content') END AS content
    FROM objs WHERE regexp_matches(topic, 'news')
),
posts AS (
    SELECT partition, "offset",
           CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.id') AS BIGINT) END AS post_id,
           CASE WHEN json_type(j, '$.user.id') IN ('BIGINT', 'UBIGINT') THEN json_extract_string(j, '$.user.id') END AS user_id,
           CASE WHEN json_type(j, '$.created_at') = 'VARCHAR' THEN json_extract_string(j, '$.created_at') END AS date,
           CASE WHEN json_type(j, '$.text') = 'VARCHAR' THEN json_extract_string(j, '$.text') END AS text,
           coalesce(
               CASE WHEN json_type(j, '$.favourite_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.favourite_count') AS INTEGER) END,
               CASE WHEN json_type(j, '$.favorite_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.favorite_count') AS INTEGER) END
           ) AS favourite_count,
           CASE WHEN json_type(j, '$.retweet_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.retweet_count') AS INTEGER) END AS retweet_count,
           CASE WHEN json_type(j, '$.user.name') = 'VARCHAR' THEN json_extract_string(j, '$.user.name') END AS name,
           coalesce(
               CASE WHEN json_type(j, '$.user.friend_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.user.friend_count') AS INTEGER) END,
               CASE WHEN json_type(j, '$.user.friends_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.user.friends_count') AS INTEGER) END
           ) AS friend_count,
           CASE WHEN json_type(j, '$.user.verified') = 'BOOLEAN' THEN CAST(json_extract(j, '$.user.verified') AS BOOLEAN) END AS verified,
           CASE WHEN json_type(j, '$.user.followers_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.user.followers_count') AS INTEGER) END AS followers_count,
           json_extract_string(j, '$.entities.hashtags[*].text') AS hashtags
    FROM msgs LEFT JOIN objs USING (topic, partition, "offset")
    WHERE regexp_matches(msgs.topic, 'twitter')
),
tagged_news AS (
    SELECT n.*, 'news' AS topic,
           (SELECT arg_min(phrase, instr(n.content, phrase) * 1000 + slot) FROM defaults
            WHERE instr(n.content, phrase) > 0) AS keyword
    FROM news n WHERE year = 2017 AND month IN (1, 2)
),
tagged_posts AS (
    SELECT p.*, 'twitter' AS topic,
           (SELECT arg_min(phrase, instr(p.text, phrase) * 1000 + slot) FROM defaults
            WHERE instr(p.text, phrase) > 0) AS keyword
    FROM posts p
),
news_items AS (
    SELECT partition, "offset", keyword, 'news' AS topic, CAST(id AS BIGINT) AS id, CAST(date AS VARCHAR) AS date,
           title, publication, author, content
    FROM tagged_news WHERE keyword IS NOT NULL AND id IS NOT NULL
),
post_items AS (
    SELECT partition, "offset", keyword, 'twitter' AS topic, post_id AS id,
           CAST(CAST(timezone('UTC', try_strptime(date, '%a %b %d %H:%M:%S %z %Y')) AS DATE) AS VARCHAR) AS date,
           CAST(NULL AS VARCHAR) AS title, CAST(NULL AS VARCHAR) AS publication, name AS author, text AS content
    FROM tagged_posts WHERE keyword IS NOT NULL AND post_id IS NOT NULL
),
latest_posts AS (
    SELECT * FROM tagged_posts WHERE keyword IS NOT NULL AND post_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY "offset" DESC, partition DESC) = 1
)
"""

TAGGED_NEWS_SQL = MESSAGES_CTE + """
SELECT partition, "offset", id, date, topic, title, publication, author, year, month, url, content, keyword
FROM tagged_news WHERE keyword IS NOT NULL
"""

TAGGED_POSTS_SQL = MESSAGES_CTE + """
SELECT partition, "offset", post_id AS id, user_id, date, topic, text, favourite_count, retweet_count, name,
       friend_count, verified, followers_count, keyword
FROM tagged_posts WHERE keyword IS NOT NULL
"""

NEWS_ITEMS_SQL = MESSAGES_CTE + "SELECT * FROM news_items"

POST_ITEMS_SQL = MESSAGES_CTE + "SELECT * FROM post_items"

MESSAGE_LOG_TO_ITEM_STORE_SQL = MESSAGES_CTE + """
SELECT keyword, topic, id, date, title, publication, author, content
FROM (SELECT * FROM news_items UNION ALL SELECT * FROM post_items)
QUALIFY row_number() OVER (PARTITION BY keyword, topic, id ORDER BY "offset" DESC, partition DESC) = 1
"""

TOP_POSTS_PER_KEYWORD_SQL = MESSAGES_CTE + """
SELECT keyword, rank, id, retweet_count FROM (
    SELECT keyword, CAST(row_number() OVER (PARTITION BY keyword ORDER BY retweet_count DESC NULLS LAST, post_id) AS INTEGER) AS rank,
           post_id AS id, retweet_count
    FROM latest_posts)
WHERE rank <= 10
"""

VERIFIED_SHARE_PER_KEYWORD_SQL = MESSAGES_CTE + """
SELECT keyword, count(*) AS posts, count(*) FILTER (WHERE verified) AS verified_posts,
       count(*) FILTER (WHERE verified) / count(*) AS share
FROM latest_posts GROUP BY keyword
"""

HASHTAGS_PER_KEYWORD_SQL = MESSAGES_CTE + """
, tags AS (
    SELECT DISTINCT keyword, post_id, lower(unnest(hashtags)) AS hashtag FROM latest_posts
)
SELECT keyword, rank, hashtag, posts FROM (
    SELECT keyword, hashtag, count(*) AS posts,
           CAST(row_number() OVER (PARTITION BY keyword ORDER BY count(*) DESC, hashtag) AS INTEGER) AS rank
    FROM tags WHERE hashtag IS NOT NULL GROUP BY keyword, hashtag)
WHERE rank <= 10
"""

ROUTE_BY_TOPIC_SQL = """
SELECT topic, partition, "offset", value FROM messages WHERE regexp_matches(topic, 'news')
"""

DECODE_PAYLOAD_SQL = """
SELECT topic, partition, "offset", decode(value) AS value FROM messages
"""

REDELIVERED_MESSAGES_SQL = """
SELECT topic, partition, "offset", first_partition, first_offset FROM (
    SELECT topic, partition, "offset",
           row_number() OVER w AS n, first_value(partition) OVER w AS first_partition,
           first_value("offset") OVER w AS first_offset
    FROM messages WHERE value IS NOT NULL AND octet_length(value) > 0
    WINDOW w AS (PARTITION BY topic, value ORDER BY timestamp, partition, "offset"))
WHERE n > 1
"""

PARSE_NEWS_SQL = MESSAGES_CTE + """
SELECT partition, "offset", id, title, publication, author, date, year, month, url, content FROM news
"""

FLATTEN_NEWS_SQL = MESSAGES_CTE + """
SELECT n.partition, n."offset", id, date, 'news' AS topic, title, publication, author, year, month, url, content
FROM news n JOIN objs o ON o.topic = 'news' AND o.partition = n.partition AND o."offset" = n."offset"
WHERE o.j IS NOT NULL
"""

PARSE_USER_SQL = MESSAGES_CTE + """
SELECT partition, "offset", user_id, name, friend_count, verified, followers_count
FROM posts p JOIN objs o USING (partition, "offset")
WHERE o.topic = 'twitter' AND json_type(o.j, '$.user') = 'OBJECT'
"""

FILTER_PERIOD_SQL = MESSAGES_CTE + """
SELECT partition, "offset", id, year, month FROM news WHERE year = 2017 AND month IN (1, 2)
"""

FILTER_PERIOD_COMPAT_SQL = MESSAGES_CTE + """
SELECT partition, "offset", id, year, month FROM news
WHERE regexp_matches(CAST(year AS VARCHAR), '2017')
  AND (regexp_matches(CAST(month AS VARCHAR), '1') OR regexp_matches(CAST(month AS VARCHAR), '2'))
"""

TAG_POSTS_SQL = MESSAGES_CTE + """
SELECT partition, "offset", CASE WHEN text IS NULL THEN NULL ELSE coalesce(keyword, '') END AS keyword
FROM tagged_posts
"""

COMPAT_CTE = MESSAGES_CTE + """
, pattern AS (SELECT string_agg(phrase, '|' ORDER BY slot) AS p FROM defaults),
compat_news AS (
    SELECT n.*, regexp_extract(n.content, (SELECT p FROM pattern)) AS keyword FROM news n
    WHERE regexp_matches(CAST(year AS VARCHAR), '2017')
      AND (regexp_matches(CAST(month AS VARCHAR), '1') OR regexp_matches(CAST(month AS VARCHAR), '2'))
),
compat_posts AS (
    SELECT p.*, regexp_extract(p.text, (SELECT p FROM pattern)) AS keyword FROM posts p
)
"""

POST_ITEMS_COMPAT_SQL = COMPAT_CTE + """
SELECT partition, "offset", keyword, 'twitter' AS topic, TRY_CAST(user_id AS BIGINT) AS id, date,
       CAST(NULL AS VARCHAR) AS title, CAST(NULL AS VARCHAR) AS publication, name AS author, text AS content
FROM compat_posts
WHERE keyword IN (SELECT phrase FROM defaults) AND regexp_full_match(user_id, '-?[0-9]+') AND TRY_CAST(user_id AS BIGINT) IS NOT NULL
"""

ITEM_DATES_COMPAT_SQL = COMPAT_CTE + """
SELECT partition, "offset", coalesce(CAST(date AS VARCHAR), 'None') AS date FROM compat_news
WHERE keyword IN (SELECT phrase FROM defaults)
"""

MESSAGE_LOG_TO_ITEM_STORE_COMPAT_SQL = COMPAT_CTE + """
SELECT keyword, topic, id, date, title, publication, author, content FROM (
    SELECT partition, "offset", keyword, 'news' AS topic, CAST(id AS BIGINT) AS id,
           coalesce(CAST(date AS VARCHAR), 'None') AS date, title, publication, author, content
    FROM compat_news WHERE keyword IN (SELECT phrase FROM defaults) AND id IS NOT NULL
    UNION ALL
    SELECT partition, "offset", keyword, 'twitter', TRY_CAST(user_id AS BIGINT), date, NULL, NULL, name, text
    FROM compat_posts
    WHERE keyword IN (SELECT phrase FROM defaults) AND regexp_full_match(user_id, '-?[0-9]+')
      AND TRY_CAST(user_id AS BIGINT) IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY keyword, id ORDER BY "offset" DESC, topic DESC, partition DESC) = 1
"""

COERCE_ITEM_FIELDS_SQL = MESSAGES_CTE + """
SELECT p.partition, p."offset", p.post_id AS id,
       CAST(CAST(timezone('UTC', try_strptime(p.date, '%a %b %d %H:%M:%S %z %Y')) AS DATE) AS VARCHAR) AS date
FROM posts p JOIN objs o USING (partition, "offset")
WHERE o.topic = 'twitter' AND o.j IS NOT NULL
"""

REJECTED_ITEM_QUARANTINE_SQL = MESSAGES_CTE + """
SELECT 'news' AS source, partition, "offset", 'missing id' AS reason FROM tagged_news
WHERE keyword IS NOT NULL AND id IS NULL
UNION ALL
SELECT 'twitter', partition, "offset", 'missing id' FROM tagged_posts WHERE keyword IS NOT NULL AND post_id IS NULL
"""

UNIFY_SOURCES_SQL = MESSAGES_CTE + "SELECT * FROM news_items UNION ALL SELECT * FROM post_items"

ALL_KEYWORD_MATCHES_SQL = MESSAGES_CTE + """
SELECT partition, "offset", keywords FROM (
    SELECT partition, "offset",
           (SELECT list(phrase ORDER BY slot) FROM defaults WHERE instr(p.text, phrase) > 0) AS keywords
    FROM posts p)
WHERE len(keywords) > 0
"""

MULTI_KEYWORD_SEARCH_SQL = MESSAGES_CTE + """
, story AS (SELECT slot, phrase FROM story_topics WHERE story = 'flood'),
candidates AS (
    SELECT 'twitter' AS topic, partition, "offset", post_id AS id, text AS body FROM posts WHERE post_id IS NOT NULL
    UNION ALL
    SELECT 'news', partition, "offset", CAST(id AS BIGINT), content FROM news
    WHERE year = 2017 AND month IN (1, 2) AND id IS NOT NULL
),
matched AS (
    SELECT c.*, (SELECT arg_min(phrase, instr(c.body, phrase) * 1000 + slot) FROM story
                 WHERE instr(c.body, phrase) > 0) AS matched
    FROM candidates c
)
SELECT topic, id, matched FROM matched WHERE matched IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, id ORDER BY "offset" DESC, partition DESC) = 1
"""

CORRUPT_MESSAGE_QUARANTINE_SQL = MESSAGES_CTE + """
SELECT topic, partition, "offset",
       CASE WHEN value IS NULL THEN 'null'
            WHEN regexp_full_match(decode(value), '[ \\t\\r\\n\\f\\v]*') THEN 'empty'
            ELSE 'malformed' END AS reason
FROM objs WHERE j IS NULL
"""

UPSERT_ITEMS_SQL = f"""
WITH incoming AS ({MESSAGE_LOG_TO_ITEM_STORE_SQL}),
existing AS (
    SELECT keyword, topic, id, date, title, publication, author, content FROM item_store
    QUALIFY row_number() OVER (PARTITION BY keyword, topic, id ORDER BY batch_id DESC, "offset" DESC) = 1
)
SELECT * FROM incoming
UNION ALL
SELECT e.* FROM existing e ANTI JOIN incoming i USING (keyword, topic, id)
"""

PAYLOAD_FIELD_REPORT_SQL = MESSAGES_CTE + """
, parsed_news AS (
    SELECT n.* FROM news n JOIN objs o ON o.topic = 'news' AND o.partition = n.partition AND o."offset" = n."offset"
    WHERE o.j IS NOT NULL
), parsed_posts AS (
    SELECT o.partition, o."offset",
           CASE WHEN json_type(o.j, '$.user') IS NULL OR json_type(o.j, '$.user') = 'NULL' THEN NULL ELSE 1 END AS "user",
           p.*
    FROM posts p JOIN objs o ON o.topic = 'twitter' AND o.partition = p.partition AND o."offset" = p."offset"
    WHERE o.j IS NOT NULL
)
SELECT 'news' AS topic, f.field, count(*) AS rows,
       count(*) FILTER (WHERE CASE f.field WHEN 'id' THEN id IS NULL WHEN 'title' THEN title IS NULL
           WHEN 'publication' THEN publication IS NULL WHEN 'author' THEN author IS NULL
           WHEN 'date' THEN date IS NULL WHEN 'year' THEN year IS NULL WHEN 'month' THEN month IS NULL
           WHEN 'url' THEN url IS NULL ELSE content IS NULL END) AS null_rows
FROM parsed_news, (VALUES ('id'), ('title'), ('publication'), ('author'), ('date'), ('year'), ('month'),
                          ('url'), ('content')) f(field)
GROUP BY f.field
UNION ALL
SELECT 'twitter', f.field, count(*),
       count(*) FILTER (WHERE CASE f.field WHEN 'id' THEN post_id IS NULL WHEN 'created_at' THEN date IS NULL
           WHEN 'text' THEN text IS NULL WHEN 'favourite_count' THEN favourite_count IS NULL
           WHEN 'retweet_count' THEN retweet_count IS NULL ELSE "user" IS NULL END)
FROM parsed_posts, (VALUES ('id'), ('created_at'), ('text'), ('favourite_count'), ('retweet_count'), ('user')) f(field)
GROUP BY f.field
"""

FLATTEN_USER_SQL = MESSAGES_CTE + """
SELECT partition, "offset", user_id, date, 'twitter' AS topic, text, favourite_count, retweet_count, name,
       friend_count, verified, followers_count, post_id
FROM posts
"""

NEWS_PAYLOAD_VALIDATION_SQL = MESSAGES_CTE + """
, checks AS (
    SELECT partition, "offset",
           list_filter([
               CASE WHEN coalesce(json_type(j, '$.id'), 'NULL') = 'NULL' THEN 'id' END,
               CASE WHEN coalesce(json_type(j, '$.title'), 'NULL') = 'NULL' THEN 'title' END,
               CASE WHEN coalesce(json_type(j, '$.publication'), 'NULL') = 'NULL' THEN 'publication' END,
               CASE WHEN coalesce(json_type(j, '$.author'), 'NULL') = 'NULL' THEN 'author' END,
               CASE WHEN coalesce(json_type(j, '$.date'), 'NULL') = 'NULL' THEN 'date' END,
               CASE WHEN coalesce(json_type(j, '$.year'), 'NULL') = 'NULL' THEN 'year' END,
               CASE WHEN coalesce(json_type(j, '$.month'), 'NULL') = 'NULL' THEN 'month' END,
               CASE WHEN coalesce(json_type(j, '$.url'), 'NULL') = 'NULL' THEN 'url' END,
               CASE WHEN coalesce(json_type(j, '$.content'), 'NULL') = 'NULL' THEN 'content' END
           ], lambda x: x IS NOT NULL) AS missing,
           list_filter([
               CASE WHEN coalesce(json_type(j, '$.id'), 'NULL') <> 'NULL'
                     AND NOT (json_type(j, '$.id') IN ('BIGINT', 'UBIGINT')
                              AND TRY_CAST(json_extract(j, '$.id') AS INTEGER) IS NOT NULL) THEN 'id' END,
               CASE WHEN coalesce(json_type(j, '$.date'), 'NULL') <> 'NULL'
                     AND NOT coalesce(regexp_full_match(json_extract_string(j, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                              AND try_strptime(json_extract_string(j, '$.date'), '%Y-%m-%d') IS NOT NULL, false) THEN 'date' END,
               CASE WHEN coalesce(json_type(j, '$.year'), 'NULL') <> 'NULL'
                     AND json_type(j, '$.year') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'year' END,
               CASE WHEN coalesce(json_type(j, '$.month'), 'NULL') <> 'NULL'
                     AND json_type(j, '$.month') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'month' END
           ], lambda x: x IS NOT NULL) AS invalid
    FROM objs WHERE regexp_matches(topic, 'news') AND j IS NOT NULL
)
SELECT partition, "offset", missing, invalid FROM checks WHERE len(missing) > 0 OR len(invalid) > 0
"""

AUTHOR_KEYWORD_SPREAD_SQL = MESSAGES_CTE + """
SELECT user_id, count(DISTINCT keyword) AS stories, count(*) AS posts,
       arg_max(name, ("offset", partition)) AS name
FROM latest_posts WHERE user_id IS NOT NULL GROUP BY user_id
"""

FLATTEN_NEWS_COMPAT_SQL = MESSAGES_CTE + """
SELECT n.partition, n."offset", id, date, 'news' AS topic, title, publication, author, year, month AS url, content
FROM news n JOIN objs o ON o.topic = 'news' AND o.partition = n.partition AND o."offset" = n."offset"
WHERE o.j IS NOT NULL
"""
