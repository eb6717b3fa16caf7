"""Jobs over the item store (``item_store``) and the story phrases.

Every job first resolves the store: per (keyword, topic, id) the version
with the greatest batch_id, then offset, taken whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from storyfeed.operators import coverage, feed, reports, search, store
from storyfeed.session import scratch_path, spread, table_path
from storyfeed.sources import search_index
from storyfeed.sources.item_store import read_items, retire_keywords, write_store
from storyfeed.sources.topics import read_story_phrases

DEFAULT_KEYWORD = "Tarnmoor Flood"


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(spark.read.parquet(table_path(tables_dir, "item_store")))


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.resolve(_raw(spark, tables_dir))


def _phrases(spark: SparkSession, tables_dir: str):
    return read_story_phrases(spark, table_path(tables_dir, "story_topics"))


def keyword_coverage_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current items per story and source."""
    return reports.coverage_by_source(_current(spark, tables_dir))


def keyword_coverage_by_outlet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current articles per story and outlet."""
    return reports.coverage_by_outlet(_current(spark, tables_dir))


def keyword_outlet_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per story, each outlet's current articles and their share of the story's articles."""
    return reports.outlet_share(_current(spark, tables_dir))


def outlet_first_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per story and outlet, the outlet's first article day and how many days it trailed."""
    return reports.outlet_first_coverage(_current(spark, tables_dir))


def keyword_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current items per story, day and source."""
    return reports.daily_volume(_current(spark, tables_dir))


def story_overlap_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which both the press and the public covered a story."""
    return reports.overlap_days(_current(spark, tables_dir))


def first_coverage_per_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per story, the first day of each source and which source broke it."""
    return reports.first_coverage(_current(spark, tables_dir))


def feed_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current item in the ten feed columns."""
    return feed.feed_view(_current(spark, tables_dir))


def lookup_keyword(spark: SparkSession, tables_dir: str, keyword: str | None = DEFAULT_KEYWORD) -> DataFrame:
    """Current items of one keyword with all item columns."""
    return store.item_columns(feed.lookup(_current(spark, tables_dir), keyword))


def keyword_feed_from_store(spark: SparkSession, tables_dir: str, keyword: str | None = DEFAULT_KEYWORD) -> DataFrame:
    """The feed of one story."""
    return feed.feed_view(feed.lookup(_current(spark, tables_dir), keyword))


def feeds_for_all_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feeds of all default story phrases in one pass."""
    keywords = _phrases(spark, tables_dir).default
    return feed.feed_view(feed.lookup_many(_current(spark, tables_dir), keywords))


def menu_keyword_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feeds of the phrases the lookup menu offers."""
    keywords = _phrases(spark, tables_dir).menu
    return feed.feed_view(feed.lookup_many(_current(spark, tables_dir), keywords))


def feed_page(spark: SparkSession, tables_dir: str, keyword: str = DEFAULT_KEYWORD, page: int = 2) -> DataFrame:
    """One page of twenty feed rows of a keyword, ordered by id then topic."""
    return feed.feed_page(_current(spark, tables_dir), keyword, page)


def interleaved_outlet_feed(spark: SparkSession, tables_dir: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """A keyword's articles ordered so that outlets take turns."""
    return feed.interleave_outlets(_current(spark, tables_dir), keyword)


def upsert_items_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store under the literal key (keyword, id): articles and posts overwrite each other."""
    return store.item_columns(store.resolve_compat(_raw(spark, tables_dir)))


def store_as_of_batch(spark: SparkSession, tables_dir: str, batch: int = 50) -> DataFrame:
    """The store as it stood after write batch ``batch``."""
    return store.as_of(_raw(spark, tables_dir), batch).select(*store.item_columns(_raw(spark, tables_dir)).columns, "batch_id")


def purge_retired_keywords(spark: SparkSession, store_path: str, phrases: Sequence[str]) -> DataFrame:
    """Remove from a store what is filed under keywords that are no longer story phrases; return the rest.

    Only the removed keywords are written, as markers.
    """
    filed = [r["keyword"] for r in read_items(spark, store_path).select("keyword").distinct().collect()]
    retire_keywords(spark, store_path, [keyword for keyword in filed if keyword not in set(phrases)])
    return store.item_columns(store.resolve(read_items(spark, store_path)))


def retag_store_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current items whose content would be tagged differently today."""
    return reports.retag(_current(spark, tables_dir), _phrases(spark, tables_dir).default)


def item_store_compaction(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Rewrite the store keeping only the current version of each key, all columns."""
    current = _current(spark, tables_dir)
    columns = [c for c in current.columns if c != "keyword"]
    store_path = store_path or scratch_path(spark, "compacted-store")
    write_store(current, store_path)
    return read_items(spark, store_path).select("keyword", *columns)


def search_items(spark: SparkSession, tables_dir: str, query: str = "Bridge repair", index_path: str | None = None) -> DataFrame:
    """Current items that use any word of ``query``, with their relevance.

    The index is built at ``index_path`` by the first search there; later
    searches read only the index.
    """
    index_path = index_path or scratch_path(spark, "search-index")
    if not search_index.is_complete(spark, index_path):
        search_index.build(_current(spark, tables_dir), index_path)
    return search_index.find(spark, index_path, query)


def suggest_story_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per story, ten further search words that mark its articles and posts."""
    return search.marking_words(_current(spark, tables_dir))


def articles_behind_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each stored post, the latest press coverage of its story that it followed."""
    return coverage.articles_behind_posts(_current(spark, tables_dir))


# Reference SQL (DuckDB) for the jobs above, over the tables registered as
# views under their names.  Tests compare each job with its SQL.
CURRENT_ITEMS_CTE = """
WITH current_items AS (
    SELECT * FROM item_store
    QUALIFY row_number() OVER (PARTITION BY keyword, topic, id ORDER BY batch_id DESC, "offset" DESC) = 1
), dated_items AS (
    SELECT * FROM current_items
    WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
)
"""

KEYWORD_COVERAGE_BY_SOURCE_SQL = CURRENT_ITEMS_CTE + """
SELECT keyword, topic, count(*) AS items FROM current_items GROUP BY keyword, topic
"""

KEYWORD_COVERAGE_BY_OUTLET_SQL = CURRENT_ITEMS_CTE + """
SELECT keyword, publication, count(*) AS articles FROM current_items WHERE topic = 'news'
GROUP BY keyword, publication
"""

KEYWORD_OUTLET_SHARE_SQL = CURRENT_ITEMS_CTE + """
SELECT keyword, publication, count(*) AS articles,
       count(*) / sum(count(*)) OVER (PARTITION BY keyword) AS share
FROM current_items WHERE topic = 'news' GROUP BY keyword, publication
"""

OUTLET_FIRST_COVERAGE_SQL = CURRENT_ITEMS_CTE + """
SELECT keyword, publication, first_date,
       CAST(date_diff('day', CAST(min(first_date) OVER (PARTITION BY keyword) AS DATE), CAST(first_date AS DATE)) AS INTEGER)
           AS days_behind
FROM (SELECT keyword, publication, min(date) AS first_date FROM dated_items WHERE topic = 'news'
      GROUP BY keyword, publication)
"""

KEYWORD_DAILY_VOLUME_SQL = CURRENT_ITEMS_CTE + """
SELECT keyword, date, topic, count(*) AS items FROM dated_items GROUP BY keyword, date, topic
"""

STORY_OVERLAP_DAYS_SQL = CURRENT_ITEMS_CTE + """
SELECT keyword, date, count(*) FILTER (WHERE topic = 'news') AS news_items,
       count(*) FILTER (WHERE topic = 'twitter') AS post_items
FROM dated_items GROUP BY keyword, date
HAVING news_items > 0 AND post_items > 0
"""

FIRST_COVERAGE_PER_KEYWORD_SQL = CURRENT_ITEMS_CTE + """
SELECT keyword, first_news, first_post,
       CASE WHEN first_post IS NULL OR first_news < first_post THEN 'news'
            WHEN first_news IS NULL OR first_post < first_news THEN 'twitter'
            ELSE 'both' END AS first_source
FROM (SELECT keyword, min(date) FILTER (WHERE topic = 'news') AS first_news,
             min(date) FILTER (WHERE topic = 'twitter') AS first_post
      FROM dated_items GROUP BY keyword)
"""

FEED_COLUMNS_SQL = """topic, keyword, date, publication, title, content, author,
       CAST(NULL AS VARCHAR) AS name, CAST(NULL AS VARCHAR) AS text, id"""

FEED_VIEW_SQL = CURRENT_ITEMS_CTE + f"SELECT {FEED_COLUMNS_SQL} FROM current_items"

KEYWORD_FEED_FROM_STORE_SQL = CURRENT_ITEMS_CTE + f"""
SELECT {FEED_COLUMNS_SQL} FROM current_items WHERE keyword = 'Tarnmoor Flood'
"""

LOOKUP_KEYWORD_SQL = CURRENT_ITEMS_CTE + """
SELECT keyword, topic, id, date, title, publication, author, content FROM current_items
WHERE keyword = 'Tarnmoor Flood'
"""

FEEDS_FOR_ALL_TOPICS_SQL = CURRENT_ITEMS_CTE + f"""
SELECT {FEED_COLUMNS_SQL} FROM current_items
WHERE keyword IN (SELECT phrase FROM story_topics WHERE is_default)
"""

MENU_KEYWORD_FEEDS_SQL = CURRENT_ITEMS_CTE + f"""
SELECT {FEED_COLUMNS_SQL} FROM current_items
WHERE keyword IN (SELECT phrase FROM story_topics WHERE in_menu)
"""

FEED_PAGE_SQL = CURRENT_ITEMS_CTE + f"""
SELECT * FROM (
    SELECT {FEED_COLUMNS_SQL}, row_number() OVER (ORDER BY id, topic) - 1 AS position
    FROM current_items WHERE keyword = 'Tarnmoor Flood')
WHERE position BETWEEN 40 AND 59
"""

INTERLEAVED_OUTLET_FEED_SQL = CURRENT_ITEMS_CTE + """
SELECT row_number() OVER (ORDER BY turn, publication ASC NULLS LAST, id) - 1 AS position, turn, publication, id, title
FROM (SELECT publication, id, title,
             row_number() OVER (PARTITION BY publication ORDER BY id) AS turn
      FROM current_items WHERE keyword = 'Tarnmoor Flood' AND topic = 'news')
"""

UPSERT_ITEMS_COMPAT_SQL = """
SELECT keyword, topic, id, date, title, publication, author, content FROM item_store
QUALIFY row_number() OVER (PARTITION BY keyword, id ORDER BY batch_id DESC, "offset" DESC, topic DESC) = 1
"""

STORE_AS_OF_BATCH_SQL = """
SELECT keyword, topic, id, date, title, publication, author, content, batch_id FROM item_store
WHERE batch_id <= 50
QUALIFY row_number() OVER (PARTITION BY keyword, topic, id ORDER BY batch_id DESC, "offset" DESC) = 1
"""

PURGE_RETIRED_KEYWORDS_SQL = CURRENT_ITEMS_CTE + """
SELECT keyword, topic, id, date, title, publication, author, content FROM current_items
WHERE keyword IN (SELECT phrase FROM story_topics)
"""

RETAG_STORE_ITEMS_SQL = CURRENT_ITEMS_CTE + """
, matches AS (
    SELECT c.keyword, c.topic, c.id, arg_min(p.phrase, instr(c.content, p.phrase) * 1000 + p.slot) AS found
    FROM current_items c JOIN story_topics p ON p.is_default AND instr(c.content, p.phrase) > 0
    GROUP BY c.keyword, c.topic, c.id
)
SELECT c.keyword, c.topic, c.id,
       CASE WHEN c.content IS NULL THEN NULL ELSE coalesce(m.found, '') END AS new_keyword
FROM current_items c LEFT JOIN matches m USING (keyword, topic, id)
WHERE c.content IS NULL OR coalesce(m.found, '') = '' OR m.found <> c.keyword
"""

ITEM_STORE_COMPACTION_SQL = CURRENT_ITEMS_CTE + """
SELECT keyword, topic, id, date, title, publication, author, content, lang, batch_id, "offset" FROM current_items
"""
