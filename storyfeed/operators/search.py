"""Free-text search over stored items, and words that mark a story.

``postings`` inverts the items: one row per word and item with the number of
its occurrences.  ``rank_items`` scores only the rows of the words that were
asked for, so a search costs as much as those words are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storyfeed.functions.words import words
from storyfeed.operators.store import ITEM_KEY

# How fast further occurrences of a word stop adding to an item's score, and
# how much a long item is held back.
SATURATION = 1.2
LENGTH_SHARE = 0.75


def with_words(items: DataFrame) -> DataFrame:
    """Key, title and ``words`` (of title and content) of each item; null text has no words."""
    return items.select(*ITEM_KEY, "title", words(F.concat_ws(" ", "title", "content")).alias("words"))


def postings(worded: DataFrame) -> DataFrame:
    """``(word, keyword, topic, id, occurrences, length)``: which item uses a word how often."""
    used = worded.select(*ITEM_KEY, F.size("words").alias("length"), F.explode("words").alias("word"))
    return used.groupBy(*ITEM_KEY, "length", "word").agg(F.count("*").alias("occurrences"))


def rank_items(found: DataFrame, item_count: int, mean_length: float) -> DataFrame:
    """Key and ``score`` of every item in ``found``, the postings of the words asked for.

    A word counts more the fewer items use it and the more often an item
    does; long items count less.  ``item_count`` and ``mean_length`` describe
    all indexed items.
    """
    uses = found.groupBy("word").agg(F.count("*").alias("n"))
    rarity = F.log(1 + (item_count - F.col("n") + 0.5) / (F.col("n") + 0.5))
    held_back = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / mean_length)
    weight = (SATURATION + 1) * F.col("occurrences") / (F.col("occurrences") + held_back)
    return found.join(uses, "word").groupBy(*ITEM_KEY).agg(F.sum(rarity * weight).alias("score"))


def marking_words(items: DataFrame, most: int = 10) -> DataFrame:
    """Per keyword, the words that its items use more than others do: keyword, rank, word, items, score.

    A word counts once per item.  With ``n`` items in all, ``a`` of the
    keyword, ``b`` with the word and ``c`` with both, the score is
    ``c / n * ln(c * n / (a * b))``: how much the word tells about the
    keyword.  Words of the keyword itself, and words that are rarer there
    than elsewhere, are left out.  Items without content don't count.
    """
    items = items.where(F.col("content").isNotNull())
    per_keyword = items.groupBy("keyword").agg(F.count("*").alias("a")).withColumn("own", words(F.col("keyword")))
    n = int(per_keyword.agg(F.sum("a")).first()[0] or 0)
    used = items.select("keyword", F.explode(F.array_distinct(words(F.col("content")))).alias("word"))
    both = used.groupBy("keyword", "word").agg(F.count("*").alias("c"))
    per_word = both.groupBy("word").agg(F.sum("c").alias("b"))
    a, b, c = (F.col(x).cast("decimal(19,0)") for x in "abc")
    lift = (c * F.lit(n)).cast("double") / (a * b).cast("double")
    scored = (
        both.join(per_word, "word")
        .join(per_keyword, "keyword")
        .where((c * F.lit(n) > a * b) & ~F.array_contains("own", F.col("word")))
        .select("keyword", "word", F.col("c").alias("items"), (F.col("c") / F.lit(n) * F.log(lift)).alias("score"))
    )
    best_first = Window.partitionBy("keyword").orderBy(F.desc("score"), "word")
    ranked = scored.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= most)
    return ranked.select("keyword", "rank", "word", "items", "score")


def any_of(words_asked: Sequence[str]):
    """Whether a posting is of one of these words."""
    return F.col("word").isin(list(words_asked))
