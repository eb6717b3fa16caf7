"""The tone of texts, and how differently outlets and the public speak about a story."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storyfeed.functions.words import NOT_LETTERS, words


def tone(rows: DataFrame, text_col: str, lexicon: DataFrame, by: Sequence[str]) -> DataFrame:
    """``by`` with ``words, positive, negative`` summed over the rows' texts.

    Words are runs of letters in any case.  ``lexicon(word, is_positive)``
    has one row per word and is joined at run time, so it may be of any size.
    Groups whose texts are null or hold no words have zeros.
    """
    found = rows.select(*by, F.explode_outer(words(F.col(text_col), NOT_LETTERS)).alias("word"))
    judged = found.join(lexicon.select("word", "is_positive"), "word", "left")
    return judged.groupBy(*by).agg(
        F.count("word").alias("words"),
        F.count_if("is_positive").alias("positive"),
        F.count_if(~F.col("is_positive")).alias("negative"),
    )


def tone_share(positive: str = "positive", negative: str = "negative", total: str = "words"):
    """How much more often good words are used than bad ones, per word; null without words."""
    return F.when(F.col(total) > 0, (F.col(positive) - F.col(negative)) / F.col(total))


def story_viewpoints(items: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per keyword, the tone of each outlet and of the public, ranked from the best tone down.

    Articles without a publication form a viewpoint of their own, all posts
    together another.  Equal tones share the lowest rank; a viewpoint without
    words has neither tone nor rank and takes no place.
    """
    view = ["keyword", "topic", "publication"]
    publication = F.when(F.col("topic") == "news", F.col("publication"))
    items = items.withColumn("publication", publication).select(*view, "content")
    sizes = items.groupBy(*view).agg(F.count("*").alias("items"))
    tones = tone(items, "content", lexicon, view)
    same = [sizes["keyword"] == tones["keyword"], sizes["topic"] == tones["topic"], sizes["publication"].eqNullSafe(tones["publication"])]
    joined = sizes.join(tones, same).select(*[sizes[c] for c in view], "items", "positive", "negative", "words")
    best_first = Window.partitionBy("keyword").orderBy(F.desc_nulls_last("tone"))
    ranked = joined.withColumn("tone", tone_share())
    return ranked.withColumn("tone_rank", F.when(F.col("tone").isNotNull(), F.rank().over(best_first)))
