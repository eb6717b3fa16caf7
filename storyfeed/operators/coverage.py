"""Who covers what, who was first, and whose words others take over."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storyfeed.functions.json import is_iso_day
from storyfeed.functions.tagging import first_phrase
from storyfeed.functions.words import spaced_words, words
from storyfeed.operators.ranking import row_number
from storyfeed.operators.store import latest

COMPARED = ("title", "publication", "author", "date", "url", "content")
QUOTATION = "“([^“”]*)”"
# A headline counts as taken over from this many words on.
HEADLINE_WORDS = 5


def current_articles(rows: DataFrame) -> DataFrame:
    """One row per article id: the last by file name, then row number."""
    return latest(rows.where(F.col("id").isNotNull()), ["id"], ["source_file", "row_num"])


def revisions(rows: DataFrame) -> DataFrame:
    """Versions of articles that differ from the version before: id, version, source_file, row_num, publication, changed.

    Versions are numbered per id by file name and row number; exact repeats
    of a row count once.  ``changed`` lists the differing fields.  Null
    equals null only.  Bodies are compared by their SHA-256, so they don't
    move.  Numbers are given over ranges of rows, and versions meet by id and
    number, so an article with very many versions is spread over tasks.
    """
    rows = rows.where(F.col("id").isNotNull()).dropDuplicates(["source_file", "row_num"])
    rows = rows.select("id", "source_file", "row_num", *COMPARED[:-1], F.sha2("content", 256).alias("content"))
    versions = row_number(rows, ["id"], [F.asc("source_file"), F.asc("row_num")], "version")
    before = versions.select("id", (F.col("version") + 1).alias("version"), F.struct(*COMPARED).alias("before"))
    both = versions.join(before, ["id", "version"])
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("before")[c]), F.lit(c)) for c in COMPARED]))
    found = both.select("id", F.col("version").cast("int").alias("version"), "source_file", "row_num", "publication", changed.alias("changed"))
    return found.where(F.size("changed") > 0)


def quotation_spread(articles: DataFrame) -> DataFrame:
    """Quotations that at least two outlets printed: quotation, articles, outlets, first_date, first_outlets.

    A quotation is compared by its words alone.  Articles without an outlet
    or a body are left out.  ``first_outlets`` printed it on the first date.
    """
    articles = articles.where("publication is not null and content is not null")
    quoted = articles.select("id", "publication", "date", F.explode(F.regexp_extract_all("content", F.lit(QUOTATION), F.lit(1))).alias("q"))
    quoted = quoted.select("id", "publication", "date", spaced_words(F.col("q")).alias("quotation")).where("quotation <> ''").distinct()
    by_outlet = quoted.groupBy("quotation", "publication").agg(F.count("*").alias("articles"), F.min("date").alias("date"))
    spread = by_outlet.groupBy("quotation").agg(
        F.sum("articles").alias("articles"), F.count("*").alias("outlets"), F.min("date").alias("first_date"),
        F.collect_list(F.struct("date", "publication")).alias("outlet_dates"),
    )
    first = F.filter("outlet_dates", lambda o: o["date"] == F.col("first_date"))
    outlets = F.sort_array(F.transform(first, lambda o: o["publication"]))
    return spread.where("outlets > 1").select("quotation", "articles", "outlets", "first_date", outlets.alias("first_outlets"))


def reporting_ratio(articles: DataFrame, phrases: Sequence[str]) -> DataFrame:
    """Per outlet and story: articles, how many there would be if all outlets reported alike, and the ratio.

    Stories that an outlet passes over have a row too.  The driver sees one
    number per story phrase.
    """
    found = first_phrase(F.col("content"), phrases)
    tagged = articles.where("publication is not null").select("publication", F.when(found != "", found).alias("keyword"))
    counts = tagged.groupBy("publication", "keyword").agg(F.count("*").alias("articles"))
    stories = counts.groupBy("keyword").agg(F.sum("articles").alias("n")).collect()
    total = sum(r["n"] for r in stories)
    listed = [F.struct(F.lit(r["keyword"]).alias("keyword"), F.lit(r["n"]).cast("bigint").alias("n")) for r in stories if r["keyword"] is not None]
    story_list = F.array(*listed) if listed else F.array().cast("array<struct<keyword:string,n:bigint>>")
    grid = counts.groupBy("publication").agg(F.sum("articles").alias("a")).select("publication", "a", F.explode(story_list).alias("s"))
    grid = grid.select("publication", F.col("s.keyword").alias("keyword"), (F.col("a") * F.col("s.n") / F.lit(float(total or 1))).alias("expected"))
    both = grid.join(counts, ["publication", "keyword"], "left").withColumn("articles", F.coalesce("articles", F.lit(0)).cast("bigint"))
    return both.select("publication", "keyword", "articles", "expected", (F.col("articles") / F.col("expected")).alias("ratio"))


def headline_echoes(articles: DataFrame) -> DataFrame:
    """Later articles of other outlets that repeat a headline word for word.

    Headlines of at least five words are looked up by their first five in
    all bodies; each body that has them is then searched for the whole
    headline.  Headlines that several articles share are searched for once.
    """
    dated = articles.where("publication is not null and date is not null")
    titled = dated.select("id", "publication", "date", spaced_words(F.col("title")).alias("headline"), words(F.col("title")).alias("w"))
    titled = titled.where(F.size("w") >= HEADLINE_WORDS)
    titled = titled.select("id", "publication", "date", "headline", F.xxhash64(F.slice("w", 1, HEADLINE_WORDS)).alias("start"))
    headlines = titled.select("headline", "start").distinct()

    bodies = dated.select(F.col("id").alias("echo_id"), spaced_words(F.col("content")).alias("body"))
    word_list = bodies.select("echo_id", F.inline(F.array(F.struct(words(F.col("body")).alias("w")))))
    positions = F.when(F.size("w") >= HEADLINE_WORDS, F.sequence(F.lit(1), F.size("w") - HEADLINE_WORDS + 1))
    starts = F.transform(positions, lambda k: F.xxhash64(F.slice("w", k, HEADLINE_WORDS)))
    found = word_list.select("echo_id", F.explode(F.array_distinct(starts)).alias("start")).join(headlines, "start").drop("start")
    whole = F.concat(F.lit(" "), F.col("body"), F.lit(" ")).contains(F.concat(F.lit(" "), F.col("headline"), F.lit(" ")))
    echoed = found.join(bodies, "echo_id").where(whole).select("echo_id", "headline")

    later = dated.select(F.col("id").alias("echo_id"), F.col("publication").alias("echo_publication"), F.col("date").alias("echo_date"))
    pairs = echoed.join(later, "echo_id").join(titled.drop("start"), "headline")
    pairs = pairs.where("publication <> echo_publication and echo_date > date")
    return pairs.select("id", "echo_id", "publication", "echo_publication", F.date_diff("echo_date", "date").alias("days"))


def articles_behind_posts(items: DataFrame) -> DataFrame:
    """For each post, the articles of its story on the latest day up to the post's own.

    What was last reported is worked out once per story and day, of which
    there are few, and then looked up for every post, so a story with very
    many posts is spread over its days.
    """
    dated = items.where(is_iso_day(F.col("date")))
    posts = dated.where("topic = 'twitter'").select("keyword", "id", "date")
    reported = dated.where("topic = 'news'").groupBy("keyword", "date").agg(
        F.count("*").alias("articles"), F.sort_array(F.collect_set("publication")).alias("publications")
    )
    days = posts.select("keyword", "date").distinct().join(reported, ["keyword", "date"], "full")
    news = F.when(F.col("articles").isNotNull(), F.struct(F.col("date").alias("article_date"), "articles", "publications"))
    so_far = Window.partitionBy("keyword").orderBy("date")
    days = days.select("keyword", "date", F.last(news, ignorenulls=True).over(so_far).alias("news"))
    return posts.join(days, ["keyword", "date"]).select(
        "keyword", "id", "news.article_date", F.date_diff(F.col("date").cast("date"), F.col("news.article_date").cast("date")).alias("days"),
        F.coalesce("news.articles", F.lit(0)).cast("bigint").alias("articles"),
        F.coalesce("news.publications", F.array().cast("array<string>")).alias("publications"),
    )
