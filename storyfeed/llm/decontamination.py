"""Benchmark passages in documents, found by winnowing.

Every run of five words is hashed, and of each ten-word window only the
smallest hashes are kept as fingerprints.  Which ones these are depends on the
window alone, so a document and a benchmark item that share ten words share a
fingerprint inside them.  Documents are joined to the benchmark by
fingerprints, and each hit is extended word by word to both sides: it counts
if ten words or more agree.  Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storyfeed.llm.storage import stored

WINDOW = 10
GRAM = 5
# Runs of GRAM words that begin within a window's reach: as many hashes lie in one window.
IN_WINDOW = WINDOW - GRAM + 1
# Words on either side of a run that a window around it may hold.
REACH = WINDOW - GRAM
# Benchmark fingerprints that are sent to every task, about 200 bytes each; more are joined by a shuffle.
MOST_SENT = 200_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# ASCII characters other than letters and digits; capitals are lowered first.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def document_words(text: Column) -> Column:
    """The words of a text: ASCII letters in lower case, digits and everything beyond ASCII.  Null has none."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _BETWEEN_WORDS), "")


def _runs(hashes: Column, size: int, body: Callable[[Column, Column], Column]) -> Column:
    """``body(hash, start)`` of every run of ``size`` words."""

    def of_run(first: Column, at: Column) -> Column:
        return body(F.xxhash64(F.lit(size), first, *[F.get(hashes, at + k) for k in range(1, size)]), at)

    return F.transform(F.slice(hashes, 1, F.size(hashes) - size + 1), of_run)


def _fingerprint(mark: Column, at: Column, size: int, around: Column) -> Column:
    return F.struct(mark.alias("mark"), at.cast("int").alias("at"), F.lit(size).alias("size"), around.alias("around"))


def _winnowed(hashes: Column) -> Column:
    """Fingerprints of a text with ``WINDOW`` words or more, with the words around each."""

    def around(at: Column) -> Column:
        return F.array(*[F.get(hashes, at + k) for k in (*range(-REACH, 0), *range(GRAM, WINDOW))])

    def selected(grams: Column) -> Column:
        def kept(least: Column) -> Column:
            # A hash is the smallest of some window if it equals the greatest minimum of all windows that hold it.
            def keep(gram: Column, at: Column) -> Column:
                minima = F.greatest(*[F.get(least, at - k) for k in range(IN_WINDOW)])
                return F.when(gram == minima, _fingerprint(gram, at, WINDOW, around(at)))

            return F.array_compact(F.transform(grams, keep))

        windows = F.slice(grams, 1, F.size(grams) - IN_WINDOW + 1)
        return _once(F.transform(windows, lambda g, at: F.least(g, *[F.get(grams, at + k) for k in range(1, IN_WINDOW)])), kept)

    return _once(_runs(hashes, GRAM, lambda gram, at: gram), selected)


def _fingerprints(words: Column, short_sizes: list[int], whole: bool) -> Column:
    """All fingerprints of a text.  Items of fewer words than a window are found by a hash of the whole item.

    Documents have such a hash at every word, for each size in ``short_sizes``;
    an item (``whole``) has the one of its own size.
    """
    none = F.array().cast("array<struct<mark:bigint,at:int,size:int,around:array<bigint>>>")
    no_words = F.lit(None).cast("array<bigint>")

    def of(hashes: Column) -> Column:
        found = [F.when(F.size(hashes) >= WINDOW, _winnowed(hashes)).otherwise(none)]
        for size in short_sizes:
            fits = F.size(hashes) == size if whole else F.size(hashes) >= size
            found.append(F.when(fits, _runs(hashes, size, lambda mark, at, size=size: _fingerprint(mark, at, size, no_words))).otherwise(none))
        return F.concat(*found)

    return _once(F.transform(words, lambda w: F.xxhash64(w)), of)


def _agreeing(a: Column, b: Column, places: range) -> Column:
    """How many words agree from the first place on, without a gap."""
    total = F.lit(0)
    for k in reversed(places):
        total = F.when(F.get(a, F.lit(k)) == F.get(b, F.lit(k)), total + 1).otherwise(0)
    return total


def benchmark_fingerprints(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> tuple[DataFrame, list[int]]:
    """``(mark, size, around, items)`` of a benchmark, and the sizes of its items below a window."""
    worded = items.select(F.col(id_col).cast("string").alias("item_id"), document_words(F.col(text_col)).alias("words"))
    sizes = worded.select(F.size("words").alias("n")).where(f"n between 1 and {WINDOW - 1}").distinct()
    short_sizes = sorted(r["n"] for r in sizes.collect())
    found = worded.select("item_id", F.explode(_fingerprints(F.col("words"), short_sizes, True)).alias("f"))
    marks = found.groupBy("f.mark", "f.size", "f.around").agg(F.collect_set("item_id").alias("items"))
    return stored(marks.withColumnRenamed("around", "item_around"), "benchmark-fingerprints"), short_sizes


def find_leaks(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """``(doc_id, n_words, spans, item_ids)``, one row per row of ``docs``.

    ``spans`` are the runs of words, from ``start`` up to ``end``, that lie in
    a window of an item: ten of its words in a row, or the whole item if it
    has fewer.  ``item_ids`` lists those items in order, as text.  A null or
    empty text has no words; so has a null or empty item, which is never
    found.  An item without an id counts in ``spans`` only.  Texts are looked
    up by their SHA-256, so copies of a text share their result and rows may
    repeat an id.  Other columns are ignored; empty tables give empty results.
    """
    marks, short_sizes = benchmark_fingerprints(items, item_id_col, item_text_col)
    marks = F.broadcast(marks) if marks.count() <= MOST_SENT else marks
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.sha2(text_col, 256).alias("text_key"))

    looked_up = texts.select("text_key", F.explode(_fingerprints(document_words(F.col("text")), short_sizes, False)).alias("f"))
    hits = looked_up.select("text_key", "f.*").join(marks, ["mark", "size"])
    before = _agreeing(F.col("around"), F.col("item_around"), range(REACH - 1, -1, -1))
    after = _agreeing(F.col("around"), F.col("item_around"), range(REACH, 2 * REACH))
    short = F.col("size") < WINDOW
    hits = hits.select(
        "text_key", "items", "at", F.when(short, 0).otherwise(before).alias("before"),
        F.when(short, F.col("size")).otherwise(GRAM + after).alias("length"), "size",
    ).where("before + length >= size")
    span = F.struct((F.col("at") - F.col("before")).alias("start"), (F.col("at") + F.col("length")).alias("end"))
    found = hits.select("text_key", "items", span.alias("span")).groupBy("text_key").agg(
        F.collect_set("span").alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids")
    )
    counted = texts.select("doc_id", "text_key", F.size(document_words(F.col("text"))).cast("long").alias("n_words"))
    return counted.join(found.withColumn("spans", _merged("spans")), "text_key", "left").select(
        "doc_id", "n_words",
        F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def _merged(spans: str) -> Column:
    """Overlapping and touching spans made one, in order."""

    def islands(hit: Column) -> Column:
        starts = F.filter(hit, lambda p, k: F.coalesce(F.get(hit, k - 1) < p - 1, F.lit(True)))
        ends = F.filter(hit, lambda p, k: F.coalesce(F.get(hit, k + 1) > p + 1, F.lit(True)))
        return F.zip_with(starts, ends, lambda a, b: F.struct(a.alias("start"), (b + 1).alias("end")))

    words = F.flatten(F.transform(spans, lambda s: F.sequence(s["start"], s["end"] - 1)))
    return _once(F.sort_array(F.array_distinct(words)), islands)


def words_hit(spans: str = "spans") -> Column:
    """How many words the spans of :func:`find_leaks` hold."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
