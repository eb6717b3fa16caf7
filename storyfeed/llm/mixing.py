"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, repeated as often
as its target asks for.  A document's virtual finish time is the number of
words its source has sent up to and including it, divided by the source's
target.  Sending in the order of finish times keeps all sources at their
weights at every moment, so the mix may be cut anywhere; it's cut where the
total budget is reached.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storyfeed.session import cut_lineage

MOST_REPEATS = 3
# Running sums are taken over pieces of about this many rows, then over blocks of
# this many pieces, then over the blocks.
PIECE_ROWS = 2_000
BLOCK_PIECES = 1_024


def count_words(text: Column) -> Column:
    """Number of runs of characters other than space and ``\\t``-``\\r``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def running_sum(
    df: DataFrame, group: Sequence[str], piece: str, order: Sequence[str], value: str, name: str, levels: int = 2
) -> DataFrame:
    """Add ``name``: the sum of ``value`` up to each row within its group, ordered by ``piece``, then ``order``.

    ``piece``, a number, cuts each group into stretches that fit in a task, so
    that a group with most of the rows is still spread over many tasks.  The
    sums of the pieces are added up in the same way, ``levels`` times in all.
    """
    within = Window.partitionBy(*group, piece).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*group).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(*group, piece).agg(F.sum(value).alias("_sum"))
    if levels > 1:
        totals = totals.withColumn("_block", F.floor(F.col(piece) / BLOCK_PIECES))
        totals = running_sum(totals, group, "_block", [piece], "_sum", "_up_to", levels - 1)
        totals = totals.withColumn("_before", F.col("_up_to") - F.col("_sum"))
    else:
        totals = totals.withColumn("_before", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
    keys = [*group, piece]
    totals = totals.select(*[F.col(k).alias(f"_{k}") for k in keys], "_before")
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    summed = df.withColumn(name, F.sum(value).over(within)).join(totals, same)
    return summed.withColumn(name, F.col(name) + F.col("_before")).drop("_before", *[f"_{k}" for k in keys])


def share_out(sizes: dict[str | None, int], weights: dict[str | None, float], budget: float) -> dict[str | None, float]:
    """Split ``budget`` by weight, but give no source over ``MOST_REPEATS`` times its size.

    What a capped source can't take is shared again among the others.
    """
    targets, open_sources = {}, {s for s, n in sizes.items() if n > 0}
    while open_sources:
        left = budget - sum(targets.values())
        total = sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if left * weights[s] / total > MOST_REPEATS * sizes[s]}
        for s in full or open_sources:
            targets[s] = float(MOST_REPEATS * sizes[s]) if full else left * weights[s] / total
        open_sources = open_sources - full if full else set()
    return {s: targets.get(s, 0.0) for s in sizes}


def cyclic_weights(sources: Sequence[str | None]) -> dict[str | None, float]:
    """1, 2, 3, 1, 2, 3, ... for the sources by code point, null last."""
    ranked = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: float(k % 3 + 1) for k, s in enumerate(ranked)}


def mix(
    docs: DataFrame,
    weights: dict[str | None, float] | None = None,
    share: float = 1.0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    seed: int = 0,
) -> DataFrame:
    """``(doc_id, source, size, source_size, target, times)``: how often the mix takes each document.

    The mix holds ``share`` times the words of ``docs``, and :func:`cyclic_weights`
    unless ``weights`` names a weight for every source.  A null source is a
    source of its own.  Documents without words are taken once if their source
    gets anything.  Rows that repeat id, source and size are taken alike.  The
    order depends on ``seed`` and the ids alone, so reruns agree.  The list of
    sources is small and goes through the driver; documents don't.
    """
    sized = docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"), count_words(F.col(text_col)).alias("size")
    )
    sized = cut_lineage(sized)
    found = sized.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("rows")).collect()
    sizes = {r["source"]: r["words"] for r in found}
    budget = share * sum(sizes.values())
    targets = share_out(sizes, weights or cyclic_weights(list(sizes)), budget)
    spark = docs.sparkSession
    plan = spark.createDataFrame(
        [(r["source"], r["words"], targets[r["source"]], max(1, -(-r["rows"] // PIECE_ROWS))) for r in found],
        "plan_source string, source_size long, target double, pieces long",
    )
    sized = sized.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("plan_source"))).drop("plan_source")

    # One row per distinct document, in shuffled order within its source.
    items = sized.groupBy("doc_id", "source", "size", "source_size", "target", "pieces").agg(
        (F.count("*") * F.col("size")).alias("words")
    )
    items = items.withColumn("_place", F.xxhash64(F.lit(seed), "doc_id", "size"))
    items = items.withColumn("_piece", F.pmod(F.xxhash64("_place"), F.col("pieces")))
    queued = running_sum(items, ["source"], "_piece", ["_place", "doc_id", "size"], "words", "sent")

    # Every repetition that can finish before its source has sent its target.
    rounds = F.sequence(F.lit(0), F.least(F.lit(MOST_REPEATS - 1), F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))).cast("int"))
    sends = queued.where("target > 0").select("*", F.explode(rounds).alias("round"))
    # Finish times count to the middle of a document, so every source ends at the document nearest to its target.
    finish = (F.col("sent") - F.col("words") / 2 + F.col("round") * F.col("source_size")) / F.col("target")
    stretches = max(1, -(-sum(r["rows"] for r in found) // PIECE_ROWS))
    sends = sends.withColumn("finish", finish).withColumn("_stretch", F.floor(F.col("finish") * stretches))
    order = ["finish", "source", "doc_id", "size"]
    ranked = running_sum(sends.drop("_piece", "pieces"), [], "_stretch", order, "words", "total")
    # The document that crosses the budget is taken if that brings the total nearer to it.
    taken = ranked.where(F.col("total") - F.col("words") / 2 <= F.lit(budget))
    times = taken.groupBy("doc_id", "source", "size").agg(F.count("*").alias("times")).select(
        F.struct("doc_id", "source", "size").alias("_key"), "times"
    )
    keyed = sized.drop("pieces").withColumn("_item", F.struct("doc_id", "source", "size"))
    return keyed.join(times, F.col("_item").eqNullSafe(F.col("_key")), "left").select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("times", F.lit(0)).alias("times")
    )


def take_mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` as often as :func:`mix` takes them, with their columns unchanged."""
    mixed = mix(docs, id_col=id_col, source_col=source_col, text_col=text_col, **options).where("times > 0")
    chosen = mixed.select(F.struct("doc_id", "source", "size").alias("_item"), "times").distinct()
    item = F.struct(F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"), count_words(F.col(text_col)).alias("size"))
    whole = docs.select(F.struct("*").alias("_row"), item.alias("_key"))
    repeated = whole.join(chosen, F.col("_key").eqNullSafe(F.col("_item"))).select("_row", F.explode(F.expr("sequence(1L, times)")))
    return repeated.select("_row.*")
