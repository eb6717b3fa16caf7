"""Exact row numbers over ordered data without sending a group to one task.

``Window.partitionBy(group)`` puts every row of a group in one task, so a
group that holds a third of the data becomes a third of the job in one task.
Here the data is range-partitioned on (group, order) instead, which splits
hot groups over many tasks; each task numbers its own rows, and a small
table of per-task counts (one row per task and group) turns those local
numbers into global ones.  The ranged data is checkpointed once so that both
uses see the same rows in the same tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storyfeed.session import cut_lineage


def row_number(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    name: str = "row_number",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group by ``order``.

    ``order`` must be a total order within a group for the numbers to be
    deterministic.  With no group, positions run over the whole DataFrame.
    """
    group_cols = [F.col(g) for g in group]
    sort_cols = [*[c.asc_nulls_first() for c in group_cols], *order]
    # Without an explicit count, adaptive execution sizes the ranges.
    by_range = df.repartitionByRange(partitions, *sort_cols) if partitions else df.repartitionByRange(*sort_cols)
    ranged = cut_lineage(
        by_range
        .sortWithinPartitions(*sort_cols)
        .withColumn("_task", F.spark_partition_id())
        .withColumn("_rid", F.monotonically_increasing_id())
    )
    tasks = ranged.groupBy("_task", *group).agg(F.min("_rid").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy(*group_cols).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    t = tasks.alias("_t")
    r = ranged.alias("_r")
    cond = F.col("_r._task") == F.col("_t._task")
    for g in group:
        cond = cond & F.col(f"_r.{g}").eqNullSafe(F.col(f"_t.{g}"))
    joined = r.join(t, cond)
    out = joined.select(
        *[F.col(f"_r.{c}") for c in df.columns],
        (F.col("_t._before") + F.col("_r._rid") - F.col("_t._first") + 1).alias(name),
    )
    return out
