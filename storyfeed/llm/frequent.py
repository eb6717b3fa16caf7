"""The most frequent entries of a large table of counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_frequent(counts: DataFrame, most: int, n_col: str = "n") -> DataFrame:
    """The rows with the highest ``n_col``, ``most`` of them or somewhat fewer.

    Sorting such a table for its first rows would send that many from every
    task.  Instead, rows are counted by magnitude in steps of about 1 %, and
    as many whole steps are taken, from the top, as fit.
    """
    step = F.floor(F.log2(F.col(n_col)) * 64)
    steps = counts.groupBy(step.alias("step")).count().collect()
    taken, least = 0, None
    for row in sorted(steps, key=lambda r: -r["step"]):
        taken += row["count"]
        if taken > most:
            break
        least = row["step"]
    return counts.where(step >= F.lit(least)) if least is not None else counts.limit(0)
