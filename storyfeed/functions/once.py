"""Computing costly columns exactly once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns`` to ``df``, each evaluated once per row.

    The optimizer copies a projected expression into every filter it pushes
    below the projection, and splits one parsed JSON struct into a separate
    parse for each field read from it.  Producing the columns through a
    generator stops both: later filters and projections read the generated
    values instead of re-evaluating the expression.
    """
    generated = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", F.inline(F.array(generated)))
