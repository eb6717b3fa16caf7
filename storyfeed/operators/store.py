"""Current versions of keyed items.

A later version of a key wholly replaces an earlier one: its nulls overwrite.
"Later" is decided by an ordered list of columns, all descending.  Stores
written batch by batch order by (batch_id, offset); stores built straight
from the message log order by the message position (offset, partition),
so a replayed or reordered micro-batch converges to the same result.

Resolution is one shuffle on the full key.  The ``row_number() == 1``
filter lets Spark keep only the best row per key inside each task before
the shuffle, so repeated versions never cross the network.  Because the key
includes the item id, a keyword that holds a third of the store is still
spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storyfeed.schemas import ITEM_COLUMNS

ITEM_KEY = ("keyword", "topic", "id")
STORE_ORDER = ("batch_id", "offset")
LOG_ORDER = ("offset", "partition")


def latest(df: DataFrame, key: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the greatest by ``order`` (all descending), taken whole."""
    ordering = [F.col(c).desc() if isinstance(c, str) else c for c in order]
    w = Window.partitionBy(*key).orderBy(*ordering)
    return df.withColumn("_version", F.row_number().over(w)).where(F.col("_version") == 1).drop("_version")


def resolve(items: DataFrame, order: Sequence[str] = STORE_ORDER, key: Sequence[str] = ITEM_KEY) -> DataFrame:
    """The current item of every key of a store."""
    return latest(items, key, order)


def resolve_compat(items: DataFrame) -> DataFrame:
    """Current items under the key (keyword, id), as a consumer keyed by
    those two alone saw them: an article and a post can overwrite each other.
    Ties go to the greater batch, offset, then 'twitter' before 'news'."""
    return latest(items, ("keyword", "id"), ("batch_id", "offset", "topic"))


def as_of(items: DataFrame, batch: int) -> DataFrame:
    """The store as it stood after write batch ``batch``."""
    return resolve(items.where(F.col("batch_id") <= F.lit(batch)))


def merge(existing: DataFrame, incoming: DataFrame, key: Sequence[str] = ITEM_KEY) -> DataFrame:
    """Keyed puts: incoming rows replace existing rows of the same key wholly.

    Both sides must already hold one row per key.  Implemented as an
    anti-join plus a union, so it is the same however often it is replayed.
    """
    kept = existing.join(incoming.select(*key), list(key), "left_anti")
    return kept.unionByName(incoming, allowMissingColumns=True)


def item_columns(df: DataFrame) -> DataFrame:
    """The eight item columns."""
    return df.select(*ITEM_COLUMNS)
