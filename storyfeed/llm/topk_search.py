"""Exact search for the highest inner products, by reading sorted lists without random access.

Each dimension has a list of all vectors sorted by their value there.  For a
query, all lists are read from the end that raises its score, a step at a
time.  What has been read bounds every vector's score from below and above: an
unread value lies between the list's far end and the last value read.  Reading
stops once no vector that is still unread everywhere can be among the best;
the final scores of the few that can are then resolved.

Queries are set against all vectors in blocks, so neither side has to fit
into one task.  The queries of a block read the lists together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storyfeed.session import cut_lineage, ship_package

BLOCK_VECTORS = 4096
BLOCK_QUERIES = 512
# Shares of the lists after which the bounds are compared; in the end, all is read.
STOPS = (1 / 16, 1 / 4, 5 / 8)
# Whole numbers up to this size are exact in the short floating-point format, which is faster.
EXACT = 1 << 24


class SortedLists:
    """A list for every dimension of a block of integer vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order].astype(np.int64)
        self.up = np.ascontiguousarray(np.argsort(self.vectors, axis=0, kind="stable").T)
        self.values = np.take_along_axis(self.vectors.T, self.up, axis=1)

    def read(self, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All values as known after reading ``depth`` entries of each list, from the top and from the bottom.

        For each end there are two tables: one with unread values as far as
        the last one read, which they can't pass, and one with them at the
        other end of the list.
        """
        size = len(self.ids)
        top, bottom = slice(size - depth, None), slice(0, depth)
        ends = (self.values[:, top][:, :1], self.values[:, :1], top), (self.values[:, bottom][:, -1:], self.values[:, -1:], bottom)
        tables = []
        for last_read, other_end, part in ends:
            for unread in (last_read, other_end):
                table = np.repeat(unread, size, axis=1)
                np.put_along_axis(table, self.up[:, part], self.values[:, part], axis=1)
                tables.append(table)
        return tuple(tables)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
        """For each query, its place, the ids and scores of the ``k`` vectors with the highest inner product,
        and how many entries of each list were read.

        A query doesn't find its own id.  Ties go to the smaller id.
        """
        size = len(self.ids)
        largest = int(np.abs(self.vectors).max(initial=0)) * int(np.abs(queries).sum(axis=1).max(initial=0))
        kind = np.float32 if largest < EXACT else np.float64
        signed = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)]).astype(kind)
        own = query_ids[:, None] == self.ids
        waiting = np.arange(len(queries))
        for depth in [int(np.ceil(share * size)) for share in STOPS]:
            highest, high_known, lowest, low_known = (t.astype(kind) for t in self.read(depth))
            asked = signed[waiting]
            least = _kth(np.where(own[waiting], -np.inf, asked @ np.vstack([high_known, low_known])), k)
            # The score that a vector can have at most if none of its values has been read.
            unread = asked @ np.concatenate([self.values[:, size - depth], self.values[:, depth - 1]]).astype(kind)
            settled = unread < least
            if settled.any():
                most = asked[settled] @ np.vstack([highest, lowest])
                able = (most >= least[settled, None]) & ~own[waiting[settled]]
                few = able.sum(axis=1) <= max(4 * k, size // 4)
                for at, chosen in zip(waiting[settled][few], able[few]):
                    chosen = np.flatnonzero(chosen)
                    yield at, *self._best(chosen, self.vectors[chosen] @ queries[at], k), depth
                waiting = np.setdiff1d(waiting, waiting[settled][few])
            if not len(waiting):
                return
        scores = np.where(own[waiting], -np.inf, queries[waiting].astype(kind) @ self.vectors.T.astype(kind))
        for at, row, least in zip(waiting, scores, _kth(scores, k)):
            chosen = np.flatnonzero((row >= least) & (row > -np.inf))
            yield at, *self._best(chosen, row[chosen].astype(np.int64), k), size

    def _best(self, chosen: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        best = np.lexsort((self.ids[chosen], -scores))[:k]
        return self.ids[chosen][best], scores[best]


def _kth(scores: np.ndarray, k: int) -> np.ndarray:
    """The ``k``-th highest score of every row, or no bound where a row is shorter."""
    return np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(scores), -np.inf)


def search(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` highest inner products, ties to the smaller id.

    Both tables have the columns ``vec_id`` and ``vector``, an array of
    integers.  A query doesn't find vectors with its own id.  Rows with a null
    id, a null vector or a null component take no part, nor do vectors whose
    length differs from the query's.  Repeated vectors are separate results.
    """
    ship_package(vectors.sparkSession)

    def usable(df: DataFrame) -> DataFrame:
        whole = F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
        return cut_lineage(df.where(whole & F.col("vec_id").isNotNull()).select("vec_id", "vector", F.size("vector").alias("dims")))

    vectors, queries = usable(vectors), usable(queries)
    vector_blocks = max(1, -(-vectors.count() // BLOCK_VECTORS))
    query_blocks = max(1, -(-queries.count() // BLOCK_QUERIES))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        # By id and a running number, as one id may repeat without end.
        block = F.pmod(F.xxhash64("vec_id", F.monotonically_increasing_id()), F.lit(blocks))
        return df.withColumn(own, block).withColumn(other, F.explode(F.expr(f"sequence(0L, {others - 1}L)")))

    keys = ["dims", "vector_block", "query_block"]
    left = dealt(queries, "query_block", query_blocks, "vector_block", vector_blocks)
    right = dealt(vectors, "vector_block", vector_blocks, "query_block", query_blocks)

    def compare(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(block):
            lists = SortedLists(block["vec_id"].to_numpy(np.int64), np.stack(block["vector"]))
            query_ids = asked["vec_id"].to_numpy(np.int64)
            for at, ids, scores, _ in lists.search(query_ids, np.stack(asked["vector"]).astype(np.int64), k):
                found.append(pd.DataFrame({"query_id": query_ids[at], "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    near = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(compare, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
