"""Whitened embeddings from an eigendecomposition that grows vector by vector.

1. Every task keeps the mean and the spectrum (eigenvalues and eigenvectors)
   of the scatter of the vectors it has read.  A further vector, centred,
   changes the scatter by a rank-one matrix.  The new eigenvalues solve a
   secular equation; directions that the vector doesn't touch are deflated.
2. Spectra of tasks are combined in levels, again by rank-one updates: one per
   eigenvector of the other spectrum, and one for the distance of the means.
3. Updates round off a little each time.  So the vectors are projected once
   more on the eigenvectors found, and a last small decomposition of their
   exact scatter there (Rayleigh-Ritz) gives the result to double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyfeed.llm.storage import stored
from storyfeed.session import ship_package

# Distinct vectors that one task decomposes, and states that one task combines.
TASK_VECTORS = 8192
TOGETHER = 16
# Steps towards each eigenvalue: from the fourth on, they settle to machine precision.
STEPS = 7
EPS = np.finfo(float).eps


@dataclass
class Spectrum:
    """Number, mean and scatter of some vectors; ``values`` ascend and belong to the columns of ``vectors``."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def add(self, vector: np.ndarray) -> None:
        """Take in one more vector."""
        centred = vector - self.mean
        if self.n:
            self.update(centred * np.sqrt(self.n / (self.n + 1)))
        self.n += 1
        self.mean = self.mean + centred / self.n

    def merge(self, other: Spectrum) -> None:
        """Take in the vectors of another spectrum."""
        if other.n:
            apart = other.mean - self.mean
            self.update(apart * np.sqrt(self.n * other.n / (self.n + other.n)))
            for value, vector in zip(other.values, other.vectors.T):
                if value > 0:
                    self.update(np.sqrt(value) * vector)
            self.mean = self.mean + apart * (other.n / (self.n + other.n))
            self.n += other.n

    def update(self, v: np.ndarray) -> None:
        """Add the outer product of ``v`` with itself to the scatter."""
        values, vectors, z = self.values, self.vectors, self.vectors.T @ v
        size = z @ z
        if not size > 0:
            return
        least = 8 * EPS * max(values[-1], size)
        # Deflation: of equal eigenvalues, one direction can take all of v's share ...
        for i in np.flatnonzero(np.diff(values) <= least):
            r = np.hypot(z[i], z[i + 1])
            if r > 0:
                c, s = z[i + 1] / r, z[i] / r
                vectors[:, [i, i + 1]] = vectors[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
                z[i], z[i + 1] = 0, r
        # ... and a direction without a share keeps its eigenvalue.
        live = np.flatnonzero(z * z > least * EPS)
        if len(live):
            values[live], turned = _secular(values[live], z[live])
            vectors[:, live] = vectors[:, live] @ turned
            order = np.argsort(values, kind="stable")
            self.values, self.vectors = values[order], vectors[:, order]


def _secular(d: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of ``diag(d) + z z'`` for ascending, distinct ``d``.

    Each eigenvalue lies between two entries of ``d`` (the last one above all)
    and is sought as a distance from the nearer entry.
    """
    k, z2 = len(d), z * z
    gap = np.append(np.diff(d), z2.sum())
    upper = np.append(d[1:], d[-1] + gap[-1])
    from_low = d[None, :] - d[:, None]
    at_middle = 1 + (z2 / (from_low - gap[:, None] / 2)).sum(axis=1)
    low_half = (at_middle >= 0) | (np.arange(k) == k - 1)
    origin = np.where(low_half, d, upper)
    offset = d[None, :] - origin[:, None]
    a = np.where(low_half, 0, -gap / 2)
    b = np.where(low_half, np.where(np.arange(k) == k - 1, gap, gap / 2), 0)
    near = np.where(low_half, np.arange(k), np.minimum(np.arange(k) + 1, k - 1))
    own, side = z2[near], np.where(low_half, 1.0, -1.0)
    t, terms = (a + b) / 2, np.empty((k, k))
    for _ in range(STEPS):
        np.subtract(offset, t[:, None], out=terms)
        np.reciprocal(terms, out=terms)
        f = 1 + terms @ z2
        a, b = np.where(f < 0, t, a), np.where(f < 0, b, t)
        np.square(terms, out=terms)
        # Without the nearest pole, f is nearly a line; the pole and that line meet zero here.
        slope = terms @ z2 - own / (t * t)
        level = f + own / t - slope * t
        root = np.sqrt(level * level + 4 * np.maximum(slope, 0) * own)
        guess = 2 * own / (level + side * root)
        room = 1e-9 * np.abs(t)  # rounding may put a settled value just outside
        t = np.where((guess >= a - room) & (guess <= b + room), guess, (a + b) / 2)
    away = offset - t[:, None]  # d[j] less eigenvalue i
    # The z for which these eigenvalues are exact keeps the eigenvectors orthogonal.
    between = d[None, :] - d[:, None]
    np.fill_diagonal(between, 1)
    ratios = -away / np.where(np.eye(k, dtype=bool), 1, -between)
    exact = np.sqrt(np.abs(np.prod(ratios, axis=0))) * np.sign(z)
    turned = (exact[None, :] / away).T
    return origin + t, turned / np.linalg.norm(turned, axis=0)


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _combined(states: DataFrame, parts: int, combine: Callable[[pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """One row from the ``parts`` rows of ``states``, numbered by ``part``, in levels of 16 at most per task."""
    while parts > 1:
        parts = -(-parts // TOGETHER)
        states = states.withColumn("part", F.floor(F.col("part") / TOGETHER).cast("int")).groupBy("part").applyInPandas(combine, states.schema)
    return states


def _spectrum(fit: DataFrame, parts: int, size: int) -> np.ndarray:
    """Eigenvectors of the scatter of the column ``x``, to the precision that updates allow."""

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part = Spectrum.empty(size), None
        for batch in batches:
            part = batch["part"][0].as_py() if len(batch) else part
            for vector in _matrix(batch["x"]).astype(float):
                own.add(vector)
        if own.n:
            yield pa.RecordBatch.from_pandas(_row(part, own), preserve_index=False)

    def combine(group: pd.DataFrame) -> pd.DataFrame:
        own = Spectrum.empty(size)
        for row in group.sort_values("n").iloc[::-1].itertuples():
            other = Spectrum(row.n, np.array(row.mean), np.array(row.values_), np.array(row.vectors).reshape(size, size))
            own = other if not own.n else own
            if own is not other:
                own.merge(other)
        return _row(group["part"].iloc[0], own)

    schema = "part int, n long, mean array<double>, values_ array<double>, vectors array<double>"
    states = fit.select(F.spark_partition_id().alias("part"), "x").mapInArrow(grow, schema)
    return np.array(_combined(states, parts, combine).first()["vectors"]).reshape(size, size)


def _row(part: int, s: Spectrum) -> pd.DataFrame:
    frame = pd.DataFrame({"part": [part], "n": [s.n], "mean": [s.mean], "values_": [s.values], "vectors": [s.vectors.ravel()]})
    return frame.astype({"part": "int32"})


def _products(fit: DataFrame, parts: int, project: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sum over all ``x`` of the outer product of ``project(x)`` with itself."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, part = np.zeros((size, size)), None
        for batch in batches:
            part = batch["part"][0].as_py() if len(batch) else part
            own = project(_matrix(batch["x"]))
            total += own.T @ own
        if part is not None:
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([total.ravel().tolist()])], ["part", "total"])

    def combine(group: pd.DataFrame) -> pd.DataFrame:
        total = np.sum(np.stack(group.sort_values("part")["total"].to_list()), axis=0)
        return pd.DataFrame({"part": group["part"].iloc[:1], "total": [total]})

    sums = fit.select(F.spark_partition_id().alias("part"), "x").mapInArrow(add_up, "part int, total array<double>")
    return np.array(_combined(sums, parts, combine).first()["total"]).reshape(size, size)


def whiten(vectors: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)`` for every vector and component.

    ``vectors`` holds arrays of whole numbers.  The decomposition is that of
    the distinct vectors, ``n`` of them, so copies carry no extra weight.
    ``whitened`` is the centred vector along a component, in units of its
    standard deviation; ``explained`` the component's share of the variance.
    ``deviation`` is the squared distance from the mean, times ``n`` squared,
    exact; it is null where it exceeds 64 bits.  ``identity_error`` says how
    far the covariance of what was returned is from the identity at most.

    Rows without a vector, or with nulls in it, are left out.  So are those
    of another length than most (the longer on a tie).  Components without
    variance have no rows: equal vectors, or a single one, give none at all.
    Ids may be null or repeat; other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<long>").alias("x"))
    rows = rows.where(F.col("x").isNotNull() & (F.size("x") > 0) & ~F.exists("x", lambda v: v.isNull()))
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if lengths is None:
        return rows.sparkSession.createDataFrame([], schema)
    size = lengths["size"]
    rows = rows.where(F.size("x") == size)

    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    n = distinct.count()
    parts = -(-n // TASK_VECTORS)
    fit = distinct.repartition(parts, "x")
    place_sums = distinct.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("s")).collect()
    sums = [int(r["s"]) for r in sorted(place_sums, key=lambda r: r["pos"])]
    mean = np.array([s / n for s in sums])

    found = np.linalg.qr(_spectrum(fit, parts, size))[0]
    scatter = _products(fit, parts, lambda x: (x - mean) @ found, size)
    values, turned = np.linalg.eigh(scatter / n)
    trace = float(values.sum())
    kept = [k for k in range(size - 1, -1, -1) if values[k] > size * EPS * trace][:components]
    if not kept:
        return rows.sparkSession.createDataFrame([], schema)
    scale = (found @ turned)[:, kept] / np.sqrt(values[kept])
    explained = (values[kept] / trace).tolist()
    covariance = _products(fit, parts, lambda x: (x - mean) @ scale, len(kept)) / n
    error = float(np.abs(covariance - np.eye(len(kept))).max())

    def along(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["x"])
            white = (x - mean) @ scale
            repeat = np.repeat(np.arange(len(x)), len(kept))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["vec_id"].take(pa.array(repeat)),
                    pa.array(np.tile(np.arange(1, len(kept) + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(repeat), n)),
                    pa.array(_deviations(x, sums, n), pa.int64()).take(pa.array(repeat)),
                    pa.array(white.ravel()),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(len(repeat), error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(along, schema)


def _deviations(x: np.ndarray, sums: list[int], n: int) -> list[int | None]:
    """Sum over all places of ``(n * x - sum) ** 2`` for every row, or null beyond 64 bits."""
    if not len(x):
        return []
    most = n * int(max(abs(int(x.max())), abs(int(x.min())))) + max(map(abs, sums))
    if most * most * len(sums) < 1 << 63:
        return ((n * x - np.array(sums)) ** 2).sum(axis=1).tolist()
    exact = [sum((n * v - s) ** 2 for v, s in zip(row, sums)) for row in x.tolist()]
    return [v if v < 1 << 63 else None for v in exact]
