"""Whitened vectors, against a decomposition of all vectors at once."""

import numpy as np
import pytest

from storyfeed.llm import whitening


@pytest.mark.parametrize("size", [1, 2, 9, 40])
def test_a_spectrum_grows_and_merges(size):
    make = np.random.default_rng(size)
    x = make.integers(-9, 9, (150, size)) * np.linspace(0.1, 3, size)
    x[20:60] = x[20]  # repeated vectors
    x[:, size // 2] = x[:, 0]  # a direction without variance
    one, other = whitening.Spectrum.empty(size), whitening.Spectrum.empty(size)
    for k, v in enumerate(x):
        (one if k < 90 else other).add(v)
    one.merge(other)
    centred = x - x.mean(axis=0)
    scatter = centred.T @ centred
    assert one.n == 150 and np.allclose(one.mean, x.mean(axis=0))
    assert np.allclose(one.vectors.T @ one.vectors, np.eye(size))
    assert np.allclose(one.vectors * one.values @ one.vectors.T, scatter, atol=1e-5 * scatter.max())


def test_whitened_vectors(spark, monkeypatch):
    make = np.random.default_rng(7)
    x = np.round(make.normal(size=(900, 12)) * np.linspace(5, 300, 12)).astype(int)
    x[100:400] = x[100]  # copies, which count once
    odd = [(5000, None), (5001, [1, None] + [0] * 10), (5002, [1, 2]), (5003, [])]
    rows = [(k if k != 3 else None, v.tolist()) for k, v in enumerate(x)] + odd
    table = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, vector array<long>, x string")
    monkeypatch.setattr(whitening, "TASK_VECTORS", 15)  # 41 tasks, combined in two levels
    found = whitening.whiten(table).toPandas()

    fit = np.unique(x, axis=0)
    n, sums, mean = len(fit), fit.sum(axis=0), fit.mean(axis=0)
    values, vectors = np.linalg.eigh((fit - mean).T @ (fit - mean) / n)
    assert len(found) == 4 * 900 and set(found["n"]) == {n} and found["identity_error"].max() < 1e-10
    for k in range(4):
        own = found[(found["component"] == k + 1) & found["vec_id"].notna()].sort_values("vec_id")
        ids = own["vec_id"].to_numpy().astype(int)
        expected = (x[ids] - mean) @ vectors[:, -1 - k] / np.sqrt(values[-1 - k])
        white = own["whitened"].to_numpy()
        assert np.allclose(white * np.sign(white @ expected), expected, atol=1e-9)
        assert np.allclose(own["explained"], values[-1 - k] / values.sum())
        assert own["deviation"].tolist() == ((n * x[ids] - sums) ** 2).sum(axis=1).tolist()


def test_vectors_without_variance(spark):
    schema = "vec_id long, vector array<long>"
    same = spark.createDataFrame([(k, [3, 4]) for k in range(5)], schema)
    assert whitening.whiten(same).count() == 0 and whitening.whiten(same.limit(0)).count() == 0
    line = spark.createDataFrame([(k, [k, 2 * k, 5]) for k in range(5)], schema)
    found = whitening.whiten(line).collect()
    assert {r.component for r in found} == {1} and {round(r.explained, 9) for r in found} == {1.0}


def test_deviations_beyond_64_bits():
    x = np.array([[1 << 40, 0], [3, 1]])
    assert whitening._deviations(x, [5, 1], 2) == [None, 2]
    assert whitening._deviations(x, [1 << 41, 0], 2) == [0, None]
