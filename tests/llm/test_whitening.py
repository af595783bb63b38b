"""Whitened vectors against plain linear algebra in double precision."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from heedline.llm import whitening


def _rows(n, width, seed=1):
    rng = np.random.default_rng(seed)
    mix = rng.normal(size=(width, width)) * np.linspace(3, 0.2, width)
    return (rng.normal(size=(n, width)) @ mix * 20).round() + 1_000_000


def test_whitening_matches_plain_algebra(spark):
    x = _rows(300, 12)
    bad = [(900, None), (901, []), (902, [None] * 12), (903, [math.nan] * 12), (904, [math.inf] + [1.0] * 11), (905, [1.0, 2.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(500 + i, x[0].tolist()) for i in range(150)] + bad
    docs = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, vector string").repartition(6)
    model = whitening.fit_whitening(docs, components=5)
    assert model.moments.n == 300 and [int(s) for s in model.moments.sums] == x.sum(axis=0).astype(int).tolist()
    covariance = np.cov((x - x.mean(axis=0)).T, bias=True)
    assert np.allclose(model.moments.covariance, covariance, rtol=1e-12, atol=1e-9)
    values, columns = np.linalg.eigh(covariance)
    assert np.allclose(model.variances, values[::-1][:5], rtol=1e-12)
    assert np.allclose(model.explained, values[::-1][:5] / values.sum(), rtol=1e-12)
    assert model.identity_error < 1e-9
    found = {r["vec_id"]: r["whitened"] for r in whitening.whitened(docs, model).collect()}
    assert set(found) == set(range(300)) | set(range(500, 650))
    wanted = (x - x.mean(axis=0)) @ columns[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    got = np.array([found[i] for i in range(300)])
    signs = np.sign((got * wanted).sum(axis=0))
    assert np.allclose(got * signs, wanted, rtol=1e-8, atol=1e-8)


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [3, 3, 3, 1, 1], [7, 7 - 1e-9, 2, 2 - 1e-12, 0], [1, 1, 1, 1, 1], [0] * 5,
                                    [1e12, 1e3, 1e3, 1, 1e-3], list(np.linspace(1, 1 + 1e-6, 40))])
def test_eigenvectors_of_clustered_values(values):
    basis = np.linalg.qr(np.random.default_rng(2).normal(size=(len(values), len(values))))[0]
    matrix = basis @ np.diag(np.array(values, float)) @ basis.T
    matrix = (matrix + matrix.T) / 2
    found, x = whitening.eigenvectors(matrix)
    largest = max(np.abs(matrix).max(), 1e-300)
    assert np.allclose(x.T @ x, np.eye(len(x)), atol=1e-13)
    assert np.abs(matrix @ x - x * found).max() < 1e-14 * largest * len(x)
    assert np.allclose(found, np.sort(values)[::-1], atol=1e-14 * largest * len(x))


def test_vectors_without_variance(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(4)], "vec_id long, embedding array<float>")
    for docs, n in ((same, 4), (same.where("false"), 0), (same.withColumn("embedding", F.lit(None).cast("array<float>")), 0)):
        model = whitening.fit_whitening(docs)
        assert len(model.variances) == 0
        assert [r["whitened"] for r in whitening.whitened(docs, model).collect()] == [[]] * n
