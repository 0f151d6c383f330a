"""Whitening against exact integer sums and numpy's eigenvectors."""

import math
import random

import numpy as np
import pytest

from tillroll.llm import jobs, whitening

SCHEMA = "vec_id long, embedding array<float>, n string, _vector int"


@pytest.mark.parametrize("n,d,top", [(1, 1, 1), (63, 3, 2000), (64, 5, 1), (200, 4, 2**41)])
def test_cross_products_are_exact(n, d, top):
    x = np.random.default_rng(n).integers(-top, top, (n, d))
    sums, products = whitening.cross_products(x)
    wide = x.astype(object)
    assert (products == wide.T @ wide).all() and (sums == wide.sum(axis=0)).all()


def vectors(n, d, seed):
    rng = np.random.default_rng(seed)
    return (rng.standard_normal((n, d)) @ rng.standard_normal((d, d)) * 0.1).astype(np.float32).tolist()


def check(rows, n, d, components):
    x = np.array([[math.floor(1024 * c) + 100_000 for c in v] for _, v in rows], object)
    sums = x.sum(axis=0)
    centred = (x - sums / n).astype(float)
    covariance = centred.T @ centred / n
    values = np.linalg.eigvalsh(covariance)[::-1]
    return {i: int(((n * r - sums) ** 2).sum()) for (i, _), r in zip(rows, x)}, values[:components] / values.sum(), centred, covariance


def test_whitened_coordinates(spark):
    rows = list(enumerate(vectors(300, 10, 1)))
    rows += [(300, rows[0][1]), (301, rows[0][1])]  # repeated vectors
    odd = [(400, None), (401, [None] + [0.1] * 9), (402, [float("nan")] * 10), (403, [float("inf")] * 10), (404, [])]
    df = spark.createDataFrame([(i, v, "n", 1) for i, v in rows + odd], SCHEMA).repartition(4)
    found = {r.vec_id: r for r in whitening.whiten(df, keep=["vec_id", "_vector", "n"]).collect()}
    n = len(rows)
    deviation, explained, centred, covariance = check(rows, n, 10, 8)
    assert set(found) == set(deviation)
    assert all(found[i].deviation == deviation[i] and found[i].n_ == n for i in found)
    white = np.array([found[i].whitened for i, _ in rows])
    assert np.abs(white.T @ white / n - np.eye(8)).max() < 1e-9
    assert np.allclose(found[0].explained, explained, rtol=1e-9)
    assert all(r.identity_error < 1e-9 for r in found.values())
    # Each coordinate is the projection on an eigenvector: covariance * v = e * v.
    v = np.linalg.lstsq(centred, white, rcond=None)[0]
    v /= np.linalg.norm(v, axis=0)
    assert np.allclose(covariance @ v, v * (v * (covariance @ v)).sum(axis=0), atol=1e-6 * np.trace(covariance))


def test_lengths_flat_directions_huge_values_and_empty_tables(spark):
    rng = random.Random(3)
    flat = [(i, [rng.random(), 0.5, 0.5]) for i in range(20)]
    pairs = [(100 + i, [rng.random(), rng.random()]) for i in range(20)]
    df = spark.createDataFrame([(i, v, "n", 1) for i, v in flat + pairs + [(200, [1.0] * 4)]], SCHEMA)
    found = {r.vec_id: r for r in whitening.whiten(df, keep=["vec_id"]).collect()}
    assert {i: len(r.whitened) for i, r in found.items()} == {i: 1 for i, _ in flat} | {i: 2 for i, _ in pairs} | {200: 0}
    assert found[0].n == found[100].n == 20
    huge = spark.createDataFrame([(i, [3e38 * (i % 2), float(i)], "n", 1) for i in range(5)], SCHEMA)
    assert whitening.whiten(huge).count() == 5
    assert whitening.whiten(df.limit(0), keep=["vec_id"]).count() == 0


def test_registered_result(spark, sf001):
    rows = jobs.whitened_embeddings(spark, sf001).collect()
    assert {r.component for r in rows} == set(range(1, 9)) and all(r.deviation > 0 for r in rows)
    assert len(rows) == 8 * rows[0].n and rows[0].identity_error < 1e-6
