"""Exact eigenvalues and whitening against plain numpy."""

from __future__ import annotations

import math
import random

import numpy as np

from rcmspark.llm import spectrum, whitening

SCHEMA = "vec_id long, embedding array<float>, vector string, id string, n string"


def frame(spark, vectors):
    return spark.createDataFrame([(k, v, "x", None, "y") for k, v in vectors], SCHEMA)


def scatter(points: np.ndarray) -> np.ndarray:
    sums = points.sum(0).astype(object)
    return points.T.astype(object) @ points.astype(object) * len(points) - np.outer(sums, sums)


def test_polynomial_and_roots_of_known_eigenvalues():
    turn = np.array([[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]])  # columns of length 2
    matrix = (turn @ np.diag([7, 3, 3, 0]) @ turn.T).astype(object)
    coefficients = spectrum.polynomial({p: spectrum.polynomial_modulo(matrix, p) for p in spectrum.primes(spectrum.primes_needed(52, 4))})
    assert coefficients == [0, -28 * 12 * 12, 2 * 28 * 12 + 12 * 12, -52, 1]
    assert [spectrum.roots_above(coefficients, a) for a in (-1, 0, 11, 12, 27, 28)] == [4, 3, 3, 1, 1, 0]
    pairs = [spectrum.eigenpair(matrix, coefficients, k) for k in (1, 2, 3)]
    assert [round(e, 12) for e, _ in pairs] == [28, 12, 12]
    basis = np.array([v for _, v in pairs])
    assert np.allclose(basis @ basis.T, np.eye(3), atol=1e-14)
    assert all(np.allclose(matrix.astype(float) @ v, e * v, atol=1e-12) for e, v in pairs)


def test_whitened_vectors_equal_those_of_numpy(spark):
    rng = np.random.default_rng(3)
    mixed = rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) * np.linspace(0.1, 3, 12)
    mixed[:, 5] = 0.25  # no variance
    vectors = [(k, v.tolist()) for k, v in enumerate(mixed)]
    odd = [(900, None), (901, []), (902, [math.nan] * 12), (903, [math.inf] * 12), (904, [None] + [0.0] * 11), (905, [1.0] * 5)]
    rows = vectors + odd + vectors[:3]
    random.Random(1).shuffle(rows)
    got = whitening.whiten(frame(spark, rows).repartition(5)).collect()
    kept = np.array([v for _, v in vectors + vectors[:3]], np.float32).astype(float)
    points, n = np.floor(64 * kept).astype(int), len(kept)
    values, components = np.linalg.eigh(np.cov(points.T, bias=True))
    own = (points - points.mean(0)) @ components[:, :0:-1] / np.sqrt(values[:0:-1])
    assert sorted(r.vec_id for r in got) == sorted([k for k, _ in vectors + vectors[:3]])
    found = np.array([r.whitened for r in sorted(got, key=lambda r: r.vec_id)])
    plain = own[np.argsort([k for k, _ in vectors + vectors[:3]], kind="stable")]
    assert found.shape == (n, 11)
    assert np.allclose(found, plain * np.sign((found * plain).sum(0)), atol=1e-9)
    far = ((n * points - points.sum(0)).astype(object) ** 2).sum(1)
    assert {r.vec_id: int(r.deviation) for r in got} == {k: far[k] for k in range(300)}
    assert np.allclose(got[0].explained, values[:0:-1] / values.sum(), atol=1e-12) and got[0].identity_error < 1e-9 and got[0].n == n


def test_very_large_entries_stay_exact(spark):
    rows = [(k, [float(2**40 + k % 7 * 2**20), float(k % 3), float(k % 5)]) for k in range(60)]
    got = whitening.whiten(frame(spark, rows)).collect()
    points = np.array([[int(64 * x) for x in v] for _, v in rows], object)
    far = ((60 * points - points.sum(0)) ** 2).sum(1)
    assert {r.vec_id: int(r.deviation) for r in got} == dict(enumerate(far)) and got[0].identity_error < 1e-9


def test_no_variance_gives_no_components(spark):
    assert whitening.whiten(frame(spark, [])).count() == 0
    same = whitening.whiten(frame(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])]))
    assert [(r.vec_id, r.whitened, r.deviation, r.identity_error) for r in same.orderBy("vec_id").collect()] == [(1, [], 0, None), (2, [], 0, None)]
    assert whitening.whitened_components(frame(spark, [(1, [1.0, 2.0])])).count() == 0
