"""Whitening against NumPy and exact whole-number arithmetic on small made-up vectors."""

import numpy as np
import pytest

from quarry.llm.whitening import polar_factor, spectral_components, whiten

SCHEMA = "vec_id long, embedding array<float>, n int, component string"


def test_polar_factor_is_the_matrix_sign():
    rng = np.random.default_rng(1)
    q, _ = np.linalg.qr(rng.standard_normal((12, 12)))
    values = np.array([5, 3, 1, .5, 1e-3, 1e-9, -1e-9, -1e-4, -1, -2, -8, -9.0])
    u = polar_factor(q * values @ q.T)
    assert np.abs(u - q * np.sign(values) @ q.T).max() < 1e-6
    assert np.abs(u @ u - np.eye(12)).max() < 1e-13


@pytest.mark.parametrize("values", [
    np.geomspace(1, 1e6, 40), np.ones(5), np.array([3.0, 3, 3, 2, 2, 0, 0]), np.array([7.0]),
    1 + np.arange(20) * 1e-9, np.array([1e12, 1, 1, 1e-3]), np.zeros(4)])
def test_spectral_components_equal_numpy(values):
    d = len(values)
    q, _ = np.linalg.qr(np.random.default_rng(d).standard_normal((d, d)))
    a = q * values @ q.T
    a = (a + a.T) / 2
    found, vectors = spectral_components(a)
    size = max(1e-300, np.abs(values).max())
    assert np.abs(found - np.linalg.eigvalsh(a)[::-1]).max() <= 1e-13 * size * d
    assert np.abs(vectors.T @ vectors - np.eye(d)).max() < 1e-12
    assert np.abs(a @ vectors - vectors * found).max() <= 1e-13 * size * d
    few, part = spectral_components(a, 3)
    assert len(few) == min(3, d) and np.allclose(few, found[:3]) and part.shape == (d, min(3, d))


def test_whiten_against_numpy_with_odd_rows(spark):
    rng = np.random.default_rng(3)
    data = (rng.standard_normal((60, 6)) * [3, 2, 1, .5, .2, .1] + 10).astype(np.float32).tolist()
    rows = [(i, v, 1, "x") for i, v in enumerate(data)]
    rows += [(5, data[5], None, None), (None, [0.0] * 6, None, None), (61, None, 1, "x"),
             (62, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1, "x"), (63, [float("nan")] * 6, 1, "x"), (64, [float("inf")] * 6, 1, "x")]
    out = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), components=4).collect()
    used = data + [data[5], [0.0] * 6]
    x = np.floor(64 * np.array(used, dtype=np.float32).astype(np.float64)).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    assert len(out) == 4 * n and {r.n for r in out} == {n}
    ids = [*range(60), 5, None]
    deviation = {i: int(((n * v - sums) ** 2).sum()) for i, v in zip(ids, x)}
    assert all(r.deviation == deviation[r.vec_id] for r in out)
    centred = x - sums / n
    v = centred.T @ centred / n
    values, vectors = np.linalg.eigh(v)
    for c in range(1, 5):
        e = values[-c]
        own = {r.vec_id: r for r in out if r.component == c}
        expected = {i: row @ vectors[:, -c] / e ** .5 for i, row in zip(ids, centred)}
        sign = np.sign(expected[None] * own[None].whitened)
        assert all(abs(r.whitened - sign * expected[i]) < 1e-8 for i, r in own.items())
        assert all(abs(r.explained - e / np.trace(v)) < 1e-12 and r.identity_error < 1e-9 for r in own.values())


def test_whiten_without_variance_or_rows(spark):
    same = [(i, [1.0, 2.0], 1, "x") for i in range(4)]
    for rows in ([], same[:1], same, [(1, None, 1, "x")]):
        assert whiten(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_whiten_entries_too_large_for_exact_deviations(spark):
    rows = [(1, [1.0, 1e30], 1, "x"), (2, [2.0, 0.0], 1, "x"), (3, [5.0, 0.0], 1, "x")]
    out = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.vec_id for r in out} == {1, 2, 3} and all(r.deviation is None for r in out)
