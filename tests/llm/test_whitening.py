"""Singular vectors against NumPy's, and whitened vectors against their covariance matrix."""

from __future__ import annotations

import math

import numpy as np
import pytest

from marketlens.llm import whitening
from marketlens.llm.bidiagonal import leading_directions

RNG = np.random.default_rng(1)
ORTHOGONAL = np.linalg.qr(RNG.standard_normal((30, 30)))[0]
MATRICES = {
    "random": RNG.standard_normal((60, 60)), "one": np.array([[-3.0]]), "zero": np.zeros((9, 9)), "equal values": np.diag([3.0, 3, 3, 2, 2, 1, 1, 1]),
    "orthogonal": ORTHOGONAL, "two clusters": ORTHOGONAL @ np.diag([5.0] * 10 + [1.0] * 20) @ ORTHOGONAL.T,
    "rank 3": RNG.standard_normal((20, 3)) @ RNG.standard_normal((3, 20)), "graded": np.diag(10.0 ** -np.arange(12)),
    "close pairs": np.diag(np.abs(np.arange(-10.0, 11))) + np.diag(np.ones(20), 1),
}


@pytest.mark.parametrize("name", MATRICES)
def test_leading_directions(name):
    m = MATRICES[name]
    count = min(8, len(m))
    values, directions = leading_directions(m, count)
    scale = max(1e-300, np.linalg.norm(m))
    assert np.abs(values - np.linalg.svd(m, compute_uv=False)[:count]).max() <= 1e-14 * scale
    assert np.abs(directions.T @ directions - np.eye(count)).max() < 1e-13
    assert np.abs(m.T @ (m @ directions) - directions * values ** 2).max() <= 1e-13 * scale ** 2


def test_whitened_vectors(spark, monkeypatch):
    """Made-up vectors, some of them unusable; small fan-in, so that triangles are joined in several steps."""
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    good = RNG.standard_normal((300, 12)) @ np.diag(np.arange(12, 0, -1)) / 40 + 0.3
    vectors = [(i % 250, v.tolist(), "clash") for i, v in enumerate(good)]
    vectors += [(900, None, ""), (901, [], ""), (902, [math.nan] * 12, ""), (903, [math.inf] + [0.0] * 11, ""), (904, [None] * 12, ""), (905, [0.5] * 11, "")]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, grid string").repartition(5)
    grid = whitening.on_grid(table)
    fitted = whitening.fit(grid)
    assert whitening.identity_error(grid, fitted) < 1e-12
    x = np.floor(1024 * good) + 100_000
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    assert fitted.explained == pytest.approx(values[::-1][:8] / values.sum())
    want = {}
    for (vec, *_), row, away in zip(vectors, centred @ directions[:, ::-1][:, :8] / np.sqrt(values[::-1][:8]), len(x) * x - x.sum(axis=0)):
        want.setdefault((vec, int((away ** 2).sum())), np.abs(row))
    got = grid.select("vec_id", whitening.whitened(fitted).alias("w")).collect()
    assert len(got) == 300
    for r in got:
        assert np.abs(r["w"]["values"]) == pytest.approx(want[r["vec_id"], r["w"]["deviation"]], abs=1e-9)


def test_vectors_without_variance(spark):
    table = spark.createDataFrame([(1, [0.5, 1e300]), (2, [0.25, 1e300])], "vec_id long, embedding array<double>")
    grid = whitening.on_grid(table)
    fitted = whitening.fit(grid, 2)
    got = sorted(grid.select(whitening.whitened(fitted).alias("w")).collect(), key=lambda r: abs(r["w"]["values"][0]))
    assert [abs(r["w"]["values"][0]) for r in got] == pytest.approx([1, 1]) and all(r["w"]["values"][1] is None for r in got)
    assert whitening.identity_error(grid, fitted) < 1e-12


def test_no_vectors(spark, tmp_path):
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitening.whitened_embeddings(spark, str(tmp_path)).count() == 0
