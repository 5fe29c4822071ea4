"""Whitening against a plain eigenvalue decomposition; all vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from cabflow.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], SCHEMA).repartition(4)


def check(found, vectors, components):
    """Rows equal those of the covariance's eigenvectors, whatever their sign."""
    x = {i: np.floor(np.array(v, np.float32).astype(float) * 256) for i, v in enumerate(vectors)
         if v and all(c is not None and np.isfinite(c) for c in v)}
    fit = np.unique(np.array(list(x.values())), axis=0)
    n, sums, mean = len(fit), fit.sum(0), fit.mean(0)
    values, columns = np.linalg.eigh((fit - mean).T @ (fit - mean) / n)
    values, columns = values[::-1], columns[:, ::-1]
    rows = {(r["vec_id"], r["component"]): r for r in found}
    assert len(found) == len(rows) == len(x) * components
    for k in range(components):
        white = {i: (v - mean) @ columns[:, k] / np.sqrt(values[k]) for i, v in x.items()}
        got = {i: rows[i, k + 1]["whitened"] for i in x}
        largest = max(white, key=lambda i: abs(white[i]))
        sign = np.sign(white[largest] * got[largest])
        assert all(abs(white[i] - sign * got[i]) < 1e-8 for i in x)
        assert all(abs(rows[i, k + 1]["explained"] - values[k] / values.sum()) < 1e-12 for i in x)
    assert all(r["n"] == n and r["identity_error"] < 1e-10 for r in found)
    assert all(r["deviation"] == int(((n * x[r["vec_id"]] - sums) ** 2).sum()) for r in found)


def test_whitening_matches_eigenvectors(spark):
    draw = np.random.default_rng(1)
    vectors = (draw.normal(size=(300, 12)) * 2.0 ** -np.arange(12)).tolist()
    vectors += vectors[:40] + [None, [], [None] + [0.0] * 11, [float("nan")] * 12, [float("inf")] * 12]
    check(whitening.whitened_components(table(spark, vectors)).collect(), vectors, 4)


def test_dependent_and_constant_columns(spark):
    draw = np.random.default_rng(2)
    base = draw.integers(-500, 500, (200, 2)) / 256
    vectors = np.c_[base, base.sum(1), np.full(200, 7.0), base[:, 0] * 2].tolist()
    check(whitening.whitened_components(table(spark, vectors)).collect(), vectors, 2)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3])
def test_tables_without_spread_have_no_components(spark, vectors):
    assert whitening.whitened_components(table(spark, vectors)).collect() == []
