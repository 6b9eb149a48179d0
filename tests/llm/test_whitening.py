"""Whitened embeddings against numpy's own eigenvectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tidelog.llm.whitening import count_above, leading_components, whiten_embeddings


def test_counts_and_components_equal_numpy():
    random = np.random.default_rng(4)
    for size in (1, 2, 7, 30):
        basis = np.linalg.qr(random.normal(size=(size, size)))[0]
        values = np.sort(random.choice([0.5, 1.0, 2.0, 2.0 + 1e-7, 9.0], size))[::-1]
        matrix = basis * values @ basis.T
        matrix = (matrix + matrix.T) / 2
        for shift in (0.1, 0.75, 1.5, 3.0, 10.0):
            assert count_above(matrix, shift) == (values > shift).sum()
        found, vectors = leading_components(matrix, 16)
        assert np.allclose(found, values[:16], rtol=1e-12)
        assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-12
        assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * size


def test_indefinite_matrices_need_pairs_of_pivots():
    assert count_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1
    assert count_above(np.array([[0.0, 1.0, 2.0], [1.0, 0.0, 3.0], [2.0, 3.0, 0.0]]), 0.0) == 1


@pytest.mark.parametrize("dimensions, size", [(5, 400), (24, 900)])
def test_whitened_rows(spark, dimensions, size):
    random = np.random.default_rng(dimensions)
    data = random.normal(size=(size, dimensions)) @ random.normal(size=(dimensions, dimensions)) * 0.2
    rows = [(i, [float(c) for c in row], 1.5) for i, row in enumerate(data)]
    odd = [(-1, None, 0.0), (-2, [1.0, None] + [0.0] * (dimensions - 2), 0.0), (-3, [math.nan] * dimensions, 0.0),
           (-4, [math.inf] * dimensions, 0.0), (-5, [], 0.0), (-6, [1.0], 0.0)]
    repeated = [(1000, rows[3][1], 0.0), (None, rows[3][1], 0.0), rows[5], (1001, [0.0] * dimensions, 0.0)]
    table = spark.createDataFrame(rows + odd + repeated, "vec_id long, embedding array<double>, x double").repartition(6)
    got = whiten_embeddings(table).collect()

    x = {i: np.floor(64 * np.array(v)).astype(int) + 1_000_000 for i, v, _ in rows + repeated}
    fit = np.unique(np.array(list(x.values())), axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = (fit * n - sums) / n
    covariance = centred.T @ centred / n
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:16], vectors[:, ::-1][:, :16]
    assert len(got) == (size + 4) * len(values)
    signs = {}
    for row in got:
        e, v = values[row["component"] - 1], vectors[:, row["component"] - 1]
        apart = x[row["vec_id"]] * n - sums
        want = apart / n @ v / math.sqrt(e)
        sign = signs.setdefault(row["component"], 1 if want * row["whitened"] > 0 else -1)
        assert abs(row["whitened"] - sign * want) < 1e-8
        assert (row["n"], row["deviation"]) == (n, int((apart**2).sum()))
        assert abs(row["explained"] / (e / covariance.trace()) - 1) < 1e-9 and row["identity_error"] < 1e-9


def test_too_few_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whiten_embeddings(table).count() == 0
    assert whiten_embeddings(table.where("false")).count() == 0
