"""Whitened embeddings against a direct calculation, and eigenvectors of hard matrices."""

import numpy as np
import pytest

from estateprep.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


def turned(values, seed=0):
    """A symmetric matrix with the given eigenvalues, and its eigenvectors."""
    size = len(values)
    axes = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0].astype(np.longdouble)
    for _ in range(3):
        axes = axes @ (3 * np.eye(size) - axes.T @ axes) / 2
    matrix = (axes * np.array(values, np.longdouble)) @ axes.T
    return (matrix + matrix.T) / 2, axes


@pytest.mark.parametrize(
    "values",
    [np.arange(1, 41), [3, 2, 1 + 2e-9, 1 + 1e-9, 1], [1 + 1e-7 * i for i in range(20)], [9, 1e-6, 1e-9]],
)
def test_axes_are_right_to_double_precision(values):
    matrix, axes = turned(values)
    found, vectors = whitening.refined_axes(matrix)
    order = np.argsort(-np.asarray(values, float), kind="stable")
    assert np.abs(found - np.asarray(values, np.longdouble)[order]).max() < 1e-16 * max(values)
    assert np.abs(np.abs(axes[:, order].T @ vectors) - np.eye(len(values))).max() < 1e-7
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-17
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-16 * max(values)


def test_equal_eigenvalues_get_some_axes():
    for values in ([2, 2, 2, 1, 0, 0], [0, 0, 0], [5] * 4):
        matrix, _ = turned(values)
        found, vectors = whitening.refined_axes(matrix)
        assert np.allclose(found.astype(float), sorted(values, reverse=True))
        assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-16
        assert np.abs(matrix @ vectors - vectors * found).max() < 1e-16


def test_whole_products_never_round():
    big = np.array([[2**40 + 1, 3], [5, -(2**41) - 7]])
    expected = [[sum(int(a) * int(b) for a, b in zip(row, column)) for column in big.T] for row in big]
    assert whitening.exact_product(big, big).tolist() == expected


def test_matches_a_direct_calculation(spark):
    rng = np.random.default_rng(3)
    mix = rng.normal(size=(6, 6))
    vectors = [list(map(float, v)) for v in (rng.normal(size=(300, 6)) @ mix + 1000).astype(np.float32)]
    vectors += [vectors[0]] * 200  # copies count once
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows = [(i, v, "clash") for i, v in enumerate(vectors + odd)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA), 4).collect()

    x = np.floor(64 * np.array(vectors)).astype(int)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    white = (x - sums / n) @ axes / np.sqrt(values)
    assert len(found) == 4 * len(vectors)
    for row in found:
        i, c = row.vec_id, row.component - 1
        assert row.n == n and row.identity_error < 1e-9
        assert int(row.deviation) == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums))
        assert abs(abs(row.whitened) - abs(white[i, c])) < 1e-7
        assert abs(row.explained - values[c] / np.cov(distinct.T, bias=True).trace()) < 1e-9


def test_tables_without_variance_give_no_rows(spark):
    for vectors in ([], [[1.0, 2.0]], [[1.0, 2.0]] * 3, [None]):
        rows = [(i, v, "") for i, v in enumerate(vectors)]
        assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_flat_dimensions_are_left_out(spark):
    rows = [(i, [float(i), 7.0, -float(i)], "") for i in range(5)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.component for r in found} == {1}
    assert {r.explained for r in found} == {1.0}
