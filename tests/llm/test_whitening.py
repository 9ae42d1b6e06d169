"""Whitening against a plain eigendecomposition, over small made-up vectors."""

import math

import numpy as np
import pytest

from geopulse.llm import whitening
from geopulse.session import ship_package


def check_components(matrix, count):
    values, vectors = whitening.principal_components(matrix, count)
    expected = np.linalg.eigvalsh(matrix)[::-1][:count]
    norm = np.abs(matrix).sum(0).max()
    assert np.allclose(values, expected, atol=1e-13 * norm)
    assert np.abs(matrix @ vectors - vectors * values).max() <= 1e-13 * norm
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


@pytest.mark.parametrize("size", [1, 2, 5, 20, 64])
def test_components_equal_a_plain_decomposition(size):
    rng = np.random.default_rng(size)
    rows = rng.normal(size=(3 * size + 2, size)) * np.linspace(1, 3, size)
    check_components(np.cov(rows.T, bias=True).reshape(size, size), size)
    turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
    equal = turn @ np.diag(np.where(np.arange(size) < size / 2, 5.0, 1.0)) @ turn.T
    check_components((equal + equal.T) / 2, 4)  # ties
    check_components(np.outer(rows[0], rows[0]), min(size, 4))  # one component only


def test_inertia_counts():
    rng = np.random.default_rng(2)
    for size in (1, 2, 7, 30):
        matrix = rng.normal(size=(size, size))
        matrix += matrix.T
        for at in (-3.0, -0.1, 0.0, 2.5):
            assert whitening.count_above(matrix, at) == (np.linalg.eigvalsh(matrix) > at).sum()
    assert whitening.count_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1


def test_whitened_rows(spark):
    """Copies of one vector, nulls, odd entries, two lengths and clashing column names."""
    ship_package(spark)
    rng = np.random.default_rng(3)
    vectors = [row.tolist() for row in rng.normal(size=(90, 6)) * [5, 4, 3, 2, 1, 1]] + [[1.0, 2.0], [2.0, 5.0], [0.5, 0.1]]
    vectors += [vectors[0]] * 60
    odd = [None, [], [None] * 6, [math.nan] * 6, [math.inf, 0.0, 0.0, 0.0, 0.0, 0.0]]
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in enumerate(vectors + odd)],
                                  "vec_id bigint, embedding array<double>, n int, whitened string").repartition(5)
    models = whitening.fit(table)
    found = {row["vec_id"]: row for row in whitening.whiten(table, models).collect()}
    assert set(found) == set(range(len(vectors)))
    for size in (2, 6):
        ids = [i for i, v in enumerate(vectors) if len(v) == size]
        whole = np.floor(256 * np.array([vectors[i] for i in ids])).astype(int)
        fit = np.unique(whole, axis=0)
        centred = fit - fit.mean(0)
        values, turn = np.linalg.eigh(centred.T @ centred / len(fit))
        values, turn = values[::-1][:4], turn[:, ::-1][:, :4]
        expected = (whole - fit.mean(0)) @ turn / np.sqrt(values)
        got = np.array([found[i]["whitened"] for i in ids])
        assert np.allclose(np.abs(got), np.abs(expected), atol=1e-9)
        assert np.allclose(np.sign(got * expected).sum(0) ** 2, len(ids) ** 2)  # one sign for all rows
        for i, row in zip(ids, whole.tolist()):
            off = [len(fit) * x - int(total) for x, total in zip(row, fit.sum(0))]
            assert found[i]["deviation"] == sum(x * x for x in off) and found[i]["n"] == len(fit)
        assert np.allclose(found[ids[0]]["explained"], values / np.trace(centred.T @ centred / len(fit)))
        assert found[ids[0]]["identity_error"] < 1e-9


def test_vectors_without_variance(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [1.0, 2.0])], "vec_id int, embedding array<float>")
    rows = whitening.whiten(table, whitening.fit(table)).collect()
    assert len(rows) == 3 and all(math.isnan(x) for row in rows for x in row["whitened"])
    none = table.limit(0)
    assert whitening.fit(none) == {} and whitening.whiten(none, {}).collect() == []
