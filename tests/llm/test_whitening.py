import math
from fractions import Fraction

import numpy as np
import pytest

from cohortlens.llm.whitening import fit_whitening, identity_error, leading_eigenpairs, products, whiten

RNG = np.random.default_rng(5)
TURN = np.linalg.qr(RNG.standard_normal((12, 12)))[0]


@pytest.mark.parametrize("matrix", [
    np.eye(6), np.diag([3.0, 3, 3, 1, 0]), np.array([[2.0]]), np.zeros((3, 3)), np.zeros((0, 0)),
    np.outer([1, 2, 3.0], [1, 2, 3.0]), np.cov(RNG.standard_normal((40, 200))),
    TURN @ np.diag([5, 5, 5 - 1e-13, 5 - 1e-9, 1, 1e-9] + [0] * 6) @ TURN.T,
], ids=["equal", "repeated", "single", "zero", "empty", "one direction", "sample", "clustered"])
def test_eigenpairs(matrix):
    matrix = (matrix + matrix.T) / 2
    values, vectors = leading_eigenpairs(matrix, 32)
    wanted = np.sort(np.linalg.eigvalsh(matrix))[::-1] if matrix.size else np.zeros(0)
    assert len(values) == min(32, int((wanted > 1e-12).sum()))
    assert np.allclose(values, wanted[:len(values)], atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12)


def test_whitened_embeddings(spark, tiny):
    table = spark.read.parquet(f"{tiny}/embeddings.parquet")
    model = fit_whitening(table, components=8)
    got = {r.vec_id: r for r in whiten(table, model).collect()}
    scaled = {r.vec_id: [math.floor(64 * x) for x in r.embedding] for r in table.collect()}
    n, sums = len(scaled), [sum(c) for c in zip(*scaled.values())]
    assert all(got[i].deviation == sum((n * a - s) ** 2 for a, s in zip(x, sums)) for i, x in scaled.items())
    rows = np.array([[float(a - Fraction(s, n)) for a, s in zip(x, sums)] for x in scaled.values()])
    values, vectors = np.linalg.eigh(rows.T @ rows / n)
    wanted = rows @ vectors[:, :-9:-1] / np.sqrt(values[:-9:-1])
    assert np.allclose(np.abs([got[i].whitened for i in scaled]), np.abs(wanted), atol=1e-9)
    assert np.allclose(model.explained, values[:-9:-1] / values.sum()) and identity_error(table, model) < 1e-12


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0]), (1, None), (2, [nan, 1.0]), (3, [1.0, None]), (4, [-inf, 0.0]), (5, []), (6, [1.0]),
            (0, [1.0, 2.0]), (None, [7.0, -3.0])]

    def fitted(chosen):
        table = spark.createDataFrame([(i, v, "x") for i, v in chosen], "vec_id long, embedding array<float>, whitened string")
        model = fit_whitening(table, scale=1)
        return model, sorted((str(r.vec_id), int(r.deviation), len(r.whitened)) for r in whiten(table, model).collect())

    model, got = fitted(rows)
    # Five vectors are left: (1, 2) twice, (0, 0), (1, 0) and (7, -3), with sums 10 and 1.
    assert model.count == 5
    assert got == sorted([("0", 25 + 81, 2), ("0", 25 + 81, 2), ("5", 101, 2), ("6", 26, 2), ("None", 625 + 256, 2)])
    assert fitted(rows[:1])[1] == [("0", 0, 0)] and fitted(rows[1:5])[1] == fitted([])[1] == []
    with pytest.raises(Exception, match="too large"):
        fitted([(1, [1e30])])


def test_products_stay_exact_for_large_numbers():
    rows = np.array([[2 ** 25, 3], [2 ** 25 + 1, -5], [7, 2 ** 25 - 1]] * 50)
    assert products(rows).tolist() == (rows.astype(object).T @ rows.astype(object)).tolist()
