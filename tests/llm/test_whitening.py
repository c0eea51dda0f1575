import math

import numpy as np
import pytest

from runnel.llm import whitening as w


@pytest.mark.parametrize("size,wanted", [(1, 1), (6, 3), (64, 32), (200, 5)])
def test_eigenvectors_equal_a_dense_solver(size, wanted):
    rng = np.random.default_rng(size)
    turn, _ = np.linalg.qr(rng.standard_normal((size, size)))
    spectrum = np.sort(rng.exponential(size=size))[::-1]
    spectrum[-size // 3:] = 0
    matrix = (turn * spectrum) @ turn.T
    values, vectors = w.leading_eigenvectors(lambda block: matrix @ block, size, wanted)
    assert np.allclose(values, spectrum[:wanted], atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(wanted), atol=1e-13)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12


def test_minres_solves_each_column():
    rng = np.random.default_rng(5)
    matrix = rng.standard_normal((12, 12))
    matrix = matrix + matrix.T
    shift, right = np.array([0.3, -1.2, 4.0]), rng.standard_normal((12, 3))
    found = w.minres(lambda v: matrix @ v - shift * v, right, 12)
    for i in range(3):
        assert np.allclose(np.linalg.solve(matrix - shift[i] * np.eye(12), right[:, i]), found[:, i], atol=1e-7)


def test_whitened_vectors_equal_the_formula(spark):
    rng = np.random.default_rng(2)
    mixed = rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6))
    mixed[100:200] = mixed[0]  # a third of all rows is one vector
    rows = [(i, v.tolist(), "x") for i, v in enumerate(mixed)]
    odd = [(900, None, ""), (901, [], ""), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0], None), (903, [math.nan] * 6, ""),
           (904, [math.inf] * 6, ""), (905, [1.0, 2.0], ""), (906, [1e300] * 6, "")]
    df = spark.createDataFrame(rows + odd + [(None, rows[3][1], ""), rows[7]],
                               "vec_id long, embedding array<double>, vector string").repartition(5)
    vectors = w.complete_vectors(df)
    fitted = w.fit_whitening(vectors, 4)
    x = np.floor(64 * np.array([v for _, v, _ in rows] + [rows[3][1], rows[7][1]])).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    assert (fitted.n, fitted.sums.tolist()) == (n, sums.tolist())
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    white = centred @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = w.whiten(vectors, fitted).collect()
    assert len(got) == n
    by_id = {r.vec_id: r for r in got}
    sign = np.sign(np.array(by_id[0].whitened) * white[0])
    for i in (0, 1, 150, 299):
        assert np.allclose(np.array(by_id[i].whitened) * sign, white[i], atol=1e-8)
        assert by_id[i].deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums))
    assert fitted.total == pytest.approx(values.sum())
    assert w.identity_error(vectors, fitted) < 1e-10


def test_tables_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0])], "vec_id long, embedding array<float>")
    for df in (same, same.limit(1), same.where("false")):
        vectors = w.complete_vectors(df)
        fitted = w.fit_whitening(vectors)
        assert [r.whitened for r in w.whiten(vectors, fitted).collect()] == [[0.0, 0.0]] * df.count()
        assert w.identity_error(vectors, fitted) == 0
