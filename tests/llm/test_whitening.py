import math

import numpy as np

from costweave.llm.whitening import bidiagonalise, fit, grid_blocks, whiten


def test_bidiagonalisation_finds_repeated_and_missing_directions():
    draw = np.random.default_rng(1)
    left, _ = np.linalg.qr(draw.standard_normal((60, 9)))
    right, _ = np.linalg.qr(draw.standard_normal((9, 9)))
    for values in ([9, 5, 5, 5, 2, 1, 0, 0, 0], [3] * 9, [1e3, 7, 6, 5, 4, 3, 2, 1, 1e-3]):
        x = left * np.array(values, float) @ right.T
        found, vectors = bidiagonalise(lambda z: (x.T @ (x @ z), np.square(x @ z).sum()), 9, np.square(x).sum(), 6)
        np.testing.assert_allclose(found, values[:6], atol=1e-9)
        np.testing.assert_allclose(vectors.T @ vectors, np.eye(6), atol=1e-9)
        np.testing.assert_allclose(x.T @ (x @ vectors), vectors * found ** 2, atol=1e-6)


def test_whitened_vectors_equal_a_dense_decomposition(spark):
    draw = np.random.default_rng(2)
    vectors = draw.standard_normal((500, 6)) @ draw.standard_normal((6, 6))
    rows = [(i, [float(c) for c in v], "clash") for i, v in enumerate(vectors)]
    odd = [(900, None, ""), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], ""), (902, [math.nan] * 6, ""), (903, [math.inf] + [1.0] * 5, ""),
           (904, [], ""), (905, [1.0, 2.0], ""), (3, rows[3][1], "repeated"), (None, rows[5][1], None)]
    df = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, ids string").repartition(3)
    x = np.floor(64 * np.array([*vectors, vectors[3], vectors[5]])).astype(int)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))

    blocks = grid_blocks(df)
    model = fit(blocks, components=4)
    np.testing.assert_allclose(model.variances, values[::-1][:4], rtol=1e-9)
    np.testing.assert_allclose(model.explained, values[::-1][:4] / values.sum(), rtol=1e-9)
    assert model.n == 502 and model.sums == x.sum(axis=0).tolist() and model.identity_error < 1e-9
    expected = np.abs((x - x.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]))
    found = whiten(blocks, model).collect()
    assert len(found) == 502
    for row in found:
        i = 5 if row.id is None else row.id
        np.testing.assert_allclose(np.abs(row.whitened), expected[i], atol=1e-8)
        assert row.deviation == sum((502 * int(a) - int(s)) ** 2 for a, s in zip(x[i], x.sum(axis=0), strict=True))


def test_tables_without_spread_have_no_components(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert fit(grid_blocks(empty)) is None and whiten(grid_blocks(empty), None).count() == 0
    equal = spark.createDataFrame([(i, [1e30, 2.0]) for i in range(3)], "vec_id long, embedding array<double>")
    blocks = grid_blocks(equal)
    assert sorted(tuple(row) for row in whiten(blocks, fit(blocks)).collect()) == [(i, 0, []) for i in range(3)]
