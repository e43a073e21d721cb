"""Whitened vectors against the same computation on one machine."""

from __future__ import annotations

import numpy as np

from yieldwatch.llm.whitening import whitened_vectors


def test_components_equal_a_local_eigendecomposition(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(3000, 6)) @ rng.normal(size=(6, 6)) + 5).astype(np.float32)
    vectors[1] = vectors[0]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    # Made up for the test: rows without a usable vector.
    rows += [(9001, None, 0), (9002, [1.0, None, 0.0, 0.0, 0.0, 0.0], 0), (9003, [float("nan")] * 6, 0),
             (9004, [float("inf")] * 6, 0), (9005, [], 0), (9006, [1.0, 2.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, x int").repartition(5)
    found = whitened_vectors(table, components=4).toPandas()
    x = np.floor(64 * vectors.astype(np.float64)).astype(np.int64) + 1_000_000
    n, total = len(x), x.sum(0)
    centred = x - total / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = found.pivot(index="vec_id", columns="component", values="whitened")
    assert list(got.index) == list(range(n)) and list(got.columns) == [1, 2, 3, 4] and set(found.n) == {n}
    assert np.allclose(np.abs(got.values), np.abs(expected), atol=1e-9)
    assert np.allclose(got.values.T @ got.values / n, np.eye(4), atol=1e-9) and found.identity_error.max() < 1e-9
    assert np.allclose(found.groupby("component").explained.first(), (values / values.sum())[::-1][:4])
    assert (found.groupby("vec_id").deviation.first().values == ((n * x - total) ** 2).sum(1)).all()


def test_tables_without_variance(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whitened_vectors(table).count() == 0
    assert whitened_vectors(table.limit(0)).columns == whitened_vectors(table).columns
