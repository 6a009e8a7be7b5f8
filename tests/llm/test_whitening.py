"""Whitened components against a plain computation with numpy, and eigenvectors of hard matrices."""

import numpy as np
import pytest

from tabforge.llm.whitening import eigenvectors, whiten


@pytest.mark.parametrize(
    "values",
    [np.geomspace(1e-3, 1e3, 30), [5, 5, 5, 3, 1e-3, 1e-3], [1.0] * 10 + [1 + 1e-9] * 10 + [2.0] * 20, [0, 0, 0], [2]],
)
def test_eigenvectors_are_accurate_even_where_eigenvalues_cluster(values):
    values = np.sort(np.array(values, float))[::-1]
    turned, _ = np.linalg.qr(np.random.default_rng(0).normal(size=(len(values), len(values))))
    matrix = (turned * values) @ turned.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = eigenvectors(matrix)
    size = values[0] or 1
    assert np.abs(found - values).max() < 1e-14 * size
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14 * size
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-14


def test_whitening_equals_a_plain_computation(spark):
    pick = np.random.default_rng(3)
    vectors = (pick.normal(size=(200, 20)) * np.geomspace(1, 30, 20)).tolist()
    rows = [(i, v, 0.0) for i, v in enumerate(vectors)]
    rows += [(200, vectors[0], 1.0), (2**60 + 1, vectors[1], 1.0), (None, vectors[2], 1.0)]
    unusable = [None, [], [1.0] * 3, [float("nan")] * 20, [float("-inf")] * 20, [None] * 20, [1e300] * 20]
    rows += [(1000 + i, v, 2.0) for i, v in enumerate(unusable)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened double")
    found = whiten(frame).select("row.vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error").toPandas()
    x = np.floor(64 * np.array(vectors)).astype(np.int64) + 1_000_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    whitened = (x - x.mean(axis=0)) @ axes / np.sqrt(values)
    assert len(found) == 203 * 16 and set(found["n"]) == {200}
    assert found["identity_error"].nunique() == 1 and found["identity_error"].iloc[0] < 1e-9
    expected_ids = [str(r[0]) for r in rows[:203]]
    taken = frame.where("whitened < 2").select("vec_id").collect()
    assert sorted(str(r.vec_id) for r in taken) == sorted(expected_ids)
    for component, own in found.groupby("component"):
        own = own[own["vec_id"] < 200].sort_values("vec_id")
        plain = whitened[:, component - 1]
        sign = np.sign(plain[0] * own["whitened"].iloc[0])
        assert np.abs(sign * own["whitened"].to_numpy() - plain).max() < 1e-9
        assert np.abs(own["explained"] - values[component - 1] / values.sum()).max() < 1e-12
        exact = [sum((200 * int(v) - int(s)) ** 2 for v, s in zip(r, x.sum(axis=0))) for r in x]
        assert own["deviation"].tolist() == exact


def test_tables_without_variance_or_rows(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, None), (2, [])], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    line = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0])], schema)).collect()
    assert sorted((r.component, round(abs(r.whitened), 9), r.explained) for r in line) == [(1, 1.0, 1.0)] * 2
