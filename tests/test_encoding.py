"""Category indexing, one-hot arrays and scaling."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import MinMaxScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from tabforge.operators.encoding import FrequencyIndexer, one_hot, standardize


def test_frequency_order_ties_by_value(spark):
    df = spark.createDataFrame([("c",), ("b",), ("a",), ("c",)], "v string")
    model = FrequencyIndexer(["v"], ["v_index"]).fit(df)
    assert model.labels()["v"] == ["c", "a", "b"]


def test_unseen_and_null_get_extra_index(spark):
    train = spark.createDataFrame([("S",), ("S",), ("C",), ("s",)], "v string")
    test = spark.createDataFrame([("S",), ("X",), (None,), ("s",)], "v string")
    model = FrequencyIndexer(["v"], ["v_index"]).fit(train)
    assert [r[0] for r in model.transform(test).select("v_index").collect()] == [0.0, 3.0, 3.0, 2.0]


def test_columns_with_very_many_categories_are_ranked_in_a_table(spark):
    n = 50_000
    rows = spark.range(n).select(F.col("id").cast("string").alias("v"), F.lit("x").alias("w"))
    rows = rows.unionAll(rows.where("id % 2 = 0"))
    model = FrequencyIndexer(["v", "w"], ["v_index", "w_index"]).fit(rows)
    assert model.category_count("v") == n and model.category_count("w") == 1
    ranked = sorted(map(str, range(0, n, 2))) + sorted(map(str, range(1, n, 2)))
    found = {r.v: r.v_index for r in model.transform(rows.distinct()).collect()}
    assert found == {v: float(i) for i, v in enumerate(ranked)}
    new = spark.createDataFrame([(None, "x"), ("unseen", None)], "v string, w string")
    assert sorted((r.v_index, r.w_index) for r in model.transform(new).collect()) == [(n, 0.0), (n, 1.0)]


def test_one_hot_drops_last_slot(spark):
    df = spark.createDataFrame([(0.0,), (2.0,), (3.0,)], "i double")
    got = [r[0] for r in df.select(one_hot(F.col("i"), 3)).collect()]
    assert got == [[1.0, 0.0, 0.0], [0.0, 0.0, 1.0], [0.0, 0.0, 0.0]]


def test_minmax_does_not_clip_new_extremes(spark):
    fit = spark.createDataFrame([([0.0, 5.0],), ([10.0, 5.0],)], "f array<double>").select(array_to_vector("f").alias("v"))
    new = spark.createDataFrame([([20.0, 9.0],)], "f array<double>").select(array_to_vector("f").alias("v"))
    model = MinMaxScaler(inputCol="v", outputCol="s").fit(fit)
    assert model.transform(new).select(vector_to_array("s")).first()[0] == [2.0, 0.5]


def test_standardize_uses_sample_deviation_and_zero_for_constants(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 3.0), (3.0, 3.0)], "x double, c double")
    got = standardize(df, ["x", "c"]).select("x_z", "c_z").collect()
    assert [r[0] for r in got] == pytest.approx([-1.0, 0.0, 1.0])
    assert [r[1] for r in got] == [0.0, 0.0, 0.0]
