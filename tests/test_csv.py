"""CSV reading, writing and the train/test folder loader (each case in its own folder)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from tabforge.operators.datasets import schema_differences, tag_origin, union_train_test

TRAIN_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("y", T.IntegerType()),
        T.StructField("cls", T.IntegerType()),
        T.StructField("name", T.StringType()),
    ]
)


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_union_and_schema_checks(spark):
    train = spark.createDataFrame([(1, 1, "a")], "id int, y int, name string")
    test = spark.createDataFrame([("b", 2)], "name string, id int")
    stacked = union_train_test(train, test, "y", 0)
    assert [tuple(r) for r in stacked.collect()] == [(1, 1, "a", "train"), (2, 0, "b", "test")]
    diffs = {r["column_name"]: r["status"] for r in schema_differences(spark, train, test).collect()}
    assert diffs == {"id": "same", "y": "train_only", "name": "same"}
    with pytest.raises(ValueError, match="mark"):
        tag_origin(spark.createDataFrame([(1, "x")], "id int, Mark string"), "train")
