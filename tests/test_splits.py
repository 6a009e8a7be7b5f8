"""Random and key-hash splits are complete, disjoint and reproducible."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tabforge.operators.datasets import random_part, split_by_key_hash, split_by_tag, split_random, union_train_test


def test_random_part_share_and_repeatability(spark):
    df = spark.range(20000).repartition(4, "id")
    a = df.select("id", random_part(0.7, 5).alias("p"))
    share = a.where(F.col("p") == "train").count() / 20000
    assert abs(share - 0.7) <= 4 * math.sqrt(0.21 / 20000)
    assert sorted(a.collect()) == sorted(df.select("id", random_part(0.7, 5).alias("p")).collect())


def test_split_random_bounds(spark):
    df = spark.range(100)
    with pytest.raises(ValueError):
        split_random(df, 1.5)
    train, test = split_random(df, 1.0)
    assert train.count() == 100 and test.count() == 0
    a, b = split_random(df, 0.5, seed=1)
    ids_a, ids_b = {r[0] for r in a.collect()}, {r[0] for r in b.collect()}
    assert not ids_a & ids_b and len(ids_a | ids_b) == 100


def test_key_hash_split_keeps_copies_together(spark):
    df = spark.createDataFrame([(i % 50,) for i in range(200)], "k bigint")
    a, b = split_by_key_hash(df, "k")
    assert a.count() + b.count() == 200
    assert not {r[0] for r in a.collect()} & {r[0] for r in b.collect()}


def test_split_by_tag_drops_tag(spark):
    train = spark.createDataFrame([(1, 1)], "id int, y int")
    test = spark.createDataFrame([(2,)], "id int")
    a, b = split_by_tag(union_train_test(train, test, "y"))
    assert a.columns == ["id", "y"] and [tuple(r) for r in b.collect()] == [(2, None)]


def test_stacking_widens_types_and_refuses_those_without_a_common_form(spark):
    import pytest

    from tabforge.operators.datasets import union_train_test

    train = spark.createDataFrame([(1, 30)], "id long, age int")
    stacked = union_train_test(train, spark.createDataFrame([(2, 0.42)], "id long, age double"), None)
    assert sorted(r.age for r in stacked.collect()) == [0.42, 30.0]
    with pytest.raises(ValueError, match="age"):
        union_train_test(train, spark.createDataFrame([(2, True)], "id long, age boolean"), None)


def test_stacking_changes_no_value(spark):
    from decimal import Decimal

    import pytest

    from tabforge.operators.datasets import union_train_test

    def stacked(a, a_type, b, b_type):
        halves = (spark.createDataFrame([(v,)], f"v {t}") for v, t in ((a, a_type), (b, b_type)))
        return [r.v for r in union_train_test(*halves, None).orderBy("mark").collect()]  # test comes first

    assert stacked(16777217, "int", 0.5, "float") == [0.5, 16777217.0]
    assert stacked(0.5, "float", 16777217, "int") == [16777217.0, 0.5]
    assert stacked(Decimal("1.25"), "decimal(10,2)", Decimal("2.0001"), "decimal(12,4)") == [Decimal("2.0001"), Decimal("1.25")]
    assert stacked(2**53 + 1, "long", Decimal("0.5"), "decimal(3,1)") == [Decimal("0.5"), Decimal(2**53 + 1)]
    for a, b in ((2**53 + 1, 0.5), (0.5, 2**53 + 1)):
        with pytest.raises(ValueError, match="v"):
            stacked(a, "long" if isinstance(a, int) else "double", b, "long" if isinstance(b, int) else "double")
