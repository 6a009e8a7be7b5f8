"""Missing-value profiling, sparse-column dropping and imputation on edge rows."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tabforge.operators import profile
from tabforge.operators.cleaning import MixedImputer, SparseColumnDropper, drop_sparse_columns, impute

F2_SCHEMA = "id int, i int, d double, s string, tie string, sparse string, empty double"
F2_ROWS = [
    (1, 1, 1.0, "x", "b", None, None),
    (2, 2, float("nan"), "x", "a", None, None),
    (3, None, None, "y", None, None, None),
    (4, 2, 4.0, None, None, "z", None),
]


@pytest.fixture
def f2(spark):
    return spark.createDataFrame(F2_ROWS, F2_SCHEMA)


def test_null_counts_one_row_per_column(f2):
    got = {r["column_name"]: r["null_count"] for r in profile.null_counts(f2).collect()}
    assert got == {"id": 0, "i": 1, "d": 1, "s": 1, "tie": 2, "sparse": 3, "empty": 4}


def test_sparse_rule_keeps_share_equal_to_threshold(f2):
    model = SparseColumnDropper(0.5).fit(f2)
    assert model.getDropCols() == ["sparse", "empty"]
    assert SparseColumnDropper(0.5, exempt=["sparse"]).fit(f2).getDropCols() == ["empty"]


def test_sparse_rule_on_empty_table_drops_nothing(spark):
    empty = spark.createDataFrame([], "a int, b string")
    assert drop_sparse_columns(empty, 0.0).columns == ["a", "b"]


def test_imputer_fill_values(f2):
    model = MixedImputer(exclude=["id"]).fit(f2)
    fills = {k: v["value"] for k, v in model.fill_values().items()}
    assert fills["i"] == pytest.approx(5 / 3)
    assert fills["d"] == pytest.approx(2.5)
    assert fills["s"] == "x"
    assert fills["tie"] == "a"
    assert fills["sparse"] == "z"
    assert "empty" not in fills
    rows = sorted(model.transform(f2).collect(), key=lambda r: r["id"])
    assert [r["i"] for r in rows] == [1, 2, 1, 2]
    assert [r["d"] for r in rows] == [1.0, 2.5, 2.5, 4.0]
    assert [r["tie"] for r in rows] == ["b", "a", "a", "a"]
    assert all(r["empty"] is None for r in rows)


def test_imputation_is_idempotent_and_keeps_present_values(f2):
    once = impute(f2, exclude=["id"])
    twice = impute(once, exclude=["id"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    orig = {r["id"]: r for r in f2.collect()}
    for r in once.collect():
        for c in ["i", "s", "tie", "sparse"]:
            if orig[r["id"]][c] is not None:
                assert r[c] == orig[r["id"]][c]


def test_imputer_decimal_boolean_and_dotted_names(spark):
    df = spark.createDataFrame(
        [(Decimal("1.00"), True, 1.0), (Decimal("2.00"), None, None), (None, False, 3.0), (Decimal("4.00"), False, None)],
        "amount decimal(12,2), flag boolean, `a.b` double",
    )
    out = impute(df).collect()
    assert [r["amount"] for r in out] == [Decimal("1.00"), Decimal("2.00"), Decimal("2.33"), Decimal("4.00")]
    assert [r["flag"] for r in out] == [True, False, False, False]
    assert [r["a.b"] for r in out] == [1.0, 2.0, 3.0, 2.0]


def test_boolean_mode_tie_prefers_false(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "flag boolean")
    assert [r[0] for r in impute(df).collect()] == [True, False, False]


def test_top_values_and_all_null_column(spark):
    df = spark.createDataFrame([("b", None), ("a", None), ("b", None), ("a", None)], "v string, w string")
    got = {r["column_name"]: (r["top_value"], r["n"]) for r in profile.top_values(df, ["v", "w"]).collect()}
    assert got == {"v": ("a", 2), "w": (None, 0)}


def test_most_frequent_values_returns_ties_and_null_group(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,), (None,), ("a",), ("b",)], "v string")
    got = sorted(profile.most_frequent_values(df, "v").collect(), key=lambda r: str(r["value"]))
    assert [(r["value"], r["n"]) for r in got] == [(None, 2), ("a", 2), ("b", 2)]


def test_column_profile_counts_nan_once(spark):
    df = spark.createDataFrame([(1.0, "x"), (float("nan"), "y"), (float("nan"), None), (None, "y")], "d double, s string")
    got = {r["column_name"]: r for r in profile.column_profile(df).collect()}
    assert got["d"]["nan_count"] == 2 and got["d"]["null_count"] == 1
    assert got["d"]["distinct_count"] == 2
    assert got["d"]["mean"] == 1.0
    assert got["s"]["mode"] == "y" and got["s"]["role"] == "categorical"
    assert math.isclose(got["s"]["distinct_count"], 2)


def test_profile_jobs_do_not_grow_with_width(spark):
    wide = spark.range(10).select(*[F.when(F.col("id") % (k + 2) == 0, None).otherwise(F.col("id")).alias(f"c{k}") for k in range(40)])
    plan = profile.null_counts(wide)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") <= 1


def test_text_without_nulls_still_gets_a_fill_value(spark):
    fitted = MixedImputer().fit(spark.createDataFrame([("a",), ("a",), ("b",)], "port string"))
    filled = fitted.transform(spark.createDataFrame([(None,), ("c",)], "port string"))
    assert [r.port for r in filled.collect()] == ["a", "c"]
