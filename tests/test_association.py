"""Column associations against plain computations with pandas and numpy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabforge.operators.association import column_associations


def _strength(x: pd.Series, y: pd.Series, categories: set[str]) -> tuple[int, float | None]:
    known = x.notna() & y.notna()
    a, b = x[known], y[known]
    if a.nunique() < 2 or b.nunique() < 2:
        return len(a), None
    if x.name in categories and y.name in categories:
        seen = pd.crosstab(a, b).to_numpy()
        expected = np.outer(seen.sum(1), seen.sum(0)) / len(a)
        return len(a), np.sqrt(((seen - expected) ** 2 / expected).sum() / (len(a) * (min(seen.shape) - 1)))
    if x.name not in categories and y.name not in categories:
        return len(a), abs(np.corrcoef(a, b)[0, 1])
    group, number = (a, b) if x.name in categories else (b, a)
    means = number.groupby(group).transform("mean")
    return len(a), np.sqrt(((means - number.mean()) ** 2).sum() / ((number - number.mean()) ** 2).sum())


def test_constant_missing_and_perfectly_related_columns(spark):
    nan = float("nan")
    rows = [(i, 1e9 + i, "even" if i % 2 == 0 else "odd", i % 2 == 0, 7.0, "x", nan if i < 9 else 1.0, None) for i in range(10)]
    df = spark.createDataFrame(rows, "i int, far double, s string, b boolean, c double, k string, lone double, void string")
    found = {(r.column_a, r.column_b): (r.n, r.strength) for r in column_associations(df).collect()}
    assert len(found) == 28
    assert found["i", "far"] == (10, pytest.approx(1.0)) and found["s", "b"] == (10, pytest.approx(1.0))
    for pair in (("i", "c"), ("s", "k"), ("c", "k")):
        assert found[pair] == (10, None)
    assert found["i", "lone"] == (1, None) and found["i", "void"] == (0, None) and found["s", "void"] == (0, None)
    twice = {(r.column_a, r.column_b): r.strength for r in column_associations(df.union(df)).collect()}
    assert twice["far", "s"] == pytest.approx(found["far", "s"][1])
    empty = column_associations(df.where(F.lit(False))).collect()
    assert len(empty) == 28 and all(r.n == 0 and r.strength is None for r in empty)
    assert column_associations(df.select("i")).count() == 0
