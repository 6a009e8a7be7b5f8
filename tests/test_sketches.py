"""Heavy hitters from bounded summaries, checked against exact counts."""

from __future__ import annotations

import random
from collections import Counter

from tabforge.operators.sketches import heavy_hitters


def test_heavy_hitters_guarantees(spark):
    rng = random.Random(11)
    values = ["HOT"] * 3000 + ["warm"] * 150 + ["mild"] * 60 + [f"v{rng.randint(0, 5000)}" for _ in range(6000)]
    values += [None] * 500
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "t string").repartition(5)
    n = len(values)
    exact = Counter(v for v in values if v is not None)
    got = {r["value"]: r["approx_count"] for r in heavy_hitters(df, ["t"], min_share=0.01, max_error=0.002).collect()}
    for v, c in exact.items():
        if c >= 0.01 * n:
            assert v in got
        if c < 0.005 * n:
            assert v not in got
    for v, c in got.items():
        assert exact[v] - 0.002 * n <= c <= exact[v]
    assert None not in got


def test_passenger_sketches_meet_their_error_bounds(spark, odd_dir):
    from pyspark.sql import functions as F

    from tabforge.plans import passengers

    train = spark.read.parquet(f"{odd_dir}/passenger_train.parquet")
    exact = train.agg(*[F.countDistinct(c).alias(c) for c in train.columns]).first().asDict()
    approx = {r["column_name"]: r["approx_distinct"] for r in passengers.approx_distinct_per_column(spark, odd_dir).collect()}
    for c, n in exact.items():
        if n <= 20:
            assert approx[c] == n, c
        else:
            assert abs(approx[c] - n) <= 0.1 * n, c

    n_rows = train.count()
    got = {(r["column_name"], r["value"]): r["approx_count"] for r in passengers.approx_top_values(spark, odd_dir).collect()}
    for c in ["name", "ticket", "cabin"]:
        counts = {r[0]: r[1] for r in train.where(F.col(c).isNotNull()).groupBy(c).count().collect()}
        for v, k in counts.items():
            if k >= 0.01 * n_rows:
                assert (c, v) in got
                assert abs(got[(c, v)] - k) <= 0.005 * n_rows
            if k < 0.005 * n_rows:
                assert (c, v) not in got
    assert ("ticket", "BLOCK 7700") in got
