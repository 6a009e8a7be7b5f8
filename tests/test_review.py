"""Record admission, companions, drift, lasting codes and score groups against plain computations."""

from __future__ import annotations

import collections
import math

import pytest
from pyspark.sql import functions as F

from tabforge.operators.ordering import with_positions, with_running_sums
from tabforge.plans import passenger_review
from tabforge.sources.tables import read_table


def test_positions_and_running_sums_follow_the_order(spark):
    df = spark.range(1000).select(((F.col("id") * 7919) % 1000).alias("v"), (F.col("id") % 3).alias("g"), F.lit(2).alias("n")).repartition(7)
    placed = with_positions(df, F.desc("v")).collect()
    assert all(r.position == 999 - r.v for r in placed)
    sums = with_running_sums(df, "g", ["v"], ["n"], slice_rows=50).collect()
    for g in range(3):
        own = sorted((r.v, r.n) for r in sums if r.g == g)
        assert [n for _, n in own] == [2 * (i + 1) for i in range(len(own))]
    assert with_positions(df.limit(0), "v").count() == 0


def test_records_are_admitted_once_and_again(spark):
    nan = float("nan")
    rows = [(1, 1, nan), (1, 1, nan), (2, 0, 1.0), (2, 0, None), (3, None, 1.0), (4, 1, None), (4, 1, None), (5, 0, 2.0)]
    judged = passenger_review.judge_records(spark.createDataFrame(rows, "passenger_id long, survived int, age double"))
    found = sorted((r.passenger_id, r.copies, str(r.reason)) for r in judged.collect())
    assert found == [(1, 2, "None"), (2, 1, "conflict"), (2, 1, "conflict"), (3, 1, "no_label"), (4, 2, "None"), (5, 1, "None")]
    again = passenger_review.judge_records(judged.where("reason IS NULL").drop("copies", "reason"))
    assert again.where("reason IS NOT NULL").count() == 0 and again.count() == 3


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_admission_and_companions(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    train = read_table(spark, path, "passenger_train")
    admitted = passenger_review.admit_training_rows(spark, path)
    assert admitted.agg(F.sum("copies")).first()[0] == train.count()
    ids = [r[0] for r in admitted.where("reason IS NULL").select("passenger_id").collect()]
    assert len(ids) == len(set(ids))

    rows = {("train", r.passenger_id, r.ticket, r.survived) for r in train.collect()}
    rows |= {("test", r.passenger_id, r.ticket, None) for r in read_table(spark, path, "passenger_test").collect()}
    on_ticket = collections.defaultdict(set)
    for _, who, ticket, survived in rows:
        on_ticket[ticket].add((who, survived))
    expected = {}
    for half, who, ticket, _ in rows:
        others = {(o, s) for o, s in on_ticket[ticket] if o != who}
        labels = [s for _, s in others if s is not None]
        rate = sum(s == 1 for s in labels) / len(labels) if labels else None
        expected[half, who, ticket] = (len({o for o, _ in others}), len(labels), rate)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in passenger_review.ticket_party_survival(spark, path).collect()}
    assert found == expected


def test_drift_equals_a_plain_computation_and_keeps_its_laws(spark):
    nan = float("nan")
    a = [("x", 1.0), ("x", None), (None, 3.0), ("y", nan)]
    b = [("x", 2.0), ("z", 3.0), (None, nan), ("z", None), ("x ", None), ("x", 9.0)]
    frames = [spark.createDataFrame(rows, "c string, v double") for rows in (a, b)]
    columns = {"c": F.col("c")}, {"v": F.col("v")}

    def measured(base, batch):
        return {r.column_name: (round(r.distance, 12), r.unseen_rows) for r in passenger_review.distribution_distances(base, {"b": batch}, *columns).collect()}

    place = lambda v: -math.inf if v is None else (math.inf if v != v else v)
    up_to = lambda rows, v: sum(place(x) <= v for _, x in rows) / len(rows)
    largest = max(abs(up_to(a, place(v)) - up_to(b, place(v))) for _, v in a + b)
    shares = lambda rows: {k: n / len(rows) for k, n in collections.Counter(c for c, _ in rows).items()}
    half = sum(abs(shares(a).get(k, 0) - shares(b).get(k, 0)) for k in {*shares(a), *shares(b)}) / 2
    found = measured(*frames)
    assert found == {"c": (round(half, 12), 3), "v": (round(largest, 12), None)}
    swapped = measured(*reversed(frames))
    assert {c: d for c, (d, _) in swapped.items()} == {c: d for c, (d, _) in found.items()}
    assert measured(frames[0], frames[1].unionAll(frames[1]))["v"] == found["v"]
    assert all(d == 0 for d, _ in measured(frames[0], frames[0]).values())


def test_codes_have_no_gaps_and_never_change(spark):
    first = spark.createDataFrame([("b",), ("b",), ("a",), ("c",), (None,)], "v string")
    second = spark.createDataFrame([("z",), ("y",), ("y",), ("b",)], "v string")
    codes = passenger_review.extend_codes(None, first, ("v",), "one")
    both = passenger_review.extend_codes(codes, second, ("v",), "two")
    assert {r.value: (r.code, r.first_seen) for r in both.collect()} == {
        "b": (0, "one"), "a": (1, "one"), "c": (2, "one"), "y": (3, "two"), "z": (4, "two"),
    }
