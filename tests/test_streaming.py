"""Feed jobs: exactly-once output across a stop and restart, and dedup of repeats."""

from __future__ import annotations

import datetime
import glob
import shutil

from pyspark.sql import functions as F

from tabforge.operators.modeling import ForestSpec, fit_forest, prepare_training
from tabforge.plans import recipe
from tabforge.streaming.manifest import (
    append_new_to_parquet,
    append_to_parquet,
    clean_feed,
    learn_feed_fills,
    null_profile_by_day,
    read_feed,
    rewrite_table_each_batch,
    score_feed,
)

FEED_SCHEMA = (
    "event_id bigint, passenger_id bigint, boarded_at timestamp_ntz, received_at timestamp_ntz, pclass int, "
    "name string, sex string, age double, sibsp int, parch int, ticket string, fare double, cabin string, "
    "embarked string"
)


def _feed_rows(start, n, day):
    # Made-up feed records for the test.
    t0 = datetime.datetime(2026, 3, day, 8, 0)
    rows = []
    for i in range(start, start + n):
        rows.append(
            (i, 1000 + i, t0, t0 + datetime.timedelta(minutes=3), 1 + i % 3, f"Doe{i}, Mrs. Ann", "female" if i % 2 else None,
             None if i % 4 == 0 else 30.0, 0, 1, "T1", 10.0, None, "S")
        )
    return rows


def _drop_file(spark, rows, src, name):
    """Deliver one feed file: write it aside, then move it into the watched folder."""
    staging = src.parent / f"staging-{name}"
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(str(staging))
    src.mkdir(exist_ok=True)
    shutil.move(glob.glob(str(staging / "part-*.parquet"))[0], str(src / f"{name}.parquet"))


def _train(spark):
    # Made-up labelled passengers for the test.
    rows = [(i, i % 2, 1 + i % 3, f"Roe{i}, Mr. B", "male" if i % 2 else "female", 20.0 + i, i % 3, i % 2, "T", 5.0 + i, None, "C")
            for i in range(40)]
    return spark.createDataFrame(
        rows,
        "passenger_id bigint, survived int, pclass int, name string, sex string, age double, sibsp int, parch int, "
        "ticket string, fare double, cabin string, embarked string",
    )


def test_clean_feed_resumes_without_loss_or_repeats(spark, tmp_path):
    src = tmp_path / "feed"
    _drop_file(spark, _feed_rows(0, 20, 1), src, "part1")
    fills = learn_feed_fills(_train(spark))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def run():
        feed = read_feed(spark, str(src), spark.createDataFrame([], FEED_SCHEMA).schema, file_glob="*.parquet")
        append_to_parquet(clean_feed(feed, fills), out, ck).awaitTermination()

    run()
    first = spark.read.parquet(out).count()
    _drop_file(spark, _feed_rows(20, 15, 2), src, "part2")
    run()
    got = spark.read.parquet(out)
    assert first == 20
    assert got.count() == 35 and got.select("event_id").distinct().count() == 35
    assert got.where(F.col("age").isNull() | F.col("sex").isNull()).count() == 0


def test_null_profile_equals_batch_counts(spark, tmp_path):
    src = tmp_path / "feed"
    rows = _feed_rows(0, 12, 1) + _feed_rows(12, 8, 2)
    _drop_file(spark, rows[:10], src, "a")
    out, ck = str(tmp_path / "prof"), str(tmp_path / "ck")
    schema = spark.createDataFrame([], FEED_SCHEMA).schema

    def run():
        rewrite_table_each_batch(null_profile_by_day(read_feed(spark, str(src), schema, "*.parquet")), out, ck).awaitTermination()

    run()
    _drop_file(spark, rows[10:], src, "b")
    run()
    got = {(r["boarded_day"].day, r["column_name"]): (r["rows_seen"], r["null_count"]) for r in spark.read.parquet(out).collect()}
    assert got[(1, "age")] == (12, 3) and got[(2, "sex")] == (8, 4)


def test_score_feed_gives_one_row_per_passenger(spark, tmp_path):
    train = recipe.derive(_train(spark))
    spec = ForestSpec(["sex", "embarked", "title", "mother", "family"], ["pclass", "age", "sibsp", "parch", "fare", "family_size"],
                      "label", 1, num_trees=3, max_bins=8, max_depth=2)
    model = fit_forest(prepare_training(train, "passenger_id", 2), spec)
    fills = learn_feed_fills(_train(spark))
    src = tmp_path / "feed"
    rows = _feed_rows(0, 10, 3)
    repeats = [(100 + r[0],) + r[1:] for r in rows[:4]]
    _drop_file(spark, rows, src, "a")
    _drop_file(spark, repeats, src, "b")
    schema = spark.createDataFrame([], FEED_SCHEMA).schema
    stream = clean_feed(read_feed(spark, str(src), schema, "*.parquet", max_files_per_trigger=1), fills)
    out = str(tmp_path / "scores")
    append_new_to_parquet(score_feed(stream, model), out, str(tmp_path / "ck")).awaitTermination()
    got = spark.read.parquet(out)
    assert got.count() == 10 and got.select("passenger_id").distinct().count() == 10
    assert got.where(F.col("survived").isNull()).count() == 0

    # Made-up deliveries: one dated far ahead, then records older than all before, with repeats.
    ahead = [(200, 5000, datetime.datetime(2031, 1, 1)) + rows[0][3:]]
    late = [(300 + r[0], 2000 + r[0], datetime.datetime(2025, 1, 1)) + r[3:] for r in rows]
    for name, delivered in (("c", ahead), ("d", late + rows[:3]), ("e", late)):
        _drop_file(spark, delivered, src, name)
        append_new_to_parquet(score_feed(stream, model), out, str(tmp_path / "ck")).awaitTermination()
    got = spark.read.parquet(out)
    assert got.count() == 21 and got.select("passenger_id").distinct().count() == 21


def test_feed_may_be_a_folder_of_files(spark, small_dir, tmp_path):
    from tabforge.sources.tables import read_table
    from tabforge.streaming.jobs import stream_clean_manifest

    for name in ("passenger_train", "manifest_feed"):
        read_table(spark, small_dir, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    expected = read_table(spark, small_dir, "manifest_feed").count()
    assert stream_clean_manifest(spark, str(tmp_path)).count() == expected
