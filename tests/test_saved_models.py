"""Saved models score as before they were saved, and forests read as rules give the forest's own scores."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tabforge.operators.modeling import ForestSpec, fit_forest, prepare_training
from tabforge.operators.forest_rules import forest_rules
from tabforge.operators.saved_models import load_model, save_model
from tabforge.plans import recipe
from tabforge.sources.tables import read_table
from tabforge.streaming import jobs


def _mixed_categories(spark):
    """Categories equally frequent, so ranks follow the alphabet; every other one is positive."""
    rows = [(i, "abcdefgh"[i % 8], float(i % 5), i % 8 % 2) for i in range(800)]
    return spark.createDataFrame(rows, "id bigint, cat string, x double, target int")


def test_columns_with_more_categories_than_bins_are_split_by_rank(spark):
    df = spark.range(300).select("id", F.concat(F.lit("v"), F.col("id") % 40).alias("cat"), (F.col("id") % 2).cast("int").alias("target"))
    model = fit_forest(prepare_training(df, "id", 2), ForestSpec(["cat"], [], "target", 1, num_trees=2, max_bins=8, scale=False))
    found = forest_rules(spark, model).where("feature IS NOT NULL").collect()
    assert found and all(r.feature == "cat_index" and r.threshold is not None and r.left_values is None for r in found)


def test_rules_give_the_probabilities_of_the_forest(spark):
    df = _mixed_categories(spark).withColumn("target", F.when(F.col("x") > 3, 1 - F.col("target")).otherwise(F.col("target")))
    spec = ForestSpec(["cat"], ["x"], "target", 1, num_trees=7, max_bins=16, max_depth=3, scale=False)
    model = fit_forest(prepare_training(df, "id", 2), spec)
    rules = {(r.tree, r.node): r for r in forest_rules(spark, model).collect()}
    assert {t for t, _ in rules} == set(range(7))
    children = [(t, c) for (t, _), r in rules.items() if r.feature for c in (r.left_node, r.right_node)]
    assert sorted(children) == sorted(k for k in rules if k[1] != 0)

    def leaf(tree, row):
        rule = rules[tree, 0]
        while rule.feature:
            value = row[rule.feature]
            if rule.left_values is not None:
                left = (value if value in "abcdefgh" else None) in rule.left_values if value else None in rule.left_values
            else:
                left = value <= rule.threshold
            rule = rules[tree, rule.left_node if left else rule.right_node]
        return rule.probability

    odd = spark.createDataFrame([(9001, None, 1.0), (9002, "unseen", 4.0)], "id bigint, cat string, x double")
    for row in model.score(df.limit(50).drop("target").unionByName(odd)).collect():
        assert row.probability_positive == pytest.approx(sum(leaf(t, row) for t in range(7)) / 7)


def test_rules_need_unscaled_features(spark):
    model = fit_forest(_mixed_categories(spark), ForestSpec(["cat"], ["x"], "target", 1, num_trees=1))
    with pytest.raises(ValueError, match="scaled"):
        forest_rules(spark, model)


def test_saved_model_scores_alike(spark, small_dir, tmp_path):
    folder = str(tmp_path / "models")
    assert load_model(spark, folder) is None
    train = read_table(spark, small_dir, "passenger_train")
    cleaning = recipe.cleaning_model(train, keep=("passenger_id", "survived"))
    derived = recipe.derive(cleaning.transform(train)).where("label IS NOT NULL")
    categorical, numeric = recipe.feature_roles(derived)
    # With so few categories looked up without a join, some columns keep their ranks in a table.
    spec = ForestSpec(categorical, numeric, "label", 1, num_trees=5, max_categories=3)
    model = fit_forest(prepare_training(derived, "passenger_id", 2), spec)
    save_model(spark, folder, cleaning, model)
    (tmp_path / "models" / "cut-off" / "forest").mkdir(parents=True)
    again, loaded = load_model(spark, folder)
    assert loaded.spec == spec
    assert "models" in loaded.features.stages[0].getOrDefault("ranksPath")

    def scores(clean, fitted):
        rows = recipe.derive(clean.transform(read_table(spark, small_dir, "passenger_test")))
        return sorted(fitted.score(rows).select("passenger_id", "probability_positive").collect())

    assert scores(again, loaded) == scores(cleaning, model)


def test_resumed_stream_keeps_its_model(spark, small_dir, tmp_path):
    """Between two runs the labelled table gains many wrong labels; the second run must still predict as the first."""
    feed = read_table(spark, small_dir, "manifest_feed").dropDuplicates(["passenger_id"])
    train = read_table(spark, small_dir, "passenger_train")
    expected = {r.passenger_id: r.survived for r in jobs.stream_score_manifest(spark, small_dir).collect()}
    labelled, arriving = str(tmp_path / "passenger_train.parquet"), str(tmp_path / "manifest_feed.parquet")
    wrong = train.withColumn("survived", 1 - F.col("survived"))
    for half, new_labels in ((0, [train]), (1, [wrong, wrong, wrong])):
        for rows in new_labels:
            rows.write.mode("append").parquet(labelled)
        feed.where(F.col("passenger_id") % 2 == half).write.mode("append").parquet(arriving)
        found = jobs.stream_score_manifest(spark, str(tmp_path), str(tmp_path / "scores"), str(tmp_path / "checkpoint"))
    assert {r.passenger_id: r.survived for r in found.collect()} == expected


@pytest.mark.parametrize("limit", [0, 3600, 90000.5])
def test_late_records_equal_the_selection_over_the_table(spark, odd_dir, limit):
    rows = read_table(spark, odd_dir, "manifest_feed").collect()
    expected = {r.event_id: (r.received_at - r.boarded_at).total_seconds() for r in rows}
    found = jobs.stream_score_manifest_late_report(spark, odd_dir, limit).collect()
    assert sorted((r.event_id, r.delay_seconds) for r in found) == sorted((k, v) for k, v in expected.items() if v > limit)
