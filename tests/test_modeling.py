"""Label handling, exact and binned ROC area, forests and tuning on small built data."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tabforge.operators import modeling
from tabforge.operators.datasets import assign_folds
from tabforge.operators.modeling import (
    LABEL_INDEX,
    ForestSpec,
    TwoClassLabelIndexer,
    best_candidate,
    cross_validate_forest,
    fit_forest,
    forest,
    param_grid,
    prepare_training,
    scores_by_depth,
    summarize_cv,
)


def brute_auc(pairs):
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_label_indexer_requires_two_classes(spark):
    one = spark.createDataFrame([(1,), (1,), (None,)], "y int")
    three = spark.createDataFrame([(0,), (1,), (2,)], "y int")
    for df in (one, three):
        with pytest.raises(ValueError, match="exactly two classes"):
            TwoClassLabelIndexer("y").fit(df)


def test_label_indexer_positive_and_decode(spark):
    df = spark.createDataFrame([("yes",), ("yes",), ("no",), (None,)], "y string")
    m = TwoClassLabelIndexer("y", positive="no").fit(df)
    assert m.getLabels() == ["yes", "no"]
    got = m.transform(df).select("label_index", m.decode(F.col("label_index"))).collect()
    assert [tuple(r) for r in got] == [(0.0, "yes"), (0.0, "yes"), (1.0, "no"), (None, None)]


def _majority_rows(spark, text_label=False):
    rows = []
    for x in range(100):
        y = 1 if x >= 20 else 0
        rows.append((x, float(x), "c" if x % 3 else "d", ("yes" if y else "no") if text_label else y))
    ltype = "string" if text_label else "int"
    return spark.createDataFrame(rows, f"id bigint, x double, cat string, target {ltype}")


def test_text_label_predictions_keep_label_values(spark):
    df = _majority_rows(spark, text_label=True)
    spec = ForestSpec(["cat"], ["x"], "target", "yes", num_trees=5, max_bins=16, max_depth=3)
    model = fit_forest(prepare_training(df, "id", 2), spec)
    unseen = spark.createDataFrame([(1000, 3.0, "zzz"), (1001, 90.0, None)], "id bigint, x double, cat string")
    got = {r["id"]: r["target"] for r in model.predict(unseen, keep=["id"]).collect()}
    assert got == {1000: "no", 1001: "yes"}


def test_seeded_forest_is_reproducible(spark):
    df = _majority_rows(spark)
    spec = ForestSpec(["cat"], ["x"], "target", 1, num_trees=5, max_bins=16, max_depth=3, seed=3)
    a = fit_forest(prepare_training(df, "id", 3), spec).score(df).select("id", "probability_positive")
    b = fit_forest(prepare_training(df, "id", 3), spec).score(df).select("id", "probability_positive")
    assert sorted(a.collect()) == sorted(b.collect())


def test_cross_validation_reports_every_fold(spark):
    rows = [(x, float(x % 10), "c" if x % 3 else "d", 1 if x % 10 >= 3 else 0) for x in range(100)]
    df = assign_folds(spark.createDataFrame(rows, "id bigint, x double, cat string, target int"), "id", 3)
    spec = ForestSpec(["cat"], ["x"], "target", 1, num_trees=3)
    grid = param_grid([8, 16], [2, 3])
    metrics = cross_validate_forest(prepare_training(df, "id", 2), spec, grid, "fold", parallelism=2)
    assert len(metrics) == 12
    per_fold = {}
    for m in metrics:
        per_fold.setdefault(m["fold"], set()).add(m["n_rows"])
    assert all(len(v) == 1 for v in per_fold.values())
    assert sum(next(iter(v)) for v in per_fold.values()) == 100
    summary = summarize_cv(metrics)
    best = best_candidate(summary)
    assert best["mean_auc"] == max(s["mean_auc"] for s in summary)


def test_forest_stopped_at_a_depth_scores_like_one_fitted_to_it(spark):
    rng = random.Random(5)
    rows = [(i, rng.random(), rng.random(), rng.choice("abc")) for i in range(1500)]
    rows = [(i, x, z, c, int(x * z + (c == "a") * 0.3 + rng.random() * 0.4 > 0.6)) for i, x, z, c in rows]
    df = prepare_training(spark.createDataFrame(rows, "id bigint, x double, z double, cat string, target int"), "id", 3)
    spec = ForestSpec(["cat"], ["x", "z"], "target", 1, num_trees=20, max_bins=16)
    deep = fit_forest(df, spec, max_depth=7)
    data = deep.features.transform(deep.label_model.transform(df)).select(spec.model_input, LABEL_INDEX)
    got = scores_by_depth(deep.forest, data, [2, 4, 7]).collect()
    for depth in (2, 4, 7):
        alone = fit_forest(df, spec, max_depth=depth).score(df).select("probability_positive").collect()
        assert sorted(r["score"] for r in got if r["max_depth"] == depth) == sorted(r[0] for r in alone)


def test_only_deep_forests_keep_the_node_of_every_row(spark):
    spec = ForestSpec([], ["x"], "target", 1)
    assert not forest(spec).getCacheNodeIds()
    assert forest(spec, max_depth=8).getCacheNodeIds()


def test_cross_validation_grows_one_forest_per_fold_and_bins(spark, monkeypatch):
    rows = [(x, float(x % 10), 1 if x % 10 >= 3 else 0, x // 10 % 2) for x in range(100)]
    df = spark.createDataFrame(rows, "id bigint, x double, target int, fold int")
    fitted = []
    monkeypatch.setattr(modeling, "forest", lambda spec, *size: fitted.append(size) or forest(spec, *size))
    metrics = cross_validate_forest(df, ForestSpec([], ["x"], "target", 1, num_trees=2), param_grid([4, 8], [1, 3, 2]))
    assert sorted(fitted) == [(4, 3), (4, 3), (8, 3), (8, 3)]
    assert [(m["fold"], m["max_bins"], m["max_depth"]) for m in metrics] == [
        (f, b, d) for f in (0, 1) for b in (4, 8) for d in (1, 3, 2)
    ]


def test_cross_validation_rejects_single_class_fold(spark):
    rows = [(x, float(x), 1 if x >= 20 else 0, 0 if x < 50 else 1) for x in range(100)]
    df = spark.createDataFrame(rows, "id bigint, x double, target int, fold int")
    spec = ForestSpec([], ["x"], "target", 1, num_trees=2)
    with pytest.raises(ValueError, match="only one label class"):
        cross_validate_forest(df, spec, param_grid([8], [2]), "fold")


def test_estimators_round_trip_through_save_and_load(spark, tmp_path):
    from pyspark.ml import Pipeline, PipelineModel

    from tabforge.operators.cleaning import MixedImputer, SparseColumnDropper
    from tabforge.operators.encoding import FrequencyIndexer

    df = spark.createDataFrame([(1, "a", None), (2, None, 1.0), (None, "a", 3.0), (4, "b", None)], "i int, s string, d double")
    pipe = Pipeline(stages=[SparseColumnDropper(0.6), MixedImputer(), FrequencyIndexer(["s"], ["s_index"]),
                            TwoClassLabelIndexer("s", "s_label")])
    model = pipe.fit(df)
    model.write().overwrite().save(str(tmp_path / "m"))
    loaded = PipelineModel.load(str(tmp_path / "m"))
    assert sorted(map(tuple, loaded.transform(df).collect())) == sorted(map(tuple, model.transform(df).collect()))


def test_feature_importances_name_every_slot(spark):
    df = _majority_rows(spark)
    spec = ForestSpec(["cat"], ["x"], "target", 1, num_trees=5, max_bins=16, max_depth=3)
    model = fit_forest(prepare_training(df, "id", 2), spec)
    imp = dict(model.feature_importances())
    assert set(imp) == {"cat_index", "x"} and imp["x"] > imp["cat_index"]
    assert sum(imp.values()) == pytest.approx(1.0)
