"""Two-class modeling: label indexing, the forest pipeline, tuning and scoring.

Pipeline layout (all stages fitted on training rows only)::

    TwoClassLabelIndexer -> FrequencyIndexer -> VectorAssembler
        -> MinMaxScaler -> RandomForestClassifier

The label index is explicit: ``positive`` names the class that gets index
1, so areas under the ROC curve are always measured for that class and can
never invert when it is the majority.

Cross-validation fits the feature stages once per fold and shares them
across all forest candidates of that fold (they do not depend on forest
settings).  Candidates that differ in depth alone share one growing forest:
trees grow level by level, so the shallower forest is the deeper one as it
stood some levels before.  Each candidate's exact AUC comes from a
distributed job.  Training input is
hash-partitioned, sorted and checkpointed first, so seeded forests are
reproducible and the fits survive executor loss.
"""

from __future__ import annotations

import itertools
import threading
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import MinMaxScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.operators.datasets import q
from tabforge.operators.encoding import FrequencyIndexer
from tabforge.operators.metrics import exact_auc
from tabforge.session import checkpoint_root, scratch_path

LABEL_INDEX = "label_index"
FEATURES = "features"
SCALED = "scaledFeatures"
CONCURRENT_FITS = 8  # most forests in training at once
WALKED_DEPTH = 5  # trees up to this depth are walked from the root at every level
ROWS_IN_TRAINING = 4_000_000  # each forest in training keeps its own working copy of the rows, of about 1 KB each


# ------------------------------------------------------------ label indexing


class _LabelParams(Params):
    inputCol = Param(Params._dummy(), "inputCol", "label column", TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "label index column", TypeConverters.toString)
    positive = Param(Params._dummy(), "positive", "value (as text) that gets index 1", TypeConverters.toString)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(outputCol=LABEL_INDEX)


def label_class_counts(df: DataFrame, label: str, limit: int = 20) -> tuple[list[tuple[object, int]], int]:
    """``([(class, rows), ...], null_rows)`` with at most ``limit`` classes returned."""
    counts = df.groupBy(F.col(q(label)).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    rows = counts.orderBy(F.col("v").asc_nulls_first()).limit(limit + 1).collect()
    nulls = sum(r["n"] for r in rows if r["v"] is None)
    classes = [(r["v"], r["n"]) for r in rows if r["v"] is not None]
    return classes, nulls


def require_two_classes(classes: Sequence[tuple[object, int]], label: str, shown: int = 20) -> None:
    """Raise unless there are exactly two classes; ``classes`` may be cut off after ``shown``."""
    if len(classes) != 2:
        found = [c for c, _ in classes[:shown]]
        number = f"more than {shown}, among them" if len(classes) > shown else f"{len(classes)}:"
        raise ValueError(f"label {label!r} must have exactly two classes; found {number} {found}")


class TwoClassLabelIndexer(Estimator, _LabelParams, DefaultParamsReadable, DefaultParamsWritable):
    """Map a two-class label to 0.0 / 1.0; anything but exactly two classes is an error.

    With ``positive`` that class is 1.0.  Without it classes are ranked by
    falling frequency (ties: smallest value as text), the most frequent
    getting 0.0.  NULL labels stay NULL and never form a class.
    """

    def __init__(self, inputCol: str | None = None, outputCol: str = LABEL_INDEX, positive: object = None) -> None:
        super().__init__()
        self._set(outputCol=outputCol)
        if inputCol is not None:
            self._set(inputCol=inputCol)
        if positive is not None:
            self._set(positive=str(positive).lower() if isinstance(positive, bool) else str(positive))

    def _fit(self, dataset: DataFrame) -> "TwoClassLabelModel":
        label = self.getOrDefault(self.inputCol)
        classes, _ = label_class_counts(dataset, label)
        require_two_classes(classes, label)
        as_text = [(str(v).lower() if isinstance(v, bool) else str(v), n) for v, n in classes]
        if self.isSet(self.positive):
            pos = self.getOrDefault(self.positive)
            if pos not in {v for v, _ in as_text}:
                raise ValueError(f"positive class {pos!r} not among label values {[v for v, _ in as_text]}")
            labels = [next(v for v, _ in as_text if v != pos), pos]
        else:
            labels = [v for v, _ in sorted(as_text, key=lambda p: (-p[1], p[0]))]
        dtype = dataset.schema[label].dataType.simpleString()
        model = TwoClassLabelModel(labels, dtype)
        model._set(inputCol=label, outputCol=self.getOrDefault(self.outputCol))
        if self.isSet(self.positive):
            model._set(positive=self.getOrDefault(self.positive))
        return model


class TwoClassLabelModel(Model, _LabelParams, DefaultParamsReadable, DefaultParamsWritable):
    labels = Param(Params._dummy(), "labels", "class values as text, by index", TypeConverters.toListString)
    labelType = Param(Params._dummy(), "labelType", "SQL type of the label", TypeConverters.toString)

    def __init__(self, labels: Sequence[str] = (), labelType: str = "string") -> None:
        super().__init__()
        self._set(labels=list(labels), labelType=labelType)

    def getLabels(self) -> list[str]:
        return list(self.getOrDefault(self.labels))

    def index_of(self, column: Column) -> Column:
        a, b = self.getLabels()
        text = column.cast("string")
        return F.when(text == F.lit(a), F.lit(0.0)).when(text == F.lit(b), F.lit(1.0))

    def decode(self, index: Column) -> Column:
        """Predicted index back to the label's own value and type."""
        a, b = self.getLabels()
        dtype = self.getOrDefault(self.labelType)
        return F.when(index == 0.0, F.lit(a)).when(index == 1.0, F.lit(b)).cast(dtype)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        label = self.getOrDefault(self.inputCol)
        if label not in dataset.columns:
            return dataset
        return dataset.withColumn(self.getOrDefault(self.outputCol), self.index_of(F.col(q(label))))


# ------------------------------------------------------------ forest pipeline


@dataclass
class ForestSpec:
    """What to learn: feature columns by role, the label and its positive class.

    With ``scale`` categories are split in the order of their ranks.  Without it a
    split may put any of a column's values on either side, provided that the
    column has fewer categories than the forest has bins.
    """

    categorical: list[str]
    numeric: list[str]
    label: str
    positive: object
    num_trees: int = 100
    max_bins: int = 100
    max_depth: int = 5
    seed: int = 42
    scale: bool = True
    max_categories: int = 10000
    extra_rf_params: dict = field(default_factory=dict)

    @property
    def model_input(self) -> str:
        return SCALED if self.scale else FEATURES


def feature_stages(spec: ForestSpec, max_bins: int | None = None) -> list:
    """Indexer, assembler and (optionally) min-max scaler for ``spec``'s columns.

    ``max_bins`` is the smallest number of bins of the forests that will use them.
    """
    nominal = 0 if spec.scale else (max_bins or spec.max_bins)
    idx_cols = [f"{c}_index" for c in spec.categorical]
    stages: list = []
    if spec.categorical:
        stages.append(FrequencyIndexer(spec.categorical, idx_cols, spec.max_categories, nominal))
    stages.append(VectorAssembler(inputCols=idx_cols + list(spec.numeric), outputCol=FEATURES, handleInvalid="error"))
    if spec.scale:
        stages.append(MinMaxScaler(inputCol=FEATURES, outputCol=SCALED))
    return stages


def forest(spec: ForestSpec, max_bins: int | None = None, max_depth: int | None = None) -> RandomForestClassifier:
    """The forest estimator for ``spec``.

    ``cacheNodeIds`` keeps each row's current node per tree between levels
    instead of walking every tree from the root again; it changes how the
    forest is trained, not what is learned, and halves deep fits.  The
    cache is checkpointed to the session's checkpoint folder.  Shallow trees
    are quick to walk, and go without the cache, which takes as much memory
    as the training rows.
    """
    depth = max_depth if max_depth is not None else spec.max_depth
    params = {"cacheNodeIds": depth > WALKED_DEPTH, **spec.extra_rf_params}
    return RandomForestClassifier(
        featuresCol=spec.model_input,
        labelCol=LABEL_INDEX,
        numTrees=spec.num_trees,
        maxBins=max_bins if max_bins is not None else spec.max_bins,
        maxDepth=depth,
        seed=spec.seed,
        **params,
    )


def training_partitions(df: DataFrame, rows_per_partition: int = 25000) -> int:
    """Partitions for training input: enough to hold ``rows_per_partition`` rows
    each.  The number follows from the rows alone, so a seeded forest is the same
    on every cluster."""
    return max(1, -(-df.count() // rows_per_partition))


def prepare_training(df: DataFrame, key: str, num_partitions: int | None = None, checkpoint: bool = True) -> DataFrame:
    """Fix the partitioning and row order of training rows, then cut lineage.

    Rows are spread round-robin over ``num_partitions`` (default:
    :func:`training_partitions`), so partitions stay equal even when one
    key or one group of copied rows holds a large share of the data; Spark
    sorts each input partition before distributing, so the assignment is
    the same on every run and retry.  Rows are then sorted within
    partitions by ``key`` and every other column, so seeded bagging sees the
    same rows in the same order, and the result is checkpointed to the
    session's checkpoint folder.
    """
    spark = df.sparkSession
    n = num_partitions or training_partitions(df)
    sortable = [
        F.col(q(f.name))
        for f in df.schema.fields
        if not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)) and f.dataType.typeName() != "vector"
    ]
    out = df.repartition(n).sortWithinPartitions(F.col(q(key)), *sortable)
    if checkpoint:
        checkpoint_root(spark)
        out = out.checkpoint(eager=True)
    return out


def positive_probability(col: str = "probability") -> Column:
    return vector_to_array(F.col(col))[1]


@dataclass
class FittedForest:
    """Label model, fitted feature stages and forest, applied together."""

    label_model: TwoClassLabelModel
    features: PipelineModel
    forest: object
    spec: ForestSpec

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability_positive`` (double) and ``prediction_index`` (0.0/1.0)."""
        feats = self.features.transform(df)
        scored = self.forest.transform(feats)
        return scored.withColumn("probability_positive", positive_probability()).withColumnRenamed(
            "prediction", "prediction_index"
        )

    def feature_names(self) -> list[str]:
        """Names of the feature-vector slots: indexed categories, then numbers."""
        return [f"{c}_index" for c in self.spec.categorical] + list(self.spec.numeric)

    def feature_importances(self) -> list[tuple[str, float]]:
        """``(slot name, importance)`` of the fitted forest, slots in vector order."""
        values = self.forest.featureImportances.toArray().tolist()
        return list(zip(self.feature_names(), values))

    def predict(self, df: DataFrame, keep: Sequence[str], out_col: str | None = None) -> DataFrame:
        """``keep`` columns plus the predicted label, in the label's own type."""
        out = out_col or self.spec.label
        scored = self.score(df.drop(self.spec.label) if self.spec.label in df.columns else df)
        return scored.select(*[F.col(q(c)) for c in keep], self.label_model.decode(F.col("prediction_index")).alias(out))


def fit_forest(
    train: DataFrame,
    spec: ForestSpec,
    max_bins: int | None = None,
    max_depth: int | None = None,
    label_model: TwoClassLabelModel | None = None,
) -> FittedForest:
    """Fit label indexer, feature stages and one forest on labelled ``train`` rows."""
    lm = label_model or TwoClassLabelIndexer(spec.label, LABEL_INDEX, spec.positive).fit(train)
    labelled = lm.transform(train).where(F.col(LABEL_INDEX).isNotNull())
    feats = Pipeline(stages=feature_stages(spec, max_bins)).fit(labelled)
    prepared = feats.transform(labelled).select(spec.model_input, LABEL_INDEX)
    model = forest(spec, max_bins, max_depth).fit(prepared)
    return FittedForest(lm, feats, model, spec)


# ------------------------------------------------------------ tuning


def param_grid(max_bins: Sequence[int], max_depth: Sequence[int]) -> list[tuple[int, int]]:
    """Cartesian product of forest settings, bins-major: ``[(bins, depth), ...]``."""
    return list(itertools.product(max_bins, max_depth))


def forest_nodes(spark: SparkSession, model: RandomForestClassificationModel) -> DataFrame:
    """One row per node of a fitted forest: ``treeID`` and the fields that Spark saves of a node."""
    path = scratch_path(spark, "forest")
    model.save(path)
    return spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")


def leaf_votes(nodes: dict[int, Row], depth: int) -> list[tuple[float, float]]:
    """What each leaf of a tree, from left to right, votes for either class if the tree stops at ``depth``.

    As in any fitted tree, a split whose two sides are leaves of one class counts as a leaf.
    """

    def stopped(i: int, level: int) -> tuple[float | None, list[int]]:
        """The class if node ``i`` is a leaf now, and the node that answers for each leaf below it."""
        node = nodes[i]
        if node["leftChild"] < 0:
            return node["prediction"], [i]
        left, left_nodes = stopped(node["leftChild"], level + 1)
        right, right_nodes = stopped(node["rightChild"], level + 1)
        below = left_nodes + right_nodes
        if level >= depth or (left is not None and left == right):
            return node["prediction"], [i] * len(below)
        return None, below

    stats = [nodes[i]["impurityStats"] for i in stopped(0, 0)[1]]
    return [(a / (a + b), b / (a + b)) if a + b else (0.0, 0.0) for a, b in stats]


def scores_by_depth(model: RandomForestClassificationModel, rows: DataFrame, depths: Sequence[int]) -> DataFrame:
    """``max_depth``, ``score`` and the label index of every row, for the forest stopped at each of ``depths``."""
    trees: dict[int, dict[int, Row]] = {}
    for r in forest_nodes(rows.sparkSession, model).collect():
        trees.setdefault(r["treeID"], {})[r["id"]] = r
    votes = [[np.array(leaf_votes(trees[t], depth)) for t in sorted(trees)] for depth in depths]

    @F.pandas_udf("array<double>")
    def scores(leaves: pd.Series) -> pd.Series:
        found = np.stack(leaves.to_numpy()).astype(int) if len(leaves) else np.empty((0, len(votes[0])), int)
        sums = [sum(tree[found[:, t]] for t, tree in enumerate(forest)) for forest in votes]
        return pd.Series(list(np.stack([s[:, 1] / (s[:, 0] + s[:, 1]) for s in sums], axis=1)))

    leaves = model.copy().setLeafCol("leaves").transform(rows)
    by_depth = leaves.select(F.posexplode(scores(vector_to_array("leaves"))).alias("place", "score"), LABEL_INDEX)
    return by_depth.select(F.get(F.lit(list(depths)), F.col("place")).alias("max_depth"), "score", LABEL_INDEX)


def cross_validate_forest(
    data: DataFrame,
    spec: ForestSpec,
    grid: Sequence[tuple[int, int]],
    fold_col: str = "fold",
    parallelism: int | None = None,
) -> list[dict]:
    """AUC of every ``(max_bins, max_depth)`` candidate on every fold.

    ``data`` holds labelled rows with ``fold_col``.  For each fold the label
    indexer, feature stages and forests are fitted on the other folds and
    scored on it.  For each number of bins one forest of the greatest depth is
    grown, and scored as it stood at every depth of the grid.  All fits share one
    pool of ``parallelism`` threads, fold-major, so slow fits of one fold overlap
    with the next fold instead of idling the cluster.  By default the pool gets
    smaller as the rows get more, because the forests in training share the
    cluster's memory.  A fold's feature stages are fitted once, by its first fit,
    and its cached training and validation rows are released as soon as its last
    candidate is scored, so only about two folds are cached at a time.
    Returns dicts with max_bins, max_depth, fold, n_rows, auc.
    """
    lm = TwoClassLabelIndexer(spec.label, LABEL_INDEX, spec.positive).fit(data)
    labelled = lm.transform(data).where(F.col(LABEL_INDEX).isNotNull())
    per_class = labelled.groupBy(fold_col, LABEL_INDEX).count().collect()
    fold_rows: dict = {}
    fold_classes: dict = {}
    for r in per_class:
        fold_rows[r[0]] = fold_rows.get(r[0], 0) + r[2]
        fold_classes.setdefault(r[0], set()).add(r[1])
    one_class = sorted(f for f, c in fold_classes.items() if len(c) < 2)
    if one_class:
        raise ValueError(f"folds {one_class} hold only one label class; use fewer folds or more rows")
    folds = sorted(fold_rows)
    depths: dict[int, list[int]] = {}
    for bins, depth in grid:
        depths.setdefault(bins, []).append(depth)
    if parallelism is None:
        parallelism = min(CONCURRENT_FITS, max(1, ROWS_IN_TRAINING // sum(fold_rows.values())))

    frames: dict = {}
    remaining = {f: len(depths) for f in folds}
    locks = {f: threading.Lock() for f in folds}
    done_lock = threading.Lock()

    def fold_frames(fold):
        with locks[fold]:
            if fold not in frames:
                train_f = labelled.where(F.col(fold_col) != F.lit(fold))
                valid_f = labelled.where(F.col(fold_col) == F.lit(fold))
                lm_f = TwoClassLabelIndexer(spec.label, LABEL_INDEX, spec.positive).fit(train_f)
                feats = Pipeline(stages=feature_stages(spec, min(bins for bins, _ in grid))).fit(train_f)
                tr = feats.transform(lm_f.transform(train_f)).select(spec.model_input, LABEL_INDEX).persist()
                va = feats.transform(lm_f.transform(valid_f)).select(spec.model_input, LABEL_INDEX).persist()
                frames[fold] = (tr, va)
            return frames[fold]

    def run(task):
        fold, bins = task
        tr, va = fold_frames(fold)
        try:
            model = forest(spec, bins, max(depths[bins])).fit(tr)
            scored = scores_by_depth(model, va, depths[bins])
            areas = exact_auc(scored, "score", F.col(LABEL_INDEX) == 1.0, ["max_depth"]).collect()
        finally:
            with done_lock:
                remaining[fold] -= 1
                last = remaining[fold] == 0
            if last:
                tr.unpersist()
                va.unpersist()
        return {(fold, bins, r["max_depth"]): r["auc"] for r in areas}

    found: dict = {}
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        for areas in pool.map(run, [(fold, bins) for fold in folds for bins in depths]):
            found.update(areas)
    return [
        {"max_bins": b, "max_depth": d, "fold": int(f), "n_rows": int(fold_rows[f]), "auc": found[f, b, d]}
        for f in folds
        for b, d in grid
    ]


def summarize_cv(fold_metrics: Sequence[dict]) -> list[dict]:
    """Mean AUC per candidate, in grid order."""
    order: list[tuple[int, int]] = []
    sums: dict[tuple[int, int], list[float]] = {}
    for m in fold_metrics:
        key = (m["max_bins"], m["max_depth"])
        if key not in sums:
            order.append(key)
            sums[key] = []
        sums[key].append(m["auc"])
    return [{"max_bins": b, "max_depth": d, "mean_auc": sum(sums[(b, d)]) / len(sums[(b, d)])} for b, d in order]


def best_candidate(summary: Sequence[dict]) -> dict:
    """Highest mean AUC; ties to the smaller max_bins, then the smaller max_depth."""
    return min(summary, key=lambda r: (-r["mean_auc"], r["max_bins"], r["max_depth"]))
