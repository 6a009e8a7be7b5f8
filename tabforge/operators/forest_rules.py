"""A fitted forest as a table of readable rules.

Auditors can read it, and systems without Spark can score with it: follow each
tree from node 0 to a leaf and average the leaves' probabilities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators.encoding import FrequencyIndexerModel
from tabforge.operators.modeling import FittedForest, forest_nodes


def _slots(spark: SparkSession, model: FittedForest) -> DataFrame:
    """One row per slot of the feature vector: its column and, for categories, their values by index."""
    labels = {}
    for stage in model.features.stages:
        if isinstance(stage, FrequencyIndexerModel):
            labels = stage.labels()
    columns = [*model.spec.categorical, *model.spec.numeric]
    rows = [(i, c, name, labels.get(c)) for i, (c, name) in enumerate(zip(columns, model.feature_names()))]
    return spark.createDataFrame(rows, "slot int, column string, slot_name string, labels array<string>")


def forest_rules(spark: SparkSession, model: FittedForest) -> DataFrame:
    """One row per ``tree`` and ``node`` of an unscaled forest.

    Numbers up to ``threshold`` go to ``left_node``, others to ``right_node``.
    Texts in ``left_values`` go left, others right; a NULL among them stands for
    NULL and for values unknown at training.  ``probability`` is the positive
    class's share of the training rows at the node.  A column with more
    categories than bins is split by its rank and named ``<column>_index``.
    """
    if model.spec.scale:
        raise ValueError("thresholds of a forest on scaled features are not in the features' own units")
    nodes = forest_nodes(spark, model.forest).select("*", "split.*")
    inner, nominal = F.col("leftChild") >= 0, F.col("numCategories") >= 0
    split = F.col("leftCategoriesOrThreshold")
    return nodes.join(F.broadcast(_slots(spark, model)), F.col("featureIndex") == F.col("slot"), "left").select(
        F.col("treeID").alias("tree"),
        F.col("id").alias("node"),
        F.when(inner, F.when(nominal, F.col("column")).otherwise(F.col("slot_name"))).alias("feature"),
        F.when(inner & ~nominal, F.get(split, F.lit(0))).alias("threshold"),
        F.when(inner & nominal, F.transform(split, lambda c: F.get("labels", c.cast("int")))).alias("left_values"),
        F.when(inner, F.col("leftChild")).alias("left_node"),
        F.when(inner, F.col("rightChild")).alias("right_node"),
        (F.col("impurityStats")[1] / (F.col("impurityStats")[0] + F.col("impurityStats")[1])).alias("probability"),
    )
