"""Fitted models on shared storage, so that a job that starts again scores with the same one.

A model is saved into a new folder below the given one, its description last.
A save that was cut off therefore has no description and is never loaded.
"""

from __future__ import annotations

import dataclasses
import json
import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import SparkSession

from tabforge.operators.encoding import FrequencyIndexerModel
from tabforge.operators.modeling import FittedForest, ForestSpec, TwoClassLabelModel


def save_model(spark: SparkSession, folder: str, cleaning: PipelineModel, model: FittedForest) -> None:
    """Save cleaning values, categories, feature ranges, label classes and the forest."""
    path = f"{folder}/{uuid.uuid4().hex}"
    for stage in model.features.stages:
        if isinstance(stage, FrequencyIndexerModel):
            stage.copy_ranks(spark, f"{path}/ranks")
    cleaning.save(f"{path}/cleaning")
    model.label_model.save(f"{path}/label")
    model.features.save(f"{path}/features")
    model.forest.save(f"{path}/forest")
    description = json.dumps(dataclasses.asdict(model.spec))
    spark.createDataFrame([(description,)], "value string").coalesce(1).write.text(f"{path}/spec")


def load_model(spark: SparkSession, folder: str) -> tuple[PipelineModel, FittedForest] | None:
    """The cleaning and the model saved in ``folder``, or None if it holds no complete one."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/spec/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    if not found:
        return None
    path = min(f.getPath().getParent().getParent().toString() for f in found)
    spec = ForestSpec(**json.loads(spark.read.text(f"{path}/spec").first()[0]))
    model = FittedForest(
        TwoClassLabelModel.load(f"{path}/label"),
        PipelineModel.load(f"{path}/features"),
        RandomForestClassificationModel.load(f"{path}/forest"),
        spec,
    )
    return PipelineModel.load(f"{path}/cleaning"), model
