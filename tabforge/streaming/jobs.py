"""Feed jobs over a data folder: each starts a stream, runs it over every file
available now, and returns the sink table it wrote.

Output and checkpoint folders default to fresh paths under the session's
checkpoint folder; pass fixed ones to resume a stopped job.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.plans import recipe
from tabforge.plans.passenger_models import passenger_spec
from tabforge.operators.modeling import FittedForest, fit_forest, prepare_training
from tabforge.operators.saved_models import load_model, save_model
from tabforge.session import scratch_path
from tabforge.sources.tables import read_table, table_path
from tabforge.streaming.manifest import (
    EVENT_TIME,
    append_new_to_parquet,
    append_to_parquet,
    clean_feed,
    late_records,
    learn_feed_fills,
    null_profile_by_day,
    read_feed,
    rewrite_table_each_batch,
    score_feed,
)


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed as a stream, whether its table is one file or a folder of files."""
    schema = read_table(spark, data_dir, recipe.FEED_TABLE).schema
    path = table_path(data_dir, recipe.FEED_TABLE)
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory():
        return read_feed(spark, path, schema, file_glob="*.parquet")
    return read_feed(spark, data_dir, schema, file_glob=f"{recipe.FEED_TABLE}.parquet")


def _paths(spark: SparkSession, name: str, output_path: str | None, checkpoint_path: str | None) -> tuple[str, str]:
    return output_path or scratch_path(spark, name), checkpoint_path or scratch_path(spark, f"{name}-checkpoint")


def stream_clean_manifest(
    spark: SparkSession, data_dir: str, output_path: str | None = None, checkpoint_path: str | None = None
) -> DataFrame:
    """Cleaned, feature-derived feed records, one per delivery, appended exactly once."""
    fills = learn_feed_fills(read_table(spark, data_dir, recipe.TRAIN_TABLE))
    out, ck = _paths(spark, "feed-clean", output_path, checkpoint_path)
    append_to_parquet(clean_feed(_feed(spark, data_dir), fills), out, ck).awaitTermination()
    return spark.read.parquet(out)


def _fit_scorer(train: DataFrame) -> tuple[PipelineModel, FittedForest]:
    cleaning = recipe.cleaning_model(train, keep=(recipe.ID, recipe.LABEL))
    derived = recipe.derive(cleaning.transform(train))
    labelled = derived.where(F.col(recipe.MODEL_LABEL).isNotNull())
    return cleaning, fit_forest(prepare_training(labelled, recipe.ID), passenger_spec(derived))


def stream_score_manifest(
    spark: SparkSession, data_dir: str, output_path: str | None = None, checkpoint_path: str | None = None
) -> DataFrame:
    """Survival prediction per streamed passenger from a model fitted beforehand.

    The model is the untuned forest chain with cleaning learned from the
    labelled table alone; each record is cleaned with those fixed values.  Both are
    saved beside the checkpoint, and a job that starts again uses the saved ones,
    even if the labelled table has changed.
    """
    out, ck = _paths(spark, "feed-scores", output_path, checkpoint_path)
    model_folder = f"{ck.rstrip('/')}-model"
    if load_model(spark, model_folder) is None:
        save_model(spark, model_folder, *_fit_scorer(read_table(spark, data_dir, recipe.TRAIN_TABLE)))
    cleaning, model = load_model(spark, model_folder)
    feed = recipe.derive(cleaning.transform(_feed(spark, data_dir)))
    append_new_to_parquet(score_feed(feed, model), out, ck).awaitTermination()
    return spark.read.parquet(out).select(recipe.ID, EVENT_TIME, recipe.LABEL)


def stream_score_manifest_late_report(
    spark: SparkSession,
    data_dir: str,
    limit_seconds: float = 3600,
    output_path: str | None = None,
    checkpoint_path: str | None = None,
) -> DataFrame:
    """Deliveries that arrived more than ``limit_seconds`` after boarding, with their delay."""
    out, ck = _paths(spark, "feed-late", output_path, checkpoint_path)
    append_to_parquet(late_records(_feed(spark, data_dir), limit_seconds), out, ck).awaitTermination()
    return spark.read.parquet(out)


def stream_null_profile_daily(
    spark: SparkSession, data_dir: str, output_path: str | None = None, checkpoint_path: str | None = None
) -> DataFrame:
    """Running NULL counts per boarding day and column over the feed."""
    out, ck = _paths(spark, "feed-null-profile", output_path, checkpoint_path)
    rewrite_table_each_batch(null_profile_by_day(_feed(spark, data_dir)), out, ck).awaitTermination()
    return spark.read.parquet(out)
