"""Structured Streaming over a feed of passenger records.

Three jobs share one pattern: a file stream source, stateless cleaning with
fill values learned once from the labelled table (a projection of literals,
so it streams as is), and an exactly-once sink whose progress lives in a
checkpoint folder, so a stopped job resumes without losing or repeating
rows.

* :func:`clean_feed` - cleaned and derived records, appended to Parquet.
* :func:`score_feed` with :func:`append_new_to_parquet` - one prediction per
  passenger; repeated deliveries are found in what is already written, so
  records count however late they arrive.
* :func:`null_profile_by_day` - running NULL counts per boarding day and
  column, a small complete-mode aggregate rewritten on every batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tabforge.operators.cleaning import MixedImputer, MixedImputerModel
from tabforge.operators.datasets import q
from tabforge.operators.modeling import FittedForest
from tabforge.plans import recipe

EVENT_TIME = "boarded_at"
ARRIVAL_TIME = "received_at"
DAY = "boarded_day"
FILL_COLUMNS = ("age", "fare", "sibsp", "parch", "sex", "embarked")
PROFILED_COLUMNS = ("pclass", "name", "sex", "age", "sibsp", "parch", "ticket", "fare", "cabin", "embarked")
CLEAN_OUTPUT = (
    "event_id", "passenger_id", "boarded_at", "received_at", "pclass", "sex", "age", "sibsp", "parch",
    "fare", "embarked", "title", "mother", "family_size", "family",
)


def read_feed(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``source_dir`` (optionally only those matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def learn_feed_fills(train: DataFrame, columns: Sequence[str] = FILL_COLUMNS) -> MixedImputerModel:
    """Fill values (means, truncated for ints; modes for text) learned once from ``train``."""
    return MixedImputer(list(columns)).fit(train)


def clean_feed(feed: DataFrame, fills: MixedImputerModel) -> DataFrame:
    """Fill NULLs with fixed values and derive title, mother, family size and family."""
    derived = recipe.derive(fills.transform(feed))
    return derived.select(*[F.col(q(c)) for c in CLEAN_OUTPUT])


def score_feed(feed_clean: DataFrame, model: FittedForest) -> DataFrame:
    """A prediction for every delivery: ``(passenger_id, boarded_at, survived)``."""
    return model.predict(feed_clean, keep=[recipe.ID, EVENT_TIME], out_col=recipe.LABEL)


def late_records(feed: DataFrame, limit_seconds: float) -> DataFrame:
    """Every delivery received more than ``limit_seconds`` after boarding, with ``delay_seconds``.

    Each record is judged by itself, without a watermark, so none is lost however late it is.
    """
    waited = (F.col(ARRIVAL_TIME) - F.col(EVENT_TIME)).cast("interval second").cast("decimal(18,6)")
    return feed.select("event_id", recipe.ID, EVENT_TIME, ARRIVAL_TIME, waited.cast("double").alias("delay_seconds")).where(
        waited > F.lit(limit_seconds).cast("decimal(18,6)")
    )


def null_profile_by_day(feed: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS) -> DataFrame:
    """Running ``(boarded_day, column_name, rows_seen, null_count, null_share)``."""
    flags = feed.select(
        F.to_date(F.col(EVENT_TIME)).alias("boarded_day"),
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(q(c)).isNull().alias("is_null")) for c in columns])),
    )
    agg = flags.groupBy("boarded_day", "column_name").agg(
        F.count(F.lit(1)).alias("rows_seen"), F.count_if(F.col("is_null")).alias("null_count")
    )
    return agg.select(
        "boarded_day", "column_name", "rows_seen", "null_count",
        (F.col("null_count") / F.col("rows_seen")).alias("null_share"),
    )


def append_to_parquet(stream: DataFrame, output_path: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Exactly-once append of ``stream`` to Parquet files under ``output_path``."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(output_path)


def append_new_to_parquet(
    stream: DataFrame, output_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Append one row per passenger and event time to Parquet files, by boarding day.

    Each batch leaves out what its boarding days already hold.  That also makes a
    batch that is replayed after a crash add only the rows still missing.
    """
    key = [recipe.ID, EVENT_TIME]
    day = F.to_date(F.col(EVENT_TIME)).alias(DAY)
    nothing = stream.sparkSession.createDataFrame([], stream.select("*", day).schema)
    nothing.write.mode("append").partitionBy(DAY).parquet(output_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        days = [r[0] for r in batch.select(day).distinct().collect()]
        same_days = F.col(DAY).isNull() | F.col(DAY).isin([d for d in days if d is not None])
        written = batch.sparkSession.read.schema(nothing.schema).parquet(output_path).where(same_days)
        written = written.select(*(F.col(c).alias(f"written_{c}") for c in key))
        repeated = [F.col(c).eqNullSafe(F.col(f"written_{c}")) for c in key]
        new = batch.dropDuplicates(key).join(written, repeated, "left_anti").select("*", day)
        new.write.mode("append").partitionBy(DAY).parquet(output_path)

    writer = stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def rewrite_table_each_batch(
    stream: DataFrame, output_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Keep ``output_path`` equal to the full (small) aggregate after every batch.

    The aggregate state lives in the checkpoint; each batch overwrites the
    table with the complete result, so a replayed batch writes the same rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_path)

    writer = stream.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_path).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
