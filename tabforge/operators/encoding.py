"""Feature encoding: category indexing, one-hot arrays, scaling helpers.

:class:`FrequencyIndexer` ranks each category by descending row count,
ties by ascending value in binary (code point) order, and reserves index
``k`` (the number of known categories) for NULL and unseen values, so
scoring never drops or fails on a row.  One estimator fit covers every
column: a single two-level frequency aggregate and a distributed sort.
Columns with up to ``maxCategories`` values are applied as a native map
lookup inside codegen; the ranks of larger ones stay in a table and are
joined by value.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators.datasets import q
from tabforge.operators.ordering import with_positions
from tabforge.operators.profile import value_frequencies
from tabforge.session import scratch_path


class _IndexerParams(Params):
    inputCols = Param(Params._dummy(), "inputCols", "category columns", TypeConverters.toListString)
    outputCols = Param(Params._dummy(), "outputCols", "index columns", TypeConverters.toListString)
    maxCategories = Param(
        Params._dummy(), "maxCategories", "most categories of a column to look up without a join", TypeConverters.toInt
    )
    nominalUpTo = Param(
        Params._dummy(), "nominalUpTo", "most index values of a column that trees may split into any two sets", TypeConverters.toInt
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(inputCols=[], outputCols=[], maxCategories=10000, nominalUpTo=0)

    def _outputs(self) -> list[str]:
        outs = self.getOrDefault(self.outputCols)
        ins = self.getOrDefault(self.inputCols)
        return list(outs) if outs else [f"{c}_index" for c in ins]


def category_ranks(frequencies: DataFrame) -> DataFrame:
    """``column_name``, ``value`` and 0-based ``rank`` of every category, most frequent first.

    ``frequencies`` has one row per ``column_name`` and ``value`` with its count
    ``n``.  Ties go to the smallest value.  The ranks come from a distributed sort,
    so their number has no limit.
    """
    placed = with_positions(frequencies, "column_name", F.desc("n"), "value", name="rank")
    first = placed.groupBy(F.col("column_name").alias("of")).agg(F.min("rank").alias("first"))
    return placed.join(F.broadcast(first), F.col("column_name") == F.col("of")).select(
        "column_name", "value", (F.col("rank") - F.col("first")).alias("rank")
    )


def index_expression(column: Column, labels: Sequence[str]) -> Column:
    """Rank of ``column`` (as text) in ``labels``; NULL and unknown give ``len(labels)``."""
    k = float(len(labels))
    if not labels:
        return F.lit(k)
    lookup = F.create_map(*[x for i, v in enumerate(labels) for x in (F.lit(v), F.lit(float(i)))])
    return F.coalesce(F.try_element_at(lookup, column.cast("string")), F.lit(k))


class FrequencyIndexer(Estimator, _IndexerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Index several category columns at once by falling frequency.

    Indexes with at most ``nominalUpTo`` different values are marked as nominal, so
    that tree models split them into any two sets of values.  Others count as numbers.
    """

    def __init__(
        self,
        inputCols: Sequence[str] = (),
        outputCols: Sequence[str] = (),
        maxCategories: int = 10000,
        nominalUpTo: int = 0,
    ) -> None:
        super().__init__()
        self._set(
            inputCols=list(inputCols), outputCols=list(outputCols), maxCategories=maxCategories, nominalUpTo=nominalUpTo
        )

    def _fit(self, dataset: DataFrame) -> "FrequencyIndexerModel":
        cols, limit = list(self.getOrDefault(self.inputCols)), self.getOrDefault(self.maxCategories)
        labels: dict[str, list[str]] = {c: [] for c in cols}
        large: dict[str, int] = {}
        path = ""
        if cols:
            known = value_frequencies(dataset, cols).where(F.col("value").isNotNull()).select("column_name", "value", "n")
            known = known.persist()
            sizes = {r[0]: r[1] for r in known.groupBy("column_name").count().collect()}
            large = {c: k for c, k in sizes.items() if k > limit}
            in_table = F.col("column_name").isin(list(large)) if large else F.lit(False)
            for r in sorted(known.where(~in_table).collect(), key=lambda r: (-r["n"], r["value"])):
                labels[r["column_name"]].append(r["value"])
            if large:
                path = scratch_path(dataset.sparkSession, "category-ranks")
                category_ranks(known.where(in_table)).write.partitionBy("column_name").parquet(path)
            known.unpersist()
        model = FrequencyIndexerModel(labels, large, path)
        model._set(
            inputCols=cols, outputCols=self._outputs(), maxCategories=limit, nominalUpTo=self.getOrDefault(self.nominalUpTo)
        )
        return model


class FrequencyIndexerModel(Model, _IndexerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Indexes by a look-up inside the projection, or for columns with very many categories by a join."""

    labelsJson = Param(Params._dummy(), "labelsJson", "JSON map column -> ordered labels", TypeConverters.toString)
    largeJson = Param(Params._dummy(), "largeJson", "JSON map column -> categories in the table", TypeConverters.toString)
    ranksPath = Param(Params._dummy(), "ranksPath", "table with the ranks of those columns", TypeConverters.toString)

    def __init__(self, labels: dict[str, list[str]] | None = None, large: dict[str, int] | None = None, path: str = "") -> None:
        super().__init__()
        self._setDefault(labelsJson="{}", largeJson="{}", ranksPath="")
        if labels is not None:
            self._set(labelsJson=json.dumps(labels), largeJson=json.dumps(large or {}), ranksPath=path)

    def labels(self) -> dict[str, list[str]]:
        return json.loads(self.getOrDefault(self.labelsJson))

    def category_count(self, column: str) -> int:
        """Number of known categories ``k``; index ``k`` stands for NULL/unseen."""
        return json.loads(self.getOrDefault(self.largeJson)).get(column) or len(self.labels()[column])

    def copy_ranks(self, spark: SparkSession, path: str) -> None:
        """Copy the table of ranks, if there is one, to ``path`` and use it from there."""
        if self.getOrDefault(self.ranksPath):
            spark.read.parquet(self.getOrDefault(self.ranksPath)).write.partitionBy("column_name").parquet(path)
            self._set(ranksPath=path)

    def _marked(self, column: str, index: str) -> Column:
        """The index, with its number of values if it is nominal."""
        values = self.category_count(column) + 1
        if values > self.getOrDefault(self.nominalUpTo):
            return F.col(q(index))
        return F.col(q(index)).alias(index, metadata={"ml_attr": {"type": "nominal", "name": index, "num_vals": values}})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        labels, large = self.labels(), json.loads(self.getOrDefault(self.largeJson))
        out = dataset
        for column, index in zip(self.getOrDefault(self.inputCols), self._outputs()):
            if column not in large:
                out = out.withColumn(index, index_expression(F.col(q(column)), labels[column]))
                continue
            ranks = dataset.sparkSession.read.parquet(self.getOrDefault(self.ranksPath))
            ranks = ranks.where(F.col("column_name") == column).select(
                F.col("value").alias("_known"), F.col("rank").cast("double").alias("_rank")
            )
            found = out.join(ranks, F.col(q(column)).cast("string") == F.col("_known"), "left")
            out = found.withColumn(index, F.coalesce("_rank", F.lit(float(large[column])))).drop("_known", "_rank")
        nominal = self.getOrDefault(self.nominalUpTo) > 0
        marks = {i: self._marked(c, i) for c, i in zip(self.getOrDefault(self.inputCols), self._outputs()) if nominal}
        return out.select(*[marks.get(c, F.col(q(c))) for c in out.columns]) if marks else out


def one_hot(index: Column, k: int) -> Column:
    """0/1 array of length ``k``: index ``i < k`` sets slot ``i``; index ``k`` gives all zeros."""
    if k <= 0:
        return F.array().cast("array<double>")
    return F.transform(
        F.sequence(F.lit(0), F.lit(k - 1)), lambda i: F.when(i.cast("double") == index, F.lit(1.0)).otherwise(F.lit(0.0))
    )


def features_array(columns: Sequence[str]) -> Column:
    """Pack columns into an array of doubles, in the given order."""
    return F.array(*[F.col(q(c)).cast("double") for c in columns])


def standardize(df: DataFrame, columns: Sequence[str], suffix: str = "_z") -> DataFrame:
    """Add ``(x - mean) / sd`` columns using the sample standard deviation.

    One aggregate pass learns every mean and deviation; a column whose
    deviation is 0 (or undefined) gives 0.
    """
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.avg(F.col(q(c))).alias(f"m{i}"), F.stddev_samp(F.col(q(c))).alias(f"s{i}")]
    stats = df.agg(*aggs).first()
    exprs = {}
    for i, c in enumerate(columns):
        mean, sd = stats[f"m{i}"], stats[f"s{i}"]
        x = F.col(q(c)).cast("double")
        if sd is None or sd == 0 or mean is None:
            exprs[c + suffix] = F.when(x.isNotNull(), F.lit(0.0))
        else:
            exprs[c + suffix] = (x - F.lit(float(mean))) / F.lit(float(sd))
    return df.withColumns(exprs)


def slot_min_max(df: DataFrame, array_col: str, size: int) -> tuple[list[float], list[float]]:
    """Per-slot minimum and maximum of a fixed-length array column, in one pass."""
    aggs = []
    for i in range(size):
        aggs += [F.min(F.col(array_col)[i]).alias(f"lo{i}"), F.max(F.col(array_col)[i]).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    return [row[f"lo{i}"] for i in range(size)], [row[f"hi{i}"] for i in range(size)]


__all__ = [
    "FrequencyIndexer",
    "FrequencyIndexerModel",
    "category_ranks",
    "features_array",
    "index_expression",
    "one_hot",
    "slot_min_max",
    "standardize",
]
