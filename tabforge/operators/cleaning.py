"""Cleaning estimators: drop sparse columns and fill NULLs by column type.

Both are ``pyspark.ml`` Estimator/Model pairs.  Fitting learns a small
state with aggregates (column names to drop, one fill value per column);
applying it is a single lazy projection, so the models can be fitted on a
training half and applied to a test half or a stream, or placed inside a
``Pipeline``.  State lives in ``Param``s, so ``copy()`` and save/load work.

Fitting cost does not grow in jobs with the number of columns:

* :class:`SparseColumnDropper` - one aggregate pass for every NULL count.
* :class:`MixedImputer` - one pass for all NULL counts and means, one
  two-level frequency aggregate for the modes of text columns with NULLs.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from decimal import Decimal

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.operators.datasets import q
from tabforge.operators.profile import (
    CATEGORICAL,
    NUMERIC,
    column_role,
    is_floating,
    null_shares,
    top_values,
)


class _SparseParams(Params):
    threshold = Param(
        Params._dummy(), "threshold", "drop a column whose NULL share is strictly above this", TypeConverters.toFloat
    )
    exempt = Param(Params._dummy(), "exempt", "columns never dropped", TypeConverters.toListString)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(threshold=0.05, exempt=[])


class SparseColumnDropper(Estimator, _SparseParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learn which columns are mostly NULL; the model drops exactly those.

    A share equal to the threshold is kept and an empty table drops nothing.
    """

    def __init__(self, threshold: float = 0.05, exempt: Sequence[str] = ()) -> None:
        super().__init__()
        self._set(threshold=float(threshold), exempt=list(exempt))

    def _fit(self, dataset: DataFrame) -> "SparseColumnDropperModel":
        thresh = self.getOrDefault(self.threshold)
        exempt = set(self.getOrDefault(self.exempt))
        candidates = [c for c in dataset.columns if c not in exempt]
        drop: list[str] = []
        if candidates:
            shares = {r["column_name"]: r["null_share"] for r in null_shares(dataset, candidates).collect()}
            drop = [c for c in candidates if shares[c] > thresh]
        model = SparseColumnDropperModel(drop)
        model._set(threshold=thresh, exempt=list(exempt))
        return model


class SparseColumnDropperModel(Model, _SparseParams, DefaultParamsReadable, DefaultParamsWritable):
    dropCols = Param(Params._dummy(), "dropCols", "columns to drop", TypeConverters.toListString)

    def __init__(self, dropCols: Sequence[str] = ()) -> None:
        super().__init__()
        self._setDefault(dropCols=[])
        self._set(dropCols=list(dropCols))

    def getDropCols(self) -> list[str]:
        return list(self.getOrDefault(self.dropCols))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        drop = [c for c in self.getDropCols() if c in dataset.columns]
        return dataset.drop(*drop)


def drop_sparse_columns(df: DataFrame, threshold: float = 0.05, exempt: Sequence[str] = ()) -> DataFrame:
    """Fit and apply :class:`SparseColumnDropper` on the same table."""
    return SparseColumnDropper(threshold, exempt).fit(df).transform(df)


# ---------------------------------------------------------------- imputation


class _ImputerParams(Params):
    inputCols = Param(
        Params._dummy(), "inputCols", "columns to impute (empty: every column)", TypeConverters.toListString
    )
    exclude = Param(Params._dummy(), "exclude", "columns never imputed", TypeConverters.toListString)
    nanAsMissing = Param(
        Params._dummy(), "nanAsMissing", "treat NaN in floating columns as missing", TypeConverters.toBoolean
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(inputCols=[], exclude=[], nanAsMissing=True)

    def _columns(self, schema: T.StructType) -> list[T.StructField]:
        wanted = self.getOrDefault(self.inputCols)
        exclude = set(self.getOrDefault(self.exclude))
        names = set(wanted) if wanted else None
        return [f for f in schema.fields if (names is None or f.name in names) and f.name not in exclude]


def _json_value(v: object) -> object:
    if isinstance(v, Decimal):
        return str(v)
    return v


def learn_fill_values(
    df: DataFrame, fields: Sequence[T.StructField], nan_as_missing: bool = True
) -> dict[str, dict]:
    """Fill value per column: mean for numbers, most frequent value for text/boolean.

    Means skip NULL (and NaN when ``nan_as_missing``) and are learned for
    every numeric column, so later data with NULLs where the fitted rows had
    none is still filled.  Modes skip NULL, break ties by the smallest value
    in binary order (``false`` before ``true`` for booleans) and are likewise
    learned for every text and boolean column.  Columns whose statistic
    is undefined (all NULL) get no entry and are left unchanged.  Two Spark
    jobs in total: all means in one pass, then all modes.
    """
    numeric = [f for f in fields if column_role(f.dataType) == NUMERIC]
    text = [f for f in fields if column_role(f.dataType) == CATEGORICAL]
    fills: dict[str, dict] = {}
    if not numeric and not text:
        return fills
    aggs = []
    for i, f in enumerate(numeric):
        c = F.col(q(f.name))
        if is_floating(f.dataType) and nan_as_missing:
            c = F.when(~F.isnan(c), c)
        aggs.append(F.avg(c).alias(f"m{i}"))
    row = df.agg(*aggs).first() if aggs else None
    for i, f in enumerate(numeric):
        v = row[f"m{i}"]
        if v is not None:
            fills[f.name] = {"kind": "mean", "value": _json_value(v)}
    if text:
        for r in top_values(df, [f.name for f in text]).collect():
            if r["top_value"] is not None:
                fills[r["column_name"]] = {"kind": "mode", "value": r["top_value"]}
    return fills


def fill_expression(field: T.StructField, fill: dict, nan_as_missing: bool = True) -> Column:
    """Column expression replacing NULL (and NaN) of ``field`` by its fill value.

    Numeric means are cast to the column's type, which truncates toward zero
    for integer columns; present values are never changed.
    """
    c = F.col(q(field.name))
    dt = field.dataType
    if fill["kind"] == "mean":
        value = F.lit(str(fill["value"])).cast("decimal(38,18)") if isinstance(dt, T.DecimalType) else F.lit(
            float(fill["value"])
        )
        typed = value.cast(dt)
        if is_floating(dt) and nan_as_missing:
            return F.when(c.isNull() | F.isnan(c), typed).otherwise(c).alias(field.name)
        return F.coalesce(c, typed).alias(field.name)
    if isinstance(dt, T.BooleanType):
        return F.coalesce(c, F.lit(fill["value"] == "true")).alias(field.name)
    return F.coalesce(c, F.lit(fill["value"]).cast(dt)).alias(field.name)


class MixedImputer(Estimator, _ImputerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fill NULLs by type: numeric columns by their mean, text and booleans by their mode.

    Dates, timestamps and nested types pass through unchanged.
    """

    def __init__(
        self, inputCols: Sequence[str] = (), exclude: Sequence[str] = (), nanAsMissing: bool = True
    ) -> None:
        super().__init__()
        self._set(inputCols=list(inputCols), exclude=list(exclude), nanAsMissing=nanAsMissing)

    def _fit(self, dataset: DataFrame) -> "MixedImputerModel":
        fields = self._columns(dataset.schema)
        fills = learn_fill_values(dataset, fields, self.getOrDefault(self.nanAsMissing))
        model = MixedImputerModel(fills)
        model._set(
            inputCols=self.getOrDefault(self.inputCols),
            exclude=self.getOrDefault(self.exclude),
            nanAsMissing=self.getOrDefault(self.nanAsMissing),
        )
        return model


class MixedImputerModel(Model, _ImputerParams, DefaultParamsReadable, DefaultParamsWritable):
    fillValues = Param(Params._dummy(), "fillValues", "JSON map column -> fill value", TypeConverters.toString)

    def __init__(self, fills: dict | None = None) -> None:
        super().__init__()
        self._setDefault(fillValues="{}")
        if fills is not None:
            self._set(fillValues=json.dumps(fills))

    def fill_values(self) -> dict[str, dict]:
        return json.loads(self.getOrDefault(self.fillValues))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fills = self.fill_values()
        nan = self.getOrDefault(self.nanAsMissing)
        exprs = {
            f.name: fill_expression(f, fills[f.name], nan)
            for f in self._columns(dataset.schema)
            if f.name in fills
        }
        return dataset.withColumns(exprs) if exprs else dataset


def impute(
    df: DataFrame, columns: Sequence[str] = (), exclude: Sequence[str] = (), nan_as_missing: bool = True
) -> DataFrame:
    """Fit :class:`MixedImputer` on ``df`` and apply it to ``df``."""
    return MixedImputer(columns, exclude, nan_as_missing).fit(df).transform(df)
