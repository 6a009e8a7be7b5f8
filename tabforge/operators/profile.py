"""Column profiling: roles, NULL counts, frequencies, modes and distinct counts.

Design rules that keep these cheap at any scale:

* Per-column statistics for *all* columns come from one aggregate pass
  (one Spark job), never one job per column.
* Frequencies use a two-level aggregate over an unpivoted ``(column, value)``
  stream: ``groupBy(column, value)`` with map-side partial aggregation, so a
  hot value that holds a third of the rows is collapsed before the shuffle,
  then a per-column reduction over distinct values.
* The unpivot is a ``Generate`` (``inline``) inside the scan stage; no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.operators.datasets import q

CATEGORICAL = "categorical"
NUMERIC = "numeric"
OTHER = "other"


def column_role(data_type: T.DataType) -> str:
    """'categorical' for text and boolean, 'numeric' for numbers, else 'other'."""
    if isinstance(data_type, (T.StringType, T.VarcharType, T.CharType, T.BooleanType)):
        return CATEGORICAL
    if isinstance(data_type, T.NumericType):
        return NUMERIC
    return OTHER


def is_floating(data_type: T.DataType) -> bool:
    return isinstance(data_type, (T.DoubleType, T.FloatType))


def column_roles(schema: T.StructType, exclude: Sequence[str] = ()) -> list[dict]:
    """Role of every column in schema order, skipping ``exclude``."""
    rows = []
    for f in schema.fields:
        if f.name in exclude:
            continue
        rows.append(
            {
                "column_name": f.name,
                "data_type": f.dataType.simpleString(),
                "role": column_role(f.dataType),
                "position": len(rows),
            }
        )
    return rows


ROLES_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType(), False),
        T.StructField("data_type", T.StringType(), False),
        T.StructField("role", T.StringType(), False),
        T.StructField("position", T.IntegerType(), False),
    ]
)


def column_roles_frame(spark: SparkSession, df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """:func:`column_roles` as a DataFrame; reads only the schema."""
    return spark.createDataFrame(column_roles(df.schema, exclude), ROLES_SCHEMA)


def split_roles(schema: T.StructType, exclude: Sequence[str] = ()) -> tuple[list[str], list[str]]:
    """(categorical columns, numeric columns) in schema order."""
    cat, num = [], []
    for f in schema.fields:
        if f.name in exclude:
            continue
        role = column_role(f.dataType)
        if role == CATEGORICAL:
            cat.append(f.name)
        elif role == NUMERIC:
            num.append(f.name)
    return cat, num


def _stack(agg_row: DataFrame, entries: Sequence[dict[str, Column]]) -> DataFrame:
    """Turn one wide aggregate row into one row per entry (a narrow ``inline``)."""
    return agg_row.select(F.inline(F.array(*[F.struct(*[v.alias(k) for k, v in e.items()]) for e in entries])))


def null_counts(df: DataFrame, columns: Sequence[str] | None = None, with_rows: bool = False) -> DataFrame:
    """NULL count of every column in one pass: ``(column_name, null_count[, rows])``.

    NaN, empty and blank text are values, not NULL.
    """
    cols = list(columns) if columns is not None else df.columns
    aggs = [F.count_if(F.col(q(c)).isNull()).alias(f"n{i}") for i, c in enumerate(cols)]
    aggs.append(F.count(F.lit(1)).alias("rows"))
    row = df.agg(*aggs)
    entries = []
    for i, c in enumerate(cols):
        e = {"column_name": F.lit(c), "null_count": F.col(f"n{i}")}
        if with_rows:
            e["rows"] = F.col("rows")
        entries.append(e)
    return _stack(row, entries)


def null_shares(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, rows, null_count, null_share)``; share is 0 for an empty table."""
    out = null_counts(df, columns, with_rows=True)
    share = F.when(F.col("rows") > 0, F.col("null_count") / F.col("rows")).otherwise(F.lit(0.0))
    return out.select("column_name", "rows", "null_count", share.alias("null_share"))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per value of ``column``, the NULL group included: ``(value, n)``."""
    return df.groupBy(F.col(q(column)).alias("value")).agg(F.count(F.lit(1)).alias("n"))


def most_frequent_values(df: DataFrame, column: str) -> DataFrame:
    """Every value (NULL group included) whose count equals the largest count.

    The maximum is a one-row aggregate, broadcast into an equi-join; Spark
    reuses the counts' shuffle for both sides.
    """
    counts = value_counts(df, column)
    top = counts.agg(F.max("n").alias("max_n"))
    return counts.join(F.broadcast(top), F.col("n") == F.col("max_n")).select("value", "n")


def unpivot_as_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value)`` with every value cast to text (booleans 'true'/'false')."""
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col(q(c)).cast("string").alias("value")) for c in columns
    ]
    return df.select(F.inline(F.array(*structs)))


def value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value, n)`` for every distinct value of each column, NULL included."""
    return unpivot_as_text(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def _best_value(freq_n: Column, value: Column) -> Column:
    """Most frequent non-NULL value; ties go to the smallest value in binary order."""
    return F.min(F.when(value.isNotNull(), F.struct((-freq_n).alias("neg_n"), value.alias("value"))))


def top_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: the most frequent non-NULL value (as text) and its count.

    A column with only NULLs gives ``top_value`` NULL and ``n`` 0.
    """
    freq = value_frequencies(df, columns)
    best = freq.groupBy("column_name").agg(_best_value(F.col("n"), F.col("value")).alias("best"))
    return best.select(
        "column_name",
        F.col("best.value").alias("top_value"),
        F.coalesce(-F.col("best.neg_n"), F.lit(0)).cast("bigint").alias("n"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Profile every column: role, rows, NULL and NaN counts, distinct count, mean, mode.

    Two jobs' worth of work whatever the width: one aggregate pass for
    counts and means, one two-level frequency aggregate for distinct counts
    and modes.  ``distinct_count`` counts NaN as one value; ``mean`` skips
    NULL and NaN (decimals included); ``mode`` is given for text and boolean
    columns only.
    """
    fields = list(df.schema.fields)
    aggs = [F.count(F.lit(1)).alias("rows")]
    entries = []
    for i, f in enumerate(fields):
        c = F.col(q(f.name))
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        role = column_role(f.dataType)
        if is_floating(f.dataType):
            aggs.append(F.count_if(F.isnan(c)).alias(f"nan{i}"))
            aggs.append(F.avg(F.when(~F.isnan(c), c)).alias(f"m{i}"))
        elif role == NUMERIC:
            aggs.append(F.lit(0).cast("bigint").alias(f"nan{i}"))
            aggs.append(F.avg(c).cast("double").alias(f"m{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"nan{i}"))
            aggs.append(F.lit(None).cast("double").alias(f"m{i}"))
        entries.append(
            {
                "column_name": F.lit(f.name),
                "role": F.lit(role),
                "rows": F.col("rows"),
                "null_count": F.col(f"n{i}"),
                "nan_count": F.col(f"nan{i}"),
                "mean": F.col(f"m{i}").cast("double"),
            }
        )
    counts = _stack(df.agg(*aggs), entries)
    moded = [f.name for f in fields if column_role(f.dataType) == CATEGORICAL]
    freq = value_frequencies(df, [f.name for f in fields])
    per_col = freq.groupBy("column_name").agg(
        F.count("value").alias("distinct_count"),
        _best_value(F.col("n"), F.col("value")).alias("best"),
    )
    per_col = per_col.select(
        "column_name",
        "distinct_count",
        F.when(F.col("column_name").isin(moded), F.col("best.value")).alias("mode"),
    )
    return counts.join(F.broadcast(per_col), "column_name", "left").select(
        "column_name",
        "role",
        "rows",
        "null_count",
        "nan_count",
        F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
        "mean",
        "mode",
    )


def approx_distinct(df: DataFrame, columns: Sequence[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct-count estimate of every column in one pass.

    Values are unpivoted to ``(column, value-as-text)`` and one HLL sketch is
    kept per column (a grouped aggregate with map-side partial sketches).
    ``rsd`` 0.01 uses 2^14 registers per column: large cardinalities land
    within about 3% at three standard deviations, and small ones (tens of
    values) come out exact through linear counting.
    """
    cols = list(columns) if columns is not None else df.columns
    return (
        unpivot_as_text(df, cols)
        .groupBy("column_name")
        .agg(F.approx_count_distinct("value", rsd).cast("bigint").alias("approx_distinct"))
    )


def sparse_column_report(
    df: DataFrame, threshold: float, exempt: Sequence[str] = (), columns: Sequence[str] | None = None
) -> DataFrame:
    """NULL share of each column and whether the sparse-column rule drops it.

    A column is dropped when its share is strictly above ``threshold`` and it
    is not exempt; an empty table has share 0 everywhere.
    """
    shares = null_shares(df, columns)
    exempt_col = F.col("column_name").isin(list(exempt)) if exempt else F.lit(False)
    return shares.select(
        "column_name",
        "null_share",
        exempt_col.alias("exempt"),
        ((F.col("null_share") > F.lit(float(threshold))) & ~exempt_col).alias("dropped"),
    )
