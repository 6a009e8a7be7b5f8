"""Heavy hitters of text columns with bounded memory, by Spark's frequent-items sketch."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.operators.datasets import q


def heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01, max_error: float = 0.001
) -> DataFrame:
    """Values whose share of all rows is about ``min_share`` or more, per column.

    ``approx_count`` differs from the true count by at most ``max_error`` of the
    rows.  So every value with a share of ``min_share`` appears, and none with a share
    below ``min_share - 2 * max_error``.  NULLs are never returned.  Output:
    ``(column_name, value, approx_count)``.
    """
    if not 0 < max_error <= min_share / 3:
        raise ValueError("max_error must be above 0 and at most a third of min_share")
    # The sketch's error is at most 3.5 / its size; twice as many items keep it well below.
    tracked = math.ceil(7 / max_error)
    # A value that is returned has a true share of min_share - 2 * max_error or more; there are no more than this.
    most = math.ceil(1 / (min_share - 2 * max_error))
    text = df.select(*[F.col(q(c)).cast("string").alias(f"c{i}") for i, c in enumerate(columns)])
    found = text.agg(
        F.count("*").alias("n_rows"),
        *[F.expr(f"approx_top_k(c{i}, {most}, {tracked}) FILTER (WHERE c{i} IS NOT NULL)").alias(f"t{i}") for i in range(len(columns))],
    )
    per_column = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"t{i}").alias("top")) for i, c in enumerate(columns)])
    return (
        found.select("n_rows", F.inline(per_column))
        .select("n_rows", "column_name", F.inline("top"))
        .where(F.col("count") >= F.lit(min_share - max_error) * F.col("n_rows"))
        .select("column_name", F.col("item").alias("value"), F.col("count").alias("approx_count"))
    )
