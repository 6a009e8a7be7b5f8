"""Running totals over huge groups, computed in many tasks.

A window ordered over a whole group puts that group into one task.  Here each
group is cut into slices by a hash, the slices are summed with an ordinary
aggregate, and the window runs inside a slice, on top of the total of the
slices before it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_SLICE = 10_000


def slices_for(n_rows: int) -> int:
    """Number of slices that keeps each near ``ROWS_PER_SLICE`` rows, however many there are."""
    return max(1, -(-n_rows // ROWS_PER_SLICE))


def with_running_total(
    df: DataFrame, group: list[str], slice_by: Column, order: list[str], amount: str, n_slices: int, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows before this one in its group.

    Rows are ordered by slice, then by ``order``; NULL groups form one group.
    Rows that tie on ``order`` take their places in any order.
    """
    sliced = df.withColumn("slice_no", F.pmod(slice_by, F.lit(n_slices)))
    slice_order = Window.partitionBy(*group).orderBy("slice_no").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        sliced.groupBy(*group, "slice_no")
        .agg(F.sum(amount).alias("slice_total"))
        .select(
            *(F.col(c).alias(f"of_{c}") for c in group),
            F.col("slice_no").alias("of_slice"),
            F.coalesce(F.sum("slice_total").over(slice_order), F.lit(0)).alias("slices_before"),
        )
    )
    inside = Window.partitionBy(*group, "slice_no").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    same = reduce(
        lambda a, b: a & b,
        (F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in group),
        F.col("slice_no") == F.col("of_slice"),
    )
    return (
        sliced.withColumn("rows_before", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
        .join(before, same)
        .withColumn(name, F.col("slices_before") + F.col("rows_before"))
        .drop("slice_no", "rows_before", "slices_before", "of_slice", *(f"of_{c}" for c in group))
    )
