"""Places of rows in one order over a whole table, found in many tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id numbers the rows of a partition in these


def with_positions(df: DataFrame, *order: Column | str, name: str = "position") -> DataFrame:
    """Add each row's 0-based place in the given order; ties take their places in any order.

    A window over a whole table would run in one task.  Here the table is
    range-sorted and checkpointed, and each partition starts where the ones before
    it end.  Only the partitions' row counts reach the driver.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).withColumn(name, F.monotonically_increasing_id()).checkpoint()
    partition = F.shiftright(name, _ROW_BITS).cast("int")
    counts = {r[0]: r[1] for r in ordered.groupBy(partition).count().collect()}
    starts, total = [], 0
    for number in range(max(counts, default=-1) + 1):
        starts.append(total)
        total += counts.get(number, 0)
    first = F.get(F.lit(starts or [0]).cast("array<bigint>"), partition)
    return ordered.withColumn(name, first + F.col(name).bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))


def with_running_sums(
    df: DataFrame, group: str, order: Sequence[Column | str], amounts: Sequence[str], slice_rows: int = 100_000
) -> DataFrame:
    """Replace each amount by its sum over the rows of the group up to this one, in the given order.

    Windows run inside slices of ``slice_rows`` rows, on top of the totals of the
    slices before; those few totals are broadcast.  ``order`` should leave no ties.
    """
    placed = with_positions(df, group, *order, name="_place").withColumn("_slice", F.floor(F.col("_place") / slice_rows))
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy(group, "_slice").agg(*(F.sum(a).alias(a) for a in amounts))
    before = totals.select(group, "_slice", *(F.coalesce(F.sum(a).over(earlier), F.lit(0)).alias(f"_before_{a}") for a in amounts))
    inside = Window.partitionBy(group, "_slice").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    joined = placed.join(F.broadcast(before), [group, "_slice"])
    return joined.select(
        *(F.col(c) for c in df.columns if c not in amounts),
        *((F.col(f"_before_{a}") + F.sum(a).over(inside)).alias(a) for a in amounts),
    )
