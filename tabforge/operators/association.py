"""How strongly the columns of a table are related, pair by pair.

Text and booleans count as categories, everything else as numbers.  The data is
read three times, however many pairs there are: once for pairs of numbers, once
for the counts of all pairs of categories, and once for numbers within categories.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.operators.datasets import q
from tabforge.operators.profile import is_floating, split_roles

PAIR = ["a", "b"]  # positions of the two columns
RESULT = [*PAIR, "n", "strength"]


def _between_0_and_1(strength: Column) -> Column:
    """Undo rounding beyond the ends."""
    return F.least(F.greatest(strength, F.lit(0.0)), F.lit(1.0))


def _number_pairs(values: DataFrame, numbers: Sequence[int]) -> DataFrame:
    """Absolute correlation of every two numbers."""
    measures, pairs = [F.lit(0).alias("_")], []
    for i, j in combinations(numbers, 2):
        x, y = F.col(f"v{i}"), F.col(f"v{j}")
        both = x.isNotNull() & y.isNotNull()
        x, y = F.when(both, x), F.when(both, y)
        vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        correlation = F.covar_pop(x, y) / F.stddev_pop(x) / F.stddev_pop(y)
        strength = F.when(vary, _between_0_and_1(F.abs(correlation)))
        measures += [F.count_if(both).alias(f"n_{i}_{j}"), strength.alias(f"s_{i}_{j}")]
        pairs.append(F.struct(F.lit(i).alias("a"), F.lit(j).alias("b"), F.col(f"n_{i}_{j}").alias("n"), F.col(f"s_{i}_{j}").alias("strength")))
    return values.agg(*measures[1:]).select(F.inline(F.array(*pairs)))


def _category_pairs(values: DataFrame, categories: Sequence[int]) -> DataFrame:
    """Cramér's V of every two categories, from the counts of their combinations."""
    names = {i: f"v{i}" for i in categories}
    sets = [[names[i], names[j]] for i, j in combinations(categories, 2)]
    in_set = {i: F.grouping(names[i]) == 0 for i in categories}
    counted = values.groupingSets(sets, *names.values()).agg(
        F.count("*").alias("m"), F.array_compact(F.array(*[F.when(in_set[i], F.lit(i)) for i in categories])).alias("pair")
    )
    value = F.create_map(*[part for i in categories for part in (F.lit(i), F.col(names[i]))])
    cells = counted.select(
        F.col("pair")[0].alias("a"),
        F.col("pair")[1].alias("b"),
        F.element_at(value, F.col("pair")[0]).alias("x"),
        F.element_at(value, F.col("pair")[1]).alias("y"),
        "m",
    ).where("x IS NOT NULL AND y IS NOT NULL")
    of_x, of_y = (F.sum("m").over(Window.partitionBy(*PAIR, v)) for v in ("x", "y"))
    shares = cells.withColumns({"of_x": of_x, "of_y": of_y})
    fewer = F.least(F.count_distinct("x"), F.count_distinct("y"))
    excess = F.sum(F.col("m") / F.col("of_x") * (F.col("m") / F.col("of_y"))) - 1
    return shares.groupBy(*PAIR).agg(
        F.sum("m").alias("n"), F.when(fewer > 1, _between_0_and_1(F.sqrt(F.greatest(excess, F.lit(0.0)) / (fewer - 1)))).alias("strength")
    )


def _numbers_by_category(values: DataFrame, categories: Sequence[int], numbers: Sequence[int]) -> DataFrame:
    """Correlation ratio of every number and category, from the number's mean and spread in each category."""
    names = {i: f"v{i}" for i in categories}
    in_set = {i: F.grouping(names[i]) == 0 for i in categories}
    known = reduce(Column.__or__, [in_set[i] & F.col(names[i]).isNotNull() for i in categories])
    measures = [m for j in numbers for m in (
        F.count(f"v{j}").alias(f"n{j}"), F.avg(f"v{j}").alias(f"mean{j}"), F.var_pop(f"v{j}").alias(f"var{j}"),
        F.min(f"v{j}").alias(f"lo{j}"), F.max(f"v{j}").alias(f"hi{j}"),
    )]
    category = F.coalesce(*[F.when(in_set[i], F.lit(i)) for i in categories])
    grouped = values.groupingSets([[n] for n in names.values()], *names.values()).agg(
        category.alias("category"), known.alias("known"), *measures
    )
    per_number = F.array(*[
        F.struct(F.lit(j).alias("number"), *[F.col(f"{m}{j}").alias(m) for m in ("n", "mean", "var", "lo", "hi")]) for j in numbers
    ])
    groups = grouped.where("known").select("category", F.inline(per_number)).where("n > 0")
    key = ["category", "number"]
    total = groups.groupBy(*key).agg((F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("overall"))
    between = F.sum(F.col("n") * (F.col("mean") - F.col("overall")) ** 2)
    within = F.sum(F.col("n") * F.col("var"))
    varies = (F.count("*") > 1) & (F.min("lo") < F.max("hi"))
    return (
        groups.join(F.broadcast(total), key)  # one row per pair of columns
        .groupBy(F.least(*key).alias("a"), F.greatest(*key).alias("b"))
        .agg(F.sum("n").alias("n"), F.when(varies, _between_0_and_1(F.sqrt(between / (between + within)))).alias("strength"))
    )


def column_associations(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """``column_a``, ``column_b``, ``n`` and ``strength`` for every two columns outside ``exclude``.

    Only the ``n`` rows in which neither is NULL or NaN count.  ``strength`` lies
    between 0 and 1: the absolute correlation of two numbers, Cramér's V (without
    correction) of two categories, or the correlation ratio of a number and a
    category.  It is NULL if either column has fewer than two values in these rows.
    """
    categorical, numeric = split_roles(df.schema, exclude)
    columns = [c for c in df.columns if c in {*categorical, *numeric}]
    categories = [i for i, c in enumerate(columns) if c in categorical]
    numbers = [i for i, c in enumerate(columns) if c in numeric]

    def value(i: int) -> Column:
        column = F.col(q(columns[i]))
        if i in categories:
            return column.cast("string").alias(f"v{i}")
        column = F.when(~F.isnan(column), column) if is_floating(df.schema[columns[i]].dataType) else column
        return column.cast("double").alias(f"v{i}")

    values = df.select(*[value(i) for i in range(len(columns))])
    pairs = df.sparkSession.createDataFrame(
        [(i, j, columns[i], columns[j]) for i, j in combinations(range(len(columns)), 2)], "a int, b int, column_a string, column_b string"
    )
    found = []
    if len(numbers) > 1:
        found.append(_number_pairs(values, numbers))
    if len(categories) > 1:
        found.append(_category_pairs(values, categories))
    if numbers and categories:
        found.append(_numbers_by_category(values, categories, numbers))
    if not found:
        return pairs.select("column_a", "column_b", F.lit(0).cast("long").alias("n"), F.lit(None).cast("double").alias("strength"))
    measured = reduce(DataFrame.unionByName, [f.select(*RESULT) for f in found])
    return pairs.join(measured, PAIR, "left").select("column_a", "column_b", F.coalesce("n", F.lit(0)).alias("n"), "strength")
