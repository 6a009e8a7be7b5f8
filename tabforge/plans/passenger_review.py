"""Jobs that judge passenger records before a model learns from them or scores them.

Admission of clean training records, drift between labelled and new records, a
group feature from shared tickets, and lasting numbers for text values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.names import title_group
from tabforge.operators.datasets import q
from tabforge.operators.ordering import with_positions, with_running_sums
from tabforge.plans import recipe
from tabforge.plans.recipe import ID, LABEL
from tabforge.session import scratch_path
from tabforge.sources.tables import read_table

DRIFT_CATEGORIES = ("pclass", "sex", "sibsp", "parch", "embarked", "title")
DRIFT_NUMBERS = ("age", "fare")
CODED_COLUMNS = ("name", "sex", "ticket", "cabin", "embarked")


# ------------------------------------------------------------ admission


def judge_records(rows: DataFrame, key: str = ID, label: str = LABEL) -> DataFrame:
    """One row per distinct record with its number of ``copies`` and the ``reason`` to keep it out.

    Rows equal in every column are copies; NULL equals NULL and NaN equals NaN.
    ``reason`` is ``conflict`` where the key has several distinct records,
    ``no_label`` where the label is NULL, and NULL for admitted records.
    """
    records = rows.groupBy(*(F.col(q(c)) for c in rows.columns)).agg(F.count("*").alias("copies"))
    contested = records.groupBy(F.col(key).alias("_key")).count().where("count > 1").select("_key")
    judged = records.join(contested, F.col(key).eqNullSafe(F.col("_key")), "left")
    in_conflict = F.col("_key").isNotNull()
    reason = F.when(in_conflict, "conflict").when(F.col(label).isNull(), "no_label")
    return judged.withColumn("reason", reason).drop("_key")


def admit_training_rows(
    spark: SparkSession, data_dir: str, training_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Split the raw export into a training table and a quarantine table; returns what both hold.

    Both tables are written from one judged copy of the records, so they agree with
    each other.  A run that stopped half-way is repaired by running it again.
    """
    judged_path = scratch_path(spark, "judged-records")
    judge_records(read_table(spark, data_dir, recipe.TRAIN_TABLE)).write.parquet(judged_path)
    judged = spark.read.parquet(judged_path)
    training_path = training_path or scratch_path(spark, "training-table")
    quarantine_path = quarantine_path or scratch_path(spark, "quarantine")
    judged.where("reason IS NULL").drop("copies", "reason").write.mode("overwrite").parquet(training_path)
    judged.where("reason IS NOT NULL").write.mode("overwrite").parquet(quarantine_path)
    return judged


# ------------------------------------------------------------ companions


def ticket_party_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate of the other people on each passenger's ticket.

    A ticket's totals minus the passenger's own part give the others' figures, so
    the own label never counts and large parties need no join with themselves.
    """
    train, test = recipe.load_halves(spark, data_dir)
    rows = train.select(F.lit("train").alias("half"), ID, "ticket", LABEL).unionByName(
        test.select(F.lit("test").alias("half"), ID, "ticket", F.lit(None).cast("int").alias(LABEL))
    )
    own = rows.groupBy("ticket", ID).agg(
        F.collect_set("half").alias("halves"),
        F.count_distinct(LABEL).alias("own_labelled"),
        F.max(F.when(F.col(LABEL) == 1, 1).otherwise(0)).alias("own_survived"),
    )
    party = own.groupBy(F.col("ticket").alias("of")).agg(
        F.count("*").alias("members"), F.sum("own_labelled").alias("labelled"), F.sum("own_survived").alias("survived")
    )
    labelled = F.col("labelled") - F.col("own_labelled")
    rate = F.when(labelled > 0, (F.col("survived") - F.col("own_survived")) / labelled)
    return own.join(party, F.col("ticket").eqNullSafe(F.col("of"))).select(
        F.explode("halves").alias("half"),
        ID,
        "ticket",
        (F.col("members") - 1).alias("companions"),
        labelled.alias("labelled"),
        rate.alias("survival_rate"),
    )


# ------------------------------------------------------------ drift


def _value_counts_by_table(tables: dict[str, DataFrame], columns: dict[str, Column]) -> DataFrame:
    """``column_name``, ``value`` and one count per table."""

    def unpivoted(name: str, df: DataFrame) -> DataFrame:
        pairs = F.array(*(F.struct(F.lit(c).alias("column_name"), v.alias("value")) for c, v in columns.items()))
        return df.select(F.inline(pairs)).withColumn("table", F.lit(name))

    rows = reduce(DataFrame.unionByName, (unpivoted(name, df) for name, df in tables.items()))
    return rows.groupBy("column_name", "value").agg(*(F.count_if(F.col("table") == t).alias(t) for t in tables))


def distribution_distances(base: DataFrame, batches: dict[str, DataFrame], categories: dict[str, Column], numbers: dict[str, Column]) -> DataFrame:
    """How far each batch's columns lie from those of ``base``: 0 for equal distributions, 1 for disjoint ones.

    Numbers: the largest gap between the cumulative distributions, NULL before and
    NaN after all numbers.  Other columns: half the sum of the differences between
    the values' shares, and ``unseen_rows``, rows with a value that ``base`` lacks.
    """
    tables = {"_base": base, **batches}
    sizes = {name: df.count() for name, df in tables.items()}
    share = {name: F.col(name) / F.lit(max(n, 1)) for name, n in sizes.items()}
    counts = _value_counts_by_table(tables, {c: v.cast("string") for c, v in categories.items()}).groupBy("column_name")
    running = with_running_sums(
        _value_counts_by_table(tables, {c: v.cast("double") for c, v in numbers.items()}), "column_name", ["value"], list(tables)
    ).groupBy("column_name")
    found = []
    for batch in batches:
        gap = F.abs(share[batch] - share["_base"])
        unseen = F.sum(F.when(F.col("_base") == 0, F.col(batch)).otherwise(0))
        found.append(counts.agg((F.sum(gap) / 2).alias("distance"), unseen.alias("unseen_rows")).withColumn("batch", F.lit(batch)))
        found.append(running.agg(F.max(gap).alias("distance"), F.lit(None).cast("long").alias("unseen_rows")).withColumn("batch", F.lit(batch)))
    return reduce(DataFrame.unionByName, found).select("batch", "column_name", "distance", "unseen_rows")


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the passengers to be scored differ from the labelled ones, feature by feature."""
    train, test = recipe.load_halves(spark, data_dir)
    categories = {c: title_group(F.col("name")) if c == "title" else F.col(c) for c in DRIFT_CATEGORIES}
    batches = {"test": test, "feed": read_table(spark, data_dir, recipe.FEED_TABLE)}
    return distribution_distances(train, batches, categories, {c: F.col(c) for c in DRIFT_NUMBERS})


# ------------------------------------------------------------ lasting codes


def extend_codes(codes: DataFrame | None, batch: DataFrame, columns: tuple[str, ...], name: str) -> DataFrame:
    """Number the text values that ``batch`` brings anew, after all earlier codes.

    New values are ordered by falling count, then by value.  ``codes`` has
    ``column_name``, ``value``, ``code`` and ``first_seen``; earlier rows never change.
    """
    values = F.inline(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(q(c)).alias("value")) for c in columns)))
    new = batch.select(values).where("value IS NOT NULL").groupBy("column_name", "value").agg(F.count("*").alias("n"))
    if codes is not None:
        new = new.join(codes, ["column_name", "value"], "left_anti")
    placed = with_positions(new, "column_name", F.desc("n"), "value", name="place")
    starts = placed.groupBy("column_name").agg(F.min("place").alias("first"))
    if codes is not None:
        used = codes.groupBy("column_name").agg((F.max("code") + 1).alias("used"))
        starts = starts.join(used, "column_name", "left")
    else:
        starts = starts.withColumn("used", F.lit(0))
    code = F.col("place") - F.col("first") + F.coalesce("used", F.lit(0))
    added = placed.join(F.broadcast(starts), "column_name").select(
        "column_name", "value", code.cast("long").alias("code"), F.lit(name).alias("first_seen")
    )
    return added if codes is None else codes.unionByName(added)


def stable_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasting numbers for the text values of passenger records, extended batch by batch."""
    train, test = recipe.load_halves(spark, data_dir)
    codes = None
    for name, batch in (("train", train), ("test", test), ("feed", read_table(spark, data_dir, recipe.FEED_TABLE))):
        codes = extend_codes(codes, batch, CODED_COLUMNS, name)
    return codes
