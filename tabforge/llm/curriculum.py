"""Mix document sources to target weights along a training curriculum.

Each source has a target number of words and a weight that changes linearly
over the run.  Integrating the weight gives the source's cumulative demand;
inverting it turns a document's place in its source into the moment of training
at which its words are due.  Sorting by that moment interleaves the sources so
that each follows its schedule.  Everything is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.llm.running_totals import slices_for, with_running_total
from tabforge.llm.words import WORD_BREAK, word_count
from tabforge.sources.tables import read_table

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3

# How much a source's weight changes from start to end of training, relative to
# its mean: the first kind fades out, the second stays level, the third grows.
SLOPES = (-0.5, 0.0, 0.5)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Share all words among the sources by weight, none above ``max_repeats`` times its size.

    ``sizes`` has one row per ``source`` with its ``source_size``.  Sources are
    ordered by code point, NULL last, and take the weights in turn.  What a
    capped source cannot take is shared again among the others: with sources in
    order of the rate at which they fill up, the shared rate is the first that
    leaves the next source below its cap.  Only this list of sources, not their
    rows, is put in order in one place.
    """
    n = len(weights)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    fills_first = Window.partitionBy(F.lit(0)).orderBy("fill_rate", F.col("source").asc_nulls_last())
    before = fills_first.rowsBetween(Window.unboundedPreceding, -1)
    onward = fills_first.rowsBetween(0, Window.unboundedFollowing)
    weighted = (
        sizes.withColumn("turn", (F.row_number().over(by_name) - 1) % n)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("turn") + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * max_repeats)
        .withColumn("fill_rate", F.col("cap") / F.col("weight"))
        .withColumn("left_over", F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
        .withColumn("rate", F.col("left_over") / F.sum("weight").over(onward))
    )
    shared = F.min(F.when(F.col("rate") <= F.col("fill_rate"), F.struct("fill_rate", "rate"))).over(everything)["rate"]
    return weighted.withColumn(
        "target", F.least(F.col("cap").cast("double"), F.coalesce(shared, F.lit(0.0)) * F.col("weight"))
    ).select("source", "source_size", "turn", "target")


def plan_curriculum(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id") -> DataFrame:
    """What the mix takes of every document, and when.

    Returns one row per input row with the input row in the struct ``doc`` and
    ``size`` (words; 0 for NULL text), ``source_size``, ``target`` (of its
    source), ``first_word`` (words of its source before it, in a fixed random
    order) and ``taken``, the words taken with repeats counted.  A source is read
    from its start again until its target is met, so a document is taken whole
    several times, and where the target ends inside it, in part.
    """
    sized = docs.select(
        F.struct("*").alias("doc"),
        word_count(F.col(text)).alias("size"),
        F.col(source).alias("source"),
        F.xxhash64(F.col(key)).alias("lot"),
    )
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(per_source).withColumnRenamed("source", "target_source")
    placed = with_running_total(
        sized.withColumn("tie", F.col("doc")[key]),
        ["source"],
        F.shiftright("lot", 20),
        ["lot", "tie", "size"],
        "size",
        slices_for(docs.count()),
        "first_word",
    )
    taken = sum(
        F.greatest(
            F.lit(0),
            F.least(F.col("size"), F.floor("target") - F.col("source_size") * k - F.col("first_word")),
        )
        for k in range(MAX_REPEATS)
    )
    return placed.join(targets, F.col("source").eqNullSafe(F.col("target_source"))).select(
        "doc", "size", "source_size", "target", "turn", "first_word", taken.cast("long").alias("taken")
    )


def moment(reading: Column) -> Column:
    """The moment of training, in [0, 1], at which a reading of a document is due.

    With weight ``1 + slope * (2t - 1)`` at moment t, the share of a source's
    target demanded by then is ``(1 - slope) * t + slope * t^2``; solving it for t
    gives the moment.
    """
    slope = F.element_at(F.array(*map(F.lit, SLOPES)), (F.col("turn") % len(SLOPES) + 1).cast("int"))
    demanded = (F.col("first_word") + reading * F.col("source_size")) / F.col("target")
    root = F.sqrt((1 - slope) * (1 - slope) + 4 * slope * demanded)
    return F.when(F.col("taken") > 0, 2 * demanded / (1 - slope + root))


def in_training_order(plan: DataFrame) -> DataFrame:
    """One row per reading of a document, range-sorted by its moment of training.

    Adds ``reading`` (0 for the first), ``words_read`` and ``moment``.
    """
    return (
        plan.where("taken > 0")
        .withColumn("reading", F.explode(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1))))
        .withColumn("words_read", F.least("size", F.col("taken") - F.col("reading") * F.col("size")))
        .where("words_read > 0")
        .withColumn("moment", moment(F.col("reading")))
        .orderBy("moment", "turn", "first_word")
    )


def mix_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The mixed corpus in training order, in the input's columns.

    A document appears once for each time it is read.  Where a source's target
    ends inside a document, that reading holds its words up to there.
    """
    readings = in_training_order(plan_curriculum(docs, text))
    pieces = F.split(F.col("doc")[text], f"(?<={WORD_BREAK[:-1]})(?!{WORD_BREAK[:-1]})")
    starts_blank = F.when(F.col("doc")[text].rlike(f"^{WORD_BREAK}"), 1).otherwise(0)
    part = F.array_join(F.slice(pieces, 1, (F.col("words_read") + starts_blank).cast("int")), "")
    cut = F.col("words_read") < F.col("size")
    replaced = {
        text: F.when(cut, part).otherwise(F.col("doc")[text]),
        "n_chars": F.when(cut, F.char_length(part).cast("long")).otherwise(F.col("doc")["n_chars"])
        if "n_chars" in docs.columns
        else None,
    }
    return readings.select(*(replaced.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def source_mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes of every document, by its source's weight.

    Documents come in the order in which training first reads them, unread ones last.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    plan = plan_curriculum(docs).withColumn("moment", moment(F.lit(0)))
    return plan.select("doc.doc_id", "size", "source_size", "target", "taken", "moment").orderBy(
        F.col("moment").asc_nulls_last(), "doc_id"
    )
