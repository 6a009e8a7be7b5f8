"""How document filters overlap: what each would remove in every order of application.

One pass over the bytes of a text measures it: a table gives each byte its class,
and the class alone decides the next state (inside a word or not), so the states of
a whole batch follow from one look-up.  Documents are then counted by the set of
filters they fail.  All orders of the filters are worked out from those few counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.sources.tables import read_table

BLANK, CAPITAL, SYMBOL, CONTINUES = 1, 2, 4, 8  # classes of bytes

TEXT_BYTES = 1 << 20  # of text measured at a time

FILTERS = "ABCDE"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITAL_PERCENT = 10


def _byte_classes() -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[[0x20, *range(0x09, 0x0E)]] = BLANK
    table[ord("A") : ord("Z") + 1] = CAPITAL
    table[list(b"#$%&*|")] = SYMBOL
    table[0x80:0xC0] = CONTINUES  # later bytes of a UTF-8 character
    return table


BYTE_CLASSES = _byte_classes()


def measure_texts(data: bytes, ends: np.ndarray) -> dict[str, np.ndarray]:
    """Words, distinct words, capitals, code points and symbols of texts that lie end to end in ``data``.

    A word starts where the state turns from blank to word or a text begins.  Words
    enter a hash table as they are; it compares the words themselves when hashes
    agree, so counts are exact.
    """
    kinds = BYTE_CLASSES[np.frombuffer(data, np.uint8)]
    starts = np.append(0, ends[:-1]).astype(np.int64)
    in_word = np.append(kinds != BLANK, False)
    before = np.append(False, in_word[:-1])
    before[starts] = False
    after = np.append(in_word[1:], False)
    after[ends[ends > starts] - 1] = False
    opens, closes = np.flatnonzero(in_word & ~before), np.flatnonzero(in_word & ~after) + 1
    first, last = np.searchsorted(opens, starts), np.searchsorted(opens, ends)
    spans = [data[a:b] for a, b in zip(opens.tolist(), closes.tolist())]

    def count(kind: int) -> np.ndarray:
        places = np.flatnonzero(kinds == kind)
        return np.searchsorted(places, ends) - np.searchsorted(places, starts)

    return {
        "n_words": last - first,
        "n_distinct": np.array([len(set(spans[a:b])) for a, b in zip(first.tolist(), last.tolist())], np.int64),
        "n_capitals": count(CAPITAL),
        "n_points": ends - starts - count(CONTINUES),
        "n_symbols": count(SYMBOL),
    }


def _measured(docs: DataFrame) -> DataFrame:
    """Measures of each row's ``text`` beside the row's other columns."""
    others = [f for f in docs.schema.fields if f.name != "text"]
    measures = ["n_words", "n_distinct", "n_capitals", "n_points", "n_symbols"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.compute.binary_length(batch.column("text")).to_numpy(zero_copy_only=False).astype(np.int64)
            chunk = np.cumsum(sizes) // TEXT_BYTES
            for rows in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(chunk)) + 1):
                some = batch.slice(rows[0], len(rows)) if len(rows) else batch
                texts = some.column("text").cast(pa.binary()).to_pylist()
                found = measure_texts(b"".join(texts), np.cumsum(sizes[rows]))
                columns = [some.column(f.name) for f in others] + [pa.array(found[m], pa.int64()) for m in measures]
                yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in others] + measures)

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in others)
    return docs.mapInArrow(measure, f"{kept}, " + ", ".join(f"{m} long" for m in measures))


def _failed_by_measures() -> Column:
    """The letters of those filters from A to D that a text fails."""
    fails = {
        "A": F.col("n_words") < MIN_WORDS,
        "B": 100 * F.col("n_distinct") < MIN_DISTINCT_PERCENT * F.col("n_words"),
        "C": 100 * F.col("n_capitals") > MAX_CAPITAL_PERCENT * F.col("n_points"),
        "D": F.col("n_symbols") > 0,
    }
    return F.concat(*(F.when(fail, letter).otherwise("") for letter, fail in fails.items()))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Number of documents ``n`` by ``part`` (their language), ``failed`` filters, and ``good`` and ``toxic`` labels.

    A document fails E if a document with a smaller ``doc_id`` has the same text.
    Texts are told apart by their SHA-256.  Copies are added up by text before the
    smallest id is looked for, so huge groups of copies never meet in one task.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    measured = _measured(texts.withColumn("digest", F.unhex(F.sha2("text", 256))))
    # Rows without an id match no label; their own numbers keep them from meeting in one task.
    judged = (
        measured.groupBy("doc_id", "part", "digest", _failed_by_measures().alias("failed"))
        .agg(F.count("*").alias("n"))
        .withColumn("spread", F.when(F.col("doc_id").isNull(), F.xxhash64("digest")).otherwise(0))
    )
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id"), F.lit(0).cast("long").alias("spread")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"),
    )
    marked = judged.join(marks, ["doc_id", "spread"], "left").fillna(False, ["good", "toxic"])
    alike = marked.groupBy("digest", "part", "failed", "good", "toxic").agg(
        F.sum("n").alias("n"),
        F.min("doc_id").alias("first"),
        F.min_by("n", F.coalesce("doc_id", F.lit(2**63 - 1))).alias("n_first"),
    )
    smallest = F.min("first").over(Window.partitionBy("digest"))
    originals = F.when(smallest.isNull(), F.col("n")).when(F.col("first") == smallest, F.col("n_first")).otherwise(0)
    split_up = alike.withColumn("originals", originals).select(
        "part",
        "good",
        "toxic",
        F.inline(
            F.array(
                F.struct("failed", F.col("originals").alias("n")),
                F.struct(F.concat("failed", F.lit("E")).alias("failed"), (F.col("n") - F.col("originals")).alias("n")),
            )
        ),
    )
    return split_up.groupBy("part", "failed", "good", "toxic").agg(F.sum("n").alias("n"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of each order in which the filters can be applied.

    Returns for every ``part``, ``filter_order`` and ``step``: documents ``kept``
    after it, ``removed`` by it, ``redundant`` (they fail it, but are gone already),
    ``unique_fails`` (they fail only this filter), ``good_lost`` and ``toxic_lost``
    (removed here, by label) and ``shapley`` (removed by this filter, summed over all
    orders).  ``docs`` has ``doc_id``, ``text`` and ``lang``; NULL texts and
    languages count as empty, and other columns are ignored.  A row without an id
    fails E where a copy has one.
    """
    orders = F.array(*(F.lit("".join(order)) for order in permutations(FILTERS)))
    steps = (
        failure_counts(docs, labels)
        .withColumn("filter_order", F.explode(orders))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
        .withColumn("filter", F.expr("substr(filter_order, step, 1)"))
        .withColumn("earlier", F.expr("left(filter_order, step - 1)"))
    )
    fails, gone = F.contains("failed", "filter"), F.expr("translate(earlier, failed, '') != earlier")

    def total(which: Column) -> Column:
        return F.sum(F.when(which, F.col("n")).otherwise(0)).cast("long")

    found = steps.groupBy("part", "filter_order", "step", "filter").agg(
        total(~fails & ~gone).alias("kept"),
        total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(F.col("failed") == F.col("filter")).alias("unique_fails"),
        total(fails & ~gone & F.col("good")).alias("good_lost"),
        total(fails & ~gone & F.col("toxic")).alias("toxic_lost"),
    )
    shapley = F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley")
    return found.select("*", shapley).drop("filter")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How five common document filters overlap on all documents, by language and order of application."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
