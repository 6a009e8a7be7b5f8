"""Which labelled documents a classifier may learn from, and how many."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, never used for fitting."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def training_texts(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``text`` and ``label`` of at most ``max_rows`` labelled documents outside the held-out fifth.

    The rows come in a fixed random order of their ids, so they are the same on
    every run.  The list of chosen ids has at most ``max_rows`` rows of 12 bytes,
    which bounds what the join broadcasts.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1) & ~is_held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")
