"""From raw documents to packed training sequences, one stage after the other.

Each stage takes ``(spark, docs, data_dir)``.  What it returns is written as
Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.curriculum import mix_documents
from tabforge.llm.line_cleaning import keep_clean_documents
from tabforge.llm.packing import training_sequences
from tabforge.llm.pairwise_quality import keep_good_documents
from tabforge.llm.similar_documents import keep_one_of_each_group
from tabforge.session import scratch_path
from tabforge.sources.tables import read_table


PART_DOCUMENTS = 5_000  # packed together
MAX_PARTS_PER_FILE = 100_000


def classify_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score below the pass mark of the learned quality model."""
    return keep_good_documents(docs, read_table(spark, data_dir, "labels"))


def clean_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove bad lines, and documents that consist mostly of them."""
    return keep_clean_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80% of its five-word shingles."""
    return keep_one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source to its target weight and put documents in training order."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut and pack the token ids of all documents into training sequences, in training order.

    ``docs`` is read from the files of the stage before, which hold the order: by
    file number, then by row.
    """
    file = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long")
    part = file * MAX_PARTS_PER_FILE + F.floor(F.col("_metadata.row_index") / PART_DOCUMENTS)
    return training_sequences(docs, part)


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", clean_lines),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
