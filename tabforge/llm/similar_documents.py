"""Groups of documents with nearly the same word sequences: an exact Jaccard join.

Two documents link when their sets of word shingles overlap by at least a given
share.  PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient Exact
Set-Similarity Joins", 2006) find all such pairs: sets of similar size that
overlap enough differ in at most k shingles, so if the shingle domain is cut into
enough parts, some choice of parts must hold the same shingles in both.  Sets that
share a signature are brought together and compared exactly.

Parts that hold few shingles say little, and sets without any there would all
match.  There are therefore more parts than needed, and every set leaves out its
emptiest ones; so many are spare that two similar sets still share one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.components import connected_components
from tabforge.llm.hash_ranges import pack, range_of, ranges_for, runs, unpack
from tabforge.llm.words import join_hashes, word_hashes
from tabforge.session import checkpoint_root
from tabforge.sources.tables import read_table

SUBPARTS, KEPT = 4, 3  # of each part's four subparts, every three make a signature
SPARE = 8  # every set may leave out one part in so many
BLOCK_SETS = 512  # sets of a large candidate group that are compared in one task at a time


@dataclass(frozen=True)
class Similarity:
    """Link when ``100 * shared >= percent * all`` over sets of ``shingle_words``-word shingles."""

    percent: int = 80
    shingle_words: int = 5


def shingle_set(text: str | None, shingle_words: int) -> np.ndarray:
    """The text's distinct shingles as sorted 64-bit hashes; a shorter text is one shingle."""
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(shingle_words, len(words))
    made = words[: len(words) - size + 1]
    for i in range(1, size):
        made = join_hashes(made, words[i : len(words) - size + 1 + i])
    return np.unique(made)


def size_bands(percent: int, up_to: int) -> np.ndarray:
    """Lower limits of the size bands, each as wide as linked sizes can differ."""
    limits = [1]
    while limits[-1] <= up_to:
        limits.append(max(limits[-1] + 1, limits[-1] * 100 // percent))
    return np.array(limits)


def signatures(shingles: np.ndarray, percent: int, bands: np.ndarray) -> np.ndarray:
    """PartEnum signatures of a set, for its own size band and all others where a larger partner may lie.

    Linked sets of a band differ in at most ``differ`` shingles, so at most half as
    many parts hold more than one of those.  In any other part three of the four
    subparts are equal.
    """
    size = len(shingles)
    own, after = np.searchsorted(bands, [size, size * 100 // percent], side="right").tolist()
    found = []
    for band in range(own - 1, after):
        largest = int(bands[band + 1]) - 1
        differ = 2 * largest * (100 - percent) // (100 + percent)
        needed = differ // 2 + 1 if differ else 1
        spare = -(-needed // SPARE) if differ else 0
        parts = needed + 2 * spare
        mixed = (shingles ^ (shingles >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93 + 2 * band)
        place = ((mixed >> np.uint64(33)) % np.uint64(parts * SUBPARTS)).astype(np.int64)
        sums = np.zeros(parts * SUBPARTS, np.uint64)
        np.add.at(sums, place, mixed ^ (mixed >> np.uint64(29)))
        held = np.bincount(place, minlength=parts * SUBPARTS).reshape(parts, SUBPARTS)
        fullest = np.argsort(held.sum(axis=1) - held.max(axis=1), kind="stable")[spare:]
        sums = sums.reshape(parts, SUBPARTS)[fullest]
        part = fullest.astype(np.uint64) + np.uint64(band << 32)
        for choice in combinations(range(SUBPARTS), KEPT):
            made = part * np.uint64(1 << SUBPARTS) + np.uint64(sum(1 << i for i in choice))
            for i in choice:
                made = join_hashes(made, sums[:, i])
            found.append(made)
    return np.concatenate(found)


def _keyed(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The rows of ``docs`` as ``doc``, with ``id``, ``text`` and ``row``, a digest of both.

    An id may be NULL or stand for different texts, so only id and text together
    tell documents apart.
    """
    number, words = F.col("doc")[key].cast("long"), F.col("doc")[text]
    both = F.concat(F.coalesce(number.cast("string"), F.lit("")), F.coalesce(F.concat(F.lit(":"), words), F.lit("")))
    return docs.select(F.struct("*").alias("doc")).select(
        "doc", number.alias("id"), words.alias("text"), F.unhex(F.md5(both)).alias("row")
    )


def _describe(texts: DataFrame, rule: Similarity) -> DataFrame:
    """``id``, ``row``, size and a fingerprint of every document's whole shingle set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t, rule.shingle_words) for t in batch.column("text").to_pylist()]
            prints = [
                (int(s.sum()), int(np.bitwise_xor.reduce(join_hashes(s, s)))) if len(s) else (0, 0) for s in sets
            ]
            columns = {
                "id": batch.column("id"),  # not through pandas, where a NULL turns whole numbers into floats
                "row": batch.column("row"),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "print_a": pa.array(np.array([a for a, _ in prints], np.uint64).astype(np.int64)),
                "print_b": pa.array(np.array([b for _, b in prints], np.uint64).astype(np.int64)),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return texts.select("id", "row", "text").mapInArrow(
        describe, "id long, row binary, n_shingles long, print_a long, print_b long"
    )


def _packed_by_range(made: list[np.ndarray], ids: list[int], n_ranges: int) -> pd.DataFrame:
    """The signatures ``made`` for each of the documents ``ids``, one row per range.

    They are most of what a task holds, so ``made`` is emptied and no copy is kept longer than needed.
    """
    owner = np.repeat(np.array(ids, np.int64), [len(m) for m in made])
    every = np.concatenate(made)
    made.clear()
    part = range_of(every, n_ranges)
    order = np.lexsort((owner, part))
    part = part[order]
    owner = owner[order]
    every = every[order]
    del order
    rows = []
    for number, at in runs(part):
        holders, held = np.unique(owner[at], return_counts=True)
        rows.append((number, pack(holders), pack(held), pack(every[at])))
    return pd.DataFrame(rows, columns=["part", "ids", "held", "signatures"])


def _signature_rows(docs: DataFrame, rule: Similarity, n_ranges: int) -> DataFrame:
    """The signatures of all documents, packed by range: ``ids``, how many each has, and the signatures."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bands = size_bands(rule.percent, 1 << 20)
        for batch in batches:
            made, ids = [], []
            for doc, text in zip(batch["id"], batch["text"]):
                shingles = shingle_set(text, rule.shingle_words)
                if len(shingles):
                    if 2 * len(shingles) >= bands[-2]:
                        bands = size_bands(rule.percent, 4 * len(shingles))
                    made.append(signatures(shingles, rule.percent, bands))
                    ids.append(doc)
            if made:
                yield _packed_by_range(made, ids, n_ranges)

    return docs.mapInPandas(sign, "part long, ids binary, held binary, signatures binary")


def _sharing(part: pd.DataFrame) -> pd.DataFrame:
    """Every holder of a shared signature as a ``node`` in the group of the smallest one."""
    owner = np.repeat(unpack(part["ids"], np.int64), unpack(part["held"], np.int64))
    every = unpack(part["signatures"])
    order = np.lexsort((owner, every))
    every, owner = every[order], owner[order]
    first = np.append(True, every[1:] != every[:-1])[: len(every)]
    leader = owner[np.maximum.accumulate(np.where(first, np.arange(len(every)), 0))]
    tied = np.unique(np.stack([leader, owner])[:, leader != owner], axis=1)
    leaders = np.unique(tied[0])
    return pd.DataFrame({"component": np.append(tied[0], leaders), "node": np.append(tied[1], leaders)})


def _links_within(rule: Similarity):
    """Exact links among the sets of a block, as a forest that connects what they connect."""

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates("id")
        ids = block["id"].to_numpy()
        sets = [shingle_set(t, rule.shingle_words) for t in block["text"]]
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, shingle, spread = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        order = np.argsort(shingle, kind="stable")
        holders, starts = owner[order], np.append(0, np.cumsum(spread))
        root = np.arange(len(sets))

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        links, at = [], np.append(0, np.cumsum(sizes))
        for i in range(len(sets)):
            own = shingle[at[i] : at[i + 1]]
            own = own[spread[own] > 1]
            if not len(own):
                continue
            lengths = spread[own]
            picks = np.repeat(starts[own] - np.append(0, np.cumsum(lengths)[:-1]), lengths) + np.arange(lengths.sum())
            shared = np.bincount(holders[picks], minlength=len(sets))
            near = np.flatnonzero(100 * shared >= rule.percent * (sizes + sizes[i] - shared))
            for j in near[near < i].tolist():
                a, b = find(i), find(j)
                if a != b:
                    root[a] = b
                    links.append((ids[i], ids[j]))
        return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)

    return compare


def _links_between(docs: DataFrame, groups: DataFrame, rule: Similarity) -> DataFrame:
    """Compare the members of every candidate group (``node``, ``component``); a node may be in several.

    Small groups share tasks.  A large group is cut into blocks, and every two
    blocks meet in a task of their own, so no task holds a whole large group.
    """
    sizes = groups.groupBy("component").agg(F.count("*").alias("members"))
    n_tasks = max(1, groups.count() // BLOCK_SETS)
    blocks = F.ceil(F.col("members") / BLOCK_SETS).cast("int")
    placed = groups.join(sizes.withColumnRenamed("component", "of"), F.col("component") == F.col("of")).select(
        "node", "component", blocks.alias("blocks"), F.pmod(F.xxhash64("node"), blocks).cast("int").alias("block")
    )
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    meetings = placed.withColumn("other", other).select(
        "node",
        F.when(F.col("blocks") == 1, F.lit(-1)).otherwise(F.col("component")).alias("of_group"),
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(n_tasks)).cast("int"))
        .otherwise(F.least("block", "other"))
        .alias("low"),
        F.when(F.col("blocks") == 1, F.lit(-1)).otherwise(F.greatest("block", "other")).alias("high"),
    )
    texts = docs.join(groups.select(F.col("node").alias("id")), "id", "left_semi")
    return (
        texts.join(meetings, F.col("id") == F.col("node"))
        .select("of_group", "low", "high", "id", "text")
        .groupBy("of_group", "low", "high")
        .applyInPandas(_links_within(rule), "a long, b long")
    )


def _grouped(keyed: DataFrame, rule: Similarity) -> DataFrame:
    """``id``, ``n_shingles`` and ``first`` of every row: the group's row with the smallest id, NULL last."""
    texts = keyed.select("id", "row", "text")
    checkpoint_root(keyed.sparkSession)
    described = _describe(texts, rule).withColumn("node", F.monotonically_increasing_id()).checkpoint()
    described = described.withColumn("first", F.struct(F.col("id").isNull().alias("no_id"), "id", "row"))
    same = ["n_shingles", "print_a", "print_b"]
    classes = (
        described.where("n_shingles > 0").groupBy(*same).agg(F.min("first").alias("first"), F.min("node").alias("class"))
    )
    distinct_texts = (
        texts.select("row", "text")
        .dropDuplicates(["row"])
        .join(classes.select("first.row", "class"), "row")
        .select(F.col("class").alias("id"), "text")
    )
    signed = _signature_rows(distinct_texts, rule, ranges_for(texts, "text"))
    # All holders of a signature lie in the group of the smallest one, so every link is found inside a group.
    candidates = signed.groupBy("part").applyInPandas(_sharing, "component long, node long").distinct().checkpoint()
    found = connected_components(_links_between(distinct_texts, candidates, rule))
    reached = classes.join(found, F.col("class") == F.col("node"), "left").select(
        *(F.col(c).alias(f"of_{c}") for c in same), "first", F.coalesce("component", "class").alias("group")
    )
    firsts = reached.groupBy("group").agg(F.min("first").alias("group_first"))
    grouped = reached.drop("first").join(firsts, "group")
    match = [F.col(c) == F.col(f"of_{c}") for c in same]
    return described.join(grouped, match, "left").select(
        "id", "row", "n_shingles", F.coalesce("group_first", "first").alias("first")
    )


def similar_groups(docs: DataFrame, rule: Similarity = Similarity(), text: str = "text", key: str = "doc_id") -> DataFrame:
    """Every document's group of documents reachable by links.

    Returns ``id``, ``n_shingles`` and ``component_id``, the smallest id of the
    group, for every row; a document without words (or a NULL text) is alone.
    Rows without an id take part, and ``component_id`` is NULL where no row of the
    group has one.  Different texts under one id are grouped each by itself.
    """
    return _grouped(_keyed(docs, key, text), rule).select("id", "n_shingles", F.col("first.id").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, rule: Similarity = Similarity(), key: str = "doc_id") -> DataFrame:
    """The document with the smallest id of every group, in the input's columns.

    A document without an id is kept when no other of its group has one.
    """
    keyed = _keyed(docs, key, "text")
    kept = _grouped(keyed, rule).select("first.row").distinct()
    return keyed.select("row", "doc").dropDuplicates(["row"]).join(kept, "row", "left_semi").select("doc.*")


def near_identical_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents share at least 90% of their three-word shingles, directly or through others."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return similar_groups(docs, Similarity(percent=90, shingle_words=3)).withColumnRenamed("id", "doc_id")
