"""Near-duplicate embeddings by an exact range join in metric space.

Cosine similarity of at least s between vectors means a distance of at most
r = sqrt(2 - 2s) between their unit vectors.  Pivot vectors divide each label's
vectors into cells, every vector living in the cell of its nearest pivot.  By the
triangle inequality a partner of a vector x that lives at pivot q instead of p
forces d(x, q) <= d(x, p) + 2r, so x is copied to just those cells, and each cell
is then joined on its own.  Nothing is approximate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.components import connected_components
from tabforge.session import checkpoint_root
from tabforge.sources.tables import read_table

MAX_PIVOTS = 4096
CELL_VECTORS = 8192
BLOCK_VECTORS = 2048


def _unit_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and the unit vector's doubles as bytes; ``unit`` is NULL where nothing can link."""

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = []
            for label, v in zip(batch.column("label").to_pylist(), batch.column("embedding")):
                x = np.array(v.as_py() or [0.0], dtype=float)  # NULL components become NaN
                largest = np.abs(x).max(initial=0)
                usable = label is not None and np.isfinite(x).all() and largest > 0
                units.append((x / largest / np.linalg.norm(x / largest)).tobytes() if usable else None)
            columns = [batch.column("vec_id"), batch.column("label"), pa.array(units, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "unit"])

    columns = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), "embedding")
    return columns.mapInArrow(scale, "vec_id long, label string, unit binary")


def _cells(units: DataFrame, pivots: pd.DataFrame, reach: float) -> DataFrame:
    """One row for each cell a vector belongs to; ``home`` marks the one it lives in.

    Vectors of different lengths never meet: the length is part of the cell.
    """
    pivot_sets = {
        key: np.stack([np.frombuffer(u) for u in own["unit"]])
        for key, own in pivots.groupby(["label", pivots["unit"].map(len)])
    }

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (label, size), own in batch.groupby(["label", batch["unit"].map(len)]):
                near = pivot_sets.get((label, size))
                if near is None:
                    yield own.assign(cell=f"{size}", home=True)
                    continue
                x = np.stack([np.frombuffer(u) for u in own["unit"]])
                away = np.sqrt(np.maximum(2 - 2 * x @ near.T, 0))
                home = away.argmin(axis=1)
                rows, cells = np.nonzero(away <= away.min(axis=1, keepdims=True) + 2 * reach + 1e-9)
                copies = own.iloc[rows]
                yield copies.assign(cell=[f"{size}:{c}" for c in cells], home=cells == home[rows])

    return units.mapInPandas(assign, "node long, label string, unit binary, cell string, home boolean")


def _join_block(min_cosine: float):
    """Links between a block of a cell's own vectors and a block of all its vectors."""

    def join(block: pd.DataFrame) -> pd.DataFrame:
        own, others = block[block["own_side"]], block[~block["own_side"]]
        if own.empty or others.empty:
            return pd.DataFrame({"a": [], "b": [], "n": []}, dtype="int64")
        a, b = own["node"].to_numpy(), others["node"].to_numpy()
        cosine = np.stack([np.frombuffer(u) for u in own["unit"]]) @ np.stack([np.frombuffer(u) for u in others["unit"]]).T
        linked = (cosine >= min_cosine) & (a[:, None] != b)
        n = linked.sum(axis=1)
        linked, ids_a, ids_b = linked[n > 0], a[n > 0], b
        reached = ids_a.copy()
        while True:  # the smallest id that links reach inside the block
            smallest_b = np.minimum(ids_b, np.where(linked, reached[:, None], ids_b).min(axis=0, initial=2**63 - 1))
            smaller = np.minimum(reached, np.where(linked, smallest_b, reached[:, None]).min(axis=1))
            if (smaller == reached).all():
                break
            reached = smaller
        touched = linked.any(axis=0)
        return pd.DataFrame(
            {
                "a": np.concatenate([ids_a, ids_b[touched]]),
                "b": np.concatenate([reached, smallest_b[touched]]),
                "n": np.concatenate([n[n > 0], np.zeros(touched.sum(), n.dtype)]),
            }
        ).astype("int64")

    return join


def linked_vectors(vectors: DataFrame, min_cosine: float = 0.98) -> DataFrame:
    """Direct links and reachable groups among vectors with equal labels.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored.  Returns one row per input row with ``vec_id``, ``n_links`` (other vectors at
    least ``min_cosine`` similar), ``component_id`` (the smallest ``vec_id``
    reachable by links) and ``kept`` (whether that is the vector itself).  Vectors
    that are NULL, zero or hold NULL or non-finite components, and vectors without
    a label, link with nothing.  Rows that share an id or have none are vectors of
    their own; ``component_id`` is NULL where no vector of the group has an id.

    At most ``MAX_PIVOTS`` pivots are broadcast.  Cells with more than
    ``BLOCK_VECTORS`` vectors are joined block by block in separate tasks.
    """
    checkpoint_root(vectors.sparkSession)
    rows = _unit_vectors(vectors).withColumn("node", F.monotonically_increasing_id()).checkpoint()
    units = rows.where("unit IS NOT NULL").select("node", "label", "unit")
    one_in = max(CELL_VECTORS, units.count() * 2 // MAX_PIVOTS)
    lot = F.xxhash64("node")
    pivots = units.where(F.pmod(lot, F.lit(one_in)) == 0).orderBy(lot).limit(MAX_PIVOTS).toPandas()
    members = _cells(units, pivots, math.sqrt(2 - 2 * min_cosine))
    cells = members.groupBy("label", "cell").agg(
        F.ceil(F.count(F.when(F.col("home"), 1)) / BLOCK_VECTORS).cast("int").alias("own_blocks"),
        F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("all_blocks"),
    )
    placed = members.join(cells.where("own_blocks > 0"), ["label", "cell"])
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    part = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    sides = [
        placed.where("home").withColumn("i", part("own_blocks")).withColumn("j", every("all_blocks")),
        placed.withColumn("j", part("all_blocks")).withColumn("i", every("own_blocks")),
    ]
    columns = ["label", "cell", "i", "j", "node", "unit"]
    blocks = sides[0].select(*columns, F.lit(True).alias("own_side")).unionByName(
        sides[1].select(*columns, F.lit(False).alias("own_side"))
    )
    found = blocks.groupBy("label", "cell", "i", "j").applyInPandas(_join_block(min_cosine), "a long, b long, n long")
    found = found.checkpoint()
    n_links = found.groupBy("a").agg(F.sum("n").alias("n"))
    grouped = (
        rows.select("node", "vec_id")
        .join(n_links, F.col("node") == F.col("a"), "left")
        .join(connected_components(found.select("a", "b")).withColumnRenamed("node", "linked"), F.col("node") == F.col("linked"), "left")
    )
    smallest = grouped.where("component IS NOT NULL").groupBy(F.col("component").alias("of")).agg(F.min("vec_id").alias("least"))
    component = F.when(F.col("of").isNull(), F.col("vec_id")).otherwise(F.col("least"))
    return grouped.join(smallest, F.col("component") == F.col("of"), "left").select(
        "vec_id",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which embeddings repeat others of their label almost exactly, and which of each group to keep."""
    return linked_vectors(read_table(spark, data_dir, "embeddings"))
