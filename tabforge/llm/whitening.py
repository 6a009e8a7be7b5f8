"""Whiten embeddings: uncorrelated components of unit variance, accurate to double precision.

Entries become whole numbers, so sums over any number of vectors are exact.  The
covariance is summed in tasks and refined on one machine, where it is a small
square table: eigenvectors found in single precision are corrected by matrix
products in higher precision (Ogita and Aishima, "Iterative refinement for
symmetric eigenvalue decomposition", 2018 and 2019).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.session import scratch_path
from tabforge.sources.tables import read_table

STEPS, OFFSET = 64, 1_000_000
MAX_ENTRY = 2.0**40
COMPONENTS = 16


def refine_eigenvectors(matrix: np.ndarray, vectors: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Falling eigenvalues and unit eigenvectors of a symmetric matrix, from rough ``vectors``.

    Each round measures how far the vectors are from orthogonal and from
    diagonalising the matrix, and corrects both with matrix products.  That
    settles vectors whose eigenvalues lie apart.  Where they lie closer than the
    remaining error, the vectors only span the right space together; a small
    eigenproblem inside that space then tells them apart.
    """
    a, x = matrix.astype(np.longdouble), vectors.astype(np.longdouble)
    identity = np.eye(len(a), dtype=np.longdouble)
    last = np.inf
    for _ in range(rounds):
        off, product = identity - x.T @ x, x.T @ (a @ x)
        values = np.diagonal(product) / (1 - np.diagonal(off))
        gaps = values[None, :] - values[:, None]
        rest = product - np.diag(values)
        close = 2 * (np.linalg.norm(rest.astype(float)) + np.abs(values).max(initial=0) * np.linalg.norm(off.astype(float)))
        apart = np.abs(gaps) > close
        change = np.where(apart, (product + values[None, :] * off) / np.where(apart, gaps, 1), off / 2)
        x = x + x @ change
        order = np.argsort(-values, kind="stable")
        x, values = x[:, order], values[order]
        breaks = np.flatnonzero(values[:-1] - values[1:] > close) + 1
        for cluster in np.split(np.arange(len(values)), breaks):
            if len(cluster) > 1:
                own = x[:, cluster]
                middle = values[cluster].mean()
                inside = own.T @ (a @ own) - middle * (own.T @ own)
                size = np.abs(inside).max() or 1
                x[:, cluster] = own @ np.linalg.eigh((inside / size).astype(float))[1][:, ::-1]
        size = float(np.abs(change).max(initial=0))
        if size < 1e-19 or (size < 1e-12 and size >= last):
            break
        last = size
    x = x @ (3 * identity - x.T @ x) / 2
    x = x / np.sqrt((x * x).sum(axis=0))
    values = (x * (a @ x)).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return values[order].astype(float), x[:, order].astype(float)


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Falling eigenvalues and unit eigenvectors: single precision first, then refined."""
    size = np.abs(matrix).max(initial=0) or 1.0
    rough = np.linalg.eigh((matrix / size).astype(np.float32))[1]
    return refine_eigenvectors(matrix, rough)


def _whole_vectors(vectors: DataFrame, entries: str) -> DataFrame:
    """``row`` and ``x``, the vector's entries as whole numbers, for usable vectors."""
    usable = F.col("row")[entries].isNotNull() & F.forall(
        F.col("row")[entries], lambda c: F.coalesce(F.abs(c.cast("double")) < MAX_ENTRY, F.lit(False))
    )
    whole = F.transform(F.col("row")[entries], lambda c: F.floor(c.cast("double") * STEPS) + OFFSET)
    return vectors.select(F.struct("*").alias("row")).where(usable).select("row", whole.alias("x"))


def _stack(column: pa.Array) -> np.ndarray:
    """A batch of equally long lists as a table."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sum_of_products(fitted: DataFrame, size: int, measure) -> np.ndarray:
    """The sum over all vectors of the outer product of ``measure(x)`` with itself.

    A task sends one row per component, and rows of one component meet in one
    task, so the driver receives just the finished table.
    """

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            y = measure(_stack(batch.column(0)))
            total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(list(total))], ["i", "products"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"i": rows["i"].iloc[:1], "products": [np.sum(np.stack(rows["products"]), axis=0)]})

    parts = fitted.select("x").mapInArrow(multiply, "i int, products array<double>")
    found = parts.groupBy("i").applyInPandas(add, "i int, products array<double>").toPandas().sort_values("i")
    return np.stack(found["products"]) if len(found) else np.zeros((size, size))


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: how many distinct vectors it saw, their sums, and what it learned from them."""

    n: int
    sums: list[int]
    scale: np.ndarray  # one column per component: its unit eigenvector over its standard deviation
    explained: np.ndarray
    identity_error: float | None = None

    def apply(self, x: np.ndarray) -> np.ndarray:
        """The components of whole-number vectors."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([s % self.n / self.n for s in self.sums])
        return ((x - whole) - rest) @ self.scale

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact squared distance of each ``n * x`` from the sums; None beyond 64 bits."""
        near = ((self.n * x.astype(float) - np.array(self.sums, float)) ** 2).sum(axis=1)
        if near.max(initial=0) < 2.0**62 and self.n * float(np.abs(x).max(initial=0)) < 2.0**62:
            return ((self.n * x - np.array(self.sums, np.int64)) ** 2).sum(axis=1).tolist()
        exact = [sum((self.n * int(v) - s) ** 2 for v, s in zip(row, self.sums)) for row in x]
        return [d if d < 2**63 else None for d in exact]


def fit_whitening(fitted: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on ``x``, distinct whole-number vectors of one length; None without any entry.

    Vectors are centred on the whole number next to the mean before they are
    multiplied, which keeps the products exact; the fraction left over is settled
    afterwards in exact arithmetic.  Components without variance are left out.
    """
    sums = (
        fitted.select(F.posexplode("x").alias("i", "entry"))
        .groupBy("i")
        .agg(F.count("*").alias("n"), F.sum(F.col("entry").cast("decimal(38,0)")).alias("total"))
        .orderBy("i")
        .collect()
    )
    if not sums:
        return None
    n, totals = sums[0]["n"], [int(r["total"]) for r in sums]
    centre = np.array([round(Fraction(t, n)) for t in totals], np.int64)
    left = [t - n * int(c) for t, c in zip(totals, centre)]
    products = _sum_of_products(fitted, len(totals), lambda x: (x - centre).astype(float))
    covariance = np.array(
        [[float(Fraction(n * int(p) - a * b, n * n)) for p, b in zip(row, left)] for row, a in zip(products, left)]
    )
    values, vectors = eigenvectors(covariance)
    trace = np.trace(covariance)
    used = values[:components] > len(values) * np.finfo(float).eps * trace
    kept = np.flatnonzero(used)
    model = Whitening(n, totals, vectors[:, kept] / np.sqrt(values[kept]), values[kept] / (trace or 1.0))
    if not len(kept):
        return model
    spread = _sum_of_products(fitted, len(kept), model.apply) / n
    return Whitening(n, totals, model.scale, model.explained, float(np.abs(spread - np.eye(len(kept))).max()))


def whiten(vectors: DataFrame, entries: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Project vectors on their principal components, each scaled to unit variance.

    Returns for every usable row and every component with any variance, up to
    ``components``: ``row`` (the input row), ``component`` (from 1, most variance
    first), ``n`` (distinct vectors that the fit saw), ``deviation`` (exact squared
    distance of ``n`` times the vector from the vectors' sum; NULL beyond 64 bits),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the components are from uncorrelated with unit
    variance, over all fitted vectors).

    Vectors that are NULL or empty, hold a NULL or non-finite entry or one beyond
    2^40, or differ in length from most others give no rows.  Repeated vectors
    weigh once in the fit.
    """
    whole = _whole_vectors(vectors, entries)
    sizes = whole.groupBy(F.size("x").alias("size")).count().where("size > 0")
    usual = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    size = usual["size"] if usual else 0
    whole = whole.where(F.size("x") == size)
    path = scratch_path(vectors.sparkSession, "whitening-fit")
    whole.select("x").distinct().write.parquet(path)
    model = fit_whitening(vectors.sparkSession.read.parquet(path), components) if usual else None

    @F.pandas_udf("deviation long, whitened array<double>")
    def project(x: pd.Series) -> pd.DataFrame:
        table = np.stack(x) if len(x) else np.empty((0, size), np.int64)
        return pd.DataFrame(
            {"deviation": pd.Series(model.deviations(table), dtype="Int64"), "whitened": list(model.apply(table))}
        )

    nothing = F.lit(None).cast("struct<deviation:long,whitened:array<double>>")
    projected = whole.withColumn("made", project("x") if model else nothing)
    shares = F.array(*(F.lit(float(v)) for v in (model.explained if model else []))).cast("array<double>")
    return projected.select("row", "made.deviation", F.posexplode("made.whitened").alias("place", "whitened")).select(
        "row",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n if model else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(model.identity_error if model else None).cast("double").alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 main whitened components of all embeddings."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return whiten(vectors).select(
        "row.vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"
    )
