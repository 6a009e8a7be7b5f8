"""Quality scores learned from preference pairs (Bradley-Terry).

Each pair holds a document marked good and one marked bad.  The model gives a
document the score ``weights . features`` and the good one of a pair should score
higher; fitting is logistic regression on the differences of their features.
The pass mark is then set at a quantile of the scores.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.labelled import is_held_out, training_texts
from tabforge.sources.tables import read_table

PASS_SCORE = 0.3

_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_DIGITS = b"0123456789"
_SYMBOLS = b"#*$%&|<>{}=_~^\\"
_MARKS = b".,;:?"


def features(text: str) -> list[float]:
    """What a text looks like, whatever its language: shares of odd characters and of repeats."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    n, size = len(words) or 1, len(raw) or 1
    lines = [line for line in raw.split(b"\n") if line]
    share = lambda removed: (size - len(raw.translate(None, removed))) / size if raw else 0.0
    stuck = sum(map(bytes.__eq__, words, words[1:])) / n
    scale = lambda x: math.log1p(50 * x)
    return [
        scale(share(_SYMBOLS)),
        scale(share(_UPPER)),
        scale(share(_DIGITS)),
        scale(share(_MARKS)),
        scale((raw.count(b"!!") + raw.count(b"??")) / n),
        scale(raw.count(b" | ") / n),
        scale(stuck),
        math.log(n / (len(set(words)) or 1)),
        1 - len(set(lines)) / (len(lines) or 1),
        math.log(size / n),
        math.log(n + 1) / 10,
    ]


@dataclass(frozen=True)
class PairwiseModel:
    weights: np.ndarray
    pass_mark: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; the pass mark maps to ``PASS_SCORE``."""
        margin = rows @ self.weights - self.pass_mark + math.log(PASS_SCORE / (1 - PASS_SCORE))
        return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def _table(rows: list[list[float]]) -> np.ndarray:
    return np.array(rows, dtype=float).reshape(-1, len(features("")))


def fit_pairs(rows: np.ndarray, good: np.ndarray, n_pairs: int = 100_000, penalty: float = 1.0) -> PairwiseModel:
    """Fit on random (good, bad) pairs by Newton steps.

    The pass mark is the quantile of all scores that cuts off as many documents
    as are marked bad.  Without both kinds there is no pair to learn from, and
    every document gets the same passing score.
    """
    if not good.any() or good.all():
        return PairwiseModel(np.zeros(len(features(""))), -1.0)
    pick = np.random.default_rng(7)
    winners = pick.choice(np.flatnonzero(good), n_pairs)
    losers = pick.choice(np.flatnonzero(~good), n_pairs)
    difference = rows[winners] - rows[losers]
    weights = np.zeros(rows.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(difference @ weights, -500, 500)))
        gradient = difference.T @ (1 - chance) - penalty * weights
        curvature = (difference * (chance * (1 - chance))[:, None]).T @ difference
        weights = weights + np.linalg.solve(curvature + penalty * np.eye(len(weights)), gradient)
    scores = rows @ weights
    below, above = np.quantile(scores, [max(0, (~good).mean() - 0.005), min(1, (~good).mean() + 0.005)])
    return PairwiseModel(weights, float((below + above) / 2))


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> PairwiseModel:
    """Fit on at most ``max_labelled`` labelled documents; only their features reach the driver."""

    def describe(batches):
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "row": [features(t) for t in batch["text"]]})

    known = (
        training_texts(docs, labels, "quality", max_labelled)
        .select("text", "label")
        .mapInPandas(describe, "label int, row array<double>")
        .toPandas()
        .sort_values(["label", "row"], key=lambda c: c.map(lambda v: tuple(v) if hasattr(v, "__len__") else v))
    )
    rows = _table(known["row"].tolist())
    return fit_pairs(rows, known["label"].to_numpy() == 1)


def score_quality(docs: DataFrame, model: PairwiseModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add ``score`` for every row's whole text; NULL counts as an empty text."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(_table([features(t) for t in texts])))

    return docs.withColumn(score, scored(F.coalesce(F.col(text), F.lit(""))))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that reach the passing score, in the input's columns."""
    held = docs.select(F.struct("*").alias("doc"), F.col("text"))
    passed = score_quality(held, fit_quality_model(docs, labels)).where(F.col("score") >= PASS_SCORE)
    return passed.select(*(F.col("doc")[c].alias(c) for c in docs.columns))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score from 0 to 1 for every document, and whether it passes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= PASS_SCORE).cast("int").alias("predicted"),
    )
