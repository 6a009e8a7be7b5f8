"""Toxicity scores from a small convolutional network over hashed word embeddings.

Words are hashed and looked up in an embedding table; filters of several widths
slide over the text, each keeps its strongest response anywhere in it, and a
linear layer turns those into a score.  The network is trained in numpy on a
bounded sample of labelled texts.  What counts as toxic is then calibrated for
each language, which is recognised from the text alone.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.labelled import is_held_out, training_texts
from tabforge.sources.tables import read_table

WIDTHS = (1, 2, 3)

# Very common words by which a text's language is told.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "that", "is", "was", "with"),
    "de": ("der", "die", "und", "das", "ist", "nicht", "den", "mit"),
    "fr": ("le", "les", "et", "des", "est", "une", "du", "dans"),
    "es": ("el", "los", "y", "que", "las", "por", "con", "del"),
}

_LETTERS_ONLY = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def _text_words(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").lower().translate(_LETTERS_ONLY).split()


_LANGUAGE_OF = {w.encode(): lang for lang, words in COMMON_WORDS.items() for w in words}


def language_of(words: list[bytes]) -> str:
    """The language whose common words occur most often; English if none does."""
    found = dict.fromkeys(COMMON_WORDS, 0)
    for w in words:
        if w in _LANGUAGE_OF:
            found[_LANGUAGE_OF[w]] += 1
    return max(found, key=found.get)


def _hash(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


@dataclass
class ConvolutionModel:
    """``known`` holds the sorted hashes of words with an embedding; all others count as silence."""

    known: np.ndarray
    embeddings: np.ndarray
    filters: dict[int, np.ndarray]
    biases: dict[int, np.ndarray]
    output: np.ndarray
    offset: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)

    def rows_of(self, hashes: np.ndarray) -> np.ndarray:
        """Embedding rows of a text's words; row 0 is silence.  Silence pads both ends."""
        rows = np.zeros(len(hashes) + 2 * (max(WIDTHS) - 1), dtype=np.int64)
        if len(self.known) and len(hashes):
            at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
            rows[max(WIDTHS) - 1 : len(rows) - max(WIDTHS) + 1] = np.where(self.known[at] == hashes, at + 1, 0)
        return rows

    def pool(self, rows: np.ndarray) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """Each filter's strongest response and where it was."""
        words, pooled, places = self.embeddings[rows], [], {}
        for width, weights in self.filters.items():
            n = len(rows) - width + 1
            response = sum(words[i : i + n] @ weights[i] for i in range(width))
            places[width] = response.argmax(axis=0)
            pooled.append(response[places[width], np.arange(response.shape[1])] + self.biases[width])
        return np.concatenate(pooled), places

    def margin(self, hashes: np.ndarray) -> float:
        return float(np.maximum(self.pool(self.rows_of(hashes))[0], 0) @ self.output + self.offset)

    def score(self, text: str) -> float:
        """From 0 to 1; half is the threshold of the text's language."""
        words = _text_words(text)
        margin = self.margin(_hash(words)) - self.thresholds.get(language_of(words), 0.0)
        return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))


def train_network(
    texts: list[np.ndarray],
    toxic: np.ndarray,
    size: int = 8,
    n_filters: int = 6,
    min_texts: int = 3,
    passes: int = 4,
    rate: float = 0.05,
) -> ConvolutionModel:
    """Fit by stochastic gradient steps with per-weight rates (Adagrad).

    Words in fewer than ``min_texts`` training texts get no embedding: they could
    only help to learn single texts by heart.
    """
    pick = np.random.default_rng(11)
    distinct = [np.unique(t) for t in texts]
    every = np.concatenate(distinct) if texts else np.zeros(0, np.uint64)
    hashes, place, n_texts = np.unique(every, return_inverse=True, return_counts=True)
    n_toxic = np.bincount(place, np.repeat(toxic, [len(d) for d in distinct]), len(hashes))
    common = n_texts >= min_texts
    known = hashes[common]
    model = ConvolutionModel(
        known,
        np.vstack([np.zeros((1, size)), pick.normal(0, 0.1, (len(known), size))]),
        {w: pick.normal(0, 0.3, (w, size, n_filters)) for w in WIDTHS},
        {w: np.zeros(n_filters) for w in WIDTHS},
        np.abs(pick.normal(0, 0.3, n_filters * len(WIDTHS))) * np.tile([1, -1], 99)[: n_filters * len(WIDTHS)],
    )
    # One dimension starts from how surely a word goes with toxic texts, and one filter reads it.
    model.embeddings[1:, 0] = _association(n_toxic[common], n_texts[common], toxic)
    model.filters[1][0, 0, 0] = model.output[0] = 1.0
    if not toxic.any() or toxic.all():
        model.output[:] = 0
        model.offset = 2.0 if len(toxic) and toxic.all() else -2.0
        return model
    seen = {id(a): np.full(a.shape, 1e-2) for a in _weights(model)}
    seen_offset = 1e-2
    rows = [model.rows_of(t) for t in texts]
    weight = np.where(toxic, min(5.0, (~toxic).sum() / toxic.sum()), 1.0)

    def step(array: np.ndarray, at, gradient: np.ndarray) -> None:
        past = seen[id(array)]
        past[at] += gradient**2
        array[at] -= rate * gradient / np.sqrt(past[at])

    for _ in range(passes):
        for i in pick.permutation(len(rows)):
            pooled, places = model.pool(rows[i])
            active = np.maximum(pooled, 0)
            chance = 1 / (1 + np.exp(-np.clip(active @ model.output + model.offset, -30, 30)))
            error = (chance - toxic[i]) * weight[i]
            if abs(error) < 1e-3:
                continue
            back = error * model.output * (pooled > 0)
            step(model.output, slice(None), error * active + 1e-4 * model.output)
            seen_offset += error**2
            model.offset -= rate * error / np.sqrt(seen_offset)
            for k, width in enumerate(WIDTHS):
                own = back[k * n_filters : (k + 1) * n_filters]
                if not own.any():
                    continue
                step(model.biases[width], slice(None), own)
                for offset in range(width):
                    at = rows[i][places[width] + offset]
                    to_words = own[:, None] * model.filters[width][offset].T
                    step(model.filters[width], offset, (model.embeddings[at] * own[:, None]).T)
                    found, where = np.unique(at, return_inverse=True)
                    total = np.zeros((len(found), size))
                    np.add.at(total, where, to_words)
                    total[found == 0] = 0
                    step(model.embeddings, found, total)
    return model


def _association(n_toxic: np.ndarray, n_texts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Log odds ratio of a word in toxic and other texts, less two standard errors; at least 0."""
    n_clean = n_texts - n_toxic
    ratio = np.log((n_toxic + 0.5) / (toxic.sum() - n_toxic + 0.5)) - np.log(
        (n_clean + 0.5) / ((~toxic).sum() - n_clean + 0.5)
    )
    return np.maximum(ratio - 2 * np.sqrt(1 / (n_toxic + 0.5) + 1 / (n_clean + 0.5)), 0)


def _weights(model: ConvolutionModel) -> list[np.ndarray]:
    return [model.embeddings, model.output, *model.filters.values(), *model.biases.values()]


def best_threshold(margins: np.ndarray, toxic: np.ndarray) -> float:
    """The cut with the fewest mistakes, a missed toxic text counting double; the middle one of equals."""
    order = np.argsort(margins)
    cuts = np.concatenate([[margins.min() - 1], (margins[order][1:] + margins[order][:-1]) / 2, [margins.max() + 1]])
    missed = np.concatenate([[0], np.cumsum(toxic[order])])
    alarms = (~toxic).sum() - np.concatenate([[0], np.cumsum(~toxic[order])])
    mistakes = 2 * missed + alarms
    best = np.flatnonzero(mistakes == mistakes.min())
    return float((cuts[best[0]] + cuts[best[-1]]) / 2)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, max_labelled: int = 8_000) -> ConvolutionModel:
    """Train on at most ``max_labelled`` labelled texts; only their word hashes reach the driver.

    A quarter of the sample sets the thresholds.  A language with fewer than ten
    toxic texts there uses the threshold of all languages together.
    """

    def hashed(batches):
        for batch in batches:
            words = [_text_words(t) for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "label": batch["label"],
                    "language": [language_of(w) for w in words],
                    "words": [_hash(w).tobytes() for w in words],
                }
            )

    sample = (
        training_texts(docs, labels, "toxic", max_labelled)
        .mapInPandas(hashed, "doc_id long, label int, language string, words binary")
        .toPandas()
        .sort_values(["doc_id", "words"])
    )
    texts = [np.frombuffer(w, np.uint64) for w in sample["words"]]
    toxic, language = sample["label"].to_numpy() == 1, sample["language"].to_numpy()
    checks = np.arange(len(texts)) % 4 == 3
    model = train_network([t for t, c in zip(texts, checks) if not c], toxic[~checks])
    if toxic[checks].any():
        margins = np.array([model.margin(t) for t, c in zip(texts, checks) if c])
        shared = best_threshold(margins, toxic[checks])
        for name in COMMON_WORDS:
            own = language[checks] == name
            enough = toxic[checks][own].sum() >= 10
            model.thresholds[name] = best_threshold(margins[own], toxic[checks][own]) if enough else shared
    return model


def score_toxicity(docs: DataFrame, model: ConvolutionModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add ``score`` for every row's whole text; NULL counts as an empty text."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype=float)

    return docs.withColumn(score, scored(F.coalesce(F.col(text), F.lit(""))))


def document_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score from 0 to 1 for every document, and whether it counts as toxic."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
