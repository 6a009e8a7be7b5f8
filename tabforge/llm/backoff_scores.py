"""How typical a document's wording is of the corpus: stupid-backoff scores from joins.

All words and word pairs of all documents are counted; each pair of a document is
then joined to its count and scores ``count(pair) / count(first word)`` (Brants et
al., "Large Language Models in Machine Translation", 2007).  A pair that occurs in
one document only tells nothing about others and backs off to a fixed fraction of
the second word's own frequency.

Documents are dealt into chunks.  A chunk sends each of its n-grams once, with its
count, to the table part that the n-gram's hash names, and gets the corpus count
back.  However common an n-gram is, a part sees it at most once per chunk.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.hash_ranges import pack, range_of, ranges_for, runs, unpack
from tabforge.llm.words import join_hashes, word_hashes
from tabforge.sources.tables import read_table

BACKOFF = 0.4
TEXT_START, AS_CONTEXT, AS_WORD = np.uint64(3), np.uint64(5), np.uint64(7)
EVERY_WORD = np.uint64(0)  # stands for the n-gram without words, which counts all of them


def text_grams(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Each text's number of words, and three hashes per word: its pair, the word before it and itself."""
    found = [word_hashes(t) for t in texts]
    sizes = np.array([len(w) for w in found], np.int64)
    word = np.concatenate([np.empty(0, np.uint64), *found])
    before = np.roll(word, 1)
    before[(np.cumsum(sizes) - sizes)[sizes > 0]] = TEXT_START
    return sizes, np.stack([join_hashes(before, word), join_hashes(before, AS_CONTEXT), join_hashes(word, AS_WORD)])


def _chunk_counts(n_ranges: int):
    """The chunk's n-grams in the order of their hashes, with their counts, packed by table part."""

    def count(chunk: pd.DataFrame) -> pd.DataFrame:
        sizes, grams = text_grams(chunk["text"])
        found, counts = np.unique(grams, return_counts=True)
        found, counts = np.append(EVERY_WORD, found), np.append(sizes.sum(), counts)
        rows = [
            (chunk["chunk"].iloc[0], part, pack(found[at]), pack(counts[at]))
            for part, at in runs(range_of(found, n_ranges))
        ]
        return pd.DataFrame(rows, columns=["chunk", "part", "grams", "counts"])

    return count


def _corpus_counts(part: pd.DataFrame) -> pd.DataFrame:
    """Replace every chunk's counts by those of all chunks."""
    _, gram = np.unique(unpack(part["grams"]), return_inverse=True)
    totals = np.bincount(gram, unpack(part["counts"], np.int64)).astype(np.int64)[gram]
    ends = np.cumsum(part["grams"].str.len().to_numpy() // 8)
    packed = [pack(totals[a:b]) for a, b in zip([0, *ends[:-1]], ends)]
    return pd.DataFrame({"chunk": part["chunk"], "part": part["part"], "totals": packed})


def _chunk_scores(answers: pd.DataFrame, chunk: pd.DataFrame) -> pd.DataFrame:
    """Score the documents of a chunk with the corpus counts of its n-grams."""
    totals = unpack(answers.sort_values("part")["totals"], np.int64)
    n_corpus, totals = totals[0], totals[1:]
    sizes, grams = text_grams(chunk["text"])
    found, gram = np.unique(grams, return_inverse=True)
    pair, context, word = gram.reshape(grams.shape)
    codes, ids = pd.factorize(chunk["doc_id"], use_na_sentinel=False)
    doc = np.repeat(codes, sizes)
    _, at, own = np.unique(doc * len(found) + pair, return_inverse=True, return_counts=True)
    known = totals[pair] > own[at]
    share = np.where(known, totals[pair] / totals[context], BACKOFF * totals[word] / max(n_corpus, 1))
    n_words = np.bincount(doc, minlength=len(ids))
    sums = np.bincount(doc, np.log10(share), minlength=len(ids))
    mean = np.divide(sums, n_words, out=np.full(len(ids), np.nan), where=n_words > 0)
    return pd.DataFrame({"doc_id": ids, "n_words": n_words, "score": mean})


def backoff_scores(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``doc_id``, ``n_words`` and ``score``, the mean log10 score of the document's words.

    The first word follows a start mark; A-Z count as lower case.  Documents
    without words (or with a NULL text) have ``n_words`` 0 and a NULL score.  Rows
    that repeat an id, or have none, count as one document.
    """
    n = ranges_for(docs, text)
    id_type = docs.schema[key].dataType
    chunks = docs.select(
        F.pmod(F.xxhash64(key), F.lit(n)).alias("chunk"), F.col(key).cast("string").alias("doc_id"), F.col(text).alias("text")
    )
    counts = chunks.groupBy("chunk").applyInPandas(_chunk_counts(n), "chunk long, part long, grams binary, counts binary")
    totals = counts.groupBy("part").applyInPandas(_corpus_counts, "chunk long, part long, totals binary")
    scores = (
        totals.groupBy("chunk")
        .cogroup(chunks.groupBy("chunk"))
        .applyInPandas(_chunk_scores, "doc_id string, n_words long, score double")
    )
    return scores.withColumn("doc_id", F.col("doc_id").cast(id_type))


def document_backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's wording against the whole corpus."""
    return backoff_scores(read_table(spark, data_dir, "documents"))
