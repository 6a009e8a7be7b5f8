"""Held-out accuracy of the classifiers on small invented corpora."""

import random

import pytest

from tabforge.llm.labelled import is_held_out
from tabforge.llm.pairwise_quality import PASS_SCORE, fit_quality_model, keep_good_documents, score_quality
from tabforge.llm.toxicity import fit_toxicity_model, score_toxicity


@pytest.fixture(scope="module")
def corpus(spark):
    pick = random.Random(9)
    rows, labels = [], []
    for i in range(600):
        words = [f"word{pick.randint(0, 300)}" for _ in range(pick.randint(20, 80))]
        bad, toxic = i % 5 == 0, i % 4 == 0
        if toxic:  # an invented insult stands in for real ones
            words[pick.randint(0, 19)] = pick.choice(["blorghead", "Blorghead,"])
        text = " | ".join(words) if bad else " ".join(words) + "."
        rows.append((i, text, "x"))
        labels.append((i, int(not bad), int(toxic)))
    rows += [(600, None, "x"), (601, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    return docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize(
    "label, fit, score, mark",
    [("quality", fit_quality_model, score_quality, PASS_SCORE), ("toxic", fit_toxicity_model, score_toxicity, 0.5)],
)
def test_held_out_documents_are_told_apart(corpus, label, fit, score, mark):
    docs, labels = corpus
    scored = score(docs, fit(docs, labels), score="found")
    assert scored.where("found IS NULL OR found < 0 OR found > 1").count() == 0
    held = scored.join(labels, "doc_id").where(is_held_out(scored["doc_id"])).select("found", label).collect()
    assert len(held) > 80
    assert sum((r.found >= mark) == r[label] for r in held) >= 0.97 * len(held)


def test_one_class_or_no_labels_still_score(corpus):
    docs, labels = corpus
    for known in (labels.limit(0), labels.where("quality = 1 AND toxic = 0")):
        assert keep_good_documents(docs, known).columns == docs.columns
        assert keep_good_documents(docs, known).count() == docs.count()
        assert score_toxicity(docs, fit_toxicity_model(docs, known), score="found").where("found >= 0.5").count() == 0
