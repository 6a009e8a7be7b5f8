"""Similarity joins against comparisons of all pairs on small invented rows."""

import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from tabforge.llm import similar_documents, similar_vectors
from tabforge.llm.similar_documents import Similarity, keep_one_of_each_group, similar_groups


def components(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def shingles(text, n):
    words = (text or "").encode().lower().split()
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + min(n, len(words))]) for i in range(max(1, len(words) - n + 1)))


@pytest.mark.parametrize("rule", [Similarity(), Similarity(90, 3), Similarity(60, 1)])
def test_document_groups_equal_all_pairs(spark, monkeypatch, rule):
    monkeypatch.setattr(similar_documents, "BLOCK_SETS", 16)
    pick = random.Random(5)
    texts = {0: None, 1: "", 2: "Two words", 3: "two WORDS", 4: "É x", 5: "é x"}
    for base in range(6):
        words = [f"w{pick.randint(0, 400)}" for _ in range(pick.choice([4, 12, 60, 200]))]
        for _ in range(25):
            changed = [w if pick.random() > 0.015 else f"z{pick.randint(0, 99)}" for w in words]
            texts[len(texts)] = " ".join(changed)
    sets = {i: shingles(t, rule.shingle_words) for i, t in texts.items()}
    linked = [
        (i, j)
        for i in sets
        for j in sets
        if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= rule.percent * len(sets[i] | sets[j])
    ]
    docs = spark.createDataFrame([(i, t, i) for i, t in texts.items()], "doc_id long, text string, id long")
    found = {r.id: (r.n_shingles, r.component_id) for r in similar_groups(docs, rule).collect()}
    assert found == {i: (len(sets[i]), c) for i, c in components(sets, linked).items()}
    kept = keep_one_of_each_group(docs, rule)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {c for _, c in found.values()}


def test_rows_without_an_id_or_with_a_shared_one_are_kept(spark):
    first, second, third, fourth = (" ".join(f"{name}{i}" for i in range(40)) for name in "abcd")
    big = 2**60 + 1
    rows = [
        (None, first), (None, first), (None, second), (None, None), (None, None),
        (7, third), (7, fourth), (7, third), (8, fourth + " more"), (big, second), (9, None), (9, ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in keep_one_of_each_group(docs).collect()]
    expected = {(None, first), (big, second), (None, None), (7, third), (7, fourth), (9, None), (9, "")}
    assert len(kept) == len(expected) and set(kept) == expected
    groups = sorted((str(r.id), r.n_shingles, str(r.component_id)) for r in similar_groups(docs).collect())
    assert len(groups) == len(rows)
    assert groups.count(("None", 36, "None")) == 2 and ("None", 36, str(big)) in groups and ("8", 37, "7") in groups


def test_vector_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "CELL_VECTORS", 20)
    monkeypatch.setattr(similar_vectors, "BLOCK_VECTORS", 16)
    pick = np.random.default_rng(2)
    centres = pick.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + pick.normal(scale=0.12, size=8)).tolist(), i % 2) for i in range(300)]
    rows += [(300, None, 1), (301, [0.0] * 8, 1), (302, [float("nan")] * 8, 1), (303, rows[0][1], None), (304, [None] * 8, 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors.linked_vectors(frame).collect()}
    unit = np.array([r[1] for r in rows[:300]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.98
    linked = [(i, j) for i in range(300) for j in range(300) if i != j and near[i, j] and i % 2 == j % 2]
    group = components(range(305), linked)
    assert len(linked) > 500
    assert found == {i: (sum(a == i for a, _ in linked), group[i]) for i in range(305)}


def test_vectors_without_an_id_or_with_a_shared_one(spark):
    big, near = 2**60 + 1, [1.0, 0.001]
    rows = [(None, [1.0, 0.0], 1), (None, [0.0, 1.0], 1), (big, near, 1), (big + 1, [0.0, -1.0], 1), (7, [-1.0, 0.0], 1), (7, near, 1)]
    schema = "vec_id long, embedding array<double>, label int"
    found = similar_vectors.linked_vectors(spark.createDataFrame(rows, schema)).collect()
    expected = [(None, 2, 7, False), (None, 0, None, True), (big, 2, 7, False), (big + 1, 0, big + 1, True), (7, 0, 7, True), (7, 2, 7, True)]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert similar_vectors.linked_vectors(spark.createDataFrame([], schema)).count() == 0
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_signing_keeps_few_copies_of_the_signatures():
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(300)) for _ in range(1500)]  # made up for the test
    batch = pd.DataFrame({"id": range(len(texts)), "text": texts})

    class Docs:
        def mapInPandas(self, sign, schema):
            return sign(iter([batch, batch]))

    tracemalloc.start()
    try:
        for rows in similar_documents._signature_rows(Docs(), Similarity(), 16):
            size = rows["signatures"].map(len).sum()
            del rows
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 7 * size, peak / size
