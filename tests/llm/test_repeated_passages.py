"""Removed passages against a search for every 50-byte string, and the suffix array against plain sorting."""

import random

import numpy as np
import pytest

from tabforge.llm import repeated_passages
from tabforge.llm.repeated_passages import common_prefixes, remove_repeated_passages, suffix_array


@pytest.mark.parametrize("letters", [1, 2, 4, 200])
def test_suffix_array_and_common_prefixes(letters):
    pick = np.random.default_rng(letters)
    data = pick.integers(0, letters, 3000).astype(np.uint8)
    data = np.concatenate([data, [0] * 20, data[500:900], [201], data[500:900], [202]]).astype(np.uint8)
    raw = data.tobytes()
    order, rank = suffix_array(data)
    assert order.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
    assert (rank[order] == np.arange(len(raw))).all()
    shared = common_prefixes(data, order, 50)
    for i in range(1, len(order)):
        a, b = raw[order[i - 1] : order[i - 1] + 50], raw[order[i] : order[i] + 50]
        n = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        assert shared[i] == n


def cut_by_search(rows):
    first = {}
    place = lambda i: 2**63 - 1 if i is None else i
    for i, text in rows:
        raw = (text or "").encode()
        for p in range(len(raw) - 49):
            first[raw[p : p + 50]] = min(place(i), first.get(raw[p : p + 50], place(i)))
    for i, text in rows:
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for p in range(len(raw) - 49):
            if first[raw[p : p + 50]] < place(i):
                gone[p : p + 50] = [True] * 50
        spans = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        yield str(i), len(raw), sum(gone), spans, bytes(b for b, g in zip(raw, gone) if not g)


@pytest.mark.parametrize("common", [3, 1000])
def test_removals_equal_a_search_for_every_window(spark, monkeypatch, common):
    monkeypatch.setattr(repeated_passages, "COMMON_RUNS", common)
    monkeypatch.setattr(repeated_passages, "SORTED_BYTES", 3000)
    monkeypatch.setattr(repeated_passages, "MANY_COPIES", 2)
    monkeypatch.setattr(repeated_passages, "ranges_for", lambda docs, text: 4)
    pick = random.Random(6)
    words = [f"w{i}" for i in range(300)] + ["größe", "日本語", "\x00", "\n"]
    make = lambda n: " ".join(pick.choice(words) for _ in range(n))
    passages = [make(pick.randint(8, 60)) for _ in range(12)] + ["a" * 400, "ab" * 200, "x" * 49, "y" * 50]
    texts = [None, "", "a" * 49, "a" * 50, "a" * 51, "z" * 10_000]
    texts += [make(pick.randint(0, 40)) + pick.choice(passages) + make(pick.randint(0, 9)) + pick.choice(passages) for _ in range(120)]
    rows = list(zip(pick.sample(range(-50, 1000), len(texts)), texts))
    rows += [(2000, texts[20]), (2**60 + 1, texts[20]), (None, texts[21]), (None, make(50) + texts[22]), rows[30], (rows[31][0], texts[32])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, id int")
    found = [(str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_passages(docs).collect()]
    assert sorted(found) == sorted(cut_by_search(rows))


def test_no_documents(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
