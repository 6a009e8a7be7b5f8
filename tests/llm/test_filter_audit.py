"""Filters applied one document at a time must lose the same documents as the audit counts."""

import random
import re
from itertools import permutations

from tabforge.llm.filter_audit import audit_filters


def failed_filters(doc_id, text, docs):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    fails = set()
    if len(words) < 100:
        fails.add("A")
    if 100 * len(set(words)) < 80 * len(words):
        fails.add("B")
    if 100 * len(re.findall("[A-Z]", text)) > 10 * len(text):
        fails.add("C")
    if re.search(r"[#$%&*|]", text):
        fails.add("D")
    smaller = [d for d, t, *_ in docs if d is not None and (t or "") == text and (doc_id is None or d < doc_id)]
    return fails | ({"E"} if smaller else set())


def test_audit_equals_filters_applied_one_by_one(spark):
    pick = random.Random(4)
    texts = [None, "", "  é\tÜ", "A" * 11 + "é" * 89, "# ", " x", "x "]
    for _ in range(40):
        words = [pick.choice(["é{}", "Wort{}", "{}", "IN{}"]).format(pick.randint(0, pick.choice([30, 3000]))) for _ in range(pick.choice([99, 100, 150]))]
        texts.append(pick.choice([" ", "\n", " \t"]).join(words) + pick.choice(["", " &", " x x"]))
    docs = [(i * 3 % 101, pick.choice(texts), pick.choice(["de", "", None]), "more") for i in range(100)]
    docs += [(2**60 + 1, texts[9], "de", ""), (2**60, texts[9], "", ""), (None, texts[9], "fr", ""), (None, "only here", "fr", ""), docs[0]]
    labels = [(d, pick.choice([0, 1, None]), pick.choice([0, 1, None])) for d in [*range(0, 101, 2), 2**60]]
    found = {
        (r.part, r.filter_order, r.step): tuple(r)[3:]
        for r in audit_filters(
            spark.createDataFrame(docs, "doc_id long, text string, lang string, part string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        ).collect()
    }
    assert len(found) == 3 * 600
    good, toxic = {d for d, q, _ in labels if q == 1}, {d for d, _, t in labels if t == 1}
    for part in ("de", "", "fr"):
        own = [(d, failed_filters(d, t or "", docs)) for d, t, lang, _ in docs if (lang or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        expected = {}
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                removed = [d for d, f in left if letter in f]
                gone = len(own) - len(left)
                left = [(d, f) for d, f in left if letter not in f]
                failing = sum(letter in f for _, f in own)
                shapley[letter] += len(removed)
                assert gone + len(removed) + len(left) == len(own)
                expected["".join(order), step] = (
                    len(left), len(removed), failing - len(removed), sum(f == {letter} for _, f in own),
                    sum(d in good for d in removed), sum(d in toxic for d in removed),
                )
        for (order, step), counts in expected.items():
            assert found[part, order, step] == (*counts, shapley[order[step - 1]])


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
