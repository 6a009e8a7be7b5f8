"""Conversations must read back exactly, whatever their texts hold."""

import collections
import hashlib
import random

from tabforge.llm.chat_format import conversation_digests

# Invented fragments that imitate the template's own marks and escapes.
FRAGMENTS = ["<", "|", "~", "nl", "im_end", "|>", "\n", "a", "<|im_end|>", "<|im_start|>", "\\", "$1", "é", "<nl|", " "]


def test_any_text_reads_back(spark):
    pick = random.Random(3)
    join = lambda n: "".join(pick.choices(FRAGMENTS, k=pick.randint(0, n)))
    rows = [
        (i // 3, pick.choice([i % 3, None]), join(3) if i % 5 == 0 else pick.choice(["user", "assistant", None]), join(7) or None)
        for i in range(3000)
    ]
    turns = collections.defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((-1 if turn is None else turn, role or "", text or ""))
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    expected = {}
    for conv, own in turns.items():
        own.sort()
        trained = "".join(t for _, role, t in own if role == "assistant")
        expected[conv] = (len(own), digest("".join(f"{r}\n{t}\n" for _, r, t in own)), len(trained), digest(trained))
    found = conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r[0]: tuple(r)[1:5] for r in found.collect()} == expected
