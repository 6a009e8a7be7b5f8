"""The whole way from raw documents to training sequences."""

import os

import numpy as np
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

import corpus_pipeline
from tabforge.llm.packing import SEQUENCE_TOKENS
from tabforge.sources.tables import read_table


def test_sequences_hold_the_kept_documents_in_training_order(spark, small_dir, tmp_path):
    docs, before = read_table(spark, small_dir, "documents"), None
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        stage(spark, docs, small_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        if name != "packing":
            assert docs.columns == before.columns and docs.count() > 50
    in_order = [tuple(r) for f in sorted((tmp_path / "source mix").glob("part-*")) for r in spark.read.parquet(str(f)).select("doc_id", "text").collect()]
    sequences = docs.orderBy("sequence_id").collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.decoder = ByteLevel()
    found = {}
    for s in sequences:
        assert len(s.token_ids) == sum(s.piece_tokens) <= SEQUENCE_TOKENS
        at = 0
        for doc, n in zip(s.doc_ids, s.piece_tokens):
            found.setdefault(doc, []).append(tuple(s.token_ids[at : at + n]))
            at += n
    readings = {}
    for doc, text in in_order:
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        readings.setdefault(doc, []).extend(tuple(ids[i : i + SEQUENCE_TOKENS]) for i in range(0, len(ids), SEQUENCE_TOKENS))
    assert {d: sorted(p) for d, p in found.items()} == {d: sorted(p) for d, p in readings.items()}
    whole = [s for s in sequences if s.token_ids[s.piece_tokens[0] - 1] == 1 and len(found[s.doc_ids[0]]) == 1]
    assert whole
    for s in whole:  # the first document of a sequence can be read back from it
        text = next(t for d, t in in_order if d == s.doc_ids[0])
        read = tokenizer.decode(s.token_ids[: s.piece_tokens[0] - 1])
        assert read.replace("</w>", "").replace(" ", "") == "".join(text.lower().split())


def test_parts_of_the_training_order_stay_apart(spark, monkeypatch, small_dir, tmp_path):
    monkeypatch.setattr(corpus_pipeline, "PART_DOCUMENTS", 40)
    read_table(spark, small_dir, "documents").where("doc_id IS NOT NULL").orderBy("doc_id").write.parquet(str(tmp_path / "docs"))
    made = corpus_pipeline.pack_sequences(spark, spark.read.parquet(str(tmp_path / "docs")), small_dir).orderBy("sequence_id").collect()
    spans, last = {}, -1
    for s in made:
        low, high = spans.get(s.sequence_id >> 24, (np.inf, -np.inf))
        spans[s.sequence_id >> 24] = min(low, *s.doc_ids), max(high, *s.doc_ids)
    assert len(spans) > 3
    for part in sorted(spans):
        assert spans[part][0] > last
        last = spans[part][1]
