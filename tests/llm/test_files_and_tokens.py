"""Archives and packed sequences must hold exactly what went in."""

import collections
import io
import os
import zipfile
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tabforge.llm.packing import SEQUENCE_TOKENS, pack_documents
from tabforge.llm.web_archives import mark_revisits, read_packages, write_packages
from tabforge.llm.zip_reader import stored_members
from tabforge.session import scratch_path


def test_pages_come_back_from_their_archives(spark):
    pages = [(1, "http://a/ü b", "<p>é</p>"), (2, None, None), (3, "http://c", "<p>é</p>"), (4, "http://d", ""), (5, "x", "y" * 200_000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    records = read_packages(write_packages(mark_revisits(frame), scratch_path(spark, "archives"))).collect()
    found = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes, r.payload and bytes(r.payload)) for r in records}
    assert found == {
        1: ("revisit", 3, 9, None),
        2: ("revisit", 4, 0, None),
        3: ("response", None, 9, "<p>é</p>".encode()),
        4: ("response", None, 0, b""),
        5: ("response", None, 200_000, b"y" * 200_000),
    }


@pytest.mark.parametrize("limit", [zipfile.ZIP64_LIMIT, 10])
def test_members_are_found_in_plain_and_zip64_directories(monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    made = io.BytesIO()
    with zipfile.ZipFile(made, "w") as package:
        package.writestr("a", b"first member")
        package.writestr("b/c", b"second")
    data = made.getvalue()
    found = {m.name: data[m.data_start : m.data_start + m.size] for m in stored_members(made)}
    assert found == {"a": b"first member", "b/c": b"second"}


def test_page_ids_survive_unchanged(spark):
    big = 2**60 + 3
    pages = [(None, "n", "same"), (big, "a", "same"), (big - 1, "b", "same"), (7, "c", "other"), (7, "d", "other")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    records = read_packages(write_packages(mark_revisits(frame), scratch_path(spark, "archives"))).collect()
    found = sorted((str(r.page_id), r.url, r.refers_to) for r in records)
    assert found == sorted([("None", "n", None), (str(big), "a", None), (str(big - 1), "b", big), ("7", "c", None), ("7", "d", None)])
    empty = mark_revisits(spark.createDataFrame([], frame.schema))
    assert read_packages(write_packages(empty, scratch_path(spark, "archives"))).count() == 0


def test_document_ids_survive_packing(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = [(None, "no id"), (2**60 + 3, "big"), (5, "five"), (5, "five")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    assert sorted(str(r.doc_id) for r in pack_documents(frame, path).collect()) == sorted(str(d) for d, _ in docs)
    assert pack_documents(spark.createDataFrame([], frame.schema), path).count() == 0


def test_packed_pieces_hold_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Invented texts; one quotes the tokenizer's own special token.
    texts = [None, "", "Hello, wörld!", "It's <|endoftext|> here\tand there", "Mixed CASE words " * 2500, "same", "same"]
    packed = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in packed:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array([*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= SEQUENCE_TOKENS
