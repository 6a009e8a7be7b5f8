"""Pack tokenized documents into sequences of fixed length with little padding.

Documents longer than a sequence are cut; all pieces are then placed by their
lengths alone.  Going from the longest length to the shortest, all pieces of a
length go where most room is left, many sequences at a time, so the work depends
on the number of different lengths, not of documents.  The outcome says for each
length which ranks go where, and pieces find their place by their rank.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.running_totals import slices_for, with_running_total
from tabforge.llm.token_ids import ID_BYTES, piece_tokenizer
from tabforge.session import checkpoint_root
from tabforge.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 1
TEXTS_AT_ONCE = 500


@dataclass(frozen=True)
class Places:
    """Runs of pieces of one length: ranks from ``rank`` on go to sequences from ``sequence`` on, at ``offset``."""

    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def find(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each piece."""
        runs = {n: np.flatnonzero(self.length == n) for n in np.unique(lengths)}
        sequences, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        for n, own in runs.items():
            pieces = np.flatnonzero(lengths == n)
            run = own[np.searchsorted(self.rank[own], ranks[pieces], side="right") - 1]
            sequences[pieces] = self.sequence[run] + ranks[pieces] - self.rank[run]
            offsets[pieces] = self.offset[run]
        return sequences, offsets


def place_lengths(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> Places:
    """Place ``counts[length]`` pieces of each length, longest first, into the emptiest sequences that fit."""
    by_room: dict[int, list[tuple[int, int]]] = defaultdict(list)
    runs, n_sequences = [], 0
    for length in sorted(counts, reverse=True):
        placed = 0
        while placed < counts[length]:
            room = max((r for r, alike in by_room.items() if alike), default=0)
            left = counts[length] - placed
            if room >= length:
                first, alike = by_room[room].pop()
                n = min(left, alike)
                if n < alike:
                    by_room[room].append((first + n, alike - n))
            else:
                first, n, room = n_sequences, left, capacity
                n_sequences += n
            runs.append((length, placed, first, capacity - room))
            if room > length:
                by_room[room - length].append((first, n))
            placed += n
    table = np.array(runs, dtype=np.int64).reshape(-1, 4)
    return Places(*table.T)


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    text: str = "text",
    key: str = "doc_id",
    capacity: int = SEQUENCE_TOKENS,
    with_columns: Sequence[str] = (),
) -> DataFrame:
    """Token ids of all documents, cut into pieces of at most ``capacity``.

    Returns ``doc_id``, the columns named in ``with_columns``, ``start`` (ids of the document before the piece),
    ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit).  A
    document ends with id 1; a NULL or empty text has only that.  Repeated rows
    are separate documents.
    """
    end, cut = np.array([END_ID], "<u4").tobytes(), capacity * ID_BYTES
    others = [f for f in docs.schema.fields if f.name in with_columns]
    names = ["doc_id", *(f.name for f in others), "start", "doc_tokens", "ids"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = piece_tokenizer(tokenizer_path)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                some = batch.slice(at, TEXTS_AT_ONCE)
                pieces = [
                    (row, i // ID_BYTES, len(ids) // ID_BYTES, ids[i : i + cut])
                    for row, ids in enumerate(x + end for x in tokenizer.encode(some.column("text").to_pylist()))
                    for i in range(0, len(ids), cut)
                ]
                rows, *made = zip(*pieces)
                kept = [some.column(c).take(pa.array(rows)) for c in names[:-3]]
                made = [pa.array(m, t) for m, t in zip(made, (pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays(kept + made, names)

    texts = docs.select(
        F.col(key).cast("long").alias("doc_id"), *with_columns, F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    kept = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in others)
    pieces = texts.mapInArrow(encode, f"doc_id long, {kept}start long, doc_tokens long, ids binary")
    return pieces.withColumn("length", (F.octet_length("ids") / ID_BYTES).cast("long"))


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``start`` and ``length``.

    Only the counts of the at most ``capacity`` different lengths reach the driver.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = place_lengths(counts, capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        sequence, offset = places.find(lengths.to_numpy(), ranks.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    ranked = with_running_total(
        pieces.withColumn("one", F.lit(1)),
        ["length"],
        F.xxhash64("doc_id", "start"),
        ["doc_id", "start"],
        "one",
        slices_for(sum(counts.values())),
        "rank",
    )
    return ranked.withColumn("place", place("length", F.col("rank").cast("long"))).select(
        *pieces.columns, "place.sequence_id", "place.offset"
    )


def _default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _pack_part(part: pa.Table) -> pa.Table:
    """The finished sequences of one part of the training order."""
    lengths = part["length"].to_numpy()
    by_length = np.argsort(lengths, kind="stable")
    found, first, counts = np.unique(lengths[by_length], return_index=True, return_counts=True)
    ranks = np.empty(len(lengths), np.int64)
    ranks[by_length] = np.arange(len(lengths)) - np.repeat(first, counts)
    sequence, offset = place_lengths(dict(zip(found.tolist(), counts.tolist()))).find(lengths, ranks)
    in_place = np.lexsort((offset, sequence))
    pieces = part.take(pa.array(in_place))
    starts = np.append(np.flatnonzero(np.diff(sequence[in_place], prepend=-1)), len(in_place)).astype(np.int32)
    tokens = np.append(0, np.cumsum(lengths[in_place]))[starts].astype(np.int32)
    ids = np.frombuffer(b"".join(pieces["ids"].to_pylist()), "<i4")
    number = int(part["part"][0].as_py()) << 24
    columns = {
        "sequence_id": pa.array(number + np.arange(len(starts) - 1)),
        "token_ids": pa.ListArray.from_arrays(pa.array(tokens), pa.array(ids)),
        "doc_ids": pa.ListArray.from_arrays(pa.array(starts), pieces["doc_id"].combine_chunks()),
        "piece_tokens": pa.ListArray.from_arrays(pa.array(starts), pieces["length"].combine_chunks()),
    }
    return pa.table(columns)


def training_sequences(docs: DataFrame, part: Column, tokenizer_path: str | None = None) -> DataFrame:
    """Finished training sequences that keep a given training order.

    ``part`` numbers the successive parts of the order, from 0; each is packed by
    itself in one task, so it should hold some thousand documents.  Returns
    ``sequence_id`` (rising with the parts), ``token_ids``, and for the pieces inside
    ``doc_ids`` and ``piece_tokens``.  Every document's ids end with id 1; documents
    longer than a sequence are cut.
    """
    pieces = tokenize_pieces(docs.withColumn("part", part), tokenizer_path or _default_tokenizer(), with_columns=["part"])
    return pieces.groupBy("part").applyInArrow(
        _pack_part, "sequence_id long, token_ids array<int>, doc_ids array<long>, piece_tokens array<long>"
    )


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids.

    The tokenizer is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names,
    unless another is given; every executor must find it under the same path.
    """
    described = tokenize_pieces(docs, tokenizer_path or _default_tokenizer()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    checkpoint_root(docs.sparkSession)
    return pack_pieces(described.checkpoint())


def packed_document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents of a folder into sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"))
