"""Remove passages that an earlier document already holds, byte for byte.

Every string of 50 bytes (a window) that also starts in a document with a smaller
id is cut.  Comparing all suffixes of a corpus in one place is impossible, so
windows are dealt out by their content: a window's key is the smallest hash of the
24-byte strings inside it.  Equal windows have equal keys, and neighbouring windows
mostly share theirs, so a run of windows with one key travels as one short piece.

1. Documents are dealt into shards, copies of a text together.  Each sends its sorted keys, and the sorted
   lists of all shards are merged by binary search.  Keys of a single run are done.
2. The pieces of the other keys meet by key.  A suffix array over them
   (Larsson and Sadakane, "Faster suffix sorting", 2007) with common prefixes
   (Kasai et al., 2001) brings equal windows together and shows their smallest id.
3. What they found is cut from the documents of each shard.

Pieces of a very common key could fill a task.  Their windows are sent one by one,
each under its own hash, and once per shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.hash_ranges import pack, range_of, ranges_for, runs, unpack
from tabforge.llm.words import join_hashes
from tabforge.sources.tables import read_table

WINDOW = 50
GRAM = 24
COMMON_RUNS = 20_000  # a key with more runs is common; so many pieces fit under one suffix array
LONGEST_RUN = 4096  # windows in a piece
SORTED_BYTES = 2_000_000  # of pieces under one suffix array, unless one key has more
SLICE_BYTES = 1 << 20  # of text hashed at a time
LANES = 4096
MANY_COPIES = 5_000  # copies of one text that share a shard
PIECE_SCHEMA = "part long, key long, id long, shard long, row long, starts array<long>, size long, piece binary"


def _eight_bytes(data: np.ndarray, order: str) -> np.ndarray:
    """The eight bytes from every position on as one number; zeros follow the end."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ndarray(len(data), f"{order}u8", padded, strides=(1,)).astype(np.uint64)


def suffix_array(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of their suffixes, and each position's place in it.

    Suffixes are sorted by eight bytes first.  Then only groups that are still equal
    are sorted again, by the place of what follows, which doubles the sorted length.
    """
    n = len(data)
    front = _eight_bytes(data, ">")
    order = np.argsort(front)
    front = front[order]
    first = np.append(True, front[1:] != front[:-1])
    group = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    rank = np.zeros(n + 1, np.int64)  # counted from 1; the empty suffix has 0
    rank[order] = group + 1
    length = 8
    unsorted = np.flatnonzero(~(first & np.append(first[1:], True)))
    while len(unsorted) and length < n:
        suffixes = order[unsorted]
        key = (rank[suffixes] << 32) | rank[np.minimum(suffixes + length, n)]
        by_key = np.argsort(key)
        suffixes, key = suffixes[by_key], key[by_key]
        first = np.append(True, key[1:] != key[:-1])
        order[unsorted] = suffixes
        rank[suffixes] = np.maximum.accumulate(np.where(first, unsorted, 0)) + 1
        unsorted = unsorted[~(first & np.append(first[1:], True))]
        length *= 2
    return order, rank[:n] - 1


def common_prefixes(data: np.ndarray, order: np.ndarray, longest: int = WINDOW) -> np.ndarray:
    """For each place in the order, the bytes its suffix shares with the one before, at most ``longest``.

    A suffix shares at least one byte less with its neighbour than the suffix one
    position earlier did, so comparing goes on from there.  Many stretches of the
    text are walked side by side.
    """
    n = len(data)
    before = np.empty(n, np.int64)
    before[order[0]], before[order[1:]] = n, order[:-1]
    eight = np.append(_eight_bytes(data, "<"), np.zeros(longest + 8, np.uint64))
    shared = np.zeros(n, np.int64)
    lanes = min(LANES, n)
    at = np.arange(lanes) * n // lanes
    end = np.append(at[1:], n)
    known = np.zeros(lanes, np.int64)
    while len(at):
        other = before[at]
        differ = eight[at + known] ^ eight[other + known]
        lowest = (differ & -differ).astype(float)
        known = known + np.where(differ == 0, 8, (np.frexp(lowest)[1] - 1) >> 3)
        known = np.where(other == n, 0, np.minimum(known, longest))  # the first suffix has none before it
        done = (differ != 0) | (known == longest) | (other == n)
        shared[at[done]] = known[done]
        known = np.where(done, np.maximum(known - 1, 0), known)
        at = at + done
        left = at < end
        at, end, known = at[left], end[left], known[left]
    return shared[order]


def window_keys(data: np.ndarray) -> np.ndarray:
    """The key of every window: the smallest hash of its 24-byte strings."""
    eight = _eight_bytes(data, "<")[: len(data) - 7]
    least = join_hashes(join_hashes(eight[:-16], eight[8:-8]), eight[16:])
    width, wanted = 1, WINDOW - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    return least


def window_runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one key, over texts that lie end to end: first and last window, and key."""
    starts = np.append(0, ends[:-1])
    long_enough = ends - starts >= WINDOW
    inside = _covered(len(data), starts[long_enough], ends[long_enough] - WINDOW + 1)
    found = []
    for at in range(0, max(1, len(data) - WINDOW + 1), SLICE_BYTES):
        within = inside[at : at + SLICE_BYTES]
        if not within.any():
            continue
        keys = window_keys(data[at : at + len(within) + WINDOW - 1])
        within = within[: len(keys)]
        breaks = np.append(True, (keys[1:] != keys[:-1]) | (within[1:] != within[:-1]))
        breaks[::LONGEST_RUN] = True
        first = np.flatnonzero(breaks)
        last = np.append(first[1:], len(keys)) - 1
        used = within[first]
        spread = join_hashes(keys[first[used]], np.uint64(11))  # the smallest hashes all lie at the low end
        found.append((at + first[used], at + last[used], spread))
    none = np.empty(0, np.int64)
    return tuple(np.concatenate(x) for x in zip((none, none, none.astype(np.uint64)), *found))


def _covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in a stretch."""
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:size], dtype=np.int32) > 0


def _stretches(flags: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place and end of every run of True; a run ends where a text starts."""
    fresh = np.zeros(len(flags) + 1, bool)
    fresh[starts] = True
    first = flags & (fresh[:-1] | ~np.append(False, flags[:-1]))
    last = flags & (fresh[1:] | ~np.append(flags[1:], False))
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def _joined(shard: pd.DataFrame) -> tuple[pd.DataFrame, bytes, np.ndarray]:
    """The shard's rows in a fixed order, their texts end to end, and where each ends."""
    ids, texts = shard["id"].tolist(), shard["text"].tolist()
    rows = shard.iloc[sorted(range(len(ids)), key=lambda i: (ids[i], texts[i]))]
    return rows, b"".join(rows["text"]), np.cumsum(rows["text"].map(len).to_numpy(np.int64))


def _shard_keys(n_parts: int):
    """The keys of a shard's runs in order, packed by part."""

    def collect(shard: pd.DataFrame) -> pd.DataFrame:
        _, data, ends = _joined(shard)
        keys = np.sort(window_runs(np.frombuffer(data, np.uint8), ends)[2])
        rows = [(shard["shard"].iloc[0], part, pack(keys[at])) for part, at in runs(range_of(keys, n_parts))]
        return pd.DataFrame(rows, columns=["shard", "part", "keys"])

    return collect


def _merge_keys(part: pd.DataFrame) -> pd.DataFrame:
    """Tell every shard for each of its keys whether it has one run in the corpus (0), several (1) or very many (2)."""
    lists = [unpack([keys]) for keys in part["keys"]]
    keys, counts = np.unique(np.concatenate(lists), return_counts=True)
    spread = (counts > 1).astype(np.uint8) + (counts > COMMON_RUNS)
    found = [spread[np.searchsorted(keys, own)].tobytes() for own in lists]
    return pd.DataFrame({"shard": part["shard"], "part": part["part"], "spread": found})


def _shard_pieces(n_parts: int):
    """The pieces of a shard whose keys occur elsewhere.

    Of equal pieces only those of the smallest id are compared with other shards.
    Documents with larger ids lose theirs in any case; those stretches have no ``piece``.
    """

    def cut(answers: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        rows, data, ends = _joined(shard)
        first, last, keys = window_runs(np.frombuffer(data, np.uint8), ends)
        by_key = np.argsort(keys, kind="stable")
        spread = np.empty(len(keys), np.uint8)
        spread[by_key] = np.frombuffer(b"".join(answers.sort_values("part")["spread"]), np.uint8)
        pieces = [(a, b + WINDOW, k) for a, b, k in zip(*(x[spread == 1].tolist() for x in (first, last, keys)))]
        for a, b in zip(first[spread == 2].tolist(), last[spread == 2].tolist()):
            pieces += [(p, p + WINDOW, None) for p in range(a, b + 1)]
        ids, starts = rows["id"].to_numpy(np.int64), np.append(0, ends)
        holder = np.searchsorted(ends, [a for a, _, _ in pieces], side="right")
        smallest: dict[tuple, int] = {}
        owner = ids[holder].tolist()
        for (a, b, key), own in zip(pieces, owner):
            smallest[key, data[a:b]] = min(own, smallest.get((key, data[a:b]), own))
        sent: dict[tuple, list[int]] = {}
        removed = []
        for (a, b, key), own, row in zip(pieces, owner, holder.tolist()):
            if own > smallest[key, data[a:b]]:
                removed.append((a, b))
            else:
                sent.setdefault((row, key, data[a:b]), []).append(a - int(starts[row]))
        number, found = shard["shard"].iloc[0] if len(shard) else 0, []
        for (row, key, piece), places in sent.items():
            key = int.from_bytes(sha256(piece).digest()[:8], "little") if key is None else key
            signed = key - (1 << 64) if key >> 63 else key
            found.append(((key >> 32) * n_parts >> 32, signed, int(ids[row]), number, row, places, len(piece), piece))
        gone = _covered(len(data), *np.array(removed, np.int64).reshape(-1, 2).T)
        for a, b in zip(*(x.tolist() for x in _stretches(gone, starts))):
            row = int(np.searchsorted(ends, a, side="right"))
            found.append((number % n_parts, 0, 0, number, row, [a - int(starts[row])], b - a, None))
        return pd.DataFrame(found, columns=["part", "key", "id", "shard", "row", "starts", "size", "piece"])

    return cut


def windows_of_smaller_ids(pieces: list[bytes], ids: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Stretches of each piece whose windows all occur in a piece with a smaller id: piece, start and end.

    The byte 0xFF, which UTF-8 never uses, and a number close each piece, so no
    two suffixes are equal and none is compared beyond its piece.
    """
    data = np.frombuffer(b"".join(p + b"\xff" + i.to_bytes(7, "big") for i, p in enumerate(pieces)), np.uint8)
    sizes = np.array([len(p) for p in pieces])
    piece = np.repeat(np.arange(len(pieces)), sizes + 8)
    starts = np.cumsum(sizes + 8) - sizes - 8
    order, _ = suffix_array(data)
    new = np.flatnonzero(common_prefixes(data, order) < WINDOW)
    is_window = np.arange(len(data)) - starts[piece] <= sizes[piece] - WINDOW
    owner = np.where(is_window, ids[piece], np.iinfo(np.int64).max)[order]
    smallest = np.repeat(np.minimum.reduceat(owner, new), np.diff(np.append(new, len(order))))
    taken = np.zeros(len(data) + 1, bool)
    taken[order] = smallest < owner
    taken[:-1] &= is_window
    edges = np.flatnonzero(np.diff(np.append(False, taken).astype(np.int8)))
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
        yield int(piece[a]), a - int(starts[piece[a]]), b - int(starts[piece[a]]) + WINDOW - 1


def _removals(part: pd.DataFrame) -> pd.DataFrame:
    """Stretches to remove from the documents whose pieces met in a part."""
    known = part[part["piece"].isna()]
    found = [
        (shard, row, at, at + size)
        for shard, row, starts, size in zip(known["shard"], known["row"], known["starts"], known["size"])
        for at in starts
    ]
    compared = part[part["piece"].notna()]
    smallest = compared.groupby("piece", sort=False)["id"].transform("min")
    for later in compared[compared["id"] > smallest].itertuples():
        found += [(later.shard, later.row, at, at + later.size) for at in later.starts]
    first = compared[compared["id"] == smallest]
    places: dict[bytes, list] = {}
    for own in first.itertuples():
        places.setdefault(own.piece, []).extend((own.shard, own.row, at) for at in own.starts)
    # Different pieces of one key may still share windows.
    distinct = first.drop_duplicates("piece")
    distinct = distinct[distinct.duplicated("key", keep=False)].sort_values("key", kind="stable")
    key = distinct["key"].to_numpy()
    volume = np.cumsum(distinct["size"].to_numpy()) // SORTED_BYTES
    for _, own in distinct.groupby(volume[np.searchsorted(key, key)] if len(key) else volume):  # a key stays together
        pieces = own["piece"].tolist()
        for piece, a, b in windows_of_smaller_ids(pieces, own["id"].to_numpy()):
            found += [(shard, row, at + a, at + b) for shard, row, at in places[pieces[piece]]]
    return pd.DataFrame(found, columns=["shard", "row", "start", "end"])


def _cut_texts(removals: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
    """The shard's documents without the removed stretches."""
    rows, data, ends = _joined(shard)
    starts = np.append(0, ends)[: len(ends)]
    base = starts[removals["row"].to_numpy(np.int64)]
    removed = _covered(len(data), base + removals["start"].to_numpy(np.int64), base + removals["end"].to_numpy(np.int64))
    opens, _ = _stretches(removed, starts)
    n_spans = np.searchsorted(opens, ends) - np.searchsorted(opens, starts)
    left = np.append(0, np.cumsum(~removed, dtype=np.int64))[np.append(0, ends)]
    kept = np.frombuffer(data, np.uint8)[~removed].tobytes()
    return pd.DataFrame(
        {
            "doc_id": rows["doc_id"],
            "n_bytes": ends - starts,
            "n_removed": ends - starts - np.diff(left),
            "n_spans": n_spans,
            "kept": [kept[a:b] for a, b in zip(left.tolist(), left[1:].tolist())],
        }
    )


def remove_repeated_passages(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Every document without the passages of 50 bytes and more that documents with smaller ids hold.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches)
    and ``kept``, the remaining bytes of the UTF-8 text; a cut may fall inside a
    character.  NULL texts are empty.  Rows without an id count as the last ones,
    and rows that share an id, or have none, never shorten each other.  All rows
    with the same id and text are treated in one task.
    """
    n = ranges_for(docs, text)
    digest = F.xxhash64(F.coalesce(text, F.lit("")))
    # At most one text in MANY_COPIES rows has so many copies, which bounds what is broadcast.
    copied = docs.groupBy(digest.alias("copied")).agg(F.count("*").alias("copies")).where(F.col("copies") > MANY_COPIES)
    lot = F.pmod(F.xxhash64("id"), F.coalesce(F.ceil(F.col("copies") / MANY_COPIES), F.lit(1)))
    texts = (
        docs.select(
            F.col(key).cast("string").alias("doc_id"),
            F.coalesce(F.col(key).cast("long"), F.lit(2**63 - 1)).alias("id"),
            digest.alias("digest"),
            F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"),
        )
        .join(F.broadcast(copied), F.col("digest") == F.col("copied"), "left")
        .select(F.pmod(F.xxhash64("digest", lot), F.lit(n)).alias("shard"), "doc_id", "id", "text")
    )
    keys = texts.groupBy("shard").applyInPandas(_shard_keys(n), "shard long, part long, keys binary")
    answers = keys.groupBy("part").applyInPandas(_merge_keys, "shard long, part long, spread binary")
    pieces = answers.groupBy("shard").cogroup(texts.groupBy("shard")).applyInPandas(_shard_pieces(n), PIECE_SCHEMA)
    removals = pieces.groupBy("part").applyInPandas(_removals, "shard long, row long, start long, end long")
    cut = (
        removals.groupBy("shard")
        .cogroup(texts.groupBy("shard"))
        .applyInPandas(_cut_texts, "doc_id string, n_bytes long, n_removed long, n_spans long, kept binary")
    )
    return cut.withColumn("doc_id", F.col("doc_id").cast(docs.schema[key].dataType))


def passage_removal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, with a digest of what is left."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
