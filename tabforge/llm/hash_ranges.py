"""Ranges of 64-bit hashes that are exchanged as packed arrays.

A row per hash costs several times the hash itself when it is shuffled.  Tasks
therefore send all their hashes of one range as one binary value.  The number of
ranges follows the volume of text, so a range's size stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXT_BYTES = 8 << 20  # of text per range


def ranges_for(docs: DataFrame, text: str) -> int:
    """Number of ranges for the hashes of all texts."""
    volume = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return 1 + volume // TEXT_BYTES


def range_of(hashes: np.ndarray, n_ranges: int) -> np.ndarray:
    """The range of each hash; ranges rise with the hashes."""
    return ((hashes >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)).astype(np.int64)


def runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each run of equal values, with its place."""
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else []
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield int(values[start]), slice(start, end)


def pack(values: np.ndarray) -> bytes:
    """64-bit values with all first bytes together, then all second ones: leading bytes repeat and compress well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(packed: list[bytes], kind: type = np.uint64) -> np.ndarray:
    """All values of several packed arrays, in order."""
    parts = [np.frombuffer(p, np.uint8).reshape(8, -1).T.reshape(-1) for p in packed]
    return np.concatenate([np.empty(0, np.uint8), *parts]).view(kind)
