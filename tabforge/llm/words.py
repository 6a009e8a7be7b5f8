"""What counts as a word, shared by the corpus operators.

A word is a maximal run of characters other than the space and the ASCII
control characters 0x09 to 0x0D.  ``bytes.split()`` cuts UTF-8 text at exactly
these characters, so Python tasks and Spark expressions agree.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BREAK = "[ \\t-\\r]+"

_MIX = np.uint64(0x9E3779B97F4A7C15)


def words(text: Column) -> Column:
    """The words of a text in order; no words for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.size(words(text)).cast("long")


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash for each word, with A-Z lower-cased and other letters as they are."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of a sequence from the hash of its front and of its last word."""
    mixed = (left ^ (left >> np.uint64(29))) * _MIX + right
    return mixed ^ (mixed >> np.uint64(32))
