"""Token ids of whole texts, remembering the pieces already seen.

A word-level tokenizer splits text into pieces by a pattern and encodes each by
itself.  Most pieces recur, and looking them up is many times faster than
tokenizing the text again.
"""

from __future__ import annotations

import json
import re
from functools import cache

import numpy as np
from tokenizers import Tokenizer

ID_BYTES = 4

# Printable Latin text; its normal form and lower case are the same in all Unicode versions.
LATIN = re.compile("[\\t\\n !-~¡-¬®-ɏ]*").fullmatch
LATIN_KINDS = {"\\p{L}": "a-zªµºß-öø-ɏ", "\\p{N}": "0-9²³¹¼½¾"}


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: itself, or the next one free above 255."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class PieceTokenizer:
    """Encodes texts to little-endian unsigned 32-bit ids.

    Only for byte-level tokenizers that lower-case, drop white space and split text
    by a pattern.  About ``remembered`` pieces are kept; those unused for longest go.
    """

    def __init__(self, path: str, remembered: int = 500_000):
        self.tokenizer, self.remembered = Tokenizer.from_file(path), remembered
        pattern = json.loads(self.tokenizer.to_str())["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        for kind, letters in LATIN_KINDS.items():
            pattern = pattern.replace(kind, letters)
        self.split = re.compile(pattern).findall
        self.letters = _byte_letters()
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _pieces(self, text: str) -> list[str]:
        """The pieces of a text; stretches with other characters stay whole, marked by a blank."""
        if LATIN(text) and "<|" not in text:
            return self.split(text.lower())
        pieces = []
        for stretch in re.split("[\\t\\n ]+", text):
            pieces += self.split(stretch.lower()) if LATIN(stretch) and "<|" not in stretch else [f" {stretch}"]
        return pieces

    def _learn(self, pieces: set[str]) -> None:
        tokenize, stretches = self.tokenizer.model.tokenize, []
        for piece in pieces:
            if (ids := self.older.get(piece)) is not None:
                self.known[piece] = ids
            elif piece[0] == " ":
                stretches.append(piece)
            else:
                tokens = tokenize(piece.encode().decode("latin-1").translate(self.letters))
                self.known[piece] = b"".join([t.id.to_bytes(ID_BYTES, "little") for t in tokens])
        encoded = self.tokenizer.encode_batch_fast(stretches, add_special_tokens=False)
        self.known.update((s, np.array(e.ids, "<u4").tobytes()) for s, e in zip(stretches, encoded))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        if len(self.known) > self.remembered // 2:
            self.known, self.older = {}, self.known
        split_up = [self._pieces(text) for text in texts]
        missing = set().union(*split_up).difference(self.known)
        if missing:
            self._learn(missing)
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split_up]


@cache
def piece_tokenizer(path: str) -> PieceTokenizer:
    """One tokenizer for all tasks of a Python process."""
    return PieceTokenizer(path)
