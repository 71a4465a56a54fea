"""Encoding texts with a tokenizer file inside Spark tasks."""

from __future__ import annotations

import functools
import os
import re

import numpy as np
import regex
from tokenizers import Tokenizer

# How a byte-level tokenizer parts a text before it merges bytes.
_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Characters beyond this one may be letters in one version of Unicode and not in another.
_SETTLED = "\u0500"
# Words with one plain space or line break between them: only such a text can be cut at these.
_EVEN = re.compile(r"\S++(?:[ \n]\S++)*+")
# Words, and parts of them, whose ids a worker remembers; those asked for since as many others came stay as well.
_REMEMBERED = 200_000


def _byte_characters() -> dict[int, str]:
    """The visible character by which byte-level vocabularies write each byte."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return {b: chr(b if b in plain else next(rest)) for b in range(256)}


class _Remembered(dict):
    """Ids by text, worked out when first asked for.  When full, it is set aside; texts asked for again come back from there."""

    def __init__(self, make):
        super().__init__()
        self.make = make
        self.aside: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        if len(self) >= _REMEMBERED:
            self.aside = dict(self)
            self.clear()
        ids = self.aside.get(key)
        self[key] = ids = self.make(key) if ids is None else ids
        return ids


class Encoder:
    """Token ids of texts by a byte-level BPE file, as little-endian unsigned 32-bit numbers.

    Such a tokenizer never joins white space to the word before it, so a text with
    single spaces and line breaks may be cut before each of them without changing
    its ids.  Most words recur, and their ids are remembered.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.characters = _byte_characters()
        self.model = self.tokenizer.model
        self.ids = [i.to_bytes(4, "little") for i in range(max(self.tokenizer.get_vocab().values(), default=0) + 1)]
        self.parts = _Remembered(self._merge)
        self.words = _Remembered(self._word)

    def _word(self, word: str) -> bytes:
        """Ids of a word with the white space before it: a line break, or else a space that is left out here."""
        if word.isascii() and word.isalpha():  # one part, which need not be remembered twice
            return self._merge(" " + word)
        return self._piece(word if word[0] == "\n" else " " + word)

    def _merge(self, part: str) -> bytes:
        if part.isascii() and part[1:].isalnum():
            written = part.replace(" ", self.characters[32])
        else:
            written = part.encode().decode("latin-1").translate(self.characters)
        return b"".join([self.ids[t.id] for t in self.model.tokenize(written)])

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _piece(self, text: str) -> bytes:
        if text and max(text) >= _SETTLED:
            return self._whole(text)
        return b"".join(map(self.parts.__getitem__, _PARTS.findall(text)))

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return self._whole(text)
        if not _EVEN.fullmatch(text):
            return self._piece(text)
        first, *words = text.replace("\n", " \n").split(" ")
        return self._piece(first) + b"".join(map(self.words.__getitem__, words))


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file."""
    return Encoder(path)


def tokenizer_file(path: str | None) -> str:
    """``path``, or the 50k byte-level file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
