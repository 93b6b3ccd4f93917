"""Token ids of whole texts.

`TextCodec` merges whole texts. `WordCodec` goes word by word: a byte-level BPE
never merges across the point before a space that a visible character follows.
Texts are cut there, each distinct word is encoded once for as long as it stays
in the cache, and a document's ids are its words' ids joined. Special tokens in
a text become their own ids, as the tokenizers library does by default.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import tiktoken

#: How byte-level BPE splits a text into words before merging.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_CACHE_WORDS = 600_000


@dataclass(frozen=True)
class Vocabulary:
    """The text of a tokenizers JSON file with a byte-level BPE model. It
    travels to the tasks, so executors need no copy of the file."""

    source: str

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as f:
            return cls(f.read())

    @cached_property
    def _parsed(self) -> dict:
        return json.loads(self.source)

    @cached_property
    def specials(self) -> dict[str, int]:
        return {t["content"]: t["id"] for t in self._parsed["added_tokens"]}

    @cached_property
    def ids(self) -> dict[bytes, int]:
        """Token bytes to id, special tokens left out."""
        to_byte = _byte_letters()
        return {
            bytes(to_byte[c] for c in token): i
            for token, i in self._parsed["model"]["vocab"].items()
            if token not in self.specials
        }


def _byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write a printable byte as itself and the others
    as the letters from U+0100 on, in order."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class WordCodec:
    """Encodes texts with a function that encodes distinct words.

    `encode_words` gets a list of words and returns the little-endian
    unsigned 32-bit ids of each as bytes.
    """

    def __init__(self, specials: dict[str, int], encode_words: Callable[[list[str]], list[bytes]]):
        self._specials = specials
        self._encode_words = encode_words
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each whole text, as little-endian unsigned 32-bit bytes."""
        split = [self._pieces(text) for text in texts]
        new = {word for pieces in split for word in pieces if word not in self._known}
        if len(self._known) + len(new) > _CACHE_WORDS:
            self._known = {}
            new = {word for pieces in split for word in pieces}
        words = list(new)
        self._known.update(zip(words, self._encode_words([self._spelled(w) for w in words])))
        for text, i in self._specials.items():
            self._known["\0" + text] = i.to_bytes(4, "little")
        known = self._known.__getitem__
        return [b"".join(map(known, pieces)) for pieces in split]

    def _pieces(self, text: str) -> list[str]:
        """Words of a text. One that follows a space is written without it,
        any other after a NUL: that spares a copy of nearly every word."""
        for special in self._specials:
            if special in text:
                parts = text.split(special)
                out = self._pieces(parts[0])
                for part in parts[1:]:
                    out += ["\0" + special, *self._pieces(part)]
                return out
        if not text:
            return []
        first, *pieces = text.split(" ")
        out = ["\0" + first] if first else []
        if not any(not c or c.isspace() or c == "\0" for c in {p[:1] for p in pieces}):
            return out + pieces
        for piece in pieces:
            if piece and not piece[0].isspace():
                out.append(piece if piece[0] != "\0" else "\0 " + piece)
            else:  # white space that belongs to the word before
                out.append("\0" + (self._spelled(out.pop()) if out else "") + " " + piece)
        return out

    @staticmethod
    def _spelled(piece: str) -> str:
        return piece[1:] if piece[0] == "\0" else " " + piece


class TextCodec:
    """Encodes whole texts by merging in order of rank, the fastest way when only
    ids are wanted and many words are rare."""

    def __init__(self, vocabulary: Vocabulary):
        self._merged = tiktoken.Encoding(
            "texts", pat_str=SPLIT, mergeable_ranks=vocabulary.ids, special_tokens={}
        ).encode_ordinary
        self._specials = vocabulary.specials
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._parts = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")").split

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each whole text, as little-endian unsigned 32-bit bytes."""
        return [array("I", self._ids(text)).tobytes() for text in texts]

    def _ids(self, text: str) -> list[int]:
        if not any(special in text for special in self._specials):
            return self._merged(text)
        ids = []
        for i, part in enumerate(self._parts(text)):  # every other part is a special token
            ids += [self._specials[part]] if i % 2 else self._merged(part)
        return ids
