"""Byte-pair encoding and decoding of whole texts over a trie of words.

The last token of a word's encoding depends only on its bytes up to there, so
the encoding of a prefix is part of every longer word's. Distinct words go into
a trie; a depth-first walk keeps, for each prefix on the path, its last token,
and a new byte only looks for the token that ends there: the one that starts
where a known prefix ends and doesn't merge with that prefix's last token.
Shared prefixes are encoded once. No merge list is replayed over the corpus.

Cases: a null or empty text has no ids and decodes to an empty text; special
tokens in a text become their ids and decode to their text; ids that cut a
character decode to U+FFFD; repeated rows are encoded alike; very long texts
are encoded whole; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from scholarflow.llm.common import id_and_text, in_groups
from scholarflow.llm.tokens import SPLIT, Vocabulary, WordCodec

#: The split pattern with white space as Unicode defines it.
_WORDS = SPLIT.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(
    r"\S", r"\P{White_Space}"
)


class PrefixTrie:
    """Encodes many words at once, sharing the work on common prefixes."""

    def __init__(self, ids: dict[bytes, int]):
        self._ids = ids
        self._stay: dict[tuple[bytes, bytes], bool] = {}
        #: Endings that some token has: a longer ending can be a token only if its own ending is one of these.
        self._endings = {token[i:] for token in ids for i in range(len(token))}

    def encode(self, words: set[bytes]) -> dict[bytes, list[int]]:
        """Token ids of each word."""
        found: dict[bytes, list[int]] = {}
        last: list[bytes] = [b""]  # by length of the prefix: its last token
        before = b""
        for word in sorted(words):  # the trie's depth-first order
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                last.append(self._last_token(word, end, last))
            tokens, end = [], len(word)
            while end:
                tokens.append(self._ids[last[end]])
                end -= len(last[end])
            found[word] = tokens[::-1]
            before = word
        return found

    def _last_token(self, word: bytes, end: int, last: list[bytes]) -> bytes:
        ids, endings, stay = self._ids, self._endings, self._stay
        # Often the token that ended one byte earlier grows by this byte.
        token = last[end - 1] + word[end - 1 : end]
        if token in ids:
            before = last[end - len(token)]
            if not before or stay.get((before, token)):
                return token
        tokens = []
        for start in range(end - 1, -1, -1):
            token = word[start:end]
            if token not in endings:
                break
            if token in ids:
                tokens.append(token)
        # Exactly one of them fits, and it is mostly the longest.
        for token in reversed(tokens):
            before = last[end - len(token)]
            fits = not before or stay.get((before, token))
            if fits or (fits is None and self._stays(before, token)):
                return token
        raise ValueError("the vocabulary lacks a byte")

    def _stays(self, left: bytes, right: bytes) -> bool:
        """Whether two tokens side by side are what their bytes encode to: no
        merge, taken in order of rank, crosses the point between them."""
        if len(self._stay) > 1_000_000:
            self._stay.clear()
        rank, none, text = self._ids.get, 1 << 32, left + right
        parts = [text[i : i + 1] for i in range(len(text))]
        ranks = [rank(text[i : i + 2], none) for i in range(len(text) - 1)]
        edge = len(left) - 1
        while (best := min(ranks)) < none:
            at = ranks.index(best)
            if at == edge:
                break
            edge -= at < edge
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank(parts[at - 1] + parts[at], none)
            if at < len(ranks):
                ranks[at] = rank(parts[at] + parts[at + 1], none)
        known = self._stay[left, right] = best == none
        return known


def trie_codec(vocabulary: Vocabulary) -> WordCodec:
    """A codec whose new words are encoded together in a `PrefixTrie`."""
    trie, split = PrefixTrie(vocabulary.ids), regex.compile(_WORDS).findall

    def encode_words(words: list[str]) -> list[bytes]:
        # Letters after a space are one part, as most words are.
        parts = [
            [word.encode()] if word[0] == " " and word[1:].isalpha() else [part.encode() for part in split(word)]
            for word in words
        ]
        found = trie.encode({part for each in parts for part in each})
        ids = {part: array("I", tokens).tobytes() for part, tokens in found.items()}
        return [b"".join([ids[part] for part in each]) for each in parts]

    return WordCodec(vocabulary.specials, encode_words)


class Decoder:
    """Ids back to text; special tokens are kept as their text."""

    def __init__(self, vocabulary: Vocabulary):
        spelled = {i: token for token, i in vocabulary.ids.items()}
        spelled |= {i: token.encode() for token, i in vocabulary.specials.items()}
        self.size = max(spelled) + 1
        self._bytes = [spelled.get(i, b"") for i in range(self.size)]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self._bytes.__getitem__, ids)).decode("utf-8", "replace")


def encode(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids) for every row: the token ids of the whole text."""
    rows = id_and_text(docs, id_col, text_col)

    def encoded(batches):
        codec = trie_codec(vocabulary)
        for batch in batches:
            at = 0
            for texts in in_groups(batch.column(1).to_pylist()):
                ids = [np.frombuffer(x, "<u4").astype("i4") for x in codec.encode(texts)]
                yield pa.record_batch(
                    [batch.column(0).slice(at, len(texts)), pa.array(ids, pa.list_(pa.int32()))],
                    names=["doc_id", "ids"],
                )
                at += len(texts)

    return rows.mapInArrow(encoded, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, text) from (doc_id, ids)."""

    def decoded(batches):
        decoder = Decoder(vocabulary)
        for batch in batches:
            texts = [decoder.decode(ids or []) for ids in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decoded, f"doc_id {kind}, text string")


def round_trip(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) for every row: digests of
    the ids, as decimals joined by commas, and of what they decode to. The ids
    stay in the task, as they take more room than the text."""
    rows = id_and_text(docs, id_col, text_col)

    def digests(batches):
        codec, decoder = trie_codec(vocabulary), Decoder(vocabulary)
        decimal = [str(i) for i in range(decoder.size)].__getitem__
        for batch in batches:
            found = []
            for texts in in_groups(batch.column(1).to_pylist()):
                for raw in codec.encode(texts):
                    ids = np.frombuffer(raw, "<u4").tolist()
                    decimals = ",".join(map(decimal, ids)).encode()
                    found.append((len(ids), _sha256(decimals), _sha256(decoder.decode(ids).encode())))
            columns = list(zip(*found)) or [()] * 3
            types = (pa.int64(), pa.string(), pa.string())
            yield pa.record_batch(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(digests, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()
