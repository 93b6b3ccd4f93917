"""Repeated word passages removed by matching texts against suffix automata.

Every word covered by `window` words in a row that also start anywhere else is
removed. `repeats` narrows the corpus to passages that share an anchor and
deals them into shards of a fixed size, so an automaton's size is bounded
however large the corpus is. A shard's passages are its reference: one suffix automaton holds
all their stretches and how often each occurs. The passages are then streamed through it; the matching statistic of a
word is the longest stretch ending there that occurs more than once, and where it
reaches the window, the window is repeated.

An automaton goes only to the passages that share an anchor with it, rather than to every task:
no other text can match it, and the shards grow with the corpus.

Cases: null and empty texts, and texts shorter than the window, lose nothing;
repeated rows are occurrences of their own, so all of them lose what they share;
windows never cross texts; very long texts are read in parts; an empty table gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from scholarflow.llm.common import id_and_text
from scholarflow.llm.repeats import repeated_ranges, stretches, with_ranges

_CACHE_WORDS = 500_000
#: A word and the white space after it.
_WORD = re.compile(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")


class SuffixAutomaton:
    """All stretches of some sequences, and how often each occurs."""

    def __init__(self, sequences: list[list[int]]):
        self._next: list[dict[int, int]] = [{}]
        self._link, self._length, self._times = [-1], [0], [0]
        for sequence in sequences:
            state = 0
            for word in sequence:
                state = self._extended(state, word)
                self._times[state] += 1
        for state in sorted(range(1, len(self._link)), key=self._length.__getitem__, reverse=True):
            self._times[self._link[state]] += self._times[state]

    def _extended(self, last: int, word: int) -> int:
        """The state of the stretch that ends with one more word."""
        nexts, link, length = self._next, self._link, self._length
        known = nexts[last].get(word)
        if known is not None:
            return known if length[known] == length[last] + 1 else self._split(last, word, known)
        new = self._state({}, length[last] + 1)
        while last >= 0 and word not in nexts[last]:
            nexts[last][word] = new
            last = link[last]
        if last < 0:
            link[new] = 0
        else:
            known = nexts[last][word]
            link[new] = known if length[known] == length[last] + 1 else self._split(last, word, known)
        return new

    def _state(self, nexts: dict[int, int], length: int) -> int:
        self._next.append(nexts)
        self._link.append(0)
        self._length.append(length)
        self._times.append(0)
        return len(self._link) - 1

    def _split(self, last: int, word: int, state: int) -> int:
        """Part the shorter stretches of a state from its longer ones."""
        part = self._state(dict(self._next[state]), self._length[last] + 1)
        self._link[part], self._link[state] = self._link[state], part
        while last >= 0 and self._next[last].get(word) == state:
            self._next[last][word] = part
            last = self._link[last]
        return part

    def matching(self, sequence: list[int]) -> Iterator[int]:
        """For each word of a sequence that the automaton holds, the length of the
        longest stretch ending there that occurs more than once."""
        state = 0
        for word in sequence:
            state = self._next[state][word]
            often = state
            while often and self._times[often] < 2:
                often = self._link[often]
            yield self._length[often]


def repeated_windows(sequences: list[np.ndarray], window: int) -> Iterator[tuple[int, int, int]]:
    """(sequence, first window, last window) of each run of repeated windows."""
    _, words = np.unique(np.concatenate(sequences), return_inverse=True)
    cut = np.cumsum([len(s) for s in sequences])[:-1]
    numbered = [part.tolist() for part in np.split(words, cut)]
    automaton = SuffixAutomaton(numbered)
    for i, sequence in enumerate(numbered):
        first = None
        for end, length in enumerate(automaton.matching(sequence), 1):
            if length >= window:
                first = end - window if first is None else first
            elif first is not None:
                yield i, first, end - 1 - window
                first = None
        if first is not None:
            yield i, first, len(sequence) - window


def _words():
    known: dict[bytes, int] = {}

    def hashes(text: str) -> np.ndarray:
        words = text.encode().split()  # splits at ASCII white space only
        for word in words:
            if word not in known:
                known[word] = xxhash.xxh64_intdigest(word)
        found = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        if len(known) > _CACHE_WORDS:
            known.clear()
        return found

    return hashes


def remove_passages(
    docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text", carry: tuple[str, ...] = ()
) -> DataFrame:
    """(doc_id, text, n_words, spans) for every row: the text without its repeated
    passages, the words it had, and the removed stretches of words as
    [start, stop). What remains keeps its white space; a text that loses nothing
    is unchanged. Columns named in `carry` follow as they are."""
    rows = id_and_text(docs, id_col, text_col).withColumn("tag", F.hash("text"))
    ranges = repeated_ranges(rows, _words, window, max(1, window // 4), repeated_windows, 1 << 16)
    whole = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(text_col, F.lit("")).alias("text"),
        F.hash(F.coalesce(text_col, F.lit(""))).alias("tag"),
        F.struct(F.lit(True).alias("row"), *carry).alias("carried"),
    )

    def cut(batches):
        for batch in batches:
            texts, sizes, spans = [], [], []
            for text, own in zip(batch.column("text").to_pylist(), stretches(batch.column("ranges"), window)):
                sizes.append(len(text.encode().split()))
                spans.append([{"start": a, "stop": b} for a, b in own])
                if own:
                    places = [0, *(m.end() for m in _WORD.finditer(text))]
                    places[0] = len(text) - len(text.lstrip(" \t\n\v\f\r"))
                    at, parts = 0, []
                    for start, stop in own:
                        parts.append(text[at : places[start]])
                        at = places[stop]
                    text = "".join([*parts, text[at:]])
                texts.append(text)
            span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            columns = [pa.array(texts, pa.string()), pa.array(sizes, pa.int64()), pa.array(spans, span)]
            yield pa.record_batch(
                [batch.column("doc_id"), *columns, batch.column("carried")],
                names=["doc_id", "text", "n_words", "spans", "carried"],
            )

    joined = with_ranges(whole, ranges).select("doc_id", "text", "ranges", "carried")
    stretch = StructType([StructField("start", LongType()), StructField("stop", LongType())])
    schema = (
        StructType([joined.schema["doc_id"], joined.schema["text"]])
        .add("n_words", LongType())
        .add("spans", ArrayType(stretch))
        .add(joined.schema["carried"])
    )
    return joined.mapInArrow(cut, schema).select(
        "doc_id", "text", "n_words", "spans", *(F.col("carried")[c].alias(c) for c in carry)
    )
