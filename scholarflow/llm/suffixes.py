"""Repeated byte strings removed by way of an enhanced suffix array.

Every byte covered by a string of `length` bytes that also starts anywhere
else, in the same text or another, is removed. `repeats` narrows the corpus
to passages that share an anchor; each shard of those is put in a suffix array
with the lengths of common prefixes, and one scan with a stack walks its tree of
common-prefix intervals. An interval whose occurrences are preceded by different bytes can't be
extended to the left: it is a maximal repeat, reported with all its occurrences.

Cases: null and empty texts, and texts shorter than `length`, lose nothing;
repeated rows are occurrences of their own, so all of them lose what they share;
matches never cross texts; very long texts are read in parts; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarflow.llm.common import id_and_text
from scholarflow.llm.repeats import repeated_ranges, stretches, with_ranges

def _bytes() -> object:
    spread = np.random.default_rng(1).integers(0, 1 << 56, 256, np.uint64) << np.uint64(8) | np.arange(256, dtype=np.uint64)
    return lambda text: spread[np.frombuffer(text.encode(), np.uint8)]


def suffix_order(text: np.ndarray, left: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes that have `least` bytes or more, in order, and the length of the
    prefix each shares with the one before it. Shorter ones can't start a repeat.

    `left` has, for each place of `text`, how many bytes its string has from there.
    """
    long = np.flatnonzero(left >= least)
    letters = text.tobytes().decode("latin-1")  # one letter for each byte
    suffixes = [letters[i : i + n] for i, n in zip(long.tolist(), left[long].tolist())]
    order = long[sorted(range(len(long)), key=suffixes.__getitem__)]
    # Eight bytes at a time, for as long as two neighbours agree.
    padded = np.r_[text, np.zeros(16, np.uint8)]
    words = np.zeros(len(text) + 8, np.uint64)
    for i in range(8):
        words |= padded[i : i + len(words)].astype(np.uint64) << np.uint64(8 * i)
    shared = np.minimum(left[order[:-1]], left[order[1:]])
    alike = np.flatnonzero(shared)
    at = 0
    while len(alike):
        differ = words[order[alike] + at] ^ words[order[alike + 1] + at]
        stop = np.flatnonzero(differ)
        lowest = differ[stop] & (~differ[stop] + np.uint64(1))
        equal = np.log2(lowest.astype(np.float64)).astype(np.int64) // 8
        shared[alike[stop]] = np.minimum(shared[alike[stop]], at + equal)
        at += 8
        alike = alike[(differ == 0) & (shared[alike] > at)]
    return order, np.r_[0, shared]


def maximal_repeats(order: np.ndarray, shared: np.ndarray, before: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray]]:
    """(length, places) of each maximal repeat of at least `least` bytes.

    `before` has the byte before each place, or a number of its own where a
    string starts. The stack holds open intervals: their prefix length, where they
    begin, and the one byte before all their suffixes so far, or None.
    """
    long = np.flatnonzero(shared >= least)
    for run in np.split(long, np.flatnonzero(np.diff(long) > 1) + 1) if len(long) else []:
        left = before[order[run[0] - 1 : run[-1] + 1]].tolist()
        first, stack = int(run[0]) - 1, []
        for i, length in enumerate([*shared[run].tolist(), 0]):
            begin, byte = i, left[i]
            while stack and stack[-1][0] > length:
                top, begin, known = stack.pop()
                byte = known if known == byte else None
                if byte is None:
                    yield top, order[first + begin : first + i + 1]
            if stack and stack[-1][0] == length:
                if stack[-1][2] != byte:
                    stack[-1][2] = None
            elif length:
                stack.append([length, begin, byte])


def repeated_windows(strings: list[np.ndarray], window: int) -> Iterator[tuple[int, int, int]]:
    """(string, first window, last window) of each run of repeated windows."""
    sizes = np.array([len(s) for s in strings])
    stops = np.cumsum(sizes + 1) - 1
    text = np.zeros(stops[-1] + 1, np.uint8)
    inside = np.ones(len(text), bool)
    inside[stops] = False
    text[inside] = np.concatenate(strings)
    owner = np.repeat(np.arange(len(strings)), sizes + 1)
    starts = np.r_[0, stops[:-1] + 1]
    before = np.r_[0, text[:-1].astype(np.int64)]
    before[starts] = -1 - np.arange(len(strings))
    order, shared = suffix_order(text, stops[owner] - np.arange(len(text)), window)
    # Repeats overlap; each place counts the windows that begin and end there.
    change = np.zeros(len(text) + 1, np.int64)
    for length, places in maximal_repeats(order, shared, before, window):
        change[places] += 1
        change[places + length - window + 1] -= 1
    repeated = np.r_[False, np.cumsum(change) > 0]
    turns = np.flatnonzero(repeated[1:] != repeated[:-1])
    first, last = turns[::2], turns[1::2] - 1
    own = owner[first]
    yield from zip(own.tolist(), (first - starts[own]).tolist(), (last - starts[own]).tolist())


def remove_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, spans, kept) for every row: the removed stretches of
    the text's UTF-8 bytes as [start, stop), and the bytes that remain."""
    rows = id_and_text(docs, id_col, text_col).withColumn("tag", F.hash("text"))
    ranges = repeated_ranges(rows, _bytes, length, 64 * length // 200, repeated_windows, 1 << 20, "u1")

    def cut(batches):
        for batch in batches:
            sizes, spans, kept = [], [], []
            for text, own in zip(batch.column("text").to_pylist(), stretches(batch.column("ranges"), length)):
                raw, at, parts = text.encode(), 0, []
                for start, stop in own:
                    parts.append(raw[at:start])
                    at = stop
                sizes.append(len(raw))
                spans.append([{"start": a, "stop": b} for a, b in own])
                kept.append(b"".join([*parts, raw[at:]]))
            span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "spans", "kept"],
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return with_ranges(rows, ranges).mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"
    )
