"""Windows of text that occur more than once, found exactly and at scale.

A text is a sequence of units (bytes or words); a window is a fixed number of
them in a row. Every window names an anchor, the short run of units inside it with the
smallest hash, so equal windows name equal anchors. Neighbouring windows
share theirs, which leaves one anchor for about every eighty units, with its context: the
text of all the windows that name it.

1. Anchors are counted by hash. Nearly all occur once, and so do their windows.
2. Anchors in equal contexts repeat with all their windows, which settles copies
   and shared passages however often they occur.
3. Where one anchor has different contexts, one of each context is compared
   with the others by a finder that the caller gives, in bounded shards.
4. An anchor with very many contexts is settled by counting its windows, which
   spread over all tasks.

Hashes have 64 bits, and two of them must agree before a window counts as repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarflow.llm.common import in_groups, saved

#: Texts are read in parts of this many units, so memory doesn't grow with their length.
_PART = 1 << 18
_POSITION = np.uint64(0xFFFFF)
_BASE = 0x9E3779B97F4A7C15
#: Different contexts of one anchor beyond which windows are counted instead.
MOST_CONTEXTS = 2000

#: From a text to its units, as 64-bit numbers that are equal for equal units.
Units = Callable[[str], np.ndarray]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Hasher:
    """Hashes of any stretch of a unit sequence in constant time."""

    def __init__(self, window: int, gram: int):
        self.window, self.gram = window, gram
        size = _PART + window + 1
        self._up = np.cumprod(np.r_[np.uint64(1), np.full(size, _BASE, np.uint64)])
        self._down = np.cumprod(np.r_[np.uint64(1), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)])

    def _sums(self, units: np.ndarray) -> np.ndarray:
        return np.r_[np.uint64(0), np.cumsum(units * self._up[: len(units)])]

    def windows(self, units: np.ndarray) -> np.ndarray:
        """The hash of each window of a short sequence."""
        sums, n = self._sums(units), self.window
        return _mixed((sums[n:] - sums[:-n]) * self._down[: len(units) - n + 1])

    def anchors(self, units: np.ndarray) -> np.ndarray:
        """Rows (anchor hash, context hash, first window, further windows)."""
        parts = [
            self._part(units[at : at + _PART + self.window - 1], at)
            for at in range(0, len(units) - self.window + 1, _PART)
        ]
        return np.concatenate(parts, axis=1) if parts else np.empty((4, 0), np.uint64)

    def _part(self, units: np.ndarray, at: int) -> np.ndarray:
        sums, n, gram = self._sums(units), len(units), self.gram
        grams = _mixed((sums[gram:] - sums[:-gram]) * self._down[: n - gram + 1])
        # The place in the low bits makes the first of equal hashes the smallest.
        order = (grams & ~_POSITION) | np.arange(len(grams), dtype=np.uint64)
        chosen = (_sliding_min(order, self.window - gram + 1) & _POSITION).astype(np.int64)
        first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
        last = np.r_[first[1:], len(chosen)] - 1
        anchor = chosen[first]
        context = _mixed((sums[last + self.window] - sums[first]) * self._down[first])
        context = _mixed(context ^ ((anchor - first) << 20 | (last - first)).astype(np.uint64))
        return np.stack([grams[anchor], context, (first + at).astype(np.uint64), (last - first).astype(np.uint64)])


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` values in a row."""
    n = len(values)
    rows = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    rows[:n] = values
    rows = rows.reshape(-1, width)
    before = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[: n - width + 1], before[width - 1 : n])


def repeated_ranges(
    rows: DataFrame,
    units: Callable[[], Units],
    window: int,
    gram: int,
    finder: Callable[[list[np.ndarray], int], Iterable[tuple[int, int, int]]],
    shard_units: int,
    stored: str = "<u8",
) -> DataFrame:
    """(doc_id, tag, ranges) of the texts that hold repeated windows; ranges
    has the first and last window of each run, by the unit they start at.

    `rows` has doc_id, tag (a hash of the text, to tell rows of one id
    apart) and text. `units()` gives a function from a text to its units.
    `finder` gets the unit sequences of a shard and yields (sequence, first window, last
    window) wherever a window occurs more than once in the shard. `stored` is
    the NumPy type that tells units apart.
    """
    kind = rows.schema["doc_id"].dataType.simpleString()
    found = saved(_anchors(rows, units, window, gram, kind), "repeats")
    known = found.groupBy("anchor").agg(
        F.count("*").alias("n"), F.min("context").alias("low"), F.max("context").alias("high")
    )
    often = found.join(known.where("n > 1"), "anchor").select(
        *found.columns, (F.col("low") != F.col("high")).alias("mixed")
    )
    found = saved(often, "repeats", instead_of=(found,))
    place = F.struct("doc_id", "tag", "start", "more")
    contexts = found.where("mixed").groupBy("anchor", "context").agg(F.count("*").alias("n"), F.min(place).alias("at"))
    sizes = contexts.groupBy("anchor").agg((F.count("*") > MOST_CONTEXTS).alias("many"))
    wanted = (
        contexts.join(sizes, "anchor")
        .select("at.doc_id", "at.tag", F.struct("anchor", "context", "at.start", "at.more", "many").alias("one"))
        .groupBy("doc_id", "tag")
        .agg(F.collect_list("one").alias("wanted"))
    )
    texts = saved(_context_units(_joined(rows, wanted, "inner"), units, window, stored), "repeats")
    few = (
        texts.where("not many")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_in_shards(finder, window, shard_units, stored), "anchor long, context long, first long, last long")
    )
    settled = few.union(_by_counting(texts.where("many"), window, gram, stored))
    whole = contexts.where("n > 1").select("anchor", "context", F.lit(0).cast("long").alias("first"), F.col("at.more").alias("last"))
    inside = found.where("mixed").join(settled.union(whole), ["anchor", "context"])
    ranges = found.where("not mixed").select("doc_id", "tag", "start", (F.col("start") + F.col("more")).alias("stop")).union(
        inside.select("doc_id", "tag", F.col("start") + F.col("first"), F.col("start") + F.col("last"))
    )
    by_text = ranges.groupBy("doc_id", "tag").agg(F.collect_set(F.struct("start", "stop")).alias("ranges"))
    return saved(by_text, "repeats", instead_of=(found, texts))


def with_ranges(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """`rows` with the ranges of their text; null where nothing repeats."""
    return _joined(rows, ranges, "left")


def stretches(ranges: pa.ListArray, window: int) -> Iterator[list[tuple[int, int]]]:
    """For each row, the units its windows cover, as maximal [start, stop)."""
    first, last = (ranges.values.field(i).to_numpy() for i in (0, 1))
    offsets = ranges.offsets.to_numpy()
    for at, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        order = np.argsort(first[at:end])
        start, stop = first[at:end][order], np.maximum.accumulate(last[at:end][order] + window)
        apart = np.flatnonzero(start[1:] > stop[:-1])
        if end > at:
            yield list(zip(start[np.r_[0, apart + 1]].tolist(), stop[np.r_[apart, end - at - 1]].tolist()))
        else:
            yield []


def _joined(rows: DataFrame, other: DataFrame, how: str) -> DataFrame:
    other = other.withColumnsRenamed({"doc_id": "other_id", "tag": "other_tag"})
    same = rows.doc_id.eqNullSafe(other.other_id) & (rows.tag == other.other_tag)
    return rows.join(other, same, how).drop("other_id", "other_tag")


def _anchors(rows: DataFrame, units: Callable[[], Units], window: int, gram: int, kind: str) -> DataFrame:
    def anchors(batches):
        hasher, read = Hasher(window, gram), units()
        for batch in batches:
            at = 0
            for group in in_groups(batch.column("text").to_pylist()):
                found = [hasher.anchors(read(text)) for text in group]
                owner = pa.array(np.repeat(np.arange(at, at + len(group)), [f.shape[1] for f in found]))
                values = np.concatenate(found, axis=1).view(np.int64)
                ids = [batch.column(c).take(owner) for c in ("doc_id", "tag")]
                yield pa.record_batch(
                    [*ids, *map(pa.array, values)], names=["doc_id", "tag", "anchor", "context", "start", "more"]
                )
                at += len(group)

    return rows.select("doc_id", "tag", "text").mapInArrow(
        anchors, f"doc_id {kind}, tag int, anchor long, context long, start long, more long"
    )


def _context_units(rows: DataFrame, units: Callable[[], Units], window: int, stored: str) -> DataFrame:
    """One row for each wanted context, with its units as binary."""

    def cut(batches):
        read = units()
        for batch in batches:
            out = []
            for text, wanted in zip(batch.column("text").to_pylist(), batch.column("wanted").to_pylist()):
                own = read(text)
                for w in wanted:
                    stretch = own[w["start"] : w["start"] + w["more"] + window]
                    out.append((w["anchor"], w["context"], w["many"], stretch.astype(stored).tobytes()))
            columns = list(zip(*out)) or [()] * 4
            types = (pa.int64(), pa.int64(), pa.bool_(), pa.binary())
            yield pa.record_batch(
                [pa.array(c, t) for c, t in zip(columns, types)], names=["anchor", "context", "many", "units"]
            )

    return rows.select("text", "wanted").mapInArrow(cut, "anchor long, context long, many boolean, units binary")


def _in_shards(finder, window: int, shard_units: int, stored: str):
    """Gather the contexts of whole anchors into shards and search each."""

    def search(held: list[tuple]) -> pa.RecordBatch:
        hits = list(finder([h[2] for h in held], window)) if len(held) > 1 else []
        which, first, last = (list(c) for c in zip(*hits)) if hits else ([], [], [])
        columns = [[held[i][0] for i in which], [held[i][1] for i in which], first, last]
        return pa.record_batch(
            [pa.array(c, pa.int64()) for c in columns], names=["anchor", "context", "first", "last"]
        )

    def shards(batches) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for anchor, context, units in zip(*(batch.column(c).to_pylist() for c in ("anchor", "context", "units"))):
                if size >= shard_units and held[-1][0] != anchor:
                    yield search(held)
                    held, size = [], 0
                held.append((anchor, context, np.frombuffer(units, stored)))
                size += len(held[-1][2])
        yield search(held)

    return shards


def _by_counting(texts: DataFrame, window: int, gram: int, stored: str) -> DataFrame:
    """Repeated windows of anchors with very many contexts, by window hash."""

    def hashed(batches):
        hasher = Hasher(window, gram)
        for batch in batches:
            found = [hasher.windows(np.frombuffer(u, stored).astype("<u8")) for u in batch.column("units").to_pylist()]
            sizes = [len(f) for f in found]
            owner = pa.array(np.repeat(np.arange(len(found)), sizes))
            at = np.concatenate([np.arange(n) for n in sizes] or [np.empty(0, np.int64)])
            values = np.concatenate(found or [np.empty(0, np.uint64)]).view(np.int64)
            ids = [batch.column(c).take(owner) for c in ("anchor", "context")]
            yield pa.record_batch([*ids, pa.array(at), pa.array(values)], names=["anchor", "context", "first", "hash"])

    windows = texts.select("anchor", "context", "units").mapInArrow(
        hashed, "anchor long, context long, first long, hash long"
    )
    often = windows.groupBy("anchor", "hash").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    return windows.join(often, ["anchor", "hash"]).select("anchor", "context", "first", F.col("first").alias("last"))
