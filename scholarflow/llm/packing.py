"""Best-fit packing of documents into training sequences.

Documents become pieces of at most `size` tokens and are placed longest first,
each into the smallest gap that holds it. The sweeps are bulk-synchronous: all
pieces of one length are matched with the gaps of the next fitting size at once,
by rank (the n-th piece takes the n-th gap), gaps shrink by that length, and the
sweep repeats until the length is placed.

Pieces of one length are alike and so are gaps of one size, so a sweep needs only
how many there are of each: `size` counters, whatever the corpus holds. The
resulting moves, a bounded table, travel to the tasks, where each piece finds
its sequence and its place from its length and its rank. No piece is moved to
be packed, and no gap is contested by two tasks.

Cases: a null or empty text is its end token alone; only documents longer than a
sequence are cut, the first piece taking the remainder; repeated rows are packed
each on its own; an empty table gives no rows.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarflow.llm.common import id_and_text, in_groups, saved
from scholarflow.llm.tokens import TextCodec, Vocabulary


def token_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    size: int = 1024,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each document's ids, its end
    token included, cut into pieces of at most `size`."""
    rows = id_and_text(docs, id_col, text_col)
    end = end_id.to_bytes(4, "little")
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def cut(batches):
        codec = TextCodec(vocabulary)
        for batch in batches:
            at = 0
            for texts in in_groups(batch.column(1).to_pylist()):
                where, found = [], []
                for i, ids in enumerate(codec.encode(texts)):
                    ids += end
                    total = len(ids) // 4
                    start, length = 0, total % size or size
                    for piece in range(-(-total // size)):
                        where.append(at + i)
                        found.append((piece, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)])))
                        start, length = start + length, size
                at += len(texts)
                piece, start, length, crc = np.array(found, np.int64).T
                columns = [batch.column(0).take(pa.array(where)), pa.array(piece, pa.int32(), safe=False)]
                yield pa.record_batch([*columns, *map(pa.array, (start, length, crc))], names=names)

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    )


def best_fit_moves(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Where pieces go: (length, first rank, pieces, gap size, first gap rank).

    `counts` has the number of pieces of each length. Pieces `first rank` and
    on of a length take the gaps of that size from `first gap rank` on; a gap
    size of `size` stands for new sequences. Gaps of one size are ranked in the
    order in which they came to have it.
    """
    moves = []
    made = [0] * (size + 1)  # gaps that ever had this size
    used = [0] * (size + 1)
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            gap = next((g for g in range(length, size) if made[g] > used[g]), size)
            n = left if gap == size else min(left, made[gap] - used[gap])
            if gap == size and 2 * length <= size:
                # What a new sequence still holds of this length fits it best.
                n = -(-left // (size // length))
            moves.append((length, rank, n, gap, used[gap]))
            used[gap] += n
            made[gap - length] += n
            rank, left = rank + n, left - n
    return moves


class Places:
    """Finds a piece's sequence and offset from its length and rank."""

    def __init__(self, moves: list[tuple[int, int, int, int, int]], size: int):
        self._size = size
        self._by_length: dict[int, tuple[list[int], list[tuple]]] = {}
        self._by_gap: dict[int, tuple[list[int], list[tuple]]] = {}
        made: dict[int, int] = {}
        for move in moves:
            length, rank, n, gap, _ = move
            ranks, placed = self._by_length.setdefault(length, ([], []))
            ranks.append(rank)
            placed.append(move)
            left = gap - length
            firsts, makers = self._by_gap.setdefault(left, ([], []))
            firsts.append(made.get(left, 0))
            makers.append(move)
            made[left] = made.get(left, 0) + n

    def find(self, length: int, rank: int) -> tuple[int, int]:
        """(sequence, offset): follow the gap back to the piece that opened it."""
        ranks, placed = self._by_length[length]
        _, first, _, gap, gap_rank = placed[bisect_right(ranks, rank) - 1]
        offset, at = self._size - gap, gap_rank + rank - first
        while gap != self._size:
            firsts, makers = self._by_gap[gap]
            i = bisect_right(firsts, at) - 1
            at, (_, _, _, gap, gap_rank) = at - firsts[i], makers[i]
            at += gap_rank
        return at, offset


def ranked(rows: DataFrame, by: str) -> tuple[DataFrame, DataFrame]:
    """Number the rows of each value of `by` from 0 without gathering a value
    in one task: each part of the table numbers its own, after the parts before.

    Returns the rows with `rank`, and (by, n) counts.
    """
    parts = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(4096)).cast("int"))
    sizes = parts.groupBy(by, "part").agg(F.count("*").alias("n"))
    before = sizes.select(
        by, "part", (F.sum("n").over(Window.partitionBy(by).orderBy("part")) - F.col("n")).alias("before")
    )
    own = F.row_number().over(Window.partitionBy(by, "part").orderBy("doc_id", "piece"))
    numbered = parts.withColumn("own", own).join(before, [by, "part"])
    return (
        numbered.withColumn("rank", F.col("before") + F.col("own") - 1).drop("part", "own", "before"),
        sizes.groupBy(by).agg(F.sum("n").alias("n")),
    )


def pack(
    docs: DataFrame,
    vocabulary: Vocabulary,
    size: int = 1024,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The pieces of `token_pieces` with sequence_id and offset: as few
    sequences of at most `size` tokens as best fit finds, filled without gaps."""
    pieces = saved(token_pieces(docs, vocabulary, size, end_id, id_col, text_col), "packing")
    rows, counts = ranked(pieces, "length")
    names = pieces.columns
    moves = best_fit_moves({r.length: r.n for r in counts.collect()}, size)  # at most `size` rows

    def placed(batches):
        places = Places(moves, size)
        for batch in batches:
            length, rank = (batch.column(c).to_pylist() for c in ("length", "rank"))
            found = np.array([places.find(a, b) for a, b in zip(length, rank)], np.int64).reshape(-1, 2)
            kept = [batch.column(c) for c in names]
            yield pa.record_batch(
                [*kept, pa.array(found[:, 0]), pa.array(found[:, 1])],
                names=[*names, "sequence_id", "offset"],
            )

    kind = pieces.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        placed,
        f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )
