"""Near-duplicate documents by SimHash.

A fingerprint has a bit set where over half of the 64-bit hashes of the
document's word shingles have it set. Fingerprints at most three bits apart
are linked, and a group is everything reachable by links.

Three differing bits leave one half of the fingerprint with at most one of
them. So each half is indexed 32 times, once with each of its bits masked out:
fingerprints whose halves differ by one bit or none meet under an equal key,
where their full distance is checked. Equal fingerprints are one entry, and a
key that many entries share yields links that span the near ones, never all pairs.

Cases: a null or empty text has fingerprint zero and is linked like any other;
a text of fewer words than a shingle hashes its whole word sequence; repeated rows
and rows of one id fall in one group; a null id stays in the result and is
never the group's id unless all its ids are null; an empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarflow.llm.common import id_and_text, saved
from scholarflow.operators.components import smallest_reachable

_BLOCK = 1 << 16


def simhash(text: str, shingle: int = 3) -> int:
    """The unsigned 64-bit fingerprint of one text."""
    words = text.encode().lower().split()  # ASCII letters and white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    last = ends[min(shingle, len(words)) - 1 :]
    votes = np.zeros(64, np.int64)
    for at in range(0, n, _BLOCK):
        spans = zip(starts[at : min(at + _BLOCK, n)].tolist(), last[at : at + _BLOCK].tolist())
        hashes = [xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint): the fingerprint as a signed 64-bit number."""
    rows = id_and_text(docs, id_col, text_col)

    def hashed(batches):
        for batch in batches:
            found = np.array([simhash(t, shingle) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return rows.mapInArrow(hashed, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def near_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that span all fingerprints at most `max_bits` (3 at most)
    apart. `prints` has one column, fingerprint, without repeats."""
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves with one masked bit find up to 3 differing bits")
    halves = (F.shiftrightunsigned("fingerprint", 32), F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF)))
    keys = [
        half.bitwiseAND(F.lit(0xFFFFFFFF ^ (1 << bit))).bitwiseOR(F.lit((32 * part + bit) << 32))
        for part, half in enumerate(halves)
        for bit in range(32)
    ]
    variants = prints.select(F.explode(F.array(*keys)).alias("key"), "fingerprint")

    def links(batches):
        held = np.empty((2, 0), np.int64)
        for batch in batches:
            rows = np.stack([c.to_numpy() for c in batch.columns])
            held = np.concatenate([held, rows], axis=1)
            if held.shape[1]:
                # The last key may go on in the next batch.
                cut = np.searchsorted(held[0], held[0, -1])
                yield _spanning(held[0, :cut], held[1, :cut], max_bits)
                held = held[:, cut:]
        yield _spanning(held[0], held[1], max_bits)

    return (
        variants.repartition("key").sortWithinPartitions("key").mapInArrow(links, "a long, b long").distinct()
    )


def _spanning(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Links that connect the near entries of each run of equal keys."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, int)
    sizes = np.diff(np.r_[starts, len(keys)])
    pairs = starts[sizes == 2]
    pairs = pairs[np.bitwise_count((prints[pairs] ^ prints[pairs + 1]).view(np.uint64)) <= max_bits]
    a, b = prints[pairs].tolist(), prints[pairs + 1].tolist()
    for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
        rest = prints[start : start + size]
        # Grow from one entry at a time: each finds all its near ones still unreached.
        queue: list[np.int64] = []
        while len(rest):
            if not queue:
                queue, rest = [rest[0]], rest[1:]
            entry = queue.pop()
            near = np.bitwise_count((rest ^ entry).view(np.uint64)) <= max_bits
            found = rest[near]
            a.extend([int(entry)] * len(found))
            b.extend(found.tolist())
            queue.extend(found)
            rest = rest[~near]
    return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def near_groups(
    docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row: component_id is the
    smallest doc_id reachable over links, the document's own included."""
    prints = saved(fingerprints(docs, shingle, id_col, text_col), "simhash")
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    reached = smallest_reachable(near_links(firsts.select("fingerprint"), max_bits))
    classes = firsts.join(reached, firsts.fingerprint == reached.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = classes.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
