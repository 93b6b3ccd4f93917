"""Document fingerprints by consistent weighted sampling.

A text is a bag of two-word terms, each weighted by how often it occurs. For
every sample, each term draws two gamma variates and a uniform one from its
hash alone, and the term with the smallest resulting value is kept with its
quantised weight. Two texts keep the same in a sample with a chance equal to
their generalised Jaccard similarity (shared weight over joint weight), so the
share of equal samples estimates it: within 0.06 typically, at 64 samples.

A fingerprint is 64 samples of four hexadecimal digits each.

Cases: a null or empty text has the fingerprint of an empty bag, all zeros; a
single word is its own term; equal texts have equal fingerprints, repeated rows
too; very long texts are sampled whole; an empty table gives no rows.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from scholarflow.llm.common import in_groups

SAMPLES = 64
_BLOCK = 1 << 13
_CACHE_WORDS = 500_000


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 32-bit number evenly over all of them, in place."""
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        x ^= x >> np.uint32(shift)
        x *= np.uint32(factor)
    x ^= x >> np.uint32(16)
    return x


def _exponentials(bits: np.ndarray) -> np.ndarray:
    """A gamma variate of shape 2 from each 32-bit number: the sum of two
    exponential ones, each from 16 of its bits."""
    low = (bits & np.uint32(0xFFFF)).astype(np.float32)
    high = (bits >> np.uint32(16)).astype(np.float32)
    low += np.float32(0.5)
    high += np.float32(0.5)
    low *= high
    low *= np.float32(2**-32)
    return -np.log(low, out=low)


def sampled_values(terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each term (row) and sample (column): its value, of which the
    smallest wins, and its quantised weight."""
    steps = np.arange(1, SAMPLES + 1, dtype=np.uint32) * np.uint32(0x9E3779B9)
    first = _mixed(terms.astype(np.uint32)[:, None] + steps)
    second = _mixed(first ^ (terms >> np.uint64(32)).astype(np.uint32)[:, None])
    beta = ((first + second) * np.uint32(0x27D4EB2F) >> np.uint32(8)).astype(np.float32) * np.float32(2**-24)
    r, c = _exponentials(first), _exponentials(second)
    level = np.zeros(r.shape, np.int16)  # stays so for terms that occur once
    often = np.flatnonzero(weights > 1)
    level[often] = np.floor(np.log(weights[often].astype(np.float32))[:, None] / r[often] + beta[often])
    value = np.log(c, out=c)
    beta -= np.float32(1)
    beta *= r
    value += beta
    value[often] -= r[often] * level[often]
    return value, level


class Sampler:
    """Signatures of texts; hashes of words are kept from one call to the next."""

    def __init__(self):
        self._words: dict[str, int] = {}

    def signatures(self, texts: list[str]) -> np.ndarray:
        """One row of `SAMPLES` 16-bit numbers for each text."""
        out = np.zeros((len(texts), SAMPLES), np.uint16)
        bags = [self._bag(text) for text in texts]
        sizes = [len(terms) for terms, _ in bags]
        if not sum(sizes):
            return out
        terms, weights = (np.concatenate(x) for x in zip(*bags))
        # Texts that share a term at the same weight share its values.
        key = terms ^ (weights.astype(np.uint64) * np.uint64(0xFF51AFD7ED558CCD))
        _, first, which = np.unique(key, return_index=True, return_inverse=True)
        value = np.empty((len(first), SAMPLES), np.float32)
        level = np.empty((len(first), SAMPLES), np.int16)
        for at in range(0, len(first), _BLOCK):
            block = first[at : at + _BLOCK]
            value[at : at + _BLOCK], level[at : at + _BLOCK] = sampled_values(terms[block], weights[block])
        ends = np.cumsum(sizes)
        columns = np.arange(SAMPLES)
        for i, (end, size) in enumerate(zip(ends.tolist(), sizes)):
            if size:
                own = which[end - size : end]
                best = own[value[own].argmin(axis=0)]
                kept = terms[first[best]] ^ (level[best, columns].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                out[i] = (kept * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(48)
        return out

    def _bag(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the text's distinct terms, sorted, and their counts."""
        words, known = text.split(), self._words
        for word in words:
            if word not in known:
                known[word] = xxhash.xxh64_intdigest(word.encode())
        hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        if len(known) > _CACHE_WORDS:
            known.clear()
        if len(hashes) > 1:
            hashes = (hashes[:-1] ^ (hashes[1:] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[1:]
        return np.unique(hashes, return_counts=True)


def add_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """`df` with a fingerprint column for each text column named in
    `columns`, {text column: new column}; those text columns are dropped."""
    kept = [c for c in df.columns if c not in columns]
    schema = StructType(
        [df.schema[c] for c in kept] + [StructField(name, StringType()) for name in columns.values()]
    )

    def sampled(batches):
        sampler = Sampler()
        for batch in batches:
            texts = list(chain(*zip(*([t or "" for t in batch.column(c).to_pylist()] for c in columns))))
            known: dict[str, str] = {}
            prints = []
            for group in in_groups(texts, 1 << 20):
                new = [t for t in dict.fromkeys(group) if t not in known]
                rows = sampler.signatures(new).astype(">u2")
                known.update(zip(new, (row.tobytes().hex() for row in rows)))
                prints += [known[t] for t in group]
                known = {t: known[t] for t in group[-2 * len(columns) :]}  # the next rows may repeat them
            added = [pa.array(prints[i :: len(columns)], pa.string()) for i in range(len(columns))]
            yield pa.record_batch([*(batch.column(c) for c in kept), *added], names=[*kept, *columns.values()])

    return df.select(*kept, *columns).mapInArrow(sampled, schema)


def likeness(a: str | Column, b: str | Column) -> Column:
    """Share of equal samples of two fingerprint columns, 0 to 1: an estimate
    of the generalised Jaccard similarity of the texts."""
    a, b = (F.regexp_extract_all(x, F.lit("(.{4})")) for x in (a, b))
    equal = F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)
    return F.size(equal) / F.lit(float(SAMPLES))
