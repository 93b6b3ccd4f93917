"""Document quality from supervised subword embeddings.

A document is the average of learned vectors, one for each of its words and
one for each character n-gram of a word, all found by hashing; a softmax over
that average gives the probability of good quality. NumPy stochastic gradient
descent learns the vectors on a bounded sample of labelled documents.

Scoring needs no vectors: the softmax input is linear in the average, so each
hashed feature is reduced to one number, and a document's score is the
logistic function of the mean of its features' numbers. Those 65,536 numbers
are all that travels to the tasks, whatever the size of the corpus.

Cases: an empty or null text has no features and scores the model's bias;
labels that are null or name no document are left out; without labels of both
kinds every document gets the share of good labels (1 if there are none), as
nothing speaks against it. Repeated rows are scored alike, each on its own.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from scholarflow.llm.common import id_and_text

BUCKETS = 1 << 16
_CACHE_WORDS = 500_000


def word_features(word: str, buckets: int = BUCKETS) -> list[int]:
    """Buckets of a word and of its character 3- and 4-grams, ends marked."""
    raw = word.encode()
    marked = f"<{word}>"
    grams = [marked[i : i + n] for n in (3, 4) for i in range(len(marked) - n + 1)]
    return [zlib.crc32(raw) % buckets] + [zlib.crc32(g.encode(), 7) % buckets for g in grams]


@dataclass(frozen=True)
class QualityModel:
    """What scoring needs: each feature's part in the softmax input, and its bias."""

    parts: np.ndarray
    bias: float


def text_features(text: str, known: dict[str, list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The whole text's buckets and the share of its features in each.
    `known` keeps the buckets of words between calls."""
    counts: Counter[int] = Counter()
    for word, times in Counter(text.split()).items():
        if word not in known:
            known[word] = word_features(word)
        for bucket in known[word]:
            counts[bucket] += times
    share = np.fromiter(counts.values(), np.float32, len(counts))
    return np.fromiter(counts, np.int32, len(counts)), share / max(share.sum(), 1)


def train(
    samples: list[tuple[np.ndarray, np.ndarray]],
    labels: list[int],
    dim: int = 8,
    epochs: int = 6,
    rate: float = 2.0,
    seed: int = 1,
) -> QualityModel:
    """Learn the feature vectors and the softmax by stochastic gradient
    descent; `samples` are the `text_features` of documents."""
    good = sum(labels)
    if good in (0, len(labels)):
        share = good / len(labels) if labels else 1.0
        return QualityModel(np.zeros(BUCKETS, np.float32), 50.0 if share else -50.0)
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dim, 1 / dim, (BUCKETS, dim)).astype(np.float32)
    softmax, bias = np.zeros((dim, 2), np.float32), np.zeros(2, np.float32)
    targets = np.eye(2, dtype=np.float32)
    # Each kind of label pulls equally, however rare it is.
    pull = {0: len(labels) / (2 * (len(labels) - good)), 1: len(labels) / (2 * good)}
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(samples)):
            buckets, share = samples[i]
            mean = share @ vectors[buckets]
            logits = mean @ softmax + bias
            chances = np.exp(logits - logits.max())
            error = (chances / chances.sum() - targets[labels[i]]) * (step * pull[labels[i]])
            back = softmax @ error
            softmax -= np.outer(mean, error)
            bias -= 0.01 * error
            vectors[buckets] -= np.outer(share, back)
    return QualityModel(vectors @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = 4000,
) -> QualityModel:
    """Train on at most `max_rows` labelled documents, chosen by a hash of
    their id. Tasks reduce each whole text to its features, at most one number
    and share for each bucket; only those come to the program that calls this."""
    order = F.xxhash64(F.col("doc_id").cast("string"))
    chosen = (
        labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label"))
        .where("doc_id IS NOT NULL AND label IN (0, 1)")
        .orderBy(order, "doc_id", "label")
        .limit(max_rows)
    )
    texts = id_and_text(docs, id_col, text_col).join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")

    def features(batches):
        known: dict[str, list[int]] = {}
        for batch in batches:
            found = []
            for text in batch.column(2).to_pylist():
                found.append([part.tobytes() for part in text_features(text, known)])
                if len(known) > _CACHE_WORDS:
                    known.clear()
            columns = [pa.array([f[i] for f in found], pa.binary()) for i in (0, 1)]
            yield pa.record_batch([*batch.columns[:2], *columns], names=schema.names)

    schema = StructType(
        [*texts.schema.fields[:2], StructField("buckets", BinaryType()), StructField("shares", BinaryType())]
    )
    rows = (
        texts.mapInArrow(features, schema)
        .orderBy("doc_id", "label", "buckets", "shares")
        .limit(2 * max_rows)
        .collect()
    )
    samples = [(np.frombuffer(r.buckets, np.int32), np.frombuffer(r.shares, np.float32)) for r in rows]
    return train(samples, [r.label for r in rows])


def score(
    docs: DataFrame,
    model: QualityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """(doc_id, score) for every row, from its whole text; score is the
    probability of good quality, 0 to 1. Columns named in `carry` follow as
    the fields of one column, `row`, whatever they are called."""
    parts, bias = model.parts, model.bias
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(text_col, F.lit("")).alias("text"),
        *([F.struct(*carry).alias("row")] if carry else []),
    )
    schema = StructType([rows.schema["doc_id"], StructField("score", DoubleType()), *rows.schema.fields[2:]])

    def scores(batches):
        sums: dict[str, tuple[float, int]] = {}
        for batch in batches:
            result = []
            for text in batch.column(1).to_pylist():
                words = text.split()
                for word in words:
                    if word not in sums:
                        features = word_features(word)
                        sums[word] = float(parts[features].sum()), len(features)
                found = [sums[word] for word in words]
                total, n = sum(x[0] for x in found), sum(x[1] for x in found)
                logit = bias + (total / n if n else 0.0)
                result.append(1 / (1 + math.exp(-max(-50.0, min(50.0, logit)))))
                if len(sums) > _CACHE_WORDS:
                    sums.clear()
            yield pa.record_batch(
                [batch.column(0), pa.array(result, pa.float64()), *batch.columns[2:]], names=schema.names
            )

    return rows.mapInArrow(scores, schema)
