"""What the queries over stored documents return, against plain Python."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from scholarflow.llm import queries


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def stored(spark, tables):
    rows = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
    return [(r.doc_id, r.text or "") for r in rows]


def kept_units(sequences: list, window: int) -> list[np.ndarray]:
    """For each sequence, the places not covered by a window that also starts elsewhere."""
    times = Counter(hash(s[i : i + window]) for s in sequences for i in range(len(s) - window + 1))
    masks = []
    for s in sequences:
        change = np.zeros(len(s) + 1, int)
        for i in range(len(s) - window + 1):
            if times[hash(s[i : i + window])] > 1:
                change[i] += 1
                change[i + window] -= 1
        masks.append(np.cumsum(change)[:-1] == 0)
    return masks


def test_repeated_bytes(spark, tables, stored):
    raw = [text.encode() for _, text in stored]
    want = Counter()
    for (doc_id, _), data, keep in zip(stored, raw, kept_units(raw, 200)):
        spans = int((np.diff(np.r_[True, keep].astype(int)) == -1).sum())
        kept = np.frombuffer(data, np.uint8)[keep].tobytes()
        want[doc_id, len(data), int((~keep).sum()), spans, sha256(kept)] += 1
    assert Counter(map(tuple, queries.repeated_bytes(spark, tables).collect())) == want


def test_repeated_passages(spark, tables, stored):
    words = [tuple(re.findall(r"[^\x20\x09-\x0D]+", text)) for _, text in stored]
    want = Counter()
    for (doc_id, _), own, keep in zip(stored, words, kept_units(words, 35)):
        kept = " ".join(w for w, stays in zip(own, keep) if stays)
        want[doc_id, len(own), int((~keep).sum()), sha256(kept.encode())] += 1
    assert Counter(map(tuple, queries.repeated_passages(spark, tables).collect())) == want


def test_token_round_trip(spark, tables, stored):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = Counter()
    for (doc_id, text), e in zip(stored, tokenizer.encode_batch([t for _, t in stored], add_special_tokens=False)):
        decoded = tokenizer.decode(e.ids, skip_special_tokens=False)
        want[doc_id, len(e.ids), sha256(",".join(map(str, e.ids)).encode()), sha256(decoded.encode())] += 1
    assert Counter(map(tuple, queries.token_round_trip(spark, tables).collect())) == want


def test_document_quality_flags(spark, tables, stored):
    found = queries.document_quality(spark, tables).collect()
    assert Counter(r.doc_id for r in found) == Counter(i for i, _ in stored)
    for r in found:
        assert r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7)
