"""A feature-hashing text encoder (Weinberger et al., ICML 2009).

Texts are lower-cased and split into word tokens; each token adds +1 or -1
(by a second hash bit) to one of `dim` buckets chosen by its hash, and the
vector is scaled to unit length. A start-of-text feature is always present,
so even an empty text has a valid unit vector. It is lexical: equal texts
give equal vectors and shared words raise the cosine, but it knows nothing
of meaning. It needs no model files, which makes it the default where no
pretrained sentence model is installed.

Hashing is vectorised over all tokens of an Arrow batch with pandas' keyed
hash, which is stable across runs and machines.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd

from scholarflow.encoders.base import TextEncoder

_TOKEN = re.compile(r"\w+", re.UNICODE)
_HASH_KEY = "scholarflow-hash"  # 16 characters, as the keyed hash requires
_START = "\x02start"


def hashing_batch_fn(dim: int):
    def encode(texts: np.ndarray) -> np.ndarray:
        n = len(texts)
        tokens: list[str] = []
        rows: list[int] = []
        for i, text in enumerate(texts):
            words = _TOKEN.findall(str(text).lower())
            tokens.append(_START)
            tokens.extend(words)
            rows.extend([i] * (len(words) + 1))
        hashes = pd.util.hash_array(np.asarray(tokens, dtype=object), hash_key=_HASH_KEY, categorize=False)
        buckets = (hashes % np.uint64(dim)).astype(np.int64)
        signs = np.where((hashes >> np.uint64(63)) & np.uint64(1), -1.0, 1.0)
        flat = np.asarray(rows, dtype=np.int64) * dim + buckets
        out = np.bincount(flat, weights=signs, minlength=n * dim).reshape(n, dim)
        norms = np.linalg.norm(out, axis=1)
        norms[norms == 0] = 1.0
        return (out / norms[:, None]).astype(np.float32)

    return encode


def hashing_encoder(dim: int = 768) -> TextEncoder:
    return TextEncoder(f"hashing-{dim}", dim, lambda: hashing_batch_fn(dim))
