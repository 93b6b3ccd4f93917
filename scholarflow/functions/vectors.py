"""Column functions for embedding vectors stored as array<float>.

Spark has no built-in cosine similarity; these compose higher-order array
functions, computed in double precision. They stay in the JVM, but
higher-order functions are interpreted rather than code-generated, so the
batch search operators score with NumPy inside Arrow batches instead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F

from scholarflow.functions.columns import as_column

_INF = float("inf")

# Vectors of an Arrow batch that are scored together: a worker holds copies of
# these in double precision, not of the whole batch.
SCORED_AT_ONCE = 512


def _as_vector(v) -> Column:
    if isinstance(v, (list, tuple)):
        return F.array(*[F.lit(float(x)).cast("double") for x in v])
    return as_column(v)


def _double(x: Column) -> Column:
    return x.cast("double")


def dot(a, b) -> Column:
    """Sum of products in double precision; null if the lengths differ."""
    prods = F.zip_with(_as_vector(a), _as_vector(b), lambda x, y: _double(x) * _double(y))
    return F.aggregate(prods, F.lit(0.0).cast("double"), lambda acc, p: acc + p)


def squared_norm(v) -> Column:
    return F.aggregate(
        F.transform(_as_vector(v), lambda x: _double(x) * _double(x)),
        F.lit(0.0).cast("double"),
        lambda acc, p: acc + p,
    )


def norm(v) -> Column:
    """Euclidean length in double precision."""
    return F.sqrt(squared_norm(v))


def all_finite(v) -> Column:
    """True when no entry is NaN, infinite or null."""
    return F.forall(
        _as_vector(v),
        lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(_double(x)) != F.lit(_INF)),
    )


def is_valid_vector(v, dim: int) -> Column:
    """Non-null, exactly `dim` values, all finite, norm above 0."""
    vec = _as_vector(v)
    return F.coalesce(
        vec.isNotNull() & (F.size(vec) == dim) & all_finite(vec) & (squared_norm(vec) > 0),
        F.lit(False),
    )


def cosine_similarity(a, b) -> Column:
    """Cosine of two vectors of equal length, in double precision.

    Null when either vector is null, a norm is 0 or an entry is not finite.
    Vectors of unequal length raise an error instead of silently giving null.
    """
    va, vb = _as_vector(a), _as_vector(b)
    na, nb = squared_norm(va), squared_norm(vb)
    ok = all_finite(va) & all_finite(vb) & (na > 0) & (nb > 0)
    return F.when(
        va.isNotNull() & vb.isNotNull() & (F.size(va) != F.size(vb)),
        F.raise_error(F.lit("cosine_similarity: vectors differ in length")),
    ).when(ok, dot(va, vb) / (F.sqrt(na) * F.sqrt(nb)))


def cosine_to_constant(v, query: Sequence[float]) -> Column:
    """Cosine of a vector column with one fixed query vector.

    The query's norm and finiteness are settled once here, so each row only
    pays for its own dot product and norm.
    """
    q = [float(x) for x in query]
    qn2 = sum(x * x for x in q)
    if not q or not all(math.isfinite(x) for x in q) or qn2 <= 0:
        return F.lit(None).cast("double")
    vb = _as_vector(v)
    nb = squared_norm(vb)
    ok = all_finite(vb) & (nb > 0)
    return F.when(
        vb.isNotNull() & (F.size(vb) != len(q)),
        F.raise_error(F.lit("cosine_similarity: vectors differ in length")),
    ).when(ok, dot(vb, q) / (F.lit(math.sqrt(qn2)) * F.sqrt(nb)))


def unit_vector(v) -> Column:
    """The vector scaled to unit length (as array<double>); null for norm 0."""
    vec = _as_vector(v)
    n = norm(vec)
    return F.when(n > 0, F.transform(vec, lambda x: _double(x) / n))


def cosine_to_constant_batched(v, query: Sequence[float]) -> Column:
    """`cosine_to_constant` computed with NumPy over Arrow batches.

    For one query against many stored vectors this is several times faster
    than the array-function form: each batch becomes one matrix-vector
    product. Same results: null for a null, zero-norm or non-finite vector
    (or query), an error for a vector of another length.
    """
    q = np.asarray([float(x) for x in query], dtype=np.float64)

    @F.pandas_udf("double")
    def score(vectors: pd.Series) -> pd.Series:
        return cosines(vectors, q)

    return score(as_column(v) if not isinstance(v, (list, tuple)) else _as_vector(v))


def cosines(vectors: pd.Series, q: np.ndarray) -> pd.Series:
    """Cosine of each vector with `q`, as `cosine_to_constant_batched` states it."""
    qn = float(np.sqrt(q @ q)) if len(q) else 0.0
    q_ok = len(q) > 0 and bool(np.isfinite(q).all()) and qn > 0 and math.isfinite(qn)
    out = np.full(len(vectors), np.nan)
    mask = np.zeros(len(vectors), dtype=bool)
    present = np.flatnonzero(vectors.notna().to_numpy()) if q_ok else []
    values = vectors.to_numpy()
    for start in range(0, len(present), SCORED_AT_ONCE):
        idx = present[start : start + SCORED_AT_ONCE]
        rows = values[idx]
        lengths = np.fromiter((len(r) for r in rows), dtype=np.int64, count=len(rows))
        if (lengths != len(q)).any():
            raise ValueError("cosine_similarity: vectors differ in length")
        m = np.stack(rows).astype(np.float64).reshape(len(rows), len(q))
        norms = np.sqrt(np.einsum("ij,ij->i", m, m))
        ok = np.isfinite(m).all(axis=1) & (norms > 0) & np.isfinite(norms)
        sel = idx[ok]
        # Summed row by row in one order, so equal vectors score equally.
        out[sel] = (m[ok] * q).sum(axis=1) / (qn * norms[ok])
        mask[sel] = True
    result = pd.Series(np.where(mask, out, 0.0), dtype="Float64")
    result[~mask] = pd.NA
    return result
