"""NumPy helpers that run inside Spark tasks on Arrow batches: unit rows and
the exact best keys of every query."""

from __future__ import annotations

import numpy as np


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """Rows scaled to unit length; rows that are not finite or have norm 0 become NaN."""
    norms = np.sqrt((matrix * matrix).sum(axis=1))
    ok = np.isfinite(matrix).all(axis=1) & np.isfinite(norms) & (norms > 0)
    out = np.full_like(matrix, np.nan)
    out[ok] = matrix[ok] / norms[ok, None]
    return out


# How far a matrix product of unit vectors can be from their dot product.
_MARGIN = 1e-9


def best_keys_per_row(
    queries: np.ndarray,
    vectors: np.ndarray,
    keys: np.ndarray,
    k: int,
    not_for: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best keys of every query, as (query rows, keys, scores) in rank order.

    Queries and vectors are unit rows. A key with several vectors counts once, with
    its best score. Order: score descending with NaN last, ties by key. With
    `not_for`, query i leaves out the key `not_for[i]`.

    The last digits of a matrix product depend on the shape of the matrices, so
    it only chooses the candidates, with a margin. Those are scored row by row in
    one order: equal vectors score equally in whatever batch they come.
    """
    order = np.argsort(keys.astype(str), kind="stable")
    keys, vectors = keys[order], vectors[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    if not len(queries) or not len(keys):
        return np.zeros(0, np.int64), keys[:0], np.zeros(0)
    number = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(keys)]))
    near = np.nan_to_num(queries @ vectors.T, nan=-np.inf)
    if not_for is not None:
        own = keys[None, :] == not_for[:, None]
        near[own] = -np.inf
    if len(starts) > k:
        by_key = np.maximum.reduceat(near, starts, axis=1)
        least = np.partition(by_key, len(starts) - k, axis=1)[:, len(starts) - k] - _MARGIN
        chosen = near >= least[:, None]
    else:
        chosen = np.ones(near.shape, bool)
    if not_for is not None:
        chosen &= ~own
    rows, cols = np.nonzero(chosen)
    scores = (queries[rows] * vectors[cols]).sum(axis=1)
    falling = np.where(np.isnan(scores), np.inf, -scores)
    # Each key's best vector, then the keys in rank order.
    best = np.lexsort((falling, number[cols], rows))
    pair = rows[best] * len(starts) + number[cols[best]]
    best = best[np.r_[True, pair[1:] != pair[:-1]]] if len(best) else best
    best = best[np.lexsort((number[cols[best]], falling[best], rows[best]))]
    place = np.arange(len(best)) - np.searchsorted(rows[best], rows[best])
    best = best[place < k]
    return rows[best], keys[cols[best]], scores[best]
