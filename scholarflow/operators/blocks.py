"""Exact top-k between two sets of vectors, in bounded blocks.

Queries and candidates are each hashed into blocks of about `block_rows`
rows. Every (query block, candidate block)
pair is one group: a task multiplies the two blocks' unit vectors, a chunk
of queries at a time, and keeps each query's k best candidates. A query is
copied once per candidate block and a candidate once per query block, so no
task holds more than two blocks and no step materialises all pairs. The
per-block winners are merged per query with a window over at most
blocks x k rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarflow.operators.topk import best_keys_per_row, unit_rows

# Rows of a block, whatever the size of the tables: it bounds a task's memory.
BLOCK_ROWS = 16_384

# Query rows scored at a time inside a task, bounding the score matrix to
# QUERY_CHUNK x block rows (about 32 MB).
QUERY_CHUNK = 256


def _pair_top_k(
    k: int, dim: int, exclude_same_key: bool, key_type
) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def run(queries: pd.DataFrame, cands: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame(
            {"q_key": pd.Series(dtype=key_type), "c_key": pd.Series(dtype=str), "cos_sim": pd.Series(dtype=float)}
        )
        if queries.empty or cands.empty:
            return empty
        q = unit_rows(np.stack(queries["q_vec"].to_numpy()).astype(np.float64).reshape(len(queries), dim))
        c = unit_rows(np.stack(cands["c_vec"].to_numpy()).astype(np.float64).reshape(len(cands), dim))
        qkeys = queries["q_key"].to_numpy()
        ckeys = cands["c_key"].to_numpy()
        out = []
        for start in range(0, len(qkeys), QUERY_CHUNK):
            chunk = qkeys[start : start + QUERY_CHUNK]
            rows, keys, scores = best_keys_per_row(
                q[start : start + QUERY_CHUNK], c, ckeys, k, not_for=chunk if exclude_same_key else None
            )
            out.append(pd.DataFrame({"q_key": chunk[rows], "c_key": keys, "cos_sim": scores}))
        return pd.concat(out, ignore_index=True) if out else empty

    return run


def block_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    dim: int,
    query_key_type: str = "string",
    exclude_same_key: bool = False,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """For every query `(q_key, q_vec)`, its k best candidates `(c_key, c_vec)`.

    Cosine in double precision, descending with nulls last, ties by c_key.
    Candidates sharing a key count once, with their best score; with
    `exclude_same_key` a query is not matched with the candidate of its own
    key. Output: `q_key, rank, c_key, cos_sim`.
    """
    nq, nc = queries.count(), candidates.count()
    bq, bc = max(1, math.ceil(nq / block_rows)), max(1, math.ceil(nc / block_rows))
    q = queries.select(
        F.pmod(F.xxhash64("q_key"), F.lit(bq)).cast("int").alias("qb"),
        F.explode(F.sequence(F.lit(0), F.lit(bc - 1))).alias("cb"),
        "q_key",
        "q_vec",
    )
    c = candidates.select(
        F.explode(F.sequence(F.lit(0), F.lit(bq - 1))).alias("qb"),
        F.pmod(F.xxhash64("c_key"), F.lit(bc)).cast("int").alias("cb"),
        "c_key",
        "c_vec",
    )
    key_type = {"string": object, "bigint": "int64"}[query_key_type]
    local = (
        q.groupBy("qb", "cb")
        .cogroup(c.groupBy("qb", "cb"))
        .applyInPandas(
            _pair_top_k(k, dim, exclude_same_key, key_type),
            f"q_key {query_key_type}, c_key string, cos_sim double",
        )
    )
    rank = F.row_number().over(Window.partitionBy("q_key").orderBy(F.desc_nulls_last("cos_sim"), F.asc("c_key")))
    return (
        local.withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .select("q_key", F.col("rank").cast("int").alias("rank"), "c_key", "cos_sim")
    )
