"""Exact nearest neighbours of every paper among all papers (all-pairs top-k),
computed in bounded blocks of papers (see `operators.blocks`)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarflow.operators.blocks import BLOCK_ROWS, block_top_k
from scholarflow.sinks.storage import materialize


def nearest_neighbors(points: DataFrame, k: int = 5, dim: int = 32, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each point `(uuid, embeddings)`, its k most similar other points.

    Points must have unique uuids and valid vectors. Similarity is the cosine
    in double precision; ties go to the smaller uuid. Output columns:
    `uuid, rank, neighbor, cos_sim`.
    """
    # The points are read three times (count, and both sides of every block
    # pair): written once to shared storage.
    points = materialize(points.select("uuid", "embeddings"), "neighbor_points")
    queries = points.select(F.col("uuid").alias("q_key"), F.col("embeddings").alias("q_vec"))
    cands = points.select(F.col("uuid").alias("c_key"), F.col("embeddings").alias("c_vec"))
    pairs = block_top_k(queries, cands, k, dim, exclude_same_key=True, block_rows=block_rows)
    return pairs.select(F.col("q_key").alias("uuid"), "rank", F.col("c_key").alias("neighbor"), "cos_sim")
