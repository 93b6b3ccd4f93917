"""Top-k search over compact codes of the vectors, with exact scores.

The index keeps, beside each vector, a code of one small integer a dimension:
its place between -7 and 7 on the scale of the vector's largest value. Parquet
packs these into four bits, so a search that reads the codes reads an eighth
of what the vectors take. It keeps a shortlist for each question, several times
as long as the answer, and only those papers are scored with their vectors.

A paper that the rounding of its code pushes off the shortlist is missed; the
scores of those returned are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarflow.functions.vectors import cosine_similarity, is_valid_vector
from scholarflow.operators.search import TOP_K, rank_order, top_papers

# Steps on each side of zero.
LEVELS = 7

# Papers on a question's shortlist for each one returned.
SHORTLIST = 10


def build_index(papers: DataFrame, dim: int) -> DataFrame:
    """`(uuid, code, embeddings)` for every `(uuid, embeddings)` row.

    Vectors without a direction (zero, or not finite) get a code of zeros, which
    scores null like the vector itself.
    """
    largest = F.array_max(F.transform("embeddings", lambda x: F.abs(x)))
    code = F.transform("embeddings", lambda x: F.round(x / largest * LEVELS).cast("tinyint"))
    none = F.array_repeat(F.lit(0).cast("tinyint"), dim)
    return papers.select("uuid", F.when(is_valid_vector("embeddings", dim), code).otherwise(none).alias("code"), "embeddings")


def approx_top_hits(
    index: DataFrame, questions: DataFrame, k: int = TOP_K, dim: int = 32, shortlist: int = SHORTLIST
) -> DataFrame:
    """Top-k per question from the index: `question_id, rank, uuid, cos_sim`."""
    codes = index.select("uuid", F.col("code").cast("array<float>").alias("embeddings"))
    near = top_papers(codes, questions, k * shortlist, dim).select("question_id", "uuid")
    scored = (
        near.join(questions.select("question_id", "embedding"), "question_id")
        .join(index.select("uuid", "embeddings"), "uuid")
        .groupBy("question_id", "uuid")
        .agg(F.max(cosine_similarity("embedding", "embeddings")).alias("cos_sim"))
    )
    rank = F.row_number().over(Window.partitionBy("question_id").orderBy(*rank_order()))
    return (
        scored.withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .select("question_id", F.col("rank").cast("int").alias("rank"), "uuid", "cos_sim")
    )
