"""Stored vector tables: validation, clean copies and the ids that still need vectors.

A vectors table is `(id string, embeddings array<float>)`. Real tables carry
dirt: null vectors, vectors of the wrong length, all-zero vectors, NaN
entries and ids stored twice with the same or a different vector. An id is
usable for search and maps when it has exactly one distinct valid vector.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarflow.functions.records import paper_id
from scholarflow.functions.vectors import all_finite, is_valid_vector, squared_norm

# Vector length of the stored abstract vectors.
STORED_DIM = 32

STATUS_OK = "ok"
STATUS_MISSING = "missing"
STATUS_CONFLICT = "conflict"


def invalid_reason(v, dim: int) -> Column:
    """Why a stored vector is unusable, or null when it is valid."""
    vec = F.col(v) if isinstance(v, str) else v
    return (
        F.when(vec.isNull(), F.lit("null"))
        .when(F.size(vec) != dim, F.lit("length"))
        .when(~all_finite(vec), F.lit("not_finite"))
        .when(squared_norm(vec) <= 0, F.lit("zero_norm"))
    )


def vector_report(vectors: DataFrame, dim: int = STORED_DIM) -> DataFrame:
    """Per id: rows, valid rows, distinct valid vectors and a status.

    status is 'ok' for exactly one distinct valid vector, 'missing' for none
    and 'conflict' for several.
    """
    valid = is_valid_vector("embeddings", dim)
    report = vectors.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(valid).alias("valid_rows"),
        F.countDistinct(F.when(valid, F.col("embeddings"))).alias("distinct_valid"),
    )
    status = (
        F.when(F.col("distinct_valid") == 1, F.lit(STATUS_OK))
        .when(F.col("distinct_valid") == 0, F.lit(STATUS_MISSING))
        .otherwise(F.lit(STATUS_CONFLICT))
    )
    return report.withColumn("status", status)


def check_vectors(vectors: DataFrame, works: DataFrame, dim: int = STORED_DIM) -> DataFrame:
    """The vector report with `in_works`: the id is the paper id of some work."""
    work_ids = (
        works.filter(F.col("doi").isNotNull())
        .select(paper_id("doi").alias("id"))
        .distinct()
        .withColumn("in_works", F.lit(True))
    )
    return (
        vector_report(vectors, dim)
        .join(work_ids, "id", "left")
        .select(
            "id",
            "rows",
            "valid_rows",
            "distinct_valid",
            "status",
            F.coalesce(F.col("in_works"), F.lit(False)).alias("in_works"),
        )
    )


def invalid_vectors(vectors: DataFrame, dim: int = STORED_DIM) -> DataFrame:
    """Rows whose vector is unusable, with the reason."""
    return vectors.withColumn("reason", invalid_reason("embeddings", dim)).filter(F.col("reason").isNotNull())


def ok_vectors(vectors: DataFrame, dim: int = STORED_DIM) -> DataFrame:
    """One vector per id that has exactly one distinct valid vector."""
    valid = is_valid_vector("embeddings", dim)
    return (
        vectors.filter(valid)
        .groupBy("id")
        .agg(F.countDistinct("embeddings").alias("_n"), F.min("embeddings").alias("embeddings"))
        .filter(F.col("_n") == 1)
        .select("id", "embeddings")
    )


def searchable_vectors(vectors: DataFrame, dim: int = STORED_DIM) -> DataFrame:
    """Vectors that can be scored: non-null and exactly `dim` long.

    Zero or non-finite vectors stay; their score is null.
    """
    return vectors.filter(F.col("embeddings").isNotNull() & (F.size("embeddings") == dim))


def pending_embeddings(corpus: DataFrame, vectors: DataFrame, dim: int = STORED_DIM) -> DataFrame:
    """Corpus papers with an abstract that still lack a valid stored vector."""
    have = vectors.filter(is_valid_vector("embeddings", dim)).select(F.col("id").alias("uuid"))
    return (
        corpus.filter(F.col("uuid").isNotNull() & F.col("abstract").isNotNull())
        .groupBy("uuid")
        .agg(F.count(F.lit(1)).alias("papers"))
        .join(have, "uuid", "left_anti")
    )
