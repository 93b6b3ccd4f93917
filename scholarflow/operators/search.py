"""Exact cosine search of stored vectors against questions.

Scores are computed on the vectors table before any join, so the 32-float
vectors never cross a shuffle: only `(id, cos_sim)` pairs are joined to paper
metadata. One question is scored with NumPy over Arrow batches (one
matrix-vector product per batch). Top-k results use Spark's take-ordered
plan (each task keeps its own k best) instead of a full sort.

Many questions at once are scored with NumPy inside Arrow batches: each task
multiplies its block of vectors by the question matrix, keeps its own k best
papers per question, and only those candidates are shuffled to pick the
final k. The cost grows with papers x questions, but the data moved grows
only with tasks x questions x k. Question lists larger than one block are
matched with the vectors in bounded blocks of both sides instead.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarflow.functions.vectors import cosine_to_constant_batched
from scholarflow.operators.blocks import block_top_k
from scholarflow.operators.topk import best_keys_per_row, unit_rows
from scholarflow.operators.vectors import STORED_DIM, searchable_vectors
from scholarflow.sinks.storage import materialize

# Hits kept by default for a top-k search.
TOP_K = 30

# Questions scored together in one pass; their matrix travels with each task,
# and a batch of 10,000 vectors makes a 10,000 x 512 score matrix (40 MB).
QUESTION_BLOCK = 512


def question_vector(questions: DataFrame, question_id: int) -> list[float] | None:
    """The stored embedding of one question (by its unique id), or None if null."""
    rows = questions.filter(F.col("question_id") == question_id).select("embedding").limit(2).collect()
    if not rows:
        raise KeyError(f"no question with id {question_id}")
    if len(rows) > 1:
        raise ValueError(f"question id {question_id} is not unique")
    emb = rows[0].embedding
    return None if emb is None else [float(x) for x in emb]


def score_vectors(vectors: DataFrame, query: Sequence[float] | None, dim: int = STORED_DIM) -> DataFrame:
    """`(id, cos_sim)` for every scorable vector row; null scores stay."""
    scorable = searchable_vectors(vectors, dim)
    if query is None:
        score = F.lit(None).cast("double")
    else:
        if len(query) != dim:
            raise ValueError(f"question vector has {len(query)} values, expected {dim}")
        score = cosine_to_constant_batched("embeddings", query)
    return scorable.select("id", score.alias("cos_sim"))


def rank_order(score: str = "cos_sim", key: str = "uuid"):
    return [F.desc_nulls_last(score), F.asc(key)]


def semantic_search(
    corpus: DataFrame, vectors: DataFrame, query: Sequence[float] | None, dim: int = STORED_DIM
) -> DataFrame:
    """Every corpus row paired with each of its scorable vectors, best first.

    One row per (corpus row, vector row) with id = uuid; papers without a
    vector drop out. Ordered by cos_sim descending (nulls last), then uuid.
    """
    scores = score_vectors(vectors, query, dim)
    meta = corpus.select("uuid", "title", "first_author", "year")
    return (
        meta.join(scores, meta.uuid == scores.id, "inner")
        .select("uuid", "title", "first_author", "year", "cos_sim")
        .orderBy(*rank_order())
    )


def best_per_paper(corpus: DataFrame, vectors: DataFrame, query: Sequence[float] | None, dim: int = STORED_DIM) -> DataFrame:
    """Each corpus uuid's best score over its vectors (null only if all are null)."""
    scores = score_vectors(vectors, query, dim).groupBy("id").agg(F.max("cos_sim").alias("cos_sim"))
    # Distinct ids first: a paper repeated across many corpus rows must not
    # skew the join.
    uuids = corpus.select(F.col("uuid").alias("id")).filter(F.col("id").isNotNull()).distinct()
    return scores.join(uuids, "id", "left_semi").withColumnRenamed("id", "uuid")


def top_hits(
    corpus: DataFrame, vectors: DataFrame, query: Sequence[float] | None, k: int = TOP_K, dim: int = STORED_DIM
) -> DataFrame:
    """The k best distinct corpus papers with rank and metadata.

    One pass over each table: the vectors' best score per paper (combined
    on the map side) is joined to one metadata row per corpus paper, and a
    take-ordered plan keeps each task's k best before the final k.
    """
    spark = corpus.sparkSession
    best = score_vectors(vectors, query, dim).groupBy("id").agg(F.max("cos_sim").alias("cos_sim"))
    meta = (
        corpus.filter(F.col("uuid").isNotNull())
        .groupBy("uuid")
        .agg(F.min(F.struct("title", "first_author", "year")).alias("m"))
    )
    joined = best.join(meta, best.id == meta.uuid).select("uuid", "cos_sim", "m")
    # The answer itself: k rows.
    top_rows = joined.orderBy(*rank_order()).limit(k).collect()
    return spark.createDataFrame(
        [(i + 1, r.uuid, r.cos_sim, r.m.title, r.m.first_author, r.m.year) for i, r in enumerate(top_rows)],
        "rank int, uuid string, cos_sim double, title string, first_author string, year int",
    )


def _local_top_k(question_ids: np.ndarray, qmatrix: np.ndarray, k: int, dim: int):
    """A mapInPandas function: each task's k best distinct uuids per question."""
    qunit = unit_rows(qmatrix.astype(np.float64))
    order = ["question_id", "cos_sim", "uuid"]

    def best_of(found: pd.DataFrame) -> pd.DataFrame:
        ranked = found.sort_values(order, ascending=[True, False, True], na_position="last")
        return ranked.drop_duplicates(["question_id", "uuid"]).groupby("question_id").head(k)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = None
        for pdf in batches:
            if pdf.empty:
                continue
            vecs = np.stack(pdf["embeddings"].to_numpy()).astype(np.float64).reshape(len(pdf), dim)
            rows, uuids, scores = best_keys_per_row(qunit, unit_rows(vecs), pdf["uuid"].to_numpy(), k)
            found = pd.DataFrame({"question_id": question_ids[rows], "uuid": uuids, "cos_sim": scores})
            best = found if best is None else best_of(pd.concat([best, found]))
        if best is not None:
            yield best

    return run


def batch_top_hits(
    corpus: DataFrame,
    vectors: DataFrame,
    questions: DataFrame,
    k: int = TOP_K,
    dim: int = STORED_DIM,
    question_block: int = QUESTION_BLOCK,
) -> DataFrame:
    """Top-k corpus papers for every question with a scorable embedding.

    One row per (question_id, rank). Exact: each task's k best per question
    always contain the global k best it holds, so merging the candidates gives
    the true top k. Up to `question_block` questions travel with the tasks in
    one pass over the vectors; more questions are matched with the vectors
    in bounded blocks of both (see `operators.blocks`), still in one job.
    """
    uuids = corpus.select(F.col("uuid").alias("id")).filter(F.col("id").isNotNull()).distinct()
    scorable = searchable_vectors(vectors, dim).join(uuids, "id", "left_semi")
    return top_papers(scorable.select(F.col("id").alias("uuid"), "embeddings"), questions, k, dim, question_block)


def top_papers(
    papers: DataFrame, questions: DataFrame, k: int = TOP_K, dim: int = STORED_DIM, question_block: int = QUESTION_BLOCK
) -> DataFrame:
    """`batch_top_hits` over the `(uuid, embeddings)` rows of `papers`."""
    spark = papers.sparkSession
    qs = questions.filter(F.col("embedding").isNotNull() & (F.size("embedding") == dim)).select(
        "question_id", "embedding"
    )
    block = qs.limit(question_block + 1).collect()
    if not block:
        return spark.createDataFrame([], "question_id bigint, rank int, uuid string, cos_sim double")
    if len(block) > question_block:
        # Counted, then read by every block pair: written once.
        cands = materialize(
            papers.select(F.col("uuid").alias("c_key"), F.col("embeddings").alias("c_vec")), "block_cands"
        )
        pairs = block_top_k(
            qs.select(F.col("question_id").alias("q_key"), F.col("embedding").alias("q_vec")),
            cands,
            k,
            dim,
            query_key_type="bigint",
        )
        return pairs.select(F.col("q_key").alias("question_id"), "rank", F.col("c_key").alias("uuid"), "cos_sim")
    # A bounded block of questions (checked above): it travels with the tasks.
    ids = np.array([r.question_id for r in block], dtype=np.int64)
    mat = np.array([list(r.embedding) for r in block], dtype=np.float64).reshape(len(block), dim)
    local = papers.mapInPandas(_local_top_k(ids, mat, k, dim), "question_id bigint, uuid string, cos_sim double")
    merged = local.groupBy("question_id", "uuid").agg(F.max("cos_sim").alias("cos_sim"))
    rank = F.row_number().over(Window.partitionBy("question_id").orderBy(*rank_order()))
    return (
        merged.withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .select("question_id", F.col("rank").cast("int").alias("rank"), "uuid", "cos_sim")
    )


def search_table(
    papers: DataFrame,
    vectors: DataFrame,
    query: Sequence[float] | None,
    key: str = "key",
    columns: Sequence[str] = ("title",),
    dim: int = STORED_DIM,
) -> DataFrame:
    """Rank any paper table against a question by its stored vectors (id = `key`)."""
    scores = score_vectors(vectors, query, dim)
    return (
        papers.select(key, *columns)
        .join(scores, F.col(key) == scores.id, "inner")
        .select(key, *columns, "cos_sim")
        .orderBy(*rank_order(key=key))
    )
