"""Search jobs: rank corpus papers against stored questions by stored vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarflow.functions.records import export_doi, first_element, normalized_doi, paper_id
from scholarflow.operators import search, vectors
from scholarflow.operators.blocks import block_top_k
from scholarflow.operators.neighbors import nearest_neighbors
from scholarflow.operators.search import TOP_K
from scholarflow.plans.corpus import corpus
from scholarflow.sinks.storage import materialize
from scholarflow.sinks.tables import replace_table
from scholarflow.sources.tables import read_table, read_works

# The question answered when a caller names none.
DEFAULT_QUESTION_ID = 1000003


def stored_question_vector(spark: SparkSession, tables_dir: str, question_id: int):
    return search.question_vector(read_table(spark, tables_dir, "questions"), question_id)


def semantic_search(spark: SparkSession, tables_dir: str, question_id: int = DEFAULT_QUESTION_ID) -> DataFrame:
    """Every embedded corpus paper ranked against one question, best first."""
    return search.semantic_search(
        corpus(spark, tables_dir),
        read_table(spark, tables_dir, "paper_vectors"),
        stored_question_vector(spark, tables_dir, question_id),
    )


def search_top_hits(
    spark: SparkSession, tables_dir: str, question_id: int = DEFAULT_QUESTION_ID, k: int = TOP_K
) -> DataFrame:
    """The k best-matching distinct corpus papers for one question."""
    return search.top_hits(
        corpus(spark, tables_dir),
        read_table(spark, tables_dir, "paper_vectors"),
        stored_question_vector(spark, tables_dir, question_id),
        k,
    )


def batch_search(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The k best corpus papers for every stored question."""
    return search.batch_top_hits(
        corpus(spark, tables_dir),
        read_table(spark, tables_dir, "paper_vectors"),
        read_table(spark, tables_dir, "questions"),
        k,
    )


def search_csv_corpus(spark: SparkSession, tables_dir: str, question_id: int = DEFAULT_QUESTION_ID) -> DataFrame:
    """The imported paper list ranked against one question by its stored vectors."""
    return search.search_table(
        read_table(spark, tables_dir, "external_papers"),
        read_table(spark, tables_dir, "csv_vectors"),
        stored_question_vector(spark, tables_dir, question_id),
        key="key",
        columns=("title",),
    )


def corpus_points(spark: SparkSession, tables_dir: str, papers: DataFrame | None = None) -> DataFrame:
    """Distinct corpus uuids with exactly one distinct valid stored vector."""
    papers = corpus(spark, tables_dir) if papers is None else papers
    uuids = papers.select(F.col("uuid").alias("id")).filter(F.col("id").isNotNull()).distinct()
    ok = vectors.ok_vectors(read_table(spark, tables_dir, "paper_vectors"))
    return ok.join(uuids, "id", "left_semi")


def related_papers(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For every embedded corpus paper, its k most similar other papers."""
    points = corpus_points(spark, tables_dir).withColumnRenamed("id", "uuid")
    return nearest_neighbors(points, k=k)


def check_vectors(spark: SparkSession, tables_dir: str, table_prefix: str = "paper_vectors") -> DataFrame:
    """Per stored paper vector id: copies, valid copies, status and whether a work has it.

    Also stores the unusable rows with their reason as '<prefix>_invalid'
    and one vector per usable ('ok') id as '<prefix>_ok', the table search
    reads.
    """
    stored = read_table(spark, tables_dir, "paper_vectors")
    replace_table(vectors.invalid_vectors(stored), f"{table_prefix}_invalid")
    replace_table(vectors.ok_vectors(stored), f"{table_prefix}_ok")
    return vectors.check_vectors(stored, read_works(spark, tables_dir))


def pending_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus papers that still lack a valid stored vector."""
    return vectors.pending_embeddings(corpus(spark, tables_dir), read_table(spark, tables_dir, "paper_vectors"))


def library_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Works that the exported list lacks, by how close each comes to a paper in it.

    Works and list are matched in bounded blocks of both; each work keeps its
    nearest listed paper only.
    """
    export = read_table(spark, tables_dir, "external_papers")
    listed = export.select(export_doi("doi").alias("known")).where("known IS NOT NULL").distinct()
    works = read_works(spark, tables_dir).where("doi IS NOT NULL")
    papers = (
        works.select(
            paper_id("doi").alias("uuid"), normalized_doi("doi").alias("known"), first_element("title").alias("title")
        )
        .join(listed.withColumn("listed", F.lit(1)), "known", "left")
        .groupBy("uuid")
        .agg(F.max("listed").alias("listed"), F.min("title").alias("title"))
        .where("listed IS NULL")
    )
    stored = vectors.ok_vectors(read_table(spark, tables_dir, "paper_vectors"))
    candidates = materialize(
        papers.join(stored, papers.uuid == stored.id).select("uuid", "title", "embeddings"), "recommendations"
    )
    library = materialize(
        vectors.ok_vectors(read_table(spark, tables_dir, "csv_vectors"))
        .join(export.select(F.col("key").alias("id")), "id", "left_semi")
        .select(F.col("id").alias("c_key"), F.col("embeddings").alias("c_vec")),
        "recommendations",
    )
    nearest = block_top_k(
        candidates.select(F.col("uuid").alias("q_key"), F.col("embeddings").alias("q_vec")), library, 1, vectors.STORED_DIM
    )
    return (
        nearest.join(candidates, nearest.q_key == candidates.uuid)
        .select("uuid", "cos_sim", F.col("c_key").alias("nearest_key"), "title")
        .orderBy(F.desc("cos_sim"), "uuid")
    )
