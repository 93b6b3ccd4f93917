"""A whole literature review in one run: from dump files to ranked papers.

The run ingests the dump, selects the keyword corpus from the works folder,
encodes its abstracts and ranks the papers for every question. Each stage
notes down what it was made from. A run that was stopped goes on in the stage
it had reached, and one with new dump files, other keywords or another encoder
does again only what depends on them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarflow.encoders import DEFAULT_ENCODER, TextEncoder, get_encoder
from scholarflow.encoders.store import with_text_vectors
from scholarflow.operators.corpus import DEFAULT_KEYWORDS, select_corpus
from scholarflow.operators.search import TOP_K, top_papers
from scholarflow.plans.corpus import DEFAULT_CORPUS_TABLE
from scholarflow.plans.embeddings import ensure_same_encoder, vectors_table_name
from scholarflow.plans.works import ingest_works_wide_authors, read_ingested, wide_works_dir, works_version
from scholarflow.sinks.stages import StageLog
from scholarflow.sinks.storage import stable_state_dir
from scholarflow.sinks.tables import register_table, table_identifier
from scholarflow.sources.tables import read_table


def review_from_dumps(
    spark: SparkSession,
    tables_dir: str,
    encoder_name: str = DEFAULT_ENCODER,
    k: int = TOP_K,
    keywords: Iterable[str] | None = DEFAULT_KEYWORDS,
) -> DataFrame:
    """Ingest the dump, build and encode its corpus, and rank the k best papers
    for every stored question."""
    ingest_works_wide_authors(spark, tables_dir)
    questions = read_table(spark, tables_dir, "questions")
    return review_works(spark, wide_works_dir(spark, tables_dir), questions, get_encoder(encoder_name), k, keywords)


def review_works(
    spark: SparkSession,
    works_dir: str,
    questions: DataFrame,
    encoder: TextEncoder,
    k: int = TOP_K,
    keywords: Iterable[str] | None = DEFAULT_KEYWORDS,
    table_name: str = DEFAULT_CORPUS_TABLE,
) -> DataFrame:
    """The k best papers for every question `(question_id, text)`, from a works
    folder that ingest wrote.

    Stores the corpus as `table_name` and its vectors beside it.
    """
    log = StageLog(spark, stable_state_dir(spark, "review", works_dir))
    patterns = [keywords] if isinstance(keywords, str) else list(keywords or [])
    corpus = log.result(
        "corpus",
        [works_version(spark, works_dir), patterns],
        lambda: select_corpus(read_ingested(spark, works_dir), patterns),
    )
    papers = register_table(spark, table_name, corpus.path, schema=corpus.rows.schema)
    vectors = log.result(
        "vectors",
        [corpus.path, encoder.name, encoder.dim],
        lambda: with_text_vectors(papers.select(F.col("uuid").alias("id"), "abstract"), encoder),
    )
    vectors_table = vectors_table_name(table_name)
    register_table(spark, vectors_table, vectors.path, schema=vectors.rows.schema, properties=encoder.properties())
    return answer_questions(papers, vectors_table, questions, encoder, k)


def answer_questions(
    papers: DataFrame, vectors_table: str, questions: DataFrame, encoder: TextEncoder, k: int = TOP_K
) -> DataFrame:
    """The k papers whose abstracts come closest to each question's text.

    Vectors that another encoder made are refused. Papers without a score, such
    as all those for a question without text, rank last by their id.
    """
    spark = papers.sparkSession
    ensure_same_encoder(spark, vectors_table, encoder)
    nothing = F.array_repeat(F.lit(0.0).cast("float"), encoder.dim)
    asked = questions.select("question_id", F.coalesce(encoder.encode("text"), nothing).alias("embedding"))
    stored = spark.table(table_identifier(vectors_table)).where("id IS NOT NULL AND embeddings IS NOT NULL")
    best = top_papers(stored.select(F.col("id").alias("uuid"), "embeddings"), asked, k, encoder.dim)
    about = (
        papers.where("uuid IS NOT NULL")
        .groupBy("uuid")
        .agg(F.min(F.struct("title", "first_author", "year")).alias("about"))
    )
    return best.join(about, "uuid").select("question_id", "rank", "uuid", "cos_sim", "about.*")
