"""Full-text jobs: store listings, work lists for fetching, coverage and sections."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarflow.operators import fulltext, sections
from scholarflow.operators.corpus import DEFAULT_KEYWORDS
from scholarflow.operators.search import top_hits
from scholarflow.plans.corpus import corpus
from scholarflow.plans.search import DEFAULT_QUESTION_ID, stored_question_vector
from scholarflow.sinks.storage import materialize
from scholarflow.sources.tables import read_table, read_works


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fulltext_files").select("path", "length")


def scan_fulltext_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored '.pdf' files with the paper id taken from each file name."""
    return fulltext.pdf_files(_listing(spark, tables_dir))


def missing_fulltext(spark: SparkSession, tables_dir: str, target_dir: str = fulltext.INCOMING_DIR) -> DataFrame:
    """Corpus papers without a stored full text, with the path to fetch each to."""
    return fulltext.missing_fulltext(corpus(spark, tables_dir), _listing(spark, tables_dir), target_dir)


def fulltext_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, corpus papers with and without a stored full text."""
    return fulltext.fulltext_coverage(corpus(spark, tables_dir), _listing(spark, tables_dir))


def orphan_fulltext_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored '.pdf' files whose name matches no known work."""
    return fulltext.orphan_files(_listing(spark, tables_dir), read_works(spark, tables_dir))


def fulltext_missed_papers(
    spark: SparkSession, tables_dir: str, keywords: Iterable[str] | None = DEFAULT_KEYWORDS
) -> DataFrame:
    """Articles that the keyword corpus lacks though their full text matches."""
    return fulltext.missed_papers(read_works(spark, tables_dir), read_table(spark, tables_dir, "fulltext_html"), keywords)


def hits_with_fulltext(
    spark: SparkSession, tables_dir: str, question_id: int = DEFAULT_QUESTION_ID, k: int = 59
) -> DataFrame:
    """The top-k hits for a question that have a stored full text, by first author.

    The ranking is cut to k before files are checked. The corpus is read
    twice (ranking, then rows of the hits), so it is written once first.
    """
    papers = materialize(corpus(spark, tables_dir), "hits_corpus")
    question = stored_question_vector(spark, tables_dir, question_id)
    hits = top_hits(papers, read_table(spark, tables_dir, "paper_vectors"), question, k)
    stored = fulltext.with_stored_file(hits.select("uuid"), _listing(spark, tables_dir))
    # At most k ids: broadcast to the corpus.
    rows = papers.join(F.broadcast(stored), "uuid", "left_semi").select(
        "uuid", "doi", "title", "first_author", "year"
    )
    return rows.distinct().orderBy(F.asc_nulls_last("first_author"), F.asc("uuid"), F.asc_nulls_last("doi"))


def split_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed full text cut into ordered, nested sections."""
    return sections.split_sections(read_table(spark, tables_dir, "fulltext_html"))


def methods_sections(
    spark: SparkSession, tables_dir: str, question_id: int = DEFAULT_QUESTION_ID, k: int = 30
) -> DataFrame:
    """Method sections of the full texts of the top-k hits for a question."""
    papers = corpus(spark, tables_dir)
    question = stored_question_vector(spark, tables_dir, question_id)
    hits = top_hits(papers, read_table(spark, tables_dir, "paper_vectors"), question, k)
    docs = read_table(spark, tables_dir, "fulltext_html").filter(F.col("path").endswith(fulltext.PDF_SUFFIX))
    docs = docs.withColumn("uuid", fulltext.file_stem("path"))
    # Only the top-k papers' texts are split; k ids are broadcast.
    chosen = docs.join(F.broadcast(hits.select("uuid")), "uuid", "left_semi")
    parts = sections.split_sections(chosen.select("path", "html"))
    ids = chosen.select("path", "uuid")
    return (
        parts.filter(F.lower("title").contains("method"))
        .join(ids, "path")
        .select("uuid", "path", "section_num", "title", "html")
    )
