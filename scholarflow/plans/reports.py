"""Report jobs over a table folder: listings and counts of works and corpora."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scholarflow.operators import reports
from scholarflow.plans.corpus import corpus
from scholarflow.sources.tables import read_works


def title_listing(spark: SparkSession, tables_dir: str, pattern: str = reports.CLIMATE_ADAPTATION) -> DataFrame:
    """Journal articles whose title mentions climate adaptation, oldest first."""
    return reports.title_listing(read_works(spark, tables_dir), pattern)


def title_listing_bibliographic(
    spark: SparkSession, tables_dir: str, pattern: str = reports.CLIMATE_ADAPTATION
) -> DataFrame:
    """Climate-adaptation articles with venue, DOI, URL and first family name, by URL."""
    return reports.title_listing_bibliographic(read_works(spark, tables_dir), pattern)


def title_listing_with_abstract(
    spark: SparkSession, tables_dir: str, pattern: str = reports.CLIMATE_ADAPTATION
) -> DataFrame:
    """Climate-adaptation articles that have an abstract, with the raw abstract."""
    return reports.title_listing_with_abstract(read_works(spark, tables_dir), pattern)


def count_by_year(spark: SparkSession, tables_dir: str, pattern: str = reports.CLIMATE_ADAPTATION) -> DataFrame:
    """Climate-adaptation journal articles per publication year."""
    return reports.count_by_year(read_works(spark, tables_dir), pattern)


def count_by_affiliation(spark: SparkSession, tables_dir: str, year: int = 2020) -> DataFrame:
    """Works of `year` per first author's first affiliation, largest first."""
    return reports.count_by_affiliation(read_works(spark, tables_dir), year)


def affiliation_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Works per year and first author's first affiliation."""
    return reports.affiliation_year_counts(read_works(spark, tables_dir))


def venue_year_articles(
    spark: SparkSession, tables_dir: str, year: int = 2020, venue_contains: str = "development"
) -> DataFrame:
    """Journal articles of `year` in venues whose name contains `venue_contains`."""
    return reports.venue_year_articles(read_works(spark, tables_dir), year, venue_contains)


def author_bibliography(
    spark: SparkSession, tables_dir: str, given: str = "Anan", family: str = "Anbavelo"
) -> DataFrame:
    """Journal articles with an abstract by a first author of exactly this name."""
    return reports.author_bibliography(read_works(spark, tables_dir), given, family)


def author_paper_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journal articles per first author."""
    return reports.author_paper_counts(read_works(spark, tables_dir))


def venue_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journal articles per venue and year."""
    return reports.venue_year_counts(read_works(spark, tables_dir))


def label_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic label of each corpus paper's title."""
    return reports.label_topics(corpus(spark, tables_dir))


def topic_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus papers per topic label and year."""
    return reports.topic_year_counts(corpus(spark, tables_dir))
