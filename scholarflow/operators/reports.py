"""Descriptive reports over works and corpora: listings, counts and labels.

Counts are plain `groupBy` aggregations: Spark combines partial counts on
the map side before the shuffle, so a venue or institute that holds a large
share of the rows costs one partial row per task, not one row per work.
Sorted listings use a global sort (range partitioning), never a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarflow.functions.records import given_family, numeric_id
from scholarflow.operators.corpus import JOURNAL_ARTICLE
from scholarflow.operators.ordering import sort_results
from scholarflow.operators.works import WorkFields

# Titles about climate adaptation (case-sensitive regular expression).
CLIMATE_ADAPTATION = "climate adaptation|adaptation to climate change"

# Topic labels and their title patterns, tried in this order. Patterns are
# case-sensitive and their spaces are literal, so 'codes | regulation'
# matches 'codes ' or ' regulation'.
TOPIC_PATTERNS = (
    ("heat_codes", "codes | regulation"),
    ("urban_planning", "urban | space | trees"),
    ("information", "alert | information"),
    ("wildfire", "wildfire | smoke"),
)

OTHER_TOPIC = "other"


def _articles_with_title(works: DataFrame, pattern: str) -> DataFrame:
    f = WorkFields(works)
    return works.filter((F.col("type") == JOURNAL_ARTICLE) & f.title.rlike(pattern))


def title_listing(works: DataFrame, pattern: str = CLIMATE_ADAPTATION) -> DataFrame:
    """Journal articles whose first title matches `pattern`, oldest first."""
    f = WorkFields(works)
    return (
        _articles_with_title(works, pattern)
        .select(f.title.alias("title"), "type", "url", f.year.alias("year"))
        .transform(sort_results, "year", tiebreak=("title", "url"))
    )


def title_listing_bibliographic(works: DataFrame, pattern: str = CLIMATE_ADAPTATION) -> DataFrame:
    """The same articles with venue, DOI, URL and first family name, by URL."""
    f = WorkFields(works)
    return (
        _articles_with_title(works, pattern)
        .select(
            f.title.alias("title"),
            f.venue.alias("container_title"),
            "doi",
            "url",
            f.first_family.alias("family_1"),
            f.year.alias("year"),
        )
        .transform(sort_results, "url", tiebreak=("doi",))
    )


def title_listing_with_abstract(works: DataFrame, pattern: str = CLIMATE_ADAPTATION) -> DataFrame:
    """The matching articles that have an abstract, with the raw abstract."""
    f = WorkFields(works)
    return (
        _articles_with_title(works, pattern)
        .filter(F.col("abstract").isNotNull())
        .select(f.title.alias("title"), "type", "url", "abstract", f.year.alias("year"))
        .transform(sort_results, "year", tiebreak=("title", "url"))
    )


def count_by_year(works: DataFrame, pattern: str = CLIMATE_ADAPTATION) -> DataFrame:
    """Matching journal articles per publication year (null year its own row)."""
    f = WorkFields(works)
    return (
        _articles_with_title(works, pattern)
        .groupBy(f.year.alias("year"))
        .agg(F.count(F.lit(1)).alias("papers"))
    )


def _with_first_affiliation(works: DataFrame) -> DataFrame:
    f = WorkFields(works)
    return works.select(f.year.alias("year"), f.first_affiliation.alias("affiliation")).filter(
        F.col("affiliation").isNotNull()
    )


def count_by_affiliation(works: DataFrame, year: int = 2020) -> DataFrame:
    """Works of one year per first author's first affiliation, largest first.

    Every work type counts; affiliations are grouped exactly as stored.
    """
    return (
        _with_first_affiliation(works)
        .filter(F.col("year") == year)
        .groupBy("affiliation")
        .agg(F.count(F.lit(1)).alias("papers"))
        .transform(sort_results, "papers", descending=True, tiebreak=("affiliation",))
    )


def affiliation_year_counts(works: DataFrame) -> DataFrame:
    """Works per (year, first author's first affiliation), all years."""
    return (
        _with_first_affiliation(works)
        .filter(F.col("year").isNotNull())
        .groupBy("year", "affiliation")
        .agg(F.count(F.lit(1)).alias("papers"))
    )


def venue_year_articles(works: DataFrame, year: int = 2020, venue_contains: str = "development") -> DataFrame:
    """Journal articles of one year whose venue contains a literal string."""
    f = WorkFields(works)
    return works.filter(
        (F.col("type") == JOURNAL_ARTICLE) & (f.year == year) & f.venue.contains(venue_contains)
    ).select(f.venue.alias("container_title"), f.title.alias("title"), "type", "url", f.year.alias("year"))


def author_bibliography(works: DataFrame, given: str, family: str) -> DataFrame:
    """Journal articles with an abstract whose first author has exactly this name."""
    f = WorkFields(works)
    return works.filter(
        (F.col("type") == JOURNAL_ARTICLE)
        & F.col("abstract").isNotNull()
        & (f.first_given == given)
        & (f.first_family == family)
    ).select(
        numeric_id("doi").alias("id"),
        "doi",
        f.title.alias("title"),
        given_family(f.first_given, f.first_family).alias("name"),
        f.year.alias("year"),
        "type",
        "link",
    )


def author_paper_counts(works: DataFrame) -> DataFrame:
    """Journal articles per first author (family, given): rows and distinct DOIs."""
    f = WorkFields(works)
    return (
        works.filter((F.col("type") == JOURNAL_ARTICLE) & f.first_family.isNotNull())
        .groupBy(f.first_family.alias("family"), f.first_given.alias("given"))
        .agg(F.count(F.lit(1)).alias("papers"), F.countDistinct("doi").alias("distinct_dois"))
    )


def venue_year_counts(works: DataFrame) -> DataFrame:
    """Journal articles per (venue, year): rows and distinct DOIs."""
    f = WorkFields(works)
    return (
        works.filter((F.col("type") == JOURNAL_ARTICLE) & f.venue.isNotNull())
        .groupBy(f.venue.alias("venue"), f.year.alias("year"))
        .agg(F.count(F.lit(1)).alias("papers"), F.countDistinct("doi").alias("distinct_dois"))
    )


def topic_label(title, patterns: Sequence[tuple[str, str]] = TOPIC_PATTERNS, other: str = OTHER_TOPIC) -> Column:
    """Label of the first pattern found in the title; `other` if none or null."""
    title = F.col(title) if isinstance(title, str) else title
    expr = None
    for label, pattern in patterns:
        cond = F.coalesce(title.rlike(pattern), F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(other) if expr is None else expr.otherwise(F.lit(other))


def label_topics(corpus: DataFrame, patterns: Sequence[tuple[str, str]] = TOPIC_PATTERNS) -> DataFrame:
    """Each corpus row's uuid, title and topic label."""
    return corpus.select("uuid", "title", topic_label("title", patterns).alias("topic"))


def topic_year_counts(corpus: DataFrame, patterns: Sequence[tuple[str, str]] = TOPIC_PATTERNS) -> DataFrame:
    """Corpus rows per (topic, year)."""
    return (
        corpus.select(topic_label("title", patterns).alias("topic"), "year")
        .groupBy("topic", "year")
        .agg(F.count(F.lit(1)).alias("papers"))
    )
