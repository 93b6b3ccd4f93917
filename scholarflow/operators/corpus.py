"""Keyword corpora: selecting journal articles by what their abstracts mention.

A corpus row is `uuid, doi, title, first_author, year, abstract`. Rows
qualify when they are journal articles with an abstract and a first-author
family name, and their raw abstract (markup included) matches every keyword.
The selection is a single narrow filter-and-project stage over the works scan:
type and null tests reach the Parquet reader; no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarflow.functions.records import family_given, paper_id
from scholarflow.functions.text import clean_abstract, matches_all
from scholarflow.operators.partitioning import spread_if_narrow
from scholarflow.operators.works import WorkFields

# Keywords selected when a caller names none: the study's subject of heat
# adaptation and mortality.
DEFAULT_KEYWORDS = ("adaptation", "mortality", "temperature")

JOURNAL_ARTICLE = "journal-article"

CORPUS_COLUMNS = ("uuid", "doi", "title", "first_author", "year", "abstract")


def eligible_article(works: DataFrame) -> Column:
    """Journal articles with an abstract and a first-author family name."""
    fields = WorkFields(works)
    return (
        (F.col("type") == JOURNAL_ARTICLE)
        & F.col("abstract").isNotNull()
        & fields.first_family.isNotNull()
    )


def corpus_projection(works: DataFrame) -> list[Column]:
    """The six corpus columns computed from a works row."""
    fields = WorkFields(works)
    return [
        paper_id("doi").alias("uuid"),
        F.col("doi"),
        fields.title.alias("title"),
        family_given(fields.first_family, fields.first_given).alias("first_author"),
        fields.year.alias("year"),
        clean_abstract("abstract").alias("abstract"),
    ]


def select_corpus(works: DataFrame, keywords: Iterable[str] | str | None = DEFAULT_KEYWORDS) -> DataFrame:
    """Corpus rows of `works` whose raw abstract matches every keyword.

    Keywords are case-insensitive (Unicode) regular expressions, unanchored,
    with '.' matching line breaks. An empty list applies no keyword test.
    Repeated works rows stay repeated; nothing is sorted.
    """
    cond = eligible_article(works) & matches_all("abstract", keywords)
    return works.filter(cond).select(*corpus_projection(works))


def select_corpora(works: DataFrame, specs: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
    """Rows of several keyword corpora, tagged with `corpus_name`, in one scan.

    Each works row is tested against every keyword set in the same pass; a row
    that qualifies for several corpora is emitted once per corpus. Keyword
    sets are bound as literal patterns, so each compiles once per task.
    """
    if not specs:
        return works.sparkSession.createDataFrame(
            [], "corpus_name string, uuid string, doi string, title string, first_author string, year int, abstract string"
        )
    names = F.array(
        *[F.when(matches_all("abstract", kws), F.lit(name)) for name, kws in specs]
    )
    # Every keyword set is a regex search over each abstract: spread the
    # eligible rows over the cores when the scan offers fewer tasks.
    eligible = spread_if_narrow(works.filter(eligible_article(works)))
    tagged = eligible.select(
        F.explode(F.array_compact(names)).alias("corpus_name"), *corpus_projection(works)
    )
    return tagged
