"""Abstracts that a record lacks, taken from other records of the same paper.

Many dump records come without an abstract, so keywords can't find them. The
same paper often has one elsewhere: in an earlier deposit, a preprint under the
same DOI, or an exported reference list.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarflow.functions.records import export_doi, normalized_doi
from scholarflow.functions.text import matches_all
from scholarflow.operators.corpus import (
    DEFAULT_KEYWORDS,
    JOURNAL_ARTICLE,
    corpus_projection,
    eligible_article,
    select_corpus,
)
from scholarflow.sinks.storage import materialize


def known_abstracts(works: DataFrame, export: DataFrame) -> DataFrame:
    """`(known_doi, found, abstract_source)`: the best abstract for each DOI.

    The latest registered record with an abstract counts, ties to the smallest
    text; without one, the exported paper with the smallest key.
    """
    # Latest first, records without a time last.
    time = F.col("created.timestamp")
    record = F.struct(F.lit("works").alias("source"), time.isNull(), -time, F.lit(None).cast("string"), F.col("abstract"))
    listed = F.struct(F.lit("export"), F.col("key").isNull(), F.lit(None).cast("long"), F.col("key"), F.col("abstract_note"))
    order = "struct<source: string, unknown: boolean, age: long, key: string, abstract: string>"
    found = (
        works.where("abstract IS NOT NULL")
        .select(normalized_doi("doi").alias("known_doi"), record.cast(order).alias("text"))
        .unionByName(
            export.where("abstract_note IS NOT NULL").select(
                export_doi("doi").alias("known_doi"), listed.cast(order).alias("text")
            )
        )
        .where("known_doi != ''")
    )
    # The dump's own records come before the export.
    best = F.min(F.struct((F.col("text.source") != "works").alias("listed"), "text")).alias("best")
    return found.groupBy("known_doi").agg(best).select(
        "known_doi", F.col("best.text.abstract").alias("found"), F.col("best.text.source").alias("abstract_source")
    )


def completed_corpus(
    works: DataFrame, export: DataFrame, keywords: Iterable[str] | str | None = DEFAULT_KEYWORDS
) -> DataFrame:
    """The keyword corpus with missing abstracts filled in first, and where each
    row's abstract comes from: 'own', 'works' or 'export'.

    Records with an abstract are selected as they are, without a shuffle. For the
    others, each task passes on one abstract per DOI only.
    """
    own = select_corpus(works, keywords).withColumn("abstract_source", F.lit("own"))
    lacking = (
        works.where(F.col("abstract").isNull() & (F.col("type") == JOURNAL_ARTICLE))
        .withColumn("known_doi", normalized_doi("doi"))
        .where("known_doi != ''")
    )
    wanted = lacking.select("known_doi").distinct()
    # Written first: adaptive execution can then split a DOI that very many records share.
    known = materialize(known_abstracts(works, export).join(wanted, "known_doi", "left_semi"), "known_abstracts")
    filled = lacking.join(known, "known_doi").withColumn("abstract", F.col("found"))
    found = filled.where(eligible_article(filled) & matches_all("abstract", keywords))
    return own.unionByName(found.select(*corpus_projection(filled), "abstract_source"))
