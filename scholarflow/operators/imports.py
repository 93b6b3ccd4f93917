"""Imported paper lists: header normalisation, corpus shape and DOI matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarflow.functions.records import export_doi, normalized_doi
from scholarflow.operators.corpus import CORPUS_COLUMNS
from scholarflow.operators.ordering import union_by_name


def normalize_export_header(name: str) -> str:
    """Export header rule: lower-case, each space becomes '_'."""
    return name.lower().replace(" ", "_")


def import_corpus(export: DataFrame, id_column: str = "key", text_column: str = "abstract_note") -> DataFrame:
    """An exported list as a corpus table: headers normalised, id -> uuid, text -> abstract.

    The requested names are normalised by the same rule as the headers, so
    'Abstract Note' finds the 'abstract_note' column. Values are unchanged.
    """
    names = [normalize_export_header(c) for c in export.columns]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"columns collide after normalising headers: {dupes}")
    df = export.toDF(*names)
    id_col, text_col = normalize_export_header(id_column), normalize_export_header(text_column)
    for col in (id_col, text_col):
        if col not in df.columns:
            raise KeyError(f"column {col!r} not in {df.columns}")
    return df.withColumnsRenamed({id_col: "uuid", text_col: "abstract"})


def combine_corpora(papers: DataFrame, imported: DataFrame) -> DataFrame:
    """Keyword corpus rows (source 'papers') and imported rows (source 'csv'), by name.

    Columns missing on one side are null there; repeats are kept.
    """
    left = papers.select(F.lit("papers").alias("source"), *CORPUS_COLUMNS)
    shared = [c for c in CORPUS_COLUMNS if c in imported.columns]
    right = imported.select(F.lit("csv").alias("source"), *shared)
    return union_by_name(left, right).select("source", *CORPUS_COLUMNS)


def match_to_works(export: DataFrame, works: DataFrame) -> DataFrame:
    """Each exported paper's normalised DOI and the number of works rows with it.

    Works are counted per normalised DOI first (combined on the map side), so
    only one row per DOI meets the export in the join.
    """
    counts = (
        works.filter(F.col("doi").isNotNull())
        .groupBy(normalized_doi("doi").alias("doi_norm"))
        .agg(F.count(F.lit(1)).alias("works_rows"))
    )
    exported = export.select("key", export_doi("doi").alias("doi_norm"))
    return exported.join(counts, "doi_norm", "left").select(
        "key", "doi_norm", F.coalesce(F.col("works_rows"), F.lit(0)).alias("works_rows")
    )
