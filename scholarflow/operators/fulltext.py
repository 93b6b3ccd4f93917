"""The full-text store: which papers have a stored PDF, which are missing, and
which stored files belong to no known work.

A store is listed as `(path, length, ...)` rows, one per file, as Spark's
`binaryFile` source gives them. A paper has a stored file when a path ends in
'.pdf' (case-sensitive), its file name without '.pdf' equals the paper id,
and the file is not empty. The listing is joined to papers by id; nothing
here reads file contents.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarflow.functions.records import paper_id
from scholarflow.functions.text import matches_all
from scholarflow.operators.corpus import JOURNAL_ARTICLE, eligible_article

PDF_SUFFIX = ".pdf"

# Folder that fetched full texts are written to, as '<folder><uuid>.pdf'.
INCOMING_DIR = "/archive/fulltext/incoming/"

# The file name after the last '/', without the final '.pdf'.
_STEM = r"([^/]*)\.pdf\z"


def file_stem(path) -> Column:
    """Paper id of a stored '.pdf' path: the file name without '.pdf'."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, _STEM, 1)


def pdf_files(listing: DataFrame) -> DataFrame:
    """Stored '.pdf' files (case-sensitive; '.PDF', '.pdf.part' and others are not)."""
    return listing.filter(F.col("path").endswith(PDF_SUFFIX)).select(
        "path", file_stem("path").alias("stem"), "length"
    )


def stored_ids(listing: DataFrame) -> DataFrame:
    """Distinct paper ids with a non-empty stored '.pdf' file, as `uuid`."""
    return (
        pdf_files(listing)
        .filter(F.col("length") > 0)
        .select(F.col("stem").alias("uuid"))
        .distinct()
    )


def missing_fulltext(corpus: DataFrame, listing: DataFrame, target_dir: str = INCOMING_DIR) -> DataFrame:
    """Distinct (uuid, doi) of corpus papers without a stored file, with the path to fetch to.

    Empty files count as missing. Every qualifying paper is listed.
    """
    papers = corpus.filter(F.col("uuid").isNotNull()).select("uuid", "doi").distinct()
    return papers.join(stored_ids(listing), "uuid", "left_anti").select(
        "uuid", "doi", F.concat(F.lit(target_dir), F.col("uuid"), F.lit(PDF_SUFFIX)).alias("target_path")
    )


def fulltext_coverage(corpus: DataFrame, listing: DataFrame) -> DataFrame:
    """Per year: distinct corpus papers, those with a stored file, and the rest."""
    papers = corpus.filter(F.col("uuid").isNotNull()).select("year", "uuid").distinct()
    have = stored_ids(listing).withColumn("_has", F.lit(True))
    joined = papers.join(have, "uuid", "left")
    return (
        joined.groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("papers"),
            F.count_if(F.col("_has").isNotNull()).alias("with_fulltext"),
        )
        .withColumn("missing", F.col("papers") - F.col("with_fulltext"))
    )


def orphan_files(listing: DataFrame, works: DataFrame) -> DataFrame:
    """Stored '.pdf' files whose name matches the paper id of no work."""
    ids = works.filter(F.col("doi").isNotNull()).select(paper_id("doi").alias("stem")).distinct()
    return pdf_files(listing).join(ids, "stem", "left_anti").select("path", "stem", "length")


def with_stored_file(papers: DataFrame, listing: DataFrame, key: str = "uuid") -> DataFrame:
    """Rows of `papers` whose `key` has a stored file."""
    ids = stored_ids(listing).withColumnRenamed("uuid", key)
    return papers.join(ids, key, "left_semi")


def missed_papers(works: DataFrame, texts: DataFrame, keywords: Iterable[str] | str | None) -> DataFrame:
    """Articles whose full text matches every keyword, but whose record doesn't
    put them in the keyword corpus, with the number of such texts.

    One row per DOI. `texts` holds `(path, html)`; markup counts as text. Works
    are reduced to one row per DOI before they are moved, and so are the texts.
    """
    found = (
        texts.filter(F.col("path").endswith(PDF_SUFFIX) & matches_all("html", keywords))
        .groupBy(file_stem("path").alias("uuid"))
        .agg(F.count(F.lit(1)).alias("files"))
    )
    papers = (
        works.filter(F.col("doi").isNotNull())
        .groupBy("doi")
        .agg(
            F.max(F.col("type") == JOURNAL_ARTICLE).alias("_article"),
            F.max(F.coalesce(eligible_article(works) & matches_all("abstract", keywords), F.lit(False))).alias("_selected"),
            F.max(F.col("abstract").isNotNull()).alias("has_abstract"),
        )
        .filter("_article AND NOT _selected")
        .withColumn("uuid", paper_id("doi"))
    )
    return papers.join(found, "uuid").select("doi", "uuid", "files", "has_abstract")
