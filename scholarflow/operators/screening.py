"""One list of papers to screen from several sources.

Records are the same paper when they share the DOI, or title, year and first
family name together, and sameness carries through chains. Each record turns
its DOI and its name into keys; a record with both links them, and the connected
components of those links are the papers. Records of equal keys are reduced to
one first, so a paper repeated very often is a single link.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarflow.functions.records import export_doi, normalized_doi
from scholarflow.functions.text import strip_tags, strip_whitespace
from scholarflow.operators.components import smallest_reachable
from scholarflow.sinks.storage import materialize


def title_key(title) -> Column:
    """A title without tags, reduced to lower-case letters and digits."""
    return F.regexp_replace(F.lower(strip_tags(title)), r"[^\p{L}\p{Nd}]", "")


def family_key(names) -> Column:
    """The family name at the start of an author or list of authors, in lower case."""
    return F.lower(strip_whitespace(F.regexp_extract(names, r"\A[^,;]*", 0)))


def _record(doi: Column, title: Column, year: Column, family: Column, key: Column, corpus_row: int) -> list[Column]:
    """A record's columns; `by_doi` and `by_name` are its keys, null where a part is missing."""
    parts = [F.nullif(part, F.lit("")) for part in (title_key(title), year, family)]
    named = F.sha2(F.concat_ws("|", *parts), 256)
    return [
        F.nullif(doi, F.lit("")).alias("doi"),
        F.sha2(F.nullif(doi, F.lit("")), 256).alias("by_doi"),
        F.when(parts[0].isNotNull() & parts[1].isNotNull() & parts[2].isNotNull(), named).alias("by_name"),
        title.alias("title"),
        key.alias("key"),
        F.lit(corpus_row).cast("bigint").alias("corpus_rows"),
    ]


def screening_list(corpus: DataFrame, export: DataFrame) -> DataFrame:
    """One row per paper of the keyword corpus and the exported list.

    `dois` and `keys` list its normalised DOIs and exported keys, `corpus_rows`
    counts its corpus rows. A record without any key is a paper of its own.
    """
    found = corpus.select(
        _record(
            normalized_doi("doi"),
            F.col("title"),
            F.col("year").cast("string"),
            family_key(F.col("first_author")),
            F.lit(None).cast("string"),
            1,
        )
    )
    listed = export.select(
        _record(
            export_doi("doi"),
            F.col("title"),
            F.regexp_extract(F.col("publication_year").cast("string"), r"\A\d{4}", 0),
            family_key(F.col("author")),
            F.col("key"),
            0,
        )
    )
    keyed = F.coalesce("by_doi", "by_name")
    records = found.unionByName(listed)
    alone = records.where(keyed.isNull()).select(
        F.array().cast("array<string>").alias("dois"),
        F.array_compact(F.array("key")).alias("keys"),
        "corpus_rows",
        "title",
    )
    merged = materialize(
        records.where(keyed.isNotNull())
        .groupBy("by_doi", "by_name", "doi", "key")
        .agg(F.min("title").alias("title"), F.sum("corpus_rows").alias("corpus_rows")),
        "screening_records",
    )
    links = merged.where(F.col("by_doi").isNotNull() & F.col("by_name").isNotNull())
    papers = smallest_reachable(links.select(F.col("by_doi").alias("a"), F.col("by_name").alias("b")))
    joined = (
        merged.withColumn("node", keyed)
        .join(papers, "node", "left")
        .groupBy(F.coalesce("component", "node").alias("paper"))
        .agg(
            F.sort_array(F.collect_set("doi")).alias("dois"),
            F.sort_array(F.collect_set("key")).alias("keys"),
            F.sum("corpus_rows").alias("corpus_rows"),
            F.min("title").alias("title"),
        )
    )
    return joined.select("dois", "keys", "corpus_rows", "title").unionByName(alone)
