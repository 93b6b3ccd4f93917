"""Data hygiene for works: re-deposits, DOI spellings and paper-id collisions.

Dump files carry exact repeats, later re-deposits of the same DOI and DOIs
that differ only in case or padding. These operators find or resolve them.
Every grouping combines partially on the map side, so a DOI repeated across a
large share of the rows does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarflow.functions.records import normalized_doi, paper_id, shard_number
from scholarflow.operators.works import WorkFields

_LONG_MIN = -(2**63)
_LONG_MAX = 2**63 - 1


def recency(works: DataFrame):
    """Orders the records of a DOI: the greatest is its current one."""
    f = WorkFields(works)
    has_pos = "shard" in works.columns and "item" in works.columns
    shard_no = F.coalesce(shard_number("shard"), F.lit(_LONG_MAX)) if has_pos else F.lit(0)
    item = F.coalesce(F.col("item").cast("bigint"), F.lit(_LONG_MAX)) if has_pos else F.lit(0)
    return F.struct(
        F.coalesce(f.created_timestamp, F.lit(_LONG_MIN)).alias("ts"),
        (-shard_no).alias("shard"),
        (-item).alias("item"),
    )


def current_records(works: DataFrame) -> DataFrame:
    """Works with each stored DOI reduced to its latest-registered row.

    Same choice as `dedupe_works` (greatest created timestamp, then smallest
    dump file number, then smallest item), but whole rows are kept. Rows
    with a null DOI cannot be matched to each other and are kept as they are.
    """
    keyed = works.filter(F.col("doi").isNotNull())
    latest = (
        keyed.groupBy("doi")
        .agg(F.max_by(F.struct(*[F.col(c) for c in works.columns]), recency(works)).alias("_row"))
        .select("_row.*")
    )
    return latest.unionByName(works.filter(F.col("doi").isNull()))


def dedupe_works(works: DataFrame) -> DataFrame:
    """One current record per stored DOI: the most recently registered row.

    Rows with a null DOI are left out; DOIs are compared as stored. `copies`
    counts the DOI's rows. The kept row has the greatest created timestamp
    (null lowest), then the smallest shard number, then the smallest item.
    """
    f = WorkFields(works)
    latest = recency(works)
    kept = F.struct(
        f.title.alias("title"),
        f.year.alias("year"),
        F.col("type").alias("type"),
        f.created_timestamp.alias("created_timestamp"),
    )
    return (
        works.filter(F.col("doi").isNotNull())
        .groupBy("doi")
        .agg(F.count(F.lit(1)).alias("copies"), F.max_by(kept, latest).alias("kept"))
        .select("doi", "copies", "kept.title", "kept.year", "kept.type", "kept.created_timestamp")
    )


def doi_case_variants(works: DataFrame) -> DataFrame:
    """Stored DOI strings that share their loose key with another stored string."""
    per_doi = (
        works.filter(F.col("doi").isNotNull())
        .groupBy("doi")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("doi_key", normalized_doi("doi"))
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("doi_key"))
    return per_doi.withColumn("_spellings", spellings).filter(F.col("_spellings") > 1).select(
        "doi", "doi_key", "rows"
    )


def paper_id_collisions(works: DataFrame, digits: int = 10) -> DataFrame:
    """Distinct DOIs whose short paper id equals that of another distinct DOI."""
    dois = works.filter(F.col("doi").isNotNull()).select("doi").distinct().withColumn(
        "uuid", paper_id("doi", digits)
    )
    sharing = F.count(F.lit(1)).over(Window.partitionBy("uuid"))
    return dois.withColumn("_n", sharing).filter(F.col("_n") > 1).select("uuid", "doi")
