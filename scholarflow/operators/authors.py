"""Author tables: long (one row per author) and wide (four author slots).

The wide layout is computed per row with array indexing, not by exploding,
numbering and pivoting: each work row is treated alone, it needs no shuffle,
and a DOI repeated in several rows is numbered from 1 in each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarflow.functions.records import affiliation_names, first_authors

# Author slots kept when authors are flattened into columns.
AUTHOR_SLOTS = 4


def widen_authors(works: DataFrame, slots: int = AUTHOR_SLOTS) -> DataFrame:
    """Keep the first `slots` authors and add given_N, family_N, affiliation_N.

    Rows with a null author list are dropped; an empty list is kept with null
    slots. Columns are all given_N, then all family_N, then all affiliation_N,
    after the existing columns.
    """
    kept = works.filter(F.col("author").isNotNull()).withColumn("author", first_authors("author", slots))
    slot = [F.get(F.col("author"), i) for i in range(slots)]
    given = [s.getField("given").alias(f"given_{i + 1}") for i, s in enumerate(slot)]
    family = [s.getField("family").alias(f"family_{i + 1}") for i, s in enumerate(slot)]
    aff = [affiliation_names(s.getField("affiliation")).alias(f"affiliation_{i + 1}") for i, s in enumerate(slot)]
    return kept.select("*", *given, *family, *aff)


def author_rows(works: DataFrame, keys=("shard", "item", "doi")) -> DataFrame:
    """One row per author entry of each work row, numbered from 1.

    Null author lists are left out; an empty list gives one row with
    author_num 1 and null fields. The explode is narrow: no shuffle.
    """
    exploded = works.filter(F.col("author").isNotNull()).select(
        *keys, F.posexplode_outer("author").alias("pos", "a")
    )
    return exploded.select(
        *keys,
        (F.coalesce(F.col("pos"), F.lit(0)) + 1).cast("int").alias("author_num"),
        F.col("a.given").alias("given"),
        F.col("a.family").alias("family"),
        affiliation_names(F.col("a.affiliation")).alias("affiliation"),
    )


def author_affiliations(works: DataFrame, keys=("shard", "item", "doi")) -> DataFrame:
    """One row per named affiliation of every author of every work row.

    aff_num is the entry's position in the author's list, counting entries
    whose name is null; those entries themselves give no row.
    """
    authors = works.select(*keys, F.posexplode("author").alias("apos", "a"))
    affs = authors.select(
        *keys,
        (F.col("apos") + 1).cast("int").alias("author_num"),
        F.posexplode(F.col("a.affiliation")).alias("fpos", "f"),
    )
    return affs.filter(F.col("f.name").isNotNull()).select(
        *keys,
        "author_num",
        (F.col("fpos") + 1).cast("int").alias("aff_num"),
        F.col("f.name").alias("affiliation"),
    )


def pivot_authors(long_authors: DataFrame, keys=("shard", "item", "doi"), slots: int = AUTHOR_SLOTS) -> DataFrame:
    """Long author rows (one per author_num) to one row per work with slot columns.

    The general long-to-wide form of `widen_authors`: a `groupBy(...).pivot`
    over the known slot numbers, so no pass is spent finding them. It needs a
    shuffle on the work keys; `widen_authors` reaches the same columns from
    the author list without one, and is what ingest uses.
    """
    wide = (
        long_authors.filter(F.col("author_num") <= slots)
        .groupBy(*keys)
        .pivot("author_num", list(range(1, slots + 1)))
        .agg(F.first("given").alias("given"), F.first("family").alias("family"), F.first("affiliation").alias("affiliation"))
    )
    given = [F.col(f"{i}_given").alias(f"given_{i}") for i in range(1, slots + 1)]
    family = [F.col(f"{i}_family").alias(f"family_{i}") for i in range(1, slots + 1)]
    aff = [F.col(f"{i}_affiliation").alias(f"affiliation_{i}") for i in range(1, slots + 1)]
    return wide.select(*keys, *given, *family, *aff)
