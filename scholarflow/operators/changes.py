"""What changed between two states of a corpus, and bringing a stored one up to date.

A state has one row per DOI. The difference of two states lists the papers
that were added, removed or changed, and applying it to the old state gives
the new one, however often it is applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarflow.functions.text import matches_all
from scholarflow.operators.corpus import CORPUS_COLUMNS, corpus_projection, eligible_article
from scholarflow.operators.hygiene import recency
from scholarflow.operators.works import WorkFields

# A paper counts as changed when one of these differs.
COMPARED = ("title", "first_author", "year", "abstract")


def corpus_states(works: DataFrame, keywords, since: str) -> DataFrame:
    """`(doi, old, new)`: each paper's corpus row by the records registered before
    `since` and by all records, null where its current record doesn't qualify.

    One grouping finds both: rows are reduced in their tasks, and those that don't
    qualify carry no text. Records without a registration time belong to both.
    """
    qualifies = eligible_article(works) & matches_all("abstract", keywords)
    row = F.when(qualifies, F.struct(*corpus_projection(works)))
    registered = WorkFields(works).created_timestamp
    before = registered.isNull() | (registered < F.unix_millis(F.to_timestamp(F.lit(since))))
    # Records that tie are ordered by content, so that both states choose alike.
    order = F.struct(recency(works).alias("at"), F.xxhash64(row).alias("content"))
    rows = works.where("doi IS NOT NULL").select(
        "doi", row.alias("row"), order.alias("order"), before.alias("before")
    )
    return (
        rows.groupBy("doi")
        .agg(
            F.max_by("row", F.when(F.col("before"), F.col("order"))).alias("old"),
            F.max_by("row", "order").alias("new"),
        )
        .where("old IS NOT NULL OR new IS NOT NULL")
    )


def _kind(old: Column, new: Column) -> Column:
    same = F.lit(True)
    for name in COMPARED:
        same = same & old[name].eqNullSafe(new[name])
    return F.when(old.isNull(), "added").when(new.isNull(), "removed").when(~same, "changed")


def differences(states: DataFrame) -> DataFrame:
    """The papers of `(doi, old, new)` rows that differ, with their `change`."""
    row = F.coalesce("new", "old")
    return (
        states.select(_kind(F.col("old"), F.col("new")).alias("change"), row.alias("row"))
        .where("change IS NOT NULL")
        .select("row.doi", "row.uuid", "change", "row.title", "row.first_author", "row.year", "row.abstract")
    )


def paired(old: DataFrame, new: DataFrame) -> DataFrame:
    """`(doi, old, new)` from two corpora with one row per DOI."""
    left, right = (
        df.select("doi", F.struct(*CORPUS_COLUMNS).alias(name)) for df, name in ((old, "old"), (new, "new"))
    )
    return left.join(right, "doi", "full")


def apply_changes(corpus: DataFrame, changes: DataFrame) -> DataFrame:
    """`corpus` with the papers in `changes` added, removed or replaced."""
    kept = corpus.join(changes.select("doi"), "doi", "left_anti")
    return kept.select(*CORPUS_COLUMNS).unionByName(changes.where("change <> 'removed'").select(*CORPUS_COLUMNS))
