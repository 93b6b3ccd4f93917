"""Named corpora compared: with each other, and with papers known to matter.

How many papers each pair of keyword sets shares:

Rather than joining the membership table to itself (which would emit every
pair of corpora for every paper), each paper's set of corpora is collapsed to
one sorted array, papers are counted per distinct array, and pairs are
expanded only over those few distinct combinations.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarflow.functions.records import export_doi, normalized_doi
from scholarflow.functions.text import matches_all
from scholarflow.operators.corpus import eligible_article
from scholarflow.operators.partitioning import spread_if_narrow

# Keyword sets in one number, a bit for each.
_BITS = 62


def corpus_overlap(tagged: DataFrame, names: Sequence[str]) -> DataFrame:
    """Pairs (corpus_a < corpus_b) with distinct-paper sizes and shared counts.

    `tagged` has `corpus_name, uuid`; `names` lists every corpus, so pairs
    with nothing in common (or empty corpora) still appear with zeros.
    """
    spark = tagged.sparkSession
    members = tagged.filter(F.col("uuid").isNotNull()).select("corpus_name", "uuid").distinct()
    sizes = members.groupBy("corpus_name").agg(F.count(F.lit(1)).alias("size"))
    combos = (
        members.groupBy("uuid")
        .agg(F.array_sort(F.collect_list("corpus_name")).alias("names"))
        .groupBy("names")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pairs = F.flatten(
        F.transform(
            "names",
            lambda a: F.transform(
                F.filter("names", lambda b: b > a),
                lambda b: F.struct(a.alias("corpus_a"), b.alias("corpus_b")),
            ),
        )
    )
    shared = (
        combos.select(F.explode(pairs).alias("p"), "n")
        .groupBy(F.col("p.corpus_a").alias("corpus_a"), F.col("p.corpus_b").alias("corpus_b"))
        .agg(F.sum("n").alias("shared"))
    )
    ordered = sorted(set(names), key=lambda s: s.encode("utf-8"))
    all_pairs = spark.createDataFrame(list(combinations(ordered, 2)), "corpus_a string, corpus_b string")
    size_a = sizes.select(F.col("corpus_name").alias("corpus_a"), F.col("size").alias("size_a"))
    size_b = sizes.select(F.col("corpus_name").alias("corpus_b"), F.col("size").alias("size_b"))
    return (
        all_pairs.join(size_a, "corpus_a", "left")
        .join(size_b, "corpus_b", "left")
        .join(shared, ["corpus_a", "corpus_b"], "left")
        .select(
            "corpus_a",
            "corpus_b",
            F.coalesce("size_a", F.lit(0)).cast("bigint").alias("size_a"),
            F.coalesce("size_b", F.lit(0)).cast("bigint").alias("size_b"),
            F.coalesce("shared", F.lit(0)).cast("bigint").alias("shared"),
        )
    )


def keyword_set_recall(works: DataFrame, export: DataFrame, specs: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
    """For every keyword set, how many known papers its corpus has.

    Known papers are DOIs of `export` that some work has. Each work gets one bit
    for each set whose corpus it is in; a DOI's bits are combined in the tasks, so
    one pass over the works answers all sets.
    """
    member = [eligible_article(works) & matches_all("abstract", keywords) for _, keywords in specs]
    masks = []
    for at in range(0, len(specs), _BITS):
        mask = F.lit(0).cast("bigint")
        for i, inside in enumerate(member[at : at + _BITS]):
            mask = mask.bitwiseOR(F.when(inside, F.lit(1 << i).cast("bigint")).otherwise(F.lit(0).cast("bigint")))
        masks.append(mask.alias(f"sets_{at // _BITS}"))
    doi = normalized_doi("doi")
    papers = (
        spread_if_narrow(works)
        .where(doi != "")
        .select(doi.alias("doi"), F.coalesce(eligible_article(works), F.lit(False)).alias("reachable"), *masks)
        .groupBy("doi")
        .agg(F.bool_or("reachable").alias("reachable"), *(F.bit_or(f"sets_{i}").alias(f"sets_{i}") for i in range(len(masks))))
    )
    listed = export.select(export_doi("doi").alias("doi")).where("doi <> ''").distinct().withColumn("known", F.lit(True))
    known = F.col("known").isNotNull()
    totals = [F.count_if(known), F.count_if(known & F.col("reachable"))]
    for i in range(len(specs)):
        inside = F.col(f"sets_{i // _BITS}").bitwiseAND(F.lit(1 << i % _BITS).cast("bigint")) != 0
        totals += [F.count_if(inside), F.count_if(known & inside)]
    # One row, whatever the number of papers.
    n_known, n_reachable, *by_set = papers.join(listed, "doi", "left").agg(*(t.alias(f"n{i}") for i, t in enumerate(totals))).first()
    rows = [
        (name, n, n_known, n_reachable, found, found / n_known if n_known else None, found / n if n else None)
        for (name, _), n, found in zip(specs, by_set[::2], by_set[1::2])
    ]
    return works.sparkSession.createDataFrame(
        rows,
        "corpus_name string, papers bigint, known bigint, reachable bigint, found bigint, recall double, precision double",
    )
