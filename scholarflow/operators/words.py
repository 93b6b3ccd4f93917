"""Words of abstracts: which tell a corpus from other articles, and one topic from the rest.

A word counts once for each paper. Words are counted where the texts are, so a
very common word costs one row for each task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scholarflow.functions.columns import as_column
from scholarflow.functions.text import TAG_PATTERN, matches_all
from scholarflow.operators.corpus import eligible_article
from scholarflow.operators.partitioning import spread_if_narrow
from scholarflow.sinks.storage import materialize


def distinct_words(text) -> Column:
    """The distinct runs of letters and marks in a text, in lower case, tags left out."""
    plain = F.lower(F.regexp_replace(as_column(text), TAG_PATTERN, " "))
    return F.array_distinct(F.regexp_extract_all(plain, F.lit(r"[\p{L}\p{M}]+"), F.lit(0)))


def keyword_suggestions(works: DataFrame, keywords: Iterable[str]) -> DataFrame:
    """Every word of the keyword corpus, with how well it alone would select that corpus.

    `precision` is the share of the articles with the word that are in the corpus,
    `recall` the share of the corpus that has the word, `f1` their harmonic mean.
    """
    articles = spread_if_narrow(works.where(eligible_article(works)).select("abstract"))
    # The empty word stands in every article, so its counts are those of all articles.
    counts = materialize(
        articles.select(
            F.explode(F.array_insert(distinct_words("abstract"), 1, F.lit(""))).alias("word"),
            matches_all("abstract", keywords).cast("bigint").alias("inside"),
        )
        .groupBy("word")
        .agg(F.sum("inside").alias("corpus_rows"), F.count("*").alias("articles"))
        .where("corpus_rows > 0"),
        "word_counts",
    )
    every = counts.where("word = ''").first()
    size = F.lit(every.corpus_rows if every else 0).cast("bigint")
    return counts.where("word <> ''").select(
        "word",
        "corpus_rows",
        "articles",
        (F.col("corpus_rows") / F.col("articles")).alias("precision"),
        (F.col("corpus_rows") / size).alias("recall"),
        (2 * F.col("corpus_rows") / (F.col("articles") + size)).alias("f1"),
    )


def telling_words(members: DataFrame, texts: DataFrame, k: int = 10) -> DataFrame:
    """`(cluster, words)`: the k words that best tell each cluster from the others.

    `members` has one row `(id, cluster)` for each paper, `texts` any number of
    `(id, text)` rows. A word in a of a cluster's papers and in n of all papers
    scores 2a / (n + papers); ties go to the smaller word.
    """
    sizes = members.groupBy("cluster").agg(F.count("*").alias("papers"))
    held = (
        texts.join(members, "id")
        .select("id", "cluster", F.explode(distinct_words("text")).alias("word"))
        .distinct()
        .groupBy("cluster", "word")
        .agg(F.count("*").alias("a"))
    )
    everywhere = held.groupBy("word").agg(F.sum("a").alias("n"))
    score = 2 * F.col("a") / (F.col("n") + F.col("papers"))
    best = Window.partitionBy("cluster").orderBy(F.desc("score"), "word")
    ranked = (
        held.join(everywhere, "word")
        .join(sizes, "cluster")
        .select("cluster", "word", score.alias("score"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
    )
    in_order = F.sort_array(F.collect_list(F.struct("rank", "word")))
    return ranked.groupBy("cluster").agg(in_order.getField("word").alias("words"))
