"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the one before kept, written as Parquet, and all but the
last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarflow.llm import automata, packing, quality, recipes, simhash
from scholarflow.llm.common import saved
from scholarflow.llm.queries import GOOD, vocabulary
from scholarflow.sources.tables import read_table


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with a `row_key` that also tells rows without a doc_id, or
    of one doc_id, apart by their texts. Rows without a doc_id come last."""
    key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    return docs.withColumn("row_key", key)


def _with_keys(docs: DataFrame, kept: DataFrame) -> DataFrame:
    keys = kept.select(F.col("doc_id").alias("row_key")).distinct()
    return docs.join(keys, "row_key", "left_semi").drop("row_key")


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    model = quality.fit(docs, read_table(spark, tables_dir, "labels"))
    return quality.score(docs, model, carry=tuple(docs.columns)).where(F.col("score") >= GOOD).select("row.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    docs = _keyed(docs)
    return _with_keys(docs, recipes.exact_groups(docs, "row_key").where("kept")).dropDuplicates(["doc_id", "text"])


def apart_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    docs = _keyed(docs)
    return _with_keys(docs, simhash.near_groups(docs, id_col="row_key").where("doc_id <=> component_id"))


def own_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages they share; those left empty go."""
    cut = automata.remove_passages(docs, carry=("lang", "source"))
    kept = cut.where((F.size("spans") == 0) | (F.trim("text") != ""))
    return kept.select("doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars"))


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens packed into training sequences."""
    return packing.pack(docs, vocabulary())


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("SimHash near-dedup", apart_documents),
    ("substring dedup", own_passages),
    ("best-fit packing", sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), "pipeline")
    return docs
