"""Access to the tables a literature-review job works on.

A table folder holds one `<name>.parquet` file or folder per table:

- works_raw: one row per item of a raw dump file (shard, item, then the raw
  keys lower-cased with '_' for '-').
- external_papers: an exported reference list, every field text.
- paper_vectors, csv_vectors: stored vectors (id, embeddings).
- fulltext_files: a listing of the full-text store (path, modificationTime,
  length, content).
- fulltext_html: parsed text of full-text files (path, html).
- questions: search questions (question_id, text, embedding).
- corpus_specs: named keyword sets (corpus_name, keywords).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from scholarflow.sources.parquet import read_parquet_by_name


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a table folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw works, read by column name so files that drift still load."""
    return read_parquet_by_name(spark, table_path(tables_dir, "works_raw"))
