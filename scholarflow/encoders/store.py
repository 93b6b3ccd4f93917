"""Vectors of texts, kept by text: each distinct text is encoded once.

An encoder costs far more than anything else a job does to a text, and the
same abstract stands in several corpora, in repeated records and in the next
run. The store is a table for each encoder with one vector for each text,
under the text's SHA-256.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarflow.encoders.base import TextEncoder, check_compatible
from scholarflow.sinks.tables import replace_table, table_identifier, table_properties


def store_name(encoder: TextEncoder) -> str:
    return f"text_vectors_{encoder.name}_{encoder.dim}"


def with_text_vectors(rows: DataFrame, encoder: TextEncoder, text_column: str = "abstract") -> DataFrame:
    """`rows` with their text replaced by its vector, `embeddings`.

    Texts that the store lacks are encoded and added to it first. Rows with a
    null text get a null vector. A text that a large share of the rows has is
    reduced to one row in each task before it is moved, and adaptive execution
    splits its rows when the vectors are joined back.
    """
    keyed = rows.withColumn("_text_id", F.sha2(text_column, 256))
    stored = _add_missing(keyed.select("_text_id", F.col(text_column).alias("_text")), encoder)
    return keyed.drop(text_column).join(stored, "_text_id", "left").drop("_text_id")


def _add_missing(texts: DataFrame, encoder: TextEncoder) -> DataFrame:
    """`(_text_id, embeddings)` of the store, with every text of `texts` in it."""
    spark, name = texts.sparkSession, store_name(encoder)
    table = table_identifier(name)
    distinct = texts.where("_text IS NOT NULL").dropDuplicates(["_text_id"])
    vector = encoder.encode("_text").alias("embeddings")
    if not spark.catalog.tableExists(table):
        new = distinct.select(F.col("_text_id").alias("text_id"), vector)
        replace_table(new, name, properties=encoder.properties())
    else:
        check_compatible(table_properties(spark, name), encoder)
        known = spark.table(table).select(F.col("text_id").alias("_text_id"))
        missing = distinct.join(known, "_text_id", "left_anti")
        missing.select(F.col("_text_id").alias("text_id"), vector).write.insertInto(table)
    # Two runs at the same time may both have added a text.
    return spark.table(table).withColumnRenamed("text_id", "_text_id").dropDuplicates(["_text_id"])
