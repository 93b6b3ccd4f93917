"""Streaming sources: tables whose files keep landing in a folder.

A file stream reads each new file once, in order of arrival, and records in
its checkpoint which files it has read, so a restarted query neither skips
nor repeats a file. The schema is fixed up front (taken from the table as it
is now, or declared), so a new file cannot silently change the columns.
"""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scholarflow.sources.dumps import RECORD_SCHEMA, standardize_type
from scholarflow.sources.tables import table_path


def _is_local_file(path: str) -> bool:
    scheme = urlparse(path).scheme
    return scheme in ("", "file") and os.path.isfile(urlparse(path).path if scheme else path)


def table_stream(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    schema: T.StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of table `name` in a table folder.

    A table stored as one file `<name>.parquet` is read by name from the
    folder; a table stored as a folder is read from that folder, where new
    part files may land at any time.
    """
    path = table_path(tables_dir, name)
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_local_file(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(tables_dir)
    return reader.parquet(path)


def dump_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream raw dump files (`*.json.gz`) as they land under `root`.

    Each file is one JSON object with an `items` array; the result has one
    row per item, like the batch dump reader. A corrupt file fails the query.
    """
    file_schema = T.StructType([T.StructField("items", T.ArrayType(RECORD_SCHEMA))])
    reader = (
        spark.readStream.schema(file_schema)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("pathGlobFilter", "*.json.gz")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.json(root).select(F.col("_metadata.file_name").alias("shard"), "items")
    items = files.select("shard", F.posexplode("items").alias("item", "rec"))
    renamed = standardize_type(RECORD_SCHEMA)
    return items.select(
        "shard",
        F.col("item").cast("int").alias("item"),
        *[
            F.col("rec").getField(f.name).cast(r.dataType).alias(r.name)
            for f, r in zip(RECORD_SCHEMA.fields, renamed.fields)
        ],
    )
