"""Listings of file stores, such as the full-text PDF store.

Spark's `binaryFile` source lists files with their path, size and
modification time; file contents are read only when the `content` column is
selected, so a listing of a large store stays cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def list_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """`(path, modificationTime, length)` of every file under `root`, recursively.

    Zero-byte files may be omitted by the source, which the full-text jobs
    treat like missing files anyway.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root).select("path", "modificationTime", "length")
