"""Reference-manager CSV exports: paper lists with an id and an abstract column.

Every field is read as text (no type inference, so '2019.0' and 'n.d.' stay
as written). Quoted fields may hold commas, doubled quotes and line breaks.
Only an empty field is null; markers such as 'NA' stay text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_csv_export(spark: SparkSession, path: str, null_value: str = "") -> DataFrame:
    """Read an exported paper list with its header row, all columns as strings."""
    return (
        spark.read.option("header", "true")
        .option("multiLine", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", "false")
        .option("nullValue", null_value)
        .option("mode", "FAILFAST")
        .csv(path)
    )
