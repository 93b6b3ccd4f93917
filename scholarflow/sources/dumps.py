"""Raw bibliographic dump files: `<integer>.json.gz`, each one JSON object whose
`items` array holds the work records.

Files are read with one declared schema, so no pass is spent inferring types
and every run produces the same columns. A gzip file cannot be split, so each
file is one task; a corrupt or truncated file fails the run (FAILFAST) rather
than silently yielding no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scholarflow.operators.works import standardize_name

_DATE = T.StructType([T.StructField("date-parts", T.ArrayType(T.ArrayType(T.IntegerType())))])

# The record keys kept from a dump, with their types. Keys a record lacks
# read as null; keys not listed are dropped.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("DOI", T.StringType()),
        T.StructField("title", T.ArrayType(T.StringType())),
        T.StructField("URL", T.StringType()),
        T.StructField("published", _DATE),
        T.StructField(
            "created",
            T.StructType(
                [
                    T.StructField("date-parts", T.ArrayType(T.ArrayType(T.IntegerType()))),
                    T.StructField("date-time", T.StringType()),
                    T.StructField("timestamp", T.LongType()),
                ]
            ),
        ),
        T.StructField("publisher", T.StringType()),
        T.StructField("is-referenced-by-count", T.LongType()),
        T.StructField("container-title", T.ArrayType(T.StringType())),
        T.StructField("reference-count", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("volume", T.StringType()),
        T.StructField(
            "journal-issue",
            T.StructType(
                [
                    T.StructField("issue", T.StringType()),
                    T.StructField("published-print", _DATE),
                    T.StructField("published-online", _DATE),
                ]
            ),
        ),
        T.StructField("language", T.StringType()),
        T.StructField(
            "author",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("given", T.StringType()),
                        T.StructField("family", T.StringType()),
                        T.StructField(
                            "affiliation", T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))
                        ),
                    ]
                )
            ),
        ),
        T.StructField(
            "link",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("URL", T.StringType()),
                        T.StructField("content-type", T.StringType()),
                        T.StructField("content-version", T.StringType()),
                        T.StructField("intended-application", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField("abstract", T.StringType()),
    ]
)


def standardize_type(dtype: T.DataType) -> T.DataType:
    """The same type with every struct field name standardised, at any depth."""
    if isinstance(dtype, T.StructType):
        return T.StructType(
            [T.StructField(standardize_name(f.name), standardize_type(f.dataType), f.nullable) for f in dtype.fields]
        )
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(standardize_type(dtype.elementType), dtype.containsNull)
    return dtype


def read_dump_items(
    spark: SparkSession,
    root: str,
    record_schema: T.StructType = RECORD_SCHEMA,
    file_glob: str = "*.json.gz",
) -> DataFrame:
    """One row per record of every dump file under `root` (searched recursively).

    Columns: `shard` (the file name), `item` (position in the file), then the
    record keys with names standardised ('-' and '.' to '_', lower case) at
    every depth, so dumps read the same way as the works_raw table. Files not
    matching `file_glob` are ignored.
    """
    file_schema = T.StructType([T.StructField("items", T.ArrayType(record_schema))])
    files = (
        spark.read.schema(file_schema)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", file_glob)
        .json(root)
        .select(F.col("_metadata.file_name").alias("shard"), "items")
    )
    items = files.select("shard", F.posexplode("items").alias("item", "rec"))
    renamed = standardize_type(record_schema)
    return items.select(
        "shard",
        F.col("item").cast("int").alias("item"),
        *[
            F.col("rec").getField(f.name).cast(r.dataType).alias(r.name)
            for f, r in zip(record_schema.fields, renamed.fields)
        ],
    )


# Dump items as a table: their position in the dump, then the record keys
# with standardised names.
ITEM_SCHEMA = T.StructType(
    [T.StructField("shard", T.StringType()), T.StructField("item", T.IntegerType())]
    + standardize_type(RECORD_SCHEMA).fields
)


def read_item_table(spark: SparkSession, path: str, schema: T.StructType = ITEM_SCHEMA) -> DataFrame:
    """Dump items already stored as a table (one row per item), read with the
    declared item schema: keys a file lacks read as null, others are dropped."""
    return spark.read.schema(schema).parquet(path)
