"""Reading Parquet folders whose files differ in columns or types.

Works written by different ingest runs (or by other tools) drift: a column can
be missing from some files, or stored as long in one file and double in
another. Columns are matched by name and a missing column reads as null.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC_RANK = {
    T.ByteType: 1,
    T.ShortType: 2,
    T.IntegerType: 3,
    T.LongType: 4,
    T.FloatType: 5,
    T.DoubleType: 6,
}


def read_parquet_by_name(spark: SparkSession, *paths: str) -> DataFrame:
    """Read Parquet files, merging their schemas by column name.

    Spark's schema merging handles added and missing columns. When two files
    disagree on a column's type (long against double, or an all-null column
    written as int against string), files are grouped by schema, each group is
    read on its own, cast to a common type and appended by name.
    """
    merged = _merged(spark, list(paths))
    return _read_by_schema_groups(spark, list(paths)) if merged is None else merged


def _merged(spark: SparkSession, paths: list[str]) -> DataFrame | None:
    """The files read with Spark's merged schema, or None if their types conflict."""
    try:
        return spark.read.option("mergeSchema", "true").parquet(*paths)
    except Exception as err:  # Spark raises different classes across versions
        if "merge" not in str(err).lower() and "incompatible" not in str(err).lower():
            raise
        return None


def _mergeable_groups(spark: SparkSession, files: list[str]) -> Iterator[tuple[T.StructType, list[str]]]:
    """Consecutive files whose schemas merge, with the merged schema.

    Spark reads the footers of each group in its tasks. Files that one run wrote
    lie together, so a folder is halved only around the places where types change.
    """
    # One file alone can't conflict: what is wrong with it is for the caller to see.
    merged = _merged(spark, files) if len(files) > 1 else spark.read.parquet(*files)
    if merged is not None:
        yield merged.schema, files
    else:
        middle = len(files) // 2
        yield from _mergeable_groups(spark, files[:middle])
        yield from _mergeable_groups(spark, files[middle:])


def _list_parquet_files(spark: SparkSession, paths: list[str]) -> list[str]:
    # A binaryFile scan that selects only `path` lists files without reading
    # their contents.
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(paths)
        .select("path")
    )
    return sorted(r.path for r in listing.toLocalIterator())


def _common_type(a: T.DataType, b: T.DataType) -> T.DataType:
    if a == b:
        return a
    if isinstance(a, T.NullType):
        return b
    if isinstance(b, T.NullType):
        return a
    ra, rb = _NUMERIC_RANK.get(type(a)), _NUMERIC_RANK.get(type(b))
    if ra and rb:
        return a if ra >= rb else b
    if isinstance(a, T.AtomicType) and isinstance(b, T.AtomicType):
        return T.StringType()
    raise TypeError(f"cannot reconcile column types {a.simpleString()} and {b.simpleString()}")


def _read_by_schema_groups(spark: SparkSession, paths: list[str]) -> DataFrame:
    files = _list_parquet_files(spark, paths)
    if not files:
        raise FileNotFoundError(f"no Parquet files under {paths}")
    groups: dict[str, list[str]] = {}
    schemas: dict[str, T.StructType] = {}
    for schema, group in _mergeable_groups(spark, files):
        key = schema.json()
        groups.setdefault(key, []).extend(group)
        schemas[key] = schema

    target: dict[str, T.DataType] = {}
    order: list[str] = []
    for schema in schemas.values():
        for field in schema.fields:
            if field.name not in target:
                order.append(field.name)
                target[field.name] = field.dataType
            else:
                target[field.name] = _common_type(target[field.name], field.dataType)

    # Values stored as all-null int columns are cast to the other files' type;
    # an integral year read as double keeps its value.
    result = None
    for key, group in groups.items():
        part = spark.read.schema(schemas[key]).parquet(*group)
        part = part.select(
            *[
                (F.col(name).cast(target[name]) if name in part.columns else F.lit(None).cast(target[name])).alias(name)
                for name in order
            ]
        )
        result = part if result is None else result.unionByName(part)
    return result
