"""Named tables: where one stage's result is kept for the next to read by name."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scholarflow.sinks.storage import fresh_dir, remove_at_exit

# Folders of the table versions that this run has written, by table name.
_versions: dict[str, str] = {}

_PLAIN_NAME = re.compile(r"[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?")


def table_identifier(name: str) -> str:
    """The catalog's name for a table called `name`.

    Plain names, with a schema before a dot or not, stay as given. Catalogs
    take only letters, digits and underscores, so any other character becomes
    an underscore, and a short hash of the name keeps such tables apart:
    'heat waves' is stored as heat_waves_ and six hexadecimal digits.
    """
    if _PLAIN_NAME.fullmatch(name):
        return name
    written = re.sub(r"\W", "_", name, flags=re.ASCII)
    if written != name:
        written += "_" + hashlib.sha256(name.encode()).hexdigest()[:6]
    return quote_identifier(written)


def quote_identifier(name: str) -> str:
    """Back-quote a table name so any characters in it stay part of the name."""
    return "`" + name.replace("`", "``") + "`"


def replace_table(df: DataFrame, name: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Store `df` as the catalog table `name`, replacing an earlier one.

    Returns the stored table, so later steps read what was written rather
    than recomputing it. `properties` are recorded as table properties (for
    example the encoder that produced a vectors table).

    Every version gets a folder of its own in the warehouse, and the table is
    pointed at it once it is complete. So a result may read the table it
    replaces, an interrupted write leaves the earlier version in place, and a
    session with a new catalog can store the table again. DataFrames that read a
    replaced version keep working: a version that this run wrote is removed when
    the program ends, those of earlier runs stay.
    """
    spark = df.sparkSession
    folder = re.sub(r"\W+", "_", name)
    path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_versions/{folder}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    table = register_table(spark, name, path, schema=df.schema, properties=properties)
    if name in _versions:
        remove_at_exit(spark, _versions[name])
    _versions[name] = path
    return table


def replace_tables(
    rows: DataFrame,
    key: str,
    names: Iterable[str],
    table_name: Callable[[str], str] = str,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Store the rows of each value of `key` as a table of their own, in one write.

    The rows are written once, partitioned by `key`, to shared storage. Each table
    is then registered over its own partition folder (a catalog operation, no
    second copy of the rows), under `table_name(value)`. A value of `names`
    without rows gets an empty table. Returns all stored rows.
    """
    spark = rows.sparkSession
    path = fresh_dir(spark, "corpora")
    rows.write.partitionBy(key).parquet(path)
    # Declared, as names like 007 would be read as numbers, and no files as no table.
    stored = spark.read.schema(rows.schema).parquet(path)
    # One row per table: where its files landed (file names only, no data read).
    folder = F.regexp_replace(F.col("_metadata.file_path"), "/[^/]*$", "").alias("folder")
    folders = {row[0]: row.folder for row in stored.select(key, folder).distinct().collect()}
    empty = stored.drop(key).limit(0)
    for name in names:
        if name in folders:
            register_table(spark, table_name(name), folders[name], schema=empty.schema, properties=properties)
        else:
            replace_table(empty, table_name(name), properties=properties)
    return stored.select(*rows.columns)


def register_table(
    spark,
    name: str,
    path: str,
    source: str = "parquet",
    schema: StructType | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Point the catalog table `name` at existing files, replacing an earlier table.

    No rows are copied; dropping the table later leaves the files in place.
    With `schema` given, no file is opened to infer it. A table of the same columns
    and properties moves to the new files in one step, so readers always find one;
    any other table is dropped first.
    """
    ident = table_identifier(name)
    schema = schema or spark.read.format(source).load(path).schema
    if spark.catalog.tableExists(ident):
        if _same_table(spark, name, schema, properties or {}):
            spark.sql(f"ALTER TABLE {ident} SET LOCATION '{_sql_string(path)}'")
            return spark.table(ident)
        spark.sql(f"DROP TABLE {ident}")
    stated = f" TBLPROPERTIES ({_pairs(properties)})" if properties else ""
    spark.sql(f"CREATE TABLE {ident} ({schema.toDDL()}) USING {source} LOCATION '{_sql_string(path)}'{stated}")
    return spark.table(ident)


def _same_table(spark, name: str, schema: StructType, properties: dict[str, str]) -> bool:
    stored = spark.table(table_identifier(name)).schema
    kept = {k: v for k, v in table_properties(spark, name).items() if k != "transient_lastDdlTime"}
    return [(f.name, f.dataType) for f in stored] == [(f.name, f.dataType) for f in schema] and kept == properties


def _pairs(properties: dict[str, str]) -> str:
    return ", ".join(f"'{_sql_string(k)}' = '{_sql_string(v)}'" for k, v in sorted(properties.items()))


def table_properties(spark, name: str) -> dict[str, str]:
    rows = spark.sql(f"SHOW TBLPROPERTIES {table_identifier(name)}").collect()
    return {r[0]: r[1] for r in rows}


def _sql_string(value: str) -> str:
    return str(value).replace("\\", "\\\\").replace("'", "\\'")
