"""Helpers the training-data operators share."""

from __future__ import annotations

import atexit
from collections.abc import Iterator
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarflow.sinks.storage import fresh_dir


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the whole text; a null text counts as empty.

    Operators start from these two columns, so other columns of the input
    can't clash with the ones they add.
    """
    return docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )


_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def saved(df: DataFrame, job: str, instead_of: tuple[DataFrame, ...] = ()) -> DataFrame:
    """Write `df` once to the shared checkpoint folder and read it back.

    For results that several later steps read: the files survive lost
    executors, and are removed when the program ends. Shuffle files that only
    led to the result are of no more use, so Spark's cleaner is set off.
    Tables in `instead_of`, saved earlier and not read again, are removed.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, job)
    df.write.option("compression", "zstd").parquet(path)
    atexit.register(_remove, spark, path)
    spark._jvm.System.gc()
    for earlier in instead_of:
        _remove(spark, _folders.pop(earlier))
    result = spark.read.schema(df.schema).parquet(path)
    _folders[result] = path
    return result


def _remove(spark, path: str) -> None:
    """Delete a folder that `saved` wrote; a session that has ended leaves it."""
    if spark.sparkContext._jsc is None:
        return
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(target, True)


def in_groups(texts: list[str], chars: int = 4 << 20) -> Iterator[list[str]]:
    """The texts in order, in groups of about `chars` characters, so that what
    a task holds for each word of a group stays bounded."""
    group, held = [], 0
    for text in texts:
        group.append(text)
        held += len(text)
        if held >= chars:
            yield group
            group, held = [], 0
    if group:
        yield group


def batch_of(schema: pa.Schema, columns: list[list]) -> pa.RecordBatch:
    """An Arrow batch from one list of values for each column."""
    return pa.record_batch(
        [pa.array(values, type=field.type) for values, field in zip(columns, schema)], schema=schema
    )
