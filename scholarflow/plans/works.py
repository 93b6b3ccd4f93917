"""Works jobs: ingest, author tables, abstract cleaning and data hygiene."""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scholarflow.functions.text import clean_abstract
from scholarflow.operators import authors, hygiene
from scholarflow.operators.ingest import (
    attach_batches,
    batch_contents,
    batches_from_listing,
    shard_batches as assign_shard_batches,
)
from scholarflow.sinks.parquet import ROWS_PER_FILE, ROWS_PER_ROW_GROUP, write_sized_parquet
from scholarflow.operators.partitioning import spread_if_narrow
from scholarflow.operators.works import WORKS_COLUMNS, flatten_works
from scholarflow.sinks.storage import materialize, stable_state_dir
from scholarflow.sources.dumps import read_dump_items, read_item_table
from scholarflow.sources.files import list_files
from scholarflow.sources.tables import read_works, table_path

BATCH_COLUMN = "batch"
# What each batch of the table, and each batch folder, was written from; Spark's
# readers pass over such names.
_CONTENTS = "_batches"
_WRITTEN = "_written"

# Batches written by one job: at most 5,000 dump files.
BATCHES_PER_COMMIT = 25

WIDE_AUTHOR_COLUMNS = tuple(
    [f"given_{i}" for i in range(1, 5)] + [f"family_{i}" for i in range(1, 5)] + [f"affiliation_{i}" for i in range(1, 5)]
)


def completed_batches(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """`(batch, content)` of the batches that make up the works table under
    `out_dir`, or None if nothing was written."""
    return _record(spark, f"{out_dir}/{_CONTENTS}", "batch string, content string")


def works_version(spark: SparkSession, out_dir: str) -> str:
    """Changes whenever the works table under `out_dir` is made from other records."""
    batch = F.xxhash64(BATCH_COLUMN, "content").cast("decimal(20,0)")
    return str(completed_batches(spark, out_dir).agg(F.sum(batch)).first()[0])


def written_batches(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """`(batch, content)` of every batch folder under `out_dir` as last written,
    by runs that finished or not; None if there is none."""
    written = _record(spark, f"{out_dir}/{_WRITTEN}", "batch string, content string, at bigint")
    if written is None:
        return None
    return written.groupBy(BATCH_COLUMN).agg(F.max_by("content", "at").alias("content"))


def _record(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def read_ingested(spark: SparkSession, out_dir: str, schema: StructType | None = None) -> DataFrame:
    """The works table under `out_dir`: rows of its current batches. Folders of
    batches that were since divided otherwise are not read."""
    reader = spark.read.option("basePath", out_dir)
    works = (reader.schema(schema) if schema else reader).parquet(out_dir)
    current = completed_batches(spark, out_dir)
    works = works.withColumn(BATCH_COLUMN, F.col(BATCH_COLUMN).cast("string"))
    return works.join(current, BATCH_COLUMN, "left_semi").drop(BATCH_COLUMN)


def ingest(
    spark: SparkSession,
    items: DataFrame,
    out_dir: str,
    wide_authors: bool = False,
    per_batch: int | None = None,
    rows_per_file: int = ROWS_PER_FILE,
    rows_per_row_group: int = ROWS_PER_ROW_GROUP,
    batches: DataFrame | None = None,
    batches_per_commit: int = BATCHES_PER_COMMIT,
) -> DataFrame:
    """Write dump items as the flat works table under `out_dir`; return it.

    Output folders are `batch=<first>_<last>` per group of dump files, files
    hold at most one million rows in row groups of 100,000. Batches already
    written from the same dump files by an earlier run are skipped; batches
    with new or changed files are written again. Every `batches_per_commit`
    batches are written and recorded together, so a run that stops keeps all
    but the last of these groups. With `wide_authors`, rows without an author
    list are dropped, authors are cut to four and twelve author columns are added.
    """
    if batches is None:
        batches = assign_shard_batches(items, per_batch, versions=True)
    batches = materialize(batches, "batches")
    contents = batch_contents(batches)
    written = written_batches(spark, out_dir)
    stale = contents if written is None else contents.join(written, [BATCH_COLUMN, "content"], "left_anti")

    def shaped(rows: DataFrame) -> DataFrame:
        works = flatten_works(rows)
        return authors.widen_authors(works) if wide_authors else works

    columns = [c for c in WORKS_COLUMNS if c in flatten_works(items).columns]
    if wide_authors:
        columns += list(WIDE_AUTHOR_COLUMNS)
    schema = shaped(items).select(*columns).schema.add(BATCH_COLUMN, "string")
    # One row for each million rows of works.
    pending = stale.orderBy(BATCH_COLUMN).collect()
    for start in range(0, len(pending), batches_per_commit):
        group = pending[start : start + batches_per_commit]
        members = batches.filter(F.col(BATCH_COLUMN).isin([row.batch for row in group]))
        # The names let the scan pass over all other dump files.
        names = [row.shard for row in members.select("shard").collect()]
        named = F.col("shard").isin([name for name in names if name is not None])
        chosen = named | F.col("shard").isNull() if None in names else named
        rows = attach_batches(items.filter(chosen), members, rows_per_slot=rows_per_row_group)
        write_sized_parquet(
            shaped(rows).select(*columns, BATCH_COLUMN, "file_slot"),
            out_dir,
            partition_by=BATCH_COLUMN,
            rows_per_file=rows_per_file,
            rows_per_row_group=rows_per_row_group,
            spread_by="file_slot",
        )
        log = spark.createDataFrame([(*row, time.time_ns()) for row in group], "batch string, content string, at bigint")
        log.coalesce(1).write.mode("append").parquet(f"{out_dir}/{_WRITTEN}")
    contents.write.mode("overwrite").parquet(f"{out_dir}/{_CONTENTS}")
    return read_ingested(spark, out_dir, schema).select(*columns)


def ingest_dumps(
    spark: SparkSession,
    dump_root: str,
    out_dir: str,
    wide_authors: bool = False,
    per_batch: int | None = None,
) -> DataFrame:
    """Ingest every `*.json.gz` dump file under `dump_root` into `out_dir`.

    The batch map comes from the file listing (names, sizes and times), so the
    compressed JSON is parsed once, by the write itself.
    """
    listing = list_files(spark, dump_root, glob="*.json.gz")
    return ingest(
        spark,
        read_dump_items(spark, dump_root),
        out_dir,
        wide_authors=wide_authors,
        batches=batches_from_listing(listing, per_batch),
    )


def ingest_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the raw dump items of `tables_dir` into the flat works table."""
    items_path = table_path(tables_dir, "works_raw")
    out_dir = stable_state_dir(spark, "ingest_works", items_path) + "/works"
    return ingest(spark, read_item_table(spark, items_path), out_dir)


def wide_works_dir(spark: SparkSession, tables_dir: str) -> str:
    """The works folder that `ingest_works_wide_authors` writes."""
    return stable_state_dir(spark, "ingest_works_wide", table_path(tables_dir, "works_raw")) + "/works"


def ingest_works_wide_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest with four author slots flattened into columns."""
    items = read_item_table(spark, table_path(tables_dir, "works_raw"))
    return ingest(spark, items, wide_works_dir(spark, tables_dir), wide_authors=True)


def shard_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dump file with its number, record count and output batch."""
    return assign_shard_batches(read_works(spark, tables_dir))


def dedupe_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current record per DOI, keeping the latest registration."""
    return hygiene.dedupe_works(read_works(spark, tables_dir))


def doi_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DOIs stored in several spellings differing in case or padding."""
    return hygiene.doi_case_variants(read_works(spark, tables_dir))


def paper_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct DOIs whose short paper ids coincide."""
    return hygiene.paper_id_collisions(read_works(spark, tables_dir))


def author_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per work row and author position."""
    return authors.author_rows(read_works(spark, tables_dir))


def author_affiliations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per named affiliation of every author."""
    return authors.author_affiliations(read_works(spark, tables_dir))


def clean_abstracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored abstract as plain text."""
    works = read_works(spark, tables_dir)
    # Four regex passes over every abstract: spread over the cores first
    # when the scan offers fewer tasks.
    rows = spread_if_narrow(works.filter(F.col("abstract").isNotNull()).select("shard", "item", "doi", "abstract"))
    return rows.select("shard", "item", "doi", clean_abstract("abstract").alias("abstract"))
