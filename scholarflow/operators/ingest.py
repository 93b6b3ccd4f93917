"""Ingest: dump items to sized Parquet files, grouped by batches of dump files.

Dump files are numbered. Output files are grouped so that each batch of
consecutive dump files (200 by default: one million rows per output file
divided by five thousand records per dump file) lands in its own folder named
`<first>_<last>` after its first and last file numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarflow.functions.records import shard_number
from scholarflow.operators.positions import with_positions
from scholarflow.sinks.parquet import ROWS_PER_FILE, ROWS_PER_ROW_GROUP

# Records a dump file is expected to hold, which with the rows per output
# file sets how many dump files go into one output batch.
RECORDS_PER_SHARD = 5_000


def shards_per_batch(rows_per_file: int = ROWS_PER_FILE, records_per_shard: int = RECORDS_PER_SHARD) -> int:
    """Dump files per output batch; at least one."""
    return max(1, rows_per_file // records_per_shard)


def shard_batches(items: DataFrame, per_batch: int | None = None, versions: bool = False) -> DataFrame:
    """Assign every dump file to its output batch.

    One row per distinct `shard`: its number (the integer before the first
    '.'), its record count, and `batch` = '<min>_<max>' of the group of
    `per_batch` consecutive files (by number) it falls in. Gaps in the
    numbering do not shrink a group; the last group may be smaller. A group
    without any number is labelled 'unnumbered_<its position>'. With
    `versions`, `version` is a hash of the file's records, which are all read.
    """
    counts = [F.count(F.lit(1)).alias("records")]
    if versions:
        # JSON tells nulls, empty lists and the fields of a value apart.
        record = F.xxhash64(F.to_json(F.struct(*[F.col(c) for c in items.columns])))
        counts.append(F.sum(record.cast("decimal(20,0)")).alias("version"))
    shards = items.groupBy("shard").agg(*counts)
    return assign_batches(shards, per_batch)


def batches_from_listing(listing: DataFrame, per_batch: int | None = None) -> DataFrame:
    """The batch map of dump files from a file listing `(path, modificationTime, length)`.

    Reads no records: each file counts as RECORDS_PER_SHARD records, scaled
    by its size relative to the average file, which is enough to decide how
    many output files its batch needs.
    """
    # Files of one name in several folders share a batch.
    sized = listing.groupBy(F.regexp_extract("path", r"([^/]*)\z", 1).alias("shard")).agg(
        F.sum("length").alias("_bytes"),
        F.sum(F.xxhash64("modificationTime", "length").cast("decimal(20,0)")).alias("version"),
    )
    # One number: the average file size.
    mean = sized.agg(F.avg("_bytes")).first()[0] or 1.0
    shards = sized.select(
        "shard",
        F.greatest(F.lit(1), F.round(F.lit(RECORDS_PER_SHARD) * F.col("_bytes") / F.lit(mean))).cast("bigint").alias("records"),
        "version",
    )
    return assign_batches(shards, per_batch)


def assign_batches(shards: DataFrame, per_batch: int | None = None) -> DataFrame:
    """Batches of `per_batch` consecutive dump files for `(shard, records)` rows."""
    per_batch = per_batch or shards_per_batch()
    shards = shards.withColumn("shard_number", shard_number("shard"))
    ranked = with_positions(shards, ["shard_number", "shard"], name="_pos")
    ranked = ranked.withColumn("_batch", F.floor(F.col("_pos") / per_batch))
    # Each batch window holds at most `per_batch` rows.
    group = Window.partitionBy("_batch")
    label = F.concat_ws(
        "_",
        F.min("shard_number").over(group).cast("string"),
        F.max("shard_number").over(group).cast("string"),
    )
    # An empty label would name no folder.
    unnumbered = F.concat(F.lit("unnumbered_"), F.col("_batch").cast("string"))
    label = F.when(F.max("shard_number").over(group).isNull(), unnumbered).otherwise(label)
    kept = [c for c in ("version",) if c in shards.columns]
    return ranked.select("shard", "shard_number", "records", *kept, label.alias("batch"))


def batch_contents(batches: DataFrame) -> DataFrame:
    """`(batch, content)`: content changes when a dump file joins or leaves the
    batch, or when the `version` of one changes."""
    file = F.xxhash64("shard", F.col("version").cast("string")).cast("decimal(20,0)")
    return batches.groupBy("batch").agg(F.sum(file).cast("string").alias("content"))


def attach_batches(items: DataFrame, batches: DataFrame, rows_per_slot: int = ROWS_PER_ROW_GROUP) -> DataFrame:
    """Add each item's `batch` and a `file_slot` within the batch.

    A slot holds about `rows_per_slot` records of its batch, one row group by
    default, so what one task writes doesn't grow with a dump file or batch. The
    slot is a hash of the item's position, so it is the same on every rerun.
    `batches` has one row for each dump file and is sent to every task.
    """
    per_batch = batches.groupBy("batch").agg(
        F.ceil(F.sum("records") / F.lit(rows_per_slot)).cast("int").alias("_slots")
    )
    mapping = batches.select(F.col("shard").alias("_shard"), "batch").join(per_batch, "batch")
    slot = F.pmod(F.xxhash64("shard", "item"), F.greatest(F.col("_slots"), F.lit(1))).cast("int")
    joined = items.join(F.broadcast(mapping), F.col("shard").eqNullSafe(F.col("_shard")), "left")
    return joined.withColumn("file_slot", slot).drop("_slots", "_shard")
