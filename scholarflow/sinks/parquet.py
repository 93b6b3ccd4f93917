"""Sized Parquet output: capped rows per file and per row group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Output sizing: rows per Parquet file and rows per row group.
ROWS_PER_FILE = 1_000_000
ROWS_PER_ROW_GROUP = 100_000


def write_sized_parquet(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
    rows_per_row_group: int = ROWS_PER_ROW_GROUP,
    spread_by: str | None = None,
) -> None:
    """Write Parquet with capped rows per file and per row group.

    With `partition_by`, rows are first clustered by that column (and by
    `spread_by` within it, when given) so each partition folder gets few files.
    Adaptive execution then joins small clusters and divides large ones, so a
    task sorts and writes a bounded share. Only the partitions present in `df`
    are replaced: rerunning after a stop rewrites the interrupted partitions and
    leaves the completed ones as they are.
    """
    if partition_by:
        keys = [partition_by] + ([spread_by] if spread_by else [])
        writer_df = df.hint("rebalance", *[F.col(key) for key in keys])
        if spread_by:
            writer_df = writer_df.drop(spread_by)
    else:
        writer_df = df
    writer = (
        writer_df.write.option("maxRecordsPerFile", rows_per_file)
        .option("parquet.block.row.count.limit", rows_per_row_group)
        .option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
    )
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
