"""Consecutive positions in a total order, computed without a single-task window.

A window with an ORDER BY but no PARTITION BY moves every row into one task.
Here rows are range-partitioned and sorted, each row gets its partition id
and index within the partition, the result is written once (so both passes
see the same rows), and the per-partition row counts (one row per partition)
are turned into offsets and broadcast back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarflow.sinks.storage import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def with_positions(df: DataFrame, order_by: list[str], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add `name`: the 0-based position of each row in the order `order_by`.

    Ties in `order_by` are ordered arbitrarily; pass a unique key last for a
    deterministic result.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_row_id", F.monotonically_increasing_id())
    )
    ordered = materialize(ordered, "positions")
    ordered = ordered.withColumn("_part", F.shiftright("_row_id", _LOCAL_BITS)).withColumn(
        "_local", F.col("_row_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, safe to order in one task and to broadcast.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, ["_offset"])
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_row_id", "_part", "_local", "_offset")
    )
