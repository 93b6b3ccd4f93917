"""Keeping CPU-heavy stages spread over the cluster.

A scan of a few large files (or a small shuffle that adaptive execution
coalesces) can leave a stage with fewer tasks than there are cores. For
cheap expressions that is fine, but text encoding, block matrix products and
per-document array work cost far more per row than moving the row, so those
stages are given at least one task per core first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_if_narrow(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin `df` over `min_partitions` tasks (default: the cluster's
    default parallelism) when it has fewer; otherwise return it unchanged.

    An explicit partition count is kept as given by adaptive execution, so
    the CPU-heavy stage that follows runs with that many tasks. Streams are
    returned as they are: each micro-batch is planned on its own.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
