"""Ordering and combining result tables.

Sorts put nulls last in either direction (Spark's ascending default puts
them first) and break ties with further columns so results are
reproducible. A top-k is planned as a take-ordered scan: each task keeps its
own k best rows and only those are merged, instead of sorting everything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def order_columns(column: str, descending: bool = False, tiebreak: Sequence[str] = ()) -> list[Column]:
    first = F.desc_nulls_last(column) if descending else F.asc_nulls_last(column)
    return [first, *[F.asc_nulls_last(c) for c in tiebreak]]


def sort_results(df: DataFrame, column: str, descending: bool = False, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Total sort on one column, nulls last, ties broken by `tiebreak` columns."""
    return df.orderBy(*order_columns(column, descending, tiebreak))


def top_k(df: DataFrame, k: int, column: str, descending: bool = True, tiebreak: Sequence[str] = ()) -> DataFrame:
    """The first k rows of that order, as a take-ordered plan."""
    return df.orderBy(*order_columns(column, descending, tiebreak)).limit(k)


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Append tables by column name; a column missing from one is null there; repeats stay."""
    if not frames:
        raise ValueError("nothing to append")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out
