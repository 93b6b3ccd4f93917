"""Connected components of a graph held as a table of links.

Alternating star steps: each node hooks its larger neighbours, then itself
and its smaller ones, to the smallest neighbour it knows. The number of rounds grows
with the logarithm of the longest chain, the links never outnumber the first
ones, and each round is a grouped minimum and a join, so a node with very many
links is combined before the shuffle and split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarflow.sinks.storage import materialize


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, component) for every node in `links` (columns a, b): component
    is the smallest node reachable from it. Loops and repeats are ignored."""
    links = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "components",
    )
    state = _state(links)
    while state[0]:
        links = materialize(_small_star(_large_star(links)), "components")
        after = _state(links)
        if after == state:
            break
        state = after
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _large_star(links: DataFrame) -> DataFrame:
    """Hook the larger neighbours of each node to its smallest neighbour."""
    both = links.union(links.select("b", "a")).toDF("u", "v")
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Hook each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    smaller = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return smaller.union(least.select("a", F.col("m").alias("b"))).distinct()


def _state(links: DataFrame) -> tuple:
    """Row count and an order-free sum of row hashes: equal when no link moved."""
    row = links.agg(
        F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))
    ).first()
    return row[0], row[1]
