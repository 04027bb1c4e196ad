"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _towards_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours to the least node of each neighbourhood.

    With ``larger_only`` each node hands on its larger neighbours, otherwise itself and its
    smaller ones. ``edges`` has ``node`` above ``other``.
    """
    both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    around = both if larger_only else edges
    least = around.groupBy("node").agg(F.min("other").alias("least"))
    least = least.withColumn("least", F.least("least", "node"))
    if larger_only:
        moved = both.filter("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    else:
        moved = edges.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other")).unionByName(
            least.select("node", F.col("least").alias("other")))
    return moved.filter("node > other").distinct()


def least_connected(links: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(node, component): the least node reachable from each node that has a larger or smaller one.

    ``links`` has the columns ``a`` and ``b``. A component's least node itself has no row.
    Each round turns neighbourhoods into stars around their least node, so the number of
    rounds follows the logarithm of the longest chain, and no node's neighbours are gathered
    in one place. ``store`` writes each round's table and reads it back.
    """
    edges = store(links.filter("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct())
    state = None
    while True:
        sums = F.sum(F.xxhash64("node", "other").cast("decimal(20,0)"))
        now = edges.agg(F.count("*"), sums).first()
        if now == state or not now[0]:
            return edges.select("node", F.col("other").alias("component"))
        state = now
        edges = store(_towards_least(_towards_least(edges, True), False))
