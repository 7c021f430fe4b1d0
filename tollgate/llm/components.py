"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.workspace import materialize


def _fingerprint(edges: DataFrame) -> tuple:
    total = F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))
    return tuple(edges.agg(F.count("*"), total).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of the undirected ``edges(a, b)`` to the smallest node it reaches.

    Returns ``node, component``, one row per node.  Works on any orderable type.
    Self-loops name single nodes; edges with a null end are ignored.

    Each round hangs every node's larger neighbours, then its smaller ones, under
    the smallest neighbour it sees, until only stars around component minima
    remain: a logarithmic number of rounds.  Neighbourhoods are only ever reduced
    to their minimum (combined before the shuffle), so a hub is never gathered.
    """
    edges = edges.select(F.col(edges.columns[0]).alias("a"), F.col(edges.columns[1]).alias("b")).dropna()
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    links = materialize(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    seen = _fingerprint(links)
    while seen[0]:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        down = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(down, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = materialize(small.union(down).distinct(), "links")
        now = _fingerprint(links)
        if now == seen:
            break
        seen = now
    return nodes.join(links.select(F.col("a").alias("node"), F.col("b").alias("m")), "node", "left").select(
        "node", F.coalesce("m", "node").alias("component"))
