"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Maps every node of ``edges`` (``a``, ``b``: long) to its smallest reachable node.

    Alternates two rewiring steps until nothing changes: each node links its
    larger neighbours, then itself and its smaller neighbours, to the smallest
    node it sees.  The number of rounds grows with the logarithm of the longest
    path.  Per-node minima are pre-aggregated before they are shuffled, so a
    node with very many links is no special case.  Returns ``node``, ``root``;
    nodes without a link to another node have no row.
    """
    edges = stored(_proper(edges.select("a", "b")), "edges")
    before = None
    while (now := _digest(edges)) != before:
        before = now
        edges = stored(_link_smaller(_link_larger(edges)), "edges")
    # Every remaining edge joins a node to the root of its component.
    ends = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return ends.union(edges.select("b", "b").distinct())


def _proper(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _link_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return _proper(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _link_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _proper(moved.union(least.select("a", F.col("m").alias("b"))))
