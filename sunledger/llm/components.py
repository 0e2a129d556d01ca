"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.llm.storage import stored


def _state(edges: DataFrame) -> tuple:
    """Number of edges and an order-free digest of them, to see whether a round changed any."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def _to_smallest(edges: DataFrame, keep: str) -> DataFrame:
    """Tie neighbours of every node to the smallest of them and the node itself.

    ``edges`` are (node, other).  ``keep`` is the condition on the neighbours
    that are moved; the minimum is pre-aggregated before the shuffle and
    joined back, so a node with very many neighbours is never gathered.
    """
    smallest = edges.groupBy("node").agg(F.min("other").alias("m"))
    smallest = smallest.select("node", F.least("node", "m").alias("root"))
    return edges.join(smallest, "node").where(keep).select(F.col("other").alias("node"), "root")


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has two columns of the same orderable type, one row per link in
    any direction; repeated links and self-links are harmless, rows with NULL
    link nothing.  Returns (node, root) for the nodes that have a link to
    another node.  Rounds alternate between moving a node's larger and
    smaller neighbours to the smallest one until each component is a star.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    edges = stored(edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(), "links")
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.select("node", F.col("root").alias("other")).union(edges.select("root", "node"))
        moved = _to_smallest(both, "other > node").where("node != root").distinct()
        down = moved.select("node", F.col("root").alias("other"))
        stars = _to_smallest(down, "other != root").union(
            down.groupBy("node").agg(F.min("other").alias("root"))
        )
        edges = stored(stars.where("node != root").distinct(), "links")
    return edges
