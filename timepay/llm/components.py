"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepay.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) can reach: rows (node, component).

    Two steps alternate until nothing changes.  The first hangs each node's larger neighbours below its
    smallest neighbour, the second does so with its smaller neighbours.  The number of rounds grows with
    the logarithm of the longest path, and no node's neighbours are gathered in one place.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct(), "edges")
    before = None
    while (now := _digest(edges)) != before:
        before = now
        both = edges.union(edges.select("component", "node"))
        smallest = both.groupBy("node").agg(F.min("component").alias("low")).select("node", F.least("node", "low").alias("low"))
        far = both.join(smallest, "node").where("component > node").select(F.col("component").alias("node"), F.col("low").alias("component"))
        far = far.distinct()
        smallest = far.groupBy("node").agg(F.min("component").alias("low"))
        near = far.join(smallest, "node").where("component <> low").select(F.col("component").alias("node"), F.col("low").alias("component"))
        edges = stored(near.union(smallest).distinct(), "edges")
    return edges


def _digest(edges: DataFrame) -> tuple[int, int]:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(20,0)"))).first())
