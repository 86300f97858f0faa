"""Connected components of a graph that is given as an edge table.

Alternates two steps until nothing changes: every node's larger neighbours are
linked to the smallest node it knows, then every node's smaller neighbours are.
Each step is an aggregation that is combined before the shuffle and a join that
adaptive execution can split, so a node with very many neighbours does not land
in one task. Chains shrink exponentially, so a few rounds suffice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import stored


def _to_smallest(edges: DataFrame) -> DataFrame:
    """For edges ``(a, b)``: each ``a`` with the smallest of itself and its ``b``s, as ``low``."""
    return edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the undirected graph with edges ``(a, b)``.

    Returns ``(node, component)`` for every node with an edge to another node,
    where ``component`` is the smallest node that can be reached. Edges with a
    null end, loops and repeated edges have no effect."""
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), F.expr("a = b").alias("loop"))
    links = links.where("loop = false").select("a", "b").distinct()
    seen = None
    while True:
        links = stored(links, "components")
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or state[0] == 0:
            found = links.union(links.select("b", "b").distinct())
            return found.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        both = links.union(links.select("b", "a"))
        large = both.join(_to_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = _to_smallest(large)
        small = large.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = small.union(low.select("a", F.col("low").alias("b"))).distinct()
