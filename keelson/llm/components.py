"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.shared import stored


def _lowest(edges: DataFrame) -> DataFrame:
    """Every (node, other) with the smallest other of its node."""
    return edges.join(edges.groupBy("node").agg(F.min("other").alias("low")), "node")


def connected(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``root`` (its component's smallest node) for every node that has an edge.

    Edges are turned into stars step by step: first each node hands its larger neighbours to
    the smallest one, then its smaller neighbours. The number of rounds grows with the
    logarithm of the component size. Each round is stored, so a lost executor repeats at most
    one, and the joins bring a hub's edges together with a single row, which Spark can split.
    Self-loops, repeated and reversed edges are allowed; edges with a null end are ignored.
    """
    low, high = F.least(a, b), F.greatest(a, b)
    pairs = edges.where(F.col(a) != F.col(b))
    links = stored(pairs.select(high.alias("node"), low.alias("other")).distinct(), "components")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return _with_roots(links)
        before = state
        both = links.union(links.select("other", "node"))
        large = _lowest(both).where(F.col("other") > F.col("node"))
        large = large.select(F.col("other").alias("node"), F.least("low", "node").alias("other")).distinct()
        small = _lowest(large)
        small = small.select(F.explode(F.array("node", "other")).alias("node"), F.col("low").alias("other"))
        links = stored(small.where(F.col("node") != F.col("other")).distinct(), "components")


def _with_roots(stars: DataFrame) -> DataFrame:
    roots = stars.select("other").distinct()
    return stars.select("node", F.col("other").alias("root")).union(roots.select("other", "other"))
