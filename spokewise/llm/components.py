"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm.common import stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node: (a, b) pairs to (node, component).

    Alternates two steps until nothing changes: every node links its larger
    neighbours to the smallest one it sees, then its smaller neighbours. Both
    keep the graph connected and turn each component into a star around its
    smallest node, in a number of rounds that grows with the logarithm of the
    longest chain. Each round is written to shared storage. Nodes without
    links don't appear; an empty table gives an empty one.
    """
    name = "component-links"
    pairs = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = stored(pairs.distinct(), name)
    state = _state(pairs)
    while state[0]:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        outward = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = outward.groupBy("a").agg(F.min("b").alias("m"))
        inward = outward.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b")
        pairs = stored(inward.union(least.select("a", F.col("m").alias("b"))).distinct(), name)
        before, state = state, _state(pairs)
        if before == state:
            break
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        pairs.select("b", "b").distinct()
    )
