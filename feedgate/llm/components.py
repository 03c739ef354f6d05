"""Connected components of a graph that is too large for one machine.

Every round points each node's neighbours at the smallest node around them, first
outwards, then inwards, until the edges form stars around the smallest node of
each component.  Rounds grow with the logarithm of a component's size.  A node
with very many neighbours only passes through joins and sums, which adaptive
execution splits; no list of neighbours is ever gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.llm.tables import stored

MAX_ROUNDS = 60


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all nodes of ``edges``
    (``a``, ``b``); edges with a null end or two equal ends are ignored."""
    now = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), "edges")
    last = None
    for _ in range(MAX_ROUNDS):
        state = tuple(now.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first())
        if state in (last, (0, None)):
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct())
        last = state
        both = now.union(now.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        outward = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = outward.groupBy("a").agg(F.min("b").alias("low"))
        inward = outward.join(lowest, "a")
        now = stored(inward.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                     .union(lowest).distinct(), "edges")
    raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
