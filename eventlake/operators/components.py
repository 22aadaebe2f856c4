"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.session import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for all nodes of the
    ``left``, ``right`` pairs but the roots themselves.

    Each round hooks every node's larger neighbours to its smallest neighbour, then its
    smaller neighbours likewise, which turns each component into a star after a number
    of rounds that grows with the logarithm of its size.  Minima are aggregated before
    the shuffle, so a node with very many neighbours costs no more than others.
    """
    low, high = F.least("left", "right"), F.greatest("left", "right")
    pairs = written(edges.where("left <> right")
                    .select(high.alias("node"), low.alias("root")).distinct(), "components")
    state = None
    while True:
        now = tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)")))
                    .first())
        if now == state or not now[0]:
            return pairs
        state = now
        both = pairs.union(pairs.select("root", "node")).toDF("node", "near")
        least = both.groupBy("node").agg(F.min("near").alias("low"))
        hooked = (both.where("near > node").join(least, "node")
                  .select(F.col("near").alias("node"), F.least("node", "low").alias("root")).distinct())
        hooked = written(hooked, "components")
        least = hooked.groupBy("node").agg(F.min("root").alias("low"))
        pairs = written(hooked.join(least, "node").where("root > low")
                        .select(F.col("root").alias("node"), F.col("low").alias("root"))
                        .union(least.select("node", "low")).distinct(), "components")
