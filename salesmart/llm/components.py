"""Connected components of a link table that never leaves the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import stored


def _directed(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _star(neighbours: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node, and the node, to their smallest member.

    The smallest neighbour is a pre-aggregated minimum that is joined back, so a
    hub with very many links is split over tasks like any skewed join key.
    """
    # The hub is read as an aggregate, which hides that rows are dealt by it
    # already: both join sides are dealt anew, and only then can Spark split one.
    least = neighbours.groupBy("a").agg(F.max("a").alias("hub"), F.min("b").alias("m"))
    least = least.select("hub", F.least("hub", "m").alias("m"))
    joined = neighbours.join(least, neighbours["a"] == least["hub"])
    if larger_only:
        linked = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"),
                                                              F.col("m").alias("b"))
    else:
        linked = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select(F.col("hub").alias("a"), F.col("m").alias("b")))
    return linked.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)``: the smallest id reachable from each linked node.

    ``edges`` has long columns ``a`` and ``b``; order, repeats and self-links do
    not matter, and links with a null end are ignored. Nodes without a link to
    another node are not returned; an empty table gives an empty result.

    Large-star and small-star steps alternate: the first links a node's larger
    neighbours to its smallest one, the second does so for its smaller ones.
    The number of rounds grows with the logarithm of the largest component, and
    each round's links are written to the shared folder before the next.
    """
    current = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                  F.least("a", "b").alias("b")).distinct(), "links")
    mark = None
    while True:
        now = tuple(current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
                    .first())
        if now == mark or now[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        mark = now
        large = _star(_directed(current), larger_only=True)
        current = stored(_star(large, larger_only=False), "links")
