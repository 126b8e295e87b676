"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import stored


def _is_star_forest(links: DataFrame) -> bool:
    """Whether each node has one smaller neighbour at most, and no node has neighbours on both sides."""
    nodes = links.select("a", F.lit(1).alias("below"), F.lit(0).alias("above")).unionAll(
        links.select("b", F.lit(0), F.lit(1))
    )
    sums = nodes.groupBy("a").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    return sums.where("below > 1 or (below > 0 and above > 0)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    `links` has a and b; direction and repetition don't matter. Returns node and
    component, without the components' smallest nodes themselves. Nodes are
    joined to ever smaller neighbours: in turn all larger neighbours, then all
    smaller ones, of each node are linked with its smallest one. The number of
    rounds grows with the logarithm of the number of nodes.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    edges = stored(ordered.distinct(), "links")
    while not _is_star_forest(edges):
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = stored(larger.distinct(), "links")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(smaller.unionAll(least).distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
