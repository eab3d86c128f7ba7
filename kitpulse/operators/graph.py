"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitpulse.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of every node that has an edge.

    ``edges`` has two columns of one orderable type, read as undirected links;
    rows with a null end and self-links add nothing. Returns ``node`` and
    ``component``, one row per node.

    Alternates two star steps: first every node links its larger neighbours to
    its smallest one, then it links its smaller neighbours and itself to the
    smallest. The edges shrink to one star per component in a number of rounds
    that grows with the logarithm of the longest chain. Each step takes a
    minimum per node (summed before the shuffle) and joins it back, so a hub
    with many links is never gathered in one place. The loop ends when a round
    leaves the edges as they were.
    """
    checkpoint_root(edges.sparkSession)
    ends = edges.toDF("a", "b").where("a <> b")
    stars = ends.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    before = None
    while (now := _fingerprint(stars)) != before:
        before = now
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = large.checkpoint()
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(smallest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = small.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct().checkpoint()
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and an order-free hash sum, equal when two edge sets are equal."""
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)
