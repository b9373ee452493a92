"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelens.session import stored


def _linked_to_least(pairs: DataFrame) -> DataFrame:
    """For pairs (u, v), each v with the least of u's neighbours and u itself as ``least``."""
    least = pairs.groupBy("u").agg(F.min("v").alias("least"))
    return pairs.join(least.withColumn("least", F.least("u", "least")), "u")


def _star_round(edges: DataFrame) -> DataFrame:
    """One step that links larger neighbours, then smaller ones, to the least node around.

    Components stay as they are, while the distance to their least node shrinks by a constant
    factor, so a long chain needs a number of steps that grows with the logarithm of its length.
    """
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
    larger = _linked_to_least(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
    near = _linked_to_least(larger)
    smaller = near.select(F.col("v").alias("a"), F.col("least").alias("b")).union(near.select("u", "least"))
    return smaller.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Every node of ``edges`` (columns a and b, of one orderable type) with its component's least node.

    Returns (node, component).  Self-links give a component of one node; links with a null end are
    left out.  Runs until no link changes; hot nodes are joined to one row each, which adaptive
    execution can split.
    """
    edges = edges.select("a", "b").where("a is not null and b is not null")
    alone = edges.where("a = b").select("a", "b")
    links = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("bit_xor(xxhash64(b, a, 1))")).first()
        if now == seen or now[0] == 0:
            break
        seen = now
        links = stored(_star_round(links), "links")
    members = links.union(links.select("b", "b")).union(alone)
    return members.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
