"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.session import discard, materialize


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    """``node, low``: the least of each node and its neighbours; added up before the shuffle."""
    return edges.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` of every node in ``edges`` (columns ``a``, ``b``); a component's name is its least node.

    Distributed union-find: in turns, every node passes its least neighbour to its larger
    neighbours, then to its smaller ones, until the edges are stars.  The number of edges
    never grows, and turns grow with the logarithm of a component's size.  Each turn is
    written to the shared folder, so a lost executor repeats one turn at most.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    links, before = materialize(links, "components"), None
    while (now := _checksum(links)) != before:
        before = now
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            links.select(F.col("low").alias("node"), F.col("high").alias("other")))
        large = (
            both.join(_lowest_neighbours(both), "node").where("other > node")
            .select(F.col("other").alias("node"), F.col("low").alias("other"))
        ).where("node != other").distinct()
        small = large.join(_lowest_neighbours(large), "node")
        before_turn, links = links, materialize(
            small.select(F.explode(F.array(F.struct(F.col("other").alias("high"), "low"), F.struct(F.col("node").alias("high"), "low"))).alias("edge"))
            .select("edge.*").where("high != low").distinct(),
            "components")
        discard(before_turn)
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
