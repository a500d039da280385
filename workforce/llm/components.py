"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from workforce.session import shared_root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every node that has a link.

    ``links`` has two bigint columns ``a`` and ``b``; direction, repeats and
    links of a node to itself do not matter. Returns ``node, component``.

    Each round hangs every node's larger neighbours onto its smallest one,
    then flattens the resulting trees, so the graph shrinks to stars in a
    logarithmic number of rounds. Neighbours are never collected: a node with
    millions of links only contributes to a minimum, combined before the
    shuffle. Rounds are cut by checkpoints in the session's shared folder.
    """
    shared_root(links.sparkSession)  # where checkpoints go
    stars = _once_each(links.select(F.col("a").cast("long"), F.col("b").cast("long"))).checkpoint()
    before = None
    while (now := _digest(stars)) != before:
        before = now
        stars = _once_each(_hang(_hang(stars, larger_only=True), larger_only=False)).checkpoint()
    # A star's links run from its members (a, the larger) to its centre (b).
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _once_each(links: DataFrame) -> DataFrame:
    return (links.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _hang(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the smallest among them and the node:
    the larger neighbours only, or the smaller ones and the node itself."""
    if larger_only:
        sides = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = sides.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        return sides.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    sides = _once_each(links)
    lowest = sides.groupBy("a").agg(F.min("b").alias("low"))
    return (sides.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(lowest.select("a", F.col("low").alias("b"))))
