"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, rounds: int = 60) -> DataFrame:
    """The component of every linked node, named by its smallest node.

    ``links`` has two bigint columns, ``a`` and ``b``; direction, repeats and
    self-links don't matter. Returns ``node, component`` for every node with a
    link to another one; an empty table of links gives an empty result.

    Alternates large-star and small-star steps: each step hangs a node's
    neighbours onto the smallest node it knows, until only stars remain. That
    takes a number of rounds that grows with the logarithm of the nodes. A node
    with very many neighbours is only ever met by a minimum (combined before
    the shuffle) and by a join, which adaptive execution splits. Each round
    ends in a checkpoint, so a lost executor costs one round at most.
    """
    stars = _downward(links).checkpoint()
    before = _signature(stars)
    for _ in range(rounds):
        stars = _small_star(_large_star(stars)).checkpoint()
        after = _signature(stars)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"components did not settle within {rounds} rounds")
    members = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return members.unionByName(centres)


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node ``a`` to its smaller node ``b``."""
    return (
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node onto the node's smallest neighbour."""
    around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return (
        around.join(lowest, "a")
        .where(F.col("b") > F.col("a"))
        .select(F.col("b").alias("a"), F.col("low").alias("b"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours onto the smallest of them."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    return _downward(
        links.join(lowest, "a")
        .select(F.col("b").alias("a"), F.col("low").alias("b"))
        .unionByName(lowest.select("a", F.col("low").alias("b")))
    )


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
