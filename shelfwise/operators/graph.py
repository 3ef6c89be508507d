"""Connected components of an undirected graph as iterated Spark joins.

The alternating star method: a "large star" step links every neighbour of a
node that is larger than the node to the smallest node around it, a "small
star" step does the same with the smaller neighbours.  The edge set turns into
stars whose centres are the smallest nodes of their components.  The number of
rounds grows with the logarithm of the longest chain, whatever the order of
its nodes, so the loop needs no limit; it ends when a round changes nothing.

The edges are checkpointed to the session's shared checkpoint folder after
every round, which keeps plans small and lets a lost executor recompute only
the last round.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def star_edges(memberships: DataFrame, node: str, key: str) -> DataFrame:
    """Edges linking every member of a key group to the group's smallest member.

    A group of m members gives m - 1 edges instead of m^2 pairs.
    """
    members = memberships.where(F.col(key).isNotNull()).select(F.col(node).alias("src"), F.col(key).alias("_key")).distinct()
    hubs = members.groupBy("_key").agg(F.min("src").alias("dst"))
    return members.join(hubs, "_key").where(F.col("src") != F.col("dst")).select("src", "dst")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    centres = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("centre"))
    linked = both.where(F.col("dst") > F.col("src")).join(centres, "src")
    return linked.select(F.col("dst").alias("src"), F.col("centre").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    centres = edges.groupBy("src").agg(F.min("dst").alias("centre"))
    linked = edges.join(centres, "src").where(F.col("dst") != F.col("centre"))
    neighbours = linked.select(F.col("dst").alias("src"), F.col("centre").alias("dst"))
    return neighbours.unionByName(centres.select("src", F.col("centre").alias("dst"))).distinct()


def connected_components(
    nodes: DataFrame, edges: DataFrame, on_round: Callable[[int], None] | None = None
) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` (either
    direction, repeats and self-links allowed).  Returns ``node`` and
    ``component``.  ``on_round`` is called with the number of each round.
    """
    checkpoint_dir(nodes.sparkSession)
    stars = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
        .checkpoint()
    )
    # Equal sets of edges have equal counts and sums of hashes.
    digest = [F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))]
    before, rounds = stars.agg(*digest).first(), 0
    while before[0]:
        stars = _small_star(_large_star(stars)).checkpoint()
        after, rounds = stars.agg(*digest).first(), rounds + 1
        if on_round:
            on_round(rounds)
        if after == before:
            break
        before = after
    labels = nodes.select("node").distinct().join(stars.withColumnRenamed("src", "node"), "node", "left")
    return labels.select("node", F.coalesce("dst", "node").alias("component"))
