"""Connected components of an undirected graph, as DataFrame joins and aggregates.

Alternates the *large-star* and *small-star* steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): each round is a
few aggregations and joins over the edge table, and the number of rounds grows
with the logarithm of the graph size rather than its diameter, so long chains
are followed to the end without one round per hop.  At the fixed point every
component is a star around its smallest node.

Each round's edge table is checkpointed into the shared checkpoint folder:
lineage stays short, and a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.session import checkpoint_root


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _normalise(pairs: DataFrame, x: str, y: str) -> DataFrame:
    return (
        pairs.where(F.col(x).isNotNull() & F.col(y).isNotNull() & (F.col(x) != F.col(y)))
        .select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node of u's neighbourhood."""
    und = _undirected(edges)
    mins = und.groupBy("u").agg(F.min("v").alias("mv"))
    out = und.join(mins, "u").where(F.col("v") > F.col("u")).select(
        F.col("v").alias("a"), F.least(F.col("u"), F.col("mv")).alias("b")
    )
    # repeated edges only repeat work in the small-star step, which removes them
    return out


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    und = _undirected(edges).where(F.col("v") < F.col("u"))
    mins = und.groupBy("u").agg(F.min("v").alias("m"))
    moved = und.join(mins, "u").select(F.col("v").alias("x"), F.col("m").alias("y"))
    own = mins.select(F.col("u").alias("x"), F.col("m").alias("y"))
    return _normalise(moved.unionByName(own), "x", "y")


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every component is a star around its smallest node: no node is
    both a centre and a leaf, and every leaf has exactly one centre.  That is the
    fixed point of the two steps; checked with one aggregation."""
    roles = edges.select(F.col("a").alias("n"), F.lit(1).alias("centre"), F.lit(0).alias("leaf")).unionByName(
        edges.select(F.col("b").alias("n"), F.lit(0).alias("centre"), F.lit(1).alias("leaf"))
    )
    bad = roles.groupBy("n").agg(F.sum("centre").alias("c"), F.sum("leaf").alias("l")).where(
        (F.col("l") > 1) | ((F.col("l") > 0) & (F.col("c") > 0))
    )
    return bad.limit(1).count() == 0


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)`` where ``component`` is the smallest node of the
    node's connected component.

    ``nodes``: column ``node``; ``edges``: columns ``src``, ``dst`` (undirected;
    self loops and repeats are ignored; edge endpoints missing from ``nodes``
    are added).
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    current = _normalise(edges, "src", "dst").checkpoint(eager=True)
    # every round brings nodes closer to the smallest of their component, so this ends
    while not _is_star_forest(current):
        current = _small_star(_large_star(current)).checkpoint(eager=True)
    # fixed point: stars around the smallest node, so each edge is (root, member)
    parent = current.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("component"))
    all_nodes = nodes.select("node").unionByName(current.select(F.col("a").alias("node"))).unionByName(
        current.select(F.col("b").alias("node"))
    ).distinct()
    return all_nodes.join(parent, "node", "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component")
    )
