"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.session import ensure_checkpoint_dir


def _nearest(edges: DataFrame) -> DataFrame:
    """The smallest neighbour of each node, computed once, so that a node with many edges can be split in joins."""
    return edges.groupBy("a").agg(F.min("b").alias("least")).checkpoint()


def _stars(edges: DataFrame) -> DataFrame:
    """Tie neighbours to smaller ones: first all larger neighbours of each node, then all smaller ones."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    larger = (
        both.join(_nearest(both), "a")
        .where(F.col("b") > F.col("a"))
        .select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        .distinct()
        .checkpoint()
    )
    return (
        larger.join(_nearest(larger), "a")
        .select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
        .checkpoint()
    )


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node with an edge.

    ``edges`` has two columns of one orderable type. Each round at least halves the longest chain in
    practice; rounds end when every node is tied to its component's smallest one.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = edges.columns
    ties = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct().checkpoint()
    state = None
    while True:
        now = ties.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state, ties = now, _stars(ties)
    return ties.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        ties.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
