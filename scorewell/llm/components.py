"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewell import session


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id reachable from every id that has an edge.

    `edges` has the id columns a and b; direction, repeats and loops do not matter. Returns
    node and component. Alternates two steps until nothing changes: every node hands its
    lowest neighbour to its larger neighbours, then to its smaller ones. Each step shuffles
    pairs of ids only, and the number of rounds grows with the logarithm of the component
    size. Every round is checkpointed, so a lost executor costs one round at most.
    """
    session.checkpoint_root(edges.sparkSession)
    pairs = (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    state = _state(pairs)
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = (
            both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        )
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        moved = larger.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = moved.unionByName(lowest.withColumnRenamed("low", "b")).distinct().checkpoint()
        before, state = state, _state(pairs)
        if state == before:
            break
    tops = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(tops)


def _state(pairs: DataFrame) -> tuple:
    """Count and order-free hash of the pairs; equal only if the pairs are."""
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(pairs.agg(F.count(F.lit(1)), digest).first())
