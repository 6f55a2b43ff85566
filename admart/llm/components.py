"""Connected components of a graph whose links lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admart.llm.storage import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(id, component) for every end of a link; component is the smallest id reachable.

    ``links`` has two long columns ``a`` and ``b``. Each round lets every id
    follow the neighbour (or itself) that a fresh random order puts first, and
    replaces the links by links between the followed ids. That removes a large
    part of the ids whatever the graph's shape, so the rounds grow with the
    logarithm of the longest chain. Minima are aggregated before they are
    shuffled, so an id with very many links is no burden. Null ends and links
    of an id to itself are ignored.
    """
    edges = scratch.keep(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                         .distinct())
    steps = []
    while not edges.isEmpty():
        order = lambda c, seed=len(steps): F.struct(F.xxhash64(F.lit(seed), F.col(c)), F.col(c).alias("id"))
        both = edges.select("a", "b").union(edges.select("b", "a"))
        follow = scratch.keep(both.groupBy(F.col("a").alias("id"))
                              .agg(F.min(order("b")).alias("best"))
                              .select("id", F.least("best", order("id"))["id"].alias("to")))
        steps.append(follow)
        edges = scratch.keep(
            edges.join(follow.select(F.col("id").alias("a"), F.col("to").alias("x")), "a")
            .join(follow.select(F.col("id").alias("b"), F.col("to").alias("y")), "b")
            .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    if not steps:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    root = steps[-1]
    for follow in reversed(steps[:-1]):
        root = follow.join(root.select(F.col("id").alias("to"), F.col("to").alias("root")), "to", "left") \
            .select("id", F.coalesce("root", "to").alias("to"))
    root = scratch.keep(root)
    smallest = root.groupBy("to").agg(F.least(F.min("id"), F.col("to")).alias("component"))
    return scratch.keep(root.join(smallest, "to").select("id", "component"))
