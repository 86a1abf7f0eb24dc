"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from feedloom.llm.staging import materialize


def _toward_least(edges: DataFrame, smaller: bool) -> DataFrame:
    """Tie each node's neighbours to the least node it knows: its larger neighbours, or
    (`smaller`) itself and the smaller ones."""
    turned = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = edges if smaller else edges.unionByName(turned)
    least = around.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("u"), F.least("a", "least").alias("least"))
    near = around.join(least, F.col("a") == F.col("u"))
    tied = near.where(F.lit(True) if smaller else F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    if smaller:
        tied = tied.unionByName(least.select(F.col("u").alias("a"), F.col("least").alias("b")))
    return tied.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link; a component is named by its least node.

    `links` has long columns a and b. Links contract to stars around the least node in a
    number of steps that grows with the logarithm of the longest chain; each step is
    written to the shared folder."""
    high, low = F.greatest("a", "b"), F.least("a", "b")
    edges = materialize(links.where("a != b").select(high.alias("a"), low.alias("b")).distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        edges = materialize(_toward_least(_toward_least(edges, False), True), "stars")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
