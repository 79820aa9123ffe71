"""Connected components of a link table, as a sequence of grouped aggregates and joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomcast.context import cut_lineage


def _toward_smallest(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Hang every node's neighbours on the smallest of them.

    ``edges`` hold ``a > b``.  With ``smaller_only`` a node hands on its smaller
    neighbours, otherwise its larger ones; both keep every component connected.
    """
    if smaller_only:
        views = edges
    else:
        views = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # Written first: Spark can then split the join's share of a node with very many neighbours.
    lowest = cut_lineage(views.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")))
    moved = views.join(lowest, "a")
    if smaller_only:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select("a", F.col("low").alias("b"))
        )
    else:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links(a, b)``: ``node``, ``component`` (smallest node in it).

    Alternates between hanging larger and smaller neighbours on the smallest node
    until the links are stars, which takes about the logarithm of a component's
    diameter in rounds.  Each round is written to the shared folder; no link reaches
    the driver.  Links with a null end, and from a node to itself, join nothing.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = cut_lineage(edges.where("a > b").distinct())
    total = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before = edges.agg(total).first()
    while True:
        edges = cut_lineage(_toward_smallest(_toward_smallest(edges, False), True))
        after = edges.agg(total).first()
        if after == before:
            break
        before = after
    centres = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)
