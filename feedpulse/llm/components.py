"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.store import stored


def _link_to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Move each node's links to its smallest neighbour.

    ``larger_only`` moves the links to neighbours above the node, else those
    below it; doing both in turn ends in stars around each component's root.
    """
    if larger_only:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = links.join(least, "a")
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            least.select("a", F.col("low").alias("b"))
        )
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (columns ``a`` and ``b``) but the roots.

    The root is the smallest node that links reach. Nulls and links of a node to
    itself are ignored.
    """
    links = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components"
    )
    while not _all_stars(links):
        links = stored(_link_to_smallest(_link_to_smallest(links, True), False), "components")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _all_stars(links: DataFrame) -> bool:
    """True when every node has one link, to a node that has none itself."""
    ends = links.select(F.explode(F.array(F.struct("a", F.lit(1).alias("out")), F.struct(F.col("b").alias("a"), F.lit(0).alias("out")))).alias("end"))
    nodes = ends.groupBy("end.a").agg(F.sum("end.out").alias("out"), F.min("end.out").alias("least"))
    return nodes.where("out > 1 OR (out = 1 AND least = 0)").isEmpty()
