"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterstream.llm.tables import with_group_minimum, written


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node that ``edges`` links to another.

    A large-star step links each node's larger neighbours to its smallest
    neighbour; a small-star step links the smaller ones and the node itself to
    it. The steps alternate until every node is linked to its component's
    smallest node alone. Each step is a grouped
    minimum, so a node with any number of links is spread over many tasks.
    Links that have a null end, or lead from a node to itself, are ignored.
    """
    links = written(
        edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct(),
        "links",
    )
    while not _settled(links):
        links = written(_small_star(_large_star(links)), "links")
    return links.select("node", F.col("to").alias("component")).union(links.select("to", "to").distinct())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("to", "node"))
    nearest = with_group_minimum(both, ["node"], "to", "nearest")
    return nearest.where("to > node").select(F.col("to").alias("node"), F.least("node", "nearest").alias("to"))


def _small_star(links: DataFrame) -> DataFrame:
    nearest = with_group_minimum(links, ["node"], "to", "nearest")
    moved = nearest.where("to != nearest").select(F.col("to").alias("node"), F.col("nearest").alias("to"))
    return moved.union(nearest.select("node", F.col("nearest").alias("to"))).distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every node is linked to one smaller node, and that one to no smaller one."""
    ends = links.select(F.explode(F.array(F.struct("node", F.lit(1).alias("up"), F.lit(0).alias("down")), F.struct(F.col("to").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("end"))
    counts = ends.groupBy("end.node").agg(F.sum("end.up").alias("up"), F.max("end.down").alias("down"))
    return not counts.where("up > 1 or (up = 1 and down = 1)").head(1)
