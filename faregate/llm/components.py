"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregate.llm.store import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One step of the alternating star algorithm on links (a, b) with a > b.

    The large step points every greater neighbour of a node to the smallest node around
    it, the small step every smaller neighbour and the node itself. Both keep components.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else links
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = both.join(least, "a")
    if large:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    return moved.where("a > b").distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every id has at most one link, to an id that has none itself."""
    ends = links.select("a", F.lit(1).alias("down"), F.lit(0).alias("up")).unionByName(
        links.select(F.col("b").alias("a"), F.lit(0).alias("down"), F.lit(1).alias("up"))
    )
    ids = ends.groupBy("a").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return ids.agg(F.count_if(F.expr("down > 1 or (down = 1 and up = 1)"))).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b): the smallest id reachable from it.

    Ids without links, links of an id to itself and null ends are left out. Each step is
    stored, so that the plan stays short and lost executors cost one step at most.
    """
    links = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    while not _settled(links):
        links = stored(_star(_star(links, large=True), large=False), "links")
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
