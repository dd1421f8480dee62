"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage


def _hang(links: DataFrame) -> DataFrame:
    """Link every ``v`` of a ``u``, and ``u`` itself, to the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return links.join(least, "u").select("u", "v", "m")


def link_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(id, component) for every id in ``edges``: component is the smallest id reachable.

    Alternates two contractions until every id hangs on the smallest of its
    component: an id's larger neighbours move to its smallest neighbour, then
    an id and its smaller neighbours do.  Rounds grow with the logarithm of the
    longest chain.  Links stay at most as many as the edges, and a hub's links are joined, never gathered.
    """
    links = cut_lineage(edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
                links.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
        before = state
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _hang(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        smaller = _hang(larger.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")))
        links = cut_lineage(smaller.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")).where("u <> v").distinct())
