"""Connected components of a link table, as distributed joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockscope.llm.storage import cut_lineage


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node ``u`` to its smaller node ``v``."""
    return (
        links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .filter("u > v")
        .distinct()
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v")))


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the undirected graph in ``links(u, v)``: one row ``(node, component)`` per linked node.

    ``component`` is the smallest node reachable.  Links are pulled towards
    the smallest node in alternating steps until every component is a star
    around it, which takes a number of steps that grows with the logarithm of
    the component size.  The smallest node itself has no row, nor has a node
    without links, so a left join with a default covers both.  Links with a
    null end and links of a node to itself are ignored.
    """
    state = F.struct(F.count("*").alias("n"), F.coalesce(F.bit_xor(F.xxhash64("u", "v")), F.lit(0)).alias("x"))
    links = cut_lineage(_downward(links))
    seen = links.agg(state.alias("s")).first()["s"]
    while seen["n"]:
        links = cut_lineage(_downward(_small_star(_downward(_large_star(links)))))
        now = links.agg(state.alias("s")).first()["s"]
        if now == seen:
            break
        seen = now
    return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
