"""Connected components of a link table, by alternating star contractions.

Every round hangs each node's larger neighbours, then its smaller ones, on the
smallest node it knows.  The number of rounds grows with the logarithm of the
longest chain, every step is a join or an aggregation, and no component ever
has to fit one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrec.session import cut_lineage


def _hang_on_minimum(links: DataFrame, larger: bool) -> DataFrame:
    """Replace the links of each node ``u`` by links from its neighbours to the smallest node near ``u``."""
    if larger:
        near = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        near = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    low = near.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    moved = near.join(low, "u")
    if larger:
        moved = moved.where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    else:
        moved = moved.where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v")).union(low)
    return moved.where("u <> v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (u, v)``; the component is its smallest node.

    Links may repeat, run either way or join a node to itself; a node whose
    only link is to itself does not appear.  An empty table gives an empty one.
    """
    links = links.where("u <> v").select("u", "v").distinct()
    seen = None
    while True:
        links = cut_lineage(_hang_on_minimum(_hang_on_minimum(links, larger=True), larger=False), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = state
