"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomflow.llm.workspace import Workspace


def connected_components(links: DataFrame, space: Workspace) -> DataFrame:
    """The component of every linked node: ``node`` and ``root``, its smallest reachable node.

    ``links`` has the columns ``a`` and ``b``, in either order, repeats and
    self-links allowed; nodes without a link to another node are left out.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. The
    number of steps grows with the logarithm of the longest chain, and each
    works on one row per link, however many links a node has.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    links = space.keep(links, "links0")
    before, step = None, 0
    while True:
        for larger in (True, False):
            step += 1
            links = space.keep(_to_smallest(links, larger, space, step), f"links{step}")
            space.drop(f"links{step - 1}")
            space.drop(f"smallest{step}")
        now = links.select(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return links
        before = now


def _to_smallest(links: DataFrame, larger: bool, space: Workspace, step: int) -> DataFrame:
    down = links.select(F.col("node").alias("at"), F.col("root").alias("next"))
    up = links.select(F.col("root").alias("at"), F.col("node").alias("next"))
    known = up.unionByName(down) if larger else down
    smallest = space.keep(known.groupBy("at").agg(F.least(F.min("next"), F.first("at")).alias("least")), f"smallest{step}")
    handed = (up if larger else down).join(smallest, "at").select(F.col("next").alias("node"), F.col("least").alias("root"))
    if not larger:
        handed = handed.unionByName(smallest.select(F.col("at").alias("node"), F.col("least").alias("root")))
    return handed.where("node <> root").distinct()
