"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.session import cut_lineage


def _star(links: DataFrame, to_larger: bool) -> DataFrame:
    """Point each node's larger (or smaller-or-equal) neighbours at the smallest node around it.

    Only the minimum per node is grouped, never a list of neighbours.
    """
    if to_larger:
        around = links.union(links.select("b", "a"))
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = around.groupBy(F.col("a").alias("_node")).agg(F.min("b").alias("_least"))
    lowest = lowest.select("_node", F.least("_node", "_least").alias("_least"))
    moved = around.join(lowest, F.col("a") == F.col("_node"))
    if to_larger:
        out = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("_least").alias("b"))
        # A node that is the smallest around itself keeps its links through its larger neighbours.
        return out.where("a <> b").distinct()
    out = moved.select(F.col("b").alias("a"), F.col("_least").alias("b")).union(lowest.select("_node", "_least"))
    return out.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b); the component is its smallest node.

    Alternates two star contractions until nothing changes, which takes a
    number of rounds logarithmic in the longest chain. Each round is written to
    the shared checkpoint folder. Links from a node to itself are dropped.
    """
    links = cut_lineage(links.select("a", "b").where("a <> b").distinct())
    before = None
    while True:
        links = cut_lineage(_star(_star(links, True), False))
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.sum(F.xxhash64("b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(nodes.select("component", "component")).distinct()
