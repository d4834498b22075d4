"""Sums over everything within a distance along a network of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.session import cut_lineage


def sums_within(values: DataFrame, links: DataFrame, reach_km: float) -> DataFrame:
    """(node, total): for every node, the sum of ``values`` (node, value) over all nodes at most ``reach_km`` away.

    ``links`` (a, b, km) can be walked both ways; distance is that of the shortest
    path, and a node is at distance 0 of itself. Nodes that reach no value are
    left out. All values walk outwards at once, a link a round, and only where
    the last round found a shorter way. So the number of rounds is the most
    links on a shortest path within reach, not a matter of the network's size.
    """
    near = links.where((F.col("km") <= reach_km) & (F.col("a") != F.col("b")))
    near = cut_lineage(near.unionByName(near.select(F.col("b").alias("a"), F.col("a").alias("b"), "km"))
                       .groupBy("a", "b").agg(F.min("km").alias("km")))
    best = cut_lineage(values.where("value <> 0").select(F.col("node").alias("source"), "node", F.lit(0.0).alias("km")))
    front = best
    while not front.isEmpty():
        steps = front.join(near.withColumnRenamed("km", "_step"), F.col("node") == F.col("a")).select(
            "source", F.col("b").alias("node"), (F.col("km") + F.col("_step")).alias("km")).where(F.col("km") <= reach_km)
        # Joining ``best`` with its own offspring would square the planner's size estimate every round.
        both = best.withColumn("_had", F.col("km")).unionByName(steps, allowMissingColumns=True)
        merged = cut_lineage(both.groupBy("source", "node").agg(F.min("km").alias("km"), F.min("_had").alias("_had")).select(
            "source", "node", "km", (F.col("_had").isNull() | (F.col("km") < F.col("_had"))).alias("_shorter")))
        best, front = merged.drop("_shorter"), merged.where("_shorter").drop("_shorter")
    return best.join(values.select(F.col("node").alias("source"), "value"), "source").groupBy("node").agg(F.sum("value").alias("total"))
