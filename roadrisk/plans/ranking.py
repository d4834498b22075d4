"""Streets ranked by how many more accidents they have than comparable streets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.operators.indexing import dense_index
from roadrisk.plans import match
from roadrisk.session import cut_lineage
from roadrisk.sources import tables


def rank_streets(matched: DataFrame, segments: DataFrame) -> DataFrame:
    """(street_id, usageclass, n, expected, estimate, excess, risk_rank) of every street with a length.

    ``matched`` holds the street_id of each accident record. A street's expected
    number follows from its length and the accidents per length of its class.
    Small numbers vary by chance, so the estimate lies between the expected
    and the counted number (empirical Bayes): the less the streets of a class
    differ beyond chance, the nearer to the expected one.
    """
    counted = matched.groupBy("street_id").agg(F.count_distinct("collision_id").alias("n"))
    name = F.lower(F.trim("usageclass"))
    streets = segments.where("length > 0").select(
        "street_id", F.when(name != "", name).otherwise("unknown").alias("usageclass"), "length")
    streets = cut_lineage(streets.join(counted, "street_id", "left").fillna(0, ["n"]))
    rates = streets.groupBy("usageclass").agg((F.sum("n") / F.sum("length")).alias("rate"))
    expected = F.col("length") * F.col("rate")
    excess_spread = F.sum(F.pow(F.col("n") - expected, 2) - expected) / F.sum(expected * expected)
    classes = streets.join(rates, "usageclass").groupBy("usageclass", "rate").agg(
        F.when(F.sum(expected * expected) > 0, F.greatest(excess_spread, F.lit(0.0))).otherwise(0.0).alias("spread"))
    rows = streets.join(classes, "usageclass").withColumn("expected", expected)
    weight = 1 / (1 + F.col("spread") * F.col("expected"))
    rows = rows.withColumn("estimate", weight * F.col("expected") + (1 - weight) * F.col("n"))
    rows = rows.select("street_id", "usageclass", "n", "expected", "estimate",
                       F.round(F.col("estimate") - F.col("expected"), 6).alias("excess"))
    numbered, _ = dense_index(rows.withColumn("_order", F.struct((-F.col("excess")).alias("low"), "street_id")), "_order", "_place")
    ranks = numbered.groupBy("excess").agg((F.min("_place") + 1).alias("risk_rank"))
    return numbered.join(ranks, "excess").select(*rows.columns, "risk_rank")


def street_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all streets by their accidents beyond what their class and length explain."""
    return rank_streets(match.saved_matched(spark, data_dir), tables.segments(spark, data_dir))


STREET_RISK_RANKING_SQL = f"""WITH {match.MATCH_CTES_SQL},
k AS (SELECT street_id, count(DISTINCT collision_id) AS n FROM best JOIN a USING (rid) GROUP BY street_id),
s AS (SELECT street_id, coalesce(nullif(lower(trim(usageclass, ' ')), ''), 'unknown') AS usageclass, length, coalesce(n, 0) AS n
      FROM segments LEFT JOIN k USING (street_id) WHERE length > 0),
e AS (SELECT *, length * (sum(n) OVER c / sum(length) OVER c) AS expected FROM s WINDOW c AS (PARTITION BY usageclass)),
v AS (SELECT *, greatest(0, coalesce(sum((n - expected) * (n - expected) - expected) OVER c
                                     / nullif(sum(expected * expected) OVER c, 0), 0)) AS spread
      FROM e WINDOW c AS (PARTITION BY usageclass)),
b AS (SELECT *, expected / (1 + spread * expected) + (1 - 1 / (1 + spread * expected)) * n AS estimate FROM v),
x AS (SELECT street_id, usageclass, n, expected, estimate, round(estimate - expected, 6) AS excess FROM b)
SELECT *, rank() OVER (ORDER BY excess DESC) AS risk_rank FROM x"""
