"""Street names that are probably spellings of the same street."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.operators.similarity import linked_groups, similar_pairs
from roadrisk.session import cut_lineage
from roadrisk.sources import tables

ALIKE = 0.8


def name_proposals(names: DataFrame, share: float = ALIKE) -> DataFrame:
    """(name, n, proposed_name) for every distinct text in column ``name``, outer spaces and case ignored.

    Names that share at least ``share`` of their three-character pieces are
    alike, and chains of alike names form a group. The proposal is the most
    frequent name of the group, ties to the first in byte order.
    """
    counted = cut_lineage(names.select(F.lower(F.trim("name")).alias("name")).where("name <> ''")
                          .groupBy("name").agg(F.count("*").alias("n")))
    groups = linked_groups(similar_pairs(counted, "name", share)).withColumnRenamed("text", "name")
    placed = cut_lineage(counted.join(groups, "name", "left").select("name", "n", F.coalesce("least", "name").alias("group")))
    best = placed.groupBy("group").agg(F.min(F.struct((-F.col("n")).alias("less"), "name")).alias("best"))
    return placed.join(best, "group").select("name", "n", F.col("best.name").alias("proposed_name"))


def street_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose one spelling for each group of similar street names in the collision feed."""
    streets = tables.collisions(spark, data_dir).select(F.explode(F.array("onstreet", "crossstreet")).alias("name"))
    return name_proposals(streets)


STREET_NAME_VARIANTS_SQL = f"""WITH RECURSIVE v AS (SELECT lower(trim(s, ' ')) AS name FROM (
    SELECT onstreet AS s FROM collisions UNION ALL SELECT crossstreet FROM collisions)),
c AS (SELECT name, count(*) AS n FROM v WHERE name <> '' GROUP BY name),
p AS MATERIALIZED (SELECT name, n, list_distinct([substring(name, i, 3) FOR i IN range(1, length(name) - 1)]) AS pieces FROM c),
e AS MATERIALIZED (SELECT a.name AS a, b.name AS b FROM p a JOIN p b ON a.name <> b.name
      AND len(a.pieces) > 0 AND len(b.pieces) BETWEEN {ALIKE} * len(a.pieces) - 1e-9 AND len(a.pieces) / {ALIKE} + 1e-9
      AND len(list_intersect(a.pieces, b.pieces)) * (1 + {ALIKE}) >= {ALIKE} * (len(a.pieces) + len(b.pieces)) - 1e-9),
r AS (SELECT name, name AS other FROM c UNION SELECT r.name, e.b FROM r JOIN e ON r.other = e.a)
SELECT r.name, any_value(c.n) AS n, first(r.other ORDER BY o.n DESC, r.other) AS proposed_name
FROM r JOIN c ON c.name = r.name JOIN c o ON o.name = r.other GROUP BY r.name"""
