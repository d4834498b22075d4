"""Rankings and breakdowns of matched accidents.

All jobs read the saved analysis table (see ``plans.match``), so the spatial
match runs once per data folder and session however many reports follow.
Texts are grouped exactly as stored and null is one group. Counts are
partially aggregated on the map side before any shuffle, and the street
dimension joins in only after aggregation, behind a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadrisk.functions.buckets import accident_day
from roadrisk.operators import spatial
from roadrisk.operators.profiling import counts_by
from roadrisk.operators.ranking import top_k
from roadrisk.operators.sizing import broadcast_if_small
from roadrisk.plans.match import MATCHED_CTES_SQL, RADIUS_KM, saved_matched
from roadrisk.sources import tables


def entry_top_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most common vehicle-1 factors among accidents within 300 m of a rated street."""
    return top_k(saved_matched(spark, data_dir), "v1factor", 5)


def factor_and_type_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five vehicle-1 factors and top five vehicle-1 types among matched accidents."""
    m = saved_matched(spark, data_dir)
    f = top_k(m, "v1factor", 5).select(F.lit("v1factor").alias("dimension"), "rank",
                                       F.col("v1factor").alias("value"), "n")
    t = top_k(m, "v1type", 5).select(F.lit("v1type").alias("dimension"), "rank",
                                     F.col("v1type").alias("value"), "n")
    return f.unionByName(t)


def top_factors_excluding_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five vehicle-1 factors among matched accidents, the placeholder 'unknown' left out."""
    return top_k(saved_matched(spark, data_dir), "v1factor", 5, exclude=("unknown",))


def top_factors_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five vehicle-1 factors of each borough among matched accidents."""
    return top_k(saved_matched(spark, data_dir), "v1factor", 5, by=("borough",))


def _street_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    s = tables.segments(spark, data_dir).select(F.col("street_id").alias("_sid"), "usageclass")
    s, _ = broadcast_if_small(s, 48)
    return s


def accidents_per_street(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched accidents, injured and killed per street that receives at least one."""
    m = saved_matched(spark, data_dir)
    per = m.groupBy("street_id", "wordrating").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.coalesce(F.sum("personsinjured"), F.lit(0)).cast("long").alias("injured"),
        F.coalesce(F.sum("personskilled"), F.lit(0)).cast("long").alias("killed"))
    s = _street_attributes(spark, data_dir)
    return (per.join(s, F.col("street_id") == F.col("_sid"), "left")
            .select("street_id", "wordrating", "usageclass", "n", "injured", "killed"))


def rating_season_time_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched accidents per (street rating, season, time of day)."""
    return counts_by(saved_matched(spark, data_dir), "wordrating", "season", "time_of_day")


def casualties_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, casualties and injured per accident for each street rating."""
    m = saved_matched(spark, data_dir)
    g = m.groupBy("wordrating").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.coalesce(F.sum("personsinjured"), F.lit(0)).cast("long").alias("injured"),
        F.coalesce(F.sum("personskilled"), F.lit(0)).cast("long").alias("killed"))
    return g.withColumn("injured_per_accident", F.col("injured").cast("double") / F.col("n"))


def match_rate_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borough: all rows, matched rows and the matched share."""
    allc = counts_by(tables.collisions(spark, data_dir), "borough")
    matched = counts_by(saved_matched(spark, data_dir), "borough").select(
        F.col("borough").alias("_b"), F.col("n").alias("matched"))
    j = allc.join(matched, allc["borough"].eqNullSafe(matched["_b"]), "left")
    m = F.coalesce(F.col("matched"), F.lit(0)).cast("long")
    return j.select("borough", "n", m.alias("matched"), (m.cast("double") / F.col("n")).alias("match_share"))


def matched_by_usage_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched accidents per (usage class, rating) of their street."""
    per = counts_by(saved_matched(spark, data_dir), "street_id", "wordrating")
    s = _street_attributes(spark, data_dir)
    j = per.join(s, F.col("street_id") == F.col("_sid"), "left")
    return j.groupBy("usageclass", "wordrating").agg(F.sum("n").cast("long").alias("n"))


def _top_sql(value: str, extra_filter: str = "") -> str:
    return f"""WITH {MATCHED_CTES_SQL},
c AS (SELECT {value}, count(*) AS n FROM m WHERE {value} IS NOT NULL {extra_filter} GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, {value}) AS INTEGER) AS rank, {value}, n::BIGINT AS n
FROM c ORDER BY n DESC, {value} LIMIT 5"""


def rising_streets(matched: DataFrame) -> DataFrame:
    """Rolling 12-month counts per street of (street_id, month), against the 12 months before.

    Every month's count is added to the 24 months whose windows hold it, so no
    window runs over a street's rows. Months with less than 24 months of history
    are left out, and so are streets without a row in the latest 12 months.
    """
    monthly = matched.dropna(subset=["month"]).groupBy("street_id", "month").agg(F.count("*").alias("_n"))
    span = monthly.agg(F.add_months(F.min("month"), 23).alias("_first"), F.max("month").alias("_last"))
    counted = monthly.withColumn("_age", F.explode(F.sequence(F.lit(0), F.lit(23)))).select(
        "street_id", F.expr("add_months(month, _age)").alias("month"),
        F.when(F.col("_age") < 12, F.col("_n")).otherwise(0).alias("_new"),
        F.when(F.col("_age") >= 12, F.col("_n")).otherwise(0).alias("_old"))
    # One row of two dates.
    counted = counted.join(F.broadcast(span), F.col("month").between(F.col("_first"), F.col("_last")))
    sums = (counted.groupBy("street_id", "month").agg(F.sum("_new").alias("n_12m"), F.sum("_old").alias("n_prior_12m"))
            .where("n_12m > 0").withColumn("change", F.col("n_12m") - F.col("n_prior_12m")))
    rank = F.rank().over(Window.partitionBy("month").orderBy(F.desc("change")))
    return sums.withColumn("rising_rank", rank.cast("long"))


def accidents_per_street_segment_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streets ranked by how much their matched accidents of 12 months rose over the 12 months before."""
    dated = tables.collisions(spark, data_dir).select("accidentdate", "latitude", "longitude")
    m = spatial.nearest_street(dated, tables.segments(spark, data_dir), RADIUS_KM, keep_unmatched=False)
    return rising_streets(m.select(F.col("nearest.street_id").alias("street_id"),
                                   F.trunc(accident_day(F.col("accidentdate")), "month").alias("month")))


ENTRY_TOP_FACTORS_SQL = _top_sql("v1factor")
TOP_FACTORS_EXCLUDING_UNKNOWN_SQL = _top_sql("v1factor", "AND v1factor <> 'unknown'")

FACTOR_AND_TYPE_RANKING_SQL = f"""WITH {MATCHED_CTES_SQL},
f AS (SELECT v1factor AS value, count(*) AS n FROM m WHERE v1factor IS NOT NULL GROUP BY 1),
t AS (SELECT v1type AS value, count(*) AS n FROM m WHERE v1type IS NOT NULL GROUP BY 1),
r AS (SELECT 'v1factor' AS dimension, row_number() OVER (ORDER BY n DESC, value) AS rank, value, n FROM f
      UNION ALL
      SELECT 'v1type', row_number() OVER (ORDER BY n DESC, value), value, n FROM t)
SELECT dimension, CAST(rank AS INTEGER) AS rank, value, n::BIGINT AS n FROM r WHERE rank <= 5"""

TOP_FACTORS_BY_BOROUGH_SQL = f"""WITH {MATCHED_CTES_SQL},
c AS (SELECT borough, v1factor, count(*) AS n FROM m
      WHERE borough IS NOT NULL AND v1factor IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY borough ORDER BY n DESC, v1factor) AS rank FROM c)
SELECT borough, CAST(rank AS INTEGER) AS rank, v1factor, n::BIGINT AS n FROM r WHERE rank <= 5"""

ACCIDENTS_PER_STREET_SQL = f"""WITH {MATCHED_CTES_SQL}
SELECT m.street_id, m.wordrating, s.usageclass, count(*)::BIGINT AS n,
       coalesce(sum(m.personsinjured), 0)::BIGINT AS injured, coalesce(sum(m.personskilled), 0)::BIGINT AS killed
FROM m JOIN segments s ON s.street_id = m.street_id GROUP BY 1, 2, 3"""

RATING_SEASON_TIME_CROSSTAB_SQL = f"""WITH {MATCHED_CTES_SQL}
SELECT wordrating, season, time_of_day, count(*)::BIGINT AS n FROM m GROUP BY 1, 2, 3"""

CASUALTIES_BY_RATING_SQL = f"""WITH {MATCHED_CTES_SQL}
SELECT wordrating, count(*)::BIGINT AS n, coalesce(sum(personsinjured), 0)::BIGINT AS injured,
       coalesce(sum(personskilled), 0)::BIGINT AS killed,
       coalesce(sum(personsinjured), 0)::DOUBLE / count(*) AS injured_per_accident
FROM m GROUP BY 1"""

MATCH_RATE_BY_BOROUGH_SQL = f"""WITH {MATCHED_CTES_SQL},
t AS (SELECT borough, count(*) AS n FROM collisions GROUP BY 1),
k AS (SELECT borough, count(*) AS matched FROM m GROUP BY 1)
SELECT t.borough, t.n::BIGINT AS n, coalesce(k.matched, 0)::BIGINT AS matched,
       coalesce(k.matched, 0)::DOUBLE / t.n AS match_share
FROM t LEFT JOIN k ON t.borough IS NOT DISTINCT FROM k.borough"""

MATCHED_BY_USAGE_CLASS_SQL = f"""WITH {MATCHED_CTES_SQL}
SELECT s.usageclass, m.wordrating, count(*)::BIGINT AS n
FROM m JOIN segments s ON s.street_id = m.street_id GROUP BY 1, 2"""
