"""Profiles and counts of the stored accident and street tables.

Values are grouped exactly as stored (case, spaces and Unicode distinguish
groups) and null is one group. Each ``*_SQL`` constant states the same result
in portable SQL over the tables registered under their own names; the tests
run it in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.functions.buckets import season, time_of_day, year_text
from roadrisk.functions.geo import valid_point
from roadrisk.operators.profiling import counts_by, unpivot_counts, value_counts
from roadrisk.schemas import CASUALTY_COLUMNS
from roadrisk.sources import tables


def accidents_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per year, the text after the last '/' of the accident date."""
    c = tables.collisions(spark, data_dir)
    return counts_by(c, year_text(F.col("accidentdate")).alias("year"))


ACCIDENTS_BY_YEAR_SQL = """
SELECT CASE WHEN accidentdate IS NULL THEN NULL
            ELSE split_part(accidentdate, '/', -1) END AS year, count(*)::BIGINT AS n
FROM collisions GROUP BY 1
"""


def accidents_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per borough."""
    return counts_by(tables.collisions(spark, data_dir), "borough")


ACCIDENTS_BY_BOROUGH_SQL = "SELECT borough, count(*)::BIGINT AS n FROM collisions GROUP BY 1"


def accidents_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per contributing factor, separately for vehicle 1 and vehicle 2."""
    return unpivot_counts(tables.collisions(spark, data_dir), ["v1factor", "v2factor"])


ACCIDENTS_BY_FACTOR_SQL = """
SELECT 'v1factor' AS dimension, v1factor AS value, count(*)::BIGINT AS n FROM collisions GROUP BY 2
UNION ALL
SELECT 'v2factor', v2factor, count(*)::BIGINT FROM collisions GROUP BY 2
"""


def accidents_by_vehicle_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per vehicle type, separately for vehicle 1 and vehicle 2."""
    return unpivot_counts(tables.collisions(spark, data_dir), ["v1type", "v2type"])


ACCIDENTS_BY_VEHICLE_TYPE_SQL = """
SELECT 'v1type' AS dimension, v1type AS value, count(*)::BIGINT AS n FROM collisions GROUP BY 2
UNION ALL
SELECT 'v2type', v2type, count(*)::BIGINT FROM collisions GROUP BY 2
"""


def streets_by_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments per usage class."""
    return counts_by(tables.segments(spark, data_dir), "usageclass")


STREETS_BY_USAGE_SQL = "SELECT usageclass, count(*)::BIGINT AS n FROM segments GROUP BY 1"


def streets_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments per word rating."""
    return counts_by(tables.segments(spark, data_dir), "wordrating")


STREETS_BY_RATING_SQL = "SELECT wordrating, count(*)::BIGINT AS n FROM segments GROUP BY 1"


def street_size_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least and greatest non-null length and width; nulls are ignored."""
    s = tables.segments(spark, data_dir)
    return s.agg(F.min("length").alias("length_min"), F.max("length").alias("length_max"),
                 F.min("width").alias("width_min"), F.max("width").alias("width_max"))


STREET_SIZE_RANGE_SQL = """
SELECT min(length) AS length_min, max(length) AS length_max,
       min(width) AS width_min, max(width) AS width_max FROM segments
"""


def accident_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, borough, factor and vehicle-type counts plus the row count, in one scan."""
    c = tables.collisions(spark, data_dir)
    dims = {"year": year_text(F.col("accidentdate")), "borough": F.col("borough"),
            "v1factor": F.col("v1factor"), "v2factor": F.col("v2factor"),
            "v1type": F.col("v1type"), "v2type": F.col("v2type")}
    return value_counts(c, dims)


ACCIDENT_PROFILE_SQL = """
WITH y AS (SELECT CASE WHEN accidentdate IS NULL THEN NULL ELSE split_part(accidentdate, '/', -1) END AS year,
                  borough, v1factor, v2factor, v1type, v2type FROM collisions)
SELECT 'year' AS dimension, year AS value, 'count' AS stat, count(*)::BIGINT AS n FROM y GROUP BY 2
UNION ALL SELECT 'borough', borough, 'count', count(*)::BIGINT FROM y GROUP BY 2
UNION ALL SELECT 'v1factor', v1factor, 'count', count(*)::BIGINT FROM y GROUP BY 2
UNION ALL SELECT 'v2factor', v2factor, 'count', count(*)::BIGINT FROM y GROUP BY 2
UNION ALL SELECT 'v1type', v1type, 'count', count(*)::BIGINT FROM y GROUP BY 2
UNION ALL SELECT 'v2type', v2type, 'count', count(*)::BIGINT FROM y GROUP BY 2
UNION ALL SELECT 'all', NULL, 'tot_rows', count(*)::BIGINT FROM y
"""


def street_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage and rating counts, length and width extremes and the row count, in one scan."""
    s = tables.segments(spark, data_dir)
    keys = ["usageclass", "wordrating"]
    agg = s.groupingSets([[F.col("usageclass")], [F.col("wordrating")], []], *keys).agg(
        F.grouping_id(*keys).alias("_g"), F.count(F.lit(1)).alias("n"),
        F.min("length").alias("lmin"), F.max("length").alias("lmax"),
        F.min("width").alias("wmin"), F.max("width").alias("wmax"))
    counted = agg.where(F.col("_g") != 3).select(
        F.when(F.col("_g") == 1, "usageclass").otherwise("wordrating").alias("dimension"),
        F.when(F.col("_g") == 1, F.col("usageclass")).otherwise(F.col("wordrating")).alias("value"),
        F.lit("count").alias("stat"), F.col("n").cast("long").alias("n"))

    def extreme(dim, stat, col):
        return F.struct(F.lit(dim).alias("dimension"), F.lit(stat).alias("stat"),
                        F.col(col).cast("long").alias("n"))

    total = agg.where(F.col("_g") == 3).select(F.explode(F.array(
        extreme("length", "min", "lmin"), extreme("length", "max", "lmax"),
        extreme("width", "min", "wmin"), extreme("width", "max", "wmax"),
        extreme("all", "tot_rows", "n"),
    )).alias("r")).select(F.col("r.dimension").alias("dimension"), F.lit(None).cast("string").alias("value"),
                          F.col("r.stat").alias("stat"), F.col("r.n").alias("n"))
    return counted.unionByName(total)


STREET_PROFILE_SQL = """
SELECT 'usageclass' AS dimension, usageclass AS value, 'count' AS stat, count(*)::BIGINT AS n FROM segments GROUP BY 2
UNION ALL SELECT 'wordrating', wordrating, 'count', count(*)::BIGINT FROM segments GROUP BY 2
UNION ALL SELECT 'length', NULL, 'min', min(length)::BIGINT FROM segments
UNION ALL SELECT 'length', NULL, 'max', max(length)::BIGINT FROM segments
UNION ALL SELECT 'width', NULL, 'min', min(width)::BIGINT FROM segments
UNION ALL SELECT 'width', NULL, 'max', max(width)::BIGINT FROM segments
UNION ALL SELECT 'all', NULL, 'tot_rows', count(*)::BIGINT FROM segments
"""


def casualty_totals_by_borough_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and casualty sums by road user for each borough and year."""
    c = tables.collisions(spark, data_dir)
    sums = [F.coalesce(F.sum(x), F.lit(0)).cast("long").alias(x) for x in CASUALTY_COLUMNS]
    return (c.groupBy("borough", year_text(F.col("accidentdate")).alias("year"))
            .agg(F.count(F.lit(1)).cast("long").alias("n"), *sums))


CASUALTY_TOTALS_BY_BOROUGH_YEAR_SQL = """
SELECT borough, CASE WHEN accidentdate IS NULL THEN NULL ELSE split_part(accidentdate, '/', -1) END AS year,
  count(*)::BIGINT AS n,
  coalesce(sum(personsinjured), 0)::BIGINT AS personsinjured, coalesce(sum(personskilled), 0)::BIGINT AS personskilled,
  coalesce(sum(pedestriansinjured), 0)::BIGINT AS pedestriansinjured, coalesce(sum(pedestrianskilled), 0)::BIGINT AS pedestrianskilled,
  coalesce(sum(cyclistsinjured), 0)::BIGINT AS cyclistsinjured, coalesce(sum(cyclistskilled), 0)::BIGINT AS cyclistskilled,
  coalesce(sum(motoristsinjured), 0)::BIGINT AS motoristsinjured, coalesce(sum(motoristskilled), 0)::BIGINT AS motoristskilled
FROM collisions GROUP BY 1, 2
"""

# Season and time-of-day labels in SQL: the integer before the first '/' or ':'.
SEASON_SQL_EXPR = """CASE
  WHEN strpos(accidentdate, '/') = 0 OR NOT regexp_full_match(trim(split_part(accidentdate, '/', 1)), '[+-]?[0-9]+') THEN NULL
  WHEN try_cast(trim(split_part(accidentdate, '/', 1)) AS INTEGER) BETWEEN 3 AND 5 THEN 'spring'
  WHEN try_cast(trim(split_part(accidentdate, '/', 1)) AS INTEGER) BETWEEN 6 AND 8 THEN 'summer'
  WHEN try_cast(trim(split_part(accidentdate, '/', 1)) AS INTEGER) BETWEEN 9 AND 11 THEN 'fall'
  WHEN try_cast(trim(split_part(accidentdate, '/', 1)) AS INTEGER) IN (12, 1, 2) THEN 'winter' END"""
TIME_OF_DAY_SQL_EXPR = """CASE
  WHEN strpos(accidenttime, ':') = 0 OR NOT regexp_full_match(trim(split_part(accidenttime, ':', 1)), '[+-]?[0-9]+') THEN NULL
  WHEN try_cast(trim(split_part(accidenttime, ':', 1)) AS INTEGER) BETWEEN 5 AND 11 THEN 'morning'
  WHEN try_cast(trim(split_part(accidenttime, ':', 1)) AS INTEGER) BETWEEN 12 AND 15 THEN 'afternoon'
  WHEN try_cast(trim(split_part(accidenttime, ':', 1)) AS INTEGER) BETWEEN 16 AND 21 THEN 'evening'
  WHEN try_cast(trim(split_part(accidenttime, ':', 1)) AS INTEGER) BETWEEN 0 AND 4
    OR try_cast(trim(split_part(accidenttime, ':', 1)) AS INTEGER) BETWEEN 22 AND 23 THEN 'latenight' END"""


def season_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accident with its season."""
    c = tables.collisions(spark, data_dir)
    return c.select("collision_id", "accidentdate", season(F.col("accidentdate")).alias("season"))


SEASON_BUCKET_SQL = f"SELECT collision_id, accidentdate, {SEASON_SQL_EXPR} AS season FROM collisions"


def time_of_day_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accident with its time of day."""
    c = tables.collisions(spark, data_dir)
    return c.select("collision_id", "accidenttime", time_of_day(F.col("accidenttime")).alias("time_of_day"))


TIME_OF_DAY_BUCKET_SQL = f"SELECT collision_id, accidenttime, {TIME_OF_DAY_SQL_EXPR} AS time_of_day FROM collisions"


def accidents_by_season_and_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (season, time of day), unreadable values as null buckets."""
    c = tables.collisions(spark, data_dir)
    return counts_by(c, season(F.col("accidentdate")).alias("season"),
                     time_of_day(F.col("accidenttime")).alias("time_of_day"))


ACCIDENTS_BY_SEASON_AND_TIME_SQL = f"""
SELECT {SEASON_SQL_EXPR} AS season, {TIME_OF_DAY_SQL_EXPR} AS time_of_day, count(*)::BIGINT AS n
FROM collisions GROUP BY 1, 2
"""


def approx_distinct_locations(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per borough: rows with a valid point and an estimate of their distinct locations.

    The estimate is a HyperLogLog++ sketch (relative standard deviation
    ``rsd``), merged across partitions, so sizing the spatial match never
    needs an exact distinct over the whole feed.
    """
    c = tables.collisions(spark, data_dir)
    ok = c.where(valid_point(F.col("latitude"), F.col("longitude")))
    return ok.groupBy("borough").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.approx_count_distinct(F.struct("latitude", "longitude"), rsd).cast("long").alias("locations"))
