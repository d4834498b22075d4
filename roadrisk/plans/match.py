"""Matching accidents to streets, and the saved analysis table later stages read.

Every job here reads the ``collisions`` and ``segments`` tables of a data
folder. An accident matches when some valid street endpoint lies within
300 m (inclusive); its street is the one owning the nearest valid endpoint,
ties to the lowest street_id. Repeated accident rows are matched on their own
and give repeated output rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.functions.buckets import season, time_of_day
from roadrisk.functions.geo import haversine_km, parse_decimal, valid_point
from roadrisk.operators import spatial
from roadrisk.operators.sinks import derived_table, replace_table
from roadrisk.operators.sizing import broadcast_if_small
from roadrisk.schemas import MATCH_CARRIED
from roadrisk.sources import tables

RADIUS_KM = spatial.DEFAULT_RADIUS_KM
MATCHED_TABLE = "accident_street_match"
SCAN_ORDER_TABLE = "accident_street_match_scan_order"


def analysis_columns(df: DataFrame) -> list:
    return ([F.col("collision_id"),
             season(F.col("accidentdate")).alias("season"),
             time_of_day(F.col("accidenttime")).alias("time_of_day")]
            + [F.col(c) for c in MATCH_CARRIED])


def matched_accidents(collisions: DataFrame, segments: DataFrame,
                      radius_km: float = RADIUS_KM) -> DataFrame:
    """The analysis table: every matching accident with season, time of day and its nearest street.

    Columns: collision_id, season, time_of_day, borough .. v2type, street_id,
    wordrating, distance_km.
    """
    m = spatial.nearest_street(collisions, segments, radius_km, keep_unmatched=False)
    return m.select(*analysis_columns(m),
                    F.col("nearest.street_id").alias("street_id"),
                    F.col("nearest.wordrating").alias("wordrating"),
                    F.col("nearest.km").alias("distance_km"))


def matched_accidents_scan_order(collisions: DataFrame, segments: DataFrame,
                                 radius_km: float = RADIUS_KM) -> DataFrame:
    """The analysis table with the file-order street choice (see ``spatial.scan_order_streets``)."""
    m = spatial.scan_order_streets(collisions, segments, radius_km)
    return m.select(*analysis_columns(m),
                    F.col("scan.street_id").alias("street_id"),
                    F.col("scan.wordrating").alias("wordrating"))


def saved_matched(spark: SparkSession, data_dir: str, radius_km: float = RADIUS_KM,
                  name: str = MATCHED_TABLE, rebuild: bool = False) -> DataFrame:
    """The saved analysis table for ``data_dir``; matches on ``rebuild`` or if no session has done so for the same files."""
    source = f"{radius_km}\n{tables.signature(spark, data_dir, 'collisions', 'segments')}"
    return derived_table(spark, name, source, lambda: matched_accidents(
        tables.collisions(spark, data_dir), tables.segments(spark, data_dir), radius_km), rebuild)


# ---------------------------------------------------------------- named jobs


def accident_street_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analysis table and save it in place of the one before; other jobs read the saved one."""
    return saved_matched(spark, data_dir, rebuild=True)


def accident_street_match_scan_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the analysis table with the file-order street choice."""
    df = matched_accidents_scan_order(tables.collisions(spark, data_dir), tables.segments(spark, data_dir))
    return replace_table(df, SCAN_ORDER_TABLE)


def accidents_near_street(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collision rows with a valid street endpoint within 300 m, all columns unchanged."""
    return spatial.near_street(tables.collisions(spark, data_dir), tables.segments(spark, data_dir))


def nearest_street_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every collision row with its nearest street within 300 m, or nulls."""
    c = tables.collisions(spark, data_dir).select("collision_id", "latitude", "longitude")
    m = spatial.nearest_street(c, tables.segments(spark, data_dir), RADIUS_KM)
    return m.select("collision_id", "latitude", "longitude",
                    F.col("nearest.street_id").alias("street_id"),
                    F.col("nearest.wordrating").alias("wordrating"),
                    F.col("nearest.km").alias("distance_km"))


def scan_order_street_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matching collision rows with the street the file-order scan picks."""
    c = tables.collisions(spark, data_dir).select("collision_id", "latitude", "longitude")
    m = spatial.scan_order_streets(c, tables.segments(spark, data_dir), RADIUS_KM)
    return m.select("collision_id", "latitude", "longitude",
                    F.col("scan.street_id").alias("street_id"),
                    F.col("scan.wordrating").alias("wordrating"))


def unmatched_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collision rows without a street within 300 m, with the reason."""
    c = tables.collisions(spark, data_dir).select("collision_id", "latitude", "longitude")
    m = spatial.nearest_street(c, tables.segments(spark, data_dir), RADIUS_KM, carry=())
    ok = valid_point(F.col("latitude"), F.col("longitude"))
    return (m.where(F.col("nearest").isNull())
            .select("collision_id", "latitude", "longitude",
                    F.when(ok, "no_street_within_radius").otherwise("invalid_point").alias("reason")))


def match_mode_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched rows where the nearest-street rule and the file-order rule pick different streets."""
    segs = tables.segments(spark, data_dir)
    c = tables.collisions(spark, data_dir).select("collision_id", "latitude", "longitude")
    cells = spatial.prepare_cells(segs, RADIUS_KM)
    near = spatial.nearest_street(c, segs, RADIUS_KM, keep_unmatched=False, cells=cells)
    both = spatial.scan_order_streets(near, segs, RADIUS_KM, cells=cells)
    diff = both.where(F.col("scan.street_id") != F.col("nearest.street_id"))
    # Both endpoints of the scan-order street, to measure its nearer valid one.
    ends = segs.select(
        F.col("street_id").alias("_sid"),
        parse_decimal(F.col("startx")).alias("_sx"), parse_decimal(F.col("starty")).alias("_sy"),
        parse_decimal(F.col("endx")).alias("_ex"), parse_decimal(F.col("endy")).alias("_ey"))
    ends, _ = broadcast_if_small(ends, 48)
    j = diff.join(ends, F.col("scan.street_id") == F.col("_sid"), "left")
    d_start = F.when(valid_point(F.col("_sx"), F.col("_sy")),
                     haversine_km(F.col("latitude"), F.col("longitude"), F.col("_sx"), F.col("_sy")))
    d_end = F.when(valid_point(F.col("_ex"), F.col("_ey")),
                   haversine_km(F.col("latitude"), F.col("longitude"), F.col("_ex"), F.col("_ey")))
    scan_km = F.when(d_start.isNull(), d_end).when(d_end.isNull(), d_start).otherwise(F.least(d_start, d_end))
    return j.select(
        "collision_id", "latitude", "longitude",
        F.col("nearest.street_id").alias("nearest_street_id"),
        F.col("scan.street_id").alias("scan_street_id"),
        scan_km.alias("scan_km"),
        (F.col("nearest.wordrating") == F.col("scan.wordrating")).alias("same_rating"))


def endpoint_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances from each accident to both ends of a paired segment.

    Segments are numbered 0..S-1 in street_id order and collision row i is
    paired with segment ``collision_id mod S``. Invalid points give nulls.
    """
    from roadrisk.operators.indexing import dense_index

    segs = tables.segments(spark, data_dir).select(
        "street_id",
        parse_decimal(F.col("startx")).alias("sx"), parse_decimal(F.col("starty")).alias("sy"),
        parse_decimal(F.col("endx")).alias("ex"), parse_decimal(F.col("endy")).alias("ey"))
    indexed, n = dense_index(segs, "street_id", "seg_no")
    if n == 0:
        indexed = indexed.withColumn("seg_no", F.lit(None).cast("long"))
    indexed, _ = broadcast_if_small(indexed, 64)
    c = tables.collisions(spark, data_dir).select("collision_id", "latitude", "longitude")
    key = F.pmod(F.col("collision_id"), F.lit(max(n, 1)))
    j = c.join(indexed, key == F.col("seg_no"), "inner")
    a_ok = valid_point(F.col("latitude"), F.col("longitude"))

    def dist(x, y):
        return F.when(a_ok & valid_point(F.col(x), F.col(y)),
                      haversine_km(F.col("latitude"), F.col("longitude"), F.col(x), F.col(y)))

    return j.select("collision_id", "street_id", dist("sx", "sy").alias("start_km"),
                    dist("ex", "ey").alias("end_km"))


# ------------------------------------------------------------ SQL statements
# The same results in portable SQL over ``collisions`` and ``segments``: valid
# endpoints, every accident paired with the endpoints of a latitude-aware box
# around it, exact haversine distance, then the nearest per accident row.

_DEG = "0.017453292519943295"
_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _parse_sql(col: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({col}), '{_DECIMAL}') THEN try_cast(trim({col}) AS DOUBLE) END"


def _km_sql(la1: str, lo1: str, la2: str, lo2: str) -> str:
    s1 = f"sin((({la2}) - ({la1})) * {_DEG} / 2.0)"
    s2 = f"sin((({lo2}) - ({lo1})) * {_DEG} / 2.0)"
    a = f"least({s1} * {s1} + cos(({la1}) * {_DEG}) * cos(({la2}) * {_DEG}) * {s2} * {s2}, 1.0)"
    return f"(2.0 * 6371.0 * atan2(sqrt({a}), sqrt(1.0 - {a})))"


_VALID = "isfinite({0}) AND isfinite({1}) AND abs({0}) <= 90 AND abs({1}) <= 180"

MATCH_CTES_SQL = f"""
ep0 AS (
  SELECT street_id, wordrating, 0 AS kind, {_parse_sql('startx')} AS lat, {_parse_sql('starty')} AS lon FROM segments
  UNION ALL
  SELECT street_id, wordrating, 1, {_parse_sql('endx')}, {_parse_sql('endy')} FROM segments),
ep AS (SELECT * FROM ep0 WHERE {_VALID.format('lat', 'lon')}),
a AS (SELECT row_number() OVER () AS rid, * FROM collisions),
av AS (SELECT * FROM a WHERE {_VALID.format('latitude', 'longitude')}),
cand AS (
  SELECT av.rid, ep.street_id, ep.wordrating, ep.kind, {_km_sql('av.latitude', 'av.longitude', 'ep.lat', 'ep.lon')} AS km
  FROM av JOIN ep ON ep.lat BETWEEN av.latitude - 0.0028 AND av.latitude + 0.0028
   AND abs(ep.lon - av.longitude) <= 0.003 / cos(radians(least(89.0, abs(av.latitude) + 0.003)))),
best AS (
  SELECT rid, street_id, wordrating, km FROM (
    SELECT *, row_number() OVER (PARTITION BY rid ORDER BY km, street_id) AS rn FROM cand WHERE km <= 0.3)
  WHERE rn = 1)"""

_SEASON = """CASE
  WHEN strpos(a.accidentdate, '/') = 0 OR NOT regexp_full_match(trim(split_part(a.accidentdate, '/', 1)), '[+-]?[0-9]+') THEN NULL
  WHEN try_cast(trim(split_part(a.accidentdate, '/', 1)) AS INTEGER) BETWEEN 3 AND 5 THEN 'spring'
  WHEN try_cast(trim(split_part(a.accidentdate, '/', 1)) AS INTEGER) BETWEEN 6 AND 8 THEN 'summer'
  WHEN try_cast(trim(split_part(a.accidentdate, '/', 1)) AS INTEGER) BETWEEN 9 AND 11 THEN 'fall'
  WHEN try_cast(trim(split_part(a.accidentdate, '/', 1)) AS INTEGER) IN (12, 1, 2) THEN 'winter' END"""
_TIME = """CASE
  WHEN strpos(a.accidenttime, ':') = 0 OR NOT regexp_full_match(trim(split_part(a.accidenttime, ':', 1)), '[+-]?[0-9]+') THEN NULL
  WHEN try_cast(trim(split_part(a.accidenttime, ':', 1)) AS INTEGER) BETWEEN 5 AND 11 THEN 'morning'
  WHEN try_cast(trim(split_part(a.accidenttime, ':', 1)) AS INTEGER) BETWEEN 12 AND 15 THEN 'afternoon'
  WHEN try_cast(trim(split_part(a.accidenttime, ':', 1)) AS INTEGER) BETWEEN 16 AND 21 THEN 'evening'
  WHEN try_cast(trim(split_part(a.accidenttime, ':', 1)) AS INTEGER) BETWEEN 0 AND 4
    OR try_cast(trim(split_part(a.accidenttime, ':', 1)) AS INTEGER) BETWEEN 22 AND 23 THEN 'latenight' END"""

_CARRIED = ", ".join(f"a.{c}" for c in MATCH_CARRIED)

# The analysis table as a CTE named ``m``.
MATCHED_CTES_SQL = MATCH_CTES_SQL + f""",
m AS (
  SELECT a.collision_id, {_SEASON} AS season, {_TIME} AS time_of_day, {_CARRIED},
         best.street_id, best.wordrating, best.km AS distance_km
  FROM a JOIN best USING (rid))"""

ACCIDENTS_NEAR_STREET_SQL = f"""WITH {MATCH_CTES_SQL}
SELECT a.* EXCLUDE (rid) REPLACE (CAST(a.received_at AS TIMESTAMP) AS received_at) FROM a JOIN best USING (rid)"""

NEAREST_STREET_JOIN_SQL = f"""WITH {MATCH_CTES_SQL}
SELECT a.collision_id, a.latitude, a.longitude, best.street_id, best.wordrating, best.km AS distance_km
FROM a LEFT JOIN best USING (rid)"""

UNMATCHED_ACCIDENTS_SQL = f"""WITH {MATCH_CTES_SQL}
SELECT a.collision_id, a.latitude, a.longitude,
  CASE WHEN {_VALID.format('a.latitude', 'a.longitude')} THEN 'no_street_within_radius' ELSE 'invalid_point' END AS reason
FROM a LEFT JOIN best USING (rid) WHERE best.rid IS NULL"""

ACCIDENT_STREET_MATCH_SQL = f"WITH {MATCHED_CTES_SQL}\nSELECT * FROM m"

# File-order choice: nearest valid start and nearest valid end over all streets.
SCAN_ORDER_CTES_SQL = MATCH_CTES_SQL + f""",
ends_all AS (
  SELECT av.rid, ep.kind, ep.street_id, ep.wordrating, ep.lat, ep.lon,
         {_km_sql('av.latitude', 'av.longitude', 'ep.lat', 'ep.lon')} AS km
  FROM av JOIN best USING (rid) JOIN ep ON TRUE),
nk AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rid, kind ORDER BY km, street_id) AS rn FROM ends_all)
  WHERE rn = 1),
scan AS (
  SELECT rid, street_id, wordrating FROM (
    SELECT *, row_number() OVER (PARTITION BY rid ORDER BY street_id DESC) AS pick FROM nk)
  WHERE pick = 1)"""

SCAN_ORDER_STREET_JOIN_SQL = f"""WITH {SCAN_ORDER_CTES_SQL}
SELECT a.collision_id, a.latitude, a.longitude, scan.street_id, scan.wordrating FROM a JOIN scan USING (rid)"""

ACCIDENT_STREET_MATCH_SCAN_ORDER_SQL = f"""WITH {SCAN_ORDER_CTES_SQL}
SELECT a.collision_id, {_SEASON} AS season, {_TIME} AS time_of_day, {_CARRIED}, scan.street_id, scan.wordrating
FROM a JOIN scan USING (rid)"""

MATCH_MODE_DISAGREEMENTS_SQL = f"""WITH {SCAN_ORDER_CTES_SQL},
sk AS (SELECT rid, street_id, min(km) AS km FROM ends_all GROUP BY rid, street_id)
SELECT a.collision_id, a.latitude, a.longitude, best.street_id AS nearest_street_id, scan.street_id AS scan_street_id,
       sk.km AS scan_km, best.wordrating = scan.wordrating AS same_rating
FROM a JOIN best USING (rid) JOIN scan USING (rid) JOIN sk ON sk.rid = a.rid AND sk.street_id = scan.street_id
WHERE best.street_id <> scan.street_id"""

ENDPOINT_DISTANCES_SQL = f"""WITH s AS (
  SELECT street_id, row_number() OVER (ORDER BY street_id) - 1 AS seg_no,
         {_parse_sql('startx')} AS sx, {_parse_sql('starty')} AS sy, {_parse_sql('endx')} AS ex, {_parse_sql('endy')} AS ey
  FROM segments),
n AS (SELECT count(*) AS n FROM segments)
SELECT c.collision_id, s.street_id,
  CASE WHEN {_VALID.format('c.latitude', 'c.longitude')} AND {_VALID.format('s.sx', 's.sy')}
       THEN {_km_sql('c.latitude', 'c.longitude', 's.sx', 's.sy')} END AS start_km,
  CASE WHEN {_VALID.format('c.latitude', 'c.longitude')} AND {_VALID.format('s.ex', 's.ey')}
       THEN {_km_sql('c.latitude', 'c.longitude', 's.ex', 's.ey')} END AS end_km
FROM collisions c CROSS JOIN n JOIN s ON s.seg_no = ((c.collision_id % n.n) + n.n) % n.n"""
