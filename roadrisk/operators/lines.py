"""Matching points to the nearest street line within a radius.

A street is the straight line between its two ends. Each line is filed under
the grid cells from which a point can reach it: for every latitude band it
comes near, only the part of the line beside that band counts, widened by the
radius. A long diagonal street thus takes a chain of cells, not its bounding
box. Points are matched once per distinct location, which an equi-join on the
cell finds the streets for; a location with many accidents costs one search.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.functions.geo import DEG_TO_RAD, EARTH_RADIUS_KM, haversine_km, parse_decimal, valid_point
from roadrisk.operators.sizing import broadcast_if_small
from roadrisk.operators.spatial import DEFAULT_RADIUS_KM, Grid
from roadrisk.session import cut_lineage

#: A street longer than this has an end in the wrong place, so its ends count as two points.
LONGEST_STREET_KM = 50.0
#: Distances closer to each other than this are equal.
TIE_KM = 1e-9
#: Rough bytes of a row of the cell table.
CELL_ROW_BYTES = 80


def _wrapped(degrees: Column) -> Column:
    """A longitude difference taken the short way round."""
    return degrees - 360.0 * F.round(degrees / 360.0)


def street_lines(streets: DataFrame, carry: tuple[str, ...] = ("wordrating",),
                 longest_km: float = LONGEST_STREET_KM) -> DataFrame:
    """(street_id, lat1, lon1, lat2, lon2, carried columns): what every street looks like on the map.

    A street with two valid ends at most ``longest_km`` apart is one line, from
    its southern end on; any other gives a point for each valid end. Of streets
    with the same line only the one with the lowest id is kept, which ties would
    prefer anyway.
    """
    s = streets.select("street_id", *carry, *[parse_decimal(F.col(c)).alias(c) for c in ("startx", "starty", "endx", "endy")])
    start = F.when(valid_point(F.col("startx"), F.col("starty")), F.struct(F.col("startx").alias("lat"), F.col("starty").alias("lon")))
    end = F.when(valid_point(F.col("endx"), F.col("endy")), F.struct(F.col("endx").alias("lat"), F.col("endy").alias("lon")))
    s = s.select("street_id", *carry, start.alias("s"), end.alias("e"))
    joined = haversine_km(F.col("s.lat"), F.col("s.lon"), F.col("e.lat"), F.col("e.lon")) <= longest_km
    whole = F.array(F.struct(F.least("s", "e").alias("a"), F.greatest("s", "e").alias("b")))
    ends = F.transform(F.array_compact(F.array("s", "e")), lambda p: F.struct(p.alias("a"), p.alias("b")))
    lines = s.select("street_id", *carry, F.explode(F.when(joined, whole).otherwise(ends)).alias("line"))
    first = lines.groupBy("line").agg(F.min_by(F.struct("street_id", *carry), "street_id").alias("street"))
    return first.select("street.street_id", F.col("line.a.lat").alias("lat1"), F.col("line.a.lon").alias("lon1"),
                        F.col("line.b.lat").alias("lat2"), F.col("line.b.lon").alias("lon2"),
                        *[F.col(f"street.{c}").alias(c) for c in carry])


def line_cells(lines: DataFrame, grid: Grid) -> DataFrame:
    """Each line once per cell (_band, _col) that can hold a point within the grid's radius of it."""
    height = grid.band_deg
    rows = lines.withColumn("_band", F.explode(F.sequence(
        grid.band(F.col("lat1")) - 1, grid.band(F.col("lat2")) + 1)))
    bands = grid.band_table(lines.sparkSession).withColumnRenamed("band", "_band")
    rows = rows.join(bands, "_band")
    # The part of the line at most one band height away from the band, as shares of its length.
    south, rise = F.col("_band") * height - 90.0, F.col("lat2") - F.col("lat1")

    def share(lat: Column) -> Column:
        return F.least(F.greatest((lat - F.col("lat1")) / rise, F.lit(0.0)), F.lit(1.0))

    run = _wrapped(F.col("lon2") - F.col("lon1"))
    begin = F.when(rise > 0, F.col("lon1") + run * share(south - height)).otherwise(F.col("lon1"))
    finish = F.when(rise > 0, F.col("lon1") + run * share(south + 2 * height)).otherwise(F.col("lon1") + run)
    width = F.lit(360.0) / F.col("n")
    first = F.floor((F.least(begin, finish) + 180.0 - F.col("gap")) / width)
    last = F.least(F.floor((F.greatest(begin, finish) + 180.0 + F.col("gap")) / width), first + F.col("n") - 1)
    return (rows.withColumn("_col", F.explode(F.sequence(first, last)))
            .withColumn("_col", F.pmod("_col", "n")).drop("gap", "n"))


def with_plane_distance(pairs: DataFrame, lat: str, lon: str, out: str) -> DataFrame:
    """Add the distance in km from each row's point to its line (lat1, lon1)-(lat2, lon2).

    It is measured on the plane that touches the globe at the point. The steps
    are columns of their own, so each is worked out once per pair.
    """
    to_km = EARTH_RADIUS_KM * DEG_TO_RAD
    east = F.cos(F.col(lat) * DEG_TO_RAD) * to_km
    steps = pairs.withColumns({
        "_x": _wrapped(F.col("lon1") - F.col(lon)) * east, "_y": (F.col("lat1") - F.col(lat)) * to_km,
        "_dx": _wrapped(F.col("lon2") - F.col("lon1")) * east, "_dy": (F.col("lat2") - F.col("lat1")) * to_km})
    steps = steps.withColumn("_square", F.expr("_dx * _dx + _dy * _dy"))
    steps = steps.withColumn("_along", F.expr(
        "CASE WHEN _square > 0 THEN least(greatest(-(_x * _dx + _y * _dy) / _square, 0D), 1D) ELSE 0D END"))
    steps = steps.withColumns({"_x": F.expr("_x + _along * _dx"), "_y": F.expr("_y + _along * _dy")})
    # The row number is not deterministic, which keeps later filters on the distance from moving below these steps.
    return steps.select(*pairs.columns, F.expr("sqrt(_x * _x + _y * _y)").alias(out),
                        F.monotonically_increasing_id().alias("_pair")).where("_pair >= 0").drop("_pair")


def nearest_line(points: DataFrame, streets: DataFrame, radius_km: float = DEFAULT_RADIUS_KM,
                 lat: str = "latitude", lon: str = "longitude", carry: tuple[str, ...] = ("wordrating",)) -> DataFrame:
    """The rows of ``points`` within ``radius_km`` of a street, with street_id, the carried columns and distance_km.

    Of streets equally near (up to a thousandth of a millimetre) the one with
    the lowest id is taken. Rows that repeat are matched alike; rows without a
    valid point are left out. Columns of ``points`` with the same names as the
    added ones are replaced.
    """
    grid = Grid(radius_km)
    cells = cut_lineage(line_cells(street_lines(streets, carry), grid))
    cells, _ = broadcast_if_small(cells, CELL_ROW_BYTES)
    places = points.where(valid_point(F.col(lat), F.col(lon))).select(F.col(lat).alias("_lat"), F.col(lon).alias("_lon")).distinct()
    bands = grid.band_table(points.sparkSession).select(F.col("band").alias("_band"), "n")
    located = places.withColumn("_band", grid.band(F.col("_lat"))).join(bands, "_band").withColumn(
        "_col", F.pmod(F.floor((F.col("_lon") + 180.0) / (F.lit(360.0) / F.col("n"))), "n")).drop("n")
    near = with_plane_distance(located.join(cells, ["_band", "_col"]), "_lat", "_lon", "_km")
    near = near.where(F.col("_km") <= radius_km).select("_lat", "_lon", "_km", "street_id", *carry)
    least = F.min("_km").over(Window.partitionBy("_lat", "_lon"))
    best = near.withColumn("_least", least).where(F.col("_km") <= F.col("_least") + TIE_KM).groupBy("_lat", "_lon").agg(
        F.min_by(F.struct("street_id", *carry, F.when(F.col("_km") < TIE_KM, 0.0).otherwise(F.col("_km")).alias("distance_km")),
                 "street_id").alias("_street"))
    kept = [c for c in points.columns if c not in ("street_id", *carry, "distance_km")]
    return points.select(*kept).join(best, (F.col(lat) == F.col("_lat")) & (F.col(lon) == F.col("_lon"))).select(*kept, "_street.*")
