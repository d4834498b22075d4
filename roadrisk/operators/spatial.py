"""Radius matching of accident points to street-segment endpoints.

Distance is always to a segment's two endpoints, never to the line between
them. A plain distance predicate would plan a nested-loop join over every
accident-street pair, so the match is an equi-join on grid cells:

* The globe is cut into latitude bands one match radius high. Each band is cut
  into longitude cells at least as wide as the widest longitude gap two
  points in neighbouring bands can have while still lying within the radius,
  so a band near a pole has fewer, wider cells and the cells wrap at the
  antimeridian.
* Every valid street endpoint is copied into each cell of its own and both
  neighbouring bands that lies within that gap of its longitude (at most nine
  cells at city latitudes). An accident then only needs the endpoints filed
  under its own cell.
* Every distinct accident location keeps its nearest endpoint among those of
  its cell. On a dense map locations first look only a small part of the radius
  around them, where there are few endpoints; those that find none look further,
  up to the radius. The denser the map, the smaller the first
  part, so a location meets about as many endpoints on any map.
* Accidents then take the result of their location. A place with a large share
  of all accidents is searched once.

``scan_order_streets`` also needs the nearest start and the nearest end even
when one of them lies outside the radius. One search finds both; the few
locations that lack one within the radius find it by halving the globe into ever
smaller cubes, of which they follow only those that can hold it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadrisk.functions.geo import (DEG_TO_RAD, EARTH_RADIUS_KM, haversine_km,
                                    parse_decimal, valid_point)
from roadrisk.operators.sizing import DEFAULT_BROADCAST_LIMIT, broadcast_if_small
from roadrisk.session import cut_lineage

DEFAULT_RADIUS_KM = 0.3
START, END = 0, 1
# Relative slack added to cell sizes so rounding can never drop a true neighbour.
_SLACK = 1e-7
# Rough bytes per endpoint entry in the cell table (coordinates, ids, rating text).
_ENTRY_BYTES = 72


@dataclass(frozen=True)
class Grid:
    """Cell geometry for one match radius, or for one of ``parts`` equal parts of it."""

    radius_km: float
    parts: int = 1

    @property
    def angle(self) -> float:
        """The radius as a central angle in radians."""
        return min(self.radius_km / EARTH_RADIUS_KM, math.pi)

    @property
    def band_deg(self) -> float:
        """Band height in degrees, a little more than the radius."""
        return math.degrees(self.angle) * (1 + _SLACK) + 1e-12

    def band(self, lat: Column) -> Column:
        return F.floor((lat + 90.0) / (self.band_deg / self.parts))

    def lon_gap(self, band: Column) -> Column:
        """Largest longitude gap, in degrees, between two points within the radius
        when both lie in bands ``band-1 .. band+1``; 360 when every gap qualifies."""
        h = self.band_deg
        lo = F.abs((band - 1) * h - 90.0)
        hi = F.abs((band + 2) * h - 90.0)
        max_abs = F.least(F.greatest(lo, hi), F.lit(90.0))
        c_min = F.cos(max_abs * DEG_TO_RAD)
        ratio = math.sin(self.angle / 2.0) / c_min
        gap = F.degrees(2.0 * F.asin(F.least(ratio, F.lit(1.0)))) * (1 + _SLACK) + 1e-12
        return F.when((c_min <= 1e-12) | (ratio >= 1.0), F.lit(360.0)).otherwise(F.least(gap, F.lit(360.0)))

    def band_table(self, spark) -> DataFrame:
        """Geometry of every latitude band (plus one beyond each pole): band, gap, n.

        With several parts, a row holds for the ``parts`` bands that its band is cut into.

        Its size depends only on the radius (about 67,000 bands at 300 m), never
        on the data, so it is always safe to broadcast.
        """
        last = int(math.floor(180.0 / self.band_deg)) + 1
        t = spark.range(-1, last + 1).select(F.col("id").alias("band"))
        t = t.withColumn("gap", self.lon_gap(F.col("band")))
        if self.parts > 1:
            # A part of the radius spans at most that part of the gap, except around a pole.
            t = t.withColumn("gap", F.when(F.col("gap") < 360.0, F.col("gap") / self.parts).otherwise(F.col("gap")))
        return F.broadcast(t.withColumn("n", F.greatest(F.floor(F.lit(360.0) / F.col("gap")), F.lit(1))))

    def cover_cols(self, lon: Column, gap: Column, n: Column) -> Column:
        """Numbers, to be taken modulo ``n``, of every cell of a band (with longitude gap ``gap`` and ``n`` cells) holding a longitude
        within ``gap`` of ``lon``, each once. Cells are at least ``gap`` wide, so these are about three."""
        width = F.lit(360.0) / n
        first = F.floor((lon + 180.0 - gap) / width)
        last = F.floor((lon + 180.0 + gap) / width)
        return F.sequence(first, F.least(last, first + n - 1))


def street_endpoints(streets: DataFrame, id_col: str = "street_id",
                     carry: tuple[str, ...] = ("wordrating",)) -> DataFrame:
    """Two rows per street, one per valid endpoint: id, kind (0 start, 1 end), lat, lon, carried columns.

    Coordinates are texts, trimmed and read as decimals, x being latitude;
    unreadable or out-of-range points are left out.
    """
    s = streets.select(
        F.col(id_col).alias("street_id"),
        parse_decimal(F.col("startx")).alias("sx"), parse_decimal(F.col("starty")).alias("sy"),
        parse_decimal(F.col("endx")).alias("ex"), parse_decimal(F.col("endy")).alias("ey"),
        *[F.col(c) for c in carry])
    ends = s.select(
        "street_id", *carry,
        F.explode(F.array(
            F.struct(F.lit(START).alias("kind"), F.col("sx").alias("elat"), F.col("sy").alias("elon")),
            F.struct(F.lit(END).alias("kind"), F.col("ex").alias("elat"), F.col("ey").alias("elon")),
        )).alias("e"))
    return (ends.select("street_id", "e.kind", "e.elat", "e.elon", *carry)
            .where(valid_point(F.col("elat"), F.col("elon"))))


def endpoint_cells(endpoints: DataFrame, grid: Grid) -> DataFrame:
    """Copy each endpoint into every cell an accident within the radius can fall in."""
    b0 = grid.band(F.col("elat"))
    with_bands = endpoints.withColumn("band", F.explode(F.array(b0 - 1, b0, b0 + 1)))
    bands = grid.band_table(endpoints.sparkSession).withColumnRenamed("band", "_whole")
    geo = with_bands.join(bands, F.floor(F.col("band") / grid.parts) == F.col("_whole")).drop("_whole")
    cols = geo.withColumn("_at", F.explode(grid.cover_cols(F.col("elon"), F.col("gap"), F.col("n"))))
    return cols.withColumn("col", F.pmod("_at", "n")).drop("gap", "n", "_at")


def first_endpoints(endpoints: DataFrame, carry: tuple[str, ...] = ("wordrating",)) -> DataFrame:
    """Of the streets that start (or end) at one place only the lowest id, which ties prefer anyway.

    So a crossing, or a placeholder that many streets share, costs an accident one comparison.
    """
    first = endpoints.groupBy("elat", "elon", "kind").agg(F.min_by(F.struct("street_id", *carry), "street_id").alias("_street"))
    return first.select("elat", "elon", "kind", "_street.*")


def cell_number(band: Column, col: Column) -> Column:
    """A cell as one number, which sorts much faster than two columns."""
    return F.shiftleft(band, 32) + col


def cell_table(endpoints: DataFrame, grid: Grid) -> DataFrame:
    """One row (_cband, _ccol, _ccell, endpoint) per occupied cell and endpoint filed under it."""
    cells = endpoint_cells(endpoints, grid).withColumnRenamed("band", "_cband").withColumnRenamed("col", "_ccol")
    return cells.withColumn("_ccell", cell_number(F.col("_cband"), F.col("_ccol")))


def _locate(points: DataFrame, lat: str, lon: str, grid: Grid) -> DataFrame:
    """Add the number of the row's cell, and its band's longitude gap."""
    ok = valid_point(F.col(lat), F.col(lon))
    bands = grid.band_table(points.sparkSession).select(
        F.col("band").alias("_whole"), F.col("gap").alias("_dlon"), F.col("n").alias("_n"))
    located = points.withColumn("_band", F.when(ok, grid.band(F.col(lat))))
    located = located.join(bands, F.floor(F.col("_band") / grid.parts) == F.col("_whole"), "left").drop("_whole")
    col = F.pmod(F.floor((F.col(lon) + 180.0) / (F.lit(360.0) / F.col("_n"))), F.col("_n"))
    return located.withColumn("_cell", cell_number(F.col("_band"), col)).drop("_band", "_n")


#: Each search looks this many times as far as the one before, but the second only twice as far as the first.
STEP = 4
#: Endpoints that the cells of the first search may hold on average, where endpoints lie.
_FIRST_ENDPOINTS = 2.0


def search_grids(radius_km: float, searches: int) -> list[Grid]:
    """The grid of each search, from the nearest surroundings to the whole radius: one, or at least three."""
    parts = [STEP ** i for i in reversed(range(max(searches - 1, 1)))]
    if searches > 1:
        # Most places that the first search leaves find their street just beyond it.
        parts.insert(1, parts[0] // 2)
    return [Grid(radius_km, n) for n in parts]


def searches_for(endpoints: DataFrame, radius_km: float) -> int:
    """How many searches keep the first one's cells small, from the number of endpoints around a typical endpoint."""
    located = _locate(endpoints, "elat", "elon", Grid(radius_km))
    n = F.col("count").cast("double")
    around = located.groupBy("_cell").count().agg(F.sum(n * n) / F.sum(n)).first()[0] or 0.0
    # A cell of the next smaller grid holds an endpoint for every STEP * STEP of them.
    steps = math.ceil(math.log(max(around, 1.0) / _FIRST_ENDPOINTS, STEP * STEP))
    return steps + 2 if steps > 0 else 1


def prepare_cells(streets: DataFrame, radius_km: float = DEFAULT_RADIUS_KM,
                  carry: tuple[str, ...] = ("wordrating",),
                  broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> list[DataFrame]:
    """The street cell table of each search radius, persisted, measured once and hinted for broadcast when it fits.

    Jobs that match many batches against the same streets (a stream) build them once.
    """
    endpoints = first_endpoints(street_endpoints(streets, carry=carry), carry).persist()
    cells = [broadcast_if_small(_by_cell(cell_table(endpoints, grid)).persist(), _ENTRY_BYTES, broadcast_limit)[0]
             for grid in search_grids(radius_km, searches_for(endpoints, radius_km))]
    endpoints.unpersist()
    return cells


def _tasks(spark: SparkSession) -> int:
    """A stated number of partitions, as locations and cells are small but take long to search."""
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _by_cell(cells: DataFrame) -> DataFrame:
    """Keep the endpoints of a cell together, so that joins with the persisted table need not move them again."""
    return cells.repartition(_tasks(cells.sparkSession), "_ccell").sortWithinPartitions("_ccell")


def _nearest_in_cells(places: DataFrame, cells: DataFrame, grid: Grid, carry: tuple[str, ...],
                      outs: dict[str, int | None]) -> DataFrame:
    """Add structs (km, street_id, carried columns) of the nearest endpoint within the grid's part of
    the radius to distinct places (_lat, _lon), or null; ties to the lowest street_id.

    ``outs`` names the structs, each with the kind of endpoint that it is limited
    to, or None. A test in plain arithmetic (latitude gap, and longitude gap
    wrapping at the antimeridian) comes before the exact distance.
    """
    reach = grid.radius_km / grid.parts
    dlat_max = math.degrees(reach / EARTH_RADIUS_KM) * (1 + 1e-6) + 1e-9
    dlon = F.abs(F.col("elon") - F.col("_lon"))
    at = ((F.col("_cell") == F.col("_ccell"))
          & (F.abs(F.col("elat") - F.col("_lat")) <= dlat_max) & (F.least(dlon, 360.0 - dlon) <= F.col("_dlon")))
    pairs = _locate(places, "_lat", "_lon", grid).join(cells, at, "left")
    km = haversine_km(F.col("_lat"), F.col("_lon"), F.col("elat"), F.col("elon"))
    end, near = F.struct("km", "street_id", *carry), F.col("km") <= reach
    # The cell is part of the key so that the rows stay where the join has put them; last, as it tells few places apart.
    return (pairs.select("_cell", *places.columns, km.alias("km"), "street_id", "kind", *carry)
            .groupBy(*places.columns, "_cell")
            .agg(*[F.min(F.when(near if kind is None else near & (F.col("kind") == kind), end)).alias(out)
                   for out, kind in outs.items()])
            .drop("_cell"))


def _search(places: DataFrame, cells: list[DataFrame], grids: list[Grid], carry: tuple[str, ...],
            outs: dict[str, int | None]) -> DataFrame:
    """``_nearest_in_cells`` on one grid after the other; each place stops at the first that has all it looks for."""
    found, done = reduce(Column.__and__, [F.col(out).isNotNull() for out in outs]), []
    for grid, table in zip(grids, cells, strict=True):
        # Kept, since both what is found and what is not are read from it, and the search would run for each.
        near = _nearest_in_cells(places, table, grid, carry, outs).persist(StorageLevel.MEMORY_AND_DISK)
        done.append(near.where(found))
        places = near.where(~found).drop(*outs)
    done[-1] = near
    return reduce(DataFrame.unionByName, done)


def _search_locations(points: DataFrame, lat: str, lon: str, cells: list[DataFrame], radius_km: float,
                      carry: tuple[str, ...], *outs: str, **of_kind: int) -> DataFrame:
    """(_lat, _lon, ...): the nearest endpoint (``outs``) or the nearest ``of_kind``, or null, of every distinct valid location."""
    places = points.where(valid_point(F.col(lat), F.col(lon))).select(
        F.col(lat).alias("_lat"), F.col(lon).alias("_lon")).repartition(_tasks(points.sparkSession), "_lat", "_lon").distinct()
    return _search(places, cells, search_grids(radius_km, len(cells)), carry, dict.fromkeys(outs) | of_kind)


def nearest_street(points: DataFrame, streets: DataFrame, radius_km: float = DEFAULT_RADIUS_KM,
                   lat: str = "latitude", lon: str = "longitude", keep_unmatched: bool = True,
                   carry: tuple[str, ...] = ("wordrating",), out: str = "nearest",
                   broadcast_limit: int = DEFAULT_BROADCAST_LIMIT, cells: list[DataFrame] | None = None) -> DataFrame:
    """Add struct ``out`` = (km, street_id, carried columns) of the street owning the
    nearest valid endpoint within ``radius_km`` (inclusive), ties to the lowest street_id.

    Repeated rows give repeated output rows. With ``keep_unmatched`` the struct is null for rows without a
    match; otherwise those rows are dropped. Invalid points never match.
    ``cells`` may hold the tables from ``prepare_cells`` for the same radius and
    carried columns, so repeated calls skip rebuilding them.
    """
    if cells is None:
        cells = prepare_cells(streets, radius_km, carry, broadcast_limit)
    found = _search_locations(points, lat, lon, cells, radius_km, carry, out).where(F.col(out).isNotNull())
    at = (F.col(lat) == F.col("_lat")) & (F.col(lon) == F.col("_lon"))
    return points.join(found, at, "left" if keep_unmatched else "inner").drop("_lat", "_lon")


def near_street(points: DataFrame, streets: DataFrame, radius_km: float = DEFAULT_RADIUS_KM,
                lat: str = "latitude", lon: str = "longitude",
                broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Semi-join: the rows having some valid street endpoint within the radius, columns unchanged."""
    cols = points.columns
    return nearest_street(points, streets, radius_km, lat, lon, keep_unmatched=False,
                          carry=(), broadcast_limit=broadcast_limit).select(*cols)


#: Cubes have an eighth of the side of those they lie in; the largest measure about 800 km, the smallest 200 m.
_CUBE_LEVELS = 5


def _nearest_anywhere(places: DataFrame, endpoints: DataFrame, carry: tuple[str, ...], out: str) -> DataFrame:
    """``out`` of the nearest endpoint of each place's ``_kind``, however far away it is.

    Points are taken as places in space, where the straight distance grows with
    the one along the surface. From the whole globe down, each place goes on
    with the cubes whose nearest corner is no further than the far end of the
    best cube, so it meets few endpoints even if all of them are far away.
    """
    def in_space(lat: str, lon: str) -> list[Column]:
        rlat, rlon = F.col(lat) * DEG_TO_RAD, F.col(lon) * DEG_TO_RAD
        return [F.cos(rlat) * F.cos(rlon), F.cos(rlat) * F.sin(rlon), F.sin(rlat)]

    axes = range(3)
    last = 8 ** _CUBE_LEVELS
    leaves = endpoints.select("*", *[v.alias(f"_v{i}") for i, v in enumerate(in_space("elat", "elon"))]).select(
        "*", *[F.floor((F.col(f"_v{i}") + 1.0) * last).alias(f"_c{i}") for i in axes])
    # The space that the endpoints of each smallest cube take up; larger cubes are made of these.
    smallest = cut_lineage(leaves.groupBy("kind", *[f"_c{i}" for i in axes]).agg(
        *[f(f"_v{i}").alias(f"{n}{i}") for i in axes for n, f in (("_lo", F.min), ("_hi", F.max))]))

    ahead = places.select("*", *[v.alias(f"_p{i}") for i, v in enumerate(in_space("_lat", "_lon"))])
    of_place = Window.partitionBy("_lat", "_lon", "_kind")
    for level in range(_CUBE_LEVELS):
        parts = 8 ** (_CUBE_LEVELS - 1 - level)
        table = smallest.groupBy("kind", *[F.floor(F.col(f"_c{i}") / parts).alias(f"_c{i}") for i in axes]).agg(
            *[f(f"{n}{i}").alias(f"{n}{i}") for i in axes for n, f in (("_lo", F.min), ("_hi", F.max))])
        inside = F.col("kind") == F.col("_kind")
        if level:
            ahead = ahead.withColumnsRenamed({f"_c{i}": f"_in{i}" for i in axes})
            table = table.select("*", *[F.floor(F.col(f"_c{i}") / 8).alias(f"_up{i}") for i in axes])
            for i in axes:
                inside = inside & (F.col(f"_up{i}") == F.col(f"_in{i}"))
        gaps = [(F.col(f"_lo{i}") - F.col(f"_p{i}"), F.col(f"_p{i}") - F.col(f"_hi{i}")) for i in axes]
        least = sum((F.pow(F.greatest(a, b, F.lit(0.0)), 2) for a, b in gaps), F.lit(0.0))
        most = sum((F.pow(F.greatest(F.abs(a), F.abs(b)), 2) for a, b in gaps), F.lit(0.0))
        ahead = cut_lineage(
            ahead.join(table, inside).withColumns({"_least": least, "_most": most})
            .withColumn("_bound", F.min("_most").over(of_place))
            .where(F.col("_least") <= F.col("_bound") * (1 + 1e-9))
            .select(*places.columns, *[f"_p{i}" for i in axes], *[f"_c{i}" for i in axes]))
    leaf = leaves.withColumnsRenamed({f"_c{i}": f"_in{i}" for i in axes})
    inside = F.col("kind") == F.col("_kind")
    for i in axes:
        inside = inside & (F.col(f"_c{i}") == F.col(f"_in{i}"))
    km = haversine_km(F.col("_lat"), F.col("_lon"), F.col("elat"), F.col("elon"))
    return (ahead.join(leaf, inside).select(*places.columns, km.alias("km"), "street_id", *carry)
            .groupBy(*places.columns).agg(F.min(F.struct("km", "street_id", *carry)).alias(out)))


def scan_order_streets(points: DataFrame, streets: DataFrame, radius_km: float = DEFAULT_RADIUS_KM,
                       lat: str = "latitude", lon: str = "longitude",
                       carry: tuple[str, ...] = ("wordrating",),
                       broadcast_limit: int = DEFAULT_BROADCAST_LIMIT, cells: list[DataFrame] | None = None) -> DataFrame:
    """The street choice of a scan over the street file kept in order.

    For a row with some valid endpoint within the radius, S is the street with
    the nearest valid start and E the street with the nearest valid end (ties
    to the lowest street_id), each searched over all streets. The row gets
    whichever of S and E has the greater street_id (file order), even when
    that street lies outside the radius. Other rows are dropped. Adds
    ``nearest_start``, ``nearest_end`` (structs of km, street_id, carried
    columns) and ``scan`` (the chosen one). ``cells`` is as in ``nearest_street``.
    """
    if cells is None:
        cells = prepare_cells(streets, radius_km, carry, broadcast_limit)
    kinds = {"nearest_start": START, "nearest_end": END}
    both = _search_locations(points, lat, lon, cells, radius_km, carry, **kinds)
    both = cut_lineage(both.where("nearest_start IS NOT NULL OR nearest_end IS NOT NULL"))
    # Where only one kind lies within the radius, the other is looked for everywhere.
    far = both.where("nearest_start IS NULL OR nearest_end IS NULL").select(
        "_lat", "_lon", F.when(F.col("nearest_start").isNull(), START).otherwise(END).alias("_kind"))
    if not far.isEmpty():
        ends = first_endpoints(street_endpoints(streets, carry=carry), carry)
        other = cut_lineage(_nearest_anywhere(far, ends, carry, "_other")).drop("_kind")
        both = both.join(other, ["_lat", "_lon"], "left").select(
            "_lat", "_lon", *[F.coalesce(name, "_other").alias(name) for name in kinds])
    start, end = F.col("nearest_start"), F.col("nearest_end")
    pick = F.when(start.isNull(), end).when(end.isNull(), start).when(
        end["street_id"] > start["street_id"], end).otherwise(start)
    at = (F.col(lat) == F.col("_lat")) & (F.col(lon) == F.col("_lon"))
    return points.join(both.withColumn("scan", pick), at).drop("_lat", "_lon")
