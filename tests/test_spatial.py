"""The grid match against hand-made streets and against an exhaustive search."""

from __future__ import annotations

import math
import random

from roadrisk.operators import spatial
from roadrisk.plans import match

ACC = "id long, latitude double, longitude double"
STREETS = "street_id long, startx string, starty string, endx string, endy string, wordrating string"


def _streets(spark, rows):
    return spark.createDataFrame(rows, STREETS)


def _nearest(spark, accidents, streets, radius=0.3):
    a = spark.createDataFrame(accidents, ACC)
    out = spatial.nearest_street(a, _streets(spark, streets), radius)
    return [(r["id"], None if r["nearest"] is None else (r["nearest"]["street_id"], round(r["nearest"]["km"], 6),
                                                          r["nearest"]["wordrating"]))
            for r in out.orderBy("id").collect()]


def test_just_inside_and_outside(spark):
    assert _nearest(spark, [(1, 40.7, -74.0)], [(10, "40.7026", "-74.0", "40.71", "-74.0", "good")]) == \
        [(1, (10, 0.289107, "good"))]
    assert _nearest(spark, [(1, 40.7, -74.0)], [(10, "40.7027", "-74.0", "40.71", "-74.0", "good")]) == [(1, None)]


def test_mid_block_does_not_match(spark):
    assert _nearest(spark, [(1, 40.7, -74.0)], [(10, "40.695", "-74.0", "40.705", "-74.0", "good")]) == [(1, None)]


def test_tie_goes_to_lowest_street_and_repeats_are_kept(spark):
    streets = [(11, "40.701", "-74.0", "40.71", "-74.0", "fair"), (10, "40.701", "-74.0", "40.71", "-74.0", "good")]
    got = _nearest(spark, [(1, 40.7, -74.0), (1, 40.7, -74.0)], streets)
    assert got == [(1, (10, 0.111195, "good")), (1, (10, 0.111195, "good"))]


def test_invalid_points_and_dirty_coordinates(spark):
    streets = [(10, " 40.701", "-74.0", "NaN", "", "good"), (11, "0.000000", "0.000000", "x", "-74.0", "poor")]
    accidents = [(1, None, -74.0), (2, float("nan"), -74.0), (3, 95.0, 0.0), (4, 0.0, 0.0), (5, 40.7, -74.0)]
    assert _nearest(spark, accidents, streets) == [
        (1, None), (2, None), (3, None), (4, (11, 0.0, "poor")), (5, (10, 0.111195, "good"))]


def test_a_crowded_place_is_searched_once(spark):
    a = spark.createDataFrame([(i, 40.7, -74.0) for i in range(500)] + [(500, 40.702, -74.0)], ACC)
    s = _streets(spark, [(10, "40.7001", "-74.0", "40.71", "-74.0", "good")])
    cells = spatial.prepare_cells(s)
    places = spatial._search_locations(a, "latitude", "longitude", cells, 0.3, ("wordrating",), "nearest")
    assert sorted((r["_lat"], r["nearest"]["street_id"]) for r in places.collect()) == [(40.7, 10), (40.702, 10)]
    assert spatial.nearest_street(a, s, cells=cells).where("nearest.street_id = 10").count() == 501


def test_a_dense_map_gives_a_location_no_more_to_search(spark):
    # Made-up maps of one town, the second with 64 times as many streets.
    rng = random.Random(8)
    point = lambda: (44 + rng.random() / 50, -79 + rng.random() / 50)
    acc = [(i, *point()) for i in range(50)]
    for n in (100, 6400):
        streets = [(i, *map(repr, point() + point()), "good") for i in range(n)]
        first = spatial.prepare_cells(_streets(spark, streets))[0]
        assert first.count() / first.select("_cband", "_ccol").distinct().count() < 30
        got = [(i, None if s is None else s[0]) for i, s in _nearest(spark, acc, streets)]
        assert got == _brute(acc, streets, 0.3)


def test_one_search_finds_the_nearest_start_and_the_nearest_end(spark):
    # Made-up streets of one town; both choices of a street may share their cells.
    rng = random.Random(9)
    point = lambda: (44 + rng.random() / 50, -79 + rng.random() / 50)
    acc, streets = [(i, *point()) for i in range(80)], [(i, *map(repr, point() + point()), "good") for i in range(60)]
    a, s = spark.createDataFrame(acc, ACC), _streets(spark, streets)
    cells = spatial.prepare_cells(s)
    both = spatial._search_locations(a, "latitude", "longitude", cells, 0.3, (), start=spatial.START, end=spatial.END)
    got = {r["_lat"]: tuple(r[kind] and r[kind]["street_id"] for kind in ("start", "end")) for r in both.collect()}
    want = [[sid for _, sid in _brute(acc, [(i, *2 * xy[at:at + 2], w) for i, *xy, w in streets], 0.3)] for at in (0, 2)]
    assert got == {la: found for (_, la, _), found in zip(acc, zip(*want))}
    shared, own = (spatial.scan_order_streets(a, s, cells=c).select("id", "scan.street_id") for c in (cells, None))
    assert sorted(shared.collect()) == sorted(own.collect())


def test_no_streets(spark):
    assert _nearest(spark, [(1, 40.7, -74.0)], []) == [(1, None)]


def test_scan_order_picks_later_street_even_outside_radius(spark):
    streets = [(10, "40.701", "-74.0", "40.71", "-74.0", "good"), (11, "40.72", "-74.0", "40.705", "-74.0", "poor")]
    a = spark.createDataFrame([(1, 40.7, -74.0)], ACC)
    r = spatial.scan_order_streets(a, _streets(spark, streets)).collect()[0]
    assert (r["scan"]["street_id"], r["scan"]["wordrating"]) == (11, "poor")
    assert round(r["nearest_end"]["km"], 6) == 0.555975


def test_disagreements_prepare_the_street_cells_once(spark, tmp_path, monkeypatch):
    streets = [(10, "40.701", "-74.0", "40.71", "-74.0", "good"), (11, "40.72", "-74.0", "40.705", "-74.0", "poor")]
    _streets(spark, streets).write.parquet(f"{tmp_path}/segments.parquet")
    spark.createDataFrame([(1, 40.7, -74.0)], ACC).withColumnRenamed("id", "collision_id").write.parquet(f"{tmp_path}/collisions.parquet")
    prepare, built = spatial.prepare_cells, []
    monkeypatch.setattr(spatial, "prepare_cells", lambda *args: built.append(args) or prepare(*args))
    r = match.match_mode_disagreements(spark, str(tmp_path)).collect()
    assert [(x["nearest_street_id"], x["scan_street_id"]) for x in r] == [(10, 11)] and len(built) == 1


def test_shuffled_cells_give_the_same_streets(spark):
    rng = random.Random(2)
    a = spark.createDataFrame([(i, 44 + rng.random() / 50, -79 + rng.random() / 50) for i in range(200)], ACC)
    s = _streets(spark, [(i, *[str(c + rng.random() / 50) for c in (44, -79, 44, -79)], "good") for i in range(100)])
    small, large = (spatial.nearest_street(a, s, broadcast_limit=limit).select("id", "nearest.street_id")
                    for limit in (1 << 26, 0))
    assert sorted(small.collect()) == sorted(large.collect())
    assert small.where("street_id IS NOT NULL").count() > 50


def test_scan_order_with_placeholder_ends_equals_exhaustive_search(spark):
    # Made-up streets, every third of which has the placeholder 0/0 as its end.
    rng = random.Random(4)
    acc = [(i, 44 + rng.random() / 20, -79 + rng.random() / 20) for i in range(60)]
    streets = [(i, 44 + rng.random() / 20, -79 + rng.random() / 20,
                *((0.0, 0.0) if i % 3 == 0 else (44 + rng.random() / 20, -79 + rng.random() / 20))) for i in range(60)]
    got = {r["id"]: r["scan"]["street_id"] for r in spatial.scan_order_streets(
        spark.createDataFrame(acc, ACC), _streets(spark, [(s[0], *map(repr, s[1:]), "good") for s in streets])).collect()}
    want = {}
    for i, la, lo in acc:
        nearest = [min((_km(la, lo, s[at], s[at + 1]), s[0]) for s in streets) for at in (1, 3)]
        if min(nearest)[0] <= 0.3:
            want[i] = max(sid for _, sid in nearest)
    assert len(want) > 10 and got == want


def _km(a1, o1, a2, o2):
    chord = math.dist(*[(math.cos(a) * math.cos(o), math.cos(a) * math.sin(o), math.sin(a))
                        for a, o in ((math.radians(a1), math.radians(o1)), (math.radians(a2), math.radians(o2)))])
    return 2 * 6371.0 * math.asin(chord / 2)


def _brute(acc, streets, radius):
    out = []
    for i, la, lo in acc:
        best = None
        for sid, sx, sy, ex, ey, _ in streets:
            for x, y in ((float(sx), float(sy)), (float(ex), float(ey))):
                k = _km(la, lo, x, y)
                if k <= radius and (best is None or (k, sid) < best):
                    best = (k, sid)
        out.append((i, None if best is None else best[1]))
    return out


def test_grid_equals_exhaustive_search_near_poles_and_antimeridian(spark):
    # Random points clustered where cells are hardest: by the antimeridian, the equator and both poles.
    rng = random.Random(7)
    centres = [(0.0, 179.999), (0.0, -179.999), (89.995, 10.0), (-89.99, -120.0), (44.1, -79.6)]
    acc, streets = [], []
    for i in range(400):
        la, lo = rng.choice(centres)
        acc.append((i, max(-90.0, min(90.0, la + rng.uniform(-0.01, 0.01))),
                    ((lo + rng.uniform(-0.01, 0.01) + 180) % 360) - 180))
    for j in range(300):
        la, lo = rng.choice(centres)
        pts = [(max(-90.0, min(90.0, la + rng.uniform(-0.01, 0.01))), ((lo + rng.uniform(-0.01, 0.01) + 180) % 360) - 180)
               for _ in range(2)]
        streets.append((j, repr(pts[0][0]), repr(pts[0][1]), repr(pts[1][0]), repr(pts[1][1]), "good"))
    for radius in (0.3, 1.5):
        got = [(i, None if n is None else n[0]) for i, n in _nearest(spark, acc, streets, radius)]
        assert got == _brute(acc, streets, radius)


def test_plan_is_an_equi_join_without_python(spark):
    a = spark.createDataFrame([(1, 40.7, -74.0)], ACC)
    s = _streets(spark, [(10, "40.701", "-74.0", "40.71", "-74.0", "good")])
    plan = spatial.nearest_street(a, s)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "EvalPython" not in plan


def test_scan_order_without_a_bound_searches_outwards(spark):
    # The only street within reach has no readable end point, so the nearest end lies ~100 km away.
    streets = [(10, "40.701", "-74.0", "NaN", "-74.0", "good"), (11, "41.5", "-74.0", "41.6", "-74.0", "fair")]
    a = spark.createDataFrame([(1, 40.7, -74.0)], ACC)
    r = spatial.scan_order_streets(a, _streets(spark, streets)).collect()[0]
    assert r["nearest_start"]["street_id"] == 10 and r["nearest_end"]["street_id"] == 11
    assert abs(r["nearest_end"]["km"] - 100.0755) < 0.001
    assert (r["scan"]["street_id"], r["scan"]["wordrating"]) == (11, "fair")


def test_far_streets_equal_exhaustive_search(spark):
    # Made-up points: a town, some places with swapped coordinates, and one at 0/0.
    rng = random.Random(5)
    town = [(i, 44 + rng.random() / 5, -79 + rng.random() / 5) for i in range(400)]
    places = [(-79 + rng.random(), 44 + rng.random(), 1) for _ in range(20)] + [(0.0, 0.0, 1), (44.1, -78.0, 1)]
    ends = spark.createDataFrame([(*s, 1) for s in town] + [(999, 0.0, 0.0, 0)], "street_id long, elat double, elon double, kind int")
    found = spatial._nearest_anywhere(spark.createDataFrame(places, "_lat double, _lon double, _kind int"), ends, (), "street")
    got = {(r["_lat"], r["_lon"]): r["street"]["street_id"] for r in found.collect()}
    assert got == {(la, lo): min((_km(la, lo, *s[1:]), s[0]) for s in town)[1] for la, lo, _ in places}
