"""Grid joins against brute force, on both the broadcast and the shuffle paths."""

from __future__ import annotations

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from geostar.functions import geometry as G
from geostar.operators import spatial_join as SJ
from geostar.plans import regional as RG
from geostar.plans import trips as TR
from geostar.sources.tables import scan_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def shuffle_only(monkeypatch):
    """Force every layer onto the shuffle path."""
    monkeypatch.setattr(SJ, "BROADCAST_MAX_ROWS", 0)


def _brute_pip(spark, data):
    t = TR.taxi_trips(scan_table(spark, data, "taxi_services"), None, ["initial_point", "final_point"])
    ends = t.select("id", F.lit("initial").alias("end"), F.col("initial_point").alias("pt")).unionByName(
        t.select("id", F.lit("final").alias("end"), F.col("final_point").alias("pt")))
    par = scan_table(spark, data, "parishes")
    return ends.crossJoin(par).where(G.st_contains_point("geom", "pt")).select("id", "end", "freguesia", "concelho")


def test_point_in_parish_equals_brute_force(spark, sf001):
    trips = scan_table(spark, sf001, "taxi_services")
    got = TR.point_in_parish_join(trips, scan_table(spark, sf001, "parishes"))
    assert _rows(got) == _rows(_brute_pip(spark, sf001))


def test_point_in_parish_shuffle_path(spark, sf001, shuffle_only):
    trips = scan_table(spark, sf001, "taxi_services")
    got = TR.point_in_parish_join(trips, scan_table(spark, sf001, "parishes"))
    assert _rows(got) == _rows(_brute_pip(spark, sf001))


def test_odd_rows_point_in_parish(spark, data_root):
    odd = f"{data_root}/odd"
    got = TR.point_in_parish_join(scan_table(spark, odd, "taxi_services"), scan_table(spark, odd, "parishes"))
    assert _rows(got) == _rows(_brute_pip(spark, odd))


def test_stand_lookups_same_on_both_paths(spark, sf001, monkeypatch):
    trips = scan_table(spark, sf001, "taxi_services")
    stands = scan_table(spark, sf001, "taxi_stands")
    small = [_rows(TR.snap_to_stand(trips, stands)), _rows(TR.any_stand_within(trips, stands)),
             _rows(TR.nearest_stand_join(trips, stands))]
    monkeypatch.setattr(SJ, "BROADCAST_MAX_ROWS", 0)
    monkeypatch.setattr(SJ, "PLANAR_MAX_SITES", 0)
    large = [_rows(TR.snap_to_stand(trips, stands)), _rows(TR.any_stand_within(trips, stands)),
             _rows(TR.nearest_stand_join(trips, stands))]
    assert small == large


def test_roads_in_towns_equals_brute_force(spark, sf001):
    towns = scan_table(spark, sf001, "towns")
    roads = scan_table(spark, sf001, "roads")
    got = RG.roads_in_towns(towns, roads)
    brute = towns.select("gid", "geom").crossJoin(roads.select(F.col("gid").alias("rg"), F.col("geom").alias("rgeom"))).where(
        G.st_contains_shape("geom", "rgeom", "lines")).select(F.col("gid").alias("town_gid"), F.col("rg").alias("road_gid"))
    assert _rows(got) == _rows(brute)
    assert got.count() > 0


def test_areas_near_roads_equals_brute_force(spark, sf01):
    areas = scan_table(spark, sf01, "voting_areas")
    roads = scan_table(spark, sf01, "roads").limit(300)
    got = RG.areas_near_roads(areas, roads)
    brute = areas.select("id", "geom").crossJoin(roads.select("gid", F.col("geom").alias("rgeom"))).where(
        G.st_dwithin("geom", "polygons", "rgeom", "lines", 50.0)).select(F.col("id").alias("area_id"), F.col("gid").alias("road_gid"))
    assert _rows(got) == _rows(brute)


def test_vote_share_pairs_equal_brute_force(spark, sf01):
    towns = scan_table(spark, sf01, "towns")
    areas = scan_table(spark, sf01, "voting_areas")
    got = RG.contains_pairs(towns.select("gid", "geom"), areas.select("id", "geom"), "geom", "polygons").select("gid", "r_id")
    brute = towns.select("gid", "geom").crossJoin(areas.select(F.col("id").alias("r_id"), F.col("geom").alias("ageom"))).where(
        G.st_contains_shape("geom", "ageom", "polygons")).select("gid", "r_id")
    assert _rows(got) == _rows(brute)


PT = "struct<x:double,y:double>"


@settings(max_examples=6, deadline=None)
@given(
    pts=st.lists(st.tuples(st.integers(-30, 30), st.integers(-30, 30)), min_size=1, max_size=40),
    boxes=st.lists(st.tuples(st.integers(-30, 30), st.integers(-30, 30), st.integers(1, 25), st.integers(1, 25)),
                   min_size=1, max_size=8),
    cell=st.sampled_from([1.0, 3.0, 7.5, 50.0]),
    d=st.sampled_from([0.0, 2.0, 5.0]),
)
def test_grid_distance_join_equals_filtered_cross_join(spark, pts, boxes, cell, d):
    # Made-up points and rectangles: the pair set must not depend on the cell size.
    left = spark.createDataFrame([(i, {"x": float(x), "y": float(y)}) for i, (x, y) in enumerate(pts)], f"pid int, geom {PT}")
    polys = []
    for j, (x, y, w, h) in enumerate(boxes):
        r = [{"x": float(a), "y": float(b)} for a, b in ((x, y), (x + w, y), (x + w, y + h), (x, y + h), (x, y))]
        polys.append((j, [[r]]))
    right = spark.createDataFrame(polys, f"bid int, geom array<array<array<{PT}>>>")
    got = RG.within_pairs(left, "geom", "point", right, "geom", "polygons", d, cell=cell).select("pid", "r_bid")
    brute = left.crossJoin(right.select("bid", F.col("geom").alias("g2"))).where(
        G.st_dwithin("geom", "point", "g2", "polygons", d)).select("pid", "bid")
    assert _rows(got) == _rows(brute)


def test_within_test_agrees_with_exact_distance(spark, sf001):
    areas = scan_table(spark, sf001, "voting_areas").select("id", "geom")
    roads = scan_table(spark, sf001, "roads").select("gid", F.col("geom").alias("rgeom"))
    pubs = scan_table(spark, sf001, "pubs").select(F.col("gid").alias("pid"), F.col("geom").alias("pgeom"))
    pairs = areas.crossJoin(roads).crossJoin(pubs.limit(5))
    a = G.shape("geom", "polygons")
    r = G.shape("rgeom", "lines")
    p = G.shape("pgeom", "point")
    checks = []
    for d in (0.0, 50.0, 500.0, 5000.0):
        for strict in (False, True):
            def exact(x, y):
                dist = G.shape_distance(x, y)
                return dist < d if strict else dist <= d
            checks.append(F.count_if(G.shape_dwithin(a, r, d, strict) != exact(a, r)))
            checks.append(F.count_if(G.shape_dwithin(a, p, d, strict) != exact(a, p)))
            checks.append(F.count_if(G.shape_dwithin(r, p, d, strict) != exact(r, p)))
    assert all(v == 0 for v in pairs.agg(*checks).first())


@settings(max_examples=8, deadline=None)
@given(
    sites=st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), min_size=1, max_size=25),
    pts=st.lists(st.tuples(st.integers(-200, 200), st.integers(-200, 200)), min_size=1, max_size=30),
)
def test_pruned_nearest_equals_brute_force(spark, sites, pts):
    # Made-up sites and points; points reach far outside the sites' grid, and
    # integer coordinates make exact ties common.
    s = spark.createDataFrame([(i + 1, {"x": float(x), "y": float(y)}) for i, (x, y) in enumerate(sites)],
                              "id bigint, location struct<x:double,y:double>")
    p = spark.createDataFrame([(i, {"x": float(x), "y": float(y)}) for i, (x, y) in enumerate(pts)],
                              "pid bigint, pt struct<x:double,y:double>")
    got = dict(SJ.PlanarSites(s, "location", "id").nearest(p, "pt", "sid").select("pid", "sid").collect())
    for i, (x, y) in enumerate(pts):
        best = min(((sx - x) ** 2 + (sy - y) ** 2, j + 1) for j, (sx, sy) in enumerate(sites))
        assert got[i] == best[1], (x, y, got[i], best)


@pytest.mark.parametrize("most", [1000, 0])
@pytest.mark.parametrize("spread", [0.2, 180.0])
def test_nearest_on_the_sphere_equals_brute_force(spark, monkeypatch, most, spread):
    """Over a town at the date line and over the whole globe, poles included."""
    monkeypatch.setattr(SJ, "PLANAR_MAX_SITES", most)
    rng = random.Random(int(spread))
    wrap = lambda x: (x + 180) % 360 - 180
    place = lambda: (wrap(180 + rng.uniform(-spread, spread)), rng.uniform(-spread / 2, spread / 2))
    sites = [(i, place()) for i in range(40)] + [(99, (0.0, 90.0)), (98, None), (97, (float("nan"), 0.0))]
    sites += [(100 + i, p) for i, p in sites[:5]]
    points = [(i, place()) for i in range(200)] + [(200, (12.0, 90.0)), (201, (0.0, -90.0)), (202, None), (203, (float("nan"), 1.0)), (204, (1.0, None))] + [(300 + i, (0.0, 0.0)) for i in range(9)]
    schema = "id bigint, p struct<x: double, y: double>"
    df, layer = spark.createDataFrame(points, schema), spark.createDataFrame(sites, schema)
    got = {r.id: r.near for r in SJ.PlanarSites(layer, "p", "id", sphere=True).measured(df, "p", "near").collect()}

    def metres(a, b):
        (x, y), (u, v) = (map(math.radians, p) for p in (a, b))
        return 2 * G.EARTH_RADIUS_M * math.asin(min(1, math.sqrt(math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2)))

    real = [(i, p) for i, p in sites if p and p[0] == p[0]]
    assert len(got) == len(points)
    for i, p in points:
        if p is None or None in p or p[0] != p[0]:
            assert got[i] is None
        else:
            d, site = min((metres(p, q), k) for k, q in real)
            assert abs(got[i].d - d) < 1e-3 and (got[i].id == site or i in (200, 201))
    assert SJ.PlanarSites(layer.limit(0), "p", "id", sphere=True).measured(df, "p", "near").where("near IS NOT NULL").count() == 0


def test_nearest_sphere_job_agrees_with_snapping(spark, sf001):
    trips, stands = (scan_table(spark, sf001, t) for t in ("taxi_services", "taxi_stands"))
    far = {r.id: r for r in TR.nearest_stand_sphere(trips, stands).collect()}
    near = TR.snap_to_stand(trips, stands).where("initial_m IS NOT NULL OR final_m IS NOT NULL").collect()
    assert near and all((r.initial_m is None or far[r.id][1:3] == r[1:3]) and (r.final_m is None or far[r.id][3:] == r[3:]) for r in near)
    assert all((r.initial_m is None) == (r.initial_stand_id is None) for r in far.values())


def _ring(corners):
    return [(float(x), float(y)) for x, y in corners]


@pytest.mark.parametrize("rows", [SJ.BROADCAST_MAX_ROWS, 0])
def test_cut_polygons_hold_the_same_points(spark, monkeypatch, rows):
    """Corners, sides and points often lie on the grid's lines; rings may cross themselves."""
    monkeypatch.setattr(SJ, "BROADCAST_MAX_ROWS", rows)
    rnd = random.Random(5)
    half = lambda: rnd.randrange(-8, 9) / 2
    shapes = [(i, [[_ring((half(), half()) for _ in range(rnd.randrange(3, 9))) for _ in range(rnd.randrange(1, 3))]])
              for i in range(60)]
    points = [(i, (rnd.randrange(-18, 19) / 4, rnd.randrange(-18, 19) / 4)) for i in range(300)] + [(300, None)]
    layer = spark.createDataFrame(shapes, "pid int, geom array<array<array<struct<x: double, y: double>>>>")
    pts = spark.createDataFrame(points, "id int, p struct<x: double, y: double>")
    want = _rows(pts.crossJoin(layer).where(G.st_contains_point("geom", "p")).select("id", "pid"))
    lookup = SJ.PolygonLookup(layer, "geom", ["pid"], 1.0)
    assert lookup.small == (rows > 0)
    assert _rows(lookup.all(pts, "p").select("id", "pid")) == want
    first = {r.id: r.f.pid if r.f else None for r in lookup.first(pts, "p", "f").collect()}
    assert first == {i: min((p for j, p in want if j == i), default=None) for i, _ in points}


def test_polygons_with_many_corners_send_each_edge_about_once(spark):
    """100 stars of 10,000 corners: what is sent grows with edges plus cells, not with their product."""
    corners, layer = 10_000, spark.range(100, numPartitions=8)
    angle = lambda k: k * F.lit(2 * math.pi / corners)
    radius = lambda k: F.lit(4.0) + F.sin(angle(k) * 7) + (k % 2) * 0.01
    ring = F.transform(F.sequence(F.lit(0), F.lit(corners - 1)), lambda k: G.point(
        (F.col("id") % 10) * 10.0 + radius(k) * F.cos(angle(k)), F.floor(F.col("id") / 10) * 10.0 + radius(k) * F.sin(angle(k))))
    layer = layer.select(F.col("id").alias("pid"), F.array(F.array(ring)).alias("geom"))
    lookup = SJ.PolygonLookup(layer, "geom", ["pid"], 0.5)
    sent = lookup.cells.agg(F.sum(F.size("_edges")).alias("edges"), F.count("*").alias("cells")).first()
    assert sent.edges < 2 * 100 * corners + sent.cells

    rnd = random.Random(6)
    points = [(i, (rnd.uniform(-6, 96), rnd.uniform(-6, 96))) for i in range(2000)]
    got = _rows(lookup.all(spark.createDataFrame(points, "id int, p struct<x: double, y: double>"), "p").select("id", "pid"))

    def inside(x, y, pid):
        dx, dy = x - pid % 10 * 10, y - pid // 10 * 10
        a = math.atan2(dy, dx) % (2 * math.pi)
        edge = 4 + math.sin(7 * a)
        r = math.hypot(dx, dy)
        return None if edge - 0.01 < r < edge + 0.02 else r < edge

    near = {(i, pid): inside(x, y, pid) for i, (x, y) in points for pid in range(100)}
    assert {k for k in got if near[k] is not None} == {k for k, held in near.items() if held}


@pytest.mark.parametrize("sphere", [False, True])
def test_few_sites_are_compared_with_each_point(spark, sphere):
    rnd = random.Random(3)
    sites = spark.createDataFrame([(i, (rnd.uniform(-8.7, -8.5), rnd.uniform(41.1, 41.3))) for i in range(63)],
                                  "id long, location struct<x: double, y: double>")
    near = SJ.PlanarSites(sites, "location", "id", sphere=sphere)
    inner = near.table.where(F.col("_cx").between(near.gx[0] + 1, near.gx[1] - 1) & F.col("_cy").between(near.gy[0] + 1, near.gy[1] - 1))
    assert inner.agg(F.avg(F.size("_cands"))).first()[0] < 5
