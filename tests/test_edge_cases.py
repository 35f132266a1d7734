"""Known answers for shapes with several parts, filled holes, the date line and empty right sides."""

from __future__ import annotations

from pyspark.sql import functions as F

from geostar.functions import geometry as G
from geostar.operators.relational import not_in
from geostar.operators.spatial_join import PlanarSites, sites_within_sphere

POINT = "struct<x:double,y:double>"


def _ring(x0, y0, x1, y1):
    return [{"x": float(x), "y": float(y)} for x, y in ((x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0))]


def _line(*xy):
    return [{"x": float(x), "y": float(y)} for x, y in xy]


def test_second_part_deep_inside_is_at_distance_zero(spark):
    road = [_line((-500, -500), (-400, -400)), _line((50, 50), (52, 50))]  # far off, then deep inside
    df = spark.createDataFrame([(road, [[_ring(0, 0, 100, 100)]])], f"road array<array<{POINT}>>, area array<array<array<{POINT}>>>")
    row = df.select(
        G.st_dwithin("road", "lines", "area", "polygons", 10), G.st_dwithin("area", "polygons", "road", "lines", 10),
        G.st_distance("road", "lines", "area", "polygons"), G.st_distance("area", "polygons", "road", "lines"),
    ).first()
    assert tuple(row) == (True, True, 0.0, 0.0)


def test_polygon_that_fills_a_hole_is_not_contained(spark):
    holed = [[_ring(0, 0, 10, 10), _ring(4, 4, 6, 6)]]
    df = spark.createDataFrame(
        [(holed, [[_ring(4, 4, 6, 6)]], [[_ring(1, 1, 2, 2)]])], ", ".join(f"{c} array<array<array<{POINT}>>>" for c in "abc")
    )
    row = df.select(*[G.st_contains_shape("a", c, "polygons") for c in "bca"]).first()
    assert tuple(row) == (False, True, True)


def test_site_across_the_date_line_is_found(spark):
    pt = lambda x: {"x": x, "y": 0.0}
    points = spark.createDataFrame([(1, pt(179.9995)), (2, pt(-179.9995)), (3, pt(0.0))], f"id int, p {POINT}")
    sites = spark.createDataFrame([(7, pt(-179.9999)), (8, pt(179.9))], f"sid int, s {POINT}")
    got = sites_within_sphere(points, "p", sites, "s", "sid", 150.0, True, "near", "nearest")
    assert {r.id: r.near and r.near.id for r in got.collect()} == {1: 7, 2: 7, 3: None}


def test_not_in_nothing_keeps_every_row(spark):
    left = spark.createDataFrame([(1,), (None,)], "k int")
    assert not_in(left, left.limit(0), "k", "k").count() == 2
    assert [r.k for r in not_in(left, spark.createDataFrame([(2,)], "k int"), "k", "k").collect()] == [1]


def test_nearest_of_several_hundred_sites(spark):
    sites = spark.range(500).select(
        "id", F.struct((F.col("id") * 37 % 101).cast("double").alias("x"), (F.col("id") * 61 % 97).cast("double").alias("y")).alias("s")
    )
    points = spark.range(200).select(
        F.col("id").alias("p_id"), F.struct((F.col("id") * 13 % 89 + 0.3).alias("x"), (F.col("id") * 29 % 400 - 150.2).alias("y")).alias("p")
    )
    got = {r.p_id: r.near for r in PlanarSites(sites, "s", "id").nearest(points, "p", "near").collect()}
    at = [(r.id, r.s.x, r.s.y) for r in sites.collect()]
    for r in points.collect():
        assert got[r.p_id] == min(at, key=lambda s: ((s[1] - r.p.x) ** 2 + (s[2] - r.p.y) ** 2, s[0]))[0]
