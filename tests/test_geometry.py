"""Known-answer cases for the geometry expressions."""

from __future__ import annotations

import pytest

from geostar.functions import geometry as G
from geostar.functions import time as TM

PT = "struct<x:double,y:double>"
POLY = f"array<array<array<{PT}>>>"
LINE = f"array<array<{PT}>>"


def P(x, y):
    return {"x": float(x), "y": float(y)}


def ring(*pts):
    r = [P(*p) for p in pts]
    return r + [r[0]]


FRAME = [[ring((0, 0), (10, 0), (10, 10), (0, 10)), ring((4, 4), (6, 4), (6, 6), (4, 6))]]
ELL = [[ring((0, 0), (10, 0), (10, 4), (4, 4), (4, 10), (0, 10))]]
TRIANGLE = [[ring((0, 0), (4, 0), (0, 3))]]


@pytest.fixture(scope="module")
def shapes(spark):
    return spark.createDataFrame([(1, FRAME), (2, ELL), (3, TRIANGLE), (4, None)], f"id int, geom {POLY}")


def test_area_perimeter_rings(shapes):
    got = {r.id: (r.a, r.p, r.n) for r in shapes.select(
        "id", G.st_area("geom").alias("a"), G.st_perimeter("geom").alias("p"), G.st_nrings("geom").alias("n")
    ).collect()}
    assert got[1] == (96.0, 48.0, 2)
    assert got[2] == (64.0, 40.0, 1)
    assert got[3] == (6.0, 12.0, 1)
    assert got[4] == (None, None, None)


def test_point_in_polygon_interior_only(spark, shapes):
    pts = spark.createDataFrame([(1, P(1, 1)), (2, P(5, 5)), (3, P(0, 5)), (4, P(4, 5)), (5, None)], f"pid int, pt {PT}")
    got = {r.pid: r.v for r in shapes.where("id = 1").crossJoin(pts).select(
        "pid", G.st_contains_point("geom", "pt").alias("v")).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False, 5: None}


def test_polygon_point_distance(spark, shapes):
    pts = spark.createDataFrame([(1, P(1, 1)), (2, P(5, 5)), (3, P(13, 14))], f"pid int, pt {PT}")
    got = {r.pid: r.d for r in shapes.where("id = 1").crossJoin(pts).select(
        "pid", G.st_distance("geom", "polygons", "pt", "point").alias("d")).collect()}
    assert got == {1: 0.0, 2: 1.0, 3: 5.0}


def test_line_crossing_polygon_has_zero_distance(spark, shapes):
    line = spark.createDataFrame([([[P(-1, 1), P(11, 1)]],)], f"l {LINE}")
    d = shapes.where("id = 1").crossJoin(line).select(G.st_distance("geom", "polygons", "l", "lines")).first()[0]
    assert d == 0.0


def test_line_containment_in_concave_polygon(spark, shapes):
    lines = spark.createDataFrame(
        [(1, [[P(9, 3), P(3, 9)]]), (2, [[P(0, 0), P(10, 0)]]), (3, [[P(1, 1), P(3, 2)]])], f"lid int, l {LINE}"
    )
    got = {(r.id, r.lid): r.c for r in shapes.where("id in (1, 2)").crossJoin(lines).select(
        "id", "lid", G.st_contains_shape("geom", "l", "lines").alias("c")).collect()}
    assert got[(2, 1)] is False  # both ends inside the ell, the middle is not
    assert got[(1, 2)] is False  # along the boundary only
    assert got[(1, 3)] is True
    assert got[(2, 3)] is True


def test_polygon_containment_with_hole(spark, shapes):
    cands = spark.createDataFrame(
        [(1, [[ring((3, 3), (7, 3), (7, 7), (3, 7))]]), (2, FRAME), (3, [[ring((1, 1), (2, 1), (2, 2))]])],
        f"sid int, s {POLY}",
    )
    got = {r.sid: r.c for r in shapes.where("id = 1").crossJoin(cands).select(
        "sid", G.st_contains_shape("geom", "s", "polygons").alias("c")).collect()}
    assert got == {1: False, 2: True, 3: True}


def test_distance_within_inclusive_and_strict(spark):
    df = spark.createDataFrame([(P(0, 0), P(3, 4))], f"a {PT}, b {PT}")
    r = df.select(G.st_dwithin("a", "point", "b", "point", 5.0).alias("i"),
                  G.st_dwithin("a", "point", "b", "point", 5.0, strict=True).alias("s")).first()
    assert (r.i, r.s) == (True, False)


def test_sphere_distance(spark):
    df = spark.createDataFrame([(P(0, 0), P(0, 1)), (None, P(0, 1))], f"a {PT}, b {PT}")
    got = [r[0] for r in df.select(G.st_distance_sphere("a", "b")).collect()]
    assert got[0] == pytest.approx(111195.080, abs=1e-3)
    assert got[1] is None


def test_whole_minutes_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(89,), (90,), (150,), (-90,), (None,)], "s long")
    assert [r[0] for r in df.select(TM.whole_minutes("s")).collect()] == [1, 2, 3, -2, None]


def test_time_parts_by_zone(spark):
    df = spark.createDataFrame([(1433214000,)], "e long")
    utc = TM.time_parts("e")
    lis = TM.time_parts("e", "Europe/Lisbon")
    r = df.select(utc["hour"], utc["day"], utc["month"], lis["hour"]).first()
    assert tuple(r) == (3, 2, 6, 4)
