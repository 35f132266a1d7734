"""Containment, clipping and overlap of shapes against exact fractions and known sums."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

import geostar.functions.geometry as G
from geostar.functions.overlay import shared_area
from geostar.plans import regional as RG
from geostar.sources.tables import scan_table


def _ring(points):
    return [(float(x), float(y)) for x, y in [*points, points[0]]]


def _convex(rng: random.Random, corners: int) -> list[tuple[float, float]]:
    """Corners on a circle, rounded to doubles that no short decimal gives."""
    turns = sorted(rng.random() for _ in range(corners))
    cx, cy, r = rng.uniform(-9, 9), rng.uniform(-9, 9), rng.uniform(0.1, 5)
    return [(cx + r * float(np.cos(2 * np.pi * t)), cy + r * float(np.sin(2 * np.pi * t))) for t in turns]


def test_shapes_hold_what_their_corners_span(spark):
    rng = random.Random(3)
    rows = []
    for i in range(150):
        c = _convex(rng, rng.randint(5, 9))
        three = [c[k] for k in sorted(rng.sample(range(len(c)), 3))]
        k = rng.randrange(len(c))
        middle = (sum(x for x, _ in c) / len(c), sum(y for _, y in c) / len(c))
        beyond = (2 * c[k][0] - middle[0], 2 * c[k][1] - middle[1])
        along = [c[k - 1], c[k]]
        rows.append((i, [[_ring(c)]], [[_ring(three)]], [[*along, middle]], [along], [[middle, beyond]], []))
    schema = "i int, town P, own P, inward L, border L, out L, none L".replace("P", "array<array<array<struct<x:double,y:double>>>>").replace("L", "array<array<struct<x:double,y:double>>>")
    df = spark.createDataFrame(rows, schema)
    holds = {c: G.st_contains_shape("town", c, "polygons" if c in ("town", "own") else "lines") for c in ("town", "own", "inward", "border", "out")}
    counts = df.select(*[F.count_if(v) for v in holds.values()]).first()
    assert dict(zip(holds, counts)) == {"town": 150, "own": 150, "inward": 150, "border": 0, "out": 0}
    town = G.shape("town", "polygons")
    got = df.select(*[G.length_inside(town, G.shape(c, "lines")).alias(f"{c}_m") for c in ("inward", "border", "out", "none")], "inward", "out")
    for row in got.collect():
        a, b = row[4][0][-2:]
        half = [(p.x, p.y) for p in row[5][0]]
        assert abs(row[0] - np.hypot(a.x - b.x, a.y - b.y)) < 1e-9 and row[1] == row[3] == 0
        assert abs(row[2] - np.hypot(half[0][0] - half[1][0], half[0][1] - half[1][1]) / 2) < 1e-9


def _clipped(a, b) -> Fraction:
    """Area of convex ``a`` cut by each edge of convex ``b``, with exact fractions."""
    a, b = ([tuple(map(Fraction, p)) for p in ring] for ring in (a, b))
    for (px, py), (qx, qy) in zip(b, b[1:] + b[:1]):
        side = lambda p: (qx - px) * (p[1] - py) - (qy - py) * (p[0] - px)
        kept = []
        for p, q in zip(a, a[1:] + a[:1]):
            s, t = side(p), side(q)
            if s >= 0:
                kept.append(p)
            if s * t < 0:
                kept.append(tuple(u + (v - u) * s / (s - t) for u, v in zip(p, q)))
        a = kept
    return sum((p[0] * q[1] - p[1] * q[0] for p, q in zip(a, a[1:] + a[:1])), Fraction(0)) / 2


def test_overlap_equals_exact_clipping():
    rng = random.Random(4)
    edges = lambda ring: np.array([(*p, *q) for p, q in zip(ring, ring[1:] + ring[:1])])
    for _ in range(200):
        a, b = _convex(rng, 7), _convex(rng, 6)
        for x, y in ((a, b), (a, a), (a, a[::2]), (a, [(v + 1, w) for v, w in a])):
            assert abs(shared_area(edges(x), edges(y)) - float(_clipped(x, y))) < 1e-9
    square = lambda lo, hi: edges([(lo, lo), (hi, lo), (hi, hi), (lo, hi)])
    holed = np.concatenate([square(0, 10), square(4, 6)])
    assert shared_area(holed, square(3, 7)) == 12 and shared_area(holed, square(4, 6)) == 0 == shared_area(holed, np.empty((0, 4)))


def test_road_with_an_empty_part(spark):
    df = spark.createDataFrame([([[], [(0.0, 0.0), (3.0, 4.0)], [(1.0, 1.0)]],), ([],), (None,)], "geom array<array<struct<x:double,y:double>>>")
    assert [r[0] for r in df.select(G.st_length("geom")).collect()][:2] == [5.0, 0.0]


def test_towns_share_out_all_votes_once(spark, sf001):
    """Towns that tile the map: an area on it gives away all its votes."""
    rng, rows = random.Random(5), []
    corner = {(i, j): (1e4 * i + rng.uniform(-2e3, 2e3) * (0 < i < 5), 1e4 * j + rng.uniform(-2e3, 2e3) * (0 < j < 5)) for i in range(6) for j in range(6)}
    tiles = [(6 * i + j, "same", [[_ring([corner[i, j], corner[i + 1, j], corner[i + 1, j + 1], corner[i, j + 1]])]]) for i in range(5) for j in range(5)]
    for i in range(40):
        x, y, w, h = rng.uniform(4000, 40000), rng.uniform(4000, 40000), rng.uniform(1, 6000), rng.uniform(1, 6000)
        hole = [_ring([(x + w / 4, y + h / 4), (x + w / 2, y + h / 4), (x + w / 3, y + h / 2)])] * (i % 2)
        rows.append((i, 100 + i, 10, 3, None, 1, [[_ring([(x, y), (x + w, y), (x + w, y + h), (x, y + h)]), *hole]]))
    rows += [(90, 5, 5, 5, 5, 5, None), (91, 5, 5, 5, 5, 5, []), (92, 5, 5, 5, 5, 5, [[_ring([(9000.0, 9000.0)])]])]
    schema = "id int, vtotal int, ndp int, liberal int, green int, unity int, geom array<array<array<struct<x:double,y:double>>>>"
    roads, pubs, hospitals = (scan_table(spark, sf001, t) for t in ("roads", "pubs", "hospitals"))
    towns = spark.createDataFrame(tiles, "gid int, name string, geom array<array<array<struct<x:double,y:double>>>>")
    got = RG.town_profile(towns, roads, pubs, hospitals, spark.createDataFrame(rows, schema)).collect()
    total = [sum(r[c] for r in got) for c in ("vtotal", "ndp", "liberal", "green", "unity")]
    assert len(got) == towns.count() and np.allclose(total, [sum(range(100, 140)), 400, 120, 0, 40], rtol=1e-12)
    length = roads.select(G.st_length("geom").alias("m")).agg(F.sum("m")).first()[0] / 1000
    assert 0.9 * length < sum(r.road_km for r in got) <= length * (1 + 1e-9)
    assert sum(r.pubs for r in got) <= pubs.where("geom IS NOT NULL").count()
