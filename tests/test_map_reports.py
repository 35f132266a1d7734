"""Reports that join map layers, against results worked out by hand."""

from __future__ import annotations

import geostar.plans.regional as RG

POINT = "struct<x: double, y: double>"
POLYGONS = f"array<array<array<{POINT}>>>"


def _square(x: float, y: float, side: float):
    return [[[(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]]]


def test_votes_around_pubs(spark):
    tavern = "Gull & Anchor Tavern"
    pubs = spark.createDataFrame(
        [(1, tavern, (0.0, 0.0)), (2, "Other", (9000.0, 9000.0)), (3, tavern, None), (4, "Other", (20000.0, 20000.0))],
        f"gid long, name string, geom {POINT}",
    )
    areas = spark.createDataFrame(
        [
            (1, 5, 9, _square(1999.0, 0.0, 10.0)), (2, 7, 1, _square(2000.0, 0.0, 10.0)),
            (3, 20, 3, _square(-5.0, -5.0, 10.0)), (4, 11, None, _square(8990.0, 8990.0, 5.0)),
        ],
        f"id long, unity int, green int, geom {POLYGONS}",
    )
    assert RG.votes_near_pub(areas, pubs).first().votes == 25  # the area at exactly 2,000 m is too far
    named = lambda k: sorted(r.gid for r in RG.pubs_by_nearby_votes(pubs, areas, k=k).collect())
    assert named(1) == [1, 3] and named(2) == [1, 2, 3, 4]  # unknown votes come last


def test_streets_in_and_near_shapes(spark):
    towns = spark.createDataFrame(
        [(1, "ALDER BAY", _square(0.0, 0.0, 1000.0)), (2, "ALDER BAY", _square(5000.0, 0.0, 1000.0)), (3, "ELSEWHERE", _square(1000.0, 0.0, 1000.0))],
        f"gid long, name string, geom {POLYGONS}",
    )
    roads = spark.createDataFrame(
        [
            (1, "Harbour St", [[(100.0, 100.0), (400.0, 500.0)]]),
            (2, "Harbour St", [[(900.0, 500.0), (1100.0, 500.0)]]),  # leaves the town
            (3, "Harbour St", [[(5100.0, 100.0), (5100.0, 200.0)], [(5200.0, 100.0), (5200.0, 300.0)]]),
            (4, "Kelp St", [[(20000.0, 20000.0), (20010.0, 20000.0)], [(500.0, 500.0), (510.0, 500.0)]]),
        ],
        f"gid long, name string, geom array<array<{POINT}>>",
    )
    assert RG.street_length_in_town(roads, towns).first().length_m == 800
    areas = spark.createDataFrame(
        [(1, 4, _square(0.0, 0.0, 1000.0)), (2, 6, _square(20060.0, 20000.0, 10.0)), (3, 100, _square(20061.0, 20000.0, 10.0))],
        f"id long, ndp int, geom {POLYGONS}",
    )
    # The second part of Kelp St lies deep inside area 1; area 2 is exactly 50 m away; two towns double the sum.
    assert RG.votes_near_street(areas, towns, roads).first().votes == 20
