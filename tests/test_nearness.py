"""Shapes within a distance: the grid join against the rule for one pair, and how few are compared."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from geostar.functions import geometry as G
from geostar.operators.spatial_join import spatial_pairs
from geostar.plans import regional
from geostar.plans.regional import within_pairs

LINES = "id int, geom array<array<struct<x: double, y: double>>>"
POLYGONS = "id int, geom array<array<array<struct<x: double, y: double>>>>"


def _made_up(kind: str, n: int, seed: int) -> list[tuple]:
    """Made-up shapes on whole coordinates, so that many touch; some have two parts, a missing coordinate or no geometry."""
    rnd = random.Random(seed)

    def path():
        x, y = rnd.randrange(40), rnd.randrange(40)
        return [(float(x + rnd.randrange(9)), None if rnd.random() < 0.01 else float(y + rnd.randrange(9))) for _ in range(rnd.randrange(2, 6))]

    def square():
        x, y, a = rnd.randrange(40), rnd.randrange(40), rnd.randrange(3, 12)
        ring = lambda m: [(x + m, y + m), (x + a - m, y + m), (x + a - m, y + a - m), (x + m, y + a - m), (x + m, y + m)]
        return [[(float(p), float(q)) for p, q in ring(m)] for m in ([0, 1] if a > 6 else [0])]

    part = path if kind == "lines" else square
    return [(i, None if i % 20 == 19 else [part() for _ in range(1 + i % 2)]) for i in range(n)]


@pytest.mark.parametrize("strict", [False, True])
def test_joined_pairs_agree_with_the_rule_for_one_pair(spark, strict):
    lines, polygons = (spark.createDataFrame(_made_up(k, 50, s), t) for k, s, t in (("lines", 1, LINES), ("polygons", 2, POLYGONS)))
    points = spark.range(60).selectExpr("int(id) AS id", "struct(double(id * 7 % 45) AS x, double(id * 11 % 43) AS y) AS geom")
    for a, a_kind, b, b_kind in ((lines, "lines", polygons, "polygons"), (points, "point", polygons, "polygons"), (lines, "lines", lines, "lines")):
        got = within_pairs(a, "geom", a_kind, b, "geom", b_kind, 2.0, strict, cell=10.0).select("id", "r_id")
        both = a.crossJoin(b.select(F.col("id").alias("r_id"), F.col("geom").alias("r_geom")))
        want = both.where(G.st_dwithin("geom", a_kind, "r_geom", b_kind, 2.0, strict)).select("id", "r_id")
        want = sorted(map(tuple, want.collect()))
        assert want and sorted(map(tuple, got.collect())) == want


def test_a_long_line_is_compared_only_with_what_is_near_it(spark):
    line = spark.createDataFrame([(1, [[(0.0, 0.0), (1000.0, 1000.0)]])], LINES)
    squares = spark.range(2500).selectExpr("int(id) AS id", "double(id % 50 * 20) AS x", "double(id div 50 * 20) AS y").selectExpr(
        "id", "array(array(array(struct(x, y), struct(x + 5 AS x, y), struct(x + 5 AS x, y + 5 AS y), struct(x, y)))) AS geom")
    pairs = spatial_pairs(line, "geom", "lines", squares, "geom", "polygons", None, 20.0, grow=1.0, near_only=True)
    assert 50 <= pairs.count() < 250


def test_areas_with_more_votes_are_searched_only_if_needed(spark, monkeypatch):
    searched = []
    monkeypatch.setattr(regional, "FIRST_AREAS", 2)
    monkeypatch.setattr(regional, "within_pairs", lambda *a: searched.append(a[3].count()) or within_pairs(*a))
    pubs = spark.sql("SELECT int(id) AS gid, concat('pub ', id % 5) AS name, struct(id * 1000D AS x, 0D AS y) AS geom FROM range(60)")
    # Made-up areas in a row; the first ``far`` of them lie off all pubs, and the last has no count.
    areas = lambda far: spark.sql(f"""SELECT int(id) AS id, if(id = 59, NULL, int(id)) AS green, array(array(array(
        struct(x, y), struct(x + 9 AS x, y), struct(x, y + 9 AS y), struct(x, y)))) AS geom
        FROM (SELECT id, id * 1000D AS x, if(id < {far}, 9000D, 0D) AS y FROM range(60))""")
    for far, names, sizes in ((0, {"pub 0", "pub 1"}, [2]), (3, {"pub 3", "pub 4"}, [2, 32]), (58, {"pub 3", "pub 4"}, [2, 32, 60])):
        searched.clear()
        assert {r.name for r in regional.pubs_by_nearby_votes(pubs, areas(far), 5.0).collect()} == names
        assert searched == sizes
