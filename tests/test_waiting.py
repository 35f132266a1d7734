"""Waiting taxis, proposed stands and the comparison of both loads, against plain loops over the same trips."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

import geostar.jobs as J
from geostar.functions.geometry import EARTH_RADIUS_M
from geostar.plans import waiting
from geostar.sources.tables import materialize, scan_table


def _metres(p, q) -> float:
    a = math.sin(math.radians(q[1] - p[1]) / 2) ** 2 + math.cos(math.radians(p[1])) * math.cos(math.radians(q[1])) * math.sin(
        math.radians(q[0] - p[0]) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, a)))


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root) -> str:
    return f"{data_root}/{request.param}"


def test_capacity_equals_a_walk_through_each_taxis_trips(spark, folder):
    snapped = {r.id: r.final_stand_id for r in J.snap_to_stand(spark, folder).collect()}
    by_taxi = defaultdict(list)
    for t in J.clean_trips(spark, folder).collect():
        if t.final_ts is not None:
            by_taxi[t.taxi_id].append(t)
    waits = defaultdict(list)
    for trips in by_taxi.values():
        for end in {t.final_ts for t in trips}:
            following = [t.initial_ts for t in trips if t.initial_ts > end]
            if not following or min(following) - end > 14400 or any(t.initial_ts <= end < t.final_ts for t in trips):
                continue
            waits[snapped[max(t.id for t in trips if t.final_ts == end)]].append((end, min(following)))
    got = J.stand_capacity(spark, folder).collect()
    assert len(got) == scan_table(spark, folder, "taxi_stands").count()
    for r in got:
        here = waits[r.stand_id]
        level = {at: sum(a <= at < b for a, b in here) for at, _ in here}
        top = max(level.values(), default=0)
        assert (r.waits, r.lotacao, r.peak_ts) == (len(here), top, min((at for at, n in level.items() if n == top), default=None))


def test_each_proposed_stand_reaches_the_most_pickups_left(spark, folder):
    stands = [s.location for s in scan_table(spark, folder, "taxi_stands").collect() if s.location]
    places = Counter(tuple(t.initial_point) for t in J.clean_trips(spark, folder).collect()
                     if t.initial_point and None not in tuple(t.initial_point))
    reach = defaultdict(set)
    for p in places:
        if min((_metres(p, s) for s in stands), default=math.inf) < 150:
            continue
        for x in range(round(p[0] * 1000) - 4, round(p[0] * 1000) + 5):
            for y in range(round(p[1] * 1000) - 3, round(p[1] * 1000) + 4):
                if _metres(p, (x / 1000, y / 1000)) < 150:
                    reach[x / 1000, y / 1000].add(p)
    want, served = [], set()
    for rank in range(1, 11):
        gains = {site: sum(places[p] for p in near - served) for site, near in reach.items()}
        best = min(gains, key=lambda site: (-gains[site], site))
        want.append((rank, *best, gains[best]))
        served |= reach[best]
    assert [tuple(r) for r in J.propose_stands(spark, folder).collect()] == want


def test_both_loads_are_compared_at_every_endpoint(spark, sf001):
    got = J.compare_warehouses(spark, sf001).collect()
    located = {r.id: r for r in J.locate_trips(spark, sf001).collect()}
    parish = {r.stand_id: (r.freguesia, r.concelho) for r in J.dim_location_by_stand(spark, sf001).collect()}
    nearest = {r.id: r for r in J.nearest_stand_join(spark, sf001).collect()}
    want = defaultdict(lambda: [0, 0, 0])
    for t in J.clean_trips(spark, sf001).collect():
        if not (t.initial_point and t.final_point):
            continue
        for end in ("initial", "final"):
            snap = located.get(t.id)
            stand, other = snap and snap[f"{end}_stand_id"], nearest[t.id][f"{end}_stand_id"]
            row = want[(snap and snap[f"{end}_freguesia"], snap and snap[f"{end}_concelho"], *parish[other])]
            row[0] += 1
            row[1] += stand == other
            row[2] += stand is not None and stand != other
    assert {tuple(r)[:4]: list(r)[4:] for r in got} == want


def test_proposing_stands_keeps_no_row_for_each_pickup_and_site(spark, monkeypatch):
    written = []
    monkeypatch.setattr(waiting, "materialize", lambda s, df, path: written.append(materialize(s, df, path)) or written[-1])
    # Made-up trips, all far from the only stand; every start has several crossings in reach.
    trips = spark.range(3000).selectExpr(
        "id", "id AS initial_ts", "id + 600 AS final_ts", "1 AS taxi_id",
        "struct(-8.6 + id * 1e-6 AS x, 41.1D AS y) AS initial_point", "struct(-8.5D AS x, 41.1D AS y) AS final_point")
    stands = spark.sql("SELECT 1L AS id, 'far' AS name, struct(-8.0D AS x, 41.0D AS y) AS location")
    sites = waiting.propose_stands(trips, stands, how_many=12).collect()
    assert sum(r.pickups for r in sites) == 3000
    assert max(t.count() for t in written) <= 3000
