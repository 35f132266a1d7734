"""Jobs that assemble shapes, write values back by key and run SQL with parameters, against plain calculations."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest

import geostar.jobs as J
from geostar.functions.geometry import shapes_from_vertices
from geostar.sources.tables import scan_table


def test_shapes_from_vertices(spark):
    rows = [
        (9, 1, 0, 1, 1, 4, 5.0, 6.0), (3, 1, 0, 1, 1, 2, 1.0, 2.0),
        (5, 2, 1, 7, 1, 9, 3.0, 3.0), (6, 2, 1, 7, 1, 1, 1.0, 1.0), (4, 2, 1, 2, 1, 1, 0.0, 0.0), (6, 2, 1, 7, 1, 1, 1.0, 1.0),
        (10, 2, 2, 1, 5, 1, 8.0, 8.0), (11, 2, 2, 1, 1, 3, 7.0, 7.0), (12, 2, 2, 1, 1, 3, 6.0, 6.0), (13, 3, 5, 1, 1, 1, 0.0, 0.0),
    ]
    df = spark.createDataFrame(rows, "vertex_id long, shape_id long, dim int, part int, ring int, seq int, x double, y double")
    got = {(r.shape_id, r.dim): (r.point, r.lines, r.polygons) for r in shapes_from_vertices(df).collect()}
    assert got == {
        (1, 0): ((1, 2), None, None), (2, 1): (None, [[(0, 0)], [(1, 1), (3, 3)]], None),
        (2, 2): (None, None, [[[(7, 7), (6, 6)], [(8, 8)]]]),
    }


def test_location_ids_are_written_back(spark, sf001):
    ids = {r.id: (r.initial_local_id, r.final_local_id) for r in J.locate_trips(spark, sf001).collect()}
    log = Counter(r.id for r in scan_table(spark, sf001, "taxi_services").select("id").collect())
    updated = J.update_by_key(spark, sf001).collect()
    assert Counter(r.id for r in updated) == log and ids
    assert all((r.initial_local_id, r.final_local_id) == ids.get(r.id, (None, None)) for r in updated)


def test_parameters_are_values(spark, sf001):
    table = lambda name: scan_table(spark, sf001, name).collect()
    surname = {a.actor_id: a.last_name for a in table("actors")}
    cast = defaultdict(list)
    for c in table("film_actors"):
        cast[c.film_id].append(surname[c.actor_id])
    for name in ("x' OR '1'='1", surname[min(surname)]):
        sizes = {f.film_id: sum(s != name for s in cast[f.film_id]) for f in table("films") if (f.length or 0) >= 120}
        got = {r.film_id: r.cast_size for r in J.sql_select(spark, sf001, surname=name).collect()}
        assert got == {k: n for k, n in sizes.items() if n}


def test_parish_summaries_equal_a_loop_over_trips_and_parishes(spark, sf001):
    """A trip counts for every pair of parishes that hold its ends."""
    held = defaultdict(list)
    for r in J.point_in_parish_join(spark, sf001).collect():
        held[r.id, r.end].append(r.freguesia)
    want = defaultdict(list)
    for t in {t.id: t for t in scan_table(spark, sf001, "taxi_services").where("taxi_id = 37").collect()}.values():
        start = datetime.fromtimestamp(t.initial_ts, timezone.utc)
        for origin in held[t.id, "initial"]:
            for dest in held[t.id, "final"]:
                want[start.hour, start.day, start.month, origin, dest].append(t.final_ts and t.final_ts - t.initial_ts)
    assert want
    for job, measure, unit in ((J.od_by_parish_seconds, "seconds", 1), (J.od_by_parish_minutes, "minutes", 60)):
        got = {(r.hour, r.day, r.month, r.origin_freguesia, r.dest_freguesia): (r.trips, r[measure]) for r in job(spark, sf001).collect()}
        assert got.keys() == want.keys()
        for key, (trips, total) in got.items():
            known = [s for s in want[key] if s is not None]
            assert trips == len(want[key]) and total == (pytest.approx(sum(known) / unit) if known else None)
