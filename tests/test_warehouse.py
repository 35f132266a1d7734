"""Warehouse invariants, known-answer cases and the incremental load."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import geostar.jobs as J
from geostar.operators.keys import surrogate_keys, upsert_dimension
from geostar.plans import warehouse as W
from geostar.plans.cleaning import clean_trips, unique_trips
from geostar.sources.tables import scan_table

TRIP = ("id bigint, initial_ts bigint, final_ts bigint, taxi_id int, "
        "initial_point struct<x:double,y:double>, final_point struct<x:double,y:double>")


@pytest.fixture(scope="module")
def snap(spark, sf001):
    return W.snap_warehouse(spark, sf001)


def test_fact_trips_equal_located_trips(spark, snap, sf001):
    located = J.locate_trips(spark, sf001)
    n = located.count()
    assert snap.table("services").agg(F.sum("n_viagens")).first()[0] == n
    assert J.trips_per_month(spark, sf001).agg(F.sum("trips")).first()[0] == n
    assert located.select("id").distinct().count() == n


def test_grain_is_unique_and_keys_hold(spark, snap, sf001):
    s = snap.table("services")
    keys = ["taxi_id", "tempo_inicio_id", "local_inicio_id", "local_fim_id"]
    assert s.count() == s.select(*keys).distinct().count()
    assert J.check_warehouse_keys(spark, sf001).where("violations > 0").count() == 0


def test_every_trip_is_located_or_rejected_once(spark, sf001):
    raw_ids = scan_table(spark, sf001, "taxi_services").select("id").distinct()
    located = J.locate_trips(spark, sf001).select("id")
    rejected = J.trip_rejections(spark, sf001)
    both = located.unionByName(rejected.select("id"))
    assert both.count() == raw_ids.count() == both.distinct().count()
    cleaned = J.clean_trips(spark, sf001).select("id")
    assert cleaned.unionByName(rejected.where("reason != 'unlocated'").select("id")).count() == raw_ids.count()


def test_dimensions_are_numbered_in_order(spark, snap):
    tempo = snap.table("tempo").orderBy("tempo_id").collect()
    assert [r.tempo_id for r in tempo] == list(range(1, len(tempo) + 1))
    assert [(r.mes, r.dia, r.hora) for r in tempo] == sorted((r.mes, r.dia, r.hora) for r in tempo)
    local = snap.table("local").orderBy("local_id").collect()
    order = [(r.concelho, r.freguesia, -1 if r.stand_id is None else r.stand_id) for r in local]
    assert order == sorted(order)


def test_trips_are_not_sorted_into_folders(spark, snap):
    for table in ("_classified", "_work/placed"):
        assert not [f for f in os.listdir(f"{snap.root}/{table}") if "=" in f]


def test_snap_load_writes_no_points(spark, snap):
    """Points take most of a trip's room, and are only needed to find its places."""
    for table in ("_classified", "_work/placed", "_work/located"):
        assert not [c for c in snap.table(table).columns if "point" in c]


def test_short_and_near_rules(spark):
    rows = [
        (1, 0, -5, 1, {"x": 0.0, "y": 0.0}, {"x": 0.1, "y": 0.0}),
        (2, 0, 59, 1, {"x": 0.0, "y": 0.0}, {"x": 0.1, "y": 0.0}),
        (3, 0, 60, 1, {"x": 0.0, "y": 0.0}, {"x": 0.1, "y": 0.0}),
        (4, 0, None, 1, {"x": 0.0, "y": 0.0}, {"x": 0.1, "y": 0.0}),
        (5, 0, 600, 1, {"x": 0.0, "y": 0.0}, {"x": 0.001, "y": 0.0}),
        (6, 0, 600, 1, None, {"x": 0.001, "y": 0.0}),
        (6, 0, 600, 1, None, {"x": 0.001, "y": 0.0}),
    ]
    df = spark.createDataFrame(rows, TRIP)
    assert sorted(r.id for r in clean_trips(df).collect()) == [3, 4, 6]


def test_copies_go_without_an_aggregate_that_holds_all_trips(spark, capsys):
    trips = spark.createDataFrame([(1, 7), (2, 8), (1, 7), (3, None), (1, 7)], "id long, taxi_id int")
    unique = unique_trips(trips)
    unique.explain()
    plan = capsys.readouterr().out
    assert "Aggregate" not in plan and plan.count("Exchange") == 1
    assert sorted(tuple(r) for r in unique.collect()) == [(1, 7), (2, 8), (3, None)]


def test_fact_minutes_are_rounded_once(spark):
    trips = spark.createDataFrame(
        [(1, 7, 0, 90, 1, 1), (2, 7, 3600 * 24 * 365, 3600 * 24 * 365 + 90, 1, 1)],
        "id bigint, taxi_id int, initial_ts bigint, final_ts bigint, initial_local_id int, final_local_id int",
    )
    tempo = W.dim_time(trips)
    taxi = W.dim_taxi(trips)
    f = W.fact_by_location(trips, tempo, taxi).first()
    assert (f.n_viagens, f.tempo_total) == (2, 3)


def test_get_or_create_with_null_stand(spark):
    schema = "local_id int, stand_id bigint, freguesia string, concelho string"
    existing = spark.createDataFrame([(1, None, "A", "X"), (2, 5, "A", "X")], schema)
    incoming = spark.createDataFrame([(None, "A", "X"), (None, "A", "X"), (7, "B", "X")],
                                     "stand_id bigint, freguesia string, concelho string")
    out = upsert_dimension(existing, incoming, ["freguesia", "concelho", "stand_id"], "local_id",
                           W.LOCATION_ORDER)
    got = sorted((r.local_id, r.stand_id, r.freguesia) for r in out.collect())
    assert got == [(1, None, "A"), (2, 5, "A"), (3, 7, "B")]


def test_surrogate_keys_spread_over_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    out = surrogate_keys(df, ["k"], "sk", partitions=7).collect()
    assert sorted((r.k, r.sk) for r in out) == [(k, k + 1) for k in range(5000)]


def test_incremental_load_keeps_ids_and_is_idempotent(spark, sf001):
    raw = scan_table(spark, sf001, "taxi_services")
    stands = scan_table(spark, sf001, "taxi_stands")
    parishes = scan_table(spark, sf001, "parishes")
    cut = J.SECOND_LOAD_FROM
    first = W.build_snap(spark, raw.where(F.col("initial_ts") < cut), stands, parishes)
    before = {(r.freguesia, r.concelho, r.stand_id): r.local_id for r in first.table("local").collect()}
    W.load_increment(spark, first, raw.where(F.col("initial_ts") >= cut), stands, parishes, "late")
    once = sorted(tuple(r) for r in first.table("local").collect())
    facts_once = first.table("services").count()
    W.load_increment(spark, first, raw.where(F.col("initial_ts") >= cut), stands, parishes, "late")
    twice = sorted(tuple(r) for r in first.table("local").collect())
    assert once == twice
    assert first.table("services").count() == facts_once
    after = {(r[2], r[3], r[1]): r[0] for r in once}
    assert all(after[k] == v for k, v in before.items())
    new = sorted((k[1], k[0], -1 if k[2] is None else k[2], v) for k, v in after.items() if k not in before)
    assert [v for *_, v in new] == list(range(max(before.values()) + 1, max(before.values()) + 1 + len(new)))
    located = first.table("_trip_ids").count()
    assert first.table("services").agg(F.sum("n_viagens")).first()[0] == located


def test_nearest_variant_moves_every_trip(spark, sf001):
    wh = W.nearest_warehouse(spark, sf001)
    assert wh.table("local").count() == scan_table(spark, sf001, "taxi_stands").count()
    assert J.check_warehouse_keys(spark, sf001).where("violations > 0").count() == 0
    cleaned = J.clean_trips(spark, sf001).where(
        "initial_point.x IS NOT NULL AND initial_point.y IS NOT NULL AND final_point.x IS NOT NULL "
        "AND final_point.y IS NOT NULL")
    assert wh.table("services").agg(F.sum("n_viagens")).first()[0] == cleaned.count()


def test_stand_outside_every_parish_fails(spark, sf001):
    stands = spark.createDataFrame([(99, "Far away", {"x": 50.0, "y": 50.0})],
                                   "id bigint, name string, location struct<x:double,y:double>")
    with pytest.raises(Exception, match="stand 99"):
        W.dim_location_by_stand(stands, scan_table(spark, sf001, "parishes")).collect()


def test_reports_are_consistent(spark, sf001):
    fact_rows = W.snap_warehouse(spark, sf001).table("services").count()
    halves = {r.afternoon: r.fact_rows for r in J.facts_by_half_day(spark, sf001).collect()}
    assert halves[True] + halves[False] == fact_rows
    assert J.facts_per_taxi(spark, sf001).agg(F.sum("fact_rows")).first()[0] == fact_rows
    assert J.facts_per_parish(spark, sf001).agg(F.sum("fact_rows")).first()[0] == fact_rows
    cube = J.trip_cube(spark, sf001)
    total = cube.where("gid = 7").first()["trips"]
    assert cube.where("gid = 3").agg(F.sum("trips")).first()[0] == total
    assert J.idle_taxis(spark, sf001).count() <= J.dim_taxi(spark, sf001).count()


def test_stand_flows_cover_facts_with_both_stands(spark, sf001):
    wh = W.snap_warehouse(spark, sf001)
    local = wh.table("local")
    s = wh.table("services")
    both = (
        s.join(local.select(F.col("local_id").alias("local_inicio_id"), F.col("stand_id").alias("o")), "local_inicio_id")
        .join(local.select(F.col("local_id").alias("local_fim_id"), F.col("stand_id").alias("d")), "local_fim_id")
        .where(F.col("o").isNotNull() & F.col("d").isNotNull())
    )
    flows = J.stand_flows(spark, sf001)
    assert flows.agg(F.sum("trips")).first()[0] == both.agg(F.sum("n_viagens")).first()[0]
    assert flows.count() == both.select("o", "d").distinct().count()


def test_loads_in_any_order_then_a_rebuild(spark, sf001, tmp_path):
    raw = scan_table(spark, sf001, "taxi_services")
    stands = scan_table(spark, sf001, "taxi_stands")
    parishes = scan_table(spark, sf001, "parishes")
    cut, later = J.SECOND_LOAD_FROM, J.SECOND_LOAD_FROM + 20 * 86400
    rows = lambda wh: {n: sorted(map(str, wh.table(n).collect())) for n in ("local", "tempo", "taxi", "services")}
    first = raw.where(F.col("initial_ts") < cut)
    second = raw.where((F.col("initial_ts") >= cut) & (F.col("initial_ts") < later))
    wh = W.build_snap(spark, first, stands, parishes, root=str(tmp_path / "wh"))
    fresh = rows(wh)
    W.load_increment(spark, wh, second, stands, parishes, "second")
    W.load_increment(spark, wh, raw.where(F.col("initial_ts") >= later), stands, parishes, "third")
    both = rows(wh)
    W.load_increment(spark, wh, second, stands, parishes, "second")
    assert rows(wh) == both != fresh
    assert rows(W.build_snap(spark, first, stands, parishes, root=str(tmp_path / "wh"))) == fresh


def test_reports_on_a_small_warehouse(spark, sf001, tmp_path):
    """Two taxis, three trips made up for the test: every report's rows written out."""
    from geostar.plans import reports as RP

    stands = scan_table(spark, sf001, "taxi_stands").orderBy("id").limit(2).collect()
    a, b = (s.location.asDict() for s in stands)
    hour = 3600
    trips = [(1, 10 * hour, 10 * hour + 120, 5, a, b), (2, 10 * hour, 10 * hour + 150, 5, a, b), (3, 15 * hour, 15 * hour + 600, 6, b, a)]
    wh = W.build_snap(spark, spark.createDataFrame(trips, TRIP), scan_table(spark, sf001, "taxi_stands").where(F.col("id").isin([s.id for s in stands])),
                      scan_table(spark, sf001, "parishes"), root=str(tmp_path / "wh"))
    assert sorted((r.tempo_total, r.n_viagens) for r in wh.table("services").collect()) == [(5, 2), (10, 1)]
    assert sorted(tuple(r) for r in RP.minutes_per_taxi(wh).collect()) == [(5, 5), (6, 10)]
    assert sorted((r.stand_id, r.taxis) for r in RP.taxis_per_stand(wh).collect()) == [(s.id, 1) for s in stands]
    nothing = W.build_snap(spark, spark.createDataFrame([], TRIP), scan_table(spark, sf001, "taxi_stands"), scan_table(spark, sf001, "parishes"), root=str(tmp_path / "wh"))
    assert nothing.table("services").count() == nothing.table("taxi").count() == 0
