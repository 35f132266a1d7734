"""Physical plan properties: pruning, pushdown, no cartesian products, no Python evaluation."""

from __future__ import annotations

import contextlib
import io

import geostar.jobs as J


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_licence_filter_and_columns_reach_the_scan(spark, sf001):
    text = plan_text(J.trip_durations(spark, sf001))
    assert "PushedFilters: [IsNotNull(taxi_id), EqualTo(taxi_id,37)]" in text
    assert "ReadSchema: struct<id:bigint,initial_ts:bigint,final_ts:bigint,taxi_id:int>" in text


def test_spatial_pair_joins_are_equi_joins_without_python(spark, sf001):
    for name in ("roads_in_towns", "areas_near_roads", "pubs_near_hospitals", "votes_near_pub"):
        text = plan_text(getattr(J, name)(spark, sf001))
        assert "CartesianProduct" not in text, name
        assert "BroadcastNestedLoopJoin" not in text, name
        assert "EvalPython" not in text, name
        assert "HashJoin" in text or "SortMergeJoin" in text, name


def test_endpoint_lookups_broadcast_the_layer_and_keep_trips_in_place(spark, sf001):
    text = plan_text(J.point_in_parish_join(spark, sf001))
    assert "BroadcastHashJoin" in text
    assert "EvalPython" not in text
    # The only exchange over trips is the de-duplication by id, a hash aggregate
    # with a map-side partial step.
    assert text.count("hashpartitioning(id#") == 1
    assert "SortAggregate" not in text


def test_geometry_measures_stay_in_the_jvm(spark, sf001):
    for name in ("voting_area_measures", "road_measures", "total_road_length", "trip_distance_sphere"):
        assert "EvalPython" not in plan_text(getattr(J, name)(spark, sf001)), name


def test_areas_near_a_street_are_dealt_to_all_tasks(spark, sf001):
    tasks = spark.conf.get("spark.sql.shuffle.partitions")
    text = plan_text(J.votes_near_street(spark, sf001))
    assert f", {tasks}), REPARTITION_BY_NUM" in text
