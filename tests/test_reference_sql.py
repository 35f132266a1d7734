"""Jobs compared with independent DuckDB SQL over the sf0.01 tables."""

from __future__ import annotations

import pytest

import geostar.jobs as J
from geostar.plans import cleaning as CL
from geostar.plans import films as FM
from geostar.plans import regional as RG
from geostar.plans import shifts as SH
from geostar.plans import trips as TR
from geostar.plans import warehouse as W

from .compare import assert_same

CASES = {
    "clean_trips": CL.CLEAN_TRIPS_SQL,
    "dim_stand": W.DIM_STAND_SQL,
    "trip_distance_sphere": TR.TRIP_DISTANCE_SPHERE_SQL,
    "trip_time_parts": TR.TRIP_TIME_PARTS_SQL,
    "longest_trips": TR.LONGEST_TRIPS_SQL,
    "repeated_trips": TR.REPEATED_TRIPS_SQL,
    "trips_in_slot": TR.TRIPS_IN_SLOT_SQL,
    "od_by_point": TR.OD_BY_POINT_SQL,
    "trip_durations": TR.TRIP_DURATIONS_SQL,
    "trip_duration_stats": TR.TRIP_DURATION_STATS_SQL,
    "median_trip_seconds": TR.MEDIAN_TRIP_SECONDS_SQL,
    "mode_start_hour": TR.MODE_START_HOUR_SQL,
    "nearest_stand_join": TR.NEAREST_STAND_JOIN_SQL,
    "snap_to_stand": TR.SNAP_TO_STAND_SQL,
    "any_stand_within": TR.ANY_STAND_WITHIN_SQL,
    "od_by_stand_radius": TR.OD_BY_STAND_RADIUS_SQL,
    "od_by_nearest_stand": TR.OD_BY_NEAREST_STAND_SQL,
    "od_all_stand_pairs": TR.OD_ALL_STAND_PAIRS_SQL,
    "total_road_length": RG.TOTAL_ROAD_LENGTH_SQL,
    "road_measures": RG.ROAD_MEASURES_SQL,
    "street_kilometres": RG.STREET_KILOMETRES_SQL,
    "voting_area_measures": RG.VOTING_AREA_MEASURES_SQL,
    "town_hectares": RG.TOWN_HECTARES_SQL,
    "largest_town": RG.LARGEST_TOWN_SQL,
    "town_perimeter": RG.TOWN_PERIMETER_SQL,
    "voting_hectares": RG.VOTING_HECTARES_SQL,
    "populated_hectares": RG.POPULATED_HECTARES_SQL,
    "largest_multi_ring_area": RG.LARGEST_MULTI_RING_AREA_SQL,
    "votes_by_region": RG.VOTES_BY_REGION_SQL,
    "southernmost_hospital": RG.SOUTHERNMOST_HOSPITAL_SQL,
    "pubs_near_hospitals": RG.PUBS_NEAR_HOSPITALS_SQL,
    "top_actor_per_film": FM.TOP_ACTOR_PER_FILM_SQL,
    "film_length_summary": FM.FILM_LENGTH_SUMMARY_SQL,
    "profile_table": FM.PROFILE_FILMS_SQL,
    "taxi_shifts": SH.TAXI_SHIFTS_SQL,
}


# Jobs whose output is too large to collect at sf0.01 are compared at sf0.001.
LARGE_OUTPUT = {"od_all_stand_pairs"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf01, sf001, name):
    data = sf001 if name in LARGE_OUTPUT else sf01
    df = getattr(J, name)(spark, data)
    assert_same(df, data, CASES[name], digits=4)


@pytest.mark.parametrize("name", ["trip_duration_stats", "mode_start_hour", "votes_by_region", "top_actor_per_film",
                                  "film_length_summary", "clean_trips", "nearest_stand_join", "taxi_shifts", "longest_trips"])
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    assert_same(getattr(J, name)(spark, odd), odd, CASES[name], digits=4)
