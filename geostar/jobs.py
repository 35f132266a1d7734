"""Runnable jobs: each takes a SparkSession and a data folder and returns a DataFrame.

The data folder holds one Parquet file per table (``taxi_services.parquet``,
``taxi_stands.parquet``, ``parishes.parquet``, ``towns.parquet``, ...).
Jobs that build the warehouse write it under the session's shared work
folder (``spark.checkpoint.dir``); within one Spark application the
warehouse of a folder is built once and reused by the reports.

Run one from the command line with ``python -m geostar JOB DATA_DIR``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geostar.functions.geometry import shapes_from_vertices
from geostar.operators import relational as RE
from geostar.plans import cleaning as CL
from geostar.plans import films as FM
from geostar.plans import regional as RG
from geostar.plans import reports as RP
from geostar.plans import shifts as SH
from geostar.plans import trips as TR
from geostar.plans import waiting as WT
from geostar.plans import warehouse as W
from geostar.sources import tables as TB
from geostar.sources.tables import materialize, new_work_dir, scan_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return scan_table(spark, data_dir, name)


# --- warehouse loads -----------------------------------------------------------


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips, written as a new table and read back."""
    raw = _t(spark, data_dir, "taxi_services").select(*CL.TRIP_COLUMNS)
    return materialize(spark, CL.clean_trips(raw), new_work_dir(spark, "clean_trips"))


def locate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips located at both ends, with parish, snapped stand and location ids."""
    return spark.read.parquet(W.snap_warehouse(spark, data_dir).root + "/_work/located").select(
        "id", "taxi_id", "initial_ts", "final_ts",
        "initial_freguesia", "initial_concelho", "initial_stand_id",
        "final_freguesia", "final_concelho", "final_stand_id",
        "initial_local_id", "final_local_id",
    )


def trip_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw trip that does not reach the warehouse, with the first rule it fails.

    The snap build writes this side table from the same passes that clean and
    locate the trips, so it costs no extra scan or shuffle.
    """
    return spark.read.parquet(W.snap_warehouse(spark, data_dir).root + "/_classified").select("id", "reason")


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.snap_warehouse(spark, data_dir).table("tempo")


def dim_taxi(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.snap_warehouse(spark, data_dir).table("taxi")


def dim_stand(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.dim_stand(_t(spark, data_dir, "taxi_stands"))


def dim_location_by_stand(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.dim_location_by_stand(_t(spark, data_dir, "taxi_stands"), _t(spark, data_dir, "parishes"))


def dim_location_by_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.snap_warehouse(spark, data_dir).table("local")


def fact_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.snap_warehouse(spark, data_dir).table("services")


def fact_by_nearest_stand(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.nearest_warehouse(spark, data_dir).table("services")


def build_warehouse_snap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the snap warehouse (once per application) and return its facts by natural keys."""
    return W.facts_by_natural_keys(W.snap_warehouse(spark, data_dir, rebuild=True))


def build_warehouse_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.facts_by_natural_keys(W.nearest_warehouse(spark, data_dir, rebuild=True))


def trips_per_month_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The end-to-end job: raw trips to a freshly written snap warehouse to trips per month."""
    wh = W.build_snap(
        spark, _t(spark, data_dir, "taxi_services"), _t(spark, data_dir, "taxi_stands"), _t(spark, data_dir, "parishes")
    )
    return RP.trips_per_month(wh)


def check_warehouse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.snap_warehouse(spark, data_dir).table("_row_checks")


def check_warehouse_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.snap_warehouse(spark, data_dir).table("_key_checks")


# --- warehouse reports -----------------------------------------------------------


def trips_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.trips_per_month(W.snap_warehouse(spark, data_dir))


def facts_per_taxi(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.facts_per_taxi(W.snap_warehouse(spark, data_dir))


def idle_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.idle_taxis(W.snap_warehouse(spark, data_dir))


def minutes_per_taxi(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.minutes_per_taxi(W.snap_warehouse(spark, data_dir))


def trip_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.trip_cube(W.snap_warehouse(spark, data_dir))


def taxis_per_stand(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.taxis_per_stand(W.snap_warehouse(spark, data_dir))


def facts_by_half_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.facts_by_half_day(W.snap_warehouse(spark, data_dir))


def facts_per_parish(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.facts_per_parish(W.snap_warehouse(spark, data_dir))


def stand_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and minutes between ordered pairs of stands in the snap warehouse."""
    return RP.stand_flows(W.snap_warehouse(spark, data_dir))


def compare_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the snap and the nearest load place the same trip endpoints."""
    nearest = W.nearest_warehouse(spark, data_dir)
    moved = spark.read.parquet(f"{nearest.root}/_moved")
    return RP.compare_loads(locate_trips(spark, data_dir), dim_location_by_endpoint(spark, data_dir), moved, nearest.table("local"))


# --- trip analyses ---------------------------------------------------------------


def trip_distance_sphere(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.trip_distance_sphere(_t(spark, data_dir, "taxi_services"))


def trip_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.trip_time_parts(_t(spark, data_dir, "taxi_services"))


def repeated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.repeated_trips(_t(spark, data_dir, "taxi_services"))


def trips_in_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.trips_in_slot(_t(spark, data_dir, "taxi_services"))


def od_by_point(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.od_by_point(_t(spark, data_dir, "taxi_services"))


def trip_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.trip_durations(_t(spark, data_dir, "taxi_services"))


def point_in_parish_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.point_in_parish_join(_t(spark, data_dir, "taxi_services"), _t(spark, data_dir, "parishes"))


def od_by_parish_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.od_by_parish_seconds(_t(spark, data_dir, "taxi_services"), _t(spark, data_dir, "parishes"))


def od_by_parish_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.od_by_parish_minutes(_t(spark, data_dir, "taxi_services"), _t(spark, data_dir, "parishes"))


def nearest_stand_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.nearest_stand_join(_t(spark, data_dir, "taxi_services"), _t(spark, data_dir, "taxi_stands"))


def nearest_stand_sphere(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.nearest_stand_sphere(_t(spark, data_dir, "taxi_services"), _t(spark, data_dir, "taxi_stands"))


def longest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.longest_trips(_t(spark, data_dir, "taxi_services"))


def snap_to_stand(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.snap_to_stand(_t(spark, data_dir, "taxi_services"), _t(spark, data_dir, "taxi_stands"))


def any_stand_within(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.any_stand_within(_t(spark, data_dir, "taxi_services"), _t(spark, data_dir, "taxi_stands"))


def od_by_stand_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.od_by_stand_radius(_t(spark, data_dir, "taxi_services"), _t(spark, data_dir, "taxi_stands"))


def od_by_nearest_stand(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.od_by_nearest_stand(_t(spark, data_dir, "taxi_services"), _t(spark, data_dir, "taxi_stands"))


def od_all_stand_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.od_all_stand_pairs(_t(spark, data_dir, "taxi_services"), _t(spark, data_dir, "taxi_stands"))


# --- regional layers -----------------------------------------------------------------


def total_road_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.total_road_length(_t(spark, data_dir, "roads"))


def road_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.road_measures(_t(spark, data_dir, "roads"))


def voting_area_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.voting_area_measures(_t(spark, data_dir, "voting_areas"))


def town_hectares(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.town_hectares(_t(spark, data_dir, "towns"))


def largest_town(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.largest_town(_t(spark, data_dir, "towns"))


def town_perimeter(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.town_perimeter(_t(spark, data_dir, "towns"))


def voting_hectares(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.voting_hectares(_t(spark, data_dir, "voting_areas"))


def populated_hectares(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.populated_hectares(_t(spark, data_dir, "voting_areas"))


def street_kilometres(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.street_kilometres(_t(spark, data_dir, "roads"))


def votes_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.votes_by_region(_t(spark, data_dir, "voting_areas"))


def southernmost_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.southernmost_hospital(_t(spark, data_dir, "hospitals"))


def largest_multi_ring_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.largest_multi_ring_area(_t(spark, data_dir, "voting_areas"))


def pubs_near_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.pubs_near_hospitals(_t(spark, data_dir, "pubs"), _t(spark, data_dir, "hospitals"))


def votes_near_pub(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.votes_near_pub(_t(spark, data_dir, "voting_areas"), _t(spark, data_dir, "pubs"))


def roads_in_towns(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.roads_in_towns(_t(spark, data_dir, "towns"), _t(spark, data_dir, "roads"))


def town_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.town_profile(*(_t(spark, data_dir, t) for t in ("towns", "roads", "pubs", "hospitals", "voting_areas")))


def street_length_in_town(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.street_length_in_town(_t(spark, data_dir, "roads"), _t(spark, data_dir, "towns"))


def vote_share_in_town(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.vote_share_in_town(_t(spark, data_dir, "towns"), _t(spark, data_dir, "voting_areas"))


def areas_near_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.areas_near_roads(_t(spark, data_dir, "voting_areas"), _t(spark, data_dir, "roads"))


def pubs_by_nearby_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.pubs_by_nearby_votes(_t(spark, data_dir, "pubs"), _t(spark, data_dir, "voting_areas"))


def votes_near_street(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.votes_near_street(_t(spark, data_dir, "voting_areas"), _t(spark, data_dir, "towns"),
                                _t(spark, data_dir, "roads"))


# --- aggregates and the film catalogue ------------------------------------------------


def trip_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.trip_duration_stats(_t(spark, data_dir, "taxi_services"))


def median_trip_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.median_trip_seconds(_t(spark, data_dir, "taxi_services"))


def approx_median_trip_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.approx_median_trip_seconds(_t(spark, data_dir, "taxi_services"))


def mode_start_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.mode_start_hour(_t(spark, data_dir, "taxi_services"))


def custom_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user-defined fold (count, mean and variance of durations) per licence."""
    return TR.duration_moments(_t(spark, data_dir, "taxi_services"))


def top_actor_per_film(spark: SparkSession, data_dir: str) -> DataFrame:
    return FM.top_actor_per_film(_t(spark, data_dir, "films"), _t(spark, data_dir, "actors"),
                                 _t(spark, data_dir, "film_actors"))


def film_length_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return FM.length_summary(_t(spark, data_dir, "films"))


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return FM.profile_table(_t(spark, data_dir, "films"))


def match_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """actors(A, First, Last), film_actors(A, F), films(F, Title, _): who played in what."""
    V = FM.Var
    return FM.match_all([
        (_t(spark, data_dir, "actors").select("actor_id", "first_name", "last_name"), [V("A"), V("First"), V("Last")]),
        (_t(spark, data_dir, "film_actors").select("actor_id", "film_id"), [V("A"), V("F")]),
        (_t(spark, data_dir, "films").select("film_id", "title", "length"), [V("F"), V("Title"), V("Length")]),
    ])


def taxi_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each taxi's shifts: trips, time with passengers and metres driven empty."""
    return SH.taxi_shifts(_t(spark, data_dir, "taxi_services"))


def stand_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most taxis that ever waited at each stand at once."""
    return WT.stand_capacity(_t(spark, data_dir, "taxi_services"), _t(spark, data_dir, "taxi_stands"))


def propose_stands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten sites for new stands that reach the most pick-ups having none nearby."""
    return WT.propose_stands(_t(spark, data_dir, "taxi_services"), _t(spark, data_dir, "taxi_stands"))


def build_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points, lines and polygons of the layer that comes as one row per vertex."""
    return shapes_from_vertices(_t(spark, data_dir, "layer_vertices"))


def update_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw trip log with the location ids of located trips written back into it, as a table."""
    ids = ["initial_local_id", "final_local_id"]
    log = _t(spark, data_dir, "taxi_services").select(*CL.TRIP_COLUMNS, *[F.lit(None).cast("int").alias(c) for c in ids])
    updated = RE.update_by_key(log, locate_trips(spark, data_dir).select("id", *ids), ["id"], ids)
    return materialize(spark, updated, new_work_dir(spark, "trip_log"))


def sql_select(spark: SparkSession, data_dir: str, minutes: int = 120, surname: str = "x' OR '1'='1") -> DataFrame:
    """Films of at least ``minutes`` and how many of their cast have another surname.

    The default surname holds quotes, to show that a parameter is only ever a value.
    """
    for name in ("films", "film_actors", "actors"):
        _t(spark, data_dir, name).createOrReplaceTempView(name)
    return TB.sql_select(spark, FM.CAST_SIZE_QUERY, {"minutes": minutes, "surname": surname})


# --- incremental loads -----------------------------------------------------------------

# Start of the second load of the incremental job: 2015-07-01 00:00:00 UTC.
SECOND_LOAD_FROM = 1435708800


def incremental_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the snap warehouse from the trips before July 2015, then load the later ones.

    The later load runs twice to show that a rerun changes nothing; the result
    is the location dimension after both loads.
    """
    raw = _t(spark, data_dir, "taxi_services")
    stands = _t(spark, data_dir, "taxi_stands")
    parishes = _t(spark, data_dir, "parishes")
    early = raw.where(F.col("initial_ts") < SECOND_LOAD_FROM)
    late = raw.where(F.col("initial_ts") >= SECOND_LOAD_FROM)
    wh = W.build_snap(spark, early, stands, parishes)
    for _ in range(2):
        W.load_increment(spark, wh, late, stands, parishes, "2015-07")
    return wh.table("local")
