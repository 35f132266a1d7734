"""Trip-level analyses: durations, time parts, endpoint joins and origin-destination summaries.

The per-taxi analyses take an optional licence filter; it is a plain
predicate on the scan, so Parquet row groups of other taxis are skipped.
Endpoint lookups are broadcast grid joins against the small stand and parish
layers, so trips are never shuffled for them; the summaries are one
partial/final hash aggregate each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geostar.functions import geometry as G
from geostar.functions import time as TM
from geostar.operators.relational import top_per_group
from geostar.operators.spatial_join import (
    PlanarSites,
    PolygonLookup,
    SphereSites,
    polygons_containing,
)
from geostar.plans.cleaning import CLEAN_TRIPS_SQL, clean_trips, unique_trips
from geostar.plans.warehouse import PARISH_CELL, STAND_CELL

# Stands within this many metres (inclusive) count as "at" an endpoint.
STAND_RADIUS_M = 100.0


def taxi_trips(trips: DataFrame, taxi: int | None, cols: list[str]) -> DataFrame:
    """One row per trip id, optionally of one licence, with ``cols``."""
    t = trips if taxi is None else trips.where(F.col("taxi_id") == F.lit(taxi))
    keep = list(dict.fromkeys(["id", *cols]))
    return unique_trips(t.select(*keep))


def _slot(epoch: str = "initial_ts"):
    p = TM.time_parts(epoch)
    return [p["hour"].alias("hour"), p["day"].alias("day"), p["month"].alias("month")]


def _seconds():
    return (F.col("final_ts") - F.col("initial_ts"))


def trip_distance_sphere(trips: DataFrame) -> DataFrame:
    """Great-circle metres between the endpoints of every trip."""
    t = taxi_trips(trips, None, ["initial_point", "final_point"])
    return t.select("id", G.st_distance_sphere("initial_point", "final_point").alias("metres"))


def trip_time_parts(trips: DataFrame, tz: str = "UTC") -> DataFrame:
    """Start timestamp, hour/day/month in ``tz`` and durations of every trip."""
    t = taxi_trips(trips, None, ["initial_ts", "final_ts"])
    p = TM.time_parts("initial_ts", tz)
    secs = _seconds()
    return t.select(
        "id",
        TM.epoch_to_timestamp("initial_ts").alias("start_time"),
        p["hour"].alias("hour"), p["day"].alias("day"), p["month"].alias("month"),
        secs.alias("seconds"),
        (secs / F.lit(60.0)).alias("minutes"),
        TM.whole_minutes(secs).alias("whole_minutes"),
    )


def repeated_trips(trips: DataFrame, taxi: int | None = 37) -> DataFrame:
    """Count and total seconds per exact start time and endpoints, by ascending count."""
    t = taxi_trips(trips, taxi, ["initial_ts", "final_ts", "initial_point", "final_point"])
    return (
        t.groupBy("initial_ts", "initial_point", "final_point")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum(_seconds()).alias("seconds"))
        .orderBy("trips", "initial_ts")
    )


def trips_in_slot(trips: DataFrame, taxi: int | None = 37, hora: int = 21, dia: int = 19, mes: int = 5) -> DataFrame:
    """Start and end of the trips that start in one UTC hour, day and month (any year)."""
    t = taxi_trips(trips, taxi, ["initial_ts", "final_ts"])
    p = TM.time_parts("initial_ts")
    return t.where((p["hour"] == hora) & (p["day"] == dia) & (p["month"] == mes)).select("id", "initial_ts", "final_ts")


def od_by_point(trips: DataFrame, taxi: int | None = 37) -> DataFrame:
    """Trips and seconds per start slot and exact origin and destination points."""
    t = taxi_trips(trips, taxi, ["initial_ts", "final_ts", "initial_point", "final_point"])
    return (
        t.groupBy(*_slot(), "initial_point", "final_point")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum(_seconds()).alias("seconds"))
        .orderBy(F.desc("trips"), "month", "day", "hour")
    )


def trip_durations(trips: DataFrame, taxi: int | None = 37) -> DataFrame:
    """Fractional minutes of every trip, ascending; negative durations stay."""
    t = taxi_trips(trips, taxi, ["initial_ts", "final_ts"])
    return t.select("id", TM.duration_minutes("initial_ts", "final_ts").alias("minutes")).orderBy("minutes", "id")


def point_in_parish_join(trips: DataFrame, parishes: DataFrame) -> DataFrame:
    """Every (trip, end, parish) where the parish's interior holds that endpoint."""
    t = taxi_trips(trips, None, ["initial_point", "final_point"])
    ends = t.select(
        "id",
        F.explode(
            F.array(
                F.struct(F.lit("initial").alias("end"), F.col("initial_point").alias("pt")),
                F.struct(F.lit("final").alias("end"), F.col("final_point").alias("pt")),
            )
        ).alias("e"),
    ).select("id", "e.end", "e.pt")
    return polygons_containing(ends, "pt", parishes, "geom", ["freguesia", "concelho"], PARISH_CELL).select(
        "id", "end", "freguesia", "concelho"
    )


def _od_parish_pairs(trips: DataFrame, parishes: DataFrame, taxi: int | None) -> DataFrame:
    t = taxi_trips(trips, taxi, ["initial_ts", "final_ts", "initial_point", "final_point"])
    parish = PolygonLookup(parishes, "geom", ["freguesia"], PARISH_CELL)
    o = parish.all(t, "initial_point").withColumnRenamed("freguesia", "origin_freguesia")
    return parish.all(o, "final_point").withColumnRenamed("freguesia", "dest_freguesia")


def od_by_parish_seconds(trips: DataFrame, parishes: DataFrame, taxi: int | None = 37) -> DataFrame:
    """Trips and seconds per start slot and origin/destination parish names."""
    p = _od_parish_pairs(trips, parishes, taxi)
    return (
        p.groupBy(*_slot(), "origin_freguesia", "dest_freguesia")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum(_seconds()).alias("seconds"))
        .orderBy(F.desc("trips"), "month", "day", "hour")
    )


def od_by_parish_minutes(trips: DataFrame, parishes: DataFrame, taxi: int | None = 37) -> DataFrame:
    """As :func:`od_by_parish_seconds`, with the durations in fractional minutes."""
    p = _od_parish_pairs(trips, parishes, taxi)
    return (
        p.groupBy(*_slot(), "origin_freguesia", "dest_freguesia")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum(_seconds() / F.lit(60.0)).alias("minutes"))
        .orderBy(F.desc("trips"), "month", "day", "hour")
    )


def _with_stands(t: DataFrame, stands: DataFrame, how: str) -> DataFrame:
    near = None if how == "nearest" else SphereSites(stands, "location", "id", STAND_RADIUS_M, STAND_CELL)
    planar = PlanarSites(stands, "location", "id") if how == "nearest" else None
    for end in ("initial", "final"):
        if planar is not None:
            t = planar.nearest(t, f"{end}_point", f"{end}_stand_id")
        else:
            t = near.pick(t, f"{end}_point", False, f"_{end}", "lowest_id")
            t = t.withColumn(f"{end}_stand_id", F.col(f"_{end}")["id"]).drop(f"_{end}")
    return t


def any_stand_within(trips: DataFrame, stands: DataFrame, metres: float = STAND_RADIUS_M) -> DataFrame:
    """Lowest stand id within ``metres`` (inclusive, sphere) of each endpoint, else NULL."""
    t = taxi_trips(trips, None, ["initial_point", "final_point"])
    near = SphereSites(stands, "location", "id", metres, STAND_CELL)
    for end in ("initial", "final"):
        t = near.pick(t, f"{end}_point", False, f"_{end}", "lowest_id")
    return t.select("id", F.col("_initial")["id"].cast("long").alias("initial_stand_id"),
                    F.col("_final")["id"].cast("long").alias("final_stand_id"))


def snap_to_stand(trips: DataFrame, stands: DataFrame, metres: float = 150.0) -> DataFrame:
    """Nearest stand on the sphere, with its distance, when strictly under ``metres``."""
    t = taxi_trips(trips, None, ["initial_point", "final_point"])
    near = SphereSites(stands, "location", "id", metres, STAND_CELL)
    for end in ("initial", "final"):
        t = near.pick(t, f"{end}_point", True, f"_{end}", "nearest")
    return t.select(
        "id",
        F.col("_initial")["id"].cast("long").alias("initial_stand_id"), F.col("_initial")["m"].alias("initial_m"),
        F.col("_final")["id"].cast("long").alias("final_stand_id"), F.col("_final")["m"].alias("final_m"),
    )


def nearest_stand_join(trips: DataFrame, stands: DataFrame) -> DataFrame:
    """Planar-nearest stand (raw degrees, any distance) of each endpoint."""
    t = taxi_trips(trips, None, ["initial_point", "final_point"])
    t = _with_stands(t, stands, "nearest")
    return t.select("id", F.col("initial_stand_id").cast("long"), F.col("final_stand_id").cast("long"))


def nearest_stand_sphere(trips: DataFrame, stands: DataFrame) -> DataFrame:
    """Nearest stand on the sphere, at any distance, of each endpoint, with that distance in metres."""
    t = taxi_trips(trips, None, ["initial_point", "final_point"])
    near = PlanarSites(stands, "location", "id", sphere=True)
    for end in ("initial", "final"):
        t = near.measured(t, f"{end}_point", f"_{end}")
    return t.select("id", *[c for end in ("initial", "final") for c in (
        F.col(f"_{end}.id").cast("long").alias(f"{end}_stand_id"), F.col(f"_{end}.d").alias(f"{end}_m"))])


def longest_trips(trips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` longest cleaned trips of every taxi, with the distance between their ends."""
    timed = clean_trips(trips).where("final_ts IS NOT NULL").withColumn("seconds", F.col("final_ts") - F.col("initial_ts"))
    best = top_per_group(timed, ["taxi_id"], [F.desc("seconds"), F.asc("id")], k, "trip_rank")
    return best.select(F.col("taxi_id").alias("n_licenca"), "trip_rank", "id", "seconds", G.st_distance_sphere("initial_point", "final_point").alias("metres"))


LONGEST_TRIPS_SQL = f"""
WITH clean AS ({CLEAN_TRIPS_SQL}), timed AS (
  SELECT *, final_ts - initial_ts AS seconds,
    pow(sin(radians(final_point.y - initial_point.y) / 2), 2) + cos(radians(initial_point.y)) * cos(radians(final_point.y))
    * pow(sin(radians(final_point.x - initial_point.x) / 2), 2) AS a
  FROM clean WHERE final_ts IS NOT NULL
)
SELECT taxi_id AS n_licenca, row_number() OVER (PARTITION BY taxi_id ORDER BY seconds DESC, id)::INTEGER AS trip_rank, id, seconds,
  2 * 6371008.7714 * asin(sqrt(CASE WHEN a > 1 THEN 1 ELSE a END)) AS metres
FROM timed QUALIFY trip_rank <= 10
"""


def _od_by_stands(trips: DataFrame, stands: DataFrame, taxi: int | None, how: str) -> DataFrame:
    t = taxi_trips(trips, taxi, ["initial_ts", "final_ts", "initial_point", "final_point"])
    t = _with_stands(t, stands, how)
    return (
        t.groupBy(*_slot(), F.col("initial_stand_id").cast("long").alias("origin_stand_id"),
                  F.col("final_stand_id").cast("long").alias("dest_stand_id"))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum(_seconds() / F.lit(60.0)).alias("minutes"))
        .orderBy(F.desc("trips"), "month", "day", "hour")
    )


def od_by_stand_radius(trips: DataFrame, stands: DataFrame, taxi: int | None = 37) -> DataFrame:
    """Trips and minutes per start slot and the lowest stand within 100 m of each end."""
    return _od_by_stands(trips, stands, taxi, "radius")


def od_by_nearest_stand(trips: DataFrame, stands: DataFrame, taxi: int | None = 37) -> DataFrame:
    """Trips and minutes per start slot and planar-nearest stand of each end."""
    return _od_by_stands(trips, stands, taxi, "nearest")


def od_all_stand_pairs(trips: DataFrame, stands: DataFrame, taxi: int | None = 37) -> DataFrame:
    """Each slot's totals repeated for every ordered pair of stand ids.

    The slot totals are aggregated first.  The output is slots x stands^2 rows
    by definition; one row holding the sorted stand ids goes beside each slot
    and is exploded twice, map-side.
    """
    t = taxi_trips(trips, taxi, ["initial_ts", "final_ts"])
    per_slot = t.groupBy(*_slot()).agg(
        F.count(F.lit(1)).alias("trips"), F.sum(_seconds() / F.lit(60.0)).alias("minutes")
    )
    ids = stands.select(F.col("id").cast("long").alias("sid"))
    arr = ids.agg(F.sort_array(F.collect_list("sid")).alias("_ids"))
    return (
        per_slot.crossJoin(F.broadcast(arr))
        .withColumn("origin_stand_id", F.explode("_ids"))
        .withColumn("dest_stand_id", F.explode("_ids"))
        .select("hour", "day", "month", "origin_stand_id", "dest_stand_id", "trips", "minutes")
    )


# --- per-taxi duration statistics ---------------------------------------------------


def trip_duration_stats(trips: DataFrame) -> DataFrame:
    """Per licence: trips (NULL durations included), and sum, mean, min, max of the durations."""
    t = taxi_trips(trips, None, ["taxi_id", "initial_ts", "final_ts"]).withColumn("_s", _seconds())
    return t.groupBy("taxi_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("_s").alias("total_s"),
        F.avg("_s").alias("mean_s"),
        F.min("_s").alias("min_s"),
        F.max("_s").alias("max_s"),
    )


def median_trip_seconds(trips: DataFrame) -> DataFrame:
    """Exact median duration per licence (NULL when a taxi has no duration)."""
    from geostar.operators.aggregates import exact_median

    t = taxi_trips(trips, None, ["taxi_id", "initial_ts", "final_ts"])
    med = exact_median(t, ["taxi_id"], _seconds(), "median_s")
    return t.select("taxi_id").distinct().join(med, "taxi_id", "left")


def approx_median_trip_seconds(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median duration per licence from a mergeable quantile sketch.

    The rank error is at most n / ``accuracy``; the default keeps it far
    inside 1% of each taxi's count.
    """
    t = taxi_trips(trips, None, ["taxi_id", "initial_ts", "final_ts"])
    return t.groupBy("taxi_id").agg(
        F.percentile_approx(_seconds(), 0.5, accuracy).cast("double").alias("median_s")
    )


def mode_start_hour(trips: DataFrame) -> DataFrame:
    """Most frequent UTC start hour per licence; a tie goes to the hour that reached the count first by id."""
    from geostar.operators.aggregates import mode_of

    t = taxi_trips(trips, None, ["taxi_id", "initial_ts"]).withColumn("_h", TM.time_parts("initial_ts")["hour"])
    return mode_of(t, ["taxi_id"], "_h", order_by="id", out="hour", out_count="count")


def duration_moments(trips: DataFrame) -> DataFrame:
    """Per licence: count, mean and population variance of durations, as a user-defined fold.

    The state is (count, mean, M2) and partial states merge with the
    parallel form of Welford's update, so the fold distributes.
    """
    from pyspark.sql import types as T

    from geostar.operators.aggregates import custom_aggregate

    def init():
        return (0, 0.0, 0.0)

    def update(s, v):
        if v is None:
            return s
        n, mean, m2 = s
        n += 1
        d = float(v) - mean
        mean += d / n
        return (n, mean, m2 + d * (float(v) - mean))

    def merge(a, b):
        na, ma, qa = a
        nb, mb, qb = b
        n = na + nb
        if n == 0:
            return a
        d = mb - ma
        return (n, ma + d * nb / n, qa + qb + d * d * na * nb / n)

    def finish(s):
        n, mean, m2 = s
        return {"n": n, "mean": mean if n else None, "variance": m2 / n if n else None}

    rt = T.StructType([
        T.StructField("n", T.LongType()), T.StructField("mean", T.DoubleType()), T.StructField("variance", T.DoubleType()),
    ])
    t = taxi_trips(trips, None, ["taxi_id", "initial_ts", "final_ts"]).select("taxi_id", _seconds().alias("seconds"))
    out = custom_aggregate(t, "seconds", ["taxi_id"], init, update, merge, finish, rt)
    return out.select("taxi_id", F.col("result.n").alias("n"), F.col("result.mean").alias("mean_s"),
                      F.col("result.variance").alias("variance_s"))


# --- reference SQL (DuckDB dialect), stating the same results independently ---------

_UNIQUE = "(SELECT DISTINCT * FROM taxi_services)"
_HOUR = "CAST(hour(make_timestamp(initial_ts * 1000000)) AS INTEGER)"
_DAY = "CAST(day(make_timestamp(initial_ts * 1000000)) AS INTEGER)"
_MONTH = "CAST(month(make_timestamp(initial_ts * 1000000)) AS INTEGER)"


def _haversine_sql(p: str, q: str) -> str:
    a = (f"pow(sin(radians({q}.y - {p}.y) / 2), 2) + cos(radians({p}.y)) * cos(radians({q}.y)) "
         f"* pow(sin(radians({q}.x - {p}.x) / 2), 2)")
    return f"(2 * 6371008.7714 * asin(sqrt(CASE WHEN ({a}) > 1 THEN 1 ELSE ({a}) END)))"


TRIP_DISTANCE_SPHERE_SQL = f"""
SELECT id, {_haversine_sql('initial_point', 'final_point')} AS metres FROM {_UNIQUE} t
"""

TRIP_TIME_PARTS_SQL = f"""
SELECT id, make_timestamp(initial_ts * 1000000) AS start_time,
       {_HOUR} AS hour, {_DAY} AS day, {_MONTH} AS month,
       final_ts - initial_ts AS seconds,
       (final_ts - initial_ts) / 60::DOUBLE AS minutes,
       CAST(round((final_ts - initial_ts) / 60::DOUBLE) AS INTEGER) AS whole_minutes
FROM {_UNIQUE} t
"""

REPEATED_TRIPS_SQL = f"""
SELECT initial_ts, initial_point, final_point, count(*) AS trips,
       CAST(sum(final_ts - initial_ts) AS BIGINT) AS seconds
FROM {_UNIQUE} t WHERE taxi_id = 37
GROUP BY initial_ts, initial_point, final_point
"""

TRIPS_IN_SLOT_SQL = f"""
SELECT id, initial_ts, final_ts FROM {_UNIQUE} t
WHERE taxi_id = 37 AND {_HOUR} = 21 AND {_DAY} = 19 AND {_MONTH} = 5
"""

OD_BY_POINT_SQL = f"""
SELECT {_HOUR} AS hour, {_DAY} AS day, {_MONTH} AS month, initial_point, final_point,
       count(*) AS trips, CAST(sum(final_ts - initial_ts) AS BIGINT) AS seconds
FROM {_UNIQUE} t WHERE taxi_id = 37
GROUP BY ALL
"""

TRIP_DURATIONS_SQL = f"""
SELECT id, (final_ts - initial_ts) / 60::DOUBLE AS minutes FROM {_UNIQUE} t WHERE taxi_id = 37
"""

TRIP_DURATION_STATS_SQL = f"""
SELECT taxi_id, count(*) AS trips, CAST(sum(final_ts - initial_ts) AS BIGINT) AS total_s,
       avg(final_ts - initial_ts) AS mean_s, min(final_ts - initial_ts) AS min_s,
       max(final_ts - initial_ts) AS max_s
FROM {_UNIQUE} t GROUP BY taxi_id
"""

MEDIAN_TRIP_SECONDS_SQL = f"""
SELECT taxi_id, CAST(median(final_ts - initial_ts) AS DOUBLE) AS median_s FROM {_UNIQUE} t GROUP BY taxi_id
"""

MODE_START_HOUR_SQL = f"""
WITH h AS (SELECT taxi_id, id, {_HOUR} AS hour FROM {_UNIQUE} t),
     r AS (SELECT taxi_id, id, hour, row_number() OVER (PARTITION BY taxi_id, hour ORDER BY id) AS k FROM h),
     m AS (SELECT taxi_id, max(k) AS top FROM r GROUP BY taxi_id)
SELECT r.taxi_id, arg_min(r.hour, r.id) AS hour, CAST(any_value(m.top) AS BIGINT) AS count
FROM r JOIN m ON r.taxi_id = m.taxi_id AND r.k = m.top
GROUP BY r.taxi_id
"""


def _nearest_sql(point: str, order: str, where: str = "TRUE") -> str:
    return (f"(SELECT s.id FROM taxi_stands s WHERE {where} ORDER BY {order}, s.id LIMIT 1)")


def _planar_d2(point: str) -> str:
    return f"pow(s.location.x - t.{point}.x, 2) + pow(s.location.y - t.{point}.y, 2)"


NEAREST_STAND_JOIN_SQL = f"""
SELECT id,
  CASE WHEN initial_point.x IS NOT NULL AND initial_point.y IS NOT NULL
       THEN {_nearest_sql('initial_point', _planar_d2('initial_point'))} END AS initial_stand_id,
  CASE WHEN final_point.x IS NOT NULL AND final_point.y IS NOT NULL
       THEN {_nearest_sql('final_point', _planar_d2('final_point'))} END AS final_stand_id
FROM {_UNIQUE} t
"""

SNAP_TO_STAND_SQL = f"""
WITH t AS {_UNIQUE},
d AS (
  SELECT t.id, 'initial' AS e, s.id AS sid, {_haversine_sql('t.initial_point', 's.location')} AS m
  FROM t, taxi_stands s
  UNION ALL
  SELECT t.id, 'final', s.id, {_haversine_sql('t.final_point', 's.location')} FROM t, taxi_stands s
),
b AS (SELECT id, e, arg_min(sid, (m, sid)) AS sid, min(m) AS m FROM d WHERE m < 150 GROUP BY id, e)
SELECT t.id, i.sid AS initial_stand_id, i.m AS initial_m, f.sid AS final_stand_id, f.m AS final_m
FROM t LEFT JOIN b i ON i.id = t.id AND i.e = 'initial' LEFT JOIN b f ON f.id = t.id AND f.e = 'final'
"""

ANY_STAND_WITHIN_SQL = f"""
WITH t AS {_UNIQUE}
SELECT id,
  (SELECT min(s.id) FROM taxi_stands s WHERE {_haversine_sql('t.initial_point', 's.location')} <= 100) AS initial_stand_id,
  (SELECT min(s.id) FROM taxi_stands s WHERE {_haversine_sql('t.final_point', 's.location')} <= 100) AS final_stand_id
FROM t
"""

OD_BY_STAND_RADIUS_SQL = f"""
WITH t AS (SELECT * FROM {_UNIQUE} u WHERE taxi_id = 37),
o AS (SELECT t.*,
  (SELECT min(s.id) FROM taxi_stands s WHERE {_haversine_sql('t.initial_point', 's.location')} <= 100) AS origin_stand_id,
  (SELECT min(s.id) FROM taxi_stands s WHERE {_haversine_sql('t.final_point', 's.location')} <= 100) AS dest_stand_id
  FROM t)
SELECT {_HOUR} AS hour, {_DAY} AS day, {_MONTH} AS month, origin_stand_id, dest_stand_id,
       count(*) AS trips, sum((final_ts - initial_ts) / 60::DOUBLE) AS minutes
FROM o GROUP BY ALL
"""

OD_BY_NEAREST_STAND_SQL = f"""
WITH t AS (SELECT * FROM {_UNIQUE} u WHERE taxi_id = 37),
o AS (SELECT t.*,
  CASE WHEN initial_point.x IS NOT NULL AND initial_point.y IS NOT NULL
       THEN {_nearest_sql('initial_point', _planar_d2('initial_point'))} END AS origin_stand_id,
  CASE WHEN final_point.x IS NOT NULL AND final_point.y IS NOT NULL
       THEN {_nearest_sql('final_point', _planar_d2('final_point'))} END AS dest_stand_id
  FROM t)
SELECT {_HOUR} AS hour, {_DAY} AS day, {_MONTH} AS month, origin_stand_id, dest_stand_id,
       count(*) AS trips, sum((final_ts - initial_ts) / 60::DOUBLE) AS minutes
FROM o GROUP BY ALL
"""

OD_ALL_STAND_PAIRS_SQL = f"""
WITH slots AS (
  SELECT {_HOUR} AS hour, {_DAY} AS day, {_MONTH} AS month, count(*) AS trips,
         sum((final_ts - initial_ts) / 60::DOUBLE) AS minutes
  FROM {_UNIQUE} t WHERE taxi_id = 37 GROUP BY ALL)
SELECT hour, day, month, a.id AS origin_stand_id, b.id AS dest_stand_id, trips, minutes
FROM slots, taxi_stands a, taxi_stands b
"""
