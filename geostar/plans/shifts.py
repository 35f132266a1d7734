"""Taxi shifts: runs of trips of one taxi without a long break."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geostar.functions.geometry import st_distance_sphere
from geostar.plans.cleaning import CLEAN_TRIPS_SQL, clean_trips
from geostar.plans.trips import _haversine_sql
from geostar.sources.tables import materialize, new_work_dir

BREAK_SECONDS = 14400


def taxi_shifts(trips: DataFrame, break_seconds: int = BREAK_SECONDS) -> DataFrame:
    """Trips, busy seconds and metres driven empty of each shift, over cleaned trips that have an end.

    A trip opens a shift if it starts over ``break_seconds`` after all earlier
    trips of its taxi have ended.  Overlapping trips count once in
    ``busy_seconds``.

    One licence may hold a third of all trips, so trips are ordered within a
    taxi's day only.  What a day needs to know of earlier ones is one row for
    each taxi and day, and only those rows are ordered over a taxi's whole time.
    """
    spark = trips.sparkSession
    t = clean_trips(trips).where(F.col("final_ts").isNotNull())
    t = materialize(spark, t.withColumn("day", F.floor(F.col("initial_ts") / 86400)), new_work_dir(spark, "shift-trips"))
    taxi_day = ["taxi_id", "day"]
    earlier_days = Window.partitionBy("taxi_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    in_order = Window.partitionBy(*taxi_day).orderBy("initial_ts", "id")

    days = t.groupBy(*taxi_day).agg(
        F.max("final_ts").alias("until"), F.max_by("final_point", F.struct("initial_ts", "id")).alias("place")
    ).select(
        *taxi_day, F.max("until").over(earlier_days).alias("until"),
        F.lag("place").over(Window.partitionBy("taxi_id").orderBy("day")).alias("place"),
    )
    latest = F.greatest("until", F.max("final_ts").over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
    before = F.when(F.row_number().over(in_order) == 1, F.col("place")).otherwise(F.lag("final_point").over(in_order))
    t = t.join(days, taxi_day).withColumns({"latest": latest, "before": before}).withColumn(
        "opens", F.col("latest").isNull() | (F.col("initial_ts") - F.col("latest") > break_seconds)
    )
    opened = F.when(F.col("opens"), F.col("initial_ts"))
    t = t.select(
        *taxi_day, "id", "initial_ts", "final_ts", opened.alias("opened"),
        F.greatest(F.lit(0), F.col("final_ts") - F.greatest("initial_ts", "latest")).alias("busy"),
        F.when(~F.col("opens"), st_distance_sphere("before", "initial_point")).alias("empty"),
    )
    t = materialize(spark, t, new_work_dir(spark, "shift-steps"))

    started = t.groupBy(*taxi_day).agg(F.max("opened").alias("opened")).select(
        *taxi_day, F.max("opened").over(earlier_days).alias("carried")
    )
    start = F.greatest("carried", F.max("opened").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return t.join(started, taxi_day).withColumn("shift_start", start).groupBy(
        F.col("taxi_id").alias("n_licenca"), "shift_start"
    ).agg(
        F.max("final_ts").alias("shift_end"), F.count(F.lit(1)).alias("trips"),
        F.sum("busy").alias("busy_seconds"), F.coalesce(F.sum("empty"), F.lit(0.0)).alias("empty_m"),
    )


# Reference SQL (DuckDB dialect).
TAXI_SHIFTS_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_TRIPS_SQL}) WHERE final_ts IS NOT NULL),
a AS (SELECT *, max(final_ts) OVER (PARTITION BY taxi_id ORDER BY initial_ts, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest,
             lag(final_point) OVER (PARTITION BY taxi_id ORDER BY initial_ts, id) AS place FROM c),
b AS (SELECT *, latest IS NULL OR initial_ts - latest > {BREAK_SECONDS} AS opens FROM a),
s AS (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY taxi_id ORDER BY initial_ts, id) AS shift FROM b)
SELECT taxi_id AS n_licenca, min(initial_ts) AS shift_start, max(final_ts) AS shift_end, count(*) AS trips,
       CAST(sum(greatest(0, final_ts - greatest(initial_ts, coalesce(latest, initial_ts)))) AS BIGINT) AS busy_seconds,
       coalesce(sum(CASE WHEN NOT opens THEN {_haversine_sql('place', 'initial_point')} END), 0) AS empty_m
FROM s GROUP BY taxi_id, shift
"""
