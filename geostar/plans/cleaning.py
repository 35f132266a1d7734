"""Trip cleaning: the short-trip and near-trip rules.

A trip is one id of the raw log; rows repeating an id are identical copies.
Because copies are identical, every rule gives them the same verdict, so the
filters run before the de-duplication and only surviving, projected rows are
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geostar.functions import geometry as G
from geostar.functions import time as TM

MIN_SECONDS = 60
MIN_METRES = 200.0

TRIP_COLUMNS = ["id", "initial_ts", "final_ts", "taxi_id", "initial_point", "final_point"]


def is_short(min_seconds: int = MIN_SECONDS) -> Column:
    """TRUE when the trip lasts under ``min_seconds`` (negative ones too); NULL stays NULL."""
    return TM.duration_seconds("initial_ts", "final_ts") < min_seconds


def is_near(min_metres: float = MIN_METRES) -> Column:
    """TRUE when the endpoints are under ``min_metres`` apart on the sphere."""
    return G.st_distance_sphere("initial_point", "final_point") < min_metres


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is TRUE; rows where it is NULL stay, as in SQL DELETE."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def unique_trips(trips: DataFrame) -> DataFrame:
    """One row per trip id (copies of an id are identical).

    Few trips have copies.  An aggregate by id would hold nearly every row that
    its task reads, once before the shuffle and once after it, and spill.  So
    trips are dealt by id first, and each partition is sorted once.
    """
    place = F.row_number().over(Window.partitionBy("id").orderBy("id"))
    return trips.repartition("id").withColumn("_place", place).where("_place = 1").drop("_place")


def clean_trips(trips: DataFrame, min_seconds: int = MIN_SECONDS, min_metres: float = MIN_METRES) -> DataFrame:
    """Drop trips under ``min_seconds`` or with endpoints under ``min_metres`` apart.

    Exactly 60 s and exactly 200 m stay.  One row per surviving trip id.
    """
    kept = delete_where(delete_where(trips, is_short(min_seconds)), is_near(min_metres))
    return unique_trips(kept)


def early_reason(min_seconds: int = MIN_SECONDS, min_metres: float = MIN_METRES) -> Column:
    """'short' or 'near' for a trip the cleaning rules remove; NULL for one they keep."""
    return (
        F.when(F.coalesce(is_short(min_seconds), F.lit(False)), F.lit("short"))
        .when(F.coalesce(is_near(min_metres), F.lit(False)), F.lit("near"))
    )


def rejection_reason(located: Column, min_seconds: int = MIN_SECONDS, min_metres: float = MIN_METRES) -> Column:
    """First failing rule of a trip: 'short', then 'near', then 'unlocated'; NULL if it passes."""
    return (
        F.when(F.coalesce(is_short(min_seconds), F.lit(False)), F.lit("short"))
        .when(F.coalesce(is_near(min_metres), F.lit(False)), F.lit("near"))
        .when(~located, F.lit("unlocated"))
    )


# Reference SQL (DuckDB dialect) for the cleaned trips.
CLEAN_TRIPS_SQL = """
WITH t AS (SELECT DISTINCT * FROM taxi_services),
d AS (SELECT *, pow(sin(radians(final_point.y - initial_point.y) / 2), 2)
              + cos(radians(initial_point.y)) * cos(radians(final_point.y))
              * pow(sin(radians(final_point.x - initial_point.x) / 2), 2) AS a FROM t)
SELECT id, initial_ts, final_ts, taxi_id, initial_point, final_point FROM d
WHERE NOT coalesce(final_ts - initial_ts < 60, false)
  AND NOT coalesce(2 * 6371008.7714 * asin(sqrt(CASE WHEN a > 1 THEN 1 ELSE a END)) < 200, false)
"""
