"""Taxis between trips: when they are free, how many wait at a stand, and where stands are missing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geostar.functions.geometry import EARTH_RADIUS_M, point, st_distance_sphere
from geostar.operators.spatial_join import SphereSites
from geostar.plans.cleaning import clean_trips
from geostar.plans.shifts import BREAK_SECONDS
from geostar.plans.warehouse import SNAP_METRES, STAND_CELL
from geostar.sources.tables import materialize, new_work_dir

DAY = 86400


def free_times(trips: DataFrame, break_seconds: int = BREAK_SECONDS) -> DataFrame:
    """``taxi_id, free_from, free_until, place``: the gaps between a taxi's trips, over cleaned trips that have an end.

    A taxi is free from the end of a trip, if no other of its trips is under way,
    until its next one starts, at most ``break_seconds`` later.  ``place`` is
    where that trip ended (of several, the one with the highest id).

    One licence may hold a third of all trips, so trips are ordered within a
    taxi's day only, and each day learns from one row how the earlier ones ended.
    """
    spark = trips.sparkSession
    ended = F.struct("final_ts", "id", F.col("final_point").alias("place"))
    t = clean_trips(trips).where(F.col("final_ts").isNotNull()).select(
        "taxi_id", F.floor(F.col("initial_ts") / DAY).alias("day"), "initial_ts", "id", ended.alias("ended"))
    t = materialize(spark, t, new_work_dir(spark, "free-trips"))
    earlier_days = Window.partitionBy("taxi_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("taxi_id", "day").orderBy("initial_ts", "id").rowsBetween(Window.unboundedPreceding, -1)
    days = t.groupBy("taxi_id", "day").agg(F.max("ended").alias("last")).select(
        "taxi_id", "day", F.max("last").over(earlier_days).alias("carried"))
    last = F.greatest("carried", F.max("ended").over(earlier))
    return t.join(days, ["taxi_id", "day"]).withColumn("last", last).where(
        (F.col("initial_ts") > F.col("last.final_ts")) & (F.col("initial_ts") - F.col("last.final_ts") <= break_seconds)
    ).select("taxi_id", F.col("last.final_ts").alias("free_from"), F.col("initial_ts").alias("free_until"), "last.place")


def stand_capacity(trips: DataFrame, stands: DataFrame) -> DataFrame:
    """Per stand: how many taxis waited there, the most at once, and the first second with that many.

    A free taxi waits at the nearest stand under 150 m from where it stands.
    Arrivals and departures are first summed for each second, then added up
    within a stand's day, so a busy stand's events spread over its days.
    """
    spark = trips.sparkSession
    near = SphereSites(stands, "location", "id", SNAP_METRES, STAND_CELL)
    waits = near.pick(free_times(trips), "place", True, "stand", "nearest").where(F.col("stand").isNotNull())
    events = waits.select(F.col("stand.id").alias("stand_id"), F.explode(F.array(
        F.struct(F.col("free_from").alias("ts"), F.lit(1).alias("change")),
        F.struct(F.col("free_until").alias("ts"), F.lit(-1).alias("change")),
    )).alias("e")).groupBy("stand_id", F.col("e.ts").alias("ts")).agg(
        F.sum("e.change").alias("change"), F.count_if(F.col("e.change") > 0).alias("arrived"))
    events = materialize(spark, events.withColumn("day", F.floor(F.col("ts") / DAY)), new_work_dir(spark, "stand-events"))

    earlier_days = Window.partitionBy("stand_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("stand_id", "day").agg(F.sum("change").alias("change")).select(
        "stand_id", "day", F.coalesce(F.sum("change").over(earlier_days), F.lit(0)).alias("carried"))
    upto = Window.partitionBy("stand_id", "day").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    peaks = events.join(days, ["stand_id", "day"]).withColumn("here", F.col("carried") + F.sum("change").over(upto)).groupBy(
        "stand_id").agg(F.max(F.struct("here", (-F.col("ts")).alias("before"))).alias("peak"), F.sum("arrived").alias("waits"))
    return stands.select(F.col("id").alias("stand_id"), F.col("name").alias("nome")).join(peaks, "stand_id", "left").select(
        F.col("stand_id").cast("long"), "nome", F.coalesce("peak.here", F.lit(0)).cast("int").alias("lotacao"),
        F.coalesce("waits", F.lit(0)).cast("long").alias("waits"), (-F.col("peak.before")).cast("long").alias("peak_ts"))


def propose_stands(trips: DataFrame, stands: DataFrame, how_many: int = 10, metres: float = SNAP_METRES,
                   per_degree: int = 1000) -> DataFrame:
    """The sites that together reach the most pick-ups without a stand under ``metres`` away, best first.

    Possible sites are the crossings of a grid with ``per_degree`` lines a
    degree.  Each choice takes the site that newly serves the most pick-ups
    (ties: lowest x, then lowest y), which is within 63% of the best joint
    choice.  The pick-ups in reach of each site are counted once.  A choice
    then takes away what it serves from the counts around it, so it looks only
    at pick-ups near the new site, and only that site comes back to the driver.
    """
    spark = trips.sparkSession
    work = new_work_dir(spark, "sites")
    near = SphereSites(stands, "location", "id", metres, STAND_CELL)
    pickups = clean_trips(trips).select(F.col("initial_point").alias("place")).where(
        F.col("place.x").isNotNull() & F.col("place.y").isNotNull())
    unserved = near.pick(pickups, "place", True, "stand", "nearest").where(F.col("stand").isNull())
    unserved = materialize(spark, unserved.select("place"), f"{work}/unserved")

    up = F.degrees(F.lit(metres / EARTH_RADIUS_M)) * 1.001
    # Close to a pole, all longitudes are in reach.
    across = F.least(up / F.greatest(F.cos(F.radians(F.least(F.abs("place.y") + up, F.lit(90.0)))), F.lit(1e-9)), F.lit(360.0))

    def lines(axis: str, reach):
        at = F.col(f"place.{axis}")
        return F.explode(F.sequence(F.ceil((at - reach) * per_degree), F.floor((at + reach) * per_degree)))

    def reached(places: DataFrame, sign: int) -> DataFrame:
        """``_x, _y, n``: ``sign`` times the number of places in reach of each site."""
        pairs = places.withColumn("_x", lines("x", across)).withColumn("_y", lines("y", up))
        site = point(F.col("_x") / per_degree, F.col("_y") / per_degree)
        return pairs.where(st_distance_sphere("place", site) < metres).groupBy("_x", "_y").agg(F.sum(F.lit(sign)).alias("n"))

    counts = [materialize(spark, reached(unserved, 1), f"{work}/reached")]
    chosen: list[tuple] = []
    while len(chosen) < how_many:
        left = reduce(DataFrame.unionByName, counts).groupBy("_x", "_y").agg(F.sum("n").alias("n")).where("n > 0")
        best = left.orderBy(F.desc("n"), "_x", "_y").select((F.col("_x") / per_degree).alias("x"), (F.col("_y") / per_degree).alias("y"), "n").first()
        if best is None:
            break
        chosen.append((len(chosen) + 1, best.x, best.y, best.n))
        # Earlier sites are few, so they are compared as one array, whose plan doesn't grow.
        earlier = F.array(*[point(F.lit(x), F.lit(y)) for _, x, y, _ in chosen[:-1]])
        served = unserved.where(st_distance_sphere("place", point(F.lit(best.x), F.lit(best.y))) < metres)
        if len(chosen) > 1:
            served = served.where(~F.exists(earlier, lambda site: st_distance_sphere("place", site) < metres))
        counts.append(materialize(spark, reached(served, -1), f"{work}/served_{len(chosen)}"))
    return spark.createDataFrame(chosen, "site_rank int, x double, y double, pickups bigint")
