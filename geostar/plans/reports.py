"""Reports over the trip warehouse.

Each report joins the fact table to dimensions whose size is bounded
(time slots have at most 12 x 31 x 24 members; stands and locations follow
the small stand and parish layers) and aggregates with a partial/final hash
aggregate, so only pre-aggregated rows cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geostar.operators.keys import maybe_broadcast
from geostar.plans.warehouse import Warehouse

# The time dimension holds at most 12 x 31 x 24 slots, so it is always broadcast;
# locations and stands follow the stand and parish layers and are size-checked.


def trips_per_month(wh: Warehouse) -> DataFrame:
    """Sum of trips by start month, in month order."""
    s = wh.table("services")
    tempo = F.broadcast(wh.table("tempo").select(F.col("tempo_id").alias("tempo_inicio_id"), "mes"))
    return (
        s.join(tempo, "tempo_inicio_id")
        .groupBy("mes")
        .agg(F.sum("n_viagens").cast("long").alias("trips"))
        .orderBy("mes")
    )


def facts_per_taxi(wh: Warehouse) -> DataFrame:
    """Fact rows (not trips) per licence, largest first."""
    per = wh.table("services").groupBy("taxi_id").agg(F.count(F.lit(1)).alias("fact_rows"))
    return (
        per.join(wh.table("taxi"), "taxi_id")
        .select("n_licenca", F.col("fact_rows").cast("long"))
        .orderBy(F.desc("fact_rows"), "n_licenca")
    )


def idle_taxis(wh: Warehouse, hora: int = 21, dia: int = 19, mes: int = 5) -> DataFrame:
    """Licences with no fact row in the given start slot."""
    slot = wh.table("tempo").where((F.col("hora") == hora) & (F.col("dia") == dia) & (F.col("mes") == mes))
    busy = wh.table("services").join(
        F.broadcast(slot.select(F.col("tempo_id").alias("tempo_inicio_id"))), "tempo_inicio_id"
    ).select("taxi_id")
    return wh.table("taxi").join(busy, "taxi_id", "left_anti").select("n_licenca").orderBy("n_licenca")


def minutes_per_taxi(wh: Warehouse) -> DataFrame:
    """Sum of the stored whole minutes per licence, largest first."""
    per = wh.table("services").groupBy("taxi_id").agg(F.sum("tempo_total").cast("long").alias("minutes"))
    return per.join(wh.table("taxi"), "taxi_id").select("n_licenca", "minutes").orderBy(
        F.desc_nulls_last("minutes"), "n_licenca"
    )


def _origin_stands(wh: Warehouse) -> DataFrame:
    """Facts whose origin location has a stand, with the stand's id and name."""
    local = wh.table("local").where(F.col("stand_id").isNotNull()).select(
        F.col("local_id").alias("local_inicio_id"), "stand_id"
    )
    stand = wh.table("stand").select("stand_id", "nome")
    return wh.table("services").join(maybe_broadcast(local.join(stand, "stand_id")), "local_inicio_id")


def trip_cube(wh: Warehouse) -> DataFrame:
    """Trips by every grouping of (surrogate taxi id, start hour, origin stand name).

    ``gid`` is 4 when taxi_id is rolled up, plus 2 for hora, plus 1 for nome;
    stands sharing a name merge.
    """
    f = _origin_stands(wh).join(
        F.broadcast(wh.table("tempo").select(F.col("tempo_id").alias("tempo_inicio_id"), "hora")), "tempo_inicio_id"
    )
    return f.cube("taxi_id", "hora", "nome").agg(
        F.grouping_id("taxi_id", "hora", "nome").cast("int").alias("gid"),
        F.sum("n_viagens").cast("long").alias("trips"),
    ).select("taxi_id", "hora", "nome", "gid", "trips")


def taxis_per_stand(wh: Warehouse) -> DataFrame:
    """Distinct licences that started at each stand."""
    f = _origin_stands(wh).join(wh.table("taxi").select("taxi_id", "n_licenca"), "taxi_id")
    return f.groupBy("stand_id", "nome").agg(F.count_distinct("n_licenca").cast("long").alias("taxis")).orderBy("stand_id")


def facts_by_half_day(wh: Warehouse) -> DataFrame:
    """Fact rows with start hour >= 12 (afternoon) and < 12; both halves always appear."""
    f = wh.table("services").join(
        F.broadcast(wh.table("tempo").select(F.col("tempo_id").alias("tempo_inicio_id"), "hora")), "tempo_inicio_id"
    )
    counts = f.agg(
        F.count_if(F.col("hora") >= 12).cast("long").alias("pm"),
        F.count_if(F.col("hora") < 12).cast("long").alias("am"),
    )
    return counts.select(
        F.explode(
            F.array(
                F.struct(F.lit(True).alias("afternoon"), F.col("pm").alias("fact_rows")),
                F.struct(F.lit(False).alias("afternoon"), F.col("am").alias("fact_rows")),
            )
        ).alias("r")
    ).select("r.*")


def facts_per_parish(wh: Warehouse) -> DataFrame:
    """Fact rows per origin parish name; namesakes in different municipalities merge."""
    local = wh.table("local").select(F.col("local_id").alias("local_inicio_id"), "freguesia")
    return (
        wh.table("services").join(maybe_broadcast(local), "local_inicio_id")
        .groupBy("freguesia").agg(F.count(F.lit(1)).cast("long").alias("fact_rows"))
        .orderBy(F.desc("fact_rows"), "freguesia")
    )


def stand_flows(wh: Warehouse) -> DataFrame:
    """Trips and stored minutes between each ordered pair of stands, largest first.

    Only facts whose origin and destination locations both carry a stand take
    part.  The location table is size-checked before it is broadcast; the
    flows are one partial/final aggregate over the facts.
    """
    local = wh.table("local").where(F.col("stand_id").isNotNull())
    origin = local.select(F.col("local_id").alias("local_inicio_id"), F.col("stand_id").alias("origin_stand_id"))
    dest = local.select(F.col("local_id").alias("local_fim_id"), F.col("stand_id").alias("dest_stand_id"))
    f = wh.table("services").join(maybe_broadcast(origin), "local_inicio_id").join(maybe_broadcast(dest), "local_fim_id")
    return (
        f.groupBy("origin_stand_id", "dest_stand_id")
        .agg(F.sum("n_viagens").cast("long").alias("trips"), F.sum("tempo_total").cast("long").alias("minutes"))
        .orderBy(F.desc("trips"), "origin_stand_id", "dest_stand_id")
    )


def compare_loads(located: DataFrame, local: DataFrame, moved: DataFrame, local_by_stand: DataFrame) -> DataFrame:
    """Trip endpoints per pair of parishes that the two loads give them, and how often both choose the same stand.

    ``located`` are the snap load's trips and ``local`` its locations; ``moved``
    are the nearest load's trips, and ``local_by_stand`` tells the parish of each
    stand.  Trips meet with the ids of their places only.  Endpoints are counted
    by these before parishes are looked up.
    """
    snap = located.select("id", "initial_local_id", "final_local_id")
    ends = F.array(*[
        F.struct(F.col(f"{end}_local_id").alias("local_id"), F.col(f"{end}_stand_id").alias("stand_id"))
        for end in ("initial", "final")
    ])
    by_place = moved.select("id", "initial_stand_id", "final_stand_id").join(snap, "id", "left").select(
        F.explode(ends).alias("e")
    ).groupBy("e.local_id", "e.stand_id").agg(F.count(F.lit(1)).alias("endpoints"))
    place = local.select("local_id", F.col("freguesia").alias("snap_freguesia"), F.col("concelho").alias("snap_concelho"),
                         F.col("stand_id").alias("snap_stand"))
    parish = local_by_stand.select("stand_id", F.col("freguesia").alias("nearest_freguesia"), F.col("concelho").alias("nearest_concelho"))
    placed = by_place.join(maybe_broadcast(place), "local_id", "left").join(maybe_broadcast(parish), "stand_id", "left")

    def endpoints_where(cond):
        return F.sum(F.when(cond, F.col("endpoints")).otherwise(0))

    return placed.groupBy("snap_freguesia", "snap_concelho", "nearest_freguesia", "nearest_concelho").agg(
        F.sum("endpoints").alias("endpoints"),
        endpoints_where(F.col("snap_stand") == F.col("stand_id")).alias("same_stand"),
        endpoints_where(F.col("snap_stand") != F.col("stand_id")).alias("other_stand"),
    )
