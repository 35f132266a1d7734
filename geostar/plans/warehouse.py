"""The trip star schema: locating trips, dimensions, facts and the two loaders.

::

    tempo(tempo_id, hora, dia, mes)      taxi(taxi_id, n_licenca)
              ^ tempo_inicio_id                ^ taxi_id
              +---- services(tempo_total, n_viagens) ----+
                         v local_inicio_id, local_fim_id
    local(local_id, stand_id?, freguesia, concelho) --> stand(stand_id, nome, lotacao)

The fact grain is taxi x start slot (UTC hour, day, month; years merge) x
origin location x destination location.  Two loaders exist:

* **snap**: each endpoint keeps its own parish and gets a stand only when one
  lies strictly within 150 m on the sphere;
* **nearest**: each endpoint moves to the planar-nearest stand and takes that
  stand's parish.

Every step is a DataFrame plan: trips are scanned once, located with
broadcast grid lookups (no shuffle of trips), de-duplicated and aggregated
with map-side combining, and only bounded dimensions are broadcast.
Intermediate tables are written to the shared work folder, which cuts the
lineage so that a lost executor only repeats the current stage.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geostar.functions import time as TM
from geostar.operators import checks as C
from geostar.operators.keys import lookup_keys, new_members, surrogate_keys
from geostar.operators.spatial_join import (
    PlanarSites,
    PolygonLookup,
    SphereSites,
    first_polygon_containing,
)
from geostar.plans.cleaning import TRIP_COLUMNS, clean_trips, early_reason, unique_trips
from geostar.sources.tables import materialize, new_work_dir, scan_table, write_table

# Grid cell sizes, in degrees, for the parish and stand lookups.
PARISH_CELL = 0.01
STAND_CELL = 0.005
# A stand is attached to an endpoint when strictly closer than this on the sphere.
SNAP_METRES = 150.0

LOCATION_ORDER = ["concelho", "freguesia", "stand_id"]
# Every warehouse table is stored per load, in folders ``load=<label>``; the first load is ``base``.
BASE_LOAD = "base"
SLOT_ORDER = ["mes", "dia", "hora"]

# Declared warehouse schemas.
TEMPO = T.StructType([T.StructField(n, T.IntegerType(), False) for n in ("tempo_id", "hora", "dia", "mes")])
TAXI = T.StructType([T.StructField(n, T.IntegerType(), False) for n in ("taxi_id", "n_licenca")])
STAND = T.StructType([
    T.StructField("stand_id", T.LongType(), False),
    T.StructField("nome", T.StringType(), False),
    T.StructField("lotacao", T.IntegerType(), False),
])
LOCAL = T.StructType([
    T.StructField("local_id", T.IntegerType(), False),
    T.StructField("stand_id", T.LongType(), True),
    T.StructField("freguesia", T.StringType(), False),
    T.StructField("concelho", T.StringType(), False),
])
SERVICES = T.StructType([
    T.StructField(n, T.IntegerType(), False)
    for n in ("taxi_id", "tempo_inicio_id", "local_inicio_id", "local_fim_id", "tempo_total", "n_viagens")
])
SCHEMAS = {"tempo": TEMPO, "taxi": TAXI, "stand": STAND, "local": LOCAL, "services": SERVICES}
#: Tables written in one folder per load.
BY_LOAD = {**SCHEMAS, "_trip_ids": T.StructType([T.StructField("id", T.LongType())])}


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in order, cast with ANSI casts."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# Row rules and keys declared for the warehouse.
ROW_RULES = (
    [C.Rule(t, f.name, "not_null") for t, s in SCHEMAS.items() for f in s.fields if not (t == "local" and f.name == "stand_id")]
    + [
        C.Rule("tempo", "hora", "range", 0, 23),
        C.Rule("tempo", "dia", "range", 1, 31),
        C.Rule("tempo", "mes", "range", 1, 12),
        C.Rule("taxi", "n_licenca", "range", lo=1),
        C.Rule("stand", "lotacao", "range", lo=0),
        C.Rule("local", "stand_id", "range", lo=1),
        C.Rule("services", "taxi_id", "range", lo=1),
        C.Rule("services", "tempo_inicio_id", "range", lo=1),
        C.Rule("services", "local_inicio_id", "range", lo=1),
        C.Rule("services", "local_fim_id", "range", lo=1),
        C.Rule("services", "tempo_total", "range", lo=0),
        C.Rule("services", "n_viagens", "range", lo=0),
        C.Rule("stand", "nome", "length", max_len=100),
        C.Rule("local", "freguesia", "length", max_len=100),
        C.Rule("local", "concelho", "length", max_len=100),
    ]
)
KEYS = [
    C.PrimaryKey("tempo", "tempo_id"),
    C.PrimaryKey("taxi", "taxi_id"),
    C.PrimaryKey("stand", "stand_id"),
    C.PrimaryKey("local", "local_id"),
    C.ForeignKey("services", "taxi_id", "taxi", "taxi_id"),
    C.ForeignKey("services", "tempo_inicio_id", "tempo", "tempo_id"),
    C.ForeignKey("services", "local_inicio_id", "local", "local_id"),
    C.ForeignKey("services", "local_fim_id", "local", "local_id"),
    C.ForeignKey("local", "stand_id", "stand", "stand_id"),
]


def slot_columns(epoch: str = "initial_ts", tz: str = "UTC") -> list:
    parts = TM.time_parts(epoch, tz)
    return [parts["hour"].alias("hora"), parts["day"].alias("dia"), parts["month"].alias("mes")]


# --- locating trips ------------------------------------------------------------


def place_endpoints(trips: DataFrame, parishes: DataFrame, stands: DataFrame,
                    snap_metres: float = SNAP_METRES, keep_rejected: bool = False) -> DataFrame:
    """Parish (lowest (concelho, freguesia) whose interior holds the point) and
    snapped stand of both endpoints, for trips located at both ends.

    With ``keep_rejected`` the trips may be uncleaned, and every trip is
    returned with the first rule it fails as ``reason`` (null for a located
    one), so one pass serves both the located trips and the rejected ones.
    """
    if keep_rejected:
        # A trip that fails a cleaning rule needs no place.
        kept = F.col("reason").isNull()
        trips = trips.withColumn("reason", early_reason()).withColumns(
            {p: F.when(kept, F.col(p)) for p in ("initial_point", "final_point")}
        )
    parish = PolygonLookup(parishes, "geom", ["concelho", "freguesia"], PARISH_CELL)
    t = parish.first(trips, "initial_point", "_ip")
    t = parish.first(t, "final_point", "_fp")
    located = F.col("_ip").isNotNull() & F.col("_fp").isNotNull()
    unlocated = F.when(~located, F.lit("unlocated"))
    t = t.withColumn("reason", F.coalesce("reason", unlocated)) if keep_rejected else t.where(located)
    near = SphereSites(stands, "location", "id", snap_metres, STAND_CELL)
    t = near.pick(t, "initial_point", True, "_is", "nearest")
    t = near.pick(t, "final_point", True, "_fs", "nearest")
    return t.select(
        *(["reason"] if keep_rejected else []),
        "id", "taxi_id", "initial_ts", "final_ts",
        F.col("_ip")["freguesia"].alias("initial_freguesia"),
        F.col("_ip")["concelho"].alias("initial_concelho"),
        F.col("_is")["id"].cast("long").alias("initial_stand_id"),
        F.col("_fp")["freguesia"].alias("final_freguesia"),
        F.col("_fp")["concelho"].alias("final_concelho"),
        F.col("_fs")["id"].cast("long").alias("final_stand_id"),
    )


def endpoint_locations(placed: DataFrame) -> DataFrame:
    """Distinct (freguesia, concelho, stand_id) over both endpoints."""
    ends = [
        placed.select(F.col(f"{e}_freguesia").alias("freguesia"), F.col(f"{e}_concelho").alias("concelho"),
                      F.col(f"{e}_stand_id").alias("stand_id"))
        for e in ("initial", "final")
    ]
    return ends[0].unionByName(ends[1]).distinct()


def dim_location_by_endpoint(placed: DataFrame) -> DataFrame:
    """Location dimension numbered by (concelho, freguesia, stand_id), NULL stand first."""
    return conform_schema(surrogate_keys(endpoint_locations(placed), LOCATION_ORDER, "local_id"), LOCAL)


def attach_local_ids(placed: DataFrame, local: DataFrame) -> DataFrame:
    t = placed
    for end, out in (("initial", "initial_local_id"), ("final", "final_local_id")):
        t = lookup_keys(
            t, local,
            {f"{end}_freguesia": "freguesia", f"{end}_concelho": "concelho", f"{end}_stand_id": "stand_id"},
            "local_id", out, "location",
        )
    return t


@dataclass
class Located:
    trips: DataFrame  # one row per located trip, with local ids
    local: DataFrame  # the location dimension
    rejected: DataFrame  # id and reason of every other trip


def locate_trips(spark: SparkSession, trips: DataFrame, parishes: DataFrame, stands: DataFrame,
                 work: str) -> Located:
    """Clean trips and attach parish and snapped stand to both ends; keep trips located at both ends.

    Writes every trip with its places and the reason to reject it, the location
    dimension and the located trips under ``work``.  Points take most of a
    trip's room, so they are not written.
    """
    placed_all = materialize(spark, place_endpoints(trips, parishes, stands, keep_rejected=True), f"{work}/placed")
    placed = placed_all.where(F.col("reason").isNull()).drop("reason")
    local = materialize(spark, dim_location_by_endpoint(placed), f"{work}/local")
    located = materialize(spark, attach_local_ids(placed, local), f"{work}/located")
    return Located(located, local, placed_all.where(F.col("reason").isNotNull()).select("id", "reason"))


# --- dimensions ------------------------------------------------------------------


def dim_time(trips: DataFrame, tz: str = "UTC") -> DataFrame:
    """Distinct start slots, numbered by (mes, dia, hora)."""
    slots = trips.select(*slot_columns("initial_ts", tz)).distinct()
    return conform_schema(surrogate_keys(slots, SLOT_ORDER, "tempo_id"), TEMPO)


def dim_taxi(trips: DataFrame) -> DataFrame:
    """Distinct licences, numbered in ascending licence order."""
    lic = trips.select(F.col("taxi_id").alias("n_licenca")).distinct()
    return conform_schema(surrogate_keys(lic, ["n_licenca"], "taxi_id"), TAXI)


def dim_stand(stands: DataFrame) -> DataFrame:
    """Every stand with its source id, its name unchanged and a capacity of one."""
    return conform_schema(
        stands.select(F.col("id").alias("stand_id"), F.col("name").alias("nome"), F.lit(1).alias("lotacao")), STAND
    )


def dim_location_by_stand(stands: DataFrame, parishes: DataFrame) -> DataFrame:
    """One location per stand with the parish whose interior holds it.

    A stand with a NULL location or in no parish fails the job, naming the stand.
    """
    t = first_polygon_containing(stands, "location", parishes, "geom", ["concelho", "freguesia"],
                                 PARISH_CELL, "_p")
    err = F.raise_error(F.concat(F.lit("stand "), F.col("id").cast("string"), F.lit(" ("),
                                 F.coalesce(F.col("name"), F.lit("")), F.lit(") lies in no parish")))
    t = t.select(
        F.col("id").cast("long").alias("stand_id"),
        F.coalesce(F.col("_p")["freguesia"], err.cast("string")).alias("freguesia"),
        F.coalesce(F.col("_p")["concelho"], err.cast("string")).alias("concelho"),
    )
    return conform_schema(surrogate_keys(t, LOCATION_ORDER, "local_id"), LOCAL)


# --- facts ---------------------------------------------------------------------


def fact_measures(trips: DataFrame, group: list) -> DataFrame:
    """Trip count and whole minutes (summed seconds / 60 once, rounded half away from zero)."""
    return trips.groupBy(*group).agg(
        F.count(F.lit(1)).cast("int").alias("n_viagens"),
        F.sum(F.col("final_ts") - F.col("initial_ts")).alias("_secs"),
    ).withColumn("tempo_total", TM.whole_minutes("_secs")).drop("_secs")


def fact_by_location(located: DataFrame, tempo: DataFrame, taxi: DataFrame) -> DataFrame:
    """Snap-variant facts keyed by surrogate ids.

    The aggregate runs on natural keys first, so the key lookups join the
    (smaller) fact rows rather than the trips.
    """
    agg = fact_measures(
        located.select("taxi_id", "initial_ts", "final_ts", "initial_local_id", "final_local_id", *slot_columns()),
        ["taxi_id", "hora", "dia", "mes", "initial_local_id", "final_local_id"],
    )
    agg = lookup_keys(agg, tempo, ["hora", "dia", "mes"], "tempo_id", "tempo_inicio_id", "time slot", bounded=True)
    agg = lookup_keys(agg.withColumnRenamed("taxi_id", "n_licenca"), taxi, ["n_licenca"], "taxi_id", "taxi_id", "taxi")
    return conform_schema(
        agg.withColumnRenamed("initial_local_id", "local_inicio_id").withColumnRenamed("final_local_id", "local_fim_id"),
        SERVICES,
    )


# --- the warehouse -----------------------------------------------------------------


@dataclass
class Warehouse:
    """Paths of the five written tables, plus the run's side tables."""

    root: str
    spark: SparkSession

    def loads(self, name: str) -> DataFrame:
        """A table written by load, with the column ``load``; it may have no rows and so no files."""
        fields = BY_LOAD[name].fields
        schema = T.StructType([*fields, T.StructField("load", T.StringType())])
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")

    def table(self, name: str) -> DataFrame:
        """A warehouse table over all its loads, or a side table such as the check results."""
        if name in BY_LOAD:
            return self.loads(name).drop("load")
        return self.spark.read.parquet(f"{self.root}/{name}")

    def replace(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as the table's only load."""
        df.withColumn("load", F.lit(BASE_LOAD)).write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).partitionBy("load").parquet(f"{self.root}/{name}")

    def path(self, name: str, load: str = BASE_LOAD) -> str:
        return f"{self.root}/{name}/load={load}"

    @property
    def tables(self) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in ("tempo", "taxi", "stand", "local", "services")}


def fail_on_violations(key_checks: DataFrame) -> None:
    bad = key_checks.where("violations > 0").collect()
    if bad:
        raise ValueError(f"warehouse key violations: {[(r.key_name, r.violations) for r in bad]}")


def write_warehouse(spark: SparkSession, root: str, dims: dict[str, DataFrame], facts_fn,
                    validate: bool = True) -> Warehouse:
    """Write dimensions first, then facts built from the written dimensions, then validate.

    Every table is replaced with all its loads, so a rebuild starts afresh.
    Violation counts are written to ``<root>/_row_checks`` and
    ``<root>/_key_checks``; a key violation fails the load.
    """
    wh = Warehouse(root, spark)
    for name in ("stand", "local", "tempo", "taxi"):
        wh.replace(name, conform_schema(dims[name], SCHEMAS[name]))
    wh.replace("services", conform_schema(facts_fn(wh), SERVICES))
    if validate:
        write_table(C.check_rows(wh.tables, ROW_RULES), f"{root}/_row_checks")
        write_table(C.check_keys(wh.tables, KEYS), f"{root}/_key_checks")
        fail_on_violations(spark.read.parquet(f"{root}/_key_checks"))
    return wh


def build_snap(spark: SparkSession, raw_trips: DataFrame, stands: DataFrame, parishes: DataFrame,
               root: str | None = None, validate: bool = True) -> Warehouse:
    """Snap-variant load: clean, locate, dimensions, facts, checks."""
    root = root or new_work_dir(spark, "snap")
    loc = locate_trips(spark, unique_trips(raw_trips.select(*TRIP_COLUMNS)), parishes, stands, f"{root}/_work")
    # Rejected trips, classified by reason; a folder for each reason would need one more sort.
    write_table(loc.rejected, f"{root}/_classified")
    dims = {
        "stand": dim_stand(stands),
        "local": loc.local,
        "tempo": dim_time(loc.trips),
        "taxi": dim_taxi(loc.trips),
    }
    Warehouse(root, spark).replace("_trip_ids", loc.trips.select("id"))
    return write_warehouse(
        spark, root, dims, lambda wh: fact_by_location(loc.trips, wh.table("tempo"), wh.table("taxi")), validate
    )


def load_increment(spark: SparkSession, wh: Warehouse, raw_trips: DataFrame, stands: DataFrame,
                   parishes: DataFrame, label: str) -> Warehouse:
    """Load later trips into an existing snap warehouse.

    Dimension members are got or created: existing members keep their ids and
    new ones are numbered above the current maximum in the dimension's order.
    Facts of the new trips are appended.  Everything this load writes goes to
    its own ``load=<label>`` folders, and members it added before keep their
    ids, so running the same load again changes nothing, also after later
    loads.  A key violation fails the load.  Trips already loaded by another load are skipped.
    """
    if label == BASE_LOAD:
        raise ValueError("the base load is written by the full build")
    work = new_work_dir(spark, f"increment-{label}")
    done_ids = wh.loads("_trip_ids").where(F.col("load") != label).select("id")
    cleaned = clean_trips(raw_trips.select(*TRIP_COLUMNS)).join(done_ids, "id", "left_anti")
    placed = materialize(spark, place_endpoints(cleaned, parishes, stands), f"{work}/placed")

    def upsert(name: str, incoming: DataFrame, natural: list[str], key: str, order: list[str]) -> DataFrame:
        # Members this load added before keep their ids, as later loads may use them.
        every = wh.loads(name)
        own = every.where(F.col("load") == label).drop("load")
        added = new_members(every.drop("load"), incoming, natural, key, order)
        both = conform_schema(own.unionByName(added.select(*own.columns)), SCHEMAS[name])
        write_table(materialize(spark, both, f"{work}/{name}"), wh.path(name, label))
        return wh.table(name)

    local = upsert("local", endpoint_locations(placed), ["freguesia", "concelho", "stand_id"], "local_id",
                   LOCATION_ORDER)
    located = materialize(spark, attach_local_ids(placed, local), f"{work}/located")
    tempo = upsert("tempo", located.select(*slot_columns()), ["hora", "dia", "mes"], "tempo_id", SLOT_ORDER)
    taxi = upsert("taxi", located.select(F.col("taxi_id").alias("n_licenca")), ["n_licenca"], "taxi_id",
                  ["n_licenca"])
    write_table(conform_schema(fact_by_location(located, tempo, taxi), SERVICES), wh.path("services", label))
    write_table(located.select("id"), f"{wh.root}/_trip_ids/load={label}")
    fail_on_violations(C.check_keys(wh.tables, KEYS))
    return wh


def nearest_trips(cleaned: DataFrame, stands: DataFrame) -> DataFrame:
    """Cleaned trips with both points, each end moved to its planar-nearest stand."""
    t = cleaned.where(
        F.col("initial_point").isNotNull() & F.col("initial_point.x").isNotNull() & F.col("initial_point.y").isNotNull()
        & F.col("final_point").isNotNull() & F.col("final_point.x").isNotNull() & F.col("final_point.y").isNotNull()
    )
    sites = PlanarSites(stands, "location", "id")
    t = sites.nearest(t, "initial_point", "initial_stand_id")
    t = sites.nearest(t, "final_point", "final_stand_id")
    return t.select("id", "taxi_id", "initial_ts", "final_ts",
                    F.col("initial_stand_id").cast("long"), F.col("final_stand_id").cast("long"))


def fact_by_nearest_stand(trips: DataFrame, local: DataFrame, tempo: DataFrame, taxi: DataFrame) -> DataFrame:
    agg = fact_measures(
        trips.select("taxi_id", "initial_ts", "final_ts", "initial_stand_id", "final_stand_id", *slot_columns()),
        ["taxi_id", "hora", "dia", "mes", "initial_stand_id", "final_stand_id"],
    )
    agg = lookup_keys(agg, local, {"initial_stand_id": "stand_id"}, "local_id", "local_inicio_id", "location")
    agg = lookup_keys(agg, local, {"final_stand_id": "stand_id"}, "local_id", "local_fim_id", "location")
    agg = lookup_keys(agg, tempo, ["hora", "dia", "mes"], "tempo_id", "tempo_inicio_id", "time slot", bounded=True)
    agg = lookup_keys(agg.withColumnRenamed("taxi_id", "n_licenca"), taxi, ["n_licenca"], "taxi_id", "taxi_id", "taxi")
    return conform_schema(agg, SERVICES)


def build_nearest(spark: SparkSession, raw_trips: DataFrame, stands: DataFrame, parishes: DataFrame,
                  root: str | None = None, validate: bool = True) -> Warehouse:
    """Nearest-variant load: every endpoint moves to its planar-nearest stand."""
    root = root or new_work_dir(spark, "nearest")
    cleaned = clean_trips(raw_trips.select(*TRIP_COLUMNS))
    moved = materialize(spark, nearest_trips(cleaned, stands), f"{root}/_moved")
    dims = {
        "stand": dim_stand(stands),
        "local": dim_location_by_stand(stands, parishes),
        "tempo": dim_time(moved),
        "taxi": dim_taxi(moved),
    }
    return write_warehouse(
        spark, root, dims,
        lambda wh: fact_by_nearest_stand(moved, wh.table("local"), wh.table("tempo"), wh.table("taxi")),
        validate,
    )


def facts_by_natural_keys(wh: Warehouse) -> DataFrame:
    """The fact table with every surrogate replaced by its natural key."""
    s = wh.table("services")
    tempo = F.broadcast(wh.table("tempo"))
    taxi = wh.table("taxi")
    local = wh.table("local")
    o = local.select(F.col("local_id").alias("local_inicio_id"), F.col("freguesia").alias("origin_freguesia"),
                     F.col("concelho").alias("origin_concelho"), F.col("stand_id").alias("origin_stand_id"))
    d = local.select(F.col("local_id").alias("local_fim_id"), F.col("freguesia").alias("dest_freguesia"),
                     F.col("concelho").alias("dest_concelho"), F.col("stand_id").alias("dest_stand_id"))
    out = (
        s.join(tempo.withColumnRenamed("tempo_id", "tempo_inicio_id"), "tempo_inicio_id")
        .join(taxi, "taxi_id")
        .join(o, "local_inicio_id")
        .join(d, "local_fim_id")
    )
    return out.select("n_licenca", "hora", "dia", "mes", "origin_freguesia", "origin_concelho", "origin_stand_id",
                      "dest_freguesia", "dest_concelho", "dest_stand_id", "tempo_total", "n_viagens")


# --- one build per input folder and application --------------------------------------

_BUILDS: dict[tuple, Warehouse] = {}
_LOCK = threading.Lock()


def snap_warehouse(spark: SparkSession, data_dir: str, rebuild: bool = False) -> Warehouse:
    """The snap warehouse of the trips in ``data_dir``: the application's last build, or a new one that takes its place."""
    return _cached(spark, data_dir, "snap", build_snap, rebuild)


def nearest_warehouse(spark: SparkSession, data_dir: str, rebuild: bool = False) -> Warehouse:
    """The nearest-variant warehouse of ``data_dir``, as :func:`snap_warehouse`."""
    return _cached(spark, data_dir, "nearest", build_nearest, rebuild)


def _cached(spark: SparkSession, data_dir: str, variant: str, build, rebuild: bool) -> Warehouse:
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), variant)
    with _LOCK:
        if rebuild or key not in _BUILDS:
            _BUILDS[key] = build(
                spark,
                scan_table(spark, data_dir, "taxi_services"),
                scan_table(spark, data_dir, "taxi_stands"),
                scan_table(spark, data_dir, "parishes"),
            )
        return _BUILDS[key]


# Reference SQL (DuckDB dialect) for the stand dimension.
DIM_STAND_SQL = "SELECT id AS stand_id, name AS nome, 1 AS lotacao FROM taxi_stands"
