"""Measurements and spatial joins over the regional layers (planar metres).

Layers: ``towns`` (POLYGONS), ``roads`` (LINES), ``voting_areas`` (POLYGONS
with vote counts), ``pubs`` and ``hospitals`` (POINT).  Names match exactly,
case and blanks included.  Pair-producing joins go through
:func:`geostar.operators.spatial_join.spatial_pairs`: grid cells, an
equi-join on the cell, a box test and the exact predicate; a pair is emitted
once, in the cell holding the lower-left corner of the boxes' overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geostar.functions import geometry as G
from geostar.functions.overlay import overlap_area
from geostar.functions.time import ratio
from geostar.operators.spatial_join import spatial_pairs
from geostar.sources.tables import materialize, new_work_dir

# Grid cell size in metres for joins between regional layers.
REGION_CELL = 1000.0
# Coarser cells for joins against whole towns.
TOWN_CELL = 2500.0
# So many areas with the fewest votes are searched for pubs first.
FIRST_AREAS = 1000


def _named(df: DataFrame, name: str | None, col: str = "name") -> DataFrame:
    return df if name is None else df.where(F.col(col) == F.lit(name))


def contains_pairs(towns: DataFrame, shapes: DataFrame, shape_geom: str, shape_kind: str,
                   cell: float = TOWN_CELL, small_side: str | None = "left") -> DataFrame:
    """(town row, shape row) pairs where the town wholly holds the shape (shape columns get ``r_``).

    The shape's box must lie inside the town's box before the exact test runs.
    """

    def pred(t: G.Shape, s: G.Shape):
        inside = (
            (F.col("_rbox")["xmin"] >= F.col("_lbox")["xmin"]) & (F.col("_rbox")["xmax"] <= F.col("_lbox")["xmax"])
            & (F.col("_rbox")["ymin"] >= F.col("_lbox")["ymin"]) & (F.col("_rbox")["ymax"] <= F.col("_lbox")["ymax"])
        )
        return inside & G.shape_contains(t, s)

    return spatial_pairs(towns, "geom", "polygons", shapes, shape_geom, shape_kind, pred, cell,
                         small_side=small_side)


def within_pairs(left: DataFrame, left_geom: str, left_kind: str, right: DataFrame, right_geom: str,
                 right_kind: str, d: float, strict: bool = False, cell: float = REGION_CELL,
                 small_side: str | None = None) -> DataFrame:
    """(left row, right row) pairs at planar distance <= d (< d when ``strict``)."""

    def pred(a: G.Shape, b: G.Shape):
        return G.shape_dwithin(a, b, d, strict)

    return spatial_pairs(left, left_geom, left_kind, right, right_geom, right_kind, pred, cell, grow=d,
                         small_side=small_side, near_only=True)


# --- single-layer measures ---------------------------------------------------------


def total_road_length(roads: DataFrame) -> DataFrame:
    return roads.agg(F.sum(G.st_length("geom")).alias("total_m"))


def road_measures(roads: DataFrame) -> DataFrame:
    return roads.select(
        "gid", G.st_length("geom").alias("length_m"),
        G.st_ymin("geom", "lines").alias("ymin"), G.st_ymax("geom", "lines").alias("ymax"),
    )


def voting_area_measures(areas: DataFrame) -> DataFrame:
    return areas.select(
        "id", G.st_area("geom").alias("area"), G.st_perimeter("geom").alias("perimeter"),
        G.st_nrings("geom").alias("rings"), G.st_ymax("geom", "polygons").alias("ymax"),
    )


def town_hectares(towns: DataFrame, name: str = "CEDAR FALLS") -> DataFrame:
    return _named(towns, name).select("gid", (G.st_area("geom") / F.lit(10000.0)).alias("hectares"))


def largest_town(towns: DataFrame) -> DataFrame:
    t = towns.where(F.col("geom").isNotNull()).select("gid", "name", G.st_area("geom").alias("_a"))
    return t.orderBy(F.desc("_a"), F.asc("gid")).limit(1).select("gid", "name")


def town_perimeter(towns: DataFrame, name: str = "NORTH KESTREL") -> DataFrame:
    return _named(towns, name).select("gid", G.st_perimeter("geom").alias("perimeter"))


def voting_hectares(areas: DataFrame) -> DataFrame:
    return areas.agg((F.sum(G.st_area("geom")) / F.lit(10000.0)).alias("hectares"))


def populated_hectares(areas: DataFrame, voters: int = 100) -> DataFrame:
    return voting_hectares(areas.where(F.col("vregist") > voters))


def street_kilometres(roads: DataFrame, name: str = "Harbour St") -> DataFrame:
    return _named(roads, name).agg((F.sum(G.st_length("geom")) / F.lit(1000.0)).alias("km"))


def votes_by_region(areas: DataFrame) -> DataFrame:
    return areas.groupBy("region").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("ndp", "liberal", "green", "unity")]
    ).orderBy("region")


def southernmost_hospital(hospitals: DataFrame) -> DataFrame:
    h = hospitals.where(F.col("geom").isNotNull() & F.col("geom.y").isNotNull())
    return h.orderBy(F.col("geom.y").asc(), F.col("gid").asc()).limit(1).select("name", F.col("geom.y").alias("y"))


def largest_multi_ring_area(areas: DataFrame) -> DataFrame:
    a = areas.where(G.st_nrings("geom") > 1).select("id", G.st_area("geom").alias("area"))
    return a.orderBy(F.desc("area"), F.asc("id")).limit(1)


# --- joins between layers -----------------------------------------------------------


def pubs_near_hospitals(pubs: DataFrame, hospitals: DataFrame, d: float = 250.0) -> DataFrame:
    p = within_pairs(hospitals.select("gid", "geom"), "geom", "point", pubs.select("gid", "name", "geom"),
                     "geom", "point", d, small_side="left")
    return p.select(F.col("r_gid").alias("pub_gid"), F.col("gid").alias("hospital_gid"), F.col("r_name").alias("name"))


def votes_near_pub(areas: DataFrame, pubs: DataFrame, pub_name: str = "Gull & Anchor Tavern",
                   d: float = 2000.0) -> DataFrame:
    named = _named(pubs, pub_name).select("gid", "geom")
    p = within_pairs(named, "geom", "point", areas.select("id", "unity", "geom"), "geom", "polygons", d,
                     strict=True, small_side="left")
    return p.agg(F.sum("r_unity").cast("long").alias("votes"))


def roads_in_towns(towns: DataFrame, roads: DataFrame) -> DataFrame:
    p = contains_pairs(towns.select("gid", "geom"), roads.select("gid", "geom"), "geom", "lines")
    return p.select(F.col("gid").alias("town_gid"), F.col("r_gid").alias("road_gid"))


def street_length_in_town(roads: DataFrame, towns: DataFrame, street: str = "Harbour St",
                          town: str = "ALDER BAY") -> DataFrame:
    p = contains_pairs(_named(towns, town).select("gid", "geom"), _named(roads, street).select("gid", "geom"),
                       "geom", "lines")
    return p.agg(F.sum(G.st_length("r_geom")).alias("length_m"))


def vote_share_in_town(towns: DataFrame, areas: DataFrame, name: str = "CEDAR FALLS") -> DataFrame:
    p = contains_pairs(_named(towns, name).select("gid", "name", "geom"),
                       areas.select("id", "ndp", "liberal", "vtotal", "geom"), "geom", "polygons")
    g = p.groupBy("name").agg(
        F.sum("r_ndp").alias("_ndp"), F.sum("r_liberal").alias("_lib"), F.sum("r_vtotal").alias("_tot")
    )
    return g.select("name", ratio("_ndp", "_tot").alias("ndp"), ratio("_lib", "_tot").alias("liberal"))


def town_profile(towns: DataFrame, roads: DataFrame, pubs: DataFrame, hospitals: DataFrame, areas: DataFrame) -> DataFrame:
    """What each town holds: hectares, kilometres of road, pubs, hospitals, and votes.

    A road counts as far as it runs inside the town, not along its border.  A
    voting area gives each town the share of its votes that equals the share
    of its own area inside that town.  Missing shapes and counts add nothing.
    """
    base = towns.select("gid", "geom")
    votes = ["vtotal", "ndp", "liberal", "green", "unity"]
    pair = lambda shapes, kind, measure: spatial_pairs(base, "geom", "polygons", shapes, "geom", kind, None, TOWN_CELL, small_side="left", measure=measure)
    km = pair(roads.select("geom"), "lines", lambda t, r: [(G.length_inside(t, r) / 1000).alias("km")]).groupBy("gid").agg(F.sum("km").alias("road_km"))
    sized = areas.select(*votes, "geom", G.st_area("geom").alias("size")).where("size > 0")
    shares = pair(sized, "polygons", lambda t, a: [(overlap_area(t, a) / F.col("r_size")).alias("share")])
    shares = shares.groupBy("gid").agg(*[F.sum(F.col("share") * F.col("r_" + v)).alias(v) for v in votes])
    inside = lambda sites, name: contains_pairs(base, sites.select("geom"), "geom", "point").groupBy("gid").agg(F.count(F.lit(1)).alias(name))
    out = towns.select("gid", "name", (F.coalesce(G.st_area("geom"), F.lit(0.0)) / 10_000).alias("hectares"))
    for part in (km, inside(pubs, "pubs"), inside(hospitals, "hospitals"), shares):
        out = out.join(part, "gid", "left")
    return out.select("gid", "name", "hectares", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("road_km", "pubs", "hospitals", *votes)])


def areas_near_roads(areas: DataFrame, roads: DataFrame, d: float = 50.0) -> DataFrame:
    p = within_pairs(roads.select("gid", "geom"), "geom", "lines", areas.select("id", "geom"), "geom", "polygons", d)
    return p.select(F.col("r_id").alias("area_id"), F.col("gid").alias("road_gid"))


def pubs_by_nearby_votes(pubs: DataFrame, areas: DataFrame, d: float = 500.0, k: int = 2) -> DataFrame:
    """Pubs sharing a name with the ``k`` pub-area pairs within ``d`` having the fewest green votes.

    Pairs are ordered by green with NULLs last, then pub gid, then area id.
    Areas with fewer votes come first, so they are paired with the pubs first.
    Once these give ``k`` pairs, no other area can have a pair among the first
    ``k``; until then, ever more areas take part, in the end all.
    """
    spark = pubs.sparkSession
    order = [F.col("r_green").asc_nulls_last(), F.col("gid").asc(), F.col("r_id").asc()]
    votes = areas.select("green").dropna()
    n = FIRST_AREAS
    while True:
        few = votes.orderBy("green").limit(n).agg(F.count("green").alias("n"), F.max("green").alias("most")).first()
        some = areas if few.n < n else areas.where(F.col("green") <= few.most)
        p = within_pairs(pubs.select("gid", "name", "geom"), "geom", "point",
                         some.select("id", "green", "geom"), "geom", "polygons", d)
        top = materialize(spark, p.orderBy(*order).limit(k).select("name"), new_work_dir(spark, "fewest-votes"))
        if few.n < n or top.count() == k:
            break
        n *= 16
    names = top.select(F.col("name").alias("_n"))
    return pubs.join(names, pubs["name"] == F.col("_n"), "left_semi").select("gid", "name")


def votes_near_street(areas: DataFrame, towns: DataFrame, roads: DataFrame, town: str = "ALDER BAY",
                      street: str = "Kelp St", d: float = 50.0) -> DataFrame:
    """``ndp`` summed over (town, road, area) triples; the town restricts nothing but multiplies.

    The road-area pairs are summed once and multiplied by the number of
    matching towns, which equals the sum over the triples without forming them.
    """
    # Few files hold many areas, and each has many roads near it, so the areas are dealt to all tasks first.
    tasks = int(areas.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    p = within_pairs(_named(roads, street).select("gid", "geom"), "geom", "lines",
                     areas.select("id", "ndp", "geom").repartition(tasks, "id"), "geom", "polygons", d)
    pair_sum = p.agg(F.sum("r_ndp").alias("_s"))
    n_towns = _named(towns, town).agg(F.count(F.lit(1)).alias("_n"))
    return pair_sum.crossJoin(n_towns).select(
        F.when(F.col("_n") > 0, F.col("_s") * F.col("_n")).cast("long").alias("votes")
    )


# --- reference SQL (DuckDB dialect) --------------------------------------------------
# Written with list lambdas and an unshifted shoelace sum, independent of the
# Spark expressions above.


def _path_len_sql(p: str) -> str:
    return (f"coalesce(list_sum(list_transform(range(1, len({p})), "
            f"lambda i: sqrt(pow({p}[i + 1].x - {p}[i].x, 2) + pow({p}[i + 1].y - {p}[i].y, 2)))), 0)")


def _ring_len_sql(r: str) -> str:
    return (f"coalesce(list_sum(list_transform(range(1, len({r}) + 1), lambda i: sqrt("
            f"pow({r}[(i % len({r})) + 1].x - {r}[i].x, 2) + pow({r}[(i % len({r})) + 1].y - {r}[i].y, 2)))), 0)")


def _ring_area_sql(r: str) -> str:
    return (f"abs(coalesce(list_sum(list_transform(range(1, len({r}) + 1), lambda i: "
            f"{r}[i].x * {r}[(i % len({r})) + 1].y - {r}[(i % len({r})) + 1].x * {r}[i].y)), 0)) / 2")


LINE_LENGTH_SQL = f"list_sum(list_transform(geom, lambda p: {_path_len_sql('p')}))"
POLY_AREA_SQL = (f"list_sum(list_transform(geom, lambda part: {_ring_area_sql('part[1]')} - "
                 f"coalesce(list_sum(list_transform(part[2:], lambda h: {_ring_area_sql('h')})), 0)))")
POLY_PERIMETER_SQL = f"list_sum(list_transform(flatten(geom), lambda r: {_ring_len_sql('r')}))"

TOTAL_ROAD_LENGTH_SQL = f"SELECT sum({LINE_LENGTH_SQL}) AS total_m FROM roads"

ROAD_MEASURES_SQL = f"""
SELECT gid, {LINE_LENGTH_SQL} AS length_m,
       list_min(list_transform(flatten(geom), lambda v: v.y)) AS ymin,
       list_max(list_transform(flatten(geom), lambda v: v.y)) AS ymax
FROM roads
"""

STREET_KILOMETRES_SQL = f"SELECT sum({LINE_LENGTH_SQL}) / 1000 AS km FROM roads WHERE name = 'Harbour St'"

VOTING_AREA_MEASURES_SQL = f"""
SELECT id, {POLY_AREA_SQL} AS area, {POLY_PERIMETER_SQL} AS perimeter,
       CAST(len(flatten(geom)) AS INTEGER) AS rings,
       list_max(list_transform(flatten(flatten(geom)), lambda v: v.y)) AS ymax
FROM voting_areas
"""

TOWN_HECTARES_SQL = f"SELECT gid, {POLY_AREA_SQL} / 10000 AS hectares FROM towns WHERE name = 'CEDAR FALLS'"

LARGEST_TOWN_SQL = f"""
SELECT gid, name FROM towns WHERE geom IS NOT NULL ORDER BY {POLY_AREA_SQL} DESC, gid LIMIT 1
"""

TOWN_PERIMETER_SQL = f"SELECT gid, {POLY_PERIMETER_SQL} AS perimeter FROM towns WHERE name = 'NORTH KESTREL'"

VOTING_HECTARES_SQL = f"SELECT sum({POLY_AREA_SQL}) / 10000 AS hectares FROM voting_areas"

POPULATED_HECTARES_SQL = f"SELECT sum({POLY_AREA_SQL}) / 10000 AS hectares FROM voting_areas WHERE vregist > 100"

LARGEST_MULTI_RING_AREA_SQL = f"""
SELECT id, {POLY_AREA_SQL} AS area FROM voting_areas WHERE len(flatten(geom)) > 1
ORDER BY area DESC, id LIMIT 1
"""

VOTES_BY_REGION_SQL = """
SELECT region, CAST(sum(ndp) AS BIGINT) AS ndp, CAST(sum(liberal) AS BIGINT) AS liberal,
       CAST(sum(green) AS BIGINT) AS green, CAST(sum(unity) AS BIGINT) AS unity
FROM voting_areas GROUP BY region
"""

SOUTHERNMOST_HOSPITAL_SQL = """
SELECT name, geom.y AS y FROM hospitals WHERE geom.y IS NOT NULL ORDER BY geom.y, gid LIMIT 1
"""

PUBS_NEAR_HOSPITALS_SQL = """
SELECT p.gid AS pub_gid, h.gid AS hospital_gid, p.name
FROM pubs p, hospitals h
WHERE sqrt(pow(p.geom.x - h.geom.x, 2) + pow(p.geom.y - h.geom.y, 2)) <= 250
"""
