"""Distributed spatial joins on a uniform grid.

Every join follows the partition-based spatial-merge idea: each shape's
bounding box (grown by the search distance where there is one) is assigned
to the grid cells it covers, the two sides are equi-joined on the cell, and
candidate pairs are refined with the exact predicate.  A pair is kept only in
the cell that holds the lower-left corner of the two boxes' overlap, so no
``distinct`` is needed and genuine duplicate rows survive.

Two physical shapes are chosen at run time:

* **Lookup against a small layer** (stands, parishes, towns): the layer's
  row count and vertex count are checked first.  Under the bound, the layer
  becomes a ``cell -> array of candidates`` table that is broadcast; each
  point is one row that meets only its own cell, and the refinement runs as
  higher-order functions over that short array.  Points are never shuffled.
* **Large layer**: both sides are exploded into cells and joined with a
  shuffle on the cell key; adaptive execution splits hot cells.  Per-point
  winners are then chosen with a combinable ``min`` aggregate.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geostar.functions import geometry as G

# Bounds under which a layer is broadcast instead of shuffled.
BROADCAST_MAX_ROWS = 100_000
BROADCAST_MAX_VERTICES = 1_000_000


def layer_is_small(layer: DataFrame, vertex_count: Column | None = None,
                   max_rows: int | None = None, max_vertices: int | None = None) -> bool:
    """Check with one bounded job whether a layer may be broadcast.

    Only ``max_rows + 1`` rows are read, so the check costs the same at any
    scale.  The bounds default to the module's ``BROADCAST_MAX_*`` settings.
    """
    max_rows = BROADCAST_MAX_ROWS if max_rows is None else max_rows
    max_vertices = BROADCAST_MAX_VERTICES if max_vertices is None else max_vertices
    probe = layer.limit(max_rows + 1)
    aggs = [F.count(F.lit(1)).alias("n")]
    if vertex_count is not None:
        aggs.append(F.coalesce(F.sum(vertex_count), F.lit(0)).alias("v"))
    row = probe.agg(*aggs).first()
    if row["n"] > max_rows:
        return False
    return vertex_count is None or row["v"] <= max_vertices


def _cells(lo: Column, hi: Column, cell: float) -> Column:
    return F.sequence(F.floor(lo / F.lit(cell)), F.floor(hi / F.lit(cell)))


def explode_cells(df: DataFrame, box: str, cell: float) -> DataFrame:
    """One row per grid cell covered by the box struct column ``box``."""
    b = F.col(box)
    return (
        df.where(b.isNotNull())
        .withColumn("_cx", F.explode(_cells(b["xmin"], b["xmax"], cell)))
        .withColumn("_cy", F.explode(_cells(b["ymin"], b["ymax"], cell)))
    )


def point_cell(pt: Column, cell: float) -> tuple[Column, Column]:
    return F.floor(pt["x"] / F.lit(cell)), F.floor(pt["y"] / F.lit(cell))


def _grow(box: Column, dx, dy) -> Column:
    return F.struct(
        (box["xmin"] - dx).alias("xmin"),
        (box["ymin"] - dy).alias("ymin"),
        (box["xmax"] + dx).alias("xmax"),
        (box["ymax"] + dy).alias("ymax"),
    )


def _lookup_table(layer: DataFrame, box: Column, payload: Column, cell: float) -> DataFrame:
    """``(_cx, _cy, cands)``: the candidates of each grid cell, for broadcasting."""
    cells = explode_cells(layer.select(box.alias("_box"), payload.alias("_c")), "_box", cell)
    return cells.groupBy("_cx", "_cy").agg(F.collect_list("_c").alias("_cands"))


def _attach_candidates(points: DataFrame, pt: Column, table: DataFrame, cell: float) -> DataFrame:
    cx, cy = point_cell(pt, cell)
    keyed = points.withColumn("_pcx", cx).withColumn("_pcy", cy)
    return keyed.join(
        F.broadcast(table),
        (F.col("_pcx") == F.col("_cx")) & (F.col("_pcy") == F.col("_cy")),
        "left",
    ).drop("_pcx", "_pcy", "_cx", "_cy")


def _pair_candidates(points: DataFrame, pt: Column, layer_cells: DataFrame, cell: float) -> DataFrame:
    cx, cy = point_cell(pt, cell)
    keyed = points.where(pt.isNotNull()).withColumn("_pcx", cx).withColumn("_pcy", cy)
    return keyed.join(
        layer_cells,
        (F.col("_pcx") == F.col("_cx")) & (F.col("_pcy") == F.col("_cy")),
        "inner",
    ).drop("_pcx", "_pcy", "_cx", "_cy")


def _places(points: DataFrame, point_col: str) -> DataFrame:
    """The distinct places ``_p`` of the points, so that many points at one place cost one search."""
    pt = F.col(point_col)
    return points.where(_is_place(pt)).select(F.struct(pt["x"].alias("x"), pt["y"].alias("y")).alias("_p")).distinct()


def _attach_by_place(points: DataFrame, point_col: str, found: DataFrame, out: str) -> DataFrame:
    """Add column ``out`` of ``found`` (one row for each place ``_p``) to the points there; NULL elsewhere."""
    pt = F.col(point_col)
    found = found.select(F.col("_p.x").alias("_px"), F.col("_p.y").alias("_py"), out)
    return points.join(found, (pt["x"] == F.col("_px")) & (pt["y"] == F.col("_py")), "left").drop("_px", "_py")


# --- points in polygons -------------------------------------------------------


def _cells_sent(cell: float) -> Column:
    """At most so many edges and cells does a polygon send when it is cut by :func:`polygon_cells`."""
    def covered(lo_x, hi_x, lo_y, hi_y):
        steps = [F.floor(hi / F.lit(cell)) - F.floor(lo / F.lit(cell)) + 1 for lo, hi in ((lo_x, hi_x), (lo_y, hi_y))]
        return (steps[0] * steps[1]).cast("double")

    bb = F.col("_bb")
    of_edges = F.aggregate("_edges", F.lit(0.0), lambda n, e: n + covered(
        F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"]), F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"])))
    return covered(bb["xmin"], bb["xmax"], bb["ymin"], bb["ymax"]) + 2 * of_edges


def polygon_cells(poly: DataFrame, cols: list[str], cell: float) -> DataFrame:
    """``cols, _cx, _cy, _edges``: for each grid cell a polygon reaches, edges that decide about the cell's points.

    A ray to the right of a point crosses edges of its own cell and edges further
    right.  The latter are replaced: what they add changes within the cell only
    at the heights where an edge of the cell ends beyond its right side, because
    all other corners there belong to two of them.  So one upright edge at each
    such height, and one for the crossings at the cell's lower side, give the
    same parity for every point of the cell.  A cell inside the polygon has that
    last edge alone, however many corners the polygon has.
    """
    margin = cell * 1e-6
    bb = F.col("_bb")
    y0, y1 = F.col("_cy") * F.lit(cell) - margin, (F.col("_cy") + 1) * F.lit(cell) + margin
    x0, x1 = F.col("_cx") * F.lit(cell) - margin, (F.col("_cx") + 1) * F.lit(cell) + margin

    def upright(low: Column, high: Column) -> Column:
        x = x1 + F.lit(cell)
        return F.struct(x.alias("x1"), low.alias("y1"), x.alias("x2"), high.alias("y2"))

    def meets(e: Column, axis: str, lo: Column, hi: Column) -> Column:
        a, b = e[f"{axis}1"], e[f"{axis}2"]
        return (F.greatest(a, b) >= lo) & (F.least(a, b) <= hi)

    def ends_beyond(e: Column, end: str) -> Column:
        return (e[f"x{end}"] > x1) & (e[f"y{end}"] > y0) & (e[f"y{end}"] <= y1)

    top = y1 + F.lit(cell)
    rows = poly.withColumn("_cy", F.explode(_cells(bb["ymin"], bb["ymax"], cell))).withColumn(
        "_edges", F.filter("_edges", lambda e: meets(e, "y", y0, y1)))
    cells = rows.withColumn("_cx", F.explode(_cells(bb["xmin"], bb["xmax"], cell)))
    right = F.filter("_edges", lambda e: (F.least(e["x1"], e["x2"]) > x1) & ((e["y1"] > y0) != (e["y2"] > y0)))
    cells = cells.select(
        *cols, "_cx", "_cy", F.filter("_edges", lambda e: meets(e, "x", x0, x1)).alias("_own"),
        F.when(F.size(right) % 2 == 1, F.array(upright(y0 - F.lit(cell), top))).alias("_below"),
    )
    ends = F.transform("_own", lambda e: F.when(ends_beyond(e, "1"), upright(e["y1"], top))
                       .when(ends_beyond(e, "2"), upright(e["y2"], top)))
    edges = F.concat("_own", F.array_compact(ends), F.coalesce("_below", F.array().cast(cells.schema["_own"].dataType)))
    return cells.select(*cols, "_cx", "_cy", edges.alias("_edges")).where(F.size("_edges") > 0)


class PolygonLookup:
    """A polygon layer prepared once for point lookups.

    The layer is cut by a grid (:func:`polygon_cells`).  If the cells and edges
    that this gives are few enough, they become one broadcast
    ``cell -> candidates`` table that every lookup (for instance both ends of
    a trip) shares; otherwise points and cells meet in shuffle joins.
    """

    def __init__(self, layer: DataFrame, geom: str, cols: list[str], cell: float):
        self.cols = cols
        self.cell = cell
        poly = layer.where(F.col(geom).isNotNull()).select(
            *cols, G.polygon_edges(geom).alias("_edges"), G.bbox(geom, "polygons").alias("_bb"))
        self.small = layer_is_small(poly, _cells_sent(cell))
        self.cells = polygon_cells(poly, cols, cell)
        self.table = self.cells.groupBy("_cx", "_cy").agg(
            F.collect_list(F.struct(*cols, "_edges")).alias("_cands")) if self.small else None

    def _hits(self, points: DataFrame, pt: Column) -> DataFrame:
        joined = _attach_candidates(points, pt, self.table, self.cell)
        return joined.withColumn(
            "_cands", F.filter("_cands", lambda c: G.interior_contains(c["_edges"], pt["x"], pt["y"])))

    def all(self, points: DataFrame, point_col: str) -> DataFrame:
        """Every (point row, polygon) pair where the polygon's interior holds the point."""
        pt = F.col(point_col)
        if self.small:
            out = self._hits(points, pt).withColumn("_hit", F.explode("_cands"))
            return out.select(*points.columns, *[F.col("_hit")[c].alias(c) for c in self.cols])
        pairs = _pair_candidates(points, pt, self.cells, self.cell)
        return pairs.where(G.interior_contains(F.col("_edges"), pt["x"], pt["y"])).select(*points.columns, *self.cols)

    def first(self, points: DataFrame, point_col: str, out: str) -> DataFrame:
        """Add struct ``out`` with the columns of the holding polygon that sorts first (NULL if none)."""
        if self.small:
            best = F.array_min(F.transform("_cands", lambda c: F.struct(*[c[k].alias(k) for k in self.cols])))
            return self._hits(points, F.col(point_col)).withColumn(out, best).drop("_cands")
        matches = self.all(_places(points, point_col), "_p")
        return _attach_by_place(points, point_col, matches.groupBy("_p").agg(F.min(F.struct(*self.cols)).alias(out)), out)


def polygons_containing(points: DataFrame, point_col: str, layer: DataFrame, geom: str,
                        cols: list[str], cell: float) -> DataFrame:
    """Every (point row, polygon) pair where the polygon's interior holds the point.

    Boundary points and NULL points match nothing.  The output has the point
    rows' columns plus ``cols`` of the matching polygon, once per match.
    """
    return PolygonLookup(layer, geom, cols, cell).all(points, point_col)


def first_polygon_containing(points: DataFrame, point_col: str, layer: DataFrame, geom: str,
                             cols: list[str], cell: float, out: str) -> DataFrame:
    """Add struct column ``out`` with ``cols`` of the containing polygon that sorts first.

    Polygons are ordered by ``cols`` in order; a point in no interior gets NULL.
    """
    return PolygonLookup(layer, geom, cols, cell).first(points, point_col, out)


# --- points near sites on the sphere ----------------------------------------


def _sphere_box(pt: Column, max_m: float) -> Column:
    """A lon/lat box holding every point within ``max_m`` metres of ``pt``."""
    dlat = max_m / G.EARTH_RADIUS_M * 180.0 / math.pi * 1.0001
    pole_lat = F.least(F.abs(pt["y"]) + F.lit(dlat), F.lit(90.0))
    cos_lat = F.cos(F.radians(pole_lat))
    dlon = F.when(cos_lat > 1e-9, F.lit(dlat) / cos_lat).otherwise(F.lit(360.0))
    return _grow(G.bbox(pt, "point"), F.least(dlon, F.lit(360.0)), F.lit(dlat))


def _site_payload(sites: DataFrame, site_point: str, id_col: str) -> DataFrame:
    return sites.where(F.col(site_point).isNotNull()).select(
        F.col(id_col).alias("_sid"), F.col(site_point).alias("_spt")
    )


def _across_date_line(sites: DataFrame, max_m: float) -> DataFrame:
    """Sites whose box passes 180 degrees of longitude also stand one turn further, where the other side finds them.

    Distances on the sphere are the same there.
    """
    box = _sphere_box(F.col("_spt"), max_m)
    turns = F.array_compact(F.array(
        F.lit(0.0), F.when(box["xmax"] > 180, F.lit(-360.0)), F.when(box["xmin"] < -180, F.lit(360.0))
    ))
    moved = F.struct((F.col("_spt.x") + F.col("_turn")).alias("x"), F.col("_spt.y").alias("y"))
    return sites.withColumn("_turn", F.explode(turns)).withColumn("_spt", moved).drop("_turn")


class SphereSites:
    """Sites prepared once for "within ``max_m`` metres on the sphere" lookups."""

    def __init__(self, sites: DataFrame, site_point: str, id_col: str, max_m: float, cell: float = 0.005):
        self.max_m = max_m
        self.cell = cell
        self.sites = _across_date_line(_site_payload(sites, site_point, id_col), max_m)
        self.box = _sphere_box(F.col("_spt"), max_m)
        self.small = layer_is_small(self.sites)
        self.table = _lookup_table(self.sites, self.box, F.struct("_sid", "_spt"), cell) if self.small else None

    def pick(self, points: DataFrame, point_col: str, strict: bool, out: str, pick: str) -> DataFrame:
        """Add struct ``out`` = (id, m) for one site in range; see :func:`sites_within_sphere`."""
        pt = F.col(point_col)
        max_m = self.max_m

        def in_range(d: Column) -> Column:
            return d < max_m if strict else d <= max_m

        def rank(sid: Column, d: Column) -> Column:
            if pick == "nearest":
                return F.struct(d.alias("m"), sid.alias("id"))
            return F.struct(sid.alias("id"), d.alias("m"))

        if self.small:
            joined = _attach_candidates(points, pt, self.table, self.cell)
            scored = F.transform(
                F.col("_cands"), lambda c: rank(c["_sid"], G.st_distance_sphere(pt, c["_spt"]))
            )
            best = F.array_min(F.filter(scored, lambda r: in_range(r["m"])))
            return joined.withColumn(out, F.struct(best["id"].alias("id"), best["m"].alias("m"))).withColumn(
                out, F.when(best.isNotNull(), F.col(out))
            ).drop("_cands")
        cells = explode_cells(self.sites.withColumn("_box", self.box), "_box", self.cell)
        pairs = _pair_candidates(_places(points, point_col), F.col("_p"), cells, self.cell)
        pairs = pairs.withColumn("_m", G.st_distance_sphere("_p", "_spt")).where(in_range(F.col("_m")))
        best = pairs.groupBy("_p").agg(F.min(rank(F.col("_sid"), F.col("_m"))).alias("_best"))
        best = best.select("_p", F.struct(F.col("_best")["id"].alias("id"), F.col("_best")["m"].alias("m")).alias(out))
        return _attach_by_place(points, point_col, best, out)


def sites_within_sphere(points: DataFrame, point_col: str, sites: DataFrame, site_point: str,
                        id_col: str, max_m: float, strict: bool, out: str, pick: str,
                        cell: float = 0.005) -> DataFrame:
    """Add struct ``out`` = (id, m) for one site within ``max_m`` metres on the sphere.

    ``pick="nearest"`` takes the nearest site (ties to the lowest id);
    ``pick="lowest_id"`` takes the lowest id among all sites in range.
    ``strict`` makes the bound exclusive.  Points with no site in range get NULL.
    """
    return SphereSites(sites, site_point, id_col, max_m, cell).pick(points, point_col, strict, out, pick)


# --- nearest site in the plane, at any distance ------------------------------


#: Up to this many sites a table of candidates per grid cell is built; its work grows with their square.
PLANAR_MAX_SITES = 1000
#: Each of its cells is cut into so many parts a side, which leaves points few sites to be compared with.
PARTS = 8


class PlanarSites:
    """Sites prepared once for nearest-site lookups on raw (x, y).

    For a small layer a grid is laid over the sites' extent with two cells of
    margin.  Each cell keeps only the sites that can be nearest to some point
    of the cell: those whose least distance to the cell is at most the
    smallest greatest distance of any site to it.  Points outside the grid are
    read from the outermost ring of cells, whose boxes reach to infinity
    outwards, so those cells keep every site and stay exact.

    With ``sphere``, points are degrees of longitude and latitude and distances
    great circles.  A cell's points lie within a radius of its centre, so a site's
    distances to them differ from that to the centre by no more.
    """

    def __init__(self, sites: DataFrame, site_point: str, id_col: str, cell: float | None = None, sphere: bool = False):
        self.sphere = sphere
        self.sites = _site_payload(sites, site_point, id_col).where(_is_place(F.col("_spt")))
        self.cell = cell or 0.01
        self.table = None
        # One bounded job gives both the size check and the extent.
        st = self.sites.limit(PLANAR_MAX_SITES + 1).agg(
            F.min("_spt.x").alias("x0"), F.max("_spt.x").alias("x1"),
            F.min("_spt.y").alias("y0"), F.max("_spt.y").alias("y1"), F.count(F.lit(1)).alias("n"),
        ).first()
        self.small = st["n"] <= PLANAR_MAX_SITES
        if not self.small or not st["n"]:
            return
        if cell is None:
            span = max(st["x1"] - st["x0"], st["y1"] - st["y0"])
            self.cell = span / max(1.0, math.sqrt(st["n"])) if span > 0 else 1.0
        gx, gy = ((math.floor(st[f"{a}0"] / self.cell) - 2, math.floor(st[f"{a}1"] / self.cell) + 2) for a in "xy")
        everything = self.sites.agg(F.collect_list(F.struct("_sid", "_spt")).alias("_cands"))
        grid = everything.withColumn("_cx", F.explode(F.sequence(F.lit(gx[0]), F.lit(gx[1])))).withColumn(
            "_cy", F.explode(F.sequence(F.lit(gy[0]), F.lit(gy[1]))))
        coarse = self._pruned(grid.repartition("_cx", "_cy"), self.cell, gx, gy)
        parts = lambda c: F.explode(F.sequence(F.col(c) * PARTS, F.col(c) * PARTS + PARTS - 1))
        self.cell /= PARTS
        self.gx, self.gy = ((lo * PARTS, hi * PARTS + PARTS - 1) for lo, hi in (gx, gy))
        fine = coarse.withColumn("_cx", parts("_cx")).withColumn("_cy", parts("_cy"))
        self.table = self._pruned(fine, self.cell, self.gx, self.gy)

    def _pruned(self, grid: DataFrame, c: float, gx: tuple[int, int], gy: tuple[int, int]) -> DataFrame:
        """``_cx, _cy, _cands``: of each cell's candidates, those that can be nearest to a point of the cell."""
        eps = c * 1e-6
        inf = F.lit(float("inf"))
        x0 = F.when(F.col("_cx") == gx[0], -inf).otherwise(F.col("_cx") * F.lit(c) - eps)
        x1 = F.when(F.col("_cx") == gx[1], inf).otherwise((F.col("_cx") + 1) * F.lit(c) + eps)
        y0 = F.when(F.col("_cy") == gy[0], -inf).otherwise(F.col("_cy") * F.lit(c) - eps)
        y1 = F.when(F.col("_cy") == gy[1], inf).otherwise((F.col("_cy") + 1) * F.lit(c) + eps)

        def far2(p):
            dx = F.greatest(F.abs(p["x"] - x0), F.abs(p["x"] - x1))
            dy = F.greatest(F.abs(p["y"] - y0), F.abs(p["y"] - y1))
            return dx * dx + dy * dy

        def near2(p):
            dx = F.greatest(x0 - p["x"], F.lit(0.0), p["x"] - x1)
            dy = F.greatest(y0 - p["y"], F.lit(0.0), p["y"] - y1)
            return dx * dx + dy * dy

        if self.sphere:
            centre = G.point((F.col("_cx") + 0.5) * F.lit(c), (F.col("_cy") + 0.5) * F.lit(c))
            outer = F.col("_cx").isin(*gx) | F.col("_cy").isin(*gy)
            radius = F.when(outer, inf).otherwise(G.EARTH_RADIUS_M * math.radians(c) * 1.001 + 0.001)
            far2 = lambda p: G.st_distance_sphere(centre, p) + radius
            near2 = lambda p: G.st_distance_sphere(centre, p) - radius

        # The bound is a lambda's argument, so it is computed once per cell and not once per site.
        bound = F.array(F.array_min(F.transform("_cands", lambda e: far2(e["_spt"]))))
        within = F.transform(bound, lambda b: F.filter("_cands", lambda e: near2(e["_spt"]) <= b))
        return grid.select("_cx", "_cy", F.element_at(within, 1).alias("_cands"))

    def nearest(self, points: DataFrame, point_col: str, out: str) -> DataFrame:
        """Add column ``out``: id of the site at the least distance (ties: lowest id)."""
        found = self.measured(points, point_col, out)
        return found.withColumn(out, F.col(out)["id"])

    def measured(self, points: DataFrame, point_col: str, out: str) -> DataFrame:
        """Add struct ``out`` = (d, id): the nearest site and its distance, squared in the plane; NULL for no point."""
        pt = F.col(point_col)
        kind = f"struct<d: double, id: {self.sites.schema['_sid'].dataType.simpleString()}>"
        if not self.small:
            return _nearest_by_rings(points, point_col, self.sites, out, self.cell, self.sphere)
        if self.table is None:
            return points.withColumn(out, F.lit(None).cast(kind))
        cx, cy = (F.when(_is_place(pt), c) for c in point_cell(pt, self.cell))
        keyed = points.withColumn("_pcx", F.least(F.greatest(cx, F.lit(self.gx[0])), F.lit(self.gx[1]))) \
            .withColumn("_pcy", F.least(F.greatest(cy, F.lit(self.gy[0])), F.lit(self.gy[1])))
        joined = keyed.join(
            F.broadcast(self.table),
            (F.col("_pcx") == F.col("_cx")) & (F.col("_pcy") == F.col("_cy")),
            "left",
        ).drop("_pcx", "_pcy", "_cx", "_cy")
        scored = F.transform(F.col("_cands"), lambda c: F.struct(_distance(pt, c["_spt"], self.sphere).alias("d"), c["_sid"].alias("id")))
        return joined.withColumn(out, F.when(_is_place(pt), F.array_min(scored))).drop("_cands")


def _is_place(pt: Column) -> Column:
    """Whether a point has two finite coordinates."""
    return F.coalesce((F.abs(pt["x"]) < float("inf")) & (F.abs(pt["y"]) < float("inf")), F.lit(False))


def _distance(p: Column, q: Column, sphere: bool) -> Column:
    return G.st_distance_sphere(p, q) if sphere else F.pow(q["x"] - p["x"], 2) + F.pow(q["y"] - p["y"], 2)


def nearest_site_planar(points: DataFrame, point_col: str, sites: DataFrame, site_point: str,
                        id_col: str, out: str, cell: float | None = None) -> DataFrame:
    """Add column ``out``: id of the site at least Euclidean distance on raw (x, y).

    Ties go to the lowest id; NULL points get NULL.  A small site layer is
    broadcast whole and scanned per point.  A large one is searched on a
    hierarchy of grids (:func:`_nearest_by_rings`).
    """
    return PlanarSites(sites, site_point, id_col, cell).nearest(points, point_col, out)


def _nearest_by_rings(points: DataFrame, point_col: str, s: DataFrame, out: str, cell: float, sphere: bool) -> DataFrame:
    """Exact nearest site over a hierarchy of grids, for site layers of any size.

    At level k the cell size is ``cell * 2**k``; each unresolved place probes its
    own cell and all around it.  Every site within one cell width lies there, so a
    best candidate at distance <= the cell width is the true nearest.  The rest
    moves to the next, coarser level.  On the sphere the cells are cubes of
    the space around it, so poles and date line need no care.  Equal points are
    searched for once, so many failed fixes at one far-off place cost one search.
    Each level's remainder is written out to keep the lineage short.
    """
    from geostar.sources.tables import materialize, new_work_dir

    spark = points.sparkSession
    work = new_work_dir(spark, "nearest")

    def place(p: Column) -> list[Column]:
        if not sphere:
            return [p["x"], p["y"]]
        lon, lat = F.radians(p["x"]), F.radians(p["y"])
        return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]

    # Straight through the sphere of radius 1, or in the plane.
    straight = 2 * F.sin(F.col("_b.d") / (2 * G.EARTH_RADIUS_M)) if sphere else F.sqrt("_b.d")
    todo = materialize(spark, _places(points, point_col), f"{work}/todo")
    found = []
    size = math.radians(cell) if sphere else cell
    cells = [f"_c{i}" for i in range(len(place(F.col("_p"))))]
    while not todo.isEmpty():
        site_cells, probe = s, todo
        for c, at_site, at_point in zip(cells, place(F.col("_spt")), place(F.col("_p"))):
            site_cells = site_cells.withColumn(c, F.floor(at_site / size))
            own = F.floor(at_point / size)
            probe = probe.withColumn(c, F.explode(F.array(own - 1, own, own + 1)))
        near = F.struct(_distance(F.col("_p"), F.col("_spt"), sphere).alias("d"), F.col("_sid").alias("id"))
        best = probe.join(site_cells, cells).groupBy("_p").agg(F.min(near).alias("_b"))
        found.append(materialize(spark, best.where(straight <= size * (1 - 1e-9)), f"{work}/done_{len(found)}"))
        todo = materialize(spark, todo.join(found[-1], "_p", "left_anti"), f"{work}/todo_{len(found)}")
        size *= 2
    kind = f"struct<d: double, id: {s.schema['_sid'].dataType.simpleString()}>"
    if not found:
        return points.withColumn(out, F.lit(None).cast(kind))
    return _attach_by_place(points, point_col, reduce(DataFrame.unionByName, found).withColumnRenamed("_b", out), out)


# --- pairs of shapes ---------------------------------------------------------


def _gap_to_cell(lines: G.Shape, box: Column, cell: float) -> Column:
    """At least so far are lines from every point of the cell ``_cx, _cy``; 0 where their box has few cells."""
    centre = G.point((F.col("_cx") + 0.5) * F.lit(cell), (F.col("_cy") + 0.5) * F.lit(cell))
    gap = G.distance_to_edges(centre, lines.edges) - cell * 0.7072
    large = (box["xmax"] - box["xmin"] > 3 * cell) | (box["ymax"] - box["ymin"] > 3 * cell)
    return F.when(large, F.coalesce(gap, F.lit(0.0))).otherwise(0.0)


def spatial_pairs(left: DataFrame, left_geom: str, left_kind: str,
                  right: DataFrame, right_geom: str, right_kind: str,
                  predicate, cell: float, grow: float = 0.0,
                  small_side: str | None = None, measure=None, near_only: bool = False) -> DataFrame:
    """All (left row, right row) pairs whose boxes meet (left grown by ``grow``)
    and that satisfy ``predicate(left_shape, right_shape)``, if one is given.

    ``measure(left_shape, right_shape)`` may add columns to each pair.
    ``near_only`` says that the predicate holds only for shapes at most ``grow``
    apart: lines whose box is large are then compared only with what is near
    the lines themselves.

    Each side's edges and vertices are computed once per row, before the join,
    and handed to the predicate as :class:`geostar.functions.geometry.Shape`
    columns.  Left columns keep their names; right columns are prefixed with
    ``r_``.  ``small_side`` names a side ("left" or "right") that may be small
    enough to broadcast; it is checked before broadcasting.
    """
    lb = G.bbox(left_geom, left_kind)
    lb = _grow(lb, F.lit(grow), F.lit(grow)) if grow else lb
    lcols = left.columns
    l2 = left.withColumn("_lbox", lb).where(F.col("_lbox").isNotNull())
    l2, lshape = G.with_parts(l2, left_geom, left_kind, "_l")
    r2 = right.select(*[F.col(c).alias("r_" + c) for c in right.columns]).withColumn(
        "_rbox", G.bbox("r_" + right_geom, right_kind)
    ).where(F.col("_rbox").isNotNull())
    r2, rshape = G.with_parts(r2, "r_" + right_geom, right_kind, "_r")
    lc = explode_cells(l2, "_lbox", cell)
    near_only = near_only and left_kind == "lines"
    if near_only:
        lc = lc.withColumn("_gap", _gap_to_cell(lshape, F.col("_lbox"), cell))
    rc = explode_cells(r2, "_rbox", cell)
    if small_side == "right" and layer_is_small(r2):
        rc = F.broadcast(rc)
    elif small_side == "left" and layer_is_small(l2):
        lc = F.broadcast(lc)
    a, b = F.col("_lbox"), F.col("_rbox")
    overlap = (a["xmin"] <= b["xmax"]) & (b["xmin"] <= a["xmax"]) & (a["ymin"] <= b["ymax"]) & (b["ymin"] <= a["ymax"])
    ref_x = F.greatest(a["xmin"], b["xmin"])
    ref_y = F.greatest(a["ymin"], b["ymin"])
    joined = lc.join(rc, ["_cx", "_cy"], "inner").where(
        overlap
        & (F.floor(ref_x / F.lit(cell)) == F.col("_cx"))
        & (F.floor(ref_y / F.lit(cell)) == F.col("_cy"))
    )
    if near_only:
        # Where the shapes are nearest, the right one lies in the boxes' overlap, whose corner is in this cell.
        across, up = F.least(a["xmax"], b["xmax"]) - ref_x, F.least(a["ymax"], b["ymax"]) - ref_y
        joined = joined.where(F.col("_gap") <= (F.sqrt(across * across + up * up) + grow) * 1.001)
    if predicate:
        joined = joined.where(predicate(lshape, rshape))
    more = measure(lshape, rshape) if measure else []
    return joined.select(*lcols, *["r_" + c for c in right.columns], *more)
