"""Geometry as native Spark column expressions.

Shapes are plain nested columns, so every measure below is a Catalyst
expression (higher-order functions over arrays) evaluated inside the JVM:

* ``POINT``    = ``struct<x: double, y: double>``
* ``LINES``    = ``array<array<POINT>>``          (parts, vertices)
* ``POLYGONS`` = ``array<array<array<POINT>>>``   (parts, rings with the shell first, vertices)

Rings are treated cyclically (the edge from the last vertex back to the first
is always present), so closed and unclosed rings give the same answers.
Every function returns NULL for a NULL shape.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Mean Earth radius in metres used for great-circle distances.
EARTH_RADIUS_M = 6371008.7714

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
LINES = T.ArrayType(T.ArrayType(POINT))
POLYGONS = T.ArrayType(T.ArrayType(T.ArrayType(POINT)))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def point(x, y) -> Column:
    """Build a POINT from two numeric columns."""
    return F.struct(_col(x).cast("double").alias("x"), _col(y).cast("double").alias("y"))


def _edge(a: Column, b: Column) -> Column:
    return F.struct(
        a["x"].alias("x1"), a["y"].alias("y1"), b["x"].alias("x2"), b["y"].alias("y2")
    )


def ring_edges(ring: Column) -> Column:
    """Cyclic edges of one ring: (v0,v1), ..., (v[n-1], v0)."""
    n = F.size(ring)
    shifted = F.concat(F.slice(ring, 2, n), F.slice(ring, 1, 1))
    return F.zip_with(ring, shifted, _edge)


def path_edges(path: Column) -> Column:
    """Open edges of one line part: (v0,v1), ..., (v[n-2], v[n-1])."""
    n = F.greatest(F.size(path) - 1, F.lit(0))
    return F.zip_with(F.slice(path, 1, n), F.slice(path, 2, n), _edge)


def polygon_edges(geom) -> Column:
    """All ring edges of all parts of a POLYGONS column."""
    return F.flatten(F.transform(F.flatten(_col(geom)), ring_edges))


def line_edges(geom) -> Column:
    """All segments of all parts of a LINES column."""
    return F.flatten(F.transform(_col(geom), path_edges))


def vertices(geom, kind: str) -> Column:
    """Flat array of the vertices of a shape of the given kind."""
    g = _col(geom)
    if kind == "point":
        return F.when(g.isNotNull(), F.array(g))
    if kind == "lines":
        return F.flatten(g)
    return F.flatten(F.flatten(g))


def edges(geom, kind: str) -> Column:
    if kind == "lines":
        return line_edges(geom)
    if kind == "polygons":
        return polygon_edges(geom)
    raise ValueError(f"shape kind {kind!r} has no edges")


def _seg_len(e: Column) -> Column:
    return F.hypot(e["x2"] - e["x1"], e["y2"] - e["y1"])


def _sum_over(arr: Column, f) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, e: acc + f(e))


def st_length(lines) -> Column:
    """Planar length of all parts of a LINES column."""
    return _sum_over(line_edges(lines), _seg_len)


def st_perimeter(polygons) -> Column:
    """Length of every ring (holes included) over all parts."""
    return _sum_over(polygon_edges(polygons), _seg_len)


def ring_area(ring: Column) -> Column:
    """Unsigned shoelace area of one ring, with coordinates shifted to its first vertex."""
    x0 = F.get(ring, 0)["x"]
    y0 = F.get(ring, 0)["y"]
    twice = _sum_over(
        ring_edges(ring),
        lambda e: (e["x1"] - x0) * (e["y2"] - y0) - (e["x2"] - x0) * (e["y1"] - y0),
    )
    return F.abs(twice) / 2.0


def st_area(polygons) -> Column:
    """Planar area: each part's shell minus its holes, summed over parts."""

    def part_area(part: Column) -> Column:
        holes = F.slice(part, 2, F.greatest(F.size(part) - 1, F.lit(0)))
        return ring_area(F.get(part, 0)) - _sum_over(holes, ring_area)

    return _sum_over(_col(polygons), part_area)


def st_nrings(polygons) -> Column:
    """Shells and holes counted over all parts."""
    g = _col(polygons)
    return F.when(g.isNotNull(), F.size(F.flatten(g)))


def st_ymin(geom, kind: str) -> Column:
    return F.array_min(F.transform(vertices(geom, kind), lambda p: p["y"]))


def st_ymax(geom, kind: str) -> Column:
    return F.array_max(F.transform(vertices(geom, kind), lambda p: p["y"]))


def bbox(geom, kind: str) -> Column:
    """Bounding box struct<xmin, ymin, xmax, ymax> of a shape."""
    if kind == "point":
        g = _col(geom)
        return F.when(
            g.isNotNull() & g["x"].isNotNull() & g["y"].isNotNull(),
            F.struct(
                g["x"].alias("xmin"), g["y"].alias("ymin"), g["x"].alias("xmax"), g["y"].alias("ymax")
            ),
        )
    xs = F.transform(vertices(geom, kind), lambda p: p["x"])
    ys = F.transform(vertices(geom, kind), lambda p: p["y"])
    return F.when(
        F.size(vertices(geom, kind)) > 0,
        F.struct(
            F.array_min(xs).alias("xmin"),
            F.array_min(ys).alias("ymin"),
            F.array_max(xs).alias("xmax"),
            F.array_max(ys).alias("ymax"),
        ),
    )


# --- distances -------------------------------------------------------------


def st_distance_sphere(p, q) -> Column:
    """Great-circle distance in metres (haversine) between two lon/lat POINTs."""
    p, q = _col(p), _col(q)
    lat1 = F.radians(p["y"])
    lat2 = F.radians(q["y"])
    dlat = lat2 - lat1
    dlon = F.radians(q["x"] - p["x"])
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin(dlon / 2), 2)
    # Clamp rounding noise above 1 with CASE, which keeps NULL inputs NULL.
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return 2.0 * EARTH_RADIUS_M * F.asin(F.sqrt(a))


def point_distance(p, q) -> Column:
    """Planar distance between two POINTs."""
    p, q = _col(p), _col(q)
    return F.hypot(q["x"] - p["x"], q["y"] - p["y"])


def _cross(e: Column, px: Column, py: Column) -> Column:
    # > 0 when (px, py) lies left of the directed edge.
    return (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])


def _on_segment(e: Column, px: Column, py: Column) -> Column:
    return (
        (_cross(e, px, py) == 0)
        & (px >= F.least(e["x1"], e["x2"]))
        & (px <= F.greatest(e["x1"], e["x2"]))
        & (py >= F.least(e["y1"], e["y2"]))
        & (py <= F.greatest(e["y1"], e["y2"]))
    )


def _crosses_ray(e: Column, px: Column, py: Column) -> Column:
    # The edge straddles the horizontal line through the point and meets it to the
    # right of the point; written without division.
    straddles = (e["y1"] > py) != (e["y2"] > py)
    return straddles & ((e["y2"] > e["y1"]) == (_cross(e, px, py) > 0))


def point_location(poly_edges: Column, px: Column, py: Column, finish=None) -> Column:
    """Fold over all edges giving struct<odd, on>: even-odd parity and a boundary flag.

    ``finish`` maps that struct to the result inside the same fold, so the
    edges are walked once even when the result uses both fields.
    """
    init = F.struct(F.lit(False).alias("odd"), F.lit(False).alias("on"))

    def step(acc, e):
        return F.struct(
            (acc["odd"] != _crosses_ray(e, px, py)).alias("odd"),
            (acc["on"] | _on_segment(e, px, py)).alias("on"),
        )

    if finish is None:
        return F.aggregate(poly_edges, init, step)
    return F.aggregate(poly_edges, init, step, finish)


def interior_contains(poly_edges: Column, px: Column, py: Column) -> Column:
    """True when the point is in the polygon's interior (boundary points are not)."""
    return point_location(poly_edges, px, py, lambda acc: acc["odd"] & ~acc["on"])


def covers_point(poly_edges: Column, px: Column, py: Column) -> Column:
    """True when the point is in the interior or on the boundary."""
    return point_location(poly_edges, px, py, lambda acc: acc["odd"] | acc["on"])


def st_contains_point(polygons, pt) -> Column:
    """Interior containment of a POINT by a POLYGONS shape; NULL for NULL inputs."""
    pt = _col(pt)
    g = _col(polygons)
    return F.when(
        g.isNotNull() & pt.isNotNull(),
        interior_contains(polygon_edges(g), pt["x"], pt["y"]),
    )


def _point_segment_distance(px: Column, py: Column, e: Column) -> Column:
    dx = e["x2"] - e["x1"]
    dy = e["y2"] - e["y1"]
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, ((px - e["x1"]) * dx + (py - e["y1"]) * dy) / F.when(len2 > 0, len2)).otherwise(
        F.lit(0.0)
    )
    t = F.least(F.greatest(t, F.lit(0.0)), F.lit(1.0))
    return F.hypot(px - (e["x1"] + t * dx), py - (e["y1"] + t * dy))


def _orient(ax, ay, bx, by, cx, cy) -> Column:
    return F.signum((bx - ax) * (cy - ay) - (by - ay) * (cx - ax))


def _between(v, a, b) -> Column:
    return (v >= F.least(a, b)) & (v <= F.greatest(a, b))


def segments_intersect(e: Column, f: Column) -> Column:
    """True when two closed segments share at least one point."""
    o1 = _orient(e["x1"], e["y1"], e["x2"], e["y2"], f["x1"], f["y1"])
    o2 = _orient(e["x1"], e["y1"], e["x2"], e["y2"], f["x2"], f["y2"])
    o3 = _orient(f["x1"], f["y1"], f["x2"], f["y2"], e["x1"], e["y1"])
    o4 = _orient(f["x1"], f["y1"], f["x2"], f["y2"], e["x2"], e["y2"])
    proper = (o1 * o2 < 0) & (o3 * o4 < 0)

    def on(seg, px, py, o):
        return (o == 0) & _between(px, seg["x1"], seg["x2"]) & _between(py, seg["y1"], seg["y2"])

    return (
        proper
        | on(e, f["x1"], f["y1"], o1)
        | on(e, f["x2"], f["y2"], o2)
        | on(f, e["x1"], e["y1"], o3)
        | on(f, e["x2"], e["y2"], o4)
    )


def segment_distance(e: Column, f: Column) -> Column:
    """Least distance between two closed segments."""
    d = F.least(
        _point_segment_distance(f["x1"], f["y1"], e),
        _point_segment_distance(f["x2"], f["y2"], e),
        _point_segment_distance(e["x1"], e["y1"], f),
        _point_segment_distance(e["x2"], e["y2"], f),
    )
    return F.when(segments_intersect(e, f), F.lit(0.0)).otherwise(d)


def _min_over(arr: Column, f) -> Column:
    return F.aggregate(arr, F.lit(float("inf")), lambda acc, e: F.least(acc, f(e)))


def distance_to_edges(pt: Column, edges: Column) -> Column:
    """Least planar distance of a point from an array of edges."""
    return _min_over(edges, lambda e: _point_segment_distance(pt["x"], pt["y"], e))


@dataclass(frozen=True)
class Shape:
    """A shape column with its edge and vertex arrays.

    The arrays may be columns computed once per row (see :func:`with_parts`),
    so predicates that walk them inside nested folds do not rebuild them on
    every iteration.
    """

    kind: str
    geom: Column
    edges: Column | None = None
    verts: Column | None = None
    holes: Column | None = None


def shape(geom, kind: str) -> Shape:
    """A :class:`Shape` whose parts are computed inline from ``geom``."""
    g = _col(geom)
    if kind == "point":
        return Shape(kind, g)
    return Shape(kind, g, edges(g, kind), vertices(g, kind), hole_edges(g) if kind == "polygons" else None)


def with_parts(df, geom: str, kind: str, prefix: str):
    """Add ``<prefix>_e``, ``<prefix>_v`` (and ``<prefix>_h`` for polygons) columns; return the frame and its Shape."""
    if kind == "point":
        return df, Shape(kind, F.col(geom))
    df = df.withColumn(f"{prefix}_e", edges(geom, kind)).withColumn(f"{prefix}_v", vertices(geom, kind))
    holes = None
    if kind == "polygons":
        df = df.withColumn(f"{prefix}_h", hole_edges(geom))
        holes = F.col(f"{prefix}_h")
    return df, Shape(kind, F.col(geom), F.col(f"{prefix}_e"), F.col(f"{prefix}_v"), holes)


def _holds_a_part(area: Shape, s: Shape) -> Column:
    """Whether a polygon covers the first vertex of some part of a line or polygon shape.

    A part whose boundary doesn't cross the area's lies inside it exactly when
    its first vertex does; each part has to be asked for itself.
    """
    if area.kind != "polygons":
        return F.lit(False)
    path = (lambda part: F.get(part, 0)) if s.kind == "polygons" else (lambda part: part)
    starts = F.transform(s.geom, lambda part: F.get(path(part), 0))
    return F.coalesce(F.exists(starts, lambda v: F.coalesce(covers_point(area.edges, v["x"], v["y"]), F.lit(False))), F.lit(False))


def shape_distance(a: Shape, b: Shape) -> Column:
    """Least planar distance between two shapes; 0 when they touch, cross or nest."""
    if a.kind == "point" and b.kind == "point":
        return point_distance(a.geom, b.geom)
    if b.kind == "point":
        return shape_distance(b, a)
    present = a.geom.isNotNull() & b.geom.isNotNull()
    if a.kind == "point":
        px, py = a.geom["x"], a.geom["y"]
        d = _min_over(b.edges, lambda e: _point_segment_distance(px, py, e))
        if b.kind == "polygons":
            d = F.when(covers_point(b.edges, px, py), F.lit(0.0)).otherwise(d)
        return F.when(present & px.isNotNull() & py.isNotNull(), d)
    d = _min_over(a.edges, lambda e: _min_over(b.edges, lambda f: segment_distance(e, f)))
    nested = _holds_a_part(a, b) | _holds_a_part(b, a)
    return F.when(present, F.when(nested, F.lit(0.0)).otherwise(d))


def st_distance(a, a_kind: str, b, b_kind: str) -> Column:
    """Least planar distance between two shapes; 0 when they touch, cross or nest.

    ``a_kind`` and ``b_kind`` are ``"point"``, ``"lines"`` or ``"polygons"``.
    """
    return shape_distance(shape(a, a_kind), shape(b, b_kind))


def _point_segment_d2(px: Column, py: Column, e: Column) -> Column:
    dx = e["x2"] - e["x1"]
    dy = e["y2"] - e["y1"]
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, ((px - e["x1"]) * dx + (py - e["y1"]) * dy) / F.when(len2 > 0, len2)).otherwise(F.lit(0.0))
    t = F.least(F.greatest(t, F.lit(0.0)), F.lit(1.0))
    ex = px - (e["x1"] + t * dx)
    ey = py - (e["y1"] + t * dy)
    return ex * ex + ey * ey


def _segments_within(e: Column, f: Column, d: float, strict: bool) -> Column:
    """Whether two segments lie within ``d``; a box test runs before the exact one."""
    far = (
        (F.least(e["x1"], e["x2"]) - d > F.greatest(f["x1"], f["x2"]))
        | (F.least(f["x1"], f["x2"]) - d > F.greatest(e["x1"], e["x2"]))
        | (F.least(e["y1"], e["y2"]) - d > F.greatest(f["y1"], f["y2"]))
        | (F.least(f["y1"], f["y2"]) - d > F.greatest(e["y1"], e["y2"]))
    )
    d2 = d * d

    def close(v: Column) -> Column:
        return v < d2 if strict else v <= d2

    near = (
        close(_point_segment_d2(f["x1"], f["y1"], e))
        | close(_point_segment_d2(f["x2"], f["y2"], e))
        | close(_point_segment_d2(e["x1"], e["y1"], f))
        | close(_point_segment_d2(e["x2"], e["y2"], f))
    )
    hit = near if (strict and d <= 0) else (near | segments_intersect(e, f))
    return F.when(far, F.lit(False)).otherwise(hit)


def shape_dwithin(a: Shape, b: Shape, d: float, strict: bool = False) -> Column:
    """Distance at most ``d`` (strictly under ``d`` when ``strict``).

    Decided with short-circuiting ``exists`` over edge pairs, each guarded by
    a box test, instead of computing the exact least distance.
    """
    if a.kind == "point" and b.kind == "point":
        dist = point_distance(a.geom, b.geom)
        return dist < d if strict else dist <= d
    if b.kind == "point":
        return shape_dwithin(b, a, d, strict)
    if strict and d <= 0:
        return F.when(a.geom.isNotNull() & b.geom.isNotNull(), F.lit(False))
    present = a.geom.isNotNull() & b.geom.isNotNull()
    d2 = d * d
    if a.kind == "point":
        px, py = a.geom["x"], a.geom["y"]
        near = F.exists(b.edges, lambda e: (_point_segment_d2(px, py, e) < d2) if strict
                        else (_point_segment_d2(px, py, e) <= d2))
        if b.kind == "polygons":
            near = F.coalesce(covers_point(b.edges, px, py), F.lit(False)) | near
        return F.when(present & px.isNotNull() & py.isNotNull(), near)
    nested = _holds_a_part(a, b) | _holds_a_part(b, a)
    near = F.exists(a.edges, lambda e: F.exists(b.edges, lambda f: _segments_within(e, f, d, strict)))
    return F.when(present, nested | near)


def st_dwithin(a, a_kind: str, b, b_kind: str, d: float, strict: bool = False) -> Column:
    """Distance at most ``d`` (or strictly under ``d`` when ``strict``)."""
    return shape_dwithin(shape(a, a_kind), shape(b, b_kind), d, strict)


# --- shape containment -------------------------------------------------------


#: Shares of a segment's length below this are rounding errors.
_TINY = 1e-12


def _along(e: Column, px: Column, py: Column) -> Column:
    """Where the foot of a point lies on segment ``e``: 0 at its start, 1 at its end; NULL if it has no length."""
    dx, dy = e["x2"] - e["x1"], e["y2"] - e["y1"]
    len2 = dx * dx + dy * dy
    return ((px - e["x1"]) * dx + (py - e["y1"]) * dy) / F.when(len2 > 0, len2)


def _same_line(e: Column, f: Column) -> Column:
    return (_cross(e, f["x1"], f["y1"]) == 0) & (_cross(e, f["x2"], f["y2"]) == 0)


def _split_params(e: Column, container_edges: Column) -> Column:
    """Sorted distinct parameters t in [0, 1] where segment e meets the container boundary."""
    dx = e["x2"] - e["x1"]
    dy = e["y2"] - e["y1"]

    def hits(f):
        fx = f["x2"] - f["x1"]
        fy = f["y2"] - f["y1"]
        den = dx * fy - dy * fx
        safe = F.when(den != 0, den)
        t = ((f["x1"] - e["x1"]) * fy - (f["y1"] - e["y1"]) * fx) / safe
        u = ((f["x1"] - e["x1"]) * dy - (f["y1"] - e["y1"]) * dx) / safe
        # Collinear overlaps split at the other segment's endpoints.
        ends = F.array(_along(e, f["x1"], f["y1"]), _along(e, f["x2"], f["y2"]))
        met = F.when(_same_line(e, f), ends).when(u.between(-_TINY, 1 + _TINY), F.array(t))
        return F.filter(F.coalesce(met, F.array().cast("array<double>")), lambda s: (s > 0) & (s < 1))

    ts = F.flatten(F.transform(container_edges, hits))
    return F.array_sort(F.array_distinct(F.concat(F.array(F.lit(0.0), F.lit(1.0)), ts)))


def _pieces(e: Column, container_edges: Column) -> Column:
    """Segment e cut where it meets the container boundary: each piece's midpoint, its share of e, and whether it runs along the boundary.

    A midpoint on a slanted boundary may be rounded off it, so that is told from
    the segments and not from the point.
    """
    ts = _split_params(e, container_edges)
    n = F.size(ts) - 1

    def piece(t0, t1):
        t = (t0 + t1) / 2

        def beside(f):
            a, b = _along(e, f["x1"], f["y1"]), _along(e, f["x2"], f["y2"])
            return _same_line(e, f) & (F.least(a, b) <= t) & (t <= F.greatest(a, b))

        return F.struct(
            (e["x1"] + t * (e["x2"] - e["x1"])).alias("x"),
            (e["y1"] + t * (e["y2"] - e["y1"])).alias("y"),
            (t1 - t0).alias("share"),
            F.coalesce(F.exists(container_edges, beside), F.lit(False)).alias("border"),
        )

    return F.filter(F.zip_with(F.slice(ts, 1, n), F.slice(ts, 2, n), piece), lambda p: p["share"] > _TINY)


def length_inside(container: Shape, lines: Shape) -> Column:
    """The length of those stretches of a line shape that lie in a polygon's interior, cut at its boundary."""

    def inner(e):
        shares = F.transform(
            _pieces(e, container.edges),
            lambda p: F.when(~p["border"] & interior_contains(container.edges, p["x"], p["y"]), p["share"]).otherwise(0.0),
        )
        return _seg_len(e) * _sum_over(shares, lambda share: share)

    return _sum_over(lines.edges, inner)


def _inner_point(poly_edges: Column) -> Column:
    """A point in a polygon's interior: half way along its lowest stretch between two vertex heights."""
    heights = F.array_sort(F.array_distinct(F.transform(poly_edges, lambda e: e["y1"])))
    y = (F.get(heights, 0) + F.get(heights, 1)) / 2
    crossing = F.filter(poly_edges, lambda e: (F.least(e["y1"], e["y2"]) < y) & (F.greatest(e["y1"], e["y2"]) > y))
    xs = F.array_sort(F.transform(crossing, lambda e: e["x1"] + (y - e["y1"]) / (e["y2"] - e["y1"]) * (e["x2"] - e["x1"])))
    return F.struct(((F.get(xs, 0) + F.get(xs, 1)) / 2).alias("x"), y.alias("y"))


def contains_shape(container_edges: Column, shape_edges: Column, shape_is_polygon: bool,
                   container_hole_edges: Column | None = None) -> Column:
    """Whether a polygon (given by its edges) holds a line or polygon shape.

    No point of the shape may lie outside the polygon, and some point must lie in
    its interior.  Each shape edge is split where it meets the polygon boundary and
    every piece's midpoint must be covered.  For polygon shapes, a hole of the
    container that lies inside the shape also breaks containment.
    """
    pieces = F.flatten(F.transform(shape_edges, lambda e: _pieces(e, container_edges)))
    on_border = F.struct(F.lit(False).alias("odd"), F.lit(True).alias("on"))
    locs = F.transform(pieces, lambda p: F.when(p["border"], on_border).otherwise(point_location(container_edges, p["x"], p["y"])))
    init = F.struct(F.lit(True).alias("cov"), F.lit(False).alias("inner"), F.lit(0).alias("n"))

    def step(acc, loc):
        return F.struct(
            (acc["cov"] & (loc["odd"] | loc["on"])).alias("cov"),
            (acc["inner"] | (loc["odd"] & ~loc["on"])).alias("inner"),
            (acc["n"] + 1).alias("n"),
        )

    if shape_is_polygon:
        # A polygon may lie on the boundary only: the container itself does, and
        # so does one that fills a hole.  A point inside it tells them apart.
        inside = _inner_point(shape_edges)

        def finish(acc):
            return acc["cov"] & (acc["n"] > 0) & (acc["inner"] | interior_contains(container_edges, inside["x"], inside["y"]))
    else:
        def finish(acc):
            return acc["cov"] & (acc["n"] > 0) & acc["inner"]

    result = F.aggregate(locs, init, step, finish)
    if shape_is_polygon and container_hole_edges is not None:
        holes = F.flatten(F.transform(container_hole_edges, lambda e: _pieces(e, shape_edges)))
        result = result & ~F.exists(holes, lambda p: ~p["border"] & interior_contains(shape_edges, p["x"], p["y"]))
    return result


def shape_contains(container: Shape, s: Shape) -> Column:
    """Whether a polygon Shape holds a line or polygon Shape (NULL for NULL inputs)."""
    if s.kind == "point":
        return F.when(container.geom.isNotNull() & s.geom.isNotNull(),
                      interior_contains(container.edges, s.geom["x"], s.geom["y"]))
    is_poly = s.kind == "polygons"
    res = contains_shape(container.edges, s.edges, is_poly, container.holes if is_poly else None)
    return F.when(container.geom.isNotNull() & s.geom.isNotNull(), res)


def hole_edges(polygons) -> Column:
    """Edges of the holes (every ring after the first) of all parts."""
    g = _col(polygons)
    return F.flatten(
        F.transform(
            g,
            lambda part: F.flatten(
                F.transform(F.slice(part, 2, F.greatest(F.size(part) - 1, F.lit(0))), ring_edges)
            ),
        )
    )


def st_contains_shape(polygons, shape_col, shape_kind: str) -> Column:
    """Whether a POLYGONS value holds a POINT, LINES or POLYGONS value (NULL for NULL inputs)."""
    return shape_contains(shape(polygons, "polygons"), shape(shape_col, shape_kind))


# --- building shapes from coordinate rows ---------------------------------------


def build_geometry(vertices, keys: list[str], kind: str, x: str = "x", y: str = "y", seq: str = "seq",
                   part: str = "part", ring: str = "ring"):
    """Assemble POINT, LINES or POLYGONS columns from one row per vertex.

    ``seq`` orders vertices within a ring (or line part); ``part`` and
    ``ring`` order the parts and rings (ring 0 is the shell).  Each level is
    one grouped ``collect_list`` sorted by its position, so the work per group
    is bounded by the size of one shape.  Returns ``keys`` plus ``geom``.
    """
    pt = F.struct(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    if kind == "point":
        return vertices.select(*keys, pt.alias("geom"))

    def ordered(pos: str, value, name: str):
        return F.transform(
            F.sort_array(F.collect_list(F.struct(F.col(pos).alias("_p"), value.alias("_v")))),
            lambda e: e["_v"],
        ).alias(name)

    paths_key = [*keys, part] + ([ring] if kind == "polygons" else [])
    paths = vertices.groupBy(*paths_key).agg(ordered(seq, pt, "_path"))
    if kind == "lines":
        return paths.groupBy(*keys).agg(ordered(part, F.col("_path"), "geom"))
    parts = paths.groupBy(*keys, part).agg(ordered(ring, F.col("_path"), "_rings"))
    return parts.groupBy(*keys).agg(ordered(part, F.col("_rings"), "geom"))


def shapes_from_vertices(vertices):
    """One row per ``shape_id`` and ``dim`` with its ``point`` (dim 0), ``lines`` (1) or ``polygons`` (2).

    Rows that repeat a ``vertex_id`` are copies and count once; other values of
    ``dim`` are left out.  Vertices follow ``seq``, then ``vertex_id``, and in
    a part of lines first ``ring``.  A point takes its first vertex.
    """
    keys = ["shape_id", "dim"]
    of = lambda dim: vertices.where(F.col("dim") == dim).dropDuplicates(["vertex_id"])
    place = F.struct("part", "ring", "seq", "vertex_id")
    point = of(0).groupBy(*keys).agg(F.min_by(F.struct("x", "y"), place).alias("point"))
    lines = build_geometry(of(1).withColumn("_at", F.struct("ring", "seq", "vertex_id")), keys, "lines", seq="_at")
    polygons = build_geometry(of(2).withColumn("_at", F.struct("seq", "vertex_id")), keys, "polygons", seq="_at")
    shapes = point.unionByName(lines.withColumnRenamed("geom", "lines"), allowMissingColumns=True)
    shapes = shapes.unionByName(polygons.withColumnRenamed("geom", "polygons"), allowMissingColumns=True)
    return shapes.select(*keys, "point", "lines", "polygons")
