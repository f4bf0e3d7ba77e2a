"""Planar geometry on nested arrays.

A multipolygon is ``array<array<array<struct<x,y>>>>``: polygons, each a
list of rings with the shell first, each ring a vertex list.  Everything
here is built from Spark's higher-order functions, so it runs in the
JVM with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _edges(ring: Column) -> Column:
    """Pairs (a, b) of consecutive vertices, closing the ring."""
    nxt = F.concat(F.slice(ring, 2, F.greatest(F.size(ring) - 1, F.lit(0))), F.slice(ring, 1, 1))
    return F.arrays_zip(ring.alias("a"), nxt.alias("b"))


def let(value: Column, body) -> Column:
    """Evaluate ``body(v)`` with ``v`` bound to ``value`` once.

    Binding through a one-element array keeps large sub-expressions from
    being copied into every place that uses them.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def _ring_terms(ring: Column, k: Column, o: Column) -> Column:
    """Area and first moments of ring ``k`` (0 = shell) relative to origin
    ``o``; holes weigh negatively whatever their orientation."""
    zero = F.struct(F.lit(0.0).alias("s"), F.lit(0.0).alias("sx"), F.lit(0.0).alias("sy"))

    def step(acc, e):
        ax, ay = e["a"]["x"] - o["x"], e["a"]["y"] - o["y"]
        bx, by = e["b"]["x"] - o["x"], e["b"]["y"] - o["y"]
        cross = ax * by - bx * ay
        return F.struct((acc["s"] + cross).alias("s"), (acc["sx"] + (ax + bx) * cross).alias("sx"),
                        (acc["sy"] + (ay + by) * cross).alias("sy"))

    def finish(acc):
        sign = F.when(k == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
        orient = F.signum(acc["s"])
        return F.struct((sign * F.abs(acc["s"]) / 2.0).alias("a"), (sign * orient * acc["sx"] / 6.0).alias("mx"),
                        (sign * orient * acc["sy"] / 6.0).alias("my"))

    return F.aggregate(_edges(ring), zero, step, finish)


def polygon_stats(geom: Column) -> Column:
    """Struct (area, cx, cy, polygon_count, ring_count) of a multipolygon.

    A polygon's area is its shell's absolute area minus its holes' absolute
    areas, whatever their orientation; the centroid is the area-weighted
    mean of the ring centroids with holes weighing negatively.  A NULL
    geometry gives NULL area and centroid and zero counts; a zero area
    gives a NULL centroid.  Coordinates are taken relative to the first
    vertex to keep the sums precise.
    """
    first = F.try_element_at(F.try_element_at(F.try_element_at(geom, F.lit(1)), F.lit(1)), F.lit(1))
    origin = F.struct(F.coalesce(first["x"], F.lit(0.0)).alias("x"), F.coalesce(first["y"], F.lit(0.0)).alias("y"))
    zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))

    def with_origin(o):
        terms = F.flatten(F.transform(geom, lambda poly: F.transform(poly, lambda ring, k: _ring_terms(ring, k, o))))

        def finish(t):
            has_area = t["a"] != F.lit(0.0)
            return F.struct(
                t["a"].alias("area"),
                F.when(has_area, F.try_divide(t["mx"], t["a"]) + o["x"]).alias("cx"),
                F.when(has_area, F.try_divide(t["my"], t["a"]) + o["y"]).alias("cy"),
                F.size(geom).alias("polygon_count"),
                F.aggregate(geom, F.lit(0), lambda acc, p: acc + F.size(p)).alias("ring_count"),
            )

        return F.aggregate(terms, zero, lambda acc, t: F.struct(
            (acc["a"] + t["a"]).alias("a"), (acc["mx"] + t["mx"]).alias("mx"), (acc["my"] + t["my"]).alias("my")),
            finish)

    empty = F.struct(F.lit(None).cast("double").alias("area"), F.lit(None).cast("double").alias("cx"),
                     F.lit(None).cast("double").alias("cy"), F.lit(0).alias("polygon_count"),
                     F.lit(0).alias("ring_count"))
    return F.when(geom.isNull(), empty).otherwise(let(origin, with_origin))


def vertex_bounds(geom: Column) -> Column:
    """Struct (xmin, xmax, ymin, ymax) over all vertices; NULL fields when none."""
    pts = F.flatten(F.flatten(geom))
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    return F.struct(F.array_min(xs).alias("xmin"), F.array_max(xs).alias("xmax"),
                    F.array_min(ys).alias("ymin"), F.array_max(ys).alias("ymax"))


def _segment_distance(px: Column, py: Column, e) -> Column:
    ax, ay, bx, by = e["a"]["x"], e["a"]["y"], e["b"]["x"], e["b"]["y"]
    dx, dy = bx - ax, by - ay
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0),
                                                        F.try_divide((px - ax) * dx + (py - ay) * dy, len2))))
    t = F.coalesce(t, F.lit(0.0))
    qx, qy = ax + t * dx, ay + t * dy
    return F.sqrt((px - qx) * (px - qx) + (py - qy) * (py - qy))


def _crosses(px: Column, py: Column, e) -> Column:
    """Whether a ray from (px, py) towards +x crosses edge e (half-open rule)."""
    ax, ay, bx, by = e["a"]["x"], e["a"]["y"], e["b"]["x"], e["b"]["y"]
    straddles = (ay > py) != (by > py)
    xcross = ax + (py - ay) * F.try_divide(bx - ax, by - ay)
    return straddles & (px < xcross)


def boundary_distance(geom: Column, px: Column, py: Column) -> Column:
    """Smallest 2D distance from (px, py) to any ring edge of ``geom``."""
    edges = F.flatten(F.transform(F.flatten(geom), lambda ring: _edges(ring)))
    dists = F.transform(edges, lambda e: _segment_distance(px, py, e))
    return F.array_min(dists)


def _ring_contains(ring: Column, px: Column, py: Column) -> Column:
    crossings = F.aggregate(_edges(ring), F.lit(0),
                            lambda acc, e: acc + F.when(_crosses(px, py, e), 1).otherwise(0))
    return (crossings % 2) == 1


def covers_point(geom: Column, px: Column, py: Column, tolerance: float = 1e-9) -> Column:
    """Whether the point lies in the multipolygon, boundary included and holes
    excluded.  NULL geometry or point gives false."""
    on_boundary = boundary_distance(geom, px, py) <= F.lit(tolerance)

    def in_polygon(poly):
        shell = _ring_contains(F.try_element_at(poly, F.lit(1)), px, py)
        holes = F.slice(poly, 2, F.greatest(F.size(poly) - 1, F.lit(0)))
        return shell & ~F.exists(holes, lambda h: _ring_contains(h, px, py))

    inside = on_boundary | F.exists(geom, in_polygon)
    return F.coalesce(inside & geom.isNotNull() & px.isNotNull() & py.isNotNull(), F.lit(False))
