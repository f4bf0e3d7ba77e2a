"""Unions of overlapping polygons, against counting unit cells."""

import random

import pytest
from pyspark.sql import functions as F

from adresreg.functions.geometry import polygon_stats
from adresreg.operators.boundaries import dissolve

POLYGON = "g int, geovlak array<array<array<struct<x:double,y:double>>>>"


def ring(x1, y1, x2, y2, place):
    corners = [place(x, y) for x, y in ((x1, y1), (x2, y1), (x2, y2), (x1, y2))]
    return [*corners, corners[0]]


def random_rectangles(draw, group, place):
    """Rectangles, some with a hole, as polygons, and the unit cells they cover."""
    rows, cells = [], set()
    for _ in range(draw.randint(1, 12)):
        x, y, w, h = draw.randint(-8, 8), draw.randint(-8, 8), draw.randint(1, 8), draw.randint(1, 8)
        shape, covered = [ring(x, y, x + w, y + h, place)], {(i, j) for i in range(x, x + w) for j in range(y, y + h)}
        if w > 2 and h > 2 and draw.random() < 0.5:
            shape.append(ring(x + 1, y + 1, x + w - 1, y + h - 1, place))
            covered -= {(i, j) for i in range(x + 1, x + w - 1) for j in range(y + 1, y + h - 1)}
        rows.append((group, [[r[::-1] if draw.random() < 0.5 else r for r in shape]]))
        cells |= covered
    return rows + rows[:1], cells  # the first one comes twice


def test_neighbours_that_meet_between_vertices_merge(spark):
    same = lambda x, y: (float(x), float(y))
    rows = [(1, [[ring(0, 0, 10, 4, same)]]), (1, [[ring(0, 4, 5, 8, same)]]), (1, [[ring(5, 4, 10, 8, same)]]),
            (2, [[ring(0, 0, 1, 1, same)]]), (2, [[ring(3, 0, 4, 1, same)]]), (3, None)]
    found = dissolve(spark.createDataFrame(rows, POLYGON), ["g"]).select("g", polygon_stats(F.col("geovlak")).alias("s")).collect()
    assert {r.g: (r.s.area, r.s.polygon_count, r.s.ring_count) for r in found} == {1: (80.0, 1, 1), 2: (2.0, 2, 2)}


def clipped_area(ring, x, y, size):
    """Area of a ring's part in one square, cut off side by side."""
    for axis, sign, limit in ((0, 1, x), (0, -1, -x - size), (1, 1, y), (1, -1, -y - size)):
        kept = []
        for p, q in zip(ring, ring[1:] + ring[:1]):
            a, b = sign * p[axis] - limit, sign * q[axis] - limit
            if a >= 0:
                kept.append(p)
            if (a >= 0) != (b >= 0):
                kept.append(tuple(u + a / (a - b) * (v - u) for u, v in zip(p, q)))
        ring = kept
    return abs(sum(p[0] * q[1] - q[0] * p[1] for p, q in zip(ring, ring[1:] + ring[:1]))) / 2
