"""Area, centroid, containment and dissolve on small polygons."""

import pytest
from pyspark.sql import functions as F

from adresreg.functions.geometry import covers_point, polygon_stats
from adresreg.operators.boundaries import dissolve, shared_borders, connected_parts

MPOLY = "ARRAY<ARRAY<ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>>>>"


def square(x, y, s=1.0, ccw=True):
    ring = [(x, y), (x + s, y), (x + s, y + s), (x, y + s), (x, y)]
    return ring if ccw else ring[::-1]


def as_geom(*polys):
    return [[[{"x": float(a), "y": float(b)} for a, b in ring] for ring in poly] for poly in polys]


def stats(spark, geom):
    df = spark.createDataFrame([(geom,)], f"g {MPOLY}")
    return df.select(polygon_stats(F.col("g")).alias("s")).collect()[0].s


def test_area_and_centroid_ignore_orientation_and_start(spark):
    a = stats(spark, as_geom([square(0, 0, 2)]))
    b = stats(spark, as_geom([square(0, 0, 2, ccw=False)]))
    ring = square(0, 0, 2)[:-1]
    rotated = ring[2:] + ring[:2] + [ring[2]]
    c = stats(spark, as_geom([rotated]))
    for s in (a, b, c):
        assert s.area == pytest.approx(4.0) and (s.cx, s.cy) == pytest.approx((1.0, 1.0))


def test_hole_is_subtracted_and_translation_moves_centroid(spark):
    shell = square(0, 0, 4)
    hole = square(0, 0, 2, ccw=True)
    s = stats(spark, as_geom([shell, hole]))
    assert s.area == pytest.approx(12.0)
    assert (s.cx, s.cy) == pytest.approx(((16 * 2 - 4 * 1) / 12, (16 * 2 - 4 * 1) / 12))
    moved = [[(x + 1000.0, y - 500.0) for x, y in r] for r in (shell, hole)]
    t = stats(spark, as_geom(moved))
    assert (t.cx, t.cy) == pytest.approx((s.cx + 1000.0, s.cy - 500.0))
    assert (s.polygon_count, s.ring_count) == (1, 2)


def test_repeats_count_once_however_they_are_drawn(spark):
    left, right = square(0, 0), square(1, 0)
    turned = right[2:-1] + right[:2] + [right[2]]
    rows = [("a", as_geom([left])), ("a", as_geom([right])), ("a", as_geom([right[::-1]])), ("a", as_geom([turned]))]
    found = dissolve(spark.createDataFrame(rows, f"name STRING, geovlak {MPOLY}"), ["name"])
    s = found.select(polygon_stats(F.col("geovlak")).alias("s")).first().s
    assert (s.area, s.polygon_count, s.ring_count) == (pytest.approx(2.0), 1, 1)


def test_null_and_zero_area(spark):
    df = spark.createDataFrame([(None,)], f"g {MPOLY}")
    s = df.select(polygon_stats(F.col("g")).alias("s")).collect()[0].s
    assert (s.area, s.cx, s.polygon_count, s.ring_count) == (None, None, 0, 0)
    flat = stats(spark, as_geom([[(0, 0), (1, 0), (2, 0), (0, 0)]]))
    assert flat.area == 0.0 and flat.cx is None


def test_point_coverage(spark):
    geom = as_geom([square(0, 0, 4), square(1, 1, 2)])
    pts = [(0.5, 0.5, True), (4.0, 2.0, True), (2.0, 2.0, False), (1.0, 2.0, True), (5.0, 5.0, False)]
    df = spark.createDataFrame([(geom, x, y) for x, y, _ in pts], f"g {MPOLY}, x DOUBLE, y DOUBLE")
    got = [r.c for r in df.select(covers_point(F.col("g"), F.col("x"), F.col("y")).alias("c")).collect()]
    assert got == [p[2] for p in pts]


def dissolved(spark, polys):
    rows = [("m", as_geom(p)) for p in polys]
    df = spark.createDataFrame(rows, f"k STRING, geovlak {MPOLY}")
    out = dissolve(df, ["k"]).select(polygon_stats(F.col("geovlak")).alias("s")).collect()
    return out[0].s


def test_adjacent_squares_merge(spark):
    s = dissolved(spark, [[square(0, 0)], [square(1, 0)]])
    assert (s.polygon_count, s.ring_count, s.area) == (1, 1, pytest.approx(2.0))
    assert (s.cx, s.cy) == pytest.approx((1.0, 0.5))


def test_disjoint_squares_stay_apart(spark):
    s = dissolved(spark, [[square(0, 0)], [square(2, 0)]])
    assert (s.polygon_count, s.area) == (2, pytest.approx(2.0))
    assert (s.cx, s.cy) == pytest.approx((1.5, 0.5))


def test_ring_of_squares_gets_a_hole(spark):
    cells = [[square(x, y, ccw=(x + y) % 2 == 0)] for x in range(3) for y in range(3) if (x, y) != (1, 1)]
    s = dissolved(spark, cells + [cells[0]])
    assert (s.polygon_count, s.ring_count, s.area) == (1, 2, pytest.approx(8.0))
    assert (s.cx, s.cy) == pytest.approx((1.5, 1.5))


def test_squares_touching_at_a_corner_stay_two_polygons(spark):
    s = dissolved(spark, [[square(0, 0)], [square(1, 1)]])
    assert (s.polygon_count, s.area) == (2, pytest.approx(2.0))


def test_adjacency_parts(spark):
    rows = [("m", 1, as_geom([square(0, 0)])), ("m", 2, as_geom([square(1, 0)])), ("m", 3, as_geom([square(2, 1)])),
            ("m", 4, as_geom([square(5, 5)])), ("m", 5, as_geom([square(2, 0)]))]
    df = spark.createDataFrame(rows, f"k STRING, id INT, geovlak {MPOLY}")
    pairs = shared_borders(df, ["k"], "id")
    parts = connected_parts(df.select("k", "id"), pairs, "k", "id").collect()
    got = {r.id: (r.part_id, r.part_size) for r in parts}
    assert got == {1: (1, 4), 2: (1, 4), 5: (1, 4), 3: (1, 4), 4: (4, 1)}
