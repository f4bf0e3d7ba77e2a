"""Grid joins against brute force."""

import math
import random

from adresreg.operators.spatial import grid_cell_for_boxes, nearest_neighbours, points_in_boxes


def test_points_in_boxes_of_very_different_sizes(spark):
    rng = random.Random(5)
    points = [(k, rng.uniform(-50, 50), float(rng.randint(-50, 50))) for k in range(200)] + [(200, None, 1.0)]
    boxes = [(k, x, x + rng.choice([0.0, 1.0, 4.0, 5.0]), y, y + 4.0)
             for k in range(60) for x, y in [(rng.randint(-50, 50) * 1.0, rng.randint(-50, 50) * 1.0)]]
    boxes += [(60, -1e7, 1e7, -1e7, 1e7), (61, None, 1.0, 0.0, 1.0), (62, 5.0, -5.0, 5.0, -5.0)]
    b = spark.createDataFrame(boxes, "box_id int, xmin double, xmax double, ymin double, ymax double")
    p = spark.createDataFrame(points, "pid int, x double, y double")
    got = sorted((r.box_id, r.pid) for r in points_in_boxes(b, p, grid_cell_for_boxes(b)).collect())
    assert got == sorted((i, j) for i, x0, x1, y0, y1 in boxes for j, x, y in points
                         if None not in (x0, x) and x0 <= x <= x1 and y0 <= y <= y1)
    assert points_in_boxes(b.limit(0), p, 1.0).isEmpty()


def test_nearest_neighbour_with_repeated_and_distant_points(spark):
    rng = random.Random(6)
    targets = [(k, float(rng.randint(0, 30)), float(rng.randint(0, 30))) for k in range(100)]
    targets += [(k, 3.0, 3.0) for k in range(100, 400)] + [(400, None, 2.0)]
    queries = [(k, rng.uniform(0, 30), rng.uniform(0, 30)) for k in range(50)] + [(50, 9000.0, -4000.0), (51, 3.0, 3.0)]
    rows = nearest_neighbours(spark.createDataFrame(queries, "qid long, qx double, qy double"),
                              spark.createDataFrame(targets, "tid long, tx double, ty double")).collect()
    assert len(rows) == len(queries)
    for r in rows:
        _, x, y = queries[r.qid]
        near = min((math.hypot(x - tx, y - ty), tid) for tid, tx, ty in targets if tx is not None)
        assert math.isclose(r.distance, near[0], abs_tol=1e-9)
        assert math.isclose(math.hypot(x - targets[r.tid][1], y - targets[r.tid][2]), near[0], abs_tol=1e-9)
    assert {r.qid: r.tid for r in rows}[51] == min(t for t, x, y in targets if (x, y) == (3.0, 3.0))
