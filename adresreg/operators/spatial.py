"""Spatial joins on a uniform grid: boxes, nearest neighbour, containment.

Points are bucketed into square cells and joined on the cell key, so the
work is an equi-join plus a residual filter instead of a Cartesian
product.  Cell sizes come from the data (a few scalar aggregates).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adresreg.session import reliable_checkpoint


def _cell(v, size: float | Column):
    return F.floor(v / F.lit(size)).cast("long")


def points_in_boxes(boxes: DataFrame, points: DataFrame, cell: float) -> DataFrame:
    """Pairs (box, point) with xmin <= x <= xmax and ymin <= y <= ymax.

    ``boxes`` has box_id, xmin, xmax, ymin, ymax; ``points`` has x, y.  Grids
    of edge cell * 4**k serve boxes of every size: a box is listed in the
    first grid whose cells are as wide as it is, so under four cells at most,
    and a point under its one cell of every grid in use.  Each pair is thus
    found exactly once.
    """
    side = F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin"), F.lit(cell))
    b = boxes.withColumn("grid", F.lit(cell) * F.pow(F.lit(4.0), F.ceil(F.log(4.0, side / F.lit(cell)))))
    grids = [r.grid for r in b.select("grid").distinct().collect() if r.grid]  # one number per power of four
    for c, low, high in (("cx", "xmin", "xmax"), ("cy", "ymin", "ymax")):
        b = b.withColumn(c, F.explode(F.sequence(_cell(F.col(low), F.col("grid")), _cell(F.col(high), F.col("grid")))))
    p = (points.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
         .withColumn("grid", F.explode(F.array(*map(F.lit, grids)).cast("array<double>")))
         .withColumn("cx", _cell(F.col("x"), F.col("grid"))).withColumn("cy", _cell(F.col("y"), F.col("grid"))))
    inside = ((F.col("x") >= F.col("xmin")) & (F.col("x") <= F.col("xmax"))
              & (F.col("y") >= F.col("ymin")) & (F.col("y") <= F.col("ymax")))
    return b.join(p, ["grid", "cx", "cy"]).filter(inside).drop("grid", "cx", "cy")


def grid_cell_for_boxes(boxes: DataFrame) -> float:
    """A cell edge near the median box side, so boxes span a few cells."""
    row = boxes.agg(F.percentile_approx(F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin")),
                                        0.5).alias("m"),
                    F.max(F.col("xmax") - F.col("xmin")).alias("w")).collect()[0]
    size = float(row.m or 0.0)
    return size if size > 0 else max(float(row.w or 0.0), 1.0)


def nearest_neighbours(queries: DataFrame, targets: DataFrame, base_cell: float | None = None) -> DataFrame:
    """For every query (qid, qx, qy) the target (tid, tx, ty) with the
    smallest Euclidean distance, ties to the smallest tid: (qid, tid, distance).

    Level k uses cells of edge s = base * 4**k and compares each pending
    query with the targets of its own and the eight neighbouring cells.
    Every target within distance s lies in that block, so a best distance
    <= s is exact; the others move to the next, coarser level.  Once a
    cell covers the whole extent the block holds every target.  Targets at
    one point count as one, the smallest tid.
    """
    targets = reliable_checkpoint(targets.filter(F.col("tx").isNotNull() & F.col("ty").isNotNull())
                                  .groupBy("tx", "ty").agg(F.min("tid").alias("tid")))
    ext = targets.agg(F.min("tx").alias("x0"), F.max("tx").alias("x1"), F.min("ty").alias("y0"),
                      F.max("ty").alias("y1"), F.count(F.lit(1)).alias("n")).collect()[0]
    qext = queries.agg(F.min("qx").alias("x0"), F.max("qx").alias("x1"), F.min("qy").alias("y0"),
                       F.max("qy").alias("y1")).collect()[0]
    if not ext.n or qext.x0 is None:
        return queries.select("qid", F.lit(None).cast("long").alias("tid"), F.lit(None).cast("double")
                              .alias("distance"))
    span = max(ext.x1, qext.x1) - min(ext.x0, qext.x0), max(ext.y1, qext.y1) - min(ext.y0, qext.y0)
    extent = max(span[0], span[1], 1.0)
    if base_cell is None:
        # About four targets per cell on average.
        base_cell = max(math.sqrt(max(span[0], 1.0) * max(span[1], 1.0) / ext.n) * 2.0, 1e-6)
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    pending = queries.filter(F.col("qx").isNotNull() & F.col("qy").isNotNull()).select("qid", "qx", "qy")
    found = []
    size = base_cell
    while True:
        last = size >= extent
        t = targets.select("tid", "tx", "ty", _cell(F.col("tx"), size).alias("cx"), _cell(F.col("ty"), size)
                           .alias("cy"))
        q = (pending.withColumn("o", F.explode(offsets))
             .select("qid", "qx", "qy", (_cell(F.col("qx"), size) + F.col("o.dx")).alias("cx"),
                     (_cell(F.col("qy"), size) + F.col("o.dy")).alias("cy")))
        dist = F.sqrt((F.col("qx") - F.col("tx")) ** 2 + (F.col("qy") - F.col("ty")) ** 2)
        best = (q.join(t, ["cx", "cy"]).groupBy("qid").agg(F.min(F.struct(dist.alias("d"), F.col("tid"))).alias("b"))
                .select("qid", F.col("b.tid").alias("tid"), F.col("b.d").alias("distance")))
        if last:
            found.append(best)
            break
        best = reliable_checkpoint(best)
        done = best.filter(F.col("distance") <= F.lit(size))
        found.append(done)
        pending = reliable_checkpoint(pending.join(done.select("qid"), "qid", "left_anti"))
        if not pending.limit(1).count():
            break
        size *= 4.0
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return queries.select("qid").join(result, "qid", "left")
