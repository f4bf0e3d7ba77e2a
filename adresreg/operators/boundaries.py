"""Dissolving polygons into administrative boundaries.

Every ring is oriented (shells counter-clockwise, holes clockwise) and cut
into directed edges.  Edges that two neighbours share run in opposite
directions and cancel; ``overlay`` finds which parts of the others bound the
union, also where polygons overlap or meet between vertices.  Only that
boundary is handed to pandas, one group (one municipality or province) at a
time, to be chained into rings and to give each hole its shell.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from adresreg.functions.geometry import let
from adresreg.operators.overlay import union_edges

try:
    from pyspark import cloudpickle

    # Ship this module's pandas steps by value, so executors need not have
    # the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass


def _signed_area2(ring):
    """Twice the signed area of a ring (column expression)."""
    nxt = F.concat(F.slice(ring, 2, F.greatest(F.size(ring) - 1, F.lit(0))), F.slice(ring, 1, 1))
    pairs = F.arrays_zip(ring.alias("a"), nxt.alias("b"))
    return F.aggregate(pairs, F.lit(0.0), lambda acc, e: acc + (e["a"]["x"] * e["b"]["y"] - e["b"]["x"] * e["a"]["y"]))


def polygon_edges(df: DataFrame, groups: Sequence[str], geom: str = "geovlak") -> DataFrame:
    """Edges (ax, ay, bx, by) of each group's polygons, with the inside on the
    left, whatever the orientation of their rings."""
    polys = df.filter(F.col(geom).isNotNull()).select(*groups, F.explode(geom).alias("poly"))

    def orient(ring, k):
        # Shell counter-clockwise, holes clockwise; the closing vertex repeats
        # the first one, so drop it before reversing and cutting.
        closed = F.try_element_at(ring, F.lit(1)) == F.try_element_at(ring, F.lit(-1))
        open_ring = F.when(closed & (F.size(ring) > 1), F.slice(ring, 1, F.size(ring) - 1)).otherwise(ring)
        return let(open_ring, lambda r: let(_signed_area2(r), lambda a: F.when(
            ((k == 0) & (a < 0)) | ((k > 0) & (a > 0)), F.reverse(r)).otherwise(r)))

    rings = polys.select(*groups, F.explode(F.transform("poly", orient)).alias("ring"))
    edges = rings.select(*groups, F.explode(F.arrays_zip(
        F.col("ring").alias("a"),
        F.concat(F.slice("ring", 2, F.greatest(F.size("ring") - 1, F.lit(0))), F.slice("ring", 1, 1)).alias("b"),
    )).alias("e"))
    edges = edges.select(*groups, F.col("e.a.x").alias("ax"), F.col("e.a.y").alias("ay"),
                         F.col("e.b.x").alias("bx"), F.col("e.b.y").alias("by"))
    return edges.filter(~((F.col("ax") == F.col("bx")) & (F.col("ay") == F.col("by"))))


def _chain_rings(ax, ay, bx, by):
    """Chain directed edges into closed rings, taking the sharpest left turn
    where several edges leave one vertex, so rings touching at a point stay
    separate.  Returns a list of (n, 2) vertex arrays (not closed)."""
    starts: dict[tuple[float, float], list[int]] = {}
    for i in range(len(ax)):
        starts.setdefault((ax[i], ay[i]), []).append(i)
    used = np.zeros(len(ax), dtype=bool)
    rings = []
    for first in range(len(ax)):
        if used[first]:
            continue
        ring, e = [], first
        while True:
            used[e] = True
            ring.append((ax[e], ay[e]))
            end = (bx[e], by[e])
            options = [j for j in starts.get(end, []) if not used[j]]
            if not options:
                break
            if len(options) > 1:
                dx, dy = bx[e] - ax[e], by[e] - ay[e]

                def turn(j):
                    ox, oy = bx[j] - ax[j], by[j] - ay[j]
                    return np.arctan2(dx * oy - dy * ox, dx * ox + dy * oy)

                options.sort(key=turn, reverse=True)
            e = options[0]
        rings.append(np.array(ring, dtype=float))
    return rings


def _area2(ring):
    x, y = ring[:, 0], ring[:, 1]
    return float(np.sum(x * np.roll(y, -1) - np.roll(x, -1) * y))


def _contains(ring, px, py):
    x, y = ring[:, 0], ring[:, 1]
    x2, y2 = np.roll(x, -1), np.roll(y, -1)
    straddle = (y > py) != (y2 > py)
    with np.errstate(divide="ignore", invalid="ignore"):
        xc = x + (py - y) * (x2 - x) / (y2 - y)
    return bool(np.count_nonzero(straddle & (px < xc)) % 2)


def assemble_polygons(edges: DataFrame, groups: Sequence[str], schema_of_groups: StructType) -> DataFrame:
    """Rings from each group's boundary edges, holes assigned to the smallest
    shell containing them, as rows (groups, poly, ring, vertex, x, y)."""
    out_schema = StructType(list(schema_of_groups.fields) + [
        StructField("poly", IntegerType()), StructField("ring", IntegerType()),
        StructField("vertex", IntegerType()), StructField("x", DoubleType()), StructField("y", DoubleType())])
    names = list(groups)

    def per_group(pdf: pd.DataFrame) -> pd.DataFrame:
        rings = _chain_rings(pdf["ax"].to_numpy(), pdf["ay"].to_numpy(), pdf["bx"].to_numpy(), pdf["by"].to_numpy())
        areas = [_area2(r) for r in rings]
        shells = [i for i, a in enumerate(areas) if a > 0]
        holes = [i for i, a in enumerate(areas) if a < 0]
        owner = {}
        for h in holes:
            r = rings[h]
            px, py = (r[0, 0] + r[1 % len(r), 0]) / 2.0, (r[0, 1] + r[1 % len(r), 1]) / 2.0
            inside = [s for s in shells if _contains(rings[s], px, py)]
            if inside:
                owner[h] = min(inside, key=lambda s: areas[s])
        out = []
        key = {g: pdf[g].iloc[0] for g in names}
        for p, s in enumerate(sorted(shells, key=lambda i: (rings[i][:, 0].min(), rings[i][:, 1].min()))):
            members = [s] + [h for h in holes if owner.get(h) == s]
            for k, ri in enumerate(members):
                r = np.vstack([rings[ri], rings[ri][:1]])
                out.append(pd.DataFrame({**{g: key[g] for g in names}, "poly": p, "ring": k,
                                         "vertex": np.arange(len(r), dtype=np.int32), "x": r[:, 0], "y": r[:, 1]}))
        if not out:
            return pd.DataFrame({f.name: pd.Series(dtype="object") for f in out_schema.fields})
        return pd.concat(out, ignore_index=True)

    return edges.groupBy(*groups).applyInPandas(per_group, out_schema)


def nest(vertices: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Rows (groups, poly, ring, vertex, x, y) back into one multipolygon
    per group."""
    rings = (vertices.groupBy(*groups, "poly", "ring")
             .agg(F.sort_array(F.collect_list(F.struct("vertex", "x", "y"))).alias("_v"))
             .select(*groups, "poly", "ring",
                     F.transform("_v", lambda v: F.struct(v["x"].alias("x"), v["y"].alias("y"))).alias("r")))
    polys = (rings.groupBy(*groups, "poly").agg(F.sort_array(F.collect_list(F.struct("ring", "r"))).alias("_r"))
             .select(*groups, "poly", F.transform("_r", lambda v: v["r"]).alias("p")))
    return (polys.groupBy(*groups).agg(F.sort_array(F.collect_list(F.struct("poly", "p"))).alias("_p"))
            .select(*groups, F.transform("_p", lambda v: v["p"]).alias("geovlak")))


def dissolve(df: DataFrame, groups: Sequence[str], geom: str = "geovlak") -> DataFrame:
    """Point-set union of each group's polygons as one multipolygon."""
    group_schema = StructType([df.schema[g] for g in groups])
    edges = union_edges(polygon_edges(df, groups, geom), groups)
    return nest(assemble_polygons(edges, groups, group_schema), groups)


def shared_borders(df: DataFrame, groups: Sequence[str], node: str, geom: str = "geovlak") -> DataFrame:
    """Pairs (node_a < node_b) of one group whose polygons share at least one
    boundary edge of positive length."""
    polys = df.filter(F.col(geom).isNotNull()).select(*groups, node, F.explode(geom).alias("poly"))
    rings = polys.select(*groups, node, F.explode("poly").alias("ring"))
    pairs = rings.select(*groups, node, F.explode(F.arrays_zip(
        F.col("ring").alias("a"),
        F.concat(F.slice("ring", 2, F.greatest(F.size("ring") - 1, F.lit(0))), F.slice("ring", 1, 1)).alias("b"),
    )).alias("e"))
    a, b = F.struct(F.col("e.a.x"), F.col("e.a.y")), F.struct(F.col("e.b.x"), F.col("e.b.y"))
    edges = (pairs.filter(a != b)
             .select(*groups, node, F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi")).distinct())
    left = edges.select(*groups, F.col(node).alias("node_a"), "lo", "hi")
    right = edges.select(*groups, F.col(node).alias("node_b"), "lo", "hi")
    # In a planar subdivision an edge is shared by at most two polygons, so
    # this equi-join emits at most one pair per edge.
    return (left.join(right, [*groups, "lo", "hi"]).filter(F.col("node_a") < F.col("node_b"))
            .select(*groups, "node_a", "node_b").distinct())


def connected_parts(nodes: DataFrame, pairs: DataFrame, group: str, node: str) -> DataFrame:
    """Connected components per group: (group, node, part_id, part_size),
    part_id being the smallest node of the part."""
    tagged = (nodes.select(group, F.col(node).alias("node_a"), F.lit(None).cast(nodes.schema[node].dataType)
                           .alias("node_b"))
              .unionByName(pairs.select(group, "node_a", "node_b")))
    node_type = nodes.schema[node].dataType
    out_schema = StructType([nodes.schema[group], StructField(node, node_type), StructField("part_id", node_type),
                             StructField("part_size", IntegerType())])

    def per_group(pdf: pd.DataFrame) -> pd.DataFrame:
        parent: dict = {}

        def find(v):
            while parent[v] != v:
                parent[v] = parent[parent[v]]
                v = parent[v]
            return v

        for v in pdf["node_a"]:
            parent.setdefault(v, v)
        for a, b in zip(pdf["node_a"], pdf["node_b"]):
            if b is None or (isinstance(b, float) and np.isnan(b)):
                continue
            parent.setdefault(b, b)
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
        roots = {v: find(v) for v in parent}
        sizes: dict = {}
        for r in roots.values():
            sizes[r] = sizes.get(r, 0) + 1
        g = pdf[group].iloc[0]
        return pd.DataFrame({group: [g] * len(roots), node: list(roots.keys()),
                             "part_id": list(roots.values()),
                             "part_size": [sizes[r] for r in roots.values()]})

    return tagged.groupBy(group).applyInPandas(per_group, out_schema)


