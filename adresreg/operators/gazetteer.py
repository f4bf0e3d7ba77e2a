"""Gazetteer tables: one real member point per area, and area centroids.

Members are chosen with ``min(struct(gid, ...))``, an aggregate with a
partial (map-side) phase, so a very large group is combined before the
shuffle instead of being gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adresreg.functions.geometry import polygon_stats


def first_member(df: DataFrame, groups: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """One row per group (NULLs grouping together) with the ``carry``
    columns of its member with the smallest gid."""
    best = df.groupBy(*groups).agg(F.min(F.struct("gid", *carry)).alias("_m"))
    return best.select(*groups, *[F.col(f"_m.{c}").alias(c) for c in carry], F.col("_m.gid").alias("member_gid"))


def postcode6_points(geo: DataFrame) -> DataFrame:
    """Per province, municipality, town, street and postcode: a member's 2D point."""
    return first_member(geo, ["provincie", "gemeente", "woonplaats", "straatnaam", "postcode"], ["x", "y"])


def postcode4_points(pc6: DataFrame, per_postcode: bool = False) -> DataFrame:
    """Per town (or per town and four-digit area): the first postcode6 member."""
    pc6 = pc6.withColumn("postcode4", F.substring("postcode", 1, 4))
    if per_postcode:
        return first_member(pc6, ["provincie", "gemeente", "woonplaats", "postcode4"], ["x", "y"])
    out = first_member(pc6, ["provincie", "gemeente", "woonplaats"], ["postcode4", "x", "y"])
    return out.withColumnRenamed("postcode4", "postcode")


def street_points(pc6: DataFrame) -> DataFrame:
    """Per province, municipality, town and street: the first postcode6 member."""
    return first_member(pc6, ["provincie", "gemeente", "woonplaats", "straatnaam"], ["x", "y"])


def town_points(towns: DataFrame, links: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Current towns with every current link and municipality, and the
    town polygon's centroid."""
    t = towns.select(F.col("identificatie").alias("_town"), "woonplaatsnaam",
                     polygon_stats(F.col("geovlak")).alias("_c"))
    lk = links.select(F.col("woonplaatscode").alias("_town"), "gemeentecode")
    m = municipalities.select("gemeentecode", "gemeentenaam", "provincienaam")
    return (t.join(lk, "_town").join(m, "gemeentecode")
            .select(F.col("provincienaam").alias("provincie"), F.col("gemeentenaam").alias("gemeente"),
                    F.col("woonplaatsnaam").alias("woonplaats"), F.col("_c.cx").alias("x"),
                    F.col("_c.cy").alias("y")))
