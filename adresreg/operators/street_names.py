"""The closest spelling of a name among the names of its group.

Names are cut into overlapping pairs of characters, with a mark at either end.
One insertion, deletion or replacement changes two pairs at most.  A name within
distance d of another therefore keeps one of any 2 d + 1 of its pairs, so looking
up the rarest ones finds it.  A first look at a few rare pairs gives every name
a distance that the closest can't exceed, which then bounds the full search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FIRST_LOOK = 4  # pairs that the first look uses
MARK = "\x00"


def spelling(name: Column) -> Column:
    """What is compared of a name: lower case, without spaces at either end."""
    return F.trim(F.lower(name))


def _pairs(names: DataFrame) -> DataFrame:
    """(town, name, pair, time): every pair of characters, its repeats numbered."""
    marked = F.concat(F.lit(MARK), "name", F.lit(MARK))
    places = F.transform(F.sequence(F.lit(1), F.length("name") + 1), lambda k: F.substring(marked, k, F.lit(2)))
    counted = names.select("town", "name", F.explode(places).alias("pair")).groupBy("town", "name", "pair").count()
    return counted.select("town", "name", "pair", F.explode(F.sequence(F.lit(1), F.col("count").cast("int"))).alias("time"))


def closest_names(wanted: DataFrame, known: DataFrame) -> DataFrame:
    """(town, name, match_name, distance) for every distinct ``wanted`` (town,
    name), from the ``known`` (town, name, match_name) of its town.

    ``name`` is compared and ``match_name`` returned; of equally close ones the
    first in binary order.  Towns without known names give no rows.
    """
    known = known.groupBy("town", "name").agg(F.min("match_name").alias("match_name"))
    best = F.min(F.struct("distance", "match_name")).alias("best")
    exact = wanted.join(known, ["town", "name"]).select("town", "name", "match_name", F.lit(0).alias("distance"))
    towns = known.groupBy("town").agg(F.max(F.length("name")).alias("longest"))
    others = wanted.join(known, ["town", "name"], "left_anti").join(towns, "town")

    index = _pairs(known.select("town", "name")).withColumnRenamed("name", "found")
    held = index.groupBy("town", "pair", "time").agg(F.count("*").alias("held"))
    rare = Window.partitionBy("town", "name").orderBy("held", "pair", "time")
    pairs = (_pairs(others.select("town", "name")).join(held, ["town", "pair", "time"], "left")
             .withColumn("held", F.coalesce("held", F.lit(0))))
    # The rarest pairs that some known name has, for the first look.
    first = pairs.filter("held > 0").withColumn("rank", F.row_number().over(rare)).filter(F.col("rank") <= FIRST_LOOK)
    reach = (first.join(index, ["town", "pair", "time"]).select("town", "name", "found").distinct()
             .groupBy("town", "name").agg(F.min(F.levenshtein("name", "found")).alias("reach")))
    others = others.join(reach, ["town", "name"], "left").select(
        "town", "name", F.coalesce("reach", F.greatest(F.length("name"), "longest")).alias("reach"))

    # A name with too few pairs for its reach is compared with all of fitting length.
    full = F.length("name") + 1 > 2 * F.col("reach")
    looked_up = (pairs.withColumn("rank", F.row_number().over(rare)).join(others.filter(full), ["town", "name"])
                 .filter((F.col("rank") <= 2 * F.col("reach") + 1) & (F.col("held") > 0))
                 .join(index, ["town", "pair", "time"]).select("town", "name", "reach", "found").distinct())
    compared = looked_up.union(others.filter(~full).join(known.select("town", F.col("name").alias("found")), "town")
                               .select("town", "name", "reach", "found"))
    near = (compared.filter(F.abs(F.length("name") - F.length("found")) <= F.col("reach"))
            .withColumn("distance", F.levenshtein("name", "found")).filter("distance <= reach")
            .join(known.withColumnRenamed("name", "found"), ["town", "found"]))
    return exact.unionByName(near.groupBy("town", "name").agg(best).select("town", "name", "best.match_name", "best.distance"))
