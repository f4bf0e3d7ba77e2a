"""Version histories: predecessors within a key, overlaps, lateness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_predecessor(df: DataFrame, key: Sequence[str], payload: str, order: str = "gid",
                     split: str = "file_id") -> DataFrame:
    """Add ``has_prev`` and ``prev_payload``: the ``payload`` of the row with
    the next smaller ``order`` value and an equal key.

    A key may hold a large share of the rows, so the ordering window runs
    per (key, split) and the first row of each split takes the last payload
    of the key's previous split, found on a per-(key, split) aggregate that
    holds one row per split.
    """
    local = Window.partitionBy(*key, split).orderBy(order)
    rows = (df.withColumn("_first", F.row_number().over(local) == 1)
            .withColumn("_prev_local", F.lag(payload).over(local)))
    last = df.groupBy(*key, split).agg(F.max(F.struct(order, payload)).alias("_last"))
    by_split = Window.partitionBy(*key).orderBy(split)
    last = last.withColumn("_prev_split", F.lag("_last").over(by_split)).drop("_last")
    rows = rows.join(last, [*key, split], "left")
    return (rows
            .withColumn("has_prev", F.when(F.col("_first"), F.col("_prev_split").isNotNull()).otherwise(F.lit(True)))
            .withColumn("prev_payload", F.when(F.col("_first"), F.col(f"_prev_split.{payload}"))
                        .otherwise(F.col("_prev_local")))
            .drop("_first", "_prev_local", "_prev_split"))


def overlapping_versions(rows: DataFrame, ident: str = "identificatie", begin: str = "b", end: str = "e",
                         gid: str = "gid", groups: Sequence[str] = ()) -> DataFrame:
    """Pairs of rows of one object whose begins differ and whose intervals
    overlap beyond a shared instant: begin_a < begin_b < min(end_a, end_b).

    Copies of a version are first reduced to one row per (object, begin); a
    version can only overlap a later one if the next later begin falls
    before its latest end, so only those few versions are paired, at the
    version level, and then expanded to their rows.
    """
    keys = [*groups, ident]
    versions = rows.groupBy(*keys, begin).agg(
        F.max(F.coalesce(F.col(end), F.lit("9999-12-31 00:00:00").cast("timestamp_ntz"))).alias("_max_end"))
    nxt = Window.partitionBy(*keys).orderBy(begin)
    versions = versions.withColumn("_next_begin", F.lead(begin).over(nxt))
    flagged = versions.filter(F.col("_next_begin") < F.col("_max_end")).select(
        *keys, F.col(begin).alias("_ba"), "_max_end")
    later = versions.select(*keys, F.col(begin).alias("_bb"))
    vpairs = flagged.join(later, keys).filter((F.col("_bb") > F.col("_ba")) & (F.col("_bb") < F.col("_max_end")))
    a = rows.select(*keys, F.col(begin).alias("_ba"), F.col(gid).alias("gid_x"), F.col(end).alias("_ea"))
    b = rows.select(*keys, F.col(begin).alias("_bb"), F.col(gid).alias("gid_y"), F.col(end).alias("_eb"))
    pairs = vpairs.select(*keys, "_ba", "_bb").join(a, [*keys, "_ba"]).join(b, [*keys, "_bb"])
    bound = F.least(F.coalesce("_ea", F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")),
                    F.coalesce("_eb", F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")))
    pairs = pairs.filter(F.col("_bb") < bound)
    swap = F.col("gid_x") > F.col("gid_y")
    return pairs.select(*keys,
                        F.when(swap, F.col("gid_y")).otherwise(F.col("gid_x")).alias("gid_a"),
                        F.when(swap, F.col("gid_x")).otherwise(F.col("gid_y")).alias("gid_b"),
                        F.when(swap, F.col("_bb")).otherwise(F.col("_ba")).alias("begin_a"),
                        F.when(swap, F.col("_ba")).otherwise(F.col("_bb")).alias("begin_b"))
