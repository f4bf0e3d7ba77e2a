"""Incremental de-duplication of versioned register tables.

A table's rows carry a growing surrogate ``gid`` and a record key ``K``.
Deliveries append rows without a key check.  Cleaning one delivery looks
at the previous delivery's high-water mark ``W``: a row is removed exactly
when no part of its key is NULL, the key's largest ``gid`` is above ``W``
and the row is not that largest one.  Payloads are not compared.

All operators are grouped aggregations (partial aggregation first, so a
key holding a large share of the rows is combined map-side) and equi-joins
on the key; the only driver-side values are the per-table marks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adresreg.spec import KEY, PROCESSED_STATUSES


def key_not_null(key: Sequence[str] = KEY) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def up_to(df: DataFrame, file_id: int) -> DataFrame:
    """The table as it stands after delivery ``file_id`` was appended."""
    return df.filter(F.col("file_id") <= F.lit(file_id))


# -- statistics and marks ---------------------------------------------------

def table_stats(tables: Mapping[str, DataFrame], file_id: int) -> DataFrame:
    """(file_id, table_name, row_count, max_gid, dup_count=NULL) per table;
    ``max_gid`` is 0 for an empty table."""
    parts = [
        t.agg(F.count(F.lit(1)).alias("row_count"), F.coalesce(F.max("gid"), F.lit(0)).cast("long").alias("max_gid"))
        .select(F.lit(file_id).cast("int").alias("file_id"), F.lit(name).alias("table_name"),
                F.col("row_count").cast("long"), "max_gid", F.lit(None).cast("long").alias("dup_count"))
        for name, t in tables.items()
    ]
    return union_all(parts)


def new_stats_only(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Rows of ``fresh`` whose (file_id, table_name) is not yet in ``stored``."""
    return fresh.join(stored.select("file_id", "table_name"), ["file_id", "table_name"], "left_anti")


def previous_watermarks(ledger: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """(file_id, table_name, w) for every ledger delivery and table.

    ``w`` is the largest gid among rows with ``file_id <= F-1`` when delivery
    F-1 is processed (it has statistics), else 0.  Previous always means
    F-1, so the delivery after a failed one is a full pass.
    """
    ids = ledger.select("file_id")
    parts = []
    for name, t in tables.items():
        per_file = t.groupBy("file_id").agg(F.max("gid").alias("m")).withColumn("probe", F.lit(False))
        probes = ids.withColumn("m", F.lit(None).cast("long")).withColumn("probe", F.lit(True))
        parts.append(per_file.unionByName(probes).withColumn("table_name", F.lit(name)))
    # One row per delivery and table: the window sees at most a few hundred rows.
    below = Window.partitionBy("table_name").orderBy("file_id").rangeBetween(Window.unboundedPreceding, -1)
    marks = (union_all(parts).withColumn("below", F.max("m").over(below))
             .filter("probe").select("file_id", "table_name", "below"))
    done = (ledger.filter(F.col("file_status").isin(*PROCESSED_STATUSES))
                 .select((F.col("file_id") + 1).alias("file_id"), F.lit(True).alias("prev_done")))
    return (marks.join(done, "file_id", "left")
            .select("file_id", "table_name",
                    F.when(F.col("prev_done"), F.coalesce("below", F.lit(0))).otherwise(F.lit(0))
                    .cast("long").alias("w"))
            .dropDuplicates(["file_id", "table_name"]))


# -- duplicate groups -------------------------------------------------------

def duplicates_in_batch(df: DataFrame, w: int, key: Sequence[str] = KEY) -> DataFrame:
    """Key groups (NULL parts grouping together) with more than one row above
    the mark: K, n, max_gid."""
    return (df.filter(F.col("gid") > F.lit(w)).groupBy(*key)
            .agg(F.count(F.lit(1)).alias("n"), F.max("gid").alias("max_gid"))
            .filter(F.col("n") > 1))


def duplicates_across_batches(df: DataFrame, w: int, key: Sequence[str] = KEY) -> DataFrame:
    """Keys (no NULL part) with rows on both sides of the mark: K, old_rows,
    new_rows, max_gid (largest gid above the mark).

    Only the keys of the new rows are looked up among the stored rows: the
    new keys are small next to the history and are broadcast when they fit.
    """
    keyed = df.filter(key_not_null(key))
    new = (keyed.filter(F.col("gid") > F.lit(w)).groupBy(*key)
           .agg(F.count(F.lit(1)).alias("new_rows"), F.max("gid").alias("max_gid")))
    old = (keyed.filter(F.col("gid") <= F.lit(w)).join(new.select(*key), list(key), "left_semi")
           .groupBy(*key).agg(F.count(F.lit(1)).alias("old_rows")))
    return old.join(new, list(key)).select(*key, "old_rows", "new_rows", "max_gid")


def duplicate_winners(df: DataFrame, w: int, key: Sequence[str] = KEY) -> DataFrame:
    """Distinct union of both duplicate kinds: K, winner_gid."""
    inb = duplicates_in_batch(df, w, key).select(*key, F.col("max_gid").alias("winner_gid"))
    acr = duplicates_across_batches(df, w, key).select(*key, F.col("max_gid").alias("winner_gid"))
    return inb.unionByName(acr).distinct()


def superseded_rows(df: DataFrame, w: int, key: Sequence[str] = KEY) -> DataFrame:
    """The rows cleaning removes, with every column plus ``kept_gid``.

    Winners are the largest new gid per key (keys without NULL parts whose
    group reaches above the mark).  Only those keys' rows are joined back;
    a key holding many rows is split by adaptive skew-join handling.
    """
    keyed = df.filter(key_not_null(key))
    winners = (keyed.filter(F.col("gid") > F.lit(w)).groupBy(*key)
               .agg(F.max("gid").alias("kept_gid"), F.count(F.lit(1)).alias("_n_new")))
    touched = keyed.join(winners, list(key))
    return touched.filter(F.col("gid") < F.col("kept_gid")).drop("_n_new")


def archive_rows(removed: DataFrame, table_name: str, columns: Sequence[str], file_id: int | Column,
                 key: Sequence[str] = KEY) -> DataFrame:
    """Archive image: file_id (the cleaning delivery), table_name, gid, K and
    ``rest``, a JSON object of every other column (gid and key excluded) in
    table order, NULLs kept."""
    rest_cols = [c for c in columns if c != "gid" and c not in key]
    rest = F.to_json(F.struct(*[F.col(c) for c in rest_cols]), {"ignoreNullFields": "false"})
    fid = file_id if isinstance(file_id, Column) else F.lit(file_id)
    return removed.select(fid.cast("int").alias("file_id"), F.lit(table_name).alias("table_name"),
                          "gid", *key, rest.alias("rest"))


def repeated_keys(df: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """The keys without a NULL part that more than one row has."""
    return (df.filter(key_not_null(key)).groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") > 1).select(*key))


def full_clean(df: DataFrame, key: Sequence[str] = KEY) -> tuple[DataFrame, DataFrame]:
    """Mark-0 pass: (kept rows, removed rows with ``kept_gid``)."""
    removed = superseded_rows(df, 0, key)
    kept = df.join(removed.select("gid"), "gid", "left_anti")
    return kept, removed


def kept_after(df: DataFrame, file_id: int, key: Sequence[str] = KEY) -> DataFrame:
    """Rows with ``file_id <= F`` that no later row (same key, larger gid,
    ``file_id <= F``) supersedes; rows with a NULL key part always stay."""
    rows = up_to(df, file_id)
    latest = rows.filter(key_not_null(key)).groupBy(*key).agg(F.max("gid").alias("_latest"))
    return (rows.join(latest, list(key), "left")
            .filter(F.col("_latest").isNull() | (F.col("gid") == F.col("_latest")))
            .drop("_latest"))


def duplicate_report(df: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """dup_groups, dup_count, surplus_rows over whole-table key groups (NULL
    parts group together); zeros for a clean table."""
    groups = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return groups.agg(
        F.count(F.lit(1)).cast("long").alias("dup_groups"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("dup_count"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("surplus_rows"),
    )


def removal_deliveries(df: DataFrame, ledger: DataFrame, after: int = 0,
                       key: Sequence[str] = KEY) -> DataFrame:
    """For a replay of every processed delivery above ``after`` in ascending
    order: (gid, removed_at), the delivery that removes each keyed row, or
    NULL when no replayed delivery removes it.

    Cleaning F removes a row r of key K when K's largest gid is above W(F)
    and r is not that row.  When F-1 is processed, W(F) is the largest gid
    of earlier deliveries, so K qualifies exactly when it has a row in F;
    otherwise W(F) = 0 (a full pass) and every K with a newer row qualifies.
    So r is removed at the first replayed F >= G, where G is the delivery
    of K's next row, such that F is a full pass or K has a row in F.

    Rows are first reduced to one entry per key and delivery, so the windows
    over a key see at most one row per delivery even for a key that holds a
    large share of the table.
    """
    keyed = df.filter(key_not_null(key))
    processed = ledger.filter(F.col("file_status").isin(*PROCESSED_STATUSES)).select("file_id")
    replay = processed.filter(F.col("file_id") > F.lit(after)).select("file_id", F.lit(True).alias("in_replay"))
    prev_done = processed.select((F.col("file_id") + 1).alias("file_id"), F.lit(True).alias("prev_done"))
    # One row per delivery id: ids with rows and ids in the ledger.
    ids = keyed.select("file_id").union(ledger.select("file_id")).distinct()
    following = Window.orderBy("file_id").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    ids = (ids.join(replay, "file_id", "left").join(prev_done, "file_id", "left")
           .withColumn("in_replay", F.coalesce("in_replay", F.lit(False)))
           .withColumn("full_pass", F.col("in_replay") & F.col("prev_done").isNull())
           .withColumn("next_full", F.min(F.when(F.col("full_pass"), F.col("file_id"))).over(following))
           .select("file_id", "in_replay", "next_full"))
    per_file = (keyed.groupBy(*key, "file_id").agg(F.max("gid").alias("file_max"))
                .join(ids.select("file_id", "in_replay"), "file_id", "left"))
    by_key = Window.partitionBy(*key).orderBy("file_id")
    onward = by_key.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    per_file = (per_file
                .withColumn("hit_here", F.min(F.when(F.col("in_replay"), F.col("file_id"))).over(onward))
                .withColumn("next_file", F.lead("file_id").over(by_key))
                .withColumn("hit_next", F.lead("hit_here").over(by_key))
                .drop("in_replay"))
    rows = keyed.select("gid", *key, "file_id").join(per_file, [*key, "file_id"])
    own = F.col("gid") < F.col("file_max")
    rows = (rows.withColumn("g", F.when(own, F.col("file_id")).otherwise(F.col("next_file")))
            .withColumn("key_hit", F.when(own, F.col("hit_here")).otherwise(F.col("hit_next"))))
    rows = rows.join(ids.select(F.col("file_id").alias("g"), "next_full"), "g", "left")
    removed_at = F.when(F.col("g").isNotNull(), F.least(F.col("key_hit"), F.col("next_full")))
    return rows.select("gid", removed_at.cast("int").alias("removed_at"))
