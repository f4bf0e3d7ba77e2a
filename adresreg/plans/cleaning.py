"""Cleaning jobs: statistics, marks, duplicate reports and de-duplication."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adresreg.operators import cleaning as C
from adresreg.operators.gid_sets import rows_in, rows_with_keys
from adresreg.plans.common import ARCHIVE_SCHEMA, CLEANED_SCHEMA, STATS_SCHEMA, in_parallel, open_store, read
from adresreg.sources.store import Store
from adresreg.sources.tables import columns_of
from adresreg.session import new_run_dir
from adresreg.spec import REGISTER_TABLES, KEY, KEYED_TABLES, PROCESSED_STATUSES, STATS_TABLES, TOWN_LINK_TABLE

ARCHIVE_COLUMNS = [f.split()[0] for f in ARCHIVE_SCHEMA.split(", ")]


def _tables(source, names, file_id: int | None = None) -> dict[str, DataFrame]:
    out = {}
    for name in names:
        t = source(name)
        if file_id is not None and name != TOWN_LINK_TABLE:
            t = C.up_to(t, file_id)
        out[name] = t
    return out


def marks_for(source, ledger: DataFrame, file_id: int) -> dict[str, int]:
    """The high-water mark W of delivery ``file_id`` for each keyed table:
    the largest gid up to delivery F-1 when F-1 is processed, else 0."""
    prev_done = ledger.filter((F.col("file_id") == file_id - 1)
                              & F.col("file_status").isin(*PROCESSED_STATUSES)).limit(1).count() > 0
    if not prev_done:
        return {name: 0 for name in KEYED_TABLES}
    parts = [C.up_to(source(name), file_id - 1).agg(F.max("gid").alias("w")).select(F.lit(name).alias("t"), "w")
             for name in KEYED_TABLES]
    return {r.t: int(r.w or 0) for r in C.union_all(parts).collect()}  # seven rows


# -- read-only queries --------------------------------------------------------

def previous_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """W for every ledger delivery and keyed table."""
    folder = partial(read, spark, data_dir)
    ledger = folder("delivery_file")
    return C.previous_watermarks(ledger, _tables(folder, KEYED_TABLES))


def _per_table(spark, data_dir, file_id, build) -> DataFrame:
    folder = partial(read, spark, data_dir)
    marks = marks_for(folder, folder("delivery_file"), file_id)
    parts = [build(C.up_to(folder(name), file_id), marks[name]).withColumn("table_name", F.lit(name))
             for name in KEYED_TABLES]
    return C.union_all(parts)


def duplicates_in_batch(spark: SparkSession, data_dir: str, file_id: int = 1003) -> DataFrame:
    """Key groups repeated among one delivery's new rows."""
    out = _per_table(spark, data_dir, file_id, C.duplicates_in_batch)
    return out.select("table_name", *KEY, F.col("n").cast("long"), "max_gid")


def duplicates_across_batches(spark: SparkSession, data_dir: str, file_id: int = 1003) -> DataFrame:
    """Keys with rows on both sides of the delivery's mark."""
    out = _per_table(spark, data_dir, file_id, C.duplicates_across_batches)
    return out.select("table_name", *KEY, F.col("old_rows").cast("long"), F.col("new_rows").cast("long"), "max_gid")


def duplicate_winners(spark: SparkSession, data_dir: str, file_id: int = 1003) -> DataFrame:
    """Dry run: every key group the delivery's cleaning resolves, with its survivor."""
    return _per_table(spark, data_dir, file_id, C.duplicate_winners).select("table_name", *KEY, "winner_gid")


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table duplicate check per keyed table."""
    parts = [C.duplicate_report(read(spark, data_dir, name)).select(F.lit(name).alias("table_name"), "*")
             for name in KEYED_TABLES]
    return C.union_all(parts)


def unkeyed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a NULL record-key part, which cleaning never removes."""
    parts = []
    for name in KEYED_TABLES:
        t = read(spark, data_dir, name)
        missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in KEY]), lambda x: x.isNotNull())
        parts.append(t.filter(~C.key_not_null()).select(
            F.lit(name).alias("table_name"), "gid", "identificatie", "file_id", missing.alias("null_parts")))
    return C.union_all(parts)


def approx_duplicate_share(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct keys and the surplus share per table."""
    parts = []
    for name in KEYED_TABLES:
        t = read(spark, data_dir, name).filter(C.key_not_null())
        parts.append(t.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.approx_count_distinct(F.struct(*KEY), rsd).cast("double").alias("approx_keys"),
        ).select(F.lit(name).alias("table_name"), "*"))
    out = C.union_all(parts)
    return out.select(
        "table_name", F.col("row_count").cast("long"),
        F.when(F.col("row_count") > 0, F.col("approx_keys")).alias("approx_keys"),
        F.when(F.col("row_count") > 0, 1 - F.try_divide(F.col("approx_keys"), F.col("row_count")))
        .alias("surplus_share"))


def largest_duplicate_groups(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The most repeated keys of each table (a top-k report)."""
    parts = []
    for name in KEYED_TABLES:
        t = read(spark, data_dir, name).filter(C.key_not_null())
        groups = (t.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"), F.max("gid").alias("max_gid"))
                  .filter(F.col("n") > 1))
        # Top-k per table: ordered limit, planned as TakeOrderedAndProject.
        best = groups.orderBy(F.col("n").desc(), F.col("max_gid").asc()).limit(top)
        rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("max_gid").asc()))
        parts.append(best.select(F.lit(name).alias("table_name"), rank.cast("int").alias("rank"), *KEY,
                                 F.col("n").cast("long"), "max_gid"))
    return C.union_all(parts)


def register_as_of_delivery(spark: SparkSession, data_dir: str, file_id: int = 1030) -> DataFrame:
    """The cleaned keyed tables as they stood after delivery ``file_id``."""
    parts = [C.kept_after(read(spark, data_dir, name), file_id)
             .select(F.lit(name).alias("table_name"), "gid", "identificatie", "file_id")
             for name in KEYED_TABLES]
    return C.union_all(parts)


# -- jobs that write ------------------------------------------------------------

def record_stats(store: Store, file_id: int) -> DataFrame:
    """Write statistics of every gid table for ``file_id`` unless recorded;
    return the stored rows for that delivery."""
    stored = store.read_log("bag_stats", STATS_SCHEMA)
    fresh = C.table_stats(_tables(store.table, STATS_TABLES, file_id), file_id)
    missing = C.new_stats_only(stored.filter(F.col("file_id") == file_id), fresh)
    store.append_log("bag_stats", missing.coalesce(1))
    return store.read_log("bag_stats", STATS_SCHEMA).filter(F.col("file_id") == file_id)


def record_stats_for(store: Store, file_ids: DataFrame) -> DataFrame:
    """Statistics of every gid table for many deliveries in one pass: running
    counts and largest gid per delivery, then only absent pairs inserted."""
    parts = []
    for name in STATS_TABLES:
        table = store.table(name)
        if name == TOWN_LINK_TABLE:
            whole = table.agg(F.count(F.lit(1)).alias("row_count"), F.max("gid").alias("max_gid"))
            parts.append(_whole_stats(file_ids, whole, name))
        else:
            per_file = table.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"), F.max("gid").alias("m"))
            parts.append(_running_stats(file_ids, per_file, None, name))
    stored = store.read_log("bag_stats", STATS_SCHEMA)
    store.append_log("bag_stats", C.new_stats_only(stored, C.union_all(parts)).coalesce(1))
    return stats_view(store).join(file_ids, "file_id", "left_semi")


def stats_view(store: Store) -> DataFrame:
    """Statistics with ``dup_count`` derived from the archive: the archived
    rows of a cleaned (delivery, table), NULL where cleaning never ran."""
    stats = store.read_log("bag_stats", STATS_SCHEMA).drop("dup_count")
    cleaned = store.read_log("cleaned", CLEANED_SCHEMA).distinct().withColumn("cleaned", F.lit(True))
    counts = (store.read_log("bag_duplicate", ARCHIVE_SCHEMA)
              .groupBy("file_id", "table_name").agg(F.count(F.lit(1)).alias("archived")))
    return (stats.join(cleaned, ["file_id", "table_name"], "left")
            .join(counts, ["file_id", "table_name"], "left")
            .select("file_id", "table_name", "row_count", "max_gid",
                    F.when(F.col("cleaned"), F.coalesce(F.col("archived"), F.lit(0)))
                    .cast("long").alias("dup_count")))


def take_delivery_stats(spark: SparkSession, data_dir: str, file_id: int = 1060,
                        store: Store | str | None = None) -> DataFrame:
    """Record row count and largest gid per gid table for one delivery,
    before cleaning; rows already recorded are kept as they are."""
    st = open_store(spark, data_dir, store, "stats")
    record_stats(st, file_id)
    return stats_view(st).filter(F.col("file_id") == file_id)


def clean_one_delivery(store: Store, file_id: int) -> DataFrame:
    """Statistics, then incremental cleaning of every keyed table for one
    delivery: archive the superseded rows, remove them, mark the tables
    cleaned.  A rerun archives nothing new and changes no count."""
    record_stats(store, file_id)
    ledger = store.table("delivery_file")
    marks = marks_for(store.table, ledger, file_id)
    archived = store.read_log("bag_duplicate", ARCHIVE_SCHEMA)
    tables = {name: store.table(name) for name in KEYED_TABLES}

    def superseded(name):
        # Keys and gids find the rows; the rows themselves are read once and stay where they are.
        table = C.up_to(tables[name], file_id)
        new_keys = store.keep_keys(name, table.filter(F.col("gid") > marks[name]).select(*KEY))
        candidates = rows_with_keys(table.select("gid", *KEY), new_keys, KEY)
        gids = C.superseded_rows(candidates, marks[name]).select("gid")
        return C.archive_rows(rows_in(table, store.keep_gids(name, gids)), name, columns_of(name), file_id)

    parts = in_parallel(superseded, tables)
    fresh = C.union_all(parts).join(archived.select("table_name", "gid"), ["table_name", "gid"], "left_anti")
    store.append_log("bag_duplicate", fresh.select(*ARCHIVE_COLUMNS))
    archive = store.read_log("bag_duplicate", ARCHIVE_SCHEMA)
    touched = [r.table_name for r in archive.filter(F.col("file_id") == file_id)
               .select("table_name").distinct().collect()]  # at most seven names

    def remove_archived(name):
        gone = archive.filter(F.col("table_name") == name).select("gid")
        store.remove(name, tables[name].select("gid").join(gone, "gid", "left_semi"), note=f"cleaned {file_id}")

    in_parallel(remove_archived, touched)
    store.append_log("cleaned", store.spark.createDataFrame([(file_id, n) for n in KEYED_TABLES], CLEANED_SCHEMA)
                     .coalesce(1))
    return archive.filter(F.col("file_id") == file_id)


def store_at(spark: SparkSession, data_dir: str, store: Store | str | None, file_id: int, label: str) -> Store:
    """The given store, or a fresh one whose register tables hold only the
    deliveries up to ``file_id``."""
    if store:
        return open_store(spark, data_dir, store, label)

    def base(name: str) -> DataFrame:
        table = read(spark, data_dir, name)
        return C.up_to(table, file_id) if name in REGISTER_TABLES else table

    return Store(spark, new_run_dir(spark, label), base=base)


def clean_delivery(spark: SparkSession, data_dir: str, file_id: int = 1003,
                   store: Store | str | None = None) -> DataFrame:
    """Incrementally de-duplicate delivery ``file_id``; returns its archive rows.

    Without a store the tables hold the deliveries up to ``file_id``."""
    st = store_at(spark, data_dir, store, file_id, "clean")
    return clean_one_delivery(st, file_id)


def full_clean(spark: SparkSession, data_dir: str, store: Store | str | None = None) -> DataFrame:
    """Mark-0 pass over every keyed table; removes the superseded rows and
    returns each removed row with the row that supersedes it."""
    st = open_store(spark, data_dir, store, "full-clean")

    def one(name):
        removed = st.publish(f"_removed_{name}", C.superseded_rows(st.table(name), 0).select(
            F.lit(name).alias("table_name"), "gid", "kept_gid", "identificatie"), note="full clean")
        st.remove(name, removed, note="full clean")
        return removed

    return C.union_all(in_parallel(one, KEYED_TABLES))


def restore_archived_rows(spark: SparkSession, data_dir: str, file_id: int = 1003,
                          store: Store | str | None = None) -> DataFrame:
    """Clean delivery ``file_id``, then rebuild the archived house-number
    rows in the register's own schema from gid, key and JSON image."""
    st = store_at(spark, data_dir, store, file_id, "restore")
    archive = clean_one_delivery(st, file_id)
    return restore_rows(archive, "nummeraanduiding")


def restore_rows(archive: DataFrame, name: str) -> DataFrame:
    """Archive rows of ``name`` turned back into register rows."""
    from adresreg.sources.tables import SCHEMAS

    cols = columns_of(name)
    fields = [f.strip() for f in _split_fields(SCHEMAS[name])]
    rest_fields = [f for f in fields if f.split()[0] not in ("gid", *KEY)]
    rest_schema = ", ".join(f"{f.split()[0]}: {f.split(None, 1)[1]}" for f in rest_fields)
    parsed = F.from_json("rest", f"struct<{rest_schema}>")
    rows = archive.filter(F.col("table_name") == name).withColumn("_r", parsed)
    return rows.select(*[F.col(c) if c in ("gid", *KEY) else F.col("_r")[c].alias(c) for c in cols])


def _split_fields(ddl: str) -> list[str]:
    out, depth, cur = [], 0, ""
    for ch in ddl + ",":
        depth += ch in "<("
        depth -= ch in ">)"
        if ch == "," and depth == 0:
            out.append(cur)
            cur = ""
        else:
            cur += ch
    return out


def replay_all(store: Store, after: int = 0, until: int | None = None) -> DataFrame:
    """Replay every processed delivery in (after, until] in ascending order,
    computed in one pass: statistics before each delivery's cleaning, the
    archive under the removing delivery, and the cleaned tables.

    The tables are read as they were before this replay, so a restart
    after a failure recomputes the same result; statistics are written
    first and only for absent pairs, archive rows only for new gids, and
    the ``replayed`` log records the last delivery once all is written.
    """
    spark = store.spark
    tag = f"replay after {after}"
    ledger = store.table("delivery_file")
    cond = F.col("file_status").isin(*PROCESSED_STATUSES) & (F.col("file_id") > after)
    if until is not None:
        cond = cond & (F.col("file_id") <= until)
    replay = ledger.filter(cond).select("file_id")
    replay_ledger = ledger.filter(~F.col("file_status").isin(*PROCESSED_STATUSES) | cond
                                  | (F.col("file_id") <= after))
    last = replay.agg(F.max("file_id").alias("m")).collect()[0].m
    if last is None:
        return stats_view(store).limit(0)

    def find_removals(name):
        # A row can only be removed when its key comes again, which few keys do.
        rows = store.table_before(name, tag).filter(F.col("file_id") <= F.lit(last)).select("gid", *KEY, "file_id")
        candidates = rows_with_keys(rows, store.keep_keys(name, C.repeated_keys(rows)), KEY)
        return store.publish(f"_removal_{name}", C.removal_deliveries(candidates, replay_ledger, after)
                             .filter(F.col("removed_at").isNotNull()), note=tag)

    removals = dict(zip(KEYED_TABLES, in_parallel(find_removals, KEYED_TABLES)))
    stat_parts = []
    for name in STATS_TABLES:
        table = store.table_before(name, tag)
        if name == TOWN_LINK_TABLE:
            whole = table.agg(F.count(F.lit(1)).alias("row_count"), F.max("gid").alias("max_gid"))
            stat_parts.append(_whole_stats(replay, whole, name))
            continue
        table = table.filter(F.col("file_id") <= F.lit(last))
        per_file = table.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"), F.max("gid").alias("m"))
        removed_per = (removals[name].groupBy("removed_at").agg(F.count(F.lit(1)).alias("r"))
                       if name in removals else None)
        stat_parts.append(_running_stats(replay, per_file, removed_per, name))
    stored = store.read_log("bag_stats", STATS_SCHEMA)
    store.append_log("bag_stats", C.new_stats_only(stored, C.union_all(stat_parts)).coalesce(1))
    archive = store.read_log("bag_duplicate", ARCHIVE_SCHEMA)

    def removed_rows(name):
        # Only removed rows meet their delivery in a join; the others are left out where they are read.
        gone = rows_in(store.table_before(name, tag), store.keep_gids(name, removals[name])).join(removals[name], "gid")
        return C.archive_rows(gone, name, columns_of(name), F.col("removed_at"))

    parts = in_parallel(removed_rows, removals)
    fresh = C.union_all(parts).join(archive.select("table_name", "gid"), ["table_name", "gid"], "left_anti")
    store.append_log("bag_duplicate", fresh.select(*ARCHIVE_COLUMNS))
    in_parallel(lambda name: store.remove(name, removals[name], note=tag, before=tag), list(removals))
    store.append_log("cleaned", C.union_all([replay.select("file_id", F.lit(n).alias("table_name"))
                                             for n in KEYED_TABLES]).coalesce(1))
    store.append_log("replayed", spark.createDataFrame([(int(last),)], "file_id INT"))
    return stats_view(store).join(replay, "file_id", "left_semi")


def _whole_stats(replay: DataFrame, whole: DataFrame, name: str) -> DataFrame:
    """The same whole-table figures for every replayed delivery."""
    row = whole.collect()[0]  # one aggregate row
    return replay.select("file_id", F.lit(name).alias("table_name"),
                         F.lit(int(row.row_count)).cast("long").alias("row_count"),
                         F.lit(int(row.max_gid or 0)).cast("long").alias("max_gid"),
                         F.lit(None).cast("long").alias("dup_count"))


def _running_stats(replay: DataFrame, per_file: DataFrame, removed_per: DataFrame | None, name: str) -> DataFrame:
    """row_count and max_gid before cleaning each replayed delivery: rows
    appended up to it minus rows removed at earlier replayed deliveries."""
    events = per_file.select("file_id", "n", "m", F.lit(0).cast("long").alias("r"))
    if removed_per is not None:
        events = events.unionByName(removed_per.select(F.col("removed_at").alias("file_id"),
                                                       F.lit(0).cast("long").alias("n"),
                                                       F.lit(None).cast("long").alias("m"), "r"))
    probes = replay.select("file_id", F.lit(0).cast("long").alias("n"), F.lit(None).cast("long").alias("m"),
                           F.lit(0).cast("long").alias("r"), F.lit(True).alias("probe"))
    allrows = events.withColumn("probe", F.lit(False)).unionByName(probes)
    upto = Window.orderBy("file_id").rangeBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("file_id").rangeBetween(Window.unboundedPreceding, -1)
    # One row per delivery: single-task windows over a few hundred rows.
    out = (allrows.withColumn("appended", F.sum("n").over(upto))
           .withColumn("removed", F.coalesce(F.sum("r").over(before), F.lit(0)))
           .withColumn("max_gid", F.coalesce(F.max("m").over(upto), F.lit(0)))
           .filter("probe"))
    return out.select("file_id", F.lit(name).alias("table_name"),
                      (F.col("appended") - F.col("removed")).cast("long").alias("row_count"),
                      F.col("max_gid").cast("long"), F.lit(None).cast("long").alias("dup_count"))


def last_replayed(store: Store) -> int:
    """The last delivery that a replay finished; 0 before the first."""
    return store.read_log("replayed", "file_id INT").agg(F.max("file_id").alias("last")).first().last or 0


def clean_all_deliveries(spark: SparkSession, data_dir: str, store: Store | str | None = None,
                         per_pass: int | None = None) -> DataFrame:
    """Replay every processed delivery and return the statistics history.

    Progress is recorded after every ``per_pass`` deliveries, and a restart
    goes on behind it.  By default one pass takes all: the fastest way, but
    one that a restart begins again.
    """
    st = open_store(spark, data_dir, store, "replay")
    done = last_replayed(st)
    waiting = sorted(r.file_id for r in st.table("delivery_file").filter(
        F.col("file_status").isin(*PROCESSED_STATUSES) & (F.col("file_id") > done)).select("file_id").collect())
    for last in [*waiting[per_pass - 1:-1:per_pass], *waiting[-1:]] if per_pass else waiting[-1:]:
        replay_all(st, after=done, until=last)
        done = last
    return stats_view(st)
