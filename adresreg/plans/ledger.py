"""Ledger jobs: registration, status reports, retention, checks and report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adresreg.functions.temporal import utc_instant
from adresreg.operators import ledger as L
from adresreg.plans.cleaning import clean_all_deliveries, record_stats_for
from adresreg.plans.common import AUDIT_SCHEMA, open_store, read
from adresreg.sources.store import Store
from adresreg.spec import KEYED_TABLES, LEDGER_COLUMNS, PROCESSED_STATUSES, STATS_TABLES

AUDIT_COLUMNS = [f.split()[0] for f in AUDIT_SCHEMA.split(", ")]


def register_deliveries(spark: SparkSession, data_dir: str, now: str = "2026-01-10 00:00:00",
                        store: Store | str | None = None) -> DataFrame:
    """Validate registration requests; insert the accepted ones into the
    ledger with an 'I' audit row, then apply retention."""
    st = open_store(spark, data_dir, store, "register")
    ledger = st.table("delivery_file")
    decisions = L.register_requests(ledger, st.table("ledger_event"))
    decisions = st.publish("_registrations", decisions, note="registration decisions")
    accepted = decisions.filter("accepted")
    if accepted.limit(1).count():
        grown = st.publish("delivery_file", ledger.unionByName(L.registered_rows(decisions)), note="registered")
        st.append_log("file_track", L.audit_inserts(decisions).select(*AUDIT_COLUMNS))
        _expire(st, grown, now)
    return decisions.select("event_id", "update_url", "accepted", "reason", "file_id")


def _expire(st: Store, ledger: DataFrame, now: str) -> DataFrame:
    out = L.expire(ledger, utc_instant(now))
    out = st.publish("_retention", out, note=f"retention at {now}")
    if out.filter("changed").limit(1).count():
        st.publish("delivery_file", out.select(*LEDGER_COLUMNS), note="retention")
        audit = out.filter("changed").select(
            F.lit(None).cast("long").alias("event_id"), "file_id", "modify_dt", "file_type", "file_status",
            "update_url", F.col("downloaded_name").alias("download_name"), "log_file_name",
            F.lit("U").alias("operation"))
        st.append_log("file_track", audit)
    return out


def archive_expired_deliveries(spark: SparkSession, data_dir: str, now: str = "2026-01-10 00:00:00",
                               store: Store | str | None = None) -> DataFrame:
    """Archive deliveries unchanged for more than 1,080 days."""
    st = open_store(spark, data_dir, store, "retention")
    out = _expire(st, st.table("delivery_file"), now)
    return out.select("file_id", "file_status", "modify_dt", "changed")


def pending_deliveries(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    """The next deliveries a job should process."""
    return L.pending(read(spark, data_dir, "delivery_file"), n)


def _changes(st: Store) -> DataFrame:
    if st.has("_status_changes"):
        return st.table("_status_changes")
    ch = L.status_changes(st.table("delivery_file"), st.table("ledger_event"))
    return st.publish("_status_changes", ch, note="status events")


def apply_ledger_changes(spark: SparkSession, data_dir: str, store: Store | str | None = None) -> DataFrame:
    """Apply the job status reports; write the ledger's new version, the
    audit rows and the statistics of completed deliveries."""
    st = open_store(spark, data_dir, store, "status")
    ledger = st.table("delivery_file")
    changes = _changes(st)
    final = st.publish("delivery_file", L.final_ledger(ledger, changes), note="status events")
    st.append_log("file_track", L.audit_updates(changes).select(*AUDIT_COLUMNS))
    record_stats_for(st, L.completions(changes).select("file_id").distinct())
    return final


def ledger_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows of every real ledger change: accepted registrations ('I')
    and status events that changed a row ('U')."""
    st = open_store(spark, data_dir, None, "audit")
    changes = _changes(st)
    decisions = L.register_requests(st.table("delivery_file"), st.table("ledger_event"))
    return L.audit_updates(changes).unionByName(L.audit_inserts(decisions))


def roll_back_ledger(spark: SparkSession, data_dir: str, now="2026-01-10 00:00:00",
                     store: Store | str | None = None) -> DataFrame:
    """Return the ledger to its backup, the ledger as given, after the logged
    requests and status reports changed it; one audit row per real change."""
    st = open_store(spark, data_dir, store, "roll-back")
    backup = read(spark, data_dir, "delivery_file")
    if not st.has("delivery_file"):
        decisions = L.register_requests(backup, st.table("ledger_event"))
        final = L.final_ledger(backup, _changes(st)).select(*LEDGER_COLUMNS)
        st.publish("delivery_file", final.unionByName(L.registered_rows(decisions).select(*LEDGER_COLUMNS)),
                   note="ledger events")
    audit = st.publish("_rolled_back", L.roll_back(st.table("delivery_file"), backup, utc_instant(now)), note="roll back")
    restored = backup.join(audit.select("file_id", F.col("modify_dt").alias("_now")), "file_id", "left").withColumn(
        "modify_dt", F.coalesce("_now", "modify_dt"))
    untouched = st.table("delivery_file").join(audit.select("file_id"), "file_id", "left_anti")
    st.publish("delivery_file", restored.filter("_now is not null").select(*LEDGER_COLUMNS)
               .unionByName(untouched.select(*LEDGER_COLUMNS)), note="roll back")
    st.append_log("file_track", audit.select(F.lit(None).cast("long").alias("event_id"), *AUDIT_COLUMNS[1:]))
    return audit


def stale_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed deliveries whose stored statistics or archive fall short: the
    jobs that stopped halfway, one row per delivery and table."""
    done = read(spark, data_dir, "delivery_file").filter(F.col("file_status").isin(*PROCESSED_STATUSES))
    expected = done.select("file_id", "file_status", F.explode(F.array(*map(F.lit, STATS_TABLES))).alias("table_name"))
    stats = read(spark, data_dir, "delivery_stats").select("file_id", "table_name", "dup_count", F.lit(True).alias("counted"))
    archive = read(spark, data_dir, "delivery_duplicate").groupBy("file_id", "table_name").agg(
        F.count("*").alias("archived_rows"))
    both = expected.join(stats, ["file_id", "table_name"], "left").join(archive, ["file_id", "table_name"], "left").withColumn(
        "archived_rows", F.coalesce("archived_rows", F.lit(0)))
    keyed = F.col("table_name").isin(*KEYED_TABLES)
    problem = (F.when(F.col("counted").isNull(), "no_statistics")
               .when(keyed & F.col("dup_count").isNull(), "not_cleaned")
               .when(keyed & (F.col("archived_rows") < F.col("dup_count")), "archive_incomplete"))
    return both.withColumn("problem", problem).filter("problem is not null").select(
        "file_id", "table_name", "file_status", "problem", F.col("dup_count").cast("long"), "archived_rows")


def completed_deliveries(spark: SparkSession, data_dir: str, store: Store | str | None = None) -> DataFrame:
    """Changes that move a delivery into Updated; takes their statistics."""
    st = open_store(spark, data_dir, store, "completed")
    done = st.publish("_completions", L.completions(_changes(st)), note="completions")
    record_stats_for(st, done.select("file_id").distinct())
    return done


def ledger_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger and event rows that break the ledger's constraints."""
    return L.violations(read(spark, data_dir, "delivery_file"), read(spark, data_dir, "ledger_event"))


def delivery_report(spark: SparkSession, data_dir: str, rows: int = 100) -> DataFrame:
    """The status page over the ledger and the replayed cleaning statistics."""
    st = open_store(spark, data_dir, None, "report")
    stats = clean_all_deliveries(spark, data_dir, store=st)
    return L.report(read(spark, data_dir, "delivery_file"), stats, rows)
