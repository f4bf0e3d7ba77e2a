"""The delivery ledger: registration, status changes, audit and checks.

A ledger row changes only through events; these operators apply whole
event logs as set operations (joins and windows per delivery) instead of
one trigger call per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adresreg.functions.temporal import utc_format
from adresreg.operators.ordering import number_rows_by
from adresreg.spec import FILE_STATUSES, FILE_TYPES

# An absolute http(s) URL with a non-empty host and no white space.
# The host is a name, an IPv4 address, or an IPv6 address in brackets.
URL_PATTERN = (r"^(?i)https?://([^\s\p{Z}/?#@]*@)?(\[[0-9a-f:.]+\]|[^\s\p{Z}/?#@:\[\]]+)"
               r"(:[0-9]*)?([/?#][^\s\p{Z}]*)?\z")
NEEDS_DOWNLOAD_NAME = ("Downloaded", "Updated")
NEEDS_LOG_NAME = ("Updated",)
RETENTION_DAYS = 1080


def once(events: DataFrame) -> DataFrame:
    """Each event once: rows repeating an event_id are copies."""
    return events.dropDuplicates(["event_id"])


def event_order() -> Column:
    return F.struct("event_time", "event_id")


# -- registration -------------------------------------------------------------

def register_requests(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Decide every registration request: (event_id, event_time, update_url,
    accepted, reason, file_id).  URLs are compared exactly as posted."""
    reqs = once(events.filter(F.col("action") == "register")).select("event_id", "event_time", "update_url")
    valid = F.coalesce(F.col("update_url").rlike(URL_PATTERN), F.lit(False))
    known = ledger.select(F.col("update_url").alias("_u")).distinct().withColumn("_known", F.lit(True))
    reqs = reqs.withColumn("_valid", valid).join(known, F.col("update_url") == F.col("_u"), "left").drop("_u")
    fresh = reqs.filter(F.col("_valid") & F.col("_known").isNull())
    # The first request of each new URL wins; min over a struct aggregates map-side.
    first = fresh.groupBy("update_url").agg(F.min(event_order()).alias("_first"))
    decided = reqs.join(first, "update_url", "left").withColumn(
        "accepted", F.col("_valid") & F.col("_known").isNull() & (event_order() == F.col("_first")))
    decided = decided.withColumn("accepted", F.coalesce("accepted", F.lit(False)))
    top = ledger.agg(F.coalesce(F.max("file_id"), F.lit(1000)).alias("_top"))
    accepted = number_rows_by(decided.filter("accepted").select("event_id", "event_time"),
                              ["event_time", "event_id"], name="_n")
    first_id = top.collect()[0]._top  # one aggregate value
    ids = accepted.select("event_id", (F.lit(first_id) + F.col("_n")).cast("int").alias("file_id"))
    reason = F.when(~F.col("_valid"), "invalid").when(~F.col("accepted"), "known")
    return (decided.join(ids, "event_id", "left")
            .select("event_id", "event_time", "update_url", "accepted", reason.alias("reason"), "file_id"))


def registered_rows(decisions: DataFrame) -> DataFrame:
    """New ledger rows of the accepted requests."""
    return decisions.filter("accepted").select(
        "file_id", F.lit("BAG").alias("file_type"), F.lit("Registered").alias("file_status"), "update_url",
        F.col("event_time").alias("modify_dt"), F.lit(None).cast("string").alias("downloaded_name"),
        F.lit(None).cast("string").alias("log_file_name"))


# -- status changes -----------------------------------------------------------

def _sets(init: str, t: list[tuple[str, str]]) -> Column:
    """Whether a name is already set before the current event: initially, or
    by an earlier applied event recorded in the phase columns ``t``."""
    cond = F.col(init).isNotNull()
    for when_col, flag_col in t:
        cond = cond | (F.coalesce(F.col(when_col) < event_order(), F.lit(False)) & F.coalesce(F.col(flag_col),
                                                                                             F.lit(False)))
    return cond


def status_changes(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Every status event of a ledger delivery with its effect.

    An event sets the status and the non-NULL names it carries.  It is
    skipped when the status is outside the domain or when the row it would
    produce breaks a name rule.  Whether a name is present before an event
    depends on earlier applied events, but a name once present stays
    present, so each delivery has at most two moments where that changes;
    they are found in two grouped passes, after which every event's outcome
    is a plain column expression and the resulting rows follow from
    running windows per delivery.

    Columns: file_id, event_id, event_time, applied, changed, the state
    before and after (status, downloaded_name, log_file_name, modify_dt),
    file_type and update_url.
    """
    base = ledger.select("file_id", "file_type", "update_url", F.col("file_status").alias("s0"),
                         F.col("downloaded_name").alias("d0"), F.col("log_file_name").alias("l0"),
                         F.col("modify_dt").alias("m0"))
    ev = (once(events.filter(F.col("action") == "status"))
          .select("file_id", "event_id", "event_time", F.col("file_status").alias("st"),
                  F.col("downloaded_name").alias("dn"), F.col("log_file_name").alias("lg"))
          .join(base, "file_id"))
    status_ok = F.coalesce(F.col("st").isin(*FILE_STATUSES), F.lit(False))

    def applied(phases):
        d_set = _sets("d0", [(w, fd) for w, fd, _ in phases])
        l_set = _sets("l0", [(w, fl) for w, _, fl in phases])
        need_d = F.col("st").isin(*NEEDS_DOWNLOAD_NAME)
        need_l = F.col("st").isin(*NEEDS_LOG_NAME)
        ok = status_ok & (~need_d | F.col("dn").isNotNull() | d_set) & (~need_l | F.col("lg").isNotNull() | l_set)
        return F.coalesce(ok, F.lit(False)), d_set, l_set

    phases: list[tuple[str, str, str]] = []
    for k in (1, 2):
        ok, d_set, l_set = applied(phases)
        sets_d = F.col("dn").isNotNull() & ~d_set
        sets_l = F.col("lg").isNotNull() & ~l_set
        later = F.lit(True) if not phases else F.coalesce(event_order() > F.col(phases[-1][0]), F.lit(True))
        setter = ok & (sets_d | sets_l) & later
        # One row per delivery: the first event that sets a missing name.
        first = (ev.filter(setter).groupBy("file_id")
                 .agg(F.min(F.struct(event_order().alias("o"), sets_d.alias("d"), sets_l.alias("l"))).alias("_p"))
                 .select("file_id", F.col("_p.o").alias(f"_t{k}"), F.col("_p.d").alias(f"_d{k}"),
                         F.col("_p.l").alias(f"_l{k}")))
        ev = ev.join(first, "file_id", "left")
        phases.append((f"_t{k}", f"_d{k}", f"_l{k}"))
    ok, _, _ = applied(phases)
    ev = ev.withColumn("applied", ok)
    upto = Window.partitionBy("file_id").orderBy("event_time", "event_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ordered = Window.partitionBy("file_id").orderBy("event_time", "event_id")
    ev = (ev.withColumn("status_after", F.coalesce(F.last(F.when(F.col("applied"), F.col("st")), True).over(upto),
                                                   F.col("s0")))
          .withColumn("dn_after", F.coalesce(F.last(F.when(F.col("applied"), F.col("dn")), True).over(upto),
                                             F.col("d0")))
          .withColumn("lg_after", F.coalesce(F.last(F.when(F.col("applied"), F.col("lg")), True).over(upto),
                                             F.col("l0"))))
    ev = (ev.withColumn("status_before", F.coalesce(F.lag("status_after").over(ordered), F.col("s0")))
          .withColumn("dn_before", F.when(F.lag("event_id").over(ordered).isNull(), F.col("d0"))
                      .otherwise(F.lag("dn_after").over(ordered)))
          .withColumn("lg_before", F.when(F.lag("event_id").over(ordered).isNull(), F.col("l0"))
                      .otherwise(F.lag("lg_after").over(ordered))))
    same = (F.col("status_after").eqNullSafe(F.col("status_before")) & F.col("dn_after").eqNullSafe(F.col("dn_before"))
            & F.col("lg_after").eqNullSafe(F.col("lg_before")))
    ev = ev.withColumn("changed", F.col("applied") & ~same)
    ev = ev.withColumn("modify_after", F.coalesce(
        F.last(F.when(F.col("changed"), F.col("event_time")), True).over(upto), F.col("m0")))
    ev = ev.withColumn("modify_before", F.coalesce(F.lag("modify_after").over(ordered), F.col("m0")))
    return ev.select("file_id", "event_id", "event_time", "applied", "changed", "file_type", "update_url",
                     "status_before", "status_after", "dn_before", "dn_after", "lg_before", "lg_after",
                     "modify_before", "modify_after")


def final_ledger(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Each ledger row in the state after its last event."""
    last = changes.groupBy("file_id").agg(F.max(F.struct(
        event_order(), F.col("status_after").alias("s"), F.col("dn_after").alias("d"), F.col("lg_after").alias("l"),
        F.col("modify_after").alias("m"))).alias("_z"))
    j = ledger.join(last, "file_id", "left")
    has = F.col("_z").isNotNull()
    return j.select(
        "file_id", "file_type",
        F.when(has, F.col("_z.s")).otherwise(F.col("file_status")).alias("file_status"),
        "update_url",
        F.when(has, F.col("_z.m")).otherwise(F.col("modify_dt")).alias("modify_dt"),
        F.when(has, F.col("_z.d")).otherwise(F.col("downloaded_name")).alias("downloaded_name"),
        F.when(has, F.col("_z.l")).otherwise(F.col("log_file_name")).alias("log_file_name"))


def audit_updates(changes: DataFrame) -> DataFrame:
    """One 'U' audit row per event that changed its row, with the new image."""
    return changes.filter("changed").select(
        "event_id", "file_id", F.col("modify_after").alias("modify_dt"), "file_type",
        F.col("status_after").alias("file_status"), "update_url", F.col("dn_after").alias("download_name"),
        F.col("lg_after").alias("log_file_name"), F.lit("U").alias("operation"))


def audit_inserts(decisions: DataFrame) -> DataFrame:
    """One 'I' audit row per accepted registration."""
    rows = registered_rows(decisions).join(decisions.select("event_id", "file_id"), "file_id")
    return rows.select("event_id", "file_id", "modify_dt", "file_type", "file_status", "update_url",
                       F.col("downloaded_name").alias("download_name"), "log_file_name", F.lit("I").alias("operation"))


def roll_back(ledger: DataFrame, backup: DataFrame, now: Column) -> DataFrame:
    """What returning ``ledger`` to ``backup`` changes: one audit row per
    removed row ('D', its last image with status 'Pff') and per row that gets
    its backup's values again ('U', the new image), with the status before."""
    values = ["file_type", "file_status", "update_url", "downloaded_name", "log_file_name"]
    old = backup.select("file_id", F.struct(*values).alias("old"))
    both = ledger.select("file_id", F.struct(*values).alias("last")).join(old, "file_id", "left")
    changed = both.filter(F.col("old").isNull() | ~F.col("last").eqNullSafe(F.col("old")))
    removed = F.col("old").isNull()
    image = F.coalesce("old", "last")
    return changed.select(
        "file_id", now.alias("modify_dt"), image["file_type"].alias("file_type"),
        F.when(removed, "Pff").otherwise(image["file_status"]).alias("file_status"),
        image["update_url"].alias("update_url"), image["downloaded_name"].alias("download_name"),
        image["log_file_name"].alias("log_file_name"), F.when(removed, "D").otherwise("U").alias("operation"),
        F.col("last.file_status").alias("previous_status"))


def completions(changes: DataFrame) -> DataFrame:
    """Changes that move a delivery into Updated from another status."""
    return changes.filter(F.col("changed") & (F.col("status_after") == "Updated")
                          & ~F.coalesce(F.col("status_before") == "Updated", F.lit(False))).select(
        "file_id", "event_id", F.col("modify_after").alias("modify_dt"), F.col("status_before")
        .alias("previous_status"))


# -- retention, queue, report, constraints ------------------------------------

def expire(ledger: DataFrame, now: Column, max_age_days: int = RETENTION_DAYS) -> DataFrame:
    """Archive rows unchanged for more than ``max_age_days`` (exactly that
    age is kept): final state plus ``changed``."""
    old = (F.col("file_status") != "Archived") & (F.col("modify_dt") < now - F.expr(f"INTERVAL {max_age_days} DAYS"))
    old = F.coalesce(old, F.lit(False))
    return ledger.withColumn("changed", old).select(
        "file_id", "file_type", F.when(F.col("changed"), F.lit("Archived")).otherwise(F.col("file_status"))
        .alias("file_status"), "update_url",
        F.when(F.col("changed"), now).otherwise(F.col("modify_dt")).alias("modify_dt"),
        "downloaded_name", "log_file_name", "changed")


def pending(ledger: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` oldest Registered or Downloaded deliveries (a top-n queue)."""
    order = [F.col("modify_dt").asc(), F.col("downloaded_name").asc_nulls_last(), F.col("file_id").asc()]
    top = ledger.filter(F.col("file_status").isin("Registered", "Downloaded")).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "file_id",
                      "update_url", "file_status", "modify_dt", "downloaded_name")


def report(ledger: DataFrame, stats: DataFrame, rows: int = 100) -> DataFrame:
    """The status page: newest unarchived deliveries with duplicate totals."""
    dups = stats.groupBy("file_id").agg(F.sum("dup_count").alias("_dups"))
    order = [F.col("modify_dt").desc(), F.col("file_id").desc()]
    top = ledger.filter(F.coalesce(F.col("file_status") != "Archived", F.lit(True))).orderBy(*order).limit(rows)
    url = F.col("update_url")
    log = F.col("log_file_name")
    return (top.join(dups, "file_id", "left").select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "file_id", "file_type",
        "file_status", utc_format("modify_dt", "dd-MMM/yyyy HH:mm").alias("modify_text"), "downloaded_name",
        F.coalesce(F.col("_dups"), F.lit(0)).cast("long").alias("dups"),
        F.when(F.length(url) >= 39, F.concat(F.lit("..."), F.substring(url, -39, 39))).otherwise(url)
        .alias("url_short"),
        F.when(F.length(log) > 22, F.concat(F.substring(log, 1, 22), F.lit("..."))).otherwise(log).alias("log_short"),
        F.coalesce(F.col("file_status") == "Error", F.lit(False)).alias("is_error")))


def violations(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Every ledger or event row that breaks a ledger rule: (source, row_id, rule)."""
    def rows(df, cond, rule, source="delivery_file", rid="file_id"):
        return df.filter(F.coalesce(cond, F.lit(False))).select(
            F.lit(source).alias("source"), F.col(rid).cast("long").alias("row_id"), F.lit(rule).alias("rule"))

    lg = ledger
    not_null = None
    for c in ("file_id", "file_type", "file_status", "update_url", "modify_dt"):
        cond = F.col(c).isNull()
        not_null = cond if not_null is None else not_null | cond
    dup_ids = lg.groupBy("file_id").count().filter("count > 1").select("file_id", F.lit(True).alias("_dup_id"))
    dup_urls = (lg.filter(F.col("update_url").isNotNull()).groupBy("update_url").count().filter("count > 1")
                .select("update_url", F.lit(True).alias("_dup_url")))
    tagged = lg.join(dup_ids, "file_id", "left").join(dup_urls, "update_url", "left")
    parts = [
        rows(tagged, not_null, "not_null"),
        rows(tagged, F.col("_dup_id"), "primary_key"),
        rows(tagged, F.col("_dup_url"), "unique_url"),
        rows(tagged, ~F.col("file_type").isin(*FILE_TYPES), "domain_type"),
        rows(tagged, ~F.col("file_status").isin(*FILE_STATUSES), "domain_status"),
        rows(tagged, F.col("file_status").isin(*NEEDS_DOWNLOAD_NAME) & F.col("downloaded_name").isNull(),
             "needs_download_name"),
        rows(tagged, F.col("file_status").isin(*NEEDS_LOG_NAME) & F.col("log_file_name").isNull(), "needs_log_name"),
    ]
    ev = events
    dup_ev = ev.groupBy("event_id").count().filter("count > 1").select("event_id")
    parts.append(dup_ev.select(F.lit("ledger_event").alias("source"), F.col("event_id").cast("long").alias("row_id"),
                               F.lit("duplicate_event").alias("rule")))
    parts.append(rows(ev, ~F.col("action").isin("register", "status"), "domain_action", "ledger_event", "event_id"))
    known = (lg.select(F.col("file_id").alias("_fid"), F.col("downloaded_name").alias("_d"),
                            F.col("log_file_name").alias("_l"), F.lit(True).alias("_known")).dropDuplicates(["_fid"]))
    st = ev.filter(F.col("action") == "status").join(known, F.col("file_id") == F.col("_fid"), "left")
    parts.append(rows(st, F.col("file_id").isNotNull() & F.col("_known").isNull(), "foreign_key", "ledger_event",
                      "event_id"))
    parts.append(rows(st, F.col("file_status").isNull() | ~F.col("file_status").isin(*FILE_STATUSES), "domain_status",
                      "ledger_event", "event_id"))
    dn = F.coalesce(F.col("downloaded_name"), F.col("_d"))
    lgn = F.coalesce(F.col("log_file_name"), F.col("_l"))
    parts.append(rows(st, F.col("file_status").isin(*NEEDS_DOWNLOAD_NAME) & dn.isNull(), "needs_download_name",
                      "ledger_event", "event_id"))
    parts.append(rows(st, F.col("file_status").isin(*NEEDS_LOG_NAME) & lgn.isNull(), "needs_log_name",
                      "ledger_event", "event_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()

