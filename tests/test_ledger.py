"""Ledger semantics: registration, status events, audit and retention."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from adresreg.functions.temporal import utc_instant
from adresreg.operators import ledger as L

LEDGER = ("file_id INT, file_type STRING, file_status STRING, update_url STRING, modify_dt TIMESTAMP, "
          "downloaded_name STRING, log_file_name STRING")
EVENTS = ("event_id BIGINT, event_time TIMESTAMP, action STRING, file_id INT, update_url STRING, file_status STRING, "
          "downloaded_name STRING, log_file_name STRING")
T = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def ledger(spark, rows):
    return spark.createDataFrame(rows, LEDGER)


def test_registration_rules(spark):
    # Made-up delivery URLs for the test.
    led = ledger(spark, [(1001, "BAG", "Archived", "https://x.test/a.zip", T, "a", "a.log")])
    ev = spark.createDataFrame([
        (1, T, "register", None, "https://x.test/a.zip", None, None, None),       # archived URL: known
        (2, T + dt.timedelta(1), "register", None, "https://x.test/b.zip", None, None, None),
        (3, T + dt.timedelta(2), "register", None, "https://x.test/b.zip", None, None, None),  # repeat: known
        (4, T + dt.timedelta(3), "register", None, " https://x.test/c.zip", None, None, None),  # padded: invalid
        (5, T + dt.timedelta(4), "register", None, "ftp://x.test/d.zip", None, None, None),
        (6, T + dt.timedelta(5), "register", None, "HTTPS://X.TEST/E.ZIP", None, None, None),
        (7, T + dt.timedelta(6), "register", None, "https://", None, None, None),
        (6, T + dt.timedelta(5), "register", None, "HTTPS://X.TEST/E.ZIP", None, None, None),  # copy of 6
    ], EVENTS)
    got = {r.event_id: (r.accepted, r.reason, r.file_id) for r in L.register_requests(led, ev).collect()}
    assert got == {1: (False, "known", None), 2: (True, None, 1002), 3: (False, "known", None),
                   4: (False, "invalid", None), 5: (False, "invalid", None), 6: (True, None, 1003),
                   7: (False, "invalid", None)}


def test_noop_update_leaves_no_audit_and_keeps_modify_dt(spark):
    led = ledger(spark, [(1001, "BAG", "Downloaded", "u", T, "a.zip", None)])
    ev = spark.createDataFrame([(1, T + dt.timedelta(1), "status", 1001, None, "Downloaded", None, None)], EVENTS)
    ch = L.status_changes(led, ev)
    assert L.audit_updates(ch).count() == 0
    final = L.final_ledger(led, ch).collect()[0]
    assert final.modify_dt.replace(tzinfo=dt.timezone.utc) == T or final.modify_dt == T.replace(tzinfo=None)


def test_retention_boundary(spark):
    now = dt.datetime(2026, 1, 10, tzinfo=dt.timezone.utc)
    led = ledger(spark, [(1, "BAG", "Updated", "u1", now - dt.timedelta(days=1080), "a", "l"),
                         (2, "BAG", "Updated", "u2", now - dt.timedelta(days=1081), "a", "l"),
                         (3, "BAG", "Archived", "u3", now - dt.timedelta(days=2000), "a", "l")])
    out = {r.file_id: (r.file_status, r.changed) for r in L.expire(led, utc_instant("2026-01-10 00:00:00")).collect()}
    assert out == {1: ("Updated", False), 2: ("Archived", True), 3: ("Archived", False)}


DOMAIN = ["Registered", "Downloaded", "Updated", "Error", "Archived"]


def fold(initial, events):
    """Pure-Python application of status events in order."""
    status, dn, lg, mdt = initial
    audit = []
    for eid, t, st_, edn, elg in sorted(events, key=lambda e: (e[1], e[0])):
        if st_ not in DOMAIN:
            continue
        new_dn = edn if edn is not None else dn
        new_lg = elg if elg is not None else lg
        if st_ in ("Downloaded", "Updated") and new_dn is None:
            continue
        if st_ == "Updated" and new_lg is None:
            continue
        if (st_, new_dn, new_lg) == (status, dn, lg):
            continue
        status, dn, lg, mdt = st_, new_dn, new_lg, t
        audit.append(eid)
    return (status, dn, lg, mdt), audit


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(DOMAIN + ["updated", None]), st.sampled_from([None, "d1", "d2"]),
                          st.sampled_from([None, "l1"]), st.integers(0, 5)), max_size=8),
       st.sampled_from([("Registered", None, None), ("Downloaded", "d0", None), ("Updated", "d0", "l0")]))
def test_status_events_match_sequential_fold(spark, evs, init):
    led = ledger(spark, [(1001, "BAG", init[0], "u", T, init[1], init[2])])
    events = [(i + 1, T + dt.timedelta(hours=h), s, d, lg) for i, (s, d, lg, h) in enumerate(evs)]
    ev = spark.createDataFrame([(e, t, "status", 1001, None, s, d, lg) for e, t, s, d, lg in events]
                               or [], EVENTS)
    ch = L.status_changes(led, ev)
    final = L.final_ledger(led, ch).collect()[0]
    (s, d, lg, m), audit = fold((init[0], init[1], init[2], T), events)
    assert (final.file_status, final.downloaded_name, final.log_file_name) == (s, d, lg)
    assert final.modify_dt.replace(tzinfo=dt.timezone.utc) == m
    assert sorted(r.event_id for r in L.audit_updates(ch).collect()) == sorted(audit)


def test_pending_queue_order(spark):
    led = ledger(spark, [(3, "BAG", "Registered", "c", T, None, None), (2, "BAG", "Downloaded", "b", T, "z", None),
                         (1, "BAG", "Updated", "a", T - dt.timedelta(1), "y", "l"),
                         (4, "BAG", "Registered", "d", T - dt.timedelta(1), None, None)])
    got = [(r.rank, r.file_id) for r in L.pending(led, 3).collect()]
    assert got == [(1, 4), (2, 2), (3, 3)]


def test_report_shortens_names(spark):
    url = "https://levering.test/" + "x" * 40
    led = ledger(spark, [(7, "BAG", "Error", url, T, None, "a" * 23), (8, "BAG", "Updated", "short", T, "d", "l")])
    stats = spark.createDataFrame([(7, "t", 1, 1, 3), (7, "u", 1, 1, None)],
                                  "file_id INT, table_name STRING, row_count BIGINT, max_gid BIGINT, dup_count BIGINT")
    rows = {r.file_id: r for r in L.report(led, stats).collect()}
    assert rows[7].url_short == "..." + url[-39:] and rows[7].log_short == "a" * 22 + "..."
    assert rows[7].dups == 3 and rows[8].dups == 0 and rows[7].is_error and not rows[8].is_error
    assert rows[8].rank == 1 and rows[7].rank == 2
    assert rows[7].modify_text == "01-Jan/2024 00:00"


