"""De-duplication semantics on hand-built tables and random histories."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adresreg.operators import cleaning as C

SCHEMA = ("gid BIGINT, identificatie BIGINT, aanduidingrecordinactief BOOLEAN, aanduidingrecordcorrectie INT, "
          "begindatumtijdvakgeldigheid TIMESTAMP_NTZ, file_id INT, payload STRING")
T0 = dt.datetime(2020, 1, 1)


def rows_for(keys):
    """keys: list of (gid, key letter or None, file_id)."""
    ident = {"A": 1, "B": 2, "C": 3, "D": 4}
    out = []
    for gid, k, f in keys:
        if k is None:
            out.append((gid, None, False, 0, T0, f, f"p{gid}"))
        else:
            out.append((gid, ident[k], False, 0, T0, f, f"p{gid}"))
    return out


def hand_table(spark):
    # Keys A (1, 2), B (3, 4, 6), C (7, 8), D (5) and a NULL key (9, 10).
    data = [(1, "A", 1), (2, "A", 1), (3, "B", 1), (4, "B", 1), (5, "D", 1), (6, "B", 2), (7, "C", 2),
            (8, "C", 2), (9, None, 2), (10, None, 2)]
    return spark.createDataFrame(rows_for(data), SCHEMA)


def gids(df, col="gid"):
    return sorted(r[0] for r in df.select(col).collect())


def test_removed_rows_with_mark_five(spark):
    removed = C.superseded_rows(hand_table(spark), 5)
    assert gids(removed) == [3, 4, 7]
    kept = {r.gid: r.kept_gid for r in removed.collect()}
    assert kept == {3: 6, 4: 6, 7: 8}


def test_duplicate_kinds_with_mark_five(spark):
    t = hand_table(spark)
    inb = {(r.identificatie, r.n, r.max_gid) for r in C.duplicates_in_batch(t, 5).collect()}
    assert inb == {(3, 2, 8), (None, 2, 10)}
    acr = [(r.identificatie, r.old_rows, r.new_rows, r.max_gid) for r in C.duplicates_across_batches(t, 5).collect()]
    assert acr == [(2, 2, 1, 6)]
    win = {(r.identificatie, r.winner_gid) for r in C.duplicate_winners(t, 5).collect()}
    assert win == {(2, 6), (3, 8), (None, 10)}


def test_statistics_of_hand_table(spark):
    s = C.table_stats({"t": hand_table(spark)}, 7).collect()[0]
    assert (s.row_count, s.max_gid, s.dup_count) == (10, 10, None)
    empty = spark.createDataFrame([], SCHEMA)
    e = C.table_stats({"t": empty}, 7).collect()[0]
    assert (e.row_count, e.max_gid) == (0, 0)


def test_duplicate_report_counts_null_groups(spark):
    r = C.duplicate_report(hand_table(spark)).collect()[0]
    # Groups A, B, C and NULL repeat: 2 + 3 + 2 + 2 rows.
    assert (r.dup_groups, r.dup_count, r.surplus_rows) == (4, 9, 5)


def test_full_clean_is_idempotent_and_complete(spark):
    t = hand_table(spark)
    kept, removed = C.full_clean(t)
    assert sorted(gids(kept) + gids(removed)) == list(range(1, 11))
    assert gids(removed) == [1, 3, 4, 7]
    again_kept, again_removed = C.full_clean(kept)
    assert again_removed.count() == 0


def test_archive_image_excludes_gid_and_key(spark):
    removed = C.superseded_rows(hand_table(spark), 5)
    rows = C.archive_rows(removed, "t", ["gid", "identificatie", "aanduidingrecordinactief",
                                         "aanduidingrecordcorrectie", "begindatumtijdvakgeldigheid", "file_id",
                                         "payload"], 99).collect()
    assert {r.rest for r in rows} == {'{"file_id":1,"payload":"p3"}', '{"file_id":1,"payload":"p4"}',
                                      '{"file_id":2,"payload":"p7"}'}
    assert {r.file_id for r in rows} == {99}


def sequential_removals(rows, processed):
    """Pure-Python replay: clean each processed delivery in order."""
    table = {}
    removed_at = {}
    by_file = sorted({f for _, _, f in rows} | set(processed))
    for f in by_file:
        for gid, k, ff in rows:
            if ff == f:
                table[gid] = (k, ff)
        if f not in processed:
            continue
        w = max([g for g, (k, ff) in table.items() if ff <= f - 1], default=0) if (f - 1) in processed else 0
        groups = {}
        for g, (k, ff) in table.items():
            if k is not None:
                groups.setdefault(k, []).append(g)
        for k, gs in groups.items():
            top = max(gs)
            if top > w:
                for g in gs:
                    if g != top:
                        removed_at[g] = f
                        del table[g]
    return removed_at


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["A", "B", "C", None]), st.integers(1, 5)), min_size=1, max_size=14),
       st.sets(st.integers(1, 5)))
def test_replay_equals_sequential_cleaning(spark, spec, processed):
    # gids grow with the delivery, as in the register.
    ordered = sorted(spec, key=lambda t: t[1])
    rows = [(i + 1, k, f) for i, (k, f) in enumerate(ordered)]
    df = spark.createDataFrame(rows_for(rows), SCHEMA)
    ledger = spark.createDataFrame([(f, "Updated" if f in processed else "Error") for f in range(1, 6)],
                                   "file_id INT, file_status STRING")
    got = {r.gid: r.removed_at for r in C.removal_deliveries(df, ledger).filter(F.col("removed_at").isNotNull())
           .collect()}
    assert got == sequential_removals(rows, processed)
