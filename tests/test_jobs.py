"""Laws of the jobs on the small register tables."""

import os
import tempfile

from pyspark.sql import functions as F

from adresreg.plans import addresses, cleaning, gazetteer
from adresreg.plans.common import open_store
from adresreg.sources.store import Store
from adresreg.sources.tables import SCHEMAS, TableFolder
from adresreg.spec import KEYED_TABLES, REGISTER_TABLES
from adresreg.streaming.deliveries import ingest_deliveries
from adresreg.streaming.upsert import upsert_stream
from tests.support import bag, data_dir


def test_restored_rows_equal_the_originals(spark):
    folder = data_dir("sf0.001")
    restored = cleaning.restore_archived_rows(spark, folder, 1003)
    original = TableFolder(spark, folder)("nummeraanduiding").join(restored.select("gid"), "gid", "left_semi")
    assert restored.count() > 0
    assert bag(restored.collect()) == bag(original.select(*restored.columns).collect())
    assert restored.schema == original.select(*restored.columns).schema


def test_clean_delivery_rerun_changes_nothing(spark):
    folder = data_dir("sf0.001")
    st = open_store(spark, folder, None, "rerun")
    first = bag(cleaning.clean_delivery(spark, folder, 1003, store=st).collect())
    stats = bag(cleaning.stats_view(st).collect())
    again = bag(cleaning.clean_delivery(spark, folder, 1003, store=st).collect())
    assert first == again and stats == bag(cleaning.stats_view(st).collect())


def test_replay_final_state_equals_full_clean(spark):
    folder = data_dir("sf0.001")
    st = open_store(spark, folder, None, "replay-law")
    cleaning.clean_all_deliveries(spark, folder, store=st)
    fc = open_store(spark, folder, None, "full-law")
    cleaning.full_clean(spark, folder, store=fc)
    for name in KEYED_TABLES:
        assert bag(st.table(name).select("gid").collect()) == bag(fc.table(name).select("gid").collect())


def test_replay_goes_on_behind_the_last_finished_delivery(spark, monkeypatch):
    folder = data_dir("sf0.001")
    st = open_store(spark, folder, None, "stopped")
    cleaning.replay_all(st, until=1030)
    passes, replay = [], cleaning.replay_all

    def watched(store, after, until):
        passes.append((after, until))
        return replay(store, after, until)

    monkeypatch.setattr(cleaning, "replay_all", watched)
    got = cleaning.clean_all_deliveries(spark, folder, store=Store(spark, st.root, st.base), per_pass=20)
    assert passes == [(1030, 1051), (1051, 1060)]  # 1042 failed and is never replayed
    assert bag(got.collect()) == bag(cleaning.clean_all_deliveries(spark, folder).collect())


def test_address_list_is_main_plus_checked_secondary(spark):
    folder = data_dir("sf0.001")
    adr = addresses.address_list(spark, folder)
    n = adr.count()
    assert sorted(r.gid for r in adr.select("gid").collect()) == list(range(1, n + 1))
    assert adr.filter("typeadresseerbaarobject not in ('VBO', 'LIG', 'STA')").count() == 0
    mism = addresses.secondary_type_mismatches(spark, folder).select(
        F.col("adresseerbaarobject"), F.col("nummeraanduiding"))
    assert adr.filter("nevenadres").join(mism, ["adresseerbaarobject", "nummeraanduiding"], "left_semi").count() == 0


def test_postcode4_law(spark):
    folder = data_dir("sf0.001")
    st = open_store(spark, folder, None, "pc4-law")
    pc4 = gazetteer.postcode4_points(spark, folder, store=st)
    areas = gazetteer.postcode4_points_per_postcode(spark, folder)
    first = areas.groupBy("provincie", "gemeente", "woonplaats").agg(
        F.min(F.struct("gid", "postcode4", "x", "y")).alias("m")).select(
        "provincie", "gemeente", "woonplaats", F.col("m.postcode4").alias("postcode"), "m.x", "m.y")
    assert bag(first.collect()) == bag(pc4.select("provincie", "gemeente", "woonplaats", "postcode", "x", "y").collect())


def test_stream_upsert_equals_full_clean_and_replay_is_harmless(spark):
    folder = data_dir("sf0.001")
    run = tempfile.mkdtemp(prefix="upsert-")
    source = os.path.join(run, "source")
    TableFolder(spark, folder)("nummeraanduiding").repartitionByRange(4, "gid").write.parquet(source)
    st = Store(spark, os.path.join(run, "store"))
    got = upsert_stream(spark, source, "nummeraanduiding", st, os.path.join(run, "ckpt"))
    fc = open_store(spark, folder, None, "upsert-law")
    cleaning.full_clean(spark, folder, store=fc)
    assert bag(got.select("gid").collect()) == bag(fc.table("nummeraanduiding").select("gid").collect())
    # A file delivered again merges to the same rows.
    TableFolder(spark, folder)("nummeraanduiding").filter("file_id <= 1002").write.parquet(
        os.path.join(source, "again"))
    replayed = upsert_stream(spark, source, "nummeraanduiding", st, os.path.join(run, "ckpt"))
    assert bag(replayed.select("gid").collect()) == bag(got.select("gid").collect())


def test_delivery_stream_equals_replay(spark):
    folder = data_dir("sf0.001")
    run = tempfile.mkdtemp(prefix="ingest-")
    sources = {}
    for name in REGISTER_TABLES:
        path = os.path.join(run, "source", name)
        TableFolder(spark, folder)(name).repartitionByRange(3, "gid").write.parquet(path)
        sources[name] = path
    base = TableFolder(spark, folder)

    def empty_register(name):
        return spark.createDataFrame([], SCHEMAS[name]) if name in REGISTER_TABLES else base(name)

    st = Store(spark, os.path.join(run, "store"), base=empty_register)
    got = ingest_deliveries(spark, sources, st, os.path.join(run, "ckpt"))
    want = cleaning.clean_all_deliveries(spark, folder)
    assert bag(got.collect()) == bag(want.collect())
    again = ingest_deliveries(spark, sources, st, os.path.join(run, "ckpt"))
    assert bag(again.collect()) == bag(want.collect())


def test_refresh_numbers_follow_the_sequence(spark):
    from adresreg.plans import refresh

    folder = data_dir("sf0.001")
    st = open_store(spark, folder, None, "refresh-law")
    first = {r.mview_name: r for r in refresh.refresh_derived_tables(spark, folder, store=st).collect()}
    assert all(r.refresh_no == r.seq_no for r in first.values())
    for name, r in first.items():
        table = st.table(name)
        assert table.count() == r.row_count
        assert {x.refresh_no for x in table.select("refresh_no").distinct().collect()} <= {r.refresh_no}
    second = {r.mview_name: r.refresh_no for r in refresh.refresh_all(st).collect()}
    assert sorted(second.values()) == list(range(11, 21))
