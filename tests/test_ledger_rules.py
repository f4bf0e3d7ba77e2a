"""Rules of the ledger and the job runner that single cases show."""

import re
from datetime import datetime, timezone

from pyspark.sql import functions as F

from adresreg.functions.temporal import utc_format, utc_instant
from adresreg.operators.ledger import URL_PATTERN
from adresreg.plans import jobs, ledger, lookups
from adresreg.plans.common import open_store
from tests.support import data_dir


def test_urls(spark):
    cases = {"http://a.example/x": True, "http://[::1]/a": True, "http://a.example/x\n": False, "http:///x": False,
             "http://[]/a": False, "ftp://a.example": False, "HTTPS://A.example:80?q": True, "http://a b.example": False}
    rows = spark.createDataFrame([(u,) for u in cases], "u string").select("u", F.col("u").rlike(URL_PATTERN)).collect()
    assert {u: ok for u, ok in rows} == cases


def test_instants_do_not_follow_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Amsterdam")
        row = spark.range(1).select(utc_instant("2026-01-10 00:00:00").alias("t")).select(
            F.unix_timestamp("t"), utc_format("t", "yyyy-MM-dd HH:mm")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == (int(datetime(2026, 1, 10, tzinfo=timezone.utc).timestamp()), "2026-01-10 00:00")


def test_second_roll_back_changes_nothing(spark):
    folder = data_dir("sf0.001")
    store = open_store(spark, folder, None, "roll-back")
    first = ledger.roll_back_ledger(spark, folder, store=store)
    removed = first.filter("operation = 'D'").collect()
    assert removed and all(r.file_status == "Pff" for r in removed)
    assert first.filter("operation = 'U'").count() > 0
    assert ledger.roll_back_ledger(spark, folder, store=store).count() == 0


def test_delivery_without_files_stays_pending(spark):
    folder = data_dir("sf0.001")
    store = open_store(spark, folder, None, "waiting")
    steps = [r.outcome for r in jobs.process_next_delivery(spark, folder, store=store).collect()]
    assert steps == ["ok", "waiting"]
    assert not store.has("delivery_file")


def test_second_lookup_publishes_nothing(spark):
    folder = data_dir("sf0.001")
    store = open_store(spark, folder, None, "lookups")
    first = lookups.lookup_by_object(spark, folder, store=store).count()
    versions = len(store.versions("adres"))
    assert lookups.lookup_by_object(spark, folder, store=store).count() == first
    assert len(store.versions("adres")) == versions
    found = lookups.search_addresses(spark, folder, terms=["1"], store=store)
    everything = store.table("adres").select("label").collect()
    assert found.count() == sum("1" in re.findall(r"\w+", r.label.lower()) for r in everything if r.label)
