"""Loading a delivery, also after an earlier attempt stopped."""

import pytest
from pyspark.sql import functions as F

from adresreg.plans.loading import load_delivery
from adresreg.session import new_run_dir
from adresreg.sources.store import Store
from adresreg.sources.tables import SCHEMAS
from adresreg.spec import REGISTER_TABLES
from tests.support import bag


def test_a_stopped_load_reports_as_if_it_had_not_stopped(spark, monkeypatch):
    def base(name):
        rows = [(1, 10), (2, 11)] if name == "woonplaats" else []
        return spark.createDataFrame([], SCHEMAS[name]).unionByName(
            spark.createDataFrame(rows, "gid long, identificatie long").withColumn("identificatie", F.col("identificatie").cast("decimal(16,0)")),
            allowMissingColumns=True)

    files = dict.fromkeys(REGISTER_TABLES)
    files["woonplaats"] = new_run_dir(spark, "delivery")
    # Two good rows, one without id, one gid that is stored already and one that comes twice.
    spark.createDataFrame([(3, 12), (4, 10), (5, None), (2, 13), (6, 14), (6, 14)], "gid long, identificatie long").write.json(
        files["woonplaats"])
    store = Store(spark, new_run_dir(spark, "stopped"), base)
    append_log = Store.append_log

    def stop(self, name, *args):
        if name == "loads":
            raise RuntimeError("stopped")
        append_log(self, name, *args)

    monkeypatch.setattr(Store, "append_log", stop)
    with pytest.raises(RuntimeError):
        load_delivery(store, 1003, files)
    monkeypatch.undo()
    store = Store(spark, store.root, base)
    report = load_delivery(store, 1003, files)
    assert {r.table_name: tuple(r)[1:] for r in report.collect()} == {
        name: (1003, 2, 4, 4, 4) if name == "woonplaats" else (1003, 0, 0, 0, 0) for name in REGISTER_TABLES}
    quarantine = spark.read.parquet(store.log_path("quarantine_woonplaats"))
    assert sorted((r.gid, r.reason) for r in quarantine.collect()) == [
        (2, "stored_gid"), (5, "missing_id"), (6, "repeated_gid"), (6, "repeated_gid")]
    assert sorted(r.gid for r in store.table("woonplaats").collect()) == [1, 2, 3, 4]
    assert bag(load_delivery(store, 1003, files).collect()) == bag(report.collect())
