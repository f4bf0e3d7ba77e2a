"""References that resolve to nothing current."""

from datetime import datetime

from pyspark.sql import functions as F

from adresreg.plans import addresses
from adresreg.session import new_run_dir
from adresreg.sources.tables import SCHEMAS
from adresreg.spec import STREET_ISSUED

ROWS = {  # made up for the test
    "nummeraanduiding": [{"gid": g, "identificatie": 20 + g, "gerelateerdeopenbareruimte": 30 + g, "nummeraanduidingstatus": STREET_ISSUED}
                         for g in range(1, 7)],
    "verblijfsobject": [{"gid": g, "identificatie": 10 + g, "hoofdadres": 20 + g, "verblijfsobjectstatus": "Verblijfsobject in gebruik"}
                        for g in (6, 7)],
    "openbareruimte": [{"gid": g, "identificatie": 30 + g, "openbareruimtestatus": STREET_ISSUED} for g in range(1, 6)],
    "adresseerbaarobjectnevenadres": [{"gid": 1, "identificatie": 16, "nevenadres": 21}, {"gid": 2, "identificatie": 18, "nevenadres": 28}],
}


def test_large_tables_are_dealt_to_tasks_by_their_rows(spark, monkeypatch):
    folder = new_run_dir(spark, "orphans")
    for name, schema in SCHEMAS.items():
        fields = spark.createDataFrame([], schema).schema
        current = {"aanduidingrecordinactief": False, "begindatumtijdvakgeldigheid": datetime(2020, 1, 1)}
        rows = [current | row for row in ROWS.get(name, [])]
        spark.createDataFrame([tuple(row.get(f.name) for f in fields) for row in rows],
                              ",".join(f"{f.name} {'long' if f.dataType.typeName() == 'decimal' else f.dataType.simpleString()}" for f in fields)) \
            .select([F.col(f.name).cast(f.dataType) for f in fields]).write.parquet(f"{folder}/{name}.parquet")
    monkeypatch.setattr(addresses, "ROWS_PER_TASK", 2, raising=False)
    found = addresses.orphan_references(spark, folder)
    assert sorted((r.check, r.gid, int(r.reference)) for r in found.collect()) == [
        ("link_number", 2, 28), ("link_object", 2, 18), ("number_street", 6, 36), ("object_main", 7, 27)]
    # Six rows, two for each task, however small the ids are when they are moved.
    assert "hashpartitioning(_ref#" in (plan := found._jdf.queryExecution().executedPlan().toString())
    assert ", 4), REPARTITION_BY_NUM" in plan
