"""Laws and accuracy of the profiling queries."""

from pyspark.sql import functions as F

from adresreg.operators.cleaning import key_not_null
from adresreg.plans import addresses, cleaning, profiles
from adresreg.sources.tables import TableFolder
from adresreg.spec import KEY
from tests.support import data_dir


def test_change_summary_adds_up(spark):
    folder = data_dir("sf0.001")
    rows = profiles.delivery_change_summary(spark, folder).collect()
    assert rows and all(r.rows == r.first_rows + r.repeat_rows + r.change_rows for r in rows)
    t = TableFolder(spark, folder)("nummeraanduiding")
    per_file = {r.file_id: r["count"] for r in t.groupBy("file_id").count().collect()}
    got = {r.file_id: r.rows for r in rows if r.table_name == "nummeraanduiding"}
    assert got == per_file


def test_duplicate_report_law(spark):
    folder = data_dir("sf0.001")
    report = {r.table_name: r for r in cleaning.duplicate_report(spark, folder).collect()}
    removed = {r.table_name: r["count"] for r in cleaning.full_clean(spark, folder).groupBy("table_name").count()
               .collect()}
    for name, r in report.items():
        t = TableFolder(spark, folder)(name)
        null_surplus = (t.filter(~key_not_null()).groupBy(*KEY).count().filter("count > 1")
                        .agg(F.sum(F.col("count") - 1)).collect()[0][0] or 0)
        assert r.surplus_rows - null_surplus == removed.get(name, 0)


def test_estimates_are_within_five_percent(spark):
    folder = data_dir("sf0.01")
    for r in cleaning.approx_duplicate_share(spark, folder).collect():
        t = TableFolder(spark, folder)(r.table_name).filter(key_not_null())
        exact = t.select(*KEY).distinct().count()
        assert abs(r.approx_keys - exact) <= 0.05 * exact
    rows = addresses.address_list_rows(spark, folder)
    exact = {r.gemeentenaam: r.n for r in rows.groupBy("gemeentenaam").agg(F.countDistinct(F.to_json(F.struct(
        "openbareruimtenaam", "huisnummer", "huisletter", "huisnummertoevoeging", "postcode", "woonplaatsnaam"),
        {"ignoreNullFields": "false"})).alias("n")).collect()}
    for r in addresses.approx_distinct_addresses(spark, folder).collect():
        assert abs(r.approx_addresses - exact[r.gemeentenaam]) <= 0.05 * exact[r.gemeentenaam]


def test_late_arrival_buckets_add_up(spark):
    rows = profiles.late_arrivals(spark, data_dir("sf0.001")).collect()
    assert all(r.rows == r.null_begin + r.on_time + r.late_1 + r.late_2_6 + r.later for r in rows)
