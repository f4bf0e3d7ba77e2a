"""Sets of gids and keys, and the plans that use them."""

from pyspark.sql import functions as F

from adresreg.operators.gid_sets import gid_set, key_number, rows_in, rows_not_in, rows_with_keys
from adresreg.plans.addresses import address_list
from adresreg.plans.common import open_store
from adresreg.session import new_run_dir
from adresreg.sources.store import Store
from tests.support import data_dir


def gids(rows):
    return sorted((r.gid for r in rows.select("gid").collect()), key=lambda g: (g is None, g))


def test_sets_split_a_table_like_joins(spark):
    wanted = [None, -40_000, -1, 0, 1, 32_768, 32_769, 2**40]
    rows = spark.createDataFrame([(g, "x") for g in [*wanted, 2, 7, 7]], "gid long, name string")
    members = gid_set(spark.createDataFrame([(g,) for g in [*wanted, 5, 5]], "gid long"))
    assert gids(rows_in(rows, members)) == wanted[1:]
    assert gids(rows_not_in(rows, members)) == [2, 7, 7, None]


def test_no_row_with_a_wanted_key_is_missing(spark):
    rows = spark.range(2000).selectExpr("id as gid", "id % 100 as a", "if(id % 3 = 0, null, 'k') as b")
    wanted = rows.filter("a < 5")
    members = gid_set(wanted.select(key_number(["a", "b"]).alias("gid")))
    found = gids(rows_with_keys(rows, members, ["a", "b"]))
    assert set(gids(wanted)) <= set(found) and len(found) < 400


def test_a_cleaned_table_is_read_without_moving_its_rows(spark):
    store = Store(spark, new_run_dir(spark, "store"))
    store.publish("street", spark.range(400_000).select(F.col("id").alias("gid"), F.lit("a").alias("name")))
    store.remove("street", spark.range(0, 400_000, 8).withColumnRenamed("id", "gid"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "60k")
    try:
        table = store.table("street")
        assert "SortMergeJoin" not in table._jdf.queryExecution().executedPlan().toString()
        assert table.count() == 350_000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_search_tokens_are_added_after_sorting(spark):
    store = open_store(spark, data_dir("sf0.001"), None, "adres")
    listed = address_list(spark, store.base.folder, store=store)
    assert {"label", "tokens"} <= set(listed.columns)
    assert not {"label", "tokens"} & set(store.table("_ordered_adres").columns)
