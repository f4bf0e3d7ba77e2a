"""The versioned store: small changes write little, and writers cannot overwrite each other."""

import glob
import os

import pytest

from adresreg.plans import cleaning
from adresreg.plans.common import open_store
from adresreg.session import new_run_dir
from adresreg.sources.store import Store
from tests.support import data_dir


def files_of(store, name):
    return {f: os.path.getmtime(f) for f in glob.glob(f"{store.root}/tables/{name}/*/*.parquet")}


def gids(table):
    return sorted(r.gid for r in table.select("gid").collect())


def test_changes_leave_stored_files_in_place(spark):
    store = Store(spark, new_run_dir(spark, "store"))
    store.publish("street", spark.range(5).selectExpr("id as gid", "'a' as name"))
    first = files_of(store, "street")
    store.append("street", spark.range(5, 8).selectExpr("'b' as name", "cast(id as int) as gid"), note="more")
    store.remove("street", spark.range(2).selectExpr("id as gid"), note="fewer")
    assert gids(store.table("street")) == [2, 3, 4, 5, 6, 7]
    assert first.items() <= files_of(store, "street").items()
    assert gids(store.table_before("street", "fewer")) == list(range(8))
    reopened = Store(spark, store.root)
    assert gids(reopened.table("street")) == [2, 3, 4, 5, 6, 7]


def test_removing_nothing_makes_no_version(spark):
    store = Store(spark, new_run_dir(spark, "store"), base=lambda name: spark.range(3).withColumnRenamed("id", "gid"))
    store.remove("street", spark.range(0).withColumnRenamed("id", "gid"))
    assert not store.has("street")
    store.append("street", spark.range(3, 4).withColumnRenamed("id", "gid"))
    assert gids(store.table("street")) == [0, 1, 2, 3]


def test_a_second_writer_of_a_version_fails(spark):
    root = new_run_dir(spark, "store")
    one, two = Store(spark, root), Store(spark, root)
    assert not one.has("street") and not two.has("street")
    one.publish("street", spark.range(1))
    with pytest.raises(FileExistsError):
        two.publish("street", spark.range(2))
    two.refresh()
    assert two.table("street").count() == 1


def test_cleaning_a_delivery_rewrites_no_table(spark):
    store = open_store(spark, data_dir("sf0.001"), None, "clean-files")
    archived = cleaning.clean_delivery(spark, data_dir("sf0.001"), 1003, store=store)
    assert archived.count() > 0
    assert not files_of(store, "nummeraanduiding")
    assert store.table("nummeraanduiding").join(archived.filter("table_name = 'nummeraanduiding'"), "gid",
                                                "left_semi").isEmpty()
