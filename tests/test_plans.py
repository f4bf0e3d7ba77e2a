"""Physical plans: no Cartesian products or nested-loop joins, pushed filters."""

import pytest

from adresreg.operators import addresses as A
from adresreg.operators import cleaning as C
from adresreg.operators import ledger as L
from adresreg.sources.tables import TableFolder
from tests.support import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def register(spark):
    return TableFolder(spark, data_dir("sf0.001"))


def no_product(text):
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_address_plans_have_no_product(register):
    no_product(plan_of(A.address_rows(register, "2026-01-01 00:00:00")))
    no_product(plan_of(A.geocode_rows(register, "2026-01-01 00:00:00")))


def test_cleaning_plans_push_the_mark_and_prune_columns(spark, register):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    removed = C.superseded_rows(C.up_to(register("nummeraanduiding"), 1003), 12345)
    text = plan_of(removed)
    no_product(text)
    assert "GreaterThan(gid,12345)" in text.replace(" ", "")
    replay = C.removal_deliveries(register("nummeraanduiding"), register("delivery_file"))
    text = plan_of(replay)
    no_product(text)
    assert "geovlak" not in text and "postcode" not in text


def test_ledger_plan_has_no_product(register):
    no_product(plan_of(L.status_changes(register("delivery_file"), register("ledger_event"))))
