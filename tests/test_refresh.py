"""Derived tables refreshed one at a time."""

import pytest

from adresreg.plans import refresh
from adresreg.plans.common import open_store
from tests.support import data_dir


def test_named_tables_are_refreshed_alone(spark):
    folder = data_dir("sf0.001")
    st = open_store(spark, folder, None, "named")
    names = ["geo_provincie", "gemeente", "provincie", "geo_postcode6"]
    first = {r.mview_name: r for r in refresh.refresh_named_tables(spark, folder, names, store=st).collect()}
    assert {n: r.refresh_no for n, r in first.items() if r.refresh_no} == dict(zip(names, range(1, 5)))
    assert first["geo_provincie"].row_count == first["geo_postcode6"].row_count == 0  # built before their parents
    assert first["gemeente"].row_count > first["provincie"].row_count > 0
    before = {n: st.latest(n) for n, _ in refresh.DERIVED}
    again = {r.mview_name: r for r in refresh.refresh_named_tables(spark, folder, ["geo_provincie"], store=st).collect()}
    assert again["geo_provincie"].refresh_no == 5 and again["geo_provincie"].row_count == first["provincie"].row_count
    assert {r.refresh_no for r in st.table("geo_provincie").collect()} == {5}
    assert [n for n, v in before.items() if st.latest(n) != v] == ["geo_provincie"]
    audit = st.read_log("mview_track", refresh.TRACK_SCHEMA).collect()
    assert sorted((r.refresh_no, r.mview_name, r.operation) for r in audit) == [
        (k + 1, n, "U") for k, n in enumerate([*names, "geo_provincie"])]
    with pytest.raises(ValueError):
        refresh.refresh_named_tables(spark, folder, ["gemeenten"], store=st)
    assert st.read_log("mview_track", refresh.TRACK_SCHEMA).count() == 5
