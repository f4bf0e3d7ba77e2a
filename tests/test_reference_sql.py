"""Each query that has reference SQL beside its code matches it."""

import importlib

import pytest

from adresreg.plans.reference_sql import reference_sql
from tests.support import assert_same, data_dir, duckdb_rows

MODULES = ["addresses", "cleaning", "gazetteer", "ledger", "lookups", "municipalities", "profiles", "streets"]


def query_function(name):
    for module in MODULES:
        mod = importlib.import_module(f"adresreg.plans.{module}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(reference_sql()))
@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_query_matches_reference_sql(spark, name, sf):
    folder = data_dir(sf)
    expected = duckdb_rows(folder, reference_sql()[name])
    assert_same(query_function(name)(spark, folder), expected)
