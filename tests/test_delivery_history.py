"""Changes of the address list add up to the list itself."""

from collections import Counter

import pytest

from adresreg.operators import addresses as A
from adresreg.operators import cleaning as C
from adresreg.operators import delivery_history as H
from adresreg.plans.feeds import address_change_feed
from adresreg.sources.tables import TableFolder
from adresreg.spec import DEFAULT_AS_OF, KEYED_TABLES, LINK_TABLE
from tests.support import data_dir

COLUMNS = ("adresseerbaarobject", "nummeraanduiding", "nevenadres", "label", "postcode")


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_changes_add_up_to_the_address_list(spark, sf):
    register = TableFolder(spark, data_dir(sf))
    feed = address_change_feed(spark, data_dir(sf)).collect()
    assert max(Counter((r.file_id, r.change, *(r[c] for c in COLUMNS)) for r in feed).values()) == 1
    for last in (1001, 1020, 1060):
        def table(name):
            if name in KEYED_TABLES:
                return C.kept_after(register(name), last)
            return register(name).filter(f"file_id <= {last}") if name == LINK_TABLE else register(name)

        listed = {tuple(r) for r in A.address_rows(table, DEFAULT_AS_OF).select(*COLUMNS).distinct().collect()}
        held = set()
        for r in sorted((r for r in feed if r.file_id <= last), key=lambda r: (r.file_id, r.change == "added")):
            row = tuple(r[c] for c in COLUMNS)
            assert (row in held) == (r.change == "removed")
            held ^= {row}
        assert held == listed


def test_intervals(spark):
    rows = spark.createDataFrame([("a", 1, 3), ("a", 3, 5), ("a", 7, 9), ("a", 8, H.OPEN), ("b", 2, 4), (None, 1, 2), (None, 1, 2)],
                                 "x string, since int, until int")
    assert sorted(map(tuple, H.merged(rows).collect()), key=repr) == [
        ("a", 1, 5), ("a", 7, H.OPEN), ("b", 2, 4), (None, 1, 2)]
    assert sorted(map(tuple, H.gaps(rows.filter("x is not null"), "x").collect())) == [
        ("a", 0, 1), ("a", 5, 7), ("b", 0, 2), ("b", 4, H.OPEN)]
