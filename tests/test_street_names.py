"""The closest street name, against a comparison with every name of the town."""

import random

from adresreg.operators.street_names import closest_names
from adresreg.plans.streets import match_street_names
from adresreg.sources.tables import TableFolder
from tests.support import data_dir


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def closest(name, known):
    return min(((distance(name, k), stored) for k, stored in known), default=None)


def test_invented_names_match_a_comparison_with_all(spark):
    draw = random.Random(4)
    stems = ["kerk", "dorps", "molen", "é漢", "a", "noorder", "aaaa"]
    ends = ["straat", "weg", "", "laan", "plein aan zee"]
    known = {(town, draw.choice(stems) + draw.choice(stems) + draw.choice(ends)) for town in (1, 2) for _ in range(30)} | {(3, "")}
    wanted = {(town, "".join(c for c in name + draw.choice(["", "x", "en"]) if draw.random() > 0.1)) for town, name in known
              for _ in range(3)} | {(1, "zzzzzz"), (1, ""), (3, "q"), (4, "kerkweg")} | known
    found = closest_names(spark.createDataFrame(sorted(wanted), "town int, name string"),
                          spark.createDataFrame([(t, n, n.title()) for t, n in sorted(known)], "town int, name string, match_name string"))
    expected = {(t, n): closest(n, [(k, k.title()) for u, k in known if u == t]) for t, n in wanted if t != 4}
    assert {(r.town, r.name): (r.distance, r.match_name) for r in found.collect()} == expected


def test_street_names_of_the_register(spark):
    for sf in ("sf0.001", "odd"):
        streets = TableFolder(spark, data_dir(sf))("openbareruimte")
        now = "begindatumtijdvakgeldigheid <= '2026-01-01' and coalesce(einddatumtijdvakgeldigheid, '2026-01-01') >= '2026-01-01'"
        known, asked = {}, set()
        for r in streets.filter(f"{now} and not aanduidingrecordinactief and openbareruimtestatus = 'Naamgeving uitgegeven'").collect():
            known.setdefault(r.gerelateerdewoonplaats, set()).add((r.openbareruimtenaam.lower().strip(" "), r.openbareruimtenaam))
        for r in streets.collect():
            asked |= {(n, r.gerelateerdewoonplaats) for n in (r.openbareruimtenaam, r.verkorteopenbareruimtenaam) if n is not None}
        expected = {(n, t): closest(n.lower().strip(" "), known.get(t, ())) or (None, None) for n, t in asked}
        found = match_street_names(spark, data_dir(sf)).collect()
        assert len(found) == len(expected)
        assert {(r.street_name, r.town): (r.distance, r.match_name) for r in found} == expected
