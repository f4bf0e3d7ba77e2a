"""Municipalities and provinces cover the area of their towns."""

import pytest
from pyspark.sql import functions as F

from adresreg.functions.geometry import polygon_stats
from adresreg.operators import current as CUR
from adresreg.plans import gazetteer
from adresreg.plans.common import open_store
from adresreg.spec import DEFAULT_AS_OF
from tests.support import data_dir


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_areas_are_those_of_the_distinct_towns(spark, sf):
    folder = data_dir(sf)
    store = open_store(spark, folder, None, "areas")
    towns = CUR.current_towns(store.table("woonplaats"), DEFAULT_AS_OF, existing_only=True).filter("geovlak is not null")
    links = CUR.current_links(store.table("gemeente_woonplaats"), DEFAULT_AS_OF).select(
        F.col("woonplaatscode").alias("identificatie"), "gemeentecode")
    named = (towns.select("identificatie", F.round(polygon_stats(F.col("geovlak"))["area"], 3).alias("area"))
             .join(links, "identificatie").join(store.table("gemeente_provincie"), "gemeentecode"))
    for build, code in ((gazetteer.municipality_boundaries, "gemeentecode"), (gazetteer.province_boundaries, "provinciecode")):
        keys = [code, code.replace("code", "naam")]
        want = {tuple(r[:2]): r.area for r in named.select(*keys, "identificatie", "area").distinct()
                .groupBy(*keys).agg(F.sum("area").alias("area")).collect()}
        areas = {tuple(r[:2]): r.area for r in build(spark, folder, store=store).select(*keys, "area").collect()}
        assert areas.keys() == want.keys()
        assert areas == pytest.approx(want, rel=1e-6)
