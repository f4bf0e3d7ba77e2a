"""Records current at an instant, and the published text widths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adresreg.functions.geometry import polygon_stats
from adresreg.functions.temporal import in_validity, is_current
from adresreg.spec import (NUMBER_WITHDRAWN, PLACE_DESIGNATED, STREET_ISSUED, TOWN_DESIGNATED,
                           UNIT_NOT_EXISTING)

HOUSE_NUMBER_COLUMNS = (
    "gid", "identificatie", "aanduidingrecordinactief", "aanduidingrecordcorrectie", "officieel",
    "inonderzoek", "documentnummer", "documentdatum", "huisnummer", "huisletter", "huisnummertoevoeging",
    "postcode", "nummeraanduidingstatus", "typeadresseerbaarobject", "gerelateerdeopenbareruimte",
    "gerelateerdewoonplaats", "begindatumtijdvakgeldigheid", "einddatumtijdvakgeldigheid",
)

# Published widths of the address tables' text columns.
WIDTHS = {"name": 80, "province": 16, "postcode": 6, "suffix": 4, "letter": 1}


def cut(col: Column | str, width: int) -> Column:
    """The first ``width`` characters (code points); NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c, 1, width)


def valid_as_of(df: DataFrame, as_of) -> DataFrame:
    """Active rows whose closed validity interval holds ``as_of``."""
    return df.filter(is_current(as_of))


def current_house_numbers(numbers: DataFrame, as_of) -> DataFrame:
    """Current house numbers that are not withdrawn (a NULL status drops),
    with the eighteen columns the address tables read."""
    return (numbers.filter(is_current(as_of) & (F.col("nummeraanduidingstatus") != F.lit(NUMBER_WITHDRAWN)))
            .select(*HOUSE_NUMBER_COLUMNS))


def current_streets(streets: DataFrame, as_of) -> DataFrame:
    return streets.filter(is_current(as_of) & (F.col("openbareruimtestatus") == F.lit(STREET_ISSUED)))


def current_towns(towns: DataFrame, as_of, existing_only: bool = False) -> DataFrame:
    cond = is_current(as_of)
    if existing_only:
        cond = cond & (F.col("woonplaatsstatus") == F.lit(TOWN_DESIGNATED))
    return towns.filter(cond)


def current_links(links: DataFrame, as_of) -> DataFrame:
    """Town-to-municipality links valid at ``as_of`` (their status is ignored)."""
    return links.filter(in_validity(as_of))


def town_overview(towns: DataFrame, as_of) -> DataFrame:
    """Current towns with whether they exist and have a geometry."""
    return current_towns(towns, as_of).select(
        "gid", "identificatie", "woonplaatsnaam", "woonplaatsstatus",
        F.coalesce(F.col("woonplaatsstatus") == F.lit(TOWN_DESIGNATED), F.lit(False)).alias("existing"),
        F.col("geovlak").isNotNull().alias("has_geometry"),
        F.coalesce(F.size("geovlak"), F.lit(0)).cast("int").alias("polygon_count"),
    )


def current_objects(units: DataFrame, berths: DataFrame, pitches: DataFrame, as_of) -> DataFrame:
    """Current existing units, berths and pitches with main address and a
    point: a unit's stored point, or the area centroid of a berth's or
    pitch's polygon with z = 0."""
    u = units.filter(is_current(as_of) & ~F.col("verblijfsobjectstatus").isin(*UNIT_NOT_EXISTING)).select(
        F.lit("VBO").alias("object_type"), "gid", "identificatie", "hoofdadres",
        F.col("geopunt.x").alias("x"), F.col("geopunt.y").alias("y"), F.col("geopunt.z").alias("z"))

    def placed(df: DataFrame, status: str, tag: str) -> DataFrame:
        c = polygon_stats(F.col("geovlak"))
        return (df.filter(is_current(as_of) & (F.col(status) == F.lit(PLACE_DESIGNATED)))
                .withColumn("_c", c)
                .select(F.lit(tag).alias("object_type"), "gid", "identificatie", "hoofdadres",
                        F.col("_c.cx").alias("x"), F.col("_c.cy").alias("y"), F.lit(0.0).alias("z")))

    return u.unionByName(placed(berths, "ligplaatsstatus", "LIG")).unionByName(
        placed(pitches, "standplaatsstatus", "STA"))


def conform_address(numbers: DataFrame) -> DataFrame:
    """Cut letter, suffix and postcode to the published widths; nothing is
    trimmed or case-changed."""
    return numbers.select(
        "gid", "identificatie", "huisnummer",
        cut("huisletter", WIDTHS["letter"]).alias("huisletter"),
        cut("huisnummertoevoeging", WIDTHS["suffix"]).alias("huisnummertoevoeging"),
        cut("postcode", WIDTHS["postcode"]).alias("postcode"),
    )
