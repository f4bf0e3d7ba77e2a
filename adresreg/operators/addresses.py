"""Address resolution: house numbers up to province, objects to addresses.

The dimension sides (towns, links, municipalities) are small next to the
house numbers and objects and are broadcast after a size check.  Main and
secondary addresses are unioned first so that the resolution joins run
once, not once per object kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adresreg.functions.text import address_label, positional_tokens
from adresreg.operators.current import (WIDTHS, current_house_numbers, current_links, current_objects,
                                        current_streets, current_towns, cut)


def resolve_hierarchy(numbers: DataFrame, streets: DataFrame, towns: DataFrame, links: DataFrame,
                      municipalities: DataFrame) -> DataFrame:
    """Inner joins from house number to street, town, link and municipality.

    Inputs are already restricted to current rows.  A broken chain drops the
    number; repeated matches multiply rows.
    """
    s = streets.select(F.col("gid").alias("street_gid"), F.col("identificatie").alias("_street_id"),
                       "openbareruimtenaam", F.col("gerelateerdewoonplaats").alias("_street_town"))
    t = (towns.select(F.col("gid").alias("town_gid"), F.col("identificatie").alias("_town_id"),
                           "woonplaatsnaam"))
    lk = (links.select(F.col("gid").alias("link_gid"), F.col("woonplaatscode").alias("_link_town"),
                            "gemeentecode"))
    m = municipalities.select("gemeentecode", "gemeentenaam", "provinciecode", "provincienaam")
    # Streets and the dimension chain are joined first: the chain is small,
    # so the large house-number side meets one pre-resolved street table.
    chain = (s.join(t, F.col("_street_town") == F.col("_town_id"))
                  .join(lk, F.col("_town_id") == F.col("_link_town"))
                  .join(m, "gemeentecode"))
    n = numbers.select(F.col("gid").alias("number_gid"), F.col("identificatie").alias("nummeraanduiding"),
                       F.col("gerelateerdeopenbareruimte").alias("_number_street"), *[
                           c for c in numbers.columns if c not in ("gid", "identificatie")])
    return n.join(chain, F.col("_number_street") == F.col("_street_id"))


HIERARCHY_COLUMNS = ("number_gid", "nummeraanduiding", "street_gid", "openbareruimtenaam", "town_gid",
                     "woonplaatsnaam", "link_gid", "gemeentecode", "gemeentenaam", "provinciecode",
                     "provincienaam")


def own_town_chain(towns: DataFrame, links: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Existing current towns with their (optional) link and municipality:
    the chain a house number's own town resolves through."""
    t = towns.select(F.col("identificatie").alias("_own_id"), F.col("woonplaatsnaam").alias("own_town"))
    lk = links.select(F.col("woonplaatscode").alias("_own_link_town"), F.col("gemeentecode").alias("_own_code"))
    m = municipalities.select(F.col("gemeentecode").alias("_own_code"), F.col("gemeentenaam").alias("own_muni"),
                              F.col("provincienaam").alias("own_prov"))
    return (t.join(lk, F.col("_own_id") == F.col("_own_link_town"), "left")
            .join(m, "_own_code", "left")
            .select("_own_id", "own_town", "own_muni", "own_prov"))


def override_locality(resolved: DataFrame, own_chain: DataFrame) -> DataFrame:
    """A number's own town overrides the street's town, per name column:
    each of town, municipality and province takes the own chain's value
    when it is not NULL."""
    joined = resolved.join(own_chain, F.col("gerelateerdewoonplaats") == F.col("_own_id"), "left")
    return (joined
            .withColumn("overridden", F.col("_own_id").isNotNull())
            .withColumn("woonplaatsnaam", F.coalesce("own_town", "woonplaatsnaam"))
            .withColumn("gemeentenaam", F.coalesce("own_muni", "gemeentenaam"))
            .withColumn("provincienaam", F.coalesce("own_prov", "provincienaam"))
            .drop("_own_id", "own_town", "own_muni", "own_prov"))


def main_addresses(objects: DataFrame, numbers: DataFrame) -> DataFrame:
    """Objects joined to the house number that is their main address."""
    n = numbers.select(F.col("gid").alias("number_gid"), F.col("identificatie").alias("nummeraanduiding"))
    o = objects.select("object_type", F.col("gid").alias("object_gid"),
                       F.col("identificatie").alias("adresseerbaarobject"), "hoofdadres", "x", "y", "z")
    return (o.join(n, F.col("hoofdadres") == F.col("nummeraanduiding"))
            .select("object_type", "object_gid", "adresseerbaarobject", "number_gid", "nummeraanduiding",
                    "x", "y", "z", F.lit(False).alias("nevenadres")))


def secondary_addresses(links: DataFrame, objects: DataFrame, numbers: DataFrame,
                        check_type: bool = True) -> DataFrame:
    """Current secondary-address links joined to object and house number.
    With ``check_type`` a berth needs a 'Ligplaats' number and a pitch a
    'Standplaats' one; units are never checked."""
    lk = links.select(F.col("gid").alias("link_gid"), F.col("identificatie").alias("_link_obj"),
                      F.col("nevenadres").alias("_link_number"))
    o = objects.select("object_type", F.col("gid").alias("object_gid"),
                       F.col("identificatie").alias("adresseerbaarobject"), "x", "y", "z")
    n = numbers.select(F.col("gid").alias("number_gid"), F.col("identificatie").alias("nummeraanduiding"),
                       "typeadresseerbaarobject")
    out = (lk.join(o, F.col("_link_obj") == F.col("adresseerbaarobject"))
           .join(n, F.col("_link_number") == F.col("nummeraanduiding")))
    if check_type:
        ok = ((F.col("object_type") == "VBO")
              | ((F.col("object_type") == "LIG") & (F.col("typeadresseerbaarobject") == "Ligplaats"))
              | ((F.col("object_type") == "STA") & (F.col("typeadresseerbaarobject") == "Standplaats")))
        out = out.filter(F.coalesce(ok, F.lit(False)))
    return out.select("object_type", "link_gid", "object_gid", "adresseerbaarobject", "number_gid",
                      "nummeraanduiding", "x", "y", "z", F.lit(True).alias("nevenadres"),
                      "typeadresseerbaarobject")


def address_places(register, as_of) -> DataFrame:
    """Main and type-checked secondary addresses at ``as_of``, resolved with
    the own-town override; names in full, not yet in the list's form."""
    numbers = current_house_numbers(register("nummeraanduiding"), as_of)
    objects = current_objects(register("verblijfsobject"), register("ligplaats"), register("standplaats"), as_of)
    links = register("adresseerbaarobjectnevenadres").filter(_current(as_of))
    addr = (main_addresses(objects, numbers).select("object_type", "adresseerbaarobject", "number_gid",
                                                    "nummeraanduiding", "nevenadres", "x", "y", "z")
            .unionByName(secondary_addresses(links, objects, numbers, True)
                         .select("object_type", "adresseerbaarobject", "number_gid", "nummeraanduiding",
                                 "nevenadres", "x", "y", "z")))
    towns = current_towns(register("woonplaats"), as_of, existing_only=True)
    tlinks = current_links(register("gemeente_woonplaats"), as_of)
    munis = register("gemeente_provincie")
    resolved = resolve_hierarchy(numbers, current_streets(register("openbareruimte"), as_of), towns, tlinks, munis)
    resolved = override_locality(resolved, own_town_chain(towns, tlinks, munis))
    numbered = resolved.select("number_gid", "openbareruimtenaam", "huisnummer", "huisletter",
                               "huisnummertoevoeging", "postcode", "woonplaatsnaam", "gemeentenaam",
                               "provincienaam")
    return addr.join(numbered, "number_gid").drop("number_gid")


ADDRESS_WIDTHS = {"openbareruimtenaam": WIDTHS["name"], "huisletter": WIDTHS["letter"],
                  "huisnummertoevoeging": WIDTHS["suffix"], "postcode": WIDTHS["postcode"],
                  "woonplaatsnaam": WIDTHS["name"], "gemeentenaam": WIDTHS["name"], "provincienaam": WIDTHS["province"]}
ADDRESS_ORDER = ("openbareruimtenaam", "huisnummer", "huisletter", "huisnummertoevoeging", "postcode",
                 "woonplaatsnaam", "gemeentenaam", "adresseerbaarobject", "nummeraanduiding", "nevenadres",
                 "x", "y", "z")


def _published(column: str) -> Column:
    return cut(column, ADDRESS_WIDTHS[column]) if column in ADDRESS_WIDTHS else F.col(column)


def address_order() -> list[Column]:
    """``ADDRESS_ORDER`` for rows of ``address_places``."""
    return [_published(c) for c in ADDRESS_ORDER]


def labelled(places: DataFrame) -> DataFrame:
    """Rows of ``address_places`` as the address list has them: cut to the
    published widths, with search label and tokens.  Columns in front stay."""
    label = address_label(F.col("openbareruimtenaam"), F.col("huisnummer"), F.col("huisletter"),
                          F.col("huisnummertoevoeging"), F.col("woonplaatsnaam"))
    return places.select(
        *[c for c in ("refresh_no", "gid") if c in places.columns],
        *[_published(c).alias(c) for c in ("openbareruimtenaam", "huisnummer", "huisletter", "huisnummertoevoeging",
                                           "postcode", "woonplaatsnaam", "gemeentenaam", "provincienaam")],
        F.col("object_type").alias("typeadresseerbaarobject"),
        "adresseerbaarobject", "nummeraanduiding", "nevenadres", "x", "y", "z",
        label.alias("label"),
        positional_tokens(label).alias("tokens"),
    )


def address_rows(register, as_of) -> DataFrame:
    """The unnumbered rows of the address list at ``as_of``."""
    return labelled(address_places(register, as_of))


def geocode_rows(register, as_of) -> DataFrame:
    """The unnumbered rows of the geocoding table: numbers with a postcode,
    main and unchecked secondary addresses, towns current whatever their
    status, no own-town override."""
    numbers = current_house_numbers(register("nummeraanduiding"), as_of).filter(F.col("postcode").isNotNull())
    objects = current_objects(register("verblijfsobject"), register("ligplaats"), register("standplaats"), as_of)
    links = register("adresseerbaarobjectnevenadres").filter(_current(as_of))
    addr = (main_addresses(objects, numbers).select("number_gid", "x", "y", "z")
            .unionByName(secondary_addresses(links, objects, numbers, False).select("number_gid", "x", "y", "z")))
    towns = current_towns(register("woonplaats"), as_of)
    resolved = resolve_hierarchy(numbers, current_streets(register("openbareruimte"), as_of), towns,
                                 current_links(register("gemeente_woonplaats"), as_of),
                                 register("gemeente_provincie"))
    rows = addr.join(resolved.select("number_gid", "openbareruimtenaam", "huisnummer", "huisletter",
                                     "huisnummertoevoeging", "postcode", "woonplaatsnaam", "gemeentenaam",
                                     "provincienaam"), "number_gid")
    return rows.select(
        cut("openbareruimtenaam", WIDTHS["name"]).alias("straatnaam"),
        "huisnummer",
        cut("huisletter", WIDTHS["letter"]).alias("huisletter"),
        cut("huisnummertoevoeging", WIDTHS["suffix"]).alias("toevoeging"),
        cut("postcode", WIDTHS["postcode"]).alias("postcode"),
        cut("woonplaatsnaam", WIDTHS["name"]).alias("woonplaats"),
        cut("gemeentenaam", WIDTHS["name"]).alias("gemeente"),
        cut("provincienaam", WIDTHS["province"]).alias("provincie"),
        "x", "y", "z",
    )


GEOCODE_ORDER = ("straatnaam", "huisnummer", "huisletter", "toevoeging", "postcode", "woonplaats", "gemeente",
                 "provincie", "x", "y", "z")


def _current(as_of):
    from adresreg.functions.temporal import is_current

    return is_current(as_of)
