"""Changes of published tables, delivery by delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adresreg.functions.temporal import instant, is_current
from adresreg.functions.text import address_label
from adresreg.operators.current import WIDTHS, current_links, cut
from adresreg.operators.delivery_history import (OPEN, changes, first_delivery_from, gaps, join_standing, lifetimes,
                                                 merged)
from adresreg.sources.tables import TableFolder
from adresreg.spec import (BEGIN, DEFAULT_AS_OF, INACTIVE, KEY, LINK_TABLE, NUMBER_WITHDRAWN, PLACE_DESIGNATED,
                           PROCESSED_STATUSES, STREET_ISSUED, TOWN_DESIGNATED, UNIT_NOT_EXISTING)


def address_change_feed(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The addresses that every processed delivery adds to and removes from the
    address list of ``as_of``; a changed label or postcode does both.

    Every register row gets the deliveries in which it stands.  The list's joins
    then run once, over all deliveries together.
    """
    register = TableFolder(spark, data_dir)
    deliveries = [r.file_id for r in register("delivery_file")  # one a month
                  .filter(F.col("file_status").isin(*PROCESSED_STATUSES)).select("file_id").distinct().collect()]

    def standing(name: str, counts: Column, **columns: str) -> DataFrame:
        """Current rows of a cleaned table for which ``counts`` holds, renamed."""
        rows = register(name).filter(~F.col(INACTIVE) & (F.col(BEGIN) <= instant(as_of))).select(
            "gid", "file_id", *KEY, (is_current(as_of) & counts).alias("counts"),
            *(F.col(source).alias(c) for c, source in columns.items()))
        return merged(lifetimes(rows, ["counts", *columns], deliveries).filter("counts").drop("counts"))

    numbers = standing("nummeraanduiding", F.col("nummeraanduidingstatus") != NUMBER_WITHDRAWN,
                       nummeraanduiding="identificatie", street="gerelateerdeopenbareruimte", own="gerelateerdewoonplaats",
                       number="huisnummer", letter="huisletter", suffix="huisnummertoevoeging", postcode="postcode",
                       number_type="typeadresseerbaarobject")
    streets = standing("openbareruimte", F.col("openbareruimtestatus") == STREET_ISSUED,
                       street="identificatie", street_name="openbareruimtenaam", town="gerelateerdewoonplaats")
    towns = standing("woonplaats", F.col("woonplaatsstatus") == TOWN_DESIGNATED, town="identificatie", town_name="woonplaatsnaam")
    linked = current_links(register("gemeente_woonplaats"), as_of).join(register("gemeente_provincie"), "gemeentecode", "left_semi")
    own = towns.toDF("own", "own_name", "since", "until")
    own = own.unionByName(gaps(own, "own"), allowMissingColumns=True)

    resolved = join_standing(join_standing(numbers, streets, "street"),
                             towns.join(linked, F.col("town") == F.col("woonplaatscode"), "left_semi"), "town")
    resolved = join_standing(resolved, own, "own", "left").select(
        "nummeraanduiding", "number_type", cut("postcode", WIDTHS["postcode"]).alias("postcode"),
        address_label(F.col("street_name"), F.col("number"), F.col("letter"), F.col("suffix"),
                      F.coalesce("own_name", "town_name")).alias("label"), "since", "until")

    # Secondary addresses of berths and pitches need a number of their own type.
    kinds = (("verblijfsobject", ~F.col("verblijfsobjectstatus").isin(*UNIT_NOT_EXISTING), None),
             ("ligplaats", F.col("ligplaatsstatus") == PLACE_DESIGNATED, "Ligplaats"),
             ("standplaats", F.col("standplaatsstatus") == PLACE_DESIGNATED, "Standplaats"))
    objects = None
    for name, exists, kind in kinds:
        some = standing(name, exists, adresseerbaarobject="identificatie", hoofdadres="hoofdadres").withColumn(
            "needed_type", F.lit(kind).cast("string"))
        objects = some if objects is None else objects.unionByName(some)
    main = objects.withColumnRenamed("hoofdadres", "nummeraanduiding").withColumns(
        {"nevenadres": F.lit(False), "needed_type": F.lit(None).cast("string")})
    links = register(LINK_TABLE).filter(is_current(as_of)).select(
        F.col("identificatie").alias("adresseerbaarobject"), F.col("nevenadres").alias("nummeraanduiding"),
        first_delivery_from(F.col("file_id"), deliveries).alias("since"), F.lit(OPEN).alias("until"))
    secondary = join_standing(merged(links), merged(objects.drop("hoofdadres")), "adresseerbaarobject").withColumn("nevenadres", F.lit(True))

    listed = join_standing(main.unionByName(secondary), resolved, "nummeraanduiding").filter(
        F.col("needed_type").isNull() | (F.col("needed_type") == F.col("number_type")))
    return changes(listed.select("adresseerbaarobject", "nummeraanduiding", "nevenadres", "label", "postcode", "since", "until"))
