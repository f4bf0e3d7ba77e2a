"""Queries about streets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adresreg.operators.current import current_streets
from adresreg.operators.street_names import closest_names, spelling
from adresreg.plans.addresses import resolve_hierarchy
from adresreg.plans.common import read
from adresreg.spec import DEFAULT_AS_OF


def match_street_names(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every name that a street ever had, short names included, with the
    current street of its town that is spelled most alike."""
    streets = read(spark, data_dir, "openbareruimte").withColumnRenamed("gerelateerdewoonplaats", "town")
    names = F.explode(F.array("openbareruimtenaam", "verkorteopenbareruimtenaam")).alias("street_name")
    asked = streets.select("town", names).filter("street_name is not null").distinct().withColumn("name", spelling(F.col("street_name")))
    known = current_streets(streets, as_of).select("town", spelling(F.col("openbareruimtenaam")).alias("name"),
                                                   F.col("openbareruimtenaam").alias("match_name"))
    found = closest_names(asked.select("town", "name").distinct(), known)
    return asked.join(found, ["town", "name"], "left").select("street_name", "town", "match_name", "distance")


def postcode_ranges(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The postcode table: house numbers on one side of a street that follow
    each other with the same postcode, as ranges.

    Numbers that are not in use, or without a valid postcode, don't break a
    range.  A number with several postcodes lies in a range of each.
    """
    numbers = read(spark, data_dir, "nummeraanduiding").select(
        F.col("gid").alias("number_gid"), "huisnummer", F.upper(F.replace("postcode", F.lit(" "), F.lit(""))).alias("postcode"))
    street = ["provincienaam", "gemeentenaam", "woonplaatsnaam", "openbareruimtenaam", "side"]
    # One row per number and postcode, so that a street's windows stay small.
    used = (resolve_hierarchy(spark, data_dir, as_of)
            .join(numbers.filter(F.col("postcode").rlike("^[0-9]{4}[A-Z]{2}\\z")), "number_gid")
            .withColumn("side", F.when(F.col("huisnummer") % 2 == 0, "even").otherwise("odd"))
            .select(*street, "huisnummer", "postcode").distinct())
    # Along a range, the place among all numbers and among the postcode's own grow alike.
    among_all = F.dense_rank().over(Window.partitionBy(*street).orderBy("huisnummer"))
    among_own = F.row_number().over(Window.partitionBy(*street, "postcode").orderBy("huisnummer"))
    return (used.withColumn("run", among_all - among_own).groupBy(*street, "postcode", "run")
            .agg(F.min("huisnummer").alias("from_number"), F.max("huisnummer").alias("to_number"), F.count("*").alias("numbers"))
            .drop("run"))
