"""Queries about municipality codes through the years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adresreg.operators.current import current_house_numbers, current_links, current_streets
from adresreg.plans.common import read
from adresreg.spec import BEGIN, DEFAULT_AS_OF, END, INACTIVE, UNIT_NOT_EXISTING

HOME = "woonfunctie"


def municipality_succession(spark: SparkSession, data_dir: str, t1="2018-01-01 00:00:00", t2=DEFAULT_AS_OF) -> DataFrame:
    """Which codes hold the towns of every code of ``t1`` at ``t2``, and the
    share of its house numbers that each of them took over.

    House numbers are counted once for every set of towns that their street
    belongs to, nearly always a single one; these counts are then added up.
    """
    links = read(spark, data_dir, "gemeente_woonplaats")

    def codes(moment, name: str) -> DataFrame:
        return current_links(links, moment).select(F.col("woonplaatscode").alias("town"), F.col("gemeentecode").alias(name)).distinct()

    moved = codes(t1, "old_code").join(codes(t2, "new_code"), "town", "left")
    streets = current_streets(read(spark, data_dir, "openbareruimte"), t2).select(
        F.col("identificatie").alias("street"), F.col("gerelateerdewoonplaats").alias("town")).distinct()
    numbers = current_house_numbers(read(spark, data_dir, "nummeraanduiding"), t2).select(
        "identificatie", F.col("gerelateerdeopenbareruimte").alias("street")).distinct()
    sets = (numbers.join(streets, "street").groupBy("identificatie").agg(F.array_sort(F.collect_set("town")).alias("towns"))
            .groupBy("towns").agg(F.count("*").alias("n")))
    held = sets.select(F.explode("towns").alias("town"), "towns", "n")

    def counted(pairs: DataFrame, *keys: str) -> DataFrame:
        return pairs.join(held, "town").select(*keys, "towns", "n").distinct().groupBy(*keys).agg(F.sum("n").alias("house_numbers"))

    towns = moved.groupBy("old_code", "new_code").agg(F.count_distinct("town").alias("towns"))
    both = counted(moved, "old_code", "new_code").withColumnsRenamed({"old_code": "o", "new_code": "n"})
    whole = counted(moved, "old_code").withColumnRenamed("house_numbers", "whole")
    some = F.coalesce("house_numbers", F.lit(0))
    return (towns.join(both, (F.col("old_code") == F.col("o")) & F.col("new_code").eqNullSafe(F.col("n")), "left")
            .join(whole, "old_code", "left")
            .select("old_code", "new_code", "towns", some.alias("house_numbers"), (some / F.col("whole")).alias("share")))


def _month(moment: Column | str) -> Column:
    """A month's number; successive months have successive ones."""
    return F.year(moment) * 12 + F.month(moment) - 1


def housing_stock_by_month(spark: SparkSession, data_dir: str, first: str = "2016-01", last: str = "2026-01") -> DataFrame:
    """Existing units and homes of every municipality code at the start of
    every month from ``first`` to ``last``.

    A unit's versions cut its history into stretches with one winner, the
    valid version with the largest gid.  Only changes between stretches are
    counted, and a running sum over the months gives the stock.
    """
    low, high = (_month(F.lit(f"{m}-01").cast("date")) for m in (first, last))
    begin = F.greatest(_month(BEGIN) + (F.col(BEGIN) > F.date_trunc("month", BEGIN)).cast("int"), low)
    end = F.least(F.coalesce(_month(END), high), high)
    exists = ~F.col(INACTIVE) & ~F.col("verblijfsobjectstatus").isin(*UNIT_NOT_EXISTING)
    valid = F.col(BEGIN).isNotNull() & (F.col(END).isNull() | (F.col(BEGIN) <= F.col(END)))
    home = F.coalesce(F.array_contains("gebruiksdoel", HOME), F.lit(False))
    versions = (read(spark, data_dir, "verblijfsobject").filter(exists & valid)
                .select("identificatie", begin.alias("begin"), (end + 1).alias("end"), "gid", home.alias("home"))
                .filter("begin < end")
                # At most one row for every stretch of months, however often it was delivered.
                .groupBy("identificatie", "begin", "end").agg(F.max(F.struct("gid", "home")).alias("top")))
    history = versions.groupBy("identificatie").agg(F.collect_list(F.struct("begin", "end", "top")).alias("rows"))
    cuts = F.array_sort(F.array_distinct(F.concat("rows.begin", "rows.end")))
    winners = F.transform("cuts", lambda m: F.array_max(F.transform(
        F.filter("rows", lambda r: (r["begin"] <= m) & (m < r["end"])), lambda r: r["top"])))
    stretches = history.withColumn("cuts", cuts).withColumn("winners", winners).select(
        F.expr("cast(cast(identificatie as bigint) div 1000000000000 as int)").alias("gemeentecode"),
        F.posexplode("winners").alias("k", "winner"), "cuts", "winners")
    before = F.when(F.col("k") > 0, F.get("winners", F.col("k") - 1))

    def step(now, was):
        return (F.coalesce(now.cast("int"), F.lit(0)) - F.coalesce(was.cast("int"), F.lit(0))).cast("long")

    steps = (stretches.select("gemeentecode", F.get("cuts", F.col("k")).alias("m"),
                              step(F.col("winner").isNotNull(), before.isNotNull()).alias("units"),
                              step(F.col("winner")["home"], before["home"]).alias("homes"))
             .groupBy("gemeentecode", "m").agg(F.sum("units").alias("units"), F.sum("homes").alias("homes")))
    order = Window.partitionBy("gemeentecode").orderBy("m")  # a row for each month at most
    stock = steps.select("gemeentecode", F.sum("units").over(order).alias("units"), F.sum("homes").over(order).alias("homes"),
                         F.sequence("m", F.coalesce(F.lead("m").over(order), F.col("m") + 1) - 1).alias("months"))
    return (stock.filter("units > 0").withColumn("m", F.explode("months"))
            .select(F.make_date((F.col("m") / 12).cast("int"), F.col("m") % 12 + 1, F.lit(1)).alias("month"),
                    "gemeentecode", "units", "homes"))
