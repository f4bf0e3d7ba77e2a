"""The register through its deliveries: which rows a delivery brings and ends.

A cleaned table holds a row from the delivery that brings it until a later one
brings its record again.  ``lifetimes`` gives every row this interval, and joins
keep the deliveries in which both sides stand.  Changes of a derived table then
follow from one pass over the register, whatever the number of deliveries.

Intervals are half open: a row stands after the deliveries ``since`` <= F <
``until``, and ``OPEN`` ends an interval that never ends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adresreg.operators.cleaning import key_not_null
from adresreg.spec import KEY

OPEN = 2**31 - 1


def first_delivery_from(file_id: Column, deliveries: Sequence[int]) -> Column:
    """The first of ``deliveries`` (ids of the ledger) not before ``file_id``; OPEN if none."""
    known = F.array(*map(F.lit, sorted(deliveries))).cast("array<int>")
    return F.coalesce(F.array_min(F.filter(known, lambda d: d >= file_id)), F.lit(OPEN))


def lifetimes(rows: DataFrame, columns: Sequence[str], deliveries: Sequence[int]) -> DataFrame:
    """``columns`` of every row that some of ``deliveries`` leaves in the
    cleaned table, with since and until.

    Rows are first reduced to the largest gid of every record and delivery, so a
    record that comes again and again has one row for each delivery at most.
    Rows without a complete record key are never superseded.
    """
    unkeyed = F.when(~key_not_null(), F.col("gid")).alias("unkeyed")
    last = (rows.groupBy(*KEY, unkeyed, "file_id")
            .agg(F.max(F.struct("gid", *(F.col(c).alias(f"c{n}") for n, c in enumerate(columns)))).alias("row")))
    following = F.lead("file_id").over(Window.partitionBy(*KEY, "unkeyed").orderBy("file_id"))
    until = F.coalesce(first_delivery_from(F.col("next"), deliveries), F.lit(OPEN))
    return (last.withColumn("next", following)
            .select(*(F.col(f"row.c{n}").alias(c) for n, c in enumerate(columns)),
                    first_delivery_from(F.col("file_id"), deliveries).alias("since"),
                    F.when(F.col("next").isNull(), OPEN).otherwise(until).alias("until"))
            .filter("since < until"))


def merged(rows: DataFrame) -> DataFrame:
    """Equal rows with overlapping or touching intervals become one."""
    values = [c for c in rows.columns if c not in ("since", "until")]
    order = Window.partitionBy(*values).orderBy("since", "until")
    reached = F.max("until").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(reached >= F.col("since"), 0).otherwise(1)
    return (rows.withColumn("starts", starts).withColumn("part", F.sum("starts").over(order))
            .groupBy(*values, "part").agg(F.min("since").alias("since"), F.max("until").alias("until")).drop("part"))


def gaps(rows: DataFrame, key: str) -> DataFrame:
    """(key, since, until): when no row of a key that occurs in ``rows`` stands."""
    whole = merged(rows.select(key, "since", "until"))
    order = Window.partitionBy(key).orderBy("since")
    before = whole.select(key, F.coalesce(F.lag("until").over(order), F.lit(0)).alias("since"), F.col("since").alias("until"))
    after = whole.groupBy(key).agg(F.max("until").alias("since")).withColumn("until", F.lit(OPEN))
    return before.union(after).filter("since < until")


def join_standing(left: DataFrame, right: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Join on column ``on`` where both sides' intervals overlap, and keep the overlap."""
    other = right.withColumnsRenamed({on: "_on", "since": "_since", "until": "_until"})
    met = left.join(other, (F.col(on) == F.col("_on")) & (F.col("since") < F.col("_until")) & (F.col("_since") < F.col("until")), how)
    return (met.withColumn("since", F.greatest("since", "_since")).withColumn("until", F.least("until", "_until"))
            .drop("_on", "_since", "_until"))


def changes(rows: DataFrame) -> DataFrame:
    """One row for every delivery that adds or removes one of the distinct
    ``rows``: file_id, change ('added' or 'removed') and their columns."""
    values = [c for c in rows.columns if c not in ("since", "until")]
    ends = F.array(F.struct(F.col("since").alias("file_id"), F.lit("added").alias("change")),
                   F.struct(F.col("until").alias("file_id"), F.lit("removed").alias("change")))
    return merged(rows).select(F.inline(ends), *values).filter(F.col("file_id") < OPEN)
