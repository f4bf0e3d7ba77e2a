"""Sets of gids as bitmaps.

Gids are numbered on without large gaps, so one bitmap row stands for 32,768 of
them.  Even a set from a large table is then small enough to be sent to every
task, and wide rows are looked up in it where they are read.

Record keys go into such a set by a hashed number.  Looking keys up then finds
all that are in it and a few others, which an exact step afterwards leaves out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_NUMBERS = 1 << 26  # 8 MB of bits


def gid_set(gids: DataFrame) -> DataFrame:
    """(bucket, members): the gids of ``gids``; NULLs belong to no set."""
    return (gids.filter(F.col("gid").isNotNull()).groupBy(F.bitmap_bucket_number("gid").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("gid")).alias("members")))


def merged_sets(sets: DataFrame) -> DataFrame:
    """One set of all gids in ``sets``, which may repeat a bucket."""
    return sets.groupBy("bucket").agg(F.bitmap_or_agg("members").alias("members"))


def key_number(key: Sequence[str | Column]) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(KEY_NUMBERS))


def _is_member(number: Column) -> Column:
    place = F.bitmap_bit_position(number)
    byte = F.substring("_members", F.floor(place / 8).cast("int") + 1, F.lit(1))
    return F.coalesce(F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (place % 8).cast("int")) == 1, F.lit(False))


def _looked_up(rows: DataFrame, members: DataFrame, number: Column, how: str) -> DataFrame:
    return rows.withColumn("_bucket", F.bitmap_bucket_number(number)).join(members.toDF("_bucket", "_members"), "_bucket", how)


def rows_in(rows: DataFrame, members: DataFrame) -> DataFrame:
    """The rows whose gid is in the set."""
    return _looked_up(rows, members, F.col("gid"), "inner").filter(_is_member(F.col("gid"))).select(*rows.columns)


def rows_with_keys(rows: DataFrame, members: DataFrame, key: Sequence[str | Column]) -> DataFrame:
    """The rows whose key may be in the set of ``key_number``s: no row with such a key is missing."""
    return _looked_up(rows, members, key_number(key), "inner").filter(_is_member(key_number(key))).select(*rows.columns)


def rows_without_keys(rows: DataFrame, members: DataFrame, key: Sequence[str | Column]) -> DataFrame:
    """All other rows: their keys are certainly not in the set."""
    return _looked_up(rows, members, key_number(key), "left").filter(~_is_member(key_number(key))).select(*rows.columns)


def rows_not_in(rows: DataFrame, members: DataFrame) -> DataFrame:
    """The rows whose gid is not in the set, or NULL."""
    return _looked_up(rows, members, F.col("gid"), "left").filter(~_is_member(F.col("gid"))).select(*rows.columns)
