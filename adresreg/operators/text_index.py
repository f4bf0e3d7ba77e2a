"""An inverted index from words to the rows that hold them.

A word's row numbers are kept in blocks of neighbouring numbers.  The index is
sorted by word, so a search reads only its own words' blocks.  Blocks that lack
one of the words drop out first; in the others, the shortest list is compared
with the next ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 14  # a block's list never holds more than 16,384 row numbers


def word_blocks(rows: DataFrame) -> DataFrame:
    """(token, block, gids) of ``rows`` (gid, tokens), sorted by token."""
    words = rows.select("gid", F.explode("tokens.token").alias("token"), F.shiftright("gid", BLOCK_BITS).alias("block")).distinct()
    lists = words.groupBy("token", "block").agg(F.array_sort(F.collect_list("gid")).alias("gids"))
    return lists.repartitionByRange("token", "block").sortWithinPartitions("token", "block")


def rows_with_words(index: DataFrame, words: Sequence[str]) -> DataFrame:
    """(gid) of the rows that hold all of ``words``, which don't repeat."""
    blocks = (index.filter(F.col("token").isin(*words)).groupBy("block")
              .agg(F.array_sort(F.collect_list(F.struct(F.size("gids").alias("n"), "gids"))).alias("lists"))
              .filter(F.size("lists") == len(words)))
    shared = F.aggregate(F.slice("lists", 2, len(words)), F.col("lists")[0]["gids"],
                         lambda found, more: F.array_intersect(found, more["gids"]))
    return blocks.select(F.explode(shared).alias("gid"))
