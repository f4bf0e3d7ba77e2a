"""Dense numbering of a table in a total sort order.

A global ``row_number()`` window moves every row into one task.  Instead
the rows are range-partitioned and sorted on the order keys, each row gets
its place inside its partition, the result is materialised once (range
sampling may differ between evaluations), and per-partition counts - one
row per partition, so their size is bounded by the partition count - give
each partition its offset.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adresreg.session import reliable_checkpoint


def sort_keys(columns: Sequence[str | Column]) -> list[Column]:
    """Ascending, NULLs last; strings compare by code point."""
    keys = []
    for c in columns:
        col = F.col(c) if isinstance(c, str) else c
        keys.append(col.asc_nulls_last())
    return keys


def number_rows_by(df: DataFrame, order: Sequence[str | Column], name: str = "gid",
                   num_partitions: int | None = None,
                   materialize: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Add ``name``, numbering rows densely 1..N in ``order`` (ascending,
    NULLs last).  Rows equal in every order key get consecutive numbers in
    an unspecified order, so callers add tie-breaks to make it unique."""
    spark = df.sparkSession
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = sort_keys(order)
    ranged = (df.repartitionByRange(num_partitions, *keys)
              .sortWithinPartitions(*keys)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    fixed = (materialize or reliable_checkpoint)(ranged)
    counts = fixed.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    # One row per partition: a single-task window over it is cheap.
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"),
    )
    local = F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (fixed.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_off") + local + 1).cast("long"))
            .drop("_part", "_pos", "_off"))
