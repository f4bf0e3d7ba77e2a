"""Profiles of the register's deliveries and version histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adresreg.operators import history as H
from adresreg.operators.cleaning import key_not_null, union_all
from adresreg.plans.common import read
from adresreg.spec import BEGIN, END, FIRST_FILE_ID, INACTIVE, KEY, KEYED_TABLES, REGISTER_TABLES


def late_arrivals(spark: SparkSession, data_dir: str, first_month: str = "2021-01-01") -> DataFrame:
    """Per table and delivery, how many months after their validity start rows arrive."""
    start = F.lit(first_month).cast("date")
    parts = []
    for name in REGISTER_TABLES:
        t = read(spark, data_dir, name)
        b = F.col(BEGIN)
        months = (F.year(b) - F.year(start)) * 12 + (F.month(b) - F.month(start))
        expected = F.lit(FIRST_FILE_ID) + F.greatest(months, F.lit(0))
        late = F.when(b.isNotNull(), F.col("file_id") - expected)
        parts.append(t.withColumn("_late", late).groupBy("file_id").agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.when(b.isNull(), 1).otherwise(0)).alias("null_begin"),
            F.sum(F.when(F.col("_late") <= 0, 1).otherwise(0)).alias("on_time"),
            F.sum(F.when(F.col("_late") == 1, 1).otherwise(0)).alias("late_1"),
            F.sum(F.when(F.col("_late").between(2, 6), 1).otherwise(0)).alias("late_2_6"),
            F.sum(F.when(F.col("_late") > 6, 1).otherwise(0)).alias("later"),
            F.max("_late").cast("int").alias("max_lateness"),
        ).select(F.lit(name).alias("table_name"), "*"))
    out = union_all(parts)
    return out.select("table_name", "file_id", *[F.col(c).cast("long") for c in
                                                 ("rows", "null_begin", "on_time", "late_1", "late_2_6", "later")],
                      "max_lateness")


def version_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of one object whose validity intervals overlap."""
    parts = []
    for name in REGISTER_TABLES:
        t = read(spark, data_dir, name).filter((F.col(INACTIVE) == F.lit(False)) & F.col(BEGIN).isNotNull())
        rows = t.select("identificatie", "gid", F.col(BEGIN).alias("b"), F.col(END).alias("e"))
        parts.append(H.overlapping_versions(rows).select(F.lit(name).alias("table_name"), "*"))
    return union_all(parts)


def delivery_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery and keyed table: first arrivals, exact repeats and changed re-deliveries."""
    parts = []
    for name in KEYED_TABLES:
        t = read(spark, data_dir, name)
        payload_cols = [c for c in t.columns if c not in ("gid", "file_id")]
        t = t.withColumn("_payload", F.struct(*payload_cols))
        keyed = t.filter(key_not_null())
        prev = H.with_predecessor(keyed.select("gid", "file_id", *KEY, "_payload"), KEY, "_payload")
        kind = (F.when(~F.col("has_prev"), "first").when(F.col("_payload") == F.col("prev_payload"), "repeat")
                .otherwise("change"))
        keyed_kinds = prev.select("file_id", kind.alias("kind"))
        unkeyed = t.filter(~key_not_null()).select("file_id", F.lit("first").alias("kind"))
        kinds = keyed_kinds.unionByName(unkeyed).groupBy("file_id").agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.when(F.col("kind") == "first", 1).otherwise(0)).alias("first_rows"),
            F.sum(F.when(F.col("kind") == "repeat", 1).otherwise(0)).alias("repeat_rows"),
            F.sum(F.when(F.col("kind") == "change", 1).otherwise(0)).alias("change_rows"))
        firsts = (t.groupBy("identificatie").agg(F.min(F.struct("gid", "file_id")).alias("_f"))
                  .groupBy(F.col("_f.file_id").alias("file_id")).agg(F.count(F.lit(1)).alias("new_ids")))
        parts.append(kinds.join(firsts, "file_id", "left").select(
            "file_id", F.lit(name).alias("table_name"), F.col("rows").cast("long"),
            F.coalesce("new_ids", F.lit(0)).cast("long").alias("new_ids"),
            *[F.col(c).cast("long") for c in ("first_rows", "repeat_rows", "change_rows")]))
    return union_all(parts)
