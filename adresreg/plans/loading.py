"""Appending a delivery's extracted rows to the register tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adresreg.plans.common import in_parallel
from adresreg.sources.store import Store
from adresreg.sources.tables import SCHEMAS
from adresreg.spec import REGISTER_TABLES

REPORT_SCHEMA = "table_name STRING, file_id INT, appended BIGINT, quarantined BIGINT, row_count BIGINT, max_gid BIGINT"


def read_delivery(spark: SparkSession, name: str, path: str | None, fmt: str = "json") -> DataFrame:
    """A table's delivery files read with the table's declared schema."""
    if path is None:
        return spark.createDataFrame([], SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).format(fmt).load(path)


def screen(delivery: DataFrame, stored: DataFrame) -> DataFrame:
    """Tag each delivery row with a quarantine ``reason`` (NULL = accept):
    missing gid or id, gid repeated in the delivery or in the store, gid not
    above the store's largest."""
    top = stored.agg(F.coalesce(F.max("gid"), F.lit(0)).alias("_top"))
    top_gid = top.collect()[0]._top  # one aggregate value
    per_gid = Window.partitionBy("gid")
    # Only delivery gids at or below the store's largest can already be
    # stored; those few are looked up, so the store itself is not shuffled.
    low = delivery.filter(F.col("gid") <= F.lit(top_gid)).select("gid").distinct()
    known = stored.select("gid").join(low, "gid", "left_semi").select("gid", F.lit(True).alias("_stored"))
    rows = (delivery.withColumn("_copies", F.count(F.lit(1)).over(per_gid))
            .join(known, "gid", "left"))
    reason = (F.when(F.col("gid").isNull(), "missing_gid")
              .when(F.col("identificatie").isNull(), "missing_id")
              .when(F.col("_copies") > 1, "repeated_gid")
              .when(F.col("_stored").isNotNull(), "stored_gid")
              .when(F.col("gid") <= F.lit(top_gid), "gid_not_above_store"))
    return rows.withColumn("reason", reason).drop("_copies", "_stored")


def load_delivery(store: Store, file_id: int, files: Mapping[str, str | None], fmt: str = "json") -> DataFrame:
    """Append delivery ``file_id`` to every register table, quarantining
    malformed rows with their reason.  A delivery already loaded is not
    appended again; its recorded report is returned.

    A load that stopped before its report starts again from the tables as they
    were before it, so nothing is appended, quarantined or reported twice."""
    spark = store.spark
    loads = store.read_log("loads", REPORT_SCHEMA)
    if loads.filter(F.col("file_id") == file_id).limit(1).count():
        return loads.filter(F.col("file_id") == file_id)
    note = f"loaded {file_id}"

    def load_table(name):
        stored = store.table_before(name, note)
        tagged = screen(read_delivery(spark, name, files.get(name), fmt), stored)
        tagged = store.publish(f"_screened_{name}", tagged, note=f"delivery {file_id}")
        bad = tagged.filter(F.col("reason").isNotNull())
        bad = bad.withColumn("quarantined_for", F.lit(file_id))
        if store.read_log(f"quarantine_{name}", bad.schema).filter(F.col("quarantined_for") == file_id).isEmpty():
            store.append_log(f"quarantine_{name}", bad)
        table = store.append(name, tagged.filter(F.col("reason").isNull()), note=note, before=note)
        a, q = tagged.agg(F.sum(F.when(F.col("reason").isNull(), 1).otherwise(0)).alias("a"),
                          F.sum(F.when(F.col("reason").isNotNull(), 1).otherwise(0)).alias("q")).collect()[0]
        n, m = table.agg(F.count(F.lit(1)), F.coalesce(F.max("gid"), F.lit(0))).collect()[0]
        return (name, file_id, int(a or 0), int(q or 0), int(n), int(m))

    # The tables are independent, so their small jobs overlap.
    reports = in_parallel(load_table, REGISTER_TABLES)
    store.append_log("loads", spark.createDataFrame(reports, REPORT_SCHEMA).coalesce(1))
    return store.read_log("loads", REPORT_SCHEMA).filter(F.col("file_id") == file_id)
