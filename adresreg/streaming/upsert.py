"""Streaming merge of register rows into a stored table: per record key
the row with the largest gid wins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adresreg.operators.cleaning import key_not_null
from adresreg.operators.gid_sets import rows_in, rows_not_in, rows_with_keys
from adresreg.sources.store import Store
from adresreg.sources.tables import SCHEMAS
from adresreg.spec import KEY


def merge_latest(stored: DataFrame, batch: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """(gid, arrived) of the rows that decide a merge: the batch's rows that win
    their key or have a NULL key part, and the stored rows that lose to a batch's
    key.  Both inputs have a gid and the key; the largest gid wins."""
    rows = (stored.select("gid", *key, F.lit(False).alias("arrived"))
            .union(batch.select("gid", *key, F.lit(True).alias("arrived"))))
    same_key = Window.partitionBy(*key)
    ranked = (rows.filter(key_not_null(key))
              .select("gid", "arrived", (F.col("gid") == F.max("gid").over(same_key)).alias("latest"),
                      F.max("arrived").over(same_key).alias("touched")))
    return (ranked.filter(F.col("touched") & (F.col("arrived") == F.col("latest"))).select("gid", "arrived")
            .union(rows.filter(F.col("arrived") & ~key_not_null(key)).select("gid", "arrived")))


def upsert_stream(spark: SparkSession, source: str, name: str, store: Store, checkpoint: str,
                  files_per_batch: int = 1, key: Sequence[str] = KEY) -> DataFrame:
    """Read ``source`` (Parquet files of table ``name``) as a stream and merge
    each micro-batch into the store's ``name``.  Only the batch's surviving rows
    and the gids that they replace are written.

    A micro-batch run again after a restart, or a replayed file, merges to
    the same rows, since rows are unique by gid and the largest gid wins.
    """
    schema = SCHEMAS[name]

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Merging is idempotent, so a batch re-run after a restart changes nothing.
        if not store.has(name):
            store.publish(name, spark.createDataFrame([], schema))
        # Whole rows are only moved when a gid did come twice.
        rows = batch
        if not batch.groupBy("gid").count().filter("count > 1").isEmpty():
            rows = batch.dropDuplicates(["gid"])
        stored = store.table(name).select("gid", *key)
        rivals = rows_with_keys(stored, store.keep_keys(name, rows.select(*key)), key)
        decided = store.keep(f"{name}_decided", merge_latest(rivals, rows, key))
        fresh = rows_not_in(decided.filter("arrived").select("gid"), store.keep_gids(name, stored.select("gid")))
        store.append(name, rows_in(rows, store.keep_gids(name, fresh)), f"batch {batch_id}")
        store.remove(name, decided.filter("not arrived").select("gid"), f"batch {batch_id}")

    query = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
             .writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return store.table(name) if store.has(name) else spark.createDataFrame([], schema)
