"""Streaming ingestion of deliveries.

Register rows arrive as files; a delivery may span several files and a
micro-batch may hold several deliveries.  Each table's stream lands its
rows (idempotently, by gid); then every delivery that the ledger shows as
processed and that lies above the last finished one is appended and
cleaned, in ascending order, in one replay pass.  Progress lives in the
store, so a restart continues after the last finished delivery.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adresreg.operators.gid_sets import rows_not_in
from adresreg.plans.cleaning import last_replayed, replay_all, stats_view
from adresreg.sources.store import Store
from adresreg.sources.tables import SCHEMAS
from adresreg.spec import PROCESSED_STATUSES

def land_stream(spark: SparkSession, name: str, source: str, store: Store, checkpoint: str,
                files_per_batch: int = 2):
    """Start landing the rows of table ``name`` arriving under ``source``;
    returns the running query."""
    schema = SCHEMAS[name]

    def land(batch: DataFrame, batch_id: int) -> None:
        # Landing only gids not landed yet makes a re-run batch (after a
        # restart) or a replayed file add nothing.
        landed = store.read_log(f"landing_{name}", schema)
        # Whole rows are only moved when a gid did come twice.
        gids = batch.select("gid").union(landed.select("gid"))
        fresh = batch
        if not gids.groupBy("gid").count().filter("count > 1").isEmpty():
            fresh = batch.dropDuplicates(["gid"]).join(landed.select("gid"), "gid", "left_anti")
        store.append_log(f"landing_{name}", fresh, partition_by=["file_id"])

    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
            .writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def process_ready(store: Store) -> DataFrame:
    """Append and clean every landed, processed delivery above the last one
    finished; return the statistics of all finished deliveries."""
    spark = store.spark
    done = last_replayed(store)
    ledger = store.table("delivery_file")
    ready = ledger.filter(F.col("file_status").isin(*PROCESSED_STATUSES) & (F.col("file_id") > done))
    until = ready.agg(F.max("file_id").alias("m")).collect()[0].m
    if until is None:
        return stats_view(store)
    tag = f"replay after {done}"
    for name in SCHEMAS:
        if name in ("gemeente_woonplaats", "gemeente_provincie", "delivery_file", "ledger_event"):
            continue
        landed = store.read_log(f"landing_{name}", SCHEMAS[name])
        new = landed.filter((F.col("file_id") > done) & (F.col("file_id") <= until))
        current = store.table_before(name, tag)
        if not current.isEmpty():
            new = rows_not_in(new, store.keep_gids(name, current.select("gid")))
        if new.limit(1).count():
            store.append(name, new, note=f"appended {until}", before=tag)
    replay_all(store, after=done, until=until)
    return stats_view(store)


def ingest_deliveries(spark: SparkSession, sources: Mapping[str, str], store: Store, checkpoint_root: str,
                      files_per_batch: int = 2) -> DataFrame:
    """Land each register table's stream, one after the other, then process
    the ready deliveries."""
    for name, source in sources.items():
        query = land_stream(spark, name, source, store, f"{checkpoint_root}/{name}", files_per_batch)
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"landing stream failed: {query.exception()}")
    return process_ready(store)
