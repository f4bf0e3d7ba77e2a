"""The ledger event log as a stream that converges to one final ledger.

Events may arrive late, out of order or twice.  Each micro-batch adds its
unseen events (by event_id) to the stored event log; the ledger is then
re-derived from the base ledger and the whole log in event order, so the
result depends only on which events arrived, not on when.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adresreg.operators import ledger as L
from adresreg.sources.store import Store
from adresreg.sources.tables import SCHEMAS

EVENT_SCHEMA = SCHEMAS["ledger_event"]


def derive_ledger(base: DataFrame, events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ledger, audit) from the base ledger and an event log: registrations
    first, then all status events, each in event order."""
    decisions = L.register_requests(base, events)
    grown = base.unionByName(L.registered_rows(decisions))
    changes = L.status_changes(grown, events)
    audit = L.audit_inserts(decisions).unionByName(L.audit_updates(changes))
    return L.final_ledger(grown, changes), audit


def ledger_event_stream(spark: SparkSession, source: str, store: Store, checkpoint: str,
                        files_per_batch: int = 1) -> DataFrame:
    """Apply the events arriving under ``source`` to the store's ledger."""
    base = store.table("delivery_file")

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Events are added by event_id, so a batch run again adds nothing.
        log = store.read_log("events", EVENT_SCHEMA)
        fresh = L.once(batch).join(log.select("event_id"), "event_id", "left_anti")
        store.append_log("events", fresh)
        ledger, audit = derive_ledger(base, store.read_log("events", EVENT_SCHEMA))
        store.publish("ledger", ledger, note=f"events batch {batch_id}")
        store.publish("file_track", audit, note=f"events batch {batch_id}")

    query = (spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)
             .writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return store.table("ledger") if store.has("ledger") else base
