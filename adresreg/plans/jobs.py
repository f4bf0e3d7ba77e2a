"""The job runner's data path for one delivery."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adresreg.operators import ledger as L
from adresreg.plans.cleaning import clean_one_delivery, last_replayed, replay_all
from adresreg.plans.common import AUDIT_SCHEMA, open_store
from adresreg.plans.loading import load_delivery
from adresreg.plans.refresh import refresh_all
from adresreg.sources.store import Store
from adresreg.spec import DEFAULT_AS_OF, LEDGER_COLUMNS

STEP_SCHEMA = "file_id INT, step STRING, outcome STRING, detail STRING"


def _set_status(st: Store, file_id: int, status: str, now: datetime, **names) -> None:
    """Apply one status report to the ledger, with its audit row."""
    spark = st.spark
    event = spark.createDataFrame(
        [(0, now, "status", file_id, None, status, names.get("downloaded_name"), names.get("log_file_name"))],
        "event_id BIGINT, event_time TIMESTAMP, action STRING, file_id INT, update_url STRING, file_status STRING, "
        "downloaded_name STRING, log_file_name STRING")
    ledger = st.table("delivery_file")
    changes = L.status_changes(ledger, event)
    st.publish("delivery_file", L.final_ledger(ledger, changes).select(*LEDGER_COLUMNS), note=f"{status} {file_id}")
    st.append_log("file_track", L.audit_updates(changes).select(*[f.split()[0] for f in AUDIT_SCHEMA.split(", ")]))


def process_next_delivery(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                          delivery_files: dict[str, str] | None = None, store: Store | str | None = None,
                          refresh: bool = True) -> DataFrame:
    """Pick the oldest pending delivery and take it through download, load,
    statistics, cleaning and refresh, marking it Error when a step fails.

    ``delivery_files`` holds the delivery's unpacked files by table.  Without
    any the delivery has not arrived and stays pending.  Processed deliveries
    that were not cleaned yet are replayed first.  Returns one row per step.
    """
    st = open_store(spark, data_dir, store, "job")
    steps = []
    pick = L.pending(st.table("delivery_file"), 1).collect()  # at most one row
    if not pick:
        return spark.createDataFrame([(None, "pick", "nothing pending", None)], STEP_SCHEMA)
    file_id = int(pick[0].file_id)
    steps.append((file_id, "pick", "ok", pick[0].update_url))
    if not delivery_files:
        return spark.createDataFrame([*steps, (file_id, "download", "waiting", "no files have arrived")], STEP_SCHEMA)
    now = datetime.now(timezone.utc)
    try:
        done = last_replayed(st)
        replay_all(st, after=done, until=file_id - 1)
        steps.append((file_id, "replay", "ok", f"deliveries after {done} cleaned"))
        name = pick[0].downloaded_name or f"delivery-{file_id:06d}.zip"
        _set_status(st, file_id, "Downloaded", now, downloaded_name=name)
        steps.append((file_id, "download", "ok", name))
        report = load_delivery(st, file_id, delivery_files).collect()
        steps.append((file_id, "load", "ok", f"{sum(r.appended for r in report)} rows"))
        _set_status(st, file_id, "Updated", now, log_file_name=f"run-{now:%Y%m%d%H%M}-{file_id}.log")
        steps.append((file_id, "mark_updated", "ok", None))
        archived = clean_one_delivery(st, file_id).count()
        steps.append((file_id, "clean", "ok", f"{archived} rows archived"))
        if refresh:
            refreshed = refresh_all(st, as_of).count()
            steps.append((file_id, "refresh", "ok", f"{refreshed} tables"))
    except Exception as exc:  # the job marks the delivery failed and reports it
        _set_status(st, file_id, "Error", now)
        steps.append((file_id, "failed", "error", str(exc)[:200]))
    return spark.createDataFrame(steps, STEP_SCHEMA)


