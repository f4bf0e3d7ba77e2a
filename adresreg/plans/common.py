"""Opening stores and reading the register's tables for a job."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark import InheritableThread

from pyspark.sql import DataFrame, SparkSession

from adresreg.session import new_run_dir
from adresreg.sources.store import Store
from adresreg.sources.tables import TableFolder

STATS_SCHEMA = "file_id INT, table_name STRING, row_count BIGINT, max_gid BIGINT, dup_count BIGINT"
ARCHIVE_SCHEMA = (
    "file_id INT, table_name STRING, gid BIGINT, identificatie DECIMAL(16,0), "
    "aanduidingrecordinactief BOOLEAN, aanduidingrecordcorrectie INT, "
    "begindatumtijdvakgeldigheid TIMESTAMP_NTZ, rest STRING"
)
CLEANED_SCHEMA = "file_id INT, table_name STRING"
AUDIT_SCHEMA = (
    "event_id BIGINT, file_id INT, modify_dt TIMESTAMP, file_type STRING, file_status STRING, "
    "update_url STRING, download_name STRING, log_file_name STRING, operation STRING"
)


def open_store(spark: SparkSession, data_dir: str, store: Store | str | None = None, label: str = "job") -> Store:
    """The given store, a store at the given path, or a fresh one, each
    reading unpublished tables from ``data_dir``."""
    if isinstance(store, Store):
        return store
    root = store if store else new_run_dir(spark, label)
    return Store(spark, root, base=TableFolder(spark, data_dir))


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return TableFolder(spark, data_dir)(name)


def in_parallel(fn: Callable, items: Iterable, workers: int = 4) -> list:
    """``[fn(x) for x in items]`` with independent Spark jobs submitted from
    several threads, so small jobs overlap instead of queueing."""
    items = list(items)
    if len(items) <= 1:
        return [fn(x) for x in items]
    results: list = [None] * len(items)
    errors: list = []

    def run(indexes):
        for i in indexes:
            try:
                results[i] = fn(items[i])
            except Exception as exc:  # re-raised in the caller's thread
                errors.append(exc)

    # InheritableThread carries the session's thread-local state to the JVM side.
    threads = [InheritableThread(target=run, args=(list(range(k, len(items), workers)),))
               for k in range(min(workers, len(items)))]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    if errors:
        raise errors[0]
    return results
