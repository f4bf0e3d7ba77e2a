"""A folder of versioned tables and append-only logs.

Parquet has no DELETE, so a version of a table is a list of folders: those
that hold its rows and those that hold the sets of gids removed from them.  Appending
or removing rows writes only these rows or gids, and the next version lists
the folders of the one before as well.  ``publish`` writes a table anew.

A version counts once its record is in the catalog, so readers never see a
half-written one, and old versions stay readable.  Tables that were never
changed resolve to the given input tables.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from datetime import datetime, timezone

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adresreg.operators.gid_sets import gid_set, key_number, merged_sets, rows_not_in


@dataclass(frozen=True)
class Version:
    """A catalog record: the folders that make up one version of a table."""

    name: str
    version: int = 0
    on_base: bool = True  # whether the input table's rows belong to it
    parts: tuple[str, ...] = ()
    removed: tuple[str, ...] = ()
    note: str = ""
    written_at: str = ""


class Store:
    """Versioned tables under ``root``; ``base(name)`` gives version 0."""

    def __init__(self, spark: SparkSession, root: str, base: Callable[[str], DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        self._entries: list[Version] | None = None  # the catalog, read once per Store
        self._lock = threading.RLock()  # jobs may publish from several threads

    # -- catalog -------------------------------------------------------
    # One small JSON record per version under ``_catalog``, in the file
    # system that also holds the tables.
    def _catalog(self):
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/_catalog")
        return folder, folder.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _read_entries(self) -> list[Version]:
        folder, files = self._catalog()
        if not files.exists(folder):
            return []
        found = []
        for status in files.listStatus(folder):
            stream = files.open(status.getPath())
            try:
                text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            finally:
                stream.close()
            if text:  # else its writer has not finished
                record = json.loads(text)
                found.append(Version(**record | {k: tuple(record[k]) for k in ("parts", "removed")}))
        return found

    def _write_entry(self, entry: Version) -> None:
        """Create the record; fails if another writer made this version first."""
        folder, files = self._catalog()
        key = f"{entry.name.replace(':', '_').replace('/', '_')}__{entry.version:06d}.json"
        try:
            stream = files.create(self.spark._jvm.org.apache.hadoop.fs.Path(folder, key), False)
        except Py4JJavaError as error:
            if "AlreadyExists" in error.java_exception.getClass().getName():
                raise FileExistsError(f"another writer published version {entry.version} of {entry.name}") from error
            raise
        try:
            stream.write(json.dumps(asdict(entry)).encode())
        finally:
            stream.close()

    def _all_entries(self) -> list[Version]:
        with self._lock:
            if self._entries is None:
                self._entries = self._read_entries()
            return self._entries

    def refresh(self) -> None:
        """Forget the cached catalog (after another process wrote)."""
        self._entries = None

    def versions(self, name: str) -> list[Version]:
        return sorted((v for v in list(self._all_entries()) if v.name == name), key=lambda v: v.version)

    def latest(self, name: str, before: str | None = None) -> Version | None:
        """The newest version of ``name``, or the newest not written with the
        note ``before``; None when there is none."""
        found = [v for v in self.versions(name) if v.note != before]
        return found[-1] if found else None

    # -- tables --------------------------------------------------------
    def _rows(self, name: str, version: Version | None) -> DataFrame:
        version = version or Version(name)
        if version.on_base and self.base is None:
            raise KeyError(name)
        rows = self.base(name) if version.on_base else None
        if version.parts:
            added = self.spark.read.parquet(*version.parts)
            rows = rows.unionByName(added) if version.on_base else added
        if version.removed:
            removed = self.spark.read.parquet(*version.removed)
            rows = rows_not_in(rows, merged_sets(removed) if len(version.removed) > 1 else removed)
        return rows

    def table(self, name: str) -> DataFrame:
        return self._rows(name, self.latest(name))

    def table_before(self, name: str, note: str) -> DataFrame:
        """The newest version of ``name`` not written with ``note``: the input
        a job that tags its outputs with ``note`` started from."""
        return self._rows(name, self.latest(name, note))

    def has(self, name: str) -> bool:
        return self.latest(name) is not None

    def _write(self, name: str, df: DataFrame, **options: str) -> str:
        path = f"{self.root}/tables/{name}/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").options(**options).parquet(path)
        return path

    def _write_gids(self, name: str, gids: DataFrame) -> str:
        # Bitmaps shrink to half with zstd; the planner sends small files to every task.
        return self._write(name, gid_set(gids), compression="zstd")

    def keep(self, name: str, rows: DataFrame) -> DataFrame:
        """``rows`` as a stored step of a job, outside the versions of ``name``."""
        return self.spark.read.parquet(self._write(name, rows))

    def keep_gids(self, name: str, gids: DataFrame) -> DataFrame:
        """The gids as a stored set, whose size the planner knows."""
        return self.spark.read.parquet(self._write_gids(f"{name}_gids", gids))

    def keep_keys(self, name: str, keys: DataFrame) -> DataFrame:
        """The same for record keys, all columns of ``keys``."""
        return self.spark.read.parquet(self._write_gids(f"{name}_keys", keys.select(key_number(keys.columns).alias("gid"))))

    def publish(self, name: str, df: DataFrame, note: str = "") -> DataFrame:
        """Write ``df`` as the next version of ``name`` and return it as read back."""
        path = self._write(name, df)
        self._record(Version(name, on_base=False, parts=(path,), note=note))
        return self.spark.read.parquet(path)

    def append(self, name: str, rows: DataFrame, note: str = "", before: str | None = None) -> DataFrame:
        """Add ``rows`` to ``name`` and return the new version.  It builds on the
        newest version, or on the newest not written with the note ``before``."""
        start = self.latest(name, before) or Version(name)
        path = self._write(name, rows.select(*[F.col(f.name).cast(f.dataType) for f in self._rows(name, start).schema]))
        self._record(replace(start, parts=(*start.parts, path), note=note))
        return self.table(name)

    def remove(self, name: str, gids: DataFrame, note: str = "", before: str | None = None) -> None:
        """Take the rows with these gids out of ``name``; builds on a version as
        ``append`` does.  Without any gid there is no new version."""
        start = self.latest(name, before) or Version(name)
        path = self._write_gids(f"{name}_removed", gids)
        if not self.spark.read.parquet(path).isEmpty():
            self._record(replace(start, removed=(*start.removed, path), note=note))

    def _record(self, entry: Version) -> None:
        """Append the catalog record that makes ``entry`` the newest version."""
        with self._lock:
            last = self.latest(entry.name)
            entry = replace(entry, version=last.version + 1 if last else 1,
                            written_at=datetime.now(timezone.utc).isoformat())
            self._write_entry(entry)
            self._all_entries().append(entry)

    # -- logs ----------------------------------------------------------
    def log_path(self, name: str) -> str:
        return f"{self.root}/logs/{name}"

    def read_log(self, name: str, schema: str | StructType) -> DataFrame:
        """Rows appended to log ``name``; empty with ``schema`` when none."""
        if self.latest(f"log:{name}") is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.log_path(name))

    def append_log(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.log_path(name))
        with self._lock:
            if self.latest(f"log:{name}") is None:
                self._record(Version(f"log:{name}", on_base=False, parts=(self.log_path(name),), note="log"))
