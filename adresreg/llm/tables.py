"""Reading input tables and keeping intermediate ones."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from adresreg.session import new_run_dir

_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, for a step that hands its texts to Python.  Texts can be long,
    so the session then sends 1,000 rows or 4 MB at a time, not Spark's 10,000 or 64 MB."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
    return df


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Removes the tables that ``store_table`` writes inside the block when it
    ends, but for lasting ones.  What is read later may only need those."""
    made: list[str] = []
    before = _passing.set(made)
    try:
        yield
    finally:
        _passing.reset(before)
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def store_table(df: DataFrame, label: str, lasting: bool = False) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    Later steps then start from files that outlive any executor, and the
    planner knows their true size when it chooses a join.
    """
    path = new_run_dir(df.sparkSession, label)
    if not lasting and (made := _passing.get()) is not None:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
