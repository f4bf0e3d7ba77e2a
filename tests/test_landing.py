"""Rows that arrive as a stream land once."""

from pyspark.sql import functions as F

from adresreg.session import new_run_dir
from adresreg.sources.store import Store
from adresreg.sources.tables import SCHEMAS
from adresreg.streaming.deliveries import land_stream

TOWNS = "woonplaats"


def arrive(spark, folder, gids):
    """One file of towns that are made up for the test."""
    empty = spark.createDataFrame([], SCHEMAS[TOWNS])
    rows = spark.createDataFrame([(g, 1001) for g in gids], "gid long, file_id int").coalesce(1)
    rows.select([F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                 for f in empty.schema]).write.mode("append").parquet(folder)


def test_repeated_and_replayed_gids_land_once(spark):
    run = new_run_dir(spark, "landing")
    store = Store(spark, run)

    def landed():
        land_stream(spark, TOWNS, f"{run}/source", store, f"{run}/checkpoint").awaitTermination()
        return sorted(r.gid for r in store.read_log(f"landing_{TOWNS}", SCHEMAS[TOWNS]).collect())

    arrive(spark, f"{run}/source", [1, 2])
    assert landed() == [1, 2]
    arrive(spark, f"{run}/source", [2, 3, 3])
    assert landed() == [1, 2, 3]
    arrive(spark, f"{run}/source", [4])
    assert landed() == [1, 2, 3, 4]
