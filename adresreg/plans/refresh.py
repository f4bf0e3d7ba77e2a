"""Rebuilding the ten derived tables in dependency order, with a registry."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adresreg.operators import addresses as A
from adresreg.operators import current as CUR
from adresreg.operators import gazetteer as G
from adresreg.plans.cleaning import clean_all_deliveries
from adresreg.plans.common import in_parallel, open_store
from adresreg.plans.derived import publish_numbered
from adresreg.plans.gazetteer import municipality_geometry, province_geometry
from adresreg.sources.store import Store
from adresreg.spec import DEFAULT_AS_OF

# Derived tables in refresh order: (name, sequence number).
DERIVED = (("gemeente", 1), ("provincie", 2), ("adres", 3), ("geo_adres", 4), ("geo_postcode6", 5),
           ("geo_postcode4", 6), ("geo_straatnaam", 7), ("geo_woonplaats", 8), ("geo_gemeente", 9),
           ("geo_provincie", 10))
REGISTRY_SCHEMA = "mview_name STRING, seq_no INT, refresh_no INT, refresh_type STRING, modify_dt TIMESTAMP"
TRACK_SCHEMA = REGISTRY_SCHEMA + ", operation STRING"
REPORT_SCHEMA = "mview_name STRING, seq_no INT, refresh_no INT, refresh_type STRING, row_count BIGINT"
# What other derived tables read of these; used while they have no published rows.
_PLACE = "provincie STRING, gemeente STRING, woonplaats STRING, straatnaam STRING, postcode STRING"
PARENTS = {
    "gemeente": "gemeentecode INT, gemeentenaam STRING, cx DOUBLE, cy DOUBLE",
    "provincie": "provinciecode INT, provincienaam STRING, cx DOUBLE, cy DOUBLE",
    "geo_adres": f"gid BIGINT, {_PLACE}, huisnummer DECIMAL(5,0), huisletter STRING, toevoeging STRING, "
                 "x DOUBLE, y DOUBLE, z DOUBLE",
    "geo_postcode6": f"gid BIGINT, {_PLACE}, x DOUBLE, y DOUBLE",
}


def _builders(st: Store, as_of):
    def published(name):
        return st.table(name) if st.has(name) else st.spark.createDataFrame([], PARENTS[name])

    def gemeente(r):
        return publish_numbered(st, "gemeente", municipality_geometry(st, as_of), ["gemeentecode", "gemeentenaam"], r)

    def provincie(r):
        rows = province_geometry(st, published("gemeente"), as_of)
        return publish_numbered(st, "provincie", rows, ["provinciecode", "provincienaam"], r)

    def adres(r):
        return publish_numbered(st, "adres", A.address_places(st.table, as_of), A.address_order(), r, A.labelled)

    def geo_adres(r):
        return publish_numbered(st, "geo_adres", A.geocode_rows(st.table, as_of), A.GEOCODE_ORDER, r)

    def geo_postcode6(r):
        rows = G.postcode6_points(published("geo_adres")).drop("member_gid")
        return publish_numbered(st, "geo_postcode6", rows,
                                ["provincie", "gemeente", "woonplaats", "straatnaam", "postcode"], r)

    def geo_postcode4(r):
        rows = G.postcode4_points(published("geo_postcode6")).select("provincie", "gemeente", "woonplaats",
                                                                    "postcode", "x", "y")
        return publish_numbered(st, "geo_postcode4", rows, ["provincie", "gemeente", "woonplaats"], r)

    def geo_straatnaam(r):
        rows = G.street_points(published("geo_postcode6")).select("provincie", "gemeente", "woonplaats",
                                                                 "straatnaam", "x", "y")
        return publish_numbered(st, "geo_straatnaam", rows, ["provincie", "gemeente", "woonplaats", "straatnaam"], r)

    def geo_woonplaats(r):
        rows = G.town_points(CUR.current_towns(st.table("woonplaats"), as_of),
                             CUR.current_links(st.table("gemeente_woonplaats"), as_of), st.table("gemeente_provincie"))
        return publish_numbered(st, "geo_woonplaats", rows, ["provincie", "gemeente", "woonplaats", "x", "y"], r)

    def geo_gemeente(r):
        provs = st.table("gemeente_provincie").select("gemeentecode", "provincienaam")
        rows = published("gemeente").join(provs, "gemeentecode").select(
            F.col("provincienaam").alias("provincie"), F.col("gemeentenaam").alias("gemeente"),
            F.col("cx").alias("x"), F.col("cy").alias("y"))
        return publish_numbered(st, "geo_gemeente", rows, ["provincie", "gemeente", "x", "y"], r)

    def geo_provincie(r):
        rows = published("provincie").select(F.col("provincienaam").alias("provincie"), F.col("cx").alias("x"),
                                            F.col("cy").alias("y"))
        return publish_numbered(st, "geo_provincie", rows, ["provincie", "x", "y"], r)

    return {"gemeente": gemeente, "provincie": provincie, "adres": adres, "geo_adres": geo_adres,
            "geo_postcode6": geo_postcode6, "geo_postcode4": geo_postcode4, "geo_straatnaam": geo_straatnaam,
            "geo_woonplaats": geo_woonplaats, "geo_gemeente": geo_gemeente, "geo_provincie": geo_provincie}


def registry(st: Store) -> DataFrame:
    """The refresh registry; every derived table starts at refresh_no 0."""
    if st.has("mview"):
        return st.table("mview")
    now = datetime.now(timezone.utc)
    return st.spark.createDataFrame([(n, s, 0, "A", now) for n, s in DERIVED], REGISTRY_SCHEMA)


# Tables whose parents are all in earlier waves; each wave's tables are
# built concurrently, each child after its parent's snapshot is published.
WAVES = (("gemeente", "adres", "geo_adres", "geo_woonplaats"),
         ("provincie", "geo_postcode6", "geo_gemeente"),
         ("geo_provincie", "geo_postcode4", "geo_straatnaam"))


def refresh_all(st: Store, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Refresh every automatic derived table; each draws the next refresh
    number in sequence order, publishes a new snapshot and gets a registry
    update with an audit row.  Any failure stops the job with an error."""
    spark = st.spark
    reg = registry(st).collect()  # ten registry rows
    counter = max(r.refresh_no for r in reg)
    builders = _builders(st, as_of)
    entries = {r.mview_name: r.asDict() for r in reg}
    numbers = {}
    for name, _ in DERIVED:
        if entries[name]["refresh_type"] == "A":
            counter += 1
            numbers[name] = counter
    counts = {}

    def build(name):
        try:
            counts[name] = builders[name](numbers[name]).count()
        except Exception as exc:
            raise RuntimeError(f"refresh of {name} failed") from exc

    for wave in WAVES:
        in_parallel(build, [n for n in wave if n in numbers])
    now = datetime.now(timezone.utc)
    track = []
    for name, seq in DERIVED:
        if name in numbers:
            entries[name].update(refresh_no=numbers[name], modify_dt=now)
            track.append((name, seq, numbers[name], "A", now, "U"))
    st.append_log("mview_track", spark.createDataFrame(track, TRACK_SCHEMA))
    keys = ("mview_name", "seq_no", "refresh_no", "refresh_type")
    rows = [tuple(e[k] for k in keys) + (e["modify_dt"],) for e in entries.values()]
    st.publish("mview", spark.createDataFrame(rows, REGISTRY_SCHEMA), note="refresh")
    out = [tuple(e[k] for k in keys) + (counts.get(e["mview_name"]),) for e in entries.values()]
    return spark.createDataFrame(out, REPORT_SCHEMA)


def refresh_derived_tables(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                           store: Store | str | None = None) -> DataFrame:
    """Clean the register by replaying every delivery, then refresh the ten
    derived tables from the cleaned tables."""
    st = open_store(spark, data_dir, store, "refresh")
    clean_all_deliveries(spark, data_dir, store=st)
    return refresh_all(st, as_of)


def refresh_table(st: Store, name: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Refresh one derived table: publish its new snapshot with the next number,
    then update its registry entry and append an audit row.  Other tables stay
    as they are.  A failure leaves the registry untouched and stops the job."""
    builders = _builders(st, as_of)
    if name not in builders:
        raise ValueError(f"no derived table is called {name}")
    entries = {r.mview_name: r for r in registry(st).collect()}  # ten registry rows
    number = 1 + max(r.refresh_no for r in entries.values())
    try:
        rows = builders[name](number)
    except Exception as exc:
        raise RuntimeError(f"refresh of {name} failed") from exc
    old = entries[name]
    entries[name] = (name, old.seq_no, number, old.refresh_type, datetime.now(timezone.utc))
    st.append_log("mview_track", st.spark.createDataFrame([(*entries[name], "U")], TRACK_SCHEMA))
    st.publish("mview", st.spark.createDataFrame([tuple(e) for e in entries.values()], REGISTRY_SCHEMA), note="refresh")
    return rows


def refresh_named_tables(spark: SparkSession, data_dir: str, names=("gemeente", "provincie", "adres", "gemeente"),
                         as_of=DEFAULT_AS_OF, store: Store | str | None = None) -> DataFrame:
    """Refresh the named derived tables in the given order and return the
    registry with the number of rows that every table has published."""
    st = open_store(spark, data_dir, store, "refresh-named")
    for name in names:
        refresh_table(st, name, as_of)
    counts = {name: st.table(name).count() if st.has(name) else 0 for name, _ in DERIVED}
    rows = [(r.mview_name, r.seq_no, r.refresh_no, r.refresh_type, counts[r.mview_name]) for r in registry(st).collect()]
    return spark.createDataFrame(rows, REPORT_SCHEMA)
