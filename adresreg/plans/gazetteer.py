"""Gazetteer and boundary tables, each published as a numbered snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adresreg.functions.geometry import polygon_stats
from adresreg.operators import boundaries as B
from adresreg.operators import current as CUR
from adresreg.operators import gazetteer as G
from adresreg.plans.addresses import geocode_addresses
from adresreg.plans.common import open_store
from adresreg.plans.derived import numbered, publish_numbered
from adresreg.sources.store import Store
from adresreg.spec import DEFAULT_AS_OF


def _geo(st: Store, as_of) -> DataFrame:
    if st.has("geo_adres"):
        return st.table("geo_adres")
    return geocode_addresses(st.spark, st.root, as_of, store=st)


def postcode6_points(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, refresh_no: int = 5,
                     store: Store | str | None = None) -> DataFrame:
    """One member point per province, municipality, town, street and postcode."""
    st = open_store(spark, data_dir, store, "geo_postcode6")
    if st.has("geo_postcode6"):
        return st.table("geo_postcode6")
    rows = G.postcode6_points(_geo(st, as_of)).drop("member_gid")
    order = ["provincie", "gemeente", "woonplaats", "straatnaam", "postcode"]
    return publish_numbered(st, "geo_postcode6", rows, order, refresh_no)


def postcode4_points(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, refresh_no: int = 6,
                     store: Store | str | None = None) -> DataFrame:
    """One point and four-digit postcode per town, from its first postcode6 member."""
    st = open_store(spark, data_dir, store, "geo_postcode4")
    pc6 = postcode6_points(spark, data_dir, as_of, store=st)
    rows = G.postcode4_points(pc6).select("provincie", "gemeente", "woonplaats", "postcode", "x", "y")
    return publish_numbered(st, "geo_postcode4", rows, ["provincie", "gemeente", "woonplaats"], refresh_no)


def postcode4_points_per_postcode(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One point per town and four-digit postcode area."""
    st = open_store(spark, data_dir, None, "pc4-areas")
    pc6 = postcode6_points(spark, data_dir, as_of, store=st)
    rows = G.postcode4_points(pc6, per_postcode=True).select("provincie", "gemeente", "woonplaats", "postcode4",
                                                             "x", "y")
    return numbered(rows, ["provincie", "gemeente", "woonplaats", "postcode4"])


def street_points(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, refresh_no: int = 7,
                  store: Store | str | None = None) -> DataFrame:
    """One member point per province, municipality, town and street."""
    st = open_store(spark, data_dir, store, "geo_straatnaam")
    pc6 = postcode6_points(spark, data_dir, as_of, store=st)
    rows = G.street_points(pc6).select("provincie", "gemeente", "woonplaats", "straatnaam", "x", "y")
    return publish_numbered(st, "geo_straatnaam", rows, ["provincie", "gemeente", "woonplaats", "straatnaam"],
                            refresh_no)


def town_points(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, refresh_no: int = 8,
                store: Store | str | None = None) -> DataFrame:
    """Centroid of every current town with its municipality and province."""
    st = open_store(spark, data_dir, store, "geo_woonplaats")
    rows = G.town_points(CUR.current_towns(st.table("woonplaats"), as_of),
                         CUR.current_links(st.table("gemeente_woonplaats"), as_of), st.table("gemeente_provincie"))
    return publish_numbered(st, "geo_woonplaats", rows, ["provincie", "gemeente", "woonplaats", "x", "y"],
                            refresh_no)


def _with_stats(df: DataFrame) -> DataFrame:
    s = polygon_stats(F.col("geovlak"))
    return (df.withColumn("_s", s)
            .withColumn("area", F.col("_s.area")).withColumn("cx", F.col("_s.cx")).withColumn("cy", F.col("_s.cy"))
            .withColumn("polygon_count", F.col("_s.polygon_count").cast("int"))
            .withColumn("hole_count", (F.col("_s.ring_count") - F.col("_s.polygon_count")).cast("int"))
            .drop("_s"))


def _member_towns(st: Store, as_of) -> DataFrame:
    """Existing current towns with a polygon, one row for each municipality
    row that a current link names."""
    towns = CUR.current_towns(st.table("woonplaats"), as_of, existing_only=True).filter(F.col("geovlak").isNotNull())
    links = (CUR.current_links(st.table("gemeente_woonplaats"), as_of)
                  .select(F.col("woonplaatscode").alias("identificatie"), "gemeentecode"))
    return (towns.select("identificatie", "geovlak").join(links, "identificatie")
            .join(st.table("gemeente_provincie"), "gemeentecode"))


def municipality_geometry(st: Store, as_of) -> DataFrame:
    """Unnumbered dissolved municipalities from the existing current towns."""
    return _with_stats(B.dissolve(_member_towns(st, as_of), ["gemeentecode", "gemeentenaam"]))


def province_geometry(st: Store, municipalities: DataFrame, as_of) -> DataFrame:
    """Unnumbered dissolved provinces of the given municipalities.

    They are dissolved from the towns: a town that belongs to two
    municipalities makes these overlap, and borders of overlapping polygons
    would not cancel.
    """
    codes = municipalities.select("gemeentecode").distinct()
    members = _member_towns(st, as_of).join(codes, "gemeentecode", "left_semi")
    return _with_stats(B.dissolve(members, ["provinciecode", "provincienaam"]))


def municipality_boundaries(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, refresh_no: int = 1,
                            store: Store | str | None = None) -> DataFrame:
    """Dissolved municipalities, published as a numbered snapshot."""
    st = open_store(spark, data_dir, store, "gemeente")
    if st.has("gemeente"):
        return st.table("gemeente")
    rows = municipality_geometry(st, as_of)
    return publish_numbered(st, "gemeente", rows, ["gemeentecode", "gemeentenaam"], refresh_no)


def province_boundaries(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, refresh_no: int = 2,
                        store: Store | str | None = None) -> DataFrame:
    """The municipalities' area dissolved again per province."""
    st = open_store(spark, data_dir, store, "provincie")
    if st.has("provincie"):
        return st.table("provincie")
    munis = municipality_boundaries(spark, data_dir, as_of, store=st)
    rows = province_geometry(st, munis, as_of)
    return publish_numbered(st, "provincie", rows, ["provinciecode", "provincienaam"], refresh_no)


def municipality_points(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, refresh_no: int = 9,
                        store: Store | str | None = None) -> DataFrame:
    """Centroid of every dissolved municipality with its province name."""
    st = open_store(spark, data_dir, store, "geo_gemeente")
    munis = municipality_boundaries(spark, data_dir, as_of, store=st)
    provs = st.table("gemeente_provincie").select("gemeentecode", "provincienaam")
    rows = munis.join(provs, "gemeentecode").select(F.col("provincienaam").alias("provincie"),
                                                    F.col("gemeentenaam").alias("gemeente"),
                                                    F.col("cx").alias("x"), F.col("cy").alias("y"))
    return publish_numbered(st, "geo_gemeente", rows, ["provincie", "gemeente", "x", "y"], refresh_no)


def province_points(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, refresh_no: int = 10,
                    store: Store | str | None = None) -> DataFrame:
    """Centroid of every dissolved province."""
    st = open_store(spark, data_dir, store, "geo_provincie")
    provs = province_boundaries(spark, data_dir, as_of, store=st)
    rows = provs.select(F.col("provincienaam").alias("provincie"), F.col("cx").alias("x"), F.col("cy").alias("y"))
    return publish_numbered(st, "geo_provincie", rows, ["provincie", "x", "y"], refresh_no)


def town_adjacency_parts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Connected parts of each municipality's towns, adjacency being a shared
    border segment."""
    st = open_store(spark, data_dir, None, "adjacency")
    towns = CUR.current_towns(st.table("woonplaats"), as_of, existing_only=True)
    links = (CUR.current_links(st.table("gemeente_woonplaats"), as_of)
                  .select(F.col("woonplaatscode").alias("identificatie"), "gemeentecode"))
    munis = st.table("gemeente_provincie").select("gemeentecode").distinct()
    members = towns.select("identificatie", "geovlak").join(links, "identificatie").join(munis, "gemeentecode")
    nodes = members.select("gemeentecode", "identificatie").distinct()
    pairs = B.shared_borders(members, ["gemeentecode"], "identificatie")
    return B.connected_parts(nodes, pairs, "gemeentecode", "identificatie")


def object_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area and area-weighted centroid of every berth, pitch, building and town."""
    from adresreg.operators.cleaning import union_all
    from adresreg.plans.common import read

    parts = []
    for name in ("ligplaats", "standplaats", "pand", "woonplaats"):
        t = read(spark, data_dir, name).select("gid", "identificatie", polygon_stats(F.col("geovlak")).alias("s"))
        parts.append(t.select(F.lit(name).alias("table_name"), "gid", "identificatie", F.col("s.area").alias("area"),
                              F.col("s.cx").alias("cx"), F.col("s.cy").alias("cy"),
                              F.col("s.polygon_count").cast("int").alias("polygon_count"),
                              F.col("s.ring_count").cast("int").alias("ring_count")))
    return union_all(parts)
