"""Bulk lookups, search and spatial queries over the published tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adresreg.functions.geometry import boundary_distance, covers_point, polygon_stats, vertex_bounds
from adresreg.operators import addresses as A
from adresreg.operators import current as CUR
from adresreg.functions.text import words
from adresreg.operators import spatial as S
from adresreg.operators.text_index import rows_with_words, word_blocks
from adresreg.plans.addresses import address_list, geocode_addresses
from adresreg.plans.common import open_store, read
from adresreg.plans.gazetteer import postcode4_points, postcode6_points, street_points
from adresreg.sources.store import Store
from adresreg.spec import DEFAULT_AS_OF


def published(spark: SparkSession, data_dir: str, name: str, build, as_of, store: Store | str | None) -> DataFrame:
    """Derived table ``name`` as last published in ``store``; built first when
    it was never published there."""
    st = open_store(spark, data_dir, store, name)
    return st.table(name) if st.has(name) else build(spark, data_dir, as_of, store=st)


def lookup_by_postcode_number(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                              store: Store | str | None = None) -> DataFrame:
    """Every house-number row as a request, matched exactly on postcode and number."""
    req = read(spark, data_dir, "nummeraanduiding").select(F.col("gid").alias("request_id"), "postcode",
                                                            "huisnummer")
    geo = published(spark, data_dir, "geo_adres", geocode_addresses, as_of, store).select(
        F.col("gid").alias("geo_gid"), F.col("postcode").alias("_pc"), F.col("huisnummer").alias("_hn"),
        "straatnaam", "huisletter", "toevoeging", "woonplaats", "x", "y")
    cond = (F.col("postcode") == F.col("_pc")) & (F.col("huisnummer") == F.col("_hn"))
    return req.join(geo, cond, "left").select("request_id", "postcode", "huisnummer", "geo_gid", "straatnaam",
                                              "huisletter", "toevoeging", "woonplaats", "x", "y")


def lookup_by_object(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                     store: Store | str | None = None) -> DataFrame:
    """Every unit row as a request for all published addresses of its object."""
    req = read(spark, data_dir, "verblijfsobject").select(F.col("gid").alias("request_id"),
                                                           F.col("identificatie").alias("object_id"))
    adr = published(spark, data_dir, "adres", address_list, as_of, store).select(F.col("gid").alias("address_gid"), "adresseerbaarobject",
                                                      "nummeraanduiding", "nevenadres", "label")
    return (req.join(adr, F.col("object_id") == F.col("adresseerbaarobject"), "left")
            .select("request_id", "object_id", "address_gid", "nummeraanduiding", "nevenadres", "label"))


def lookup_by_name(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                   store: Store | str | None = None) -> DataFrame:
    """Every distinct street name as a request against the street points."""
    names = read(spark, data_dir, "openbareruimte").select(F.col("openbareruimtenaam").alias("name")).distinct()
    pts = published(spark, data_dir, "geo_straatnaam", street_points, as_of, store).select(F.col("gid").alias("street_gid"), "straatnaam", "provincie",
                                                       "gemeente", "woonplaats", "x", "y")
    return (names.join(pts, F.col("name") == F.col("straatnaam"), "left")
            .select("name", "street_gid", "provincie", "gemeente", "woonplaats", "x", "y"))


def address_word_index(store: Store) -> DataFrame:
    """The word index of the address list that ``store`` last published; built
    when that list has none yet."""
    note = f"words of version {store.latest('adres').version}"
    built = store.latest("adres_words")
    if built is None or built.note != note:
        return store.publish("adres_words", word_blocks(store.table("adres").select("gid", "tokens")), note=note)
    return store.table("adres_words")


def search_addresses(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                     terms: Sequence[str] = ("Kerkstraat", "1"), store: Store | str | None = None) -> DataFrame:
    """Address-list rows whose tokens contain every word of ``terms``.

    A store that holds the list also keeps its word index, so later searches
    read the blocks of their words and the rows found."""
    # The terms are split as the labels were.
    wanted = spark.range(1).select(F.array_distinct(words(F.lit(" ".join(terms))))).first()[0]
    st = open_store(spark, data_dir, store, "adres")
    adr = published(spark, data_dir, "adres", address_list, as_of, st).select(
        "gid", "label", "openbareruimtenaam", "woonplaatsnaam", "postcode")
    if not wanted:
        return adr.limit(0)
    return adr.join(rows_with_words(address_word_index(st), wanted), "gid", "left_semi")


def within_box(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, store: Store | str | None = None) -> DataFrame:
    """Geocoded addresses inside the vertex bounding box of each current town."""
    towns = CUR.current_towns(read(spark, data_dir, "woonplaats"), as_of).filter(F.col("geovlak").isNotNull())
    boxes = towns.select(F.col("gid").alias("box_id"), vertex_bounds(F.col("geovlak")).alias("b")).select(
        "box_id", "b.xmin", "b.xmax", "b.ymin", "b.ymax")
    geo = published(spark, data_dir, "geo_adres", geocode_addresses, as_of, store).select(F.col("gid").alias("geo_gid"), "x", "y")
    cell = S.grid_cell_for_boxes(boxes)
    return S.points_in_boxes(boxes, geo, cell).select("box_id", "geo_gid", "x", "y")


def geocode_requests(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Exact address, else postcode6 point, else the town's postcode4 point."""
    st = open_store(spark, data_dir, None, "geocode")
    req = read(spark, data_dir, "nummeraanduiding").select(F.col("gid").alias("request_id"), "postcode",
                                                            "huisnummer")
    geo = geocode_addresses(spark, data_dir, as_of, store=st)
    pc6 = postcode6_points(spark, data_dir, as_of, store=st)
    pc4 = postcode4_points(spark, data_dir, as_of, store=st)
    # One row per lookup key (smallest gid), so the left joins never multiply.
    exact = geo.groupBy("postcode", "huisnummer").agg(F.min(F.struct("gid", "x", "y")).alias("e"))
    p6 = pc6.groupBy("postcode").agg(F.min(F.struct("gid", "x", "y")).alias("p6"))
    p4 = pc4.groupBy("postcode").agg(F.min(F.struct("gid", "x", "y")).alias("p4"))
    out = (req.join(exact, ["postcode", "huisnummer"], "left")
           .join(p6, "postcode", "left")
           .join(p4.withColumnRenamed("postcode", "_pc4"), F.substring("postcode", 1, 4) == F.col("_pc4"), "left"))
    pick = (F.when(F.col("e").isNotNull(), F.struct(F.lit("address").alias("precision"), F.col("e").alias("m")))
            .when(F.col("p6").isNotNull(), F.struct(F.lit("postcode6").alias("precision"), F.col("p6").alias("m")))
            .when(F.col("p4").isNotNull(), F.struct(F.lit("postcode4").alias("precision"), F.col("p4").alias("m")))
            .otherwise(F.struct(F.lit("none").alias("precision"),
                                F.lit(None).cast("struct<gid:bigint,x:double,y:double>").alias("m"))))
    return out.withColumn("_p", pick).select("request_id", "postcode", "huisnummer", F.col("_p.precision")
                                             .alias("precision"), F.col("_p.m.gid").alias("source_gid"),
                                             F.col("_p.m.x").alias("x"), F.col("_p.m.y").alias("y"))


def nearest_address(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """For each building, the nearest geocoded address (no distance limit)."""
    pand = read(spark, data_dir, "pand").filter(F.col("geovlak").isNotNull())
    queries = pand.select(F.col("gid").alias("qid"), polygon_stats(F.col("geovlak")).alias("c")).select(
        "qid", F.col("c.cx").alias("qx"), F.col("c.cy").alias("qy"))
    geo = geocode_addresses(spark, data_dir, as_of)
    targets = geo.filter(F.col("x").isNotNull() & F.col("y").isNotNull()).select(
        F.col("gid").alias("tid"), F.col("x").alias("tx"), F.col("y").alias("ty"))
    best = S.nearest_neighbours(queries, targets)
    info = geo.select(F.col("gid").alias("tid"), "straatnaam", "huisnummer", "woonplaats")
    return (best.join(info, "tid", "left")
            .select(F.col("qid").alias("request_id"), F.col("tid").alias("geo_gid"), "distance", "straatnaam",
                    "huisnummer", "woonplaats"))


def units_outside_town(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Main-address objects whose point is not inside their street's town polygon."""
    reg = partial(read, spark, data_dir)
    objects = CUR.current_objects(reg("verblijfsobject"), reg("ligplaats"), reg("standplaats"), as_of)
    numbers = CUR.current_house_numbers(reg("nummeraanduiding"), as_of)
    mains = A.main_addresses(objects, numbers)
    towns = CUR.current_towns(reg("woonplaats"), as_of, existing_only=True)
    resolved = A.resolve_hierarchy(numbers, CUR.current_streets(reg("openbareruimte"), as_of), towns,
                                   CUR.current_links(reg("gemeente_woonplaats"), as_of), reg("gemeente_provincie"))
    combos = (mains.join(resolved.select("number_gid", "town_gid"), "number_gid")
              .select("object_type", "object_gid", "number_gid", "town_gid", "x", "y").distinct())
    geom = towns.select(F.col("gid").alias("town_gid"), "geovlak")
    rows = combos.join(geom, "town_gid")
    inside = covers_point(F.col("geovlak"), F.col("x"), F.col("y"))
    dist = F.when(F.col("geovlak").isNotNull() & F.col("x").isNotNull() & F.col("y").isNotNull(),
                  boundary_distance(F.col("geovlak"), F.col("x"), F.col("y")))
    return rows.filter(~inside).select("object_type", "object_gid", "number_gid", "town_gid", "x", "y",
                                       dist.alias("distance"))


