"""Address queries: current records, resolution and the address tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adresreg.functions.temporal import is_current
from adresreg.operators import addresses as A
from adresreg.operators import current as CUR
from adresreg.operators.cleaning import union_all
from adresreg.operators.ordering import number_rows_by
from adresreg.plans.common import open_store, read
from adresreg.plans.derived import publish_numbered
from adresreg.sources.store import Store
from adresreg.sources.tables import TableFolder
from adresreg.spec import DEFAULT_AS_OF, REGISTER_TABLES

ROWS_PER_TASK = 250_000  # of the largest table, where whole tables are joined by id


def _reg(spark, data_dir):
    return TableFolder(spark, data_dir)


def valid_as_of(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Register rows of all eight tables valid at ``as_of``."""
    return union_all([CUR.valid_as_of(read(spark, data_dir, n), as_of)
                      .select(F.lit(n).alias("table_name"), "gid", "identificatie") for n in REGISTER_TABLES])


def current_house_numbers(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return CUR.current_house_numbers(read(spark, data_dir, "nummeraanduiding"), as_of)


def current_objects(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    r = _reg(spark, data_dir)
    return CUR.current_objects(r("verblijfsobject"), r("ligplaats"), r("standplaats"), as_of)


def current_towns(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return CUR.town_overview(read(spark, data_dir, "woonplaats"), as_of)


def conform_address(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return CUR.conform_address(current_house_numbers(spark, data_dir, as_of))


def _resolved(register, as_of, existing_towns=True):
    towns = CUR.current_towns(register("woonplaats"), as_of, existing_only=existing_towns)
    links = CUR.current_links(register("gemeente_woonplaats"), as_of)
    munis = register("gemeente_provincie")
    numbers = CUR.current_house_numbers(register("nummeraanduiding"), as_of)
    streets = CUR.current_streets(register("openbareruimte"), as_of)
    return A.resolve_hierarchy(numbers, streets, towns, links, munis), (towns, links, munis)


def resolve_hierarchy(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each current house number resolved up to its province."""
    resolved, _ = _resolved(_reg(spark, data_dir), as_of)
    return resolved.select(*A.HIERARCHY_COLUMNS)


def override_locality(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The resolved numbers with the own-town override applied per name."""
    resolved, (towns, links, munis) = _resolved(_reg(spark, data_dir), as_of)
    out = A.override_locality(resolved, A.own_town_chain(towns, links, munis))
    return out.select("number_gid", "street_gid", "town_gid", "link_gid", "woonplaatsnaam", "gemeentenaam",
                      "provincienaam", "overridden")


def _objects_numbers(register, as_of):
    objects = CUR.current_objects(register("verblijfsobject"), register("ligplaats"), register("standplaats"),
                                  as_of)
    numbers = CUR.current_house_numbers(register("nummeraanduiding"), as_of)
    links = register("adresseerbaarobjectnevenadres").filter(is_current(as_of))
    return objects, numbers, links


def main_addresses(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    objects, numbers, _ = _objects_numbers(_reg(spark, data_dir), as_of)
    return A.main_addresses(objects, numbers)


def secondary_addresses(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                        check_type: bool = True) -> DataFrame:
    objects, numbers, links = _objects_numbers(_reg(spark, data_dir), as_of)
    return A.secondary_addresses(links, objects, numbers, check_type).drop("typeadresseerbaarobject")


def secondary_type_mismatches(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Secondary addresses of berths and pitches whose number names another type."""
    objects, numbers, links = _objects_numbers(_reg(spark, data_dir), as_of)
    rows = A.secondary_addresses(links, objects, numbers, False)
    expected = F.when(F.col("object_type") == "LIG", F.lit("Ligplaats")).when(
        F.col("object_type") == "STA", F.lit("Standplaats"))
    bad = (F.col("object_type").isin("LIG", "STA")
           & ~F.coalesce(F.col("typeadresseerbaarobject") == expected, F.lit(False)))
    return rows.filter(bad).select("object_type", "link_gid", "adresseerbaarobject", "number_gid",
                                   "nummeraanduiding", "typeadresseerbaarobject")


def address_list_rows(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Unpublished address-list rows (no gid)."""
    return A.address_rows(_reg(spark, data_dir), as_of)


def address_list(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, refresh_no: int = 3,
                 store: Store | str | None = None) -> DataFrame:
    """The published address list, numbered and stamped, as a new snapshot."""
    st = open_store(spark, data_dir, store, "adres")
    return publish_numbered(st, "adres", A.address_places(st.table, as_of), A.address_order(), refresh_no, A.labelled)


def geocode_addresses(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, refresh_no: int = 4,
                      store: Store | str | None = None) -> DataFrame:
    """The geocoding address table, numbered and stamped, as a new snapshot."""
    st = open_store(spark, data_dir, store, "geo_adres")
    return publish_numbered(st, "geo_adres", A.geocode_rows(st.table, as_of), A.GEOCODE_ORDER, refresh_no)


def address_search_vector(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """gid, label and tokens of every address-list row."""
    return address_list(spark, data_dir, as_of).select("gid", "label", "tokens")


def number_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every house-number row numbered densely by postcode, number, letter,
    suffix, then gid."""
    t = read(spark, data_dir, "nummeraanduiding").select("gid", "postcode", "huisnummer", "huisletter",
                                                         "huisnummertoevoeging")
    out = number_rows_by(t, ["postcode", "huisnummer", "huisletter", "huisnummertoevoeging", "gid"], name="n")
    return out.select("gid", "n")


def address_counts_by_area(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Address counts per province, municipality and town with subtotals."""
    rows = A.address_rows(_reg(spark, data_dir), as_of)
    # rollup keeps partial aggregation; grouping_id tells the levels apart.
    agg = rows.rollup("provincienaam", "gemeentenaam", "woonplaatsnaam").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("addresses"),
        F.sum(F.when(~F.col("nevenadres"), 1).otherwise(0)).alias("main_addresses"),
        F.sum(F.when(F.col("nevenadres"), 1).otherwise(0)).alias("secondary_addresses"),
        F.countDistinct("adresseerbaarobject").alias("objects"),
    )
    level = (F.when(F.col("_g") == 0, "town").when(F.col("_g") == 1, "municipality")
             .when(F.col("_g") == 3, "province").otherwise("total"))
    return agg.select(level.alias("level"), "provincienaam", "gemeentenaam", "woonplaatsnaam",
                      F.col("addresses").cast("long"), F.coalesce("main_addresses", F.lit(0)).cast("long")
                      .alias("main_addresses"),
                      F.coalesce("secondary_addresses", F.lit(0)).cast("long").alias("secondary_addresses"),
                      F.col("objects").cast("long"))


def approx_distinct_addresses(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                              rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct addresses per municipality."""
    rows = A.address_rows(_reg(spark, data_dir), as_of)
    ident = F.struct("openbareruimtenaam", "huisnummer", "huisletter", "huisnummertoevoeging", "postcode",
                     "woonplaatsnaam")
    return rows.groupBy("gemeentenaam").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        # JSON text keeps NULL parts apart ({"a":null,"b":"x"} differs from {"a":"x","b":null}).
        F.approx_count_distinct(F.to_json(ident, {"ignoreNullFields": "false"}), rsd).cast("double")
        .alias("approx_addresses"))


def _first_per_identity(listed: DataFrame) -> DataFrame:
    ident = ["adresseerbaarobject", "nummeraanduiding", "nevenadres"]
    best = listed.groupBy(*ident).agg(F.min(F.struct("gid", "label", "postcode", "x", "y", "z")).alias("r"))
    return best.select(*ident, "r.label", "r.postcode", "r.x", "r.y", "r.z")


def address_list_diff(spark: SparkSession, data_dir: str, t1="2025-01-01 00:00:00",
                      t2="2026-01-01 00:00:00") -> DataFrame:
    """Addresses added, removed or changed between two instants."""
    st = open_store(spark, data_dir, None, "adres-diff")
    a = _first_per_identity(address_list(spark, data_dir, t1, store=st))
    st2 = open_store(spark, data_dir, None, "adres-diff")
    b = _first_per_identity(address_list(spark, data_dir, t2, store=st2))
    ident = ["adresseerbaarobject", "nummeraanduiding", "nevenadres"]
    a = a.select(*ident, *[F.col(c).alias(f"{c}_t1") for c in ("label", "postcode", "x", "y", "z")],
                 F.lit(True).alias("_in1"))
    b = b.select(*ident, *[F.col(c).alias(f"{c}_t2") for c in ("label", "postcode", "x", "y", "z")],
                 F.lit(True).alias("_in2"))
    j = a.alias("a").join(b.alias("b"), [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ident], "full")
    same = None
    for c in ("label", "postcode", "x", "y", "z"):
        e = F.col(f"{c}_t1").eqNullSafe(F.col(f"{c}_t2"))
        same = e if same is None else same & e
    change = (F.when(F.col("_in1").isNull(), "added").when(F.col("_in2").isNull(), "removed")
              .when(~same, "changed"))
    return (j.select(*[F.coalesce(F.col(f"a.{c}"), F.col(f"b.{c}")).alias(c) for c in ident], change.alias("change"),
                     "label_t1", "label_t2", "postcode_t1", "postcode_t2")
            .filter(F.col("change").isNotNull()))


def addresses_changed_between(spark: SparkSession, data_dir: str, t1="2025-01-01 00:00:00",
                              t2="2026-01-01 00:00:00") -> DataFrame:
    """House-number records that appeared, disappeared or changed address fields."""
    t = read(spark, data_dir, "nummeraanduiding")
    fields = ["huisnummer", "huisletter", "huisnummertoevoeging", "postcode", "gerelateerdeopenbareruimte",
              "gerelateerdewoonplaats"]

    def latest(at, tag):
        cur = CUR.current_house_numbers(t, at)
        best = cur.groupBy("identificatie").agg(F.max(F.struct("gid", *fields)).alias("r"))
        return best.select("identificatie", F.col("r.gid").alias(f"gid_{tag}"),
                           *[F.col(f"r.{c}").alias(f"{c}_{tag}") for c in fields])

    j = latest(t1, "t1").join(latest(t2, "t2"), "identificatie", "full")
    same = None
    for c in fields:
        e = F.col(f"{c}_t1").eqNullSafe(F.col(f"{c}_t2"))
        same = e if same is None else same & e
    change = (F.when(F.col("gid_t1").isNull(), "added").when(F.col("gid_t2").isNull(), "removed")
              .when(~same, "changed"))
    return (j.select("identificatie", change.alias("change"), "gid_t1", "gid_t2", "postcode_t1", "postcode_t2")
            .filter(F.col("change").isNotNull()))


def orphan_references(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Current records whose references resolve to nothing current."""
    r = _reg(spark, data_dir)
    # Ids shrink so much when they are moved that adaptive execution would give
    # one task many millions of them to sort.
    tasks = 1 + max(r(n).count() for n in ("nummeraanduiding", "verblijfsobject")) // ROWS_PER_TASK
    objects, numbers, links = _objects_numbers(r, as_of)
    streets = CUR.current_streets(r("openbareruimte"), as_of)
    towns_all = CUR.current_towns(r("woonplaats"), as_of)
    towns = CUR.current_towns(r("woonplaats"), as_of, existing_only=True)
    tlinks = CUR.current_links(r("gemeente_woonplaats"), as_of)
    munis = r("gemeente_provincie")

    def missing(rows, ref_col, targets, target_col, check, table, ident="identificatie", large=False):
        rows, keys = rows.filter(F.col(ref_col).isNotNull()), targets.select(F.col(target_col).alias("_ref"))
        if large:
            rows = rows.select("gid", *{ident, ref_col}).repartition(tasks, ref_col)
            keys = keys.repartition(tasks, "_ref")
        bad = rows.join(keys, F.col(ref_col) == F.col("_ref"), "left_anti")
        return bad.select(F.lit(check).alias("check"), F.lit(table).alias("table_name"), "gid",
                          F.col(ident).cast("decimal(16,0)").alias("identificatie"),
                          F.col(ref_col).cast("decimal(16,0)").alias("reference"))

    obj_rows = objects.select("gid", "identificatie", "hoofdadres", "object_type")
    parts = []
    for tag, table in (("VBO", "verblijfsobject"), ("LIG", "ligplaats"), ("STA", "standplaats")):
        parts.append(missing(obj_rows.filter(F.col("object_type") == tag), "hoofdadres", numbers, "identificatie",
                             "object_main", table, large=True))
    parts.append(missing(numbers, "gerelateerdeopenbareruimte", streets, "identificatie", "number_street",
                         "nummeraanduiding", large=True))
    parts.append(missing(streets, "gerelateerdewoonplaats", towns, "identificatie", "street_town",
                         "openbareruimte"))
    parts.append(missing(towns.withColumn("_self", F.col("identificatie")), "_self", tlinks, "woonplaatscode",
                         "town_link", "woonplaats"))
    parts.append(missing(tlinks, "gemeentecode", munis, "gemeentecode", "link_municipality",
                         "gemeente_woonplaats", ident="woonplaatscode"))
    parts.append(missing(numbers, "gerelateerdewoonplaats", towns_all, "identificatie", "own_town",
                         "nummeraanduiding"))
    parts.append(missing(links, "identificatie", objects, "identificatie", "link_object",
                         "adresseerbaarobjectnevenadres", large=True))
    parts.append(missing(links, "nevenadres", numbers, "identificatie", "link_number",
                         "adresseerbaarobjectnevenadres", large=True))
    return union_all(parts)
