"""Declared schemas of the register and a reader for a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_COMMON = (
    "gid BIGINT, identificatie DECIMAL(16,0), aanduidingrecordinactief BOOLEAN, "
    "aanduidingrecordcorrectie INT, officieel BOOLEAN, inonderzoek BOOLEAN, "
    "documentnummer STRING, documentdatum DATE"
)
_VALID = "begindatumtijdvakgeldigheid TIMESTAMP_NTZ, einddatumtijdvakgeldigheid TIMESTAMP_NTZ, file_id INT"
_MPOLY = "ARRAY<ARRAY<ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>>>>"

# Declared schema of every register table, columns in table order.
SCHEMAS = {
    "nummeraanduiding": (
        f"{_COMMON}, huisnummer DECIMAL(5,0), huisletter STRING, huisnummertoevoeging STRING, "
        "postcode STRING, nummeraanduidingstatus STRING, typeadresseerbaarobject STRING, "
        f"gerelateerdeopenbareruimte DECIMAL(16,0), gerelateerdewoonplaats DECIMAL(16,0), {_VALID}"
    ),
    "verblijfsobject": (
        f"{_COMMON}, verblijfsobjectstatus STRING, oppervlakteverblijfsobject INT, "
        "gebruiksdoel ARRAY<STRING>, hoofdadres DECIMAL(16,0), "
        f"geopunt STRUCT<x: DOUBLE, y: DOUBLE, z: DOUBLE>, {_VALID}"
    ),
    "ligplaats": f"{_COMMON}, ligplaatsstatus STRING, hoofdadres DECIMAL(16,0), geovlak {_MPOLY}, {_VALID}",
    "standplaats": f"{_COMMON}, standplaatsstatus STRING, hoofdadres DECIMAL(16,0), geovlak {_MPOLY}, {_VALID}",
    "pand": f"{_COMMON}, pandstatus STRING, bouwjaar INT, geovlak {_MPOLY}, {_VALID}",
    "openbareruimte": (
        f"{_COMMON}, openbareruimtenaam STRING, openbareruimtestatus STRING, openbareruimtetype STRING, "
        f"gerelateerdewoonplaats DECIMAL(16,0), verkorteopenbareruimtenaam STRING, {_VALID}"
    ),
    "woonplaats": f"{_COMMON}, woonplaatsnaam STRING, woonplaatsstatus STRING, geovlak {_MPOLY}, {_VALID}",
    "adresseerbaarobjectnevenadres": (
        "gid BIGINT, identificatie DECIMAL(16,0), aanduidingrecordinactief BOOLEAN, "
        f"aanduidingrecordcorrectie INT, nevenadres DECIMAL(16,0), {_VALID}"
    ),
    "gemeente_woonplaats": (
        "gid BIGINT, woonplaatscode DECIMAL(16,0), gemeentecode INT, "
        "begindatumtijdvakgeldigheid TIMESTAMP_NTZ, einddatumtijdvakgeldigheid TIMESTAMP_NTZ, status STRING"
    ),
    "gemeente_provincie": "gemeentecode INT, gemeentenaam STRING, provinciecode INT, provincienaam STRING",
    "delivery_file": (
        "file_id INT, file_type STRING, file_status STRING, update_url STRING, modify_dt TIMESTAMP, "
        "downloaded_name STRING, log_file_name STRING"
    ),
    "ledger_event": (
        "event_id BIGINT, event_time TIMESTAMP, action STRING, file_id INT, update_url STRING, "
        "file_status STRING, downloaded_name STRING, log_file_name STRING"
    ),
}


def columns_of(name: str) -> list[str]:
    """Column names of a register table in table order."""
    names, depth, field = [], 0, ""
    for ch in SCHEMAS[name] + ",":
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            names.append(field.split()[0])
            field = ""
        else:
            field += ch
    return names


class TableFolder:
    """Reads the register's tables stored as ``{folder}/{name}.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def __call__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")
