"""Table layouts of the register: record keys, statuses and table groups."""

from __future__ import annotations

from dataclasses import dataclass

# The record key of every versioned register table, in key order.
KEY = (
    "identificatie",
    "aanduidingrecordinactief",
    "aanduidingrecordcorrectie",
    "begindatumtijdvakgeldigheid",
)
BEGIN = "begindatumtijdvakgeldigheid"
END = "einddatumtijdvakgeldigheid"
INACTIVE = "aanduidingrecordinactief"


@dataclass(frozen=True)
class TableSpec:
    """A register table: its name, record key (empty when unkeyed) and
    whether its rows carry the delivery that appended them."""

    name: str
    key: tuple[str, ...] = KEY
    has_file_id: bool = True

    @property
    def keyed(self) -> bool:
        return bool(self.key)


# The seven tables that cleaning de-duplicates, in processing order.
KEYED_TABLES = (
    "nummeraanduiding",
    "verblijfsobject",
    "ligplaats",
    "standplaats",
    "openbareruimte",
    "woonplaats",
    "pand",
)
LINK_TABLE = "adresseerbaarobjectnevenadres"
# The eight tables appended per delivery (each row has a file_id).
REGISTER_TABLES = KEYED_TABLES + (LINK_TABLE,)
# Tables with a gid surrogate whose statistics are recorded per delivery.
TOWN_LINK_TABLE = "gemeente_woonplaats"
STATS_TABLES = REGISTER_TABLES + (TOWN_LINK_TABLE,)

SPECS = {name: TableSpec(name) for name in KEYED_TABLES}
SPECS[LINK_TABLE] = TableSpec(LINK_TABLE, key=())
SPECS[TOWN_LINK_TABLE] = TableSpec(TOWN_LINK_TABLE, key=(), has_file_id=False)

# Status values the address tables filter on.
NUMBER_ISSUED = "Naamgeving uitgegeven"
NUMBER_WITHDRAWN = "Naamgeving ingetrokken"
STREET_ISSUED = "Naamgeving uitgegeven"
TOWN_DESIGNATED = "Woonplaats aangewezen"
PLACE_DESIGNATED = "Plaats aangewezen"
# Unit statuses that mean the unit does not exist (any other status exists).
UNIT_NOT_EXISTING = (
    "Niet gerealiseerd verblijfsobject",
    "Verblijfsobject ingetrokken",
    "Verblijfsobject ten onrechte opgevoerd",
)
# Building statuses that mean there is no building: never built, only permitted, or demolished.
BUILDING_NOT_STANDING = ("Niet gerealiseerd pand", "Bouwvergunning verleend", "Pand gesloopt")

# Delivery ledger domains.
FILE_TYPES = ("BAG",)
FILE_STATUSES = ("Registered", "Downloaded", "Updated", "Error", "Archived")
# A delivery in one of these states has been loaded and has statistics.
PROCESSED_STATUSES = ("Updated", "Archived")
LEDGER_COLUMNS = (
    "file_id",
    "file_type",
    "file_status",
    "update_url",
    "modify_dt",
    "downloaded_name",
    "log_file_name",
)
FIRST_FILE_ID = 1001

DEFAULT_AS_OF = "2026-01-01 00:00:00"
