"""Schemas, keys and constraints of the stored tables, and schemas of the raw input files."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

_LOAD_COLUMNS = {"line_no", "offered", "reason"}


@dataclass(frozen=True)
class ForeignKey:
    """A column that references the primary key column of the same name in ``parent``."""

    column: str
    parent: str
    cascade: bool = False


@dataclass(frozen=True)
class Table:
    """A table schema: its columns (name to SQL type) and the constraints enforced on load."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    required: tuple[str, ...] = ()

    @classmethod
    def from_dict(cls, definition: Mapping) -> Table:
        """Build a table schema from a parsed JSON definition."""
        foreign_keys = tuple(
            ForeignKey(**fk) for fk in definition.get("foreign_keys", ())
        )
        tuple_fields = {
            name: tuple(definition.get(name, ())) for name in ("key", "required")
        }
        return cls(**{**definition, **tuple_fields, "foreign_keys": foreign_keys})

    def check_against(self, known_tables: Mapping[str, Table]) -> None:
        """Validate this definition against ``known_tables``, raising ``ValueError`` if invalid."""
        if not all(
            re.fullmatch("[a-z][a-z0-9_]*", name) for name in (self.name, *self.columns)
        ):
            raise ValueError(
                f"{self.name}: names must be lower-case letters, digits and _."
            )
        if reserved_cols := _LOAD_COLUMNS & self.columns.keys():
            raise ValueError(
                f"{self.name}: loads need the column names {sorted(reserved_cols)}."
            )
        fk_cols = [fk.column for fk in self.foreign_keys]
        constrained_cols = {*self.key, *self.required, *self.max_lengths, *fk_cols}
        if not self.key or not constrained_cols <= self.columns.keys():
            raise ValueError(
                f"{self.name} needs a key, and its rules must name its own columns."
            )
        for fk in self.foreign_keys:
            if fk.parent not in known_tables or known_tables[fk.parent].key != (
                fk.column,
            ):
                raise ValueError(
                    f"{self.name}.{fk.column} is not the key of {fk.parent}."
                )

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )


# Age bands in feed format and in group code format, and the sexes that are broken down by band.
AGE_LABELS = ("A00-A04", "A05-A14", "A15-A34", "A35-A59", "A60-A79", "A80+")
AGE_BANDS = ("00_04", "05_14", "15_34", "35_59", "60_79", "80_pl")
SEXES = ("m", "w")

# Maps each column of the wide population file to its demographic group code.
POPULATION_COLUMNS = {
    f"{sex}_{index}": sex + band
    for sex in SEXES
    for index, band in enumerate(AGE_BANDS)
}

# Map each measure (cases, deaths, recoveries) to its table and to its source field in the feed.
MEASURE_TABLES = {"faelle": "fall", "todesfaelle": "todesfall", "genesen": "genesen"}
MEASURE_FIELDS = {
    "faelle": "anzahlfall",
    "todesfaelle": "anzahltodesfall",
    "genesen": "anzahlgenesen",
}
MEASURES = tuple(MEASURE_TABLES)

_DISTRICT_FOREIGN_KEY = ForeignKey("krs", "kreis", cascade=True)

STATES = Table(
    "land",
    {"land": "string", "land_name": "string"},
    key=("land",),
    max_lengths={"land": 2, "land_name": 255},
)
DISTRICTS = Table(
    "kreis",
    {"krs": "bigint", "land": "string", "kreis_name": "string"},
    key=("krs",),
    foreign_keys=(ForeignKey("land", "land"),),
    max_lengths={"land": 2, "kreis_name": 255},
)
POSTCODES = Table("gebiet", {"plz": "bigint"}, key=("plz",))
DISTRICT_POSTCODES = Table(
    "kreis_2_gebiet",
    {"krs": "bigint", "plz": "bigint"},
    key=("krs", "plz"),
    foreign_keys=(_DISTRICT_FOREIGN_KEY, ForeignKey("plz", "gebiet", cascade=True)),
)
GROUPS = Table(
    "bev_gruppe",
    {"bev": "string", "geschlecht": "string", "alter_von": "int", "alter_bis": "int"},
    key=("bev",),
    max_lengths={"bev": 6, "geschlecht": 1},
)
POPULATION = Table(
    "bevoelkerung",
    {"krs": "bigint", "bev": "string", "anzahl": "bigint"},
    key=("krs", "bev"),
    foreign_keys=(_DISTRICT_FOREIGN_KEY, ForeignKey("bev", "bev_gruppe", cascade=True)),
    max_lengths={"bev": 6},
)
REPORTS = Table(
    "meldung",
    {"ref": "bigint", "krs": "bigint", "bev": "string", "datum": "date"},
    key=("ref",),
    foreign_keys=(_DISTRICT_FOREIGN_KEY, ForeignKey("bev", "bev_gruppe")),
    max_lengths={"bev": 6},
)
COUNTS = tuple(
    Table(
        name,
        {"ref": "bigint", "anzahl": "bigint"},
        key=("ref",),
        foreign_keys=(ForeignKey("ref", "meldung", cascade=True),),
    )
    for name in MEASURE_TABLES.values()
)
HOSPITALS = Table(
    "krankenhaeuser",
    {"file_name": "string", "krs": "bigint", "anzahl": "bigint", "betten": "bigint"},
    key=("file_name", "krs"),
    foreign_keys=(_DISTRICT_FOREIGN_KEY,),
)

DIMENSIONS = (STATES, POSTCODES, GROUPS, DISTRICTS, DISTRICT_POSTCODES, POPULATION)
FACTS = (REPORTS, *COUNTS)

# In dependency order: parent tables precede the tables that reference them.
TABLES = {table.name: table for table in (*DIMENSIONS, *FACTS, HOSPITALS)}


def _define_raw_table(name: str, *fields: str) -> Table:
    """Define a raw file schema: string fields and a unique ``line_no`` that records line order."""
    return Table(
        name, {"line_no": "bigint", **dict.fromkeys(fields, "string")}, key=("line_no",)
    )


CASE_FEED = _define_raw_table(
    "case_feed",
    "fid",
    "bundesland",
    "landkreis",
    "altersgruppe",
    "geschlecht",
    "anzahlfall",
    "anzahltodesfall",
    "meldedatum",
    "idlandkreis",
    "anzahlgenesen",
    "hinweis",
)
POSTCODE_FILE = _define_raw_table(
    "postcode_file",
    "zipcode",
    "place",
    "state",
    "state_code",
    "community",
    "community_code",
)
POPULATION_FILE = _define_raw_table("population_wide", "krs", *POPULATION_COLUMNS)
HOSPITAL_LINES = _define_raw_table("hospital_lines", "file_name", "line_text")

DELIVERIES = {
    table.name: table
    for table in (CASE_FEED, POSTCODE_FILE, POPULATION_FILE, HOSPITAL_LINES)
}
