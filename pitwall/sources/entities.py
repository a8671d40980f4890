"""One specification per landed entity.

Each specification carries everything the bronze and silver steps need:
the landing file pattern and format, the landing schema (columns bind by
position for CSV), the renames into silver names, the columns that must be
non-NULL, the business key, the title-cased columns, the within-batch
deduplication priority and the silver partition column.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LINEAGE = ("ingestion_timestamp", "source_file", "batch_id")
AUDIT = ("created_timestamp", "updated_timestamp")

_S = T.StringType()
_I = T.IntegerType()
_D = T.DoubleType()
_DT = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


NAME_STRUCT = _schema(("givenName", _S), ("familyName", _S))

SESSION_SCHEMA = _schema(
    ("date", _DT), ("raceName", _S), ("round", _I), ("season", _I), ("url", _S),
    ("constructorId", _S), ("driverId", _S), ("grid", _I), ("laps", _I), ("number", _I),
    ("points", _D), ("position", _I), ("positionText", _S), ("status", _S),
)

SESSION_RENAMES = {
    "date": "race_date", "raceName": "race_name", "constructorId": "constructor_id",
    "driverId": "driver_id", "grid": "grid_position", "laps": "completed_laps",
    "number": "car_number", "position": "finish_position", "positionText": "finish_position_text",
}

SESSION_SILVER = (
    "season", "round", "constructor_id", "driver_id", "race_date", "race_name",
    "grid_position", "completed_laps", "car_number", "points", "finish_position",
    "finish_position_text", "status",
)


@dataclass(frozen=True)
class Entity:
    """How one landed entity flows from landing files to a silver table."""

    name: str                      # silver/bronze table name, e.g. "results"
    file_format: str               # "csv" or "json"
    file_glob: str                 # file name pattern inside a batch folder
    schema: T.StructType           # landing schema, in landing column order
    renames: dict[str, str]        # landing name -> silver name
    silver_columns: tuple[str, ...]  # silver value columns, in output order (lineage follows)
    required: tuple[str, ...]      # silver columns that must be non-NULL
    key: tuple[str, ...]           # business key, silver names
    title_cased: tuple[str, ...] = ()
    strict: bool = True            # FAILFAST (strict) or PERMISSIVE read
    multiline: bool = False        # one JSON document per file
    optional_file: bool = False    # a batch may lack the file
    priority: tuple[tuple[str, bool], ...] = ()  # (column, descending) before the tie-break
    session_type: str | None = None
    trailing_columns: tuple[str, ...] = field(default=())  # silver columns after lineage

    @property
    def lines_table(self) -> str:
        """Name of the landed-line table holding this entity."""
        return {
            "results": "result_rows", "sprints": "sprint_rows", "drivers": "driver_rows",
            "constructors": "constructor_rows", "races": "race_rows", "circuits": "circuit_rows",
        }[self.name]

    @property
    def landing_columns(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.schema.fields)

    @property
    def required_landing(self) -> tuple[str, ...]:
        """Required columns under their landing names."""
        back = {v: k for k, v in self.renames.items()}
        return tuple(back.get(c, c) for c in self.required)

    @property
    def key_landing(self) -> tuple[str, ...]:
        back = {v: k for k, v in self.renames.items()}
        return tuple(back.get(c, c) for c in self.key)

    @property
    def output_columns(self) -> tuple[str, ...]:
        """Silver columns in table order, audit excluded."""
        return self.silver_columns + LINEAGE + self.trailing_columns


CIRCUITS = Entity(
    name="circuits", file_format="csv", file_glob="circuits.csv",
    schema=_schema(("circuitId", _S), ("url", _S), ("circuitName", _S), ("lat", _D),
                   ("long", _D), ("locality", _S), ("country", _S)),
    renames={"circuitId": "circuit_id", "circuitName": "circuit_name", "lat": "latitude",
             "long": "longitude"},
    silver_columns=("circuit_id", "circuit_name", "latitude", "longitude", "locality", "country"),
    required=("circuit_id",), key=("circuit_id",),
    title_cased=("circuit_name", "locality"), strict=False,
)

RACES = Entity(
    name="races", file_format="csv", file_glob="races.csv",
    schema=_schema(("season", _I), ("round", _I), ("url", _S), ("raceName", _S),
                   ("date", _DT), ("circuitId", _S)),
    renames={"raceName": "race_name", "date": "race_date", "circuitId": "circuit_id"},
    silver_columns=("season", "round", "race_name", "race_date", "circuit_id"),
    required=("season", "round", "circuit_id"), key=("season", "round"),
    title_cased=("race_name",),
)

CONSTRUCTORS = Entity(
    name="constructors", file_format="json", file_glob="constructors.json",
    schema=_schema(("constructorId", _S), ("name", _S), ("nationality", _S), ("url", _S)),
    renames={"constructorId": "constructor_id", "name": "constructor_name"},
    silver_columns=("constructor_id", "constructor_name", "nationality"),
    required=("constructor_id",), key=("constructor_id",), title_cased=("nationality",),
)

DRIVERS = Entity(
    name="drivers", file_format="json", file_glob="drivers.json",
    schema=_schema(("driverId", _S), ("name", NAME_STRUCT), ("dateOfBirth", _DT),
                   ("nationality", _S), ("url", _S)),
    renames={"driverId": "driver_id", "dateOfBirth": "date_of_birth"},
    silver_columns=("driver_id", "date_of_birth", "nationality"),
    required=("driver_id",), key=("driver_id",), title_cased=("nationality", "driver_name"),
    trailing_columns=("driver_name",),
)

RESULTS = Entity(
    name="results", file_format="json", file_glob="results_*",
    schema=SESSION_SCHEMA, renames=SESSION_RENAMES, silver_columns=SESSION_SILVER,
    required=("season", "round", "constructor_id", "driver_id"),
    key=("season", "round", "constructor_id", "driver_id"), title_cased=("race_name",),
    priority=(("points", True), ("finish_position", False)),
    session_type="RACE",
)

SPRINTS = Entity(
    name="sprints", file_format="json", file_glob="sprints_*",
    schema=SESSION_SCHEMA, renames=SESSION_RENAMES, silver_columns=SESSION_SILVER,
    required=("season", "round", "constructor_id", "driver_id"),
    key=("season", "round", "constructor_id", "driver_id"), title_cased=("race_name",),
    multiline=True, priority=(("points", True), ("finish_position", False)),
    session_type="SPRINT",
)

ENTITIES: dict[str, Entity] = {
    e.name: e for e in (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, SPRINTS)
}


def bronze_schema(entity: Entity) -> T.StructType:
    """Landing schema plus lineage; batch_id is kept a string."""
    return T.StructType(
        list(entity.schema.fields)
        + [T.StructField("ingestion_timestamp", T.TimestampType(), True),
           T.StructField("source_file", _S, True),
           T.StructField("batch_id", _S, True)]
    )
