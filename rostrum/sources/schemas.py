"""Table schemas, defined as mappings from column name to Spark SQL type."""

from collections.abc import Collection, Iterable, Mapping

Schema = Mapping[str, str]

RESULTS = {
    "result_id": "bigint",
    "race_id": "bigint",
    "driver_id": "bigint",
    "constructor_id": "bigint",
    "number": "string",
    "grid": "int",
    "position": "string",
    "position_text": "string",
    "position_order": "int",
    "points": "double",
    "laps": "int",
    "time": "string",
    "milliseconds": "string",
    "fastest_lap": "string",
    "fastest_lap_time": "string",
    "status_id": "bigint",
}
TIMESTAMPED_RESULTS = {**RESULTS, "recorded_at": "timestamp"}
RACES = {
    "race_id": "bigint",
    "year": "int",
    "round": "int",
    "circuit_id": "bigint",
    "name": "string",
    "date": "string",
}
QUALIFYING = {
    "qualify_id": "bigint",
    "race_id": "bigint",
    "driver_id": "bigint",
    "constructor_id": "bigint",
    "position": "int",
}
DRIVERS = {
    "driver_id": "bigint",
    "driver_ref": "string",
    "code": "string",
    "nationality": "string",
}
CONSTRUCTORS = {
    "constructor_id": "bigint",
    "constructor_ref": "string",
    "name": "string",
    "nationality": "string",
    "url": "string",
}
CIRCUITS = {
    "circuit_id": "bigint",
    "circuit_ref": "string",
    "name": "string",
    "location": "string",
    "country": "string",
    "lat": "double",
    "lng": "double",
    "alt": "int",
    "url": "string",
}
STATUSES = {"status_id": "bigint", "status": "string"}
RESULT_LINES = {
    "line_id": "bigint",
    "file_name": "string",
    "line_no": "int",
    "line": "string",
    "sent_at": "timestamp",
}
SCORE_LOG = {
    "score_id": "bigint",
    "model": "string",
    "race_id": "bigint",
    "driver_id": "bigint",
    "year": "int",
    "circuit_id": "bigint",
    "p": "double",
    "y": "int",
    "scored_at": "timestamp",
}

# The six source tables used to build the entry table.
SOURCES = {
    "race_results": RESULTS,
    "races": RACES,
    "qualifying": QUALIFYING,
    "drivers": DRIVERS,
    "constructors": CONSTRUCTORS,
    "circuits": CIRCUITS,
}

# Result columns retained in the entry table; also the fields of a correction line, in order.
PARSED_RESULTS = {
    "result_id": "bigint",
    "race_id": "bigint",
    "driver_id": "bigint",
    "constructor_id": "bigint",
    "grid": "int",
    "position": "int",
    "position_text": "string",
    "position_order": "int",
    "points": "double",
    "status_id": "bigint",
}
ENTRIES = {
    **PARSED_RESULTS,
    "year": "int",
    "round": "int",
    "circuit_id": "bigint",
    "name": "string",
    "date": "string",
    "circuit_name": "string",
    "location": "string",
    "country": "string",
    "qpos": "int",
    "driver_ref": "string",
    "code": "string",
    "nationality": "string",
    "constructor_name": "string",
}


def to_ddl(schema: Schema) -> str:
    """Convert ``schema`` to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def require_columns(
    columns: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    """Raise ``ValueError`` listing any required columns missing from ``columns``."""
    columns = set(columns)
    missing = [name for name in required if name not in columns]
    if missing:
        raise ValueError(f"Columns missing from {source_name}: {', '.join(missing)}")


def available_columns(
    columns: Iterable[str], schema: Schema, optional: Collection[str], source_name: str
) -> Schema:
    """Return ``schema`` restricted to ``columns``. Only ``optional`` columns may be missing."""
    columns = set(columns)
    require_columns(
        columns, (name for name in schema if name not in optional), source_name
    )
    return {name: dtype for name, dtype in schema.items() if name in columns}
