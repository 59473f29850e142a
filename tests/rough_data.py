"""Generate test tables with the dirtiest data the inputs may contain. All values are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rostrum.sources import schemas

NAN = float("nan")
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
# Deliberately corrupted text.
EDGE_CASE_NAMES = [
    *["", " ", "\\N", "NA", "Alba", "alba", " Alba "],
    *["Zo\u00eb", "Zoe\u0308", "\uff21", "\U0001f3c1"],
    *['say "hi"', '"', "a,b", "back\\", '\\"'],
    *["two\nlines", "dos\r\nlines", "cr\ronly", "#1", "\t"],
    "long " * 1000,
]
NUMERIC_STRINGS = [
    "3",
    " 3\t",
    "+3",
    "03",
    "3.0",
    "3e0",
    "3.",
    ".5",
    "-3",
    "3d",
    "3,0",
    "NaN",
    "1e999",
    "",
]
MODELS = ["atlas", "Atlas ", "", "a/b=c", "\U0001f3c1", "\uff21", "1"]
INVALID_LINES = [
    "",
    "1;2;3",
    '1,2,3,4,5,6,"R,8,9,10',
    "x,2,3,4,5,6,7,8,9,10",
    "1," * 10 + "1",
]
TEXT_FIELDS = ['"R"', '""', "\\N", '"\\N"', '"a, ""b"""', " x ", '"' + "y" * 2000 + '"']
YEARS = [2016, 2017, 2018, 2018, 2019, 2020, 2021, 2022, 2023, 2024, 2026]
# Includes a negative ID and two IDs that collide when cast to double.
DRIVER_IDS = [-4, *range(1, 38), 2**53, 2**53 + 1]


def write_table(
    data_dir: Path, table_name: str, schema: schemas.Schema, rows: list[dict]
) -> None:
    """Write rows to ``<table_name>.parquet``, filling missing columns with nulls."""
    arrow_schema = pa.schema(
        [(column, ARROW_TYPES[dtype]) for column, dtype in schema.items()]
    )
    pq.write_table(
        pa.Table.from_pylist(rows, arrow_schema), data_dir / f"{table_name}.parquet"
    )


class _DirtyDataGenerator(random.Random):
    def hot(self, values):
        """Simulate skew: return the first value with probability 1/3, otherwise sample uniformly."""
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def moment(self) -> datetime:
        """Return a timestamp near a year boundary, where time zones and week boundaries matter."""
        offset_hours = self.choice([-169, -168, -1, 0, 0, 1, 12, 168])
        return datetime(self.randint(2017, 2025), 1, 1, tzinfo=UTC) + timedelta(
            hours=offset_hours
        )

    def starter(self, race_id_limit: int) -> dict:
        return {
            "race_id": self.hot([7, *range(1, race_id_limit)]),
            "driver_id": self.hot(DRIVER_IDS),
            "constructor_id": self.hot(range(1, 14)),
        }

    def result(self, result_id: int) -> dict:
        numeric_string_columns = ("number", "position", "milliseconds", "fastest_lap")
        return {
            "result_id": result_id,
            **self.starter(56),
            **{
                column: self.choice(NUMERIC_STRINGS)
                for column in numeric_string_columns
            },
            "grid": self.randint(-1, 9),
            "position_text": self.choice(EDGE_CASE_NAMES[:-1]),
            "position_order": self.randint(0, 9),
            "points": self.choice([0.0, -0.0, -2.0, 0.1, 1 / 3, 7.5, 25.0, NAN]),
            "status_id": self.randint(1, 6),
            "recorded_at": self.moment(),
        }

    def score(self, score_id: int) -> dict:
        model = self.hot(MODELS)
        p = self.choice(
            [self.random(), self.randint(0, 20) / 20, self.random() * 1e-9, 0.5]
        )
        return {
            "score_id": score_id,
            "model": model,
            **self.starter(20),
            "year": self.choice(YEARS[-5:] if model == "1" else YEARS),
            "circuit_id": self.hot(range(1, 14)),
            "p": p if self.random() < 0.95 else self.choice([NAN, -1.0, 55.0]),
            "y": (
                self.choice([-1, 0])
                if model == "Atlas "
                else int(self.random() < 0.1 + 0.8 * p)
            ),
            "scored_at": self.moment(),
        }

    def line(self, line_id: int) -> dict:
        fields = [
            str(self.hot(range(1460, 1540))),
            *self.choices(NUMERIC_STRINGS[:10], k=9),
        ]
        fields[6] = self.choice(TEXT_FIELDS)
        return {
            "line_id": line_id,
            "file_name": f"{line_id // 20}.csv",
            "line_no": line_id % 20 + 1,
            "line": (
                ",".join(fields) if self.random() < 0.8 else self.choice(INVALID_LINES)
            ),
            "sent_at": self.moment(),
        }

    def named(self, schema: schemas.Schema, ids) -> list[dict]:
        key_column, *other_columns = schema
        string_columns = [
            column for column in other_columns if schema[column] == "string"
        ]
        return [
            {
                key_column: i,
                **{column: self.choice(EDGE_CASE_NAMES) for column in string_columns},
            }
            for i in ids
        ]

    def with_nulls(self, rows: list[dict]) -> list[dict]:
        non_nullable_columns = {
            "recorded_at",
            "scored_at",
            "sent_at",
            "model",
            "file_name",
            "line_no",
        }
        for row in rows:
            for column in list(row)[1:]:
                if column not in non_nullable_columns and self.random() < 0.04:
                    row[column] = None
        return rows

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 2)
        )
        self.shuffle(rows)
        return rows


def write_dirty_tables(data_dir: Path, seed: int = 1) -> None:
    """Generate all ten tables and write them to ``data_dir`` as Parquet."""
    generator = _DirtyDataGenerator(seed)
    races = generator.named(schemas.RACES, range(2, 64))
    for race in races:
        race.update(year=generator.choice(YEARS), round=generator.randint(1, 6))
        race["circuit_id"] = generator.hot(range(14))
    qualifying_rows = [
        {"qualify_id": i, **generator.starter(66), "position": generator.randint(0, 9)}
        for i in range(1200)
    ]
    known_driver_ids = DRIVER_IDS[:-3] + DRIVER_IDS[-1:]
    unique_key_tables = {
        "races": (schemas.RACES, races),
        "drivers": (
            schemas.DRIVERS,
            generator.named(schemas.DRIVERS, known_driver_ids),
        ),
        "constructors": (
            schemas.CONSTRUCTORS,
            generator.named(schemas.CONSTRUCTORS, range(1, 12)),
        ),
        "circuits": (schemas.CIRCUITS, generator.named(schemas.CIRCUITS, range(12))),
        "statuses": (schemas.STATUSES, generator.named(schemas.STATUSES, range(1, 6))),
        "result_lines": (schemas.RESULT_LINES, [generator.line(i) for i in range(200)]),
    }
    fact_tables = {
        "race_results": (
            schemas.TIMESTAMPED_RESULTS,
            [generator.result(i) for i in range(1500)],
        ),
        "sprint_results": (
            schemas.TIMESTAMPED_RESULTS,
            [generator.result(i) for i in range(400)],
        ),
        "qualifying": (schemas.QUALIFYING, qualifying_rows),
        "score_log": (schemas.SCORE_LOG, [generator.score(i) for i in range(2000)]),
    }
    for table_name, (schema, rows) in unique_key_tables.items():
        write_table(data_dir, table_name, schema, generator.with_nulls(rows))
    for table_name, (schema, rows) in fact_tables.items():
        write_table(
            data_dir,
            table_name,
            schema,
            generator.with_copies(generator.with_nulls(rows)),
        )
