"""Lenient parsing of numbers and result lines. The invalid values are synthetic test data."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from rostrum.functions.dates import utc_date, utc_week_start
from rostrum.functions.parsing import parse_as
from rostrum.sources.result_lines import parse_result_lines

INVALID_NUMBERS = [
    None,
    "",
    " ",
    "\\N",
    "n/a",
    "3d",
    "3f",
    "3,0",
    "\uff13",
    "NaN",
    "Infinity",
    "0x3",
]
INVALID_NUMBERS += [".", "e3", "3e", "+-3", "3 3", "1e999", "3\x00", "\u00a03"]
CASES = {
    "double": {
        "3.": 3.0,
        ".5": 0.5,
        " -03e-1\n": -0.3,
        "\x0b+3\x0c": 3.0,
        "1e-999": 0.0,
    },
    "int": {
        **{
            "3.0": 3,
            " 3\t": 3,
            "+3": 3,
            "-3.": -3,
            "30e-1": 3,
            ".3E1": 3,
            "-0.0": 0,
            "0e999": 0,
        },
        **{
            "2147483647.0": 2**31 - 1,
            "2147483648": None,
            "-2147483648": -(2**31),
            "3.5": None,
        },
        **{"1e-999999999": None, "1e-30": None, "1e30": None, "0" * 60 + "7": 7},
        **{
            "2." + "9" * 19: None,
            "3." + "0" * 30 + "1": None,
            "3." + "0" * 30: 3,
            "1200e-2": 12,
        },
        **{"1230e-2": None, "0.012e3 ": 12},
    },
    "bigint": {
        "9007199254740993.0": 2**53 + 1,
        "9007199254740992.5": None,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "9.223372036854775808e18": None,
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", CASES)
def test_numbers_parse_exactly_and_invalid_values_become_null(
    spark, session_conf, kind, ansi
):
    session_conf({"spark.sql.ansi.enabled": ansi})
    expected = {**CASES[kind], **dict.fromkeys(INVALID_NUMBERS)}
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(df.select("text", parse_as(F.col("text"), kind)).collect()) == expected


def test_result_lines_require_valid_quoting_and_id(spark):
    def make_line(position_text: str, result_id: str = "1") -> str:
        return f"{result_id},2,3,4,5,6,{position_text},8,9.5,10"

    expected = {
        make_line('"a, ""b"""'): (None, 1, 'a, "b"'),
        make_line('"' + 'x""' * 20_000 + '"'): (None, 1, 'x"' * 20_000),
        make_line(" two\nlines ", '" 1.0"'): (None, 1, " two\nlines "),
        make_line('"\\N"'): (None, 1, None),
        make_line("R", "1.5"): ("no_id", None, None),
        make_line('a"b'): ("malformed", None, None),
        make_line(' "R"'): ("malformed", None, None),
        make_line("R") + ",": ("malformed", None, None),
        None: ("malformed", None, None),
    }
    rows = [(1, "header"), *((2, line) for line in expected)]
    parsed = parse_result_lines(
        spark.createDataFrame(rows, "line_no int, line string")
    ).collect()
    assert {
        r.line: (r.reject_reason, r.result_id, r.position_text) for r in parsed
    } == expected


def test_calendar_fields_are_in_utc(spark):
    expected = {
        datetime(2023, 12, 31, 23, 59, tzinfo=UTC): (2023, date(2023, 12, 25)),
        datetime(2024, 1, 1, tzinfo=UTC): (2024, date(2024, 1, 1)),
        datetime(1969, 12, 28, 23, 59, 59, 999_999, tzinfo=UTC): (
            1969,
            date(1969, 12, 22),
        ),
    }
    df = spark.createDataFrame([(timestamp,) for timestamp in expected], "at timestamp")
    actual = df.select(F.year(utc_date("at")), utc_week_start("at")).collect()
    assert list(map(tuple, actual)) == list(expected.values())
