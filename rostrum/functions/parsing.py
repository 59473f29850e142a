"""Lenient parsing: malformed values become null instead of failing the job."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null marker used in the source files.
NULL_TOKEN = r"\N"

# Validate with a regex first: Spark's casts also accept '3d', 'NaN' and hexadecimal, and are slow
# on invalid input.
DECIMAL = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
INTEGER = r"\A\s*+[+-]?\d++\s*+\z"
ZERO = r"\A[^1-9eE]*+(?:[eE]|\z)"
INFINITE = r"\A\s*+[+-]?(?i:inf|infinity)\s*+\z"


def parse_double(text: Column) -> Column:
    """Parse a finite ASCII decimal with optional sign, fraction, exponent and outer whitespace."""
    number = F.when(text.rlike(DECIMAL), text).cast("double")
    return F.when(F.abs(number) <= sys.float_info.max, number)


def parse_integer(text: Column, kind: str = "int") -> Column:
    """Parse an integral decimal that fits the integer type ``kind``; '3.0' and '3e0' yield 3."""
    # The lambda keeps the rarely used fallback out of codegen. Inlining it for every column of a
    # table would make the generated method too large for the JVM to compile.
    fallback = F.transform(
        F.array(text), lambda value: _decimal_to_integer(value, kind)
    )[0]
    return F.when(text.rlike(INTEGER), text.try_cast(kind)).when(
        text.rlike(DECIMAL), fallback
    )


def _decimal_to_integer(text: Column, kind: str) -> Column:
    # A double cannot represent every BIGINT, so it is only a range check before the decimal cast.
    in_range = F.abs(text.cast("double")).between(1.0, 1e19)
    exact_value = F.when(in_range, text).cast("decimal(38, 18)")
    zero_case = F.when(text.rlike(ZERO), F.lit(0).cast(kind))
    return zero_case.when(_decimal_places(text) <= 0, exact_value.try_cast(kind))


def _decimal_places(text: Column) -> Column:
    """Return the decimal place of the last nonzero digit after applying the exponent."""
    digits = F.regexp_replace(text, r"(?s)[eE].*|[^0-9]", "")
    n_integer_digits = F.length(F.regexp_extract(text, r"\A\s*+[+-]?(\d*+)", 1))
    exponent = F.zeroifnull(
        F.regexp_extract(text, r"[eE]([+-]?\d++)", 1).try_cast("double")
    )
    return F.length(F.rtrim(digits, F.lit("0"))) - n_integer_digits - exponent


def parse_as(text: Column, kind: str) -> Column:
    """Parse a source field as the type ``kind``. Empty strings and ``\\N`` become null."""
    if kind in ("int", "bigint"):
        return parse_integer(text, kind)
    if kind == "double":
        return parse_double(text)
    return F.when(~text.isin("", NULL_TOKEN), text.try_cast(kind))


def parse_stored(text: Column, kind: str) -> Column:
    """Parse a field written from a typed column. Like ``parse_as``, but preserves infinities."""
    if kind == "double":
        return F.when(text.rlike(DECIMAL) | text.rlike(INFINITE), text).cast("double")
    return parse_as(text, kind)


def escape_text(text: Column) -> Column:
    """Prepend a backslash to ``\\N``, ``\\\\N``, etc. so that no string is read back as null."""
    return F.regexp_replace(text, r"\A(?=\\++N\z)", r"\\")


def parse_escaped(text: Column, kind: str) -> Column:
    """Parse like ``parse_stored``, but reverse ``escape_text`` and preserve empty strings."""
    if kind == "string":
        return F.regexp_replace(text, r"\A\\(?=\\++N\z)", "")
    return parse_stored(text, kind)
