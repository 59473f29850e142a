"""Parse the raw lines of incoming result files into typed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostrum.functions.parsing import parse_as
from rostrum.sources.schemas import PARSED_RESULTS

HEADER_LINE = 1

# A field is either fully quoted, with embedded quotes doubled, or has no quotes. Spark's CSV parser
# silently repairs invalid quoting. Possessive quantifiers keep matching linear-time on long lines.
FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",]*+)'
VALID_LINE_PATTERN = (
    rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{len(PARSED_RESULTS) - 1}}}\z"
)


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_result_lines(lines: DataFrame) -> DataFrame:
    """Drop header lines and add ``reject_reason`` and the ten typed result fields.

    A line is rejected as ``malformed`` if it is null or has invalid quoting or the wrong number
    of fields, and as ``no_id`` if its result ID cannot be parsed. A rejected line's fields are
    all null. In an accepted line, any other unparseable value becomes null.
    """
    fields = F.regexp_extract_all(
        F.concat("line", F.lit(",")), F.lit(f"({FIELD_PATTERN}),")
    )
    parsed = (
        lines.filter(F.col("line_no") != HEADER_LINE)
        .withColumn("fields", F.when(F.col("line").rlike(VALID_LINE_PATTERN), fields))
        .withColumns(
            {
                name: _unquote(F.get("fields", i))
                for i, name in enumerate(PARSED_RESULTS)
            }
        )
        .withColumns(
            {
                name: parse_as(F.col(name), dtype)
                for name, dtype in PARSED_RESULTS.items()
            }
        )
    )
    is_accepted = F.col("result_id").isNotNull()
    reject_reason = F.when(F.col("fields").isNull(), "malformed").when(
        ~is_accepted, "no_id"
    )
    return parsed.select(
        *lines.columns,
        reject_reason.alias("reject_reason"),
        *(F.when(is_accepted, F.col(name)).alias(name) for name in PARSED_RESULTS),
    )
