"""Read and write CSV files with headers, preserving string values exactly."""

import re
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rostrum.functions.parsing import NULL_TOKEN, parse_stored
from rostrum.sources.schemas import Schema, available_columns

# Strings are double-quoted, embedded quotes are doubled, and surrounding whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_TOKEN,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Read each line as one value by disabling quoting and using Unicode noncharacters as the delimiter.
RAW_LINE_OPTIONS = {
    "header": True,
    "sep": "\ufdd0\ufdd1",
    "quote": "",
    "enforceSchema": False,
}


def snake_case(name: str) -> str:
    """Convert a name such as ``resultId`` to ``result_id``; snake case names are unchanged."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name.strip()).lower()


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema,
    split: bool = False,
    optional: Collection[str] = (),
    parse: Callable[[Column, str], Column] = parse_stored,
) -> DataFrame:
    """Read the columns in ``schema`` from a CSV file or a directory of CSV files.

    Columns are matched by header name, in camel or snake case, and extra columns are ignored. A
    missing column is an error unless it is ``optional``, as is a file whose header differs from
    the first. ``parse`` converts each field to its declared type or null, so no rows are dropped.

    Each file is read by a single task unless ``split`` is set. Splitting requires single-line
    values; the read fails if a value contains a line break.
    """
    reader = spark.read.options(**CSV_OPTIONS, multiLine=not split, enforceSchema=False)
    header = reader.csv(path).columns
    schema = available_columns(
        map(snake_case, header), schema, optional, f"the header of {path}"
    )
    if split:
        raw_df = _split_fields(spark, path, len(header))
    else:
        # Spark generates a name for an unnamed column but treats it as null in header validation.
        names = [
            NULL_TOKEN if name == f"_c{i}" else name for i, name in enumerate(header)
        ]
        raw_df = reader.schema(
            StructType([StructField(n, StringType()) for n in names])
        ).csv(path)
    df = raw_df.toDF(*map(snake_case, header))
    return df.select(
        *(parse(F.col(name), dtype).alias(name) for name, dtype in schema.items())
    )


def _split_fields(spark: SparkSession, path: str, num_fields: int) -> DataFrame:
    """Split each line into fields, failing on an odd number of quotes (an unterminated value)."""
    line = F.col("line")
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    error_message = (
        f"A value in {path} has a line break or a stray quote, so it cannot be split: "
    )
    quote_check = F.when(
        quote_count % 2 == 1, F.raise_error(F.concat(F.lit(error_message), line))
    )
    schema_ddl = ", ".join(f"field_{i} string" for i in range(num_fields))
    fields = F.from_csv(quote_check.otherwise(line), schema_ddl, CSV_OPTIONS)
    lines = spark.read.options(**RAW_LINE_OPTIONS).csv(path).toDF("line")
    return lines.select(F.inline(F.array(fields)))


def write_csv(
    df: DataFrame, folder: str, name: str, partition_by: str | None = None
) -> str:
    """Write ``df`` as CSV to ``folder/name``, overwriting existing data, and return the path."""
    path = f"{folder}/{name}"
    writer = df.write.mode("overwrite").options(**CSV_OPTIONS)
    (writer.partitionBy(partition_by) if partition_by else writer).csv(path)
    return path
