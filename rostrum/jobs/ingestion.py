"""Ingest raw source files into typed tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostrum.operators.joins import union_all
from rostrum.operators.validation import profile_columns
from rostrum.session import map_concurrently
from rostrum.sources import files
from rostrum.sources.csv_files import read_csv
from rostrum.sources.result_lines import parse_result_lines
from rostrum.sources.schemas import PARSED_RESULTS, SOURCES
from rostrum.sources.scratch import materialize, scratch_scope
from rostrum.sources.tables import write_table

# Common alternative file names for the source tables.
FILE_ALIASES = {"race_results": "results"}
# Only tables without string columns are guaranteed to have no multiline values.
SPLIT_TABLES = ("qualifying",)


def load_sources(
    spark: SparkSession,
    csv_dir: str,
    out_dir: str,
    split_tables: Collection[str] = SPLIT_TABLES,
) -> DataFrame:
    """Load the six source CSV files into a data folder and profile the written tables.

    Each ``<table>.csv`` is a file or a directory of files. No rows are dropped and no text is
    modified. Files of the tables in ``split_tables`` are split across tasks, so a line break
    inside one of their values is an error. The profile has one row per table and column.
    """

    def load_table(name: str) -> DataFrame:
        path = f"{csv_dir}/{name}.csv"
        if name in FILE_ALIASES and not files.exists(spark, path):
            path = f"{csv_dir}/{FILE_ALIASES[name]}.csv"
        df = read_csv(spark, path, SOURCES[name], name in split_tables)
        stored = write_table(df, out_dir, f"{name}.parquet")
        return profile_columns(stored).select(F.lit(name).alias("table_name"), "*")

    return union_all(map_concurrently(spark, load_table, SOURCES))


@scratch_scope()
def ingest_result_lines(lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write valid result lines to ``accepted`` and rejected lines to ``quarantine``.

    Both tables are overwritten, so reruns are idempotent. Returns ``(accepted, quarantine)``.
    """
    is_rejected = F.col("reject_reason").isNotNull()
    parsed = parse_result_lines(lines).withColumn(
        "line", F.when(is_rejected, F.col("line"))
    )
    parsed = materialize(parsed)
    accepted = parsed.filter(~is_rejected).select("line_id", "sent_at", *PARSED_RESULTS)
    quarantine = parsed.filter(is_rejected).drop(*PARSED_RESULTS)
    return (
        write_table(accepted, out_dir, "accepted"),
        write_table(quarantine, out_dir, "quarantine"),
    )
