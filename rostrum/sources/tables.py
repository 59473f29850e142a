"""Parquet tables with declared schemas."""

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rostrum.settings import DRIVER_TEAM_KEY, STARTER_KEY
from rostrum.sources import schemas
from rostrum.sources.hot_keys import HotKeys
from rostrum.sources.schemas import Schema, available_columns, to_ddl

# Join keys between results and the other tables.
RESULT_JOIN_KEYS = (
    "race_id",
    STARTER_KEY,
    "driver_id",
    "constructor_id",
    DRIVER_TEAM_KEY,
)


def read_table(
    spark: SparkSession,
    path: str,
    schema: Schema,
    optional_columns: Collection[str] = (),
) -> DataFrame:
    """Read the columns in ``schema``. All are required except those in ``optional_columns``."""
    schema = available_columns(
        spark.read.parquet(path).columns, schema, optional_columns, path
    )
    return spark.read.schema(to_ddl(schema)).parquet(path)


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` to the table ``name`` in ``folder`` and return a DataFrame that reads from it.

    An existing table of that name is overwritten; the rest of the folder is left unchanged.
    """
    path = f"{folder}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Tables:
    """Lazily loaded tables of one data folder, each stored as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _read(self, name: str, schema: Schema) -> DataFrame:
        return read_table(self.spark, f"{self.folder}/{name}.parquet", schema)

    @cached_property
    def race_results(self) -> DataFrame:
        """One row per recorded result of a main race."""
        return self._read("race_results", schemas.RESULTS)

    @cached_property
    def hot_results(self) -> HotKeys:
        """Hot join keys in the results: races, starters, drivers, teams and driver-team pairs."""
        return HotKeys(self.race_results, *RESULT_JOIN_KEYS)

    @cached_property
    def hot_races(self) -> HotKeys:
        """Hot join keys in ``races``: circuits that host a large share of the races."""
        return HotKeys(self.races, "circuit_id")

    @cached_property
    def filed_results(self) -> DataFrame:
        """``race_results`` with the recording timestamp, which only incremental jobs need."""
        return self._read("race_results", schemas.TIMESTAMPED_RESULTS)

    @cached_property
    def sprint_results(self) -> DataFrame:
        """Sprint results, which use the id of the main race that follows the sprint."""
        return self._read("sprint_results", schemas.RESULTS)

    @cached_property
    def races(self) -> DataFrame:
        """One row per scheduled race."""
        return self._read("races", schemas.RACES)

    @cached_property
    def calendar(self) -> DataFrame:
        """Each race's year, round and circuit. Omits text columns to make joins much cheaper."""
        return self.races.select("race_id", "year", "round", "circuit_id")

    @cached_property
    def qualifying(self) -> DataFrame:
        """One row per qualifying run."""
        return self._read("qualifying", schemas.QUALIFYING)

    @cached_property
    def drivers(self) -> DataFrame:
        """One row per racing driver."""
        return self._read("drivers", schemas.DRIVERS)

    @cached_property
    def constructors(self) -> DataFrame:
        """One row per team."""
        return self._read("constructors", schemas.CONSTRUCTORS)

    @cached_property
    def circuits(self) -> DataFrame:
        """One row per track."""
        return self._read("circuits", schemas.CIRCUITS)

    @cached_property
    def statuses(self) -> DataFrame:
        """One row per finishing status."""
        return self._read("statuses", schemas.STATUSES)

    @cached_property
    def result_lines(self) -> DataFrame:
        """Raw lines from incoming correction files."""
        return self._read("result_lines", schemas.RESULT_LINES)

    @cached_property
    def score_log(self) -> DataFrame:
        """Pre-race predicted probabilities, with the initially reported outcome."""
        return self._read("score_log", schemas.SCORE_LOG)
