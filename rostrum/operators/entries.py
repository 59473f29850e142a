"""Build race entries from raw results by joining, cleaning and labelling them."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostrum.functions.missing import all_not_null, nan_to_null
from rostrum.functions.parsing import parse_integer
from rostrum.operators.dedupe import best_results
from rostrum.operators.joins import lookup_join, nested_lookup_join, shuffle_lookup_join
from rostrum.session import can_broadcast
from rostrum.settings import (
    ENTRY_KEY,
    LABEL,
    DRIVER_TEAM_KEY,
    PODIUM_PLACES,
    STARTER_KEY,
)
from rostrum.sources.hot_keys import HotKeys
from rostrum.sources.schemas import ENTRIES
from rostrum.sources.tables import Tables

# Columns that must be non-null for a result to pass each stage, in pipeline order.
REQUIRED_COLUMNS_BY_STAGE = {
    "join": ("position_order", "grid", "year"),
    "dedupe": ("round", "driver_id"),
    "features": ("constructor_id",),
}
# Columns identifying an entry's selected result and team, plus its outcome.
ENTRY_IDS = (*ENTRY_KEY, "result_id", "race_id", "constructor_id")
RESOLVED_COLUMNS = (*ENTRY_IDS, "position_order", "points")
# Columns of a cleaned entry that come from the results and races tables.
CORE_COLUMNS = (*RESOLVED_COLUMNS, "circuit_id", "grid")
# Columns joined from the other four source tables.
CONTEXT_COLUMNS = ("qpos", "driver_ref", "constructor_name", "country")

# (lookup table, join key, join type)
JoinSpec = tuple[DataFrame, str, str]


def finished_in_top(n: int = PODIUM_PLACES) -> Column:
    """Return the label: 1 for a top-``n`` finish, else 0."""
    return (F.col("position_order") <= n).cast("int")


def join_results_to_races(
    results: DataFrame,
    races: DataFrame,
    hot_keys: HotKeys | None = None,
    how: str = "left",
) -> DataFrame:
    """Join results to their races and convert NaN points to null.

    Pass ``hot_keys`` to share the results' key skew profile with other joins.
    """
    joined = lookup_join(results, races, "race_id", how, hot_keys or results)
    return joined.withColumn("points", nan_to_null("points"))


def placed_results(
    results: DataFrame, races: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Join results to races, keeping rows with a finishing position, grid position and season."""
    return join_results_to_races(
        _drop_incomplete_rows(results), _drop_incomplete_rows(races), hot_keys, "inner"
    )


def _drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop results or races with a null in any of their columns required by the join stage."""
    return df.filter(
        all_not_null([c for c in REQUIRED_COLUMNS_BY_STAGE["join"] if c in df.columns])
    )


def dedupe_results(results: DataFrame, races: DataFrame) -> DataFrame:
    """Keep the best placed result per season, round and driver, even if its team is null."""
    return best_results(placed_results(results, races).select(*RESOLVED_COLUMNS))


def best_qualifying_positions(
    qualifying: DataFrame, per_batch: bool = False
) -> DataFrame:
    """Compute ``qpos``, the best position across qualifying runs, per race and driver.

    ``per_batch`` avoids the shuffle by aggregating within each Arrow batch. A key may then appear
    once per batch, and the caller must take the minimum.
    """
    runs = qualifying.filter(all_not_null(STARTER_KEY))
    key = list(STARTER_KEY)
    if not per_batch:
        return runs.groupBy(*key).agg(F.min("position").alias("qpos"))

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = (
                pa.table(batch)
                .group_by(key, use_threads=False)
                .aggregate([("qpos", "min")])
            )
            yield from best.select([*key, "qpos_min"]).rename_columns(
                [*key, "qpos"]
            ).to_batches()

    runs = runs.select(*key, F.col("position").alias("qpos"))
    return runs.mapInArrow(aggregate_batches, runs.schema)


def with_qpos(
    df: DataFrame, qualifying: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add ``qpos``, or null if there is none. For ``hot_keys``, see ``like`` in ``lookup_join``."""
    return lookup_join(
        df, best_qualifying_positions(qualifying), STARTER_KEY, like=hot_keys
    )


def with_names(
    df: DataFrame, tables: Tables, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Enrich each row with circuit, driver and team attributes.

    ``hot_keys`` identifies skewed driver and team keys, and defaults to those of the results.
    """
    hot_keys = hot_keys or tables.hot_results
    return _with_circuit(_apply_joins(df, _name_joins(tables), hot_keys), tables)


def _name_joins(tables: Tables) -> list[JoinSpec]:
    return [
        (_team_names(tables.constructors), "constructor_id", "left"),
        (tables.drivers, "driver_id", "left"),
    ]


def _apply_joins(
    df: DataFrame, joins: Sequence[JoinSpec], hot_keys: HotKeys
) -> DataFrame:
    """Apply ``joins``, listed from narrowest to widest table. Shuffle joins run first, so that
    string columns from broadcast tables are never shuffled."""
    for table, key, how in sorted(joins, key=lambda join: can_broadcast(join[0])):
        df = lookup_join(df, table, key, how, hot_keys)
    return df


def _with_circuit(df: DataFrame, tables: Tables) -> DataFrame:
    circuits = tables.circuits.select(
        "circuit_id", F.col("name").alias("circuit_name"), "location", "country"
    )
    return lookup_join(df, circuits, "circuit_id", like=tables.hot_races)


def _team_names(constructors: DataFrame) -> DataFrame:
    return constructors.select(
        "constructor_id", F.col("name").alias("constructor_name")
    )


def with_team_name(
    df: DataFrame, constructors: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add ``constructor_name``."""
    return lookup_join(df, _team_names(constructors), "constructor_id", like=hot_keys)


def join_entries(tables: Tables) -> DataFrame:
    """Build the entry table by joining all six sources, with one row per placed result.

    The race and qualifying joins share one shuffle of the results. If drivers and teams are both
    too large to broadcast, their joins share another.
    """
    results = _drop_incomplete_rows(tables.race_results)
    hot_keys = tables.hot_results
    broadcast_joins = []
    shuffle_joins = []
    for join in _name_joins(tables):
        (broadcast_joins if can_broadcast(join[0]) else shuffle_joins).append(join)
    if broadcast_joins:
        results = _apply_joins(results, shuffle_joins, hot_keys)
    else:
        driver_teams = _apply_joins(
            results.select(*DRIVER_TEAM_KEY).distinct(), shuffle_joins, hot_keys
        )
        results = shuffle_lookup_join(
            results, driver_teams, DRIVER_TEAM_KEY, like=hot_keys, match_nulls=True
        )
    positions = best_qualifying_positions(tables.qualifying, per_batch=True)
    results = nested_lookup_join(
        results, _drop_incomplete_rows(tables.races), positions, STARTER_KEY, hot_keys
    )
    entries = _with_circuit(_apply_joins(results, broadcast_joins, hot_keys), tables)
    numeric_exprs = {
        "position": parse_integer(F.col("position")),
        "points": nan_to_null("points"),
    }
    return entries.withColumns(numeric_exprs).select(*ENTRIES)


def label_entries(deduplicated: DataFrame) -> DataFrame:
    """Add the label to deduplicated results, dropping rows without a team."""
    valid = deduplicated.filter(all_not_null(REQUIRED_COLUMNS_BY_STAGE["features"]))
    return valid.withColumn(LABEL, finished_in_top())


def clean_results(
    results: DataFrame, races: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return one labelled entry per season, round and driver, with the core columns.

    Deduplication runs before rows without a team are dropped, so a lower-ranked duplicate never
    replaces a best result whose team is null.
    """
    return label_entries(
        best_results(placed_results(results, races, hot_keys).select(*CORE_COLUMNS))
    )


def race_entries(tables: Tables) -> DataFrame:
    """Return the cleaned entries for the main races."""
    return clean_results(tables.race_results, tables.calendar, tables.hot_results)


def with_context_columns(entries: DataFrame, tables: Tables) -> DataFrame:
    """Enrich cleaned entries with the context columns used by the models."""
    enriched = with_names(with_qpos(entries, tables.qualifying), tables)
    return enriched.select(*entries.columns, *CONTEXT_COLUMNS)
