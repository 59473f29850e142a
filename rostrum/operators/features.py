"""Build the feature table for historical entries and upcoming races."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostrum.functions.missing import all_not_null, nulls_last
from rostrum.operators.dedupe import keep_first
from rostrum.operators.entries import with_context_columns, race_entries
from rostrum.operators.form import (
    HISTORY_COLUMNS,
    form_features,
    with_form,
    with_form_as_of,
)
from rostrum.operators.joins import lookup_join
from rostrum.settings import (
    CATEGORICAL_FEATURES,
    FORM_FEATURES,
    LABEL,
    START_FEATURES,
    STARTER_KEY,
    FormSettings,
)
from rostrum.sources.schemas import require_columns
from rostrum.sources.tables import Tables


def with_form_features(
    entries: DataFrame, settings: FormSettings = FormSettings()
) -> DataFrame:
    """Add the form features enabled in ``settings``."""
    if not settings.columns:
        return entries
    history = entries
    if not settings.points and "points" not in entries.columns:
        history = entries.withColumn("points", F.lit(None).cast("double"))
    require_columns(history.columns, HISTORY_COLUMNS, "the entries")
    return form_features(with_form(history, settings)).select(
        *entries.columns, *settings.columns
    )


def fill_qpos(entries: DataFrame) -> DataFrame:
    """Fill null qualifying positions with the grid position."""
    return entries.withColumn("qpos", F.coalesce("qpos", "grid"))


def build_features(
    entries: DataFrame, settings: FormSettings = FormSettings()
) -> DataFrame:
    """Add all model features to cleaned entries. History spans seasons, so split afterwards."""
    require_columns(
        entries.columns, [*START_FEATURES, *CATEGORICAL_FEATURES, LABEL], "the entries"
    )
    return fill_qpos(with_form_features(entries, settings))


def features_from_sources(
    tables: Tables, settings: FormSettings = FormSettings()
) -> DataFrame:
    """Build features from the source tables. Context is joined last so windows sort narrow rows."""
    return fill_qpos(
        with_context_columns(with_form_features(race_entries(tables), settings), tables)
    )


def upcoming_races(races: DataFrame, results: DataFrame) -> DataFrame:
    """Return races that have a year and round but no results."""
    completed_races = results.select("race_id").distinct()
    return races.filter(all_not_null(["year", "round"])).join(
        completed_races, "race_id", "left_anti"
    )


def best_runs(qualifying: DataFrame) -> DataFrame:
    """Return the best qualifying run per driver and race. Supports streaming input."""
    valid_runs = qualifying.filter(all_not_null(STARTER_KEY))
    return keep_first(
        valid_runs, STARTER_KEY, [*nulls_last(F.col("position")), "qualify_id"]
    )


def qualified_starters(qualifying: DataFrame, races: DataFrame) -> DataFrame:
    """Return each driver's best qualifying run for each race in ``races``."""
    valid_runs = qualifying.filter(all_not_null(STARTER_KEY))
    starters = best_runs(
        lookup_join(valid_runs, races, "race_id", "inner", like=valid_runs)
    )
    return starters.withColumnRenamed("position", "qpos").drop("qualify_id")


def with_form_before_race(
    starters: DataFrame, timelines: Mapping[str, DataFrame]
) -> DataFrame:
    """Add pre-race form features from the driver and team ``form_timeline`` outputs.

    Missing means default to 0 independently: a new driver keeps the team's form, and vice versa.
    """
    for entity, timeline in timelines.items():
        starters = with_form_as_of(starters, timeline, entity)
    return starters.withColumns({name: F.zeroifnull(name) for name in FORM_FEATURES})
