"""Plans for rolling driver and team form features, and the feature table built from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostrum.functions.missing import nan_to_null
from rostrum.operators.dedupe import best_results
from rostrum.operators.entries import race_entries, with_qpos
from rostrum.operators.features import (
    features_from_sources,
    qualified_starters,
    upcoming_races,
    with_form_before_race,
)
from rostrum.operators.form import (
    ENTITIES,
    HISTORY_COLUMNS,
    MEASURES,
    TEAM_FEATURES,
    current_form,
    form_timeline,
    mask_debuts,
    with_entity_form,
    with_form,
    with_lagged_means,
    with_strict_team_form,
)
from rostrum.operators.joins import lookup_join, union_all
from rostrum.operators.splits import explode_by_split, first_matching_split
from rostrum.settings import (
    CATEGORICAL_FEATURES,
    ENTRY_KEY,
    FORM_FEATURES,
    LABEL,
    STARTER_KEY,
    TOLERANCE,
    FormSettings,
)
from rostrum.sources.scratch import materialize, resolve_output_folder
from rostrum.sources.tables import Tables, write_table


def _load_entry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return race_entries(Tables(spark, data_dir)).select(*HISTORY_COLUMNS)


def feature_table(
    spark: SparkSession, data_dir: str, form: FormSettings = FormSettings()
) -> DataFrame:
    """Build each entry's grid, qualifying, form and categorical features, plus label and split."""
    features = features_from_sources(Tables(spark, data_dir), form)
    feature_cols = ["grid", "qpos", *form.columns, *CATEGORICAL_FEATURES]
    return features.select(
        *ENTRY_KEY,
        "race_id",
        *feature_cols,
        LABEL,
        first_matching_split().alias("split"),
    )


def driver_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's rolling mean points and podium rate over the previous five entries."""
    return with_entity_form(_load_entry_history(spark, data_dir), "driver").select(
        *ENTRY_KEY,
        F.col("driver_history").alias("n_history"),
        "driver_points_ln",
        "driver_podiumrate_ln",
    )


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute team form over the previous five entries, which may include a same-race teammate."""
    form = with_entity_form(_load_entry_history(spark, data_dir), "team")
    return form.select(*ENTRY_KEY, "race_id", "constructor_id", *TEAM_FEATURES)


def team_form_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pre-race team form, avoiding leakage from a teammate's same-race result."""
    form = with_strict_team_form(
        with_entity_form(_load_entry_history(spark, data_dir), "team")
    )
    return form.select(*ENTRY_KEY, "race_id", "constructor_id", *TEAM_FEATURES)


def debut_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all four form features, set to null on each driver's and each team's first entry."""
    masked = mask_debuts(with_form(_load_entry_history(spark, data_dir)))
    return masked.select(*ENTRY_KEY, "driver_debut", "team_debut", *FORM_FEATURES)


def imputation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and share of imputed values per split and feature."""
    tables = Tables(spark, data_dir)
    form = mask_debuts(with_form(race_entries(tables).select(*HISTORY_COLUMNS)))
    imputed_cols = ["qpos", *FORM_FEATURES]
    return (
        explode_by_split(with_qpos(form, tables.qualifying))
        .groupBy("split")
        .agg(
            F.count("*").alias("n"),
            *(F.count_if(F.isnull(name)).alias(name) for name in imputed_cols),
        )
        .unpivot(["split", "n"], imputed_cols, "feature", "n_imputed")
        .select("split", "feature", "n", "n_imputed")
        .withColumn("imputed_share", F.col("n_imputed") / F.col("n"))
    )


def lagged_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average a driver's qualifying position over 3, 5 and 10 prior entries, and 5 per circuit."""
    tables = Tables(spark, data_dir)
    entries = with_qpos(race_entries(tables), tables.qualifying)
    window_sizes = {f"qpos_l{size}": size for size in (3, 5, 10)}
    entries = with_lagged_means(entries, "qpos", ["driver_id"], window_sizes)
    entries = with_lagged_means(
        entries, "qpos", ["driver_id", "circuit_id"], {"at_circuit": 5}
    )
    circuit_mean = F.when(F.isnotnull("circuit_id"), F.col("at_circuit"))
    return entries.select(
        *ENTRY_KEY, *window_sizes, circuit_mean.alias("circuit_qpos_l5")
    )


def latest_form(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save and return a snapshot of each driver's and team's form going into their next race."""
    history = materialize(_load_entry_history(spark, data_dir))

    def build_snapshot(entity: str, id_column: str) -> DataFrame:
        entry_counts = history.groupBy(id_column).agg(F.count("*").alias("n_entries"))
        return entry_counts.join(current_form(history, id_column), id_column).select(
            F.lit(entity).alias("entity"),
            F.col(id_column).alias("entity_id"),
            "n_entries",
            "last_year",
            "last_round",
            *MEASURES,
        )

    snapshots = union_all(
        build_snapshot(entity, id_column) for entity, id_column in ENTITIES.items()
    )
    return write_table(snapshots, resolve_output_folder(spark, out_dir), "latest_form")


def upcoming_race_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for drivers who have qualified for a race that has no results yet."""
    tables = Tables(spark, data_dir)
    races = upcoming_races(tables.calendar, tables.race_results)
    starters = materialize(qualified_starters(tables.qualifying, races))
    history = materialize(race_entries(tables).select(*HISTORY_COLUMNS))
    timelines = {}
    for entity, id_column in ENTITIES.items():
        entity_ids = starters.select(id_column).distinct()
        entity_history = lookup_join(
            history, entity_ids, id_column, "left_semi", like=history
        )
        timelines[entity] = form_timeline(entity_history, entity)
    features = with_form_before_race(starters, timelines)
    return features.select(
        *STARTER_KEY, "year", "round", "constructor_id", "qpos", *FORM_FEATURES
    )


def team_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and how much same-race leakage changes team points form, per season."""
    form = with_strict_team_form(
        with_entity_form(_load_entry_history(spark, data_dir), "team"), "strict_"
    )
    abs_diff = F.abs(
        F.zeroifnull("team_points_ln") - F.zeroifnull("strict_team_points_ln")
    )
    return form.groupBy("year").agg(
        F.count("*").alias("n"),
        F.count_if("team_saw_same_race").alias("n_exposed"),
        F.count_if(abs_diff > TOLERANCE).alias("n_changed"),
        F.avg(abs_diff).alias("mean_abs_shift"),
        F.max(abs_diff).alias("max_abs_shift"),
    )


def form_with_sprint_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute driver form from total weekend points (race plus sprint)."""
    tables = Tables(spark, data_dir)
    sprints = tables.sprint_results.select(
        *STARTER_KEY, "result_id", "position_order", "points"
    )
    sprints = best_results(sprints, STARTER_KEY)
    sprints = sprints.select(*STARTER_KEY, nan_to_null("points").alias("sprint_points"))
    race_points = F.col("points")
    sprint_points = F.col("sprint_points")
    weekends = lookup_join(race_entries(tables), sprints, STARTER_KEY)
    weekends = weekends.withColumn(
        "weekend_points",
        F.coalesce(race_points + sprint_points, race_points, sprint_points),
    )
    window_sizes = {"weekend_points_ln": FormSettings.length}
    form = with_lagged_means(weekends, "weekend_points", ["driver_id"], window_sizes)
    return form.select(*ENTRY_KEY, "sprint_points", "weekend_points", *window_sizes)
