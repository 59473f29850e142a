"""Plans that turn raw results into cleaned, labelled and split entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostrum.functions.parsing import parse_double
from rostrum.jobs.ingestion import ingest_result_lines
from rostrum.jobs.preparation import (
    build_entry_table,
    clean_entry_table,
    store_resolved,
    store_splits,
)
from rostrum.operators.context import SHOWN_COLUMNS, with_context
from rostrum.operators.entries import (
    ENTRY_IDS,
    RESOLVED_COLUMNS,
    best_qualifying_positions,
    clean_results,
    finished_in_top,
    join_entries,
    race_entries,
    join_results_to_races,
)
from rostrum.operators.joins import union_all
from rostrum.operators.splits import (
    ClassBalance,
    in_split,
    require_splits,
    sample_entries,
    summarize_splits,
)
from rostrum.settings import ENTRY_KEY, LABEL, SEED, Seasons
from rostrum.sources.schemas import PARSED_RESULTS
from rostrum.sources.scratch import materialize, resolve_output_folder
from rostrum.sources.tables import Tables

NUMERIC_STRING_COLUMNS = ("number", "position", "milliseconds", "fastest_lap")


def ingest_result_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest raw result lines and return each with its typed fields or quarantine reason."""
    lines = Tables(spark, data_dir).result_lines
    accepted, quarantined = ingest_result_lines(
        lines, resolve_output_folder(spark, out_dir)
    )
    all_lines = accepted.unionByName(quarantined, allowMissingColumns=True)
    return all_lines.select("line_id", "reject_reason", *PARSED_RESULTS)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each result's numeric string columns as doubles; invalid values become null."""
    parsed_cols = (
        parse_double(F.col(name)).alias(name) for name in NUMERIC_STRING_COLUMNS
    )
    return Tables(spark, data_dir).race_results.select("result_id", *parsed_cols)


def best_qualifying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's best qualifying position for each race."""
    return best_qualifying_positions(Tables(spark, data_dir).qualifying)


def build_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the six source tables and write the entry table used for training and scoring."""
    return build_entry_table(spark, data_dir, resolve_output_folder(spark, out_dir))


def export_entries_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the entry table as CSV and read it back. The round trip is lossless."""
    return build_entry_table(
        spark, data_dir, resolve_output_folder(spark, out_dir), as_csv=True
    )


def prediction_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns displayed with each entry's score, with placeholders for nulls."""
    entries = join_entries(Tables(spark, data_dir)).withColumn(LABEL, finished_in_top())
    return with_context(entries).select(
        "result_id", "year", "round", *SHOWN_COLUMNS, LABEL
    )


def resolve_duplicates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Keep the best result per season, round and driver, and count the duplicates removed."""
    tables = Tables(spark, data_dir)
    results = join_results_to_races(tables.race_results, tables.calendar).select(
        *RESOLVED_COLUMNS
    )
    return store_resolved(results, resolve_output_folder(spark, out_dir))


def clean_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate and label the stored entry table, deduplicated by season, round and driver."""
    folder = resolve_output_folder(spark, out_dir)
    cleaned = clean_entry_table(
        build_entry_table(spark, data_dir, folder), folder, is_stored=True
    )
    outcome_cols = ["grid", "qpos", "position_order", "points", LABEL]
    name_cols = ["driver_ref", "constructor_name", "country"]
    return cleaned.select(*ENTRY_IDS, "circuit_id", *outcome_cols, *name_cols)


def race_and_sprint_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean race and sprint results separately with the same rules, then union the entries."""
    tables = Tables(spark, data_dir)
    results_by_session = {"race": tables.race_results, "sprint": tables.sprint_results}
    entries = union_all(
        clean_results(results, tables.calendar).withColumn(
            "session_type", F.lit(session_type)
        )
        for session_type, results in results_by_session.items()
    )
    return entries.select(
        "session_type", *ENTRY_IDS, "grid", "position_order", "points", LABEL
    )


def season_split(
    spark: SparkSession,
    data_dir: str,
    seasons: Seasons = Seasons(),
    out_dir: str | None = None,
) -> DataFrame:
    """Return the labelled entries with a flag per split, and write each split separately."""
    entries = race_entries(Tables(spark, data_dir)).select(
        *ENTRY_KEY, "result_id", LABEL
    )
    return store_splits(entries, resolve_output_folder(spark, out_dir), seasons)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed year range, row count and class balance of each split."""
    return summarize_splits(race_entries(Tables(spark, data_dir)))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training entry's class weights for the logistic and boosted models."""
    entries = race_entries(Tables(spark, data_dir))
    train_df = materialize(entries.filter(in_split("train")).select(*ENTRY_KEY, LABEL))
    balance = ClassBalance.of(train_df)
    return train_df.withColumns(
        {
            "balanced_weight": balance.balanced_weight(),
            "tree_weight": balance.tree_weight(),
        }
    )


def sample_test_entries(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = SEED
) -> DataFrame:
    """Return a reproducible uniform sample of test entries for spot checks."""
    test_df = race_entries(Tables(spark, data_dir)).filter(in_split("test"))
    test_df = test_df.select(*ENTRY_KEY, "result_id", "race_id", "grid", LABEL)
    sample_df = materialize(sample_entries(test_df, size, seed))
    require_splits(sample_df, ["test"])
    return sample_df
