"""Data quality plans that report rule violations and coverage in the source data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostrum.operators.dedupe import best_results
from rostrum.operators.entries import (
    CORE_COLUMNS,
    race_entries,
    join_results_to_races,
    with_qpos,
)
from rostrum.operators.joins import lookup_join, union_all
from rostrum.operators.validation import (
    count_violations,
    incomplete_rows,
    key_coverage,
    validate,
)
from rostrum.settings import LABEL, STARTER_KEY
from rostrum.sources.scratch import resolve_output_folder
from rostrum.sources.tables import Tables, write_table


def validation_report(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count violations of each rule before (``joined``) and after (``resolved``) deduplication.

    With ``strict``, any violation that remains after deduplication raises ``ValueError``.
    """
    tables = Tables(spark, data_dir)
    joined = join_results_to_races(tables.race_results, tables.calendar).select(
        *CORE_COLUMNS
    )
    stages = {"joined": joined, "resolved": best_results(joined)}
    if strict:
        validate(stages["resolved"])
    return union_all(
        count_violations(df).select(F.lit(stage).alias("stage"), "*")
        for stage, df in stages.items()
    )


def incomplete_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report which results are unusable for training and why, and quarantine the full rows."""
    tables = Tables(spark, data_dir)
    results = tables.filed_results
    incomplete = incomplete_rows(
        lookup_join(results, tables.calendar, "race_id", like=results)
    )
    quarantined = write_table(
        incomplete, resolve_output_folder(spark, out_dir), "quarantine"
    )
    return quarantined.select("result_id", "race_id", "stage", "missing")


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched and unmatched results for each of the entry table's five joins.

    Results are pre-aggregated by join key to avoid skew.
    """
    tables = Tables(spark, data_dir)

    def count_by_key(*key_cols: str) -> DataFrame:
        return tables.race_results.groupBy(*key_cols).agg(F.count("*").alias("n"))

    race_counts = count_by_key("race_id")
    by_circuit = race_counts.join(tables.races, "race_id", "left").groupBy("circuit_id")
    joins = {
        "races": (race_counts, tables.races),
        "circuits": (by_circuit.agg(F.sum("n").alias("n")), tables.circuits),
        "qualifying": (count_by_key(*STARTER_KEY), tables.qualifying),
        "drivers": (count_by_key("driver_id"), tables.drivers),
        "constructors": (count_by_key("constructor_id"), tables.constructors),
    }
    return union_all(
        key_coverage(key_counts, target).select(F.lit(name).alias("target"), "*")
        for name, (key_counts, target) in joins.items()
    )


def season_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize races, entries and qualifying coverage per season to help choose splits."""
    tables = Tables(spark, data_dir)
    races_by_year = tables.races.filter(F.isnotnull("year")).groupBy("year")
    entry_stats = (
        with_qpos(race_entries(tables), tables.qualifying)
        .groupBy("year")
        .agg(
            F.count_distinct("race_id").alias("n_races_run"),
            F.count("*").alias("n_entries"),
            F.sum(LABEL).alias("positives"),
            F.count_if(F.isnull("qpos")).alias("n_without_qpos"),
            F.count_distinct("driver_id").alias("n_drivers"),
            F.count_distinct("constructor_id").alias("n_teams"),
        )
    )
    return (
        races_by_year.agg(F.count("*").alias("n_races"))
        .join(entry_stats, "year", "left")
        .fillna(0)
    )
