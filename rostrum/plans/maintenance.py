"""Plans for incremental batch updates to stored tables."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostrum.jobs.form_updates import UpsertFeatureTable, IncrementalSeasonFeatures
from rostrum.jobs.ingestion import ingest_result_lines
from rostrum.jobs.merges import (
    backfill_labels,
    merge_corrections,
    store_results,
    upsert_result_batch,
)
from rostrum.operators.entries import race_entries
from rostrum.operators.form import HISTORY_COLUMNS
from rostrum.settings import ENTRY_KEY
from rostrum.sources.scratch import materialize, resolve_output_folder
from rostrum.sources.tables import Tables
from rostrum.sources.upsert_table import UpsertTable


def _in_batch(
    column: str, year: int, batches: range, year_to_bound: Callable = int
) -> Column:
    """Build the filter for a year's batch as a range predicate, so the scan can skip files.

    The first batch also includes all earlier years, and the last batch all later years.
    """
    meets_lower_bound = F.lit(year == batches[0]) | (
        F.col(column) >= year_to_bound(year)
    )
    meets_upper_bound = F.lit(year == batches[-1]) | (
        F.col(column) < year_to_bound(year + 1)
    )
    return meets_lower_bound & meets_upper_bound


def _start_of_year(year: int) -> datetime:
    return datetime(year, 1, 1, tzinfo=UTC)


def merge_result_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge incoming corrections and new rows into the results table and return its contents."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    target = UpsertTable(spark, f"{folder}/results", ["result_id"])
    if target.last_batch() is None:
        store_results(target, tables.race_results)
    accepted, _ = ingest_result_lines(tables.result_lines, folder)
    merge_corrections(target, accepted)
    return target.read().drop("sent_at")


def upsert_entries(
    spark: SparkSession,
    data_dir: str,
    batches: range = range(2018, 2025),
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert the best result per season, round and driver, batched by ``recorded_at`` year."""
    tables = Tables(spark, data_dir)
    target = UpsertTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/best_results", ENTRY_KEY
    )
    for batch in batches:
        results = tables.filed_results.filter(
            _in_batch("recorded_at", batch, batches, _start_of_year)
        )
        is_open = batch == batches[-1]
        upsert_result_batch(target, results, tables.calendar, batch, is_open)
    return target.read()


def append_season_features(
    spark: SparkSession,
    data_dir: str,
    batches: range = range(2021, 2025),
    out_dir: str | None = None,
) -> DataFrame:
    """Append and return form features by season, after an initial load of all earlier years."""
    entries = materialize(
        race_entries(Tables(spark, data_dir)).select(*HISTORY_COLUMNS)
    )
    target = IncrementalSeasonFeatures(
        spark, f"{resolve_output_folder(spark, out_dir)}/seasons"
    )
    for batch in batches:
        target.append(entries.filter(_in_batch("year", batch, batches)), batch)
    return target.read().filter(F.col("year") > batches[0])


def refresh_form_after_late_rows(
    spark: SparkSession,
    data_dir: str,
    built_at: datetime = _start_of_year(2023),
    out_dir: str | None = None,
) -> DataFrame:
    """Merge late results (recorded at or after ``built_at``) and return changed feature rows."""
    tables = Tables(spark, data_dir)
    is_on_time = F.col("recorded_at") < built_at
    target = UpsertFeatureTable(spark, f"{resolve_output_folder(spark, out_dir)}/form")
    target.build(tables.filed_results.filter(is_on_time), tables.calendar)
    return target.absorb(tables.filed_results.filter(~is_on_time), tables.calendar)


def backfill_score_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill or correct labels from the final results and return an audit row per score."""
    tables = Tables(spark, data_dir)
    target = UpsertTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/score_log", ["score_id"]
    )
    if target.last_batch() is None:
        target.replace(tables.score_log.distinct())
    audit = backfill_labels(target, tables.race_results)
    return audit.select("score_id", "model", "logged_y", "y", "action")
