"""Tests for loading, deduplicating, validating, splitting and sampling entries."""

import json

import pytest
from pyspark.sql import functions as F

from rostrum.jobs.ingestion import ingest_result_lines, load_sources
from rostrum.operators.dedupe import best_results
from rostrum.operators.entries import race_entries
from rostrum.operators.splits import sample_entries
from rostrum.plans import preparation, preparation_sql, quality
from rostrum.sources.csv_files import write_csv
from rostrum.sources.schemas import SOURCES
from rostrum.sources.tables import Tables
from tests.comparison import assert_same_rows, run_sql

REQUIRED_SCHEMA = "year int, round int, driver_id long, constructor_id long, grid int, position_order int"


def test_deduplicates_by_position_then_points_then_id(spark):
    rows = [
        *[(1, 1, None, 25.0), (2, 1, 9, 2.0)],
        *[(3, 2, 5, 10.0), (4, 2, 2, 0.0)],
        *[(5, 3, 3, None), (6, 3, 3, float("nan")), (7, 3, 3, -5.0)],
        *[(9, 4, 4, 0.0), (8, 4, 4, -0.0)],
    ]
    schema = "result_id long, driver_id long, position_order int, points double"
    results = spark.createDataFrame(rows, schema)
    deduped_df = best_results(results, ["driver_id"])
    assert sorted(row.result_id for row in deduped_df.collect()) == [2, 4, 7, 8]
    assert_same_rows(best_results(deduped_df, ["driver_id"]), deduped_df)
    without_points_df = best_results(results.drop("points"), ["driver_id"])
    assert sorted(row.result_id for row in without_points_df.collect()) == [2, 4, 5, 8]


def test_validation_report_raises_in_strict_mode(spark, rough_dir):
    with pytest.raises(ValueError, match="nulls"):
        quality.validation_report(spark, rough_dir, strict=True)


def test_source_tables_round_trip_through_csv(spark, rough_dir, tmp_path):
    tables = Tables(spark, rough_dir)
    for name in SOURCES:
        write_csv(
            getattr(tables, name), str(tmp_path), f"{name.removeprefix('race_')}.csv"
        )
    profile = load_sources(spark, str(tmp_path), f"{tmp_path}/loaded")
    row_counts = [(name, getattr(tables, name).count()) for name in SOURCES]
    assert_same_rows(profile.select("table_name", "n_rows").distinct(), row_counts)
    assert_same_rows(
        race_entries(Tables(spark, f"{tmp_path}/loaded")), race_entries(tables)
    )


def test_ingestion_quarantines_rejected_lines_and_is_idempotent(
    spark, rough_dir, tmp_path
):
    lines = Tables(spark, rough_dir).result_lines
    ingest_result_lines(lines, str(tmp_path))
    accepted_df, quarantine_df = ingest_result_lines(lines, str(tmp_path))
    rejected_df = lines.where("line_no > 1").join(accepted_df, "line_id", "left_anti")
    assert_same_rows(quarantine_df.drop("reject_reason"), rejected_df)
    assert (
        accepted_df.count() + quarantine_df.count()
        == lines.where("line_no > 1").count()
    )


def test_samples_uniformly_from_test_split(spark, medium_dir):
    sample = preparation.sample_test_entries(spark, medium_dir).toPandas()
    entries = run_sql(preparation_sql.CLEAN_ENTRIES, medium_dir).to_pandas()
    test_entries = entries[entries.year.between(2021, 2023)]
    assert len(sample.drop_duplicates().merge(test_entries)) == 100
    frequency_diff = sample.year.value_counts(
        normalize=True
    ) - test_entries.year.value_counts(normalize=True)
    assert (frequency_diff.abs() < 0.2).all()


def test_sample_depends_on_seed_but_not_partitioning(spark, small_dir):
    entries = race_entries(Tables(spark, small_dir))
    sample = sample_entries(entries, 10, seed=1).collect()
    assert (
        sample_entries(entries.repartition(5, F.col("grid")), 10, seed=1).collect()
        == sample
    )
    assert sample_entries(entries, 10, seed=2).collect() != sample
