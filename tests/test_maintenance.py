"""Merges are idempotent, resumable and can be applied incrementally."""

import pytest
from pyspark.sql import functions as F

from rostrum.cli import main
from rostrum.jobs import form_updates
from rostrum.jobs.form_updates import UpsertFeatureTable, IncrementalSeasonFeatures
from rostrum.jobs.ingestion import ingest_result_lines
from rostrum.jobs.merges import merge_corrections, store_results, upsert_result_batch
from rostrum.operators.entries import race_entries
from rostrum.operators.form import with_entity_form
from rostrum.plans import form_sql, maintenance_sql
from rostrum.settings import ENTRY_KEY, FormSettings
from rostrum.sources.tables import Tables
from rostrum.sources.upsert_table import UpsertTable
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql


@pytest.fixture
def tables(spark, rough_dir):
    return Tables(spark, rough_dir)


def assert_matches_sql_projection(df, sql: str, data_dir: str) -> None:
    assert_same_rows(df, run_sql(sql, data_dir).select(df.columns))


def test_late_and_duplicate_files_do_not_overwrite_newer_data(
    spark, tables, rough_dir, tmp_path
):
    target = UpsertTable(spark, f"{tmp_path}/results", ["result_id"])
    store_results(target, tables.race_results)
    accepted_df, _ = ingest_result_lines(tables.result_lines, str(tmp_path))
    merge_corrections(target, accepted_df.filter("sent_at >= '2021-06-01'"))
    merge_corrections(target, accepted_df.filter("sent_at < '2021-06-01'"))
    assert_matches_sql(
        target.read().drop("sent_at"), maintenance_sql.CORRECTED_RESULTS, rough_dir
    )
    main(["correct", rough_dir, str(tmp_path)], spark)
    assert_matches_sql(
        target.read().drop("sent_at"), maintenance_sql.CORRECTED_RESULTS, rough_dir
    )


def test_upserts_resume_and_skip_already_processed_rows(
    spark, tables, rough_dir, tmp_path
):
    target = UpsertTable(spark, str(tmp_path), ENTRY_KEY)
    batches = [
        tables.race_results.filter(F.col("result_id") % 2 == parity)
        for parity in (0, 1)
    ]
    for batch_id in (0, 0, 1, 0):
        upsert_result_batch(target, batches[batch_id], tables.races, batch_id)
    snapshot_df = target.read()
    assert len(list(tmp_path.iterdir())) == 2
    entries_df = snapshot_df.drop("first_batch", "kept_batch")
    assert_matches_sql_projection(
        entries_df, maintenance_sql.UPSERTED_ENTRIES, rough_dir
    )
    upsert_result_batch(target, tables.race_results, tables.races, 2)
    assert_same_rows(target.read(), snapshot_df)


def test_open_batch_accepts_newly_arrived_rows(spark, tables, rough_dir, tmp_path):
    target = UpsertTable(spark, str(tmp_path), ENTRY_KEY)
    for batch_id, predicate in [
        (0, "< 500"),
        (1, "BETWEEN 500 AND 600"),
        (1, ">= 500"),
    ]:
        results_df = tables.race_results.filter(f"result_id {predicate}")
        upsert_result_batch(target, results_df, tables.races, batch_id, is_open=True)
    entries_df = target.read().drop("first_batch", "kept_batch")
    assert_matches_sql_projection(
        entries_df, maintenance_sql.UPSERTED_ENTRIES, rough_dir
    )


def test_label_backfill_is_idempotent(spark, rough_dir, tmp_path):
    target = UpsertTable(spark, f"{tmp_path}/score_log", ["score_id"])
    for _ in range(2):
        main(["backfill", rough_dir, str(tmp_path)], spark)
        labels_df = target.read().select("score_id", "y")
        assert_matches_sql_projection(
            labels_df, maintenance_sql.BACKFILLED_LABELS, rough_dir
        )


def test_repeated_append_overwrites_only_that_batch(spark, tables, rough_dir, tmp_path):
    entries_df = race_entries(tables)
    features = IncrementalSeasonFeatures(spark, str(tmp_path))
    features.append(entries_df.filter("year <= 2019"), 1)
    first_batch_files = set((tmp_path / "features/1").iterdir())
    features.append(entries_df.limit(0), 2)
    features.append(entries_df.filter("year = 2022"), 3)
    features.append(entries_df.filter("year > 2019"), 3)
    with pytest.raises(ValueError, match="must follow"):
        features.append(entries_df.filter("year = 2020"), 4)
    assert set((tmp_path / "features/1").iterdir()) == first_batch_files
    assert_matches_sql_projection(
        features.read().drop("constructor_id"), form_sql.FEATURE_TABLE, rough_dir
    )


def test_incremental_updates_match_full_build(spark, tables, rough_dir, tmp_path):
    results_df = tables.race_results
    features = UpsertFeatureTable(spark, str(tmp_path))
    features.build(results_df.filter("result_id >= 500"), tables.races)
    replayed = {row[:3]: row[3:] for row in features.read().collect()}
    for predicate in ("result_id BETWEEN 6 AND 499", "result_id < 6"):
        changes = features.absorb(results_df.filter(predicate), tables.races).collect()
        assert changes
        for row in changes:
            assert (replayed.pop(row[:3], None) is None) == (
                row.change_type == "insert"
            )
            if row.change_type != "delete":
                replayed[row[:3]] = row[4:]
    assert features.absorb(results_df, tables.races).isEmpty()
    assert_matches_sql_projection(features.read(), form_sql.FEATURE_TABLE, rough_dir)
    assert_same_rows(
        features.read(), [key + values for key, values in replayed.items()]
    )


def test_late_row_in_largest_team_recomputes_only_adjacent_rows(
    spark, small_dir, tmp_path, monkeypatch
):
    tables = Tables(spark, small_dir)
    features = UpsertFeatureTable(spark, str(tmp_path))
    team_rows = (
        race_entries(tables).filter("constructor_id = 1").orderBy(*ENTRY_KEY).collect()
    )
    is_late = F.col("result_id") == team_rows[len(team_rows) // 2].result_id
    features.build(tables.race_results.filter(~is_late), tables.races)
    recomputed_counts = []

    def spy_entity_form(entries_df, *args):
        recomputed_counts.append(entries_df.count())
        return with_entity_form(entries_df, *args)

    monkeypatch.setattr(form_updates, "with_entity_form", spy_entity_form)
    features.absorb(tables.race_results.filter(is_late), tables.races)
    assert max(recomputed_counts) == 2 * FormSettings.length + 1 < len(team_rows) / 10
    assert_matches_sql_projection(features.read(), form_sql.FEATURE_TABLE, small_dir)
