"""Every plan with an exact expected result matches its DuckDB reference query."""

import pytest

from rostrum.plans import (
    baselines,
    baselines_sql,
    breakdowns,
    breakdowns_sql,
    calibration,
    calibration_sql,
    encoding,
    encoding_sql,
    evaluation,
    evaluation_sql,
    form,
    form_sql,
    maintenance,
    maintenance_sql,
    preparation,
    preparation_sql,
    quality,
    quality_sql,
)
from rostrum.session import map_concurrently
from tests.comparison import assert_matches_sql

PLANS = [
    (preparation.ingest_result_files, preparation_sql.PARSED_RESULT_LINES),
    (preparation.coerce_numeric, preparation_sql.COERCED_NUMBERS),
    (preparation.best_qualifying, preparation_sql.BEST_QUALIFYING),
    (preparation.build_entries, preparation_sql.ENTRY_TABLE),
    (preparation.export_entries_csv, preparation_sql.ENTRY_TABLE),
    (preparation.prediction_context, preparation_sql.DISPLAY_CONTEXT),
    (preparation.resolve_duplicates, preparation_sql.DEDUPLICATED_RESULTS),
    (preparation.clean_entries, preparation_sql.CLEAN_ENTRIES),
    (preparation.race_and_sprint_entries, preparation_sql.RACE_AND_SPRINT_ENTRIES),
    (preparation.season_split, preparation_sql.SPLIT_FLAGS),
    (preparation.split_summary, preparation_sql.SPLIT_SUMMARY),
    (preparation.class_weights, preparation_sql.CLASS_WEIGHTS),
    (quality.validation_report, quality_sql.RULE_VIOLATIONS),
    (quality.incomplete_results, quality_sql.INCOMPLETE_RESULTS),
    (quality.join_coverage, quality_sql.JOIN_COVERAGE),
    (quality.season_coverage, quality_sql.SEASON_COVERAGE),
    (form.feature_table, form_sql.FEATURE_TABLE),
    (form.driver_form, form_sql.DRIVER_FORM),
    (form.team_form, form_sql.TEAM_FORM),
    (form.team_form_strict, form_sql.STRICT_TEAM_FORM),
    (form.debut_mask, form_sql.MASKED_FORM),
    (form.imputation_report, form_sql.IMPUTED_COUNTS),
    (form.lagged_rolling_mean, form_sql.QUALIFYING_FORM),
    (form.latest_form, form_sql.LATEST_FORM),
    (form.upcoming_race_features, form_sql.UPCOMING_RACE_FEATURES),
    (form.team_leak_audit, form_sql.TEAM_LEAK_BY_SEASON),
    (form.form_with_sprint_points, form_sql.WEEKEND_FORM),
    (encoding.feature_manifest, encoding_sql.FEATURE_MANIFEST),
    (encoding.one_hot_encode, encoding_sql.ONE_HOT_POSITIONS),
    (encoding.align_features, encoding_sql.ALIGNED_FEATURES),
    (encoding.scale_features, encoding_sql.FEATURE_SCALES),
    (encoding.unseen_levels, encoding_sql.UNSEEN_LEVELS),
    (baselines.rule_baseline, baselines_sql.GRID_RULE_METRICS),
    (baselines.grid_versus_form, baselines_sql.GRID_VERSUS_FORM),
    (baselines.form_window_sweep, baselines_sql.METRICS_BY_HISTORY_LENGTH),
    (baselines.grid_cutoff_sweep, baselines_sql.METRICS_BY_GRID_CUTOFF),
    (evaluation.average_precision, evaluation_sql.AVERAGE_PRECISION),
    (evaluation.precision_recall_curve, evaluation_sql.PRECISION_RECALL_CURVE),
    (evaluation.precision_recall_f1, evaluation_sql.CONFUSION_AT_DEFAULT_THRESHOLD),
    (evaluation.brier_skill, evaluation_sql.BRIER_SKILL),
    (evaluation.evaluate_scores, evaluation_sql.HELD_OUT_METRICS),
    (evaluation.threshold_sweep, evaluation_sql.THRESHOLD_SWEEP),
    (evaluation.tune_threshold, evaluation_sql.TUNED_THRESHOLDS),
    (evaluation.tuned_threshold_transfer, evaluation_sql.THRESHOLD_TRANSFER),
    (evaluation.publish_evaluation, evaluation_sql.PUBLISHED_METRICS),
    (breakdowns.per_circuit_report, breakdowns_sql.METRICS_BY_CIRCUIT),
    (breakdowns.per_season_report, breakdowns_sql.METRICS_BY_SEASON),
    (breakdowns.per_team_report, breakdowns_sql.METRICS_BY_TEAM),
    (breakdowns.errors_by_finish_status, breakdowns_sql.ERRORS_BY_STATUS),
    (
        breakdowns.season_country_robustness,
        breakdowns_sql.METRICS_BY_SEASON_AND_COUNTRY,
    ),
    (breakdowns.race_podium_picks, breakdowns_sql.PODIUM_PICKS),
    (breakdowns.model_head_to_head, breakdowns_sql.HEAD_TO_HEAD),
    (calibration.calibration_curve, calibration_sql.CALIBRATION_CURVE),
    (calibration.isotonic_fit, calibration_sql.ISOTONIC_BLOCKS),
    (calibration.isotonic_calibrate, calibration_sql.CALIBRATED_SCORES),
    (calibration.calibration_gain, calibration_sql.CALIBRATION_GAIN),
    (calibration.calibrated_threshold_sweep, calibration_sql.CALIBRATED_SWEEP),
    (
        calibration.calibrated_circuit_report,
        calibration_sql.CALIBRATED_METRICS_BY_CIRCUIT,
    ),
    (calibration.calibrated_curve, calibration_sql.CALIBRATED_CURVE),
    (calibration.rolling_recalibration, calibration_sql.ROLLING_RECALIBRATION),
    (maintenance.merge_result_corrections, maintenance_sql.CORRECTED_RESULTS),
    (maintenance.upsert_entries, maintenance_sql.UPSERTED_ENTRIES),
    (maintenance.append_season_features, maintenance_sql.APPENDED_FEATURES),
    (maintenance.refresh_form_after_late_rows, maintenance_sql.CHANGED_FEATURES),
    (maintenance.backfill_score_labels, maintenance_sql.BACKFILLED_LABELS),
]


@pytest.mark.parametrize(
    ("plan", "sql"), PLANS, ids=[plan.__name__ for plan, _ in PLANS]
)
def test_plan_matches_sql_on_typical_and_edge_case_data(
    spark, small_dir, rough_dir, plan, sql
):
    def compare(data_dir: str) -> None:
        assert_matches_sql(plan(spark, data_dir), sql, data_dir)

    map_concurrently(spark, compare, [small_dir, rough_dir])
