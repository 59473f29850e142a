"""Metrics, thresholds and confidence intervals."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rostrum.functions.draws import uniform_draws
from rostrum.operators.bootstrap import POISSON_CDF, metric_intervals
from rostrum.operators.metrics import (
    bounded_average_precision,
    evaluate,
    evaluate_by_group,
    evaluable_scores,
)
from rostrum.plans import evaluation
from rostrum.sources.tables import Tables
from tests.brute_force import average_precision
from tests.comparison import assert_same_rows

WORKED_EXAMPLE = [(0.9, 1), (0.8, 0), (0.8, 1), (0.6, 0), (0.4, 1), (0.2, 0)]


@pytest.fixture
def example(spark):
    return spark.createDataFrame(WORKED_EXAMPLE, "p double, y int").withColumn(
        "model", F.lit("m")
    )


def test_metrics_on_worked_example(example):
    assert_same_rows(evaluate(example, []), [(6, 3, 5, 34 / 45, 1.45 / 6, 4 / 7)])


def test_metrics_on_binary_predictions(spark):
    rows = [(1.0, 1)] * 130 + [(1.0, 0)] * 108 + [(0.0, 1)] * 68 + [(0.0, 0)] * 1014
    metrics_df = evaluate(spark.createDataFrame(rows, "p double, y int"), [])
    assert_same_rows(
        metrics_df, [(1320, 198, 2, 0.410143451320, 0.133333333333, 0.596330275229)]
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(st.floats(0, 1), st.integers(0, 1)), min_size=1, max_size=60))
def test_average_precision_matches_reference_implementation(spark, rows):
    metrics = evaluate(
        spark.createDataFrame(rows + rows[:3], "p double, y int"), []
    ).first()
    assert metrics.pr_auc == pytest.approx(average_precision(*zip(*rows + rows[:3])))


def test_group_report_labels_null_group_and_drops_small_groups(example):
    scores_df = example.withColumn("side", F.when(F.col("p") > 0.85, "top"))
    assert_same_rows(
        evaluate_by_group(scores_df, "side", 2).select("group_key", "n"), [("NA", 5)]
    )
    assert evaluate_by_group(scores_df, "side").isEmpty()


@pytest.mark.parametrize("squeeze", [1.0, 1e-9])
@pytest.mark.parametrize("data", ["medium_dir", "rough_dir"])
def test_average_precision_bounds_are_tight_and_contain_exact_value(
    spark, request, data, squeeze
):
    scores_df = evaluable_scores(Tables(spark, request.getfixturevalue(data)).score_log)
    scores_df = scores_df.withColumn("p", F.col("p") * squeeze)
    scores_by_model = dict(
        list(scores_df.select("model", "p", "y").toPandas().groupby("model"))
    )
    bounds = bounded_average_precision(scores_df, ["model"]).collect()
    assert sorted(row.model for row in bounds) == sorted(scores_by_model)
    for row in bounds:
        pdf = scores_by_model[row.model]
        assert (row.n, row.positives) == (len(pdf), pdf.y.sum())
        assert (
            row.pr_auc_low - 1e-9
            <= average_precision(pdf.p, pdf.y)
            <= row.pr_auc_high + 1e-9
        )
        assert (
            0
            <= row.pr_auc_low
            <= row.pr_auc
            <= row.pr_auc_high
            <= min(1, row.pr_auc_low + 0.01)
        )


def test_intervals_match_local_bootstrap_with_same_resamples(spark, rough_dir):
    scores_df = evaluable_scores(Tables(spark, rough_dir).score_log)
    # Give most rows the same score so that the tie spans multiple partitions.
    scores_df = scores_df.selectExpr(
        "IF(model = '', model, 'm') AS model",
        "IF(p < 0.8, 0.3, p) AS p",
        "y",
        "score_id % 500 AS race_id",
    )
    scores_pdf = scores_df.withColumn("key", F.xxhash64(F.lit(7), "race_id")).toPandas()
    expected = []
    for model, pdf in scores_pdf.groupby("model"):
        draws = (
            uniform_draws(pdf.key.to_numpy(), resample) for resample in range(1, 41)
        )
        weights = [None, *(np.searchsorted(POISSON_CDF, draw) for draw in draws)]
        metrics = {
            "pr_auc": [average_precision(pdf.p, pdf.y, weight) for weight in weights],
            "brier": [
                np.average((pdf.p - pdf.y) ** 2, weights=weight) for weight in weights
            ],
        }
        for metric, (estimate, *resampled) in metrics.items():
            bounds = np.percentile(resampled, [2.5, 97.5]).tolist()
            expected.append(
                (model, metric, pdf.race_id.nunique(), float(estimate), *bounds)
            )
    assert_same_rows(metric_intervals(scores_df, resamples=40, seed=7), expected)


def test_intervals_approximate_resampling_races_with_replacement(spark, medium_dir):
    intervals = evaluation.bootstrap_metric_intervals(spark, medium_dir).toPandas()
    assert ((0 <= intervals.ci_low) & (intervals.ci_low <= intervals.ci_high)).all()
    scores_pdf = evaluable_scores(
        Tables(spark, medium_dir).score_log, "test"
    ).toPandas()
    for row in intervals[
        (intervals.n_races >= 30) & (intervals.metric == "brier")
    ].itertuples():
        pdf = scores_pdf[scores_pdf.model == row.model]
        race_idx, race_ids = pd.factorize(pdf.race_id, use_na_sentinel=False)
        assert row.n_races == len(race_ids)
        probabilities = [1 / len(race_ids)] * len(race_ids)
        counts = np.random.default_rng(0).multinomial(
            len(race_ids), probabilities, 5000
        )
        briers = (
            counts[:, race_idx]
            @ ((pdf.p - pdf.y) ** 2)
            / counts[:, race_idx].sum(axis=1)
        )
        low, high = np.percentile(briers, [2.5, 97.5])
        assert (row.ci_low, row.ci_high) == pytest.approx(
            (low, high), abs=(high - low) / 6
        )
