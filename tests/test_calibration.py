"""Tests and fixtures for calibration curves and isotonic regression."""

import numpy as np
import pandas as pd
import pytest
from rostrum.operators.metrics import evaluable_scores
from rostrum.plans import calibration
from rostrum.sources.tables import Tables


@pytest.fixture
def example(spark):
    rows = [(0.9, 1), (0.8, 0), (0.8, 1), (0.6, 0), (0.4, 1), (0.2, 0)]
    return spark.createDataFrame(rows, "p double, y int")


@pytest.mark.parametrize("data", ["medium_dir", "rough_dir"])
def test_approx_curve_has_edges_within_tolerance_and_exact_bin_stats(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    scores = evaluable_scores(Tables(spark, data_dir).score_log, "test").toPandas()
    bins = calibration.approx_calibration_curve(spark, data_dir).collect()
    assert sum(row.n for row in bins) == len(scores)
    for row in bins:
        model_scores = scores[scores.model == row.model]
        bin_scores = model_scores[model_scores.p.between(row.p_low, row.p_high)]
        assert row[-3:] == pytest.approx(
            (len(bin_scores), bin_scores.p.mean(), bin_scores.y.mean())
        )
        assert (model_scores.p < row.p_low).mean() >= row.bin / 10 - 0.001
        assert (model_scores.p < row.p_high).mean() <= (row.bin + 1) / 10 + 0.001
