"""Tests and helpers for gradient-boosted trees: random sampling and reference split gains."""

from dataclasses import replace

import numpy as np
import pytest

from rostrum.functions.draws import uniform_draws
from rostrum.operators.encoding import build_manifest
from rostrum.plans.encoding import materialize_features
from rostrum.settings import TreeSettings
from rostrum.sources.scratch import materialize
from tests.brute_force import average_precision

SAMPLED_SETTINGS = TreeSettings(n_trees=6, max_depth=4, max_bins=8)
# Use enough trees to refresh the stored log odds, and one bin per distinct value.
EXHAUSTIVE_SETTINGS = TreeSettings(
    40, max_depth=3, row_sample=1.0, feature_sample=1.0, max_bins=1000
)


@pytest.fixture(scope="module")
def features(spark, rough_dir):
    return materialize_features(spark, rough_dir)


@pytest.fixture(scope="module")
def manifest(features):
    return materialize(build_manifest(features))


def split_gains(derivatives: np.ndarray, right_masks: np.ndarray) -> np.ndarray:
    """Return the gain of each candidate split, given as a mask column over the node's rows."""
    total = derivatives.sum(axis=1, keepdims=True)
    right = derivatives @ right_masks
    loss_reductions = [
        gradient**2 / (hessian + 1) / 2
        for gradient, hessian in (right, total - right, total)
    ]
    is_valid = np.minimum(right[1], total[1] - right[1]) >= 1
    return np.where(
        is_valid, loss_reductions[0] + loss_reductions[1] - loss_reductions[2], 0.0
    )


def test_draws_are_uniform_and_independent():
    first_mask, second_mask = (
        uniform_draws(np.arange(100_000), draw_index) < 0.8 for draw_index in (0, 1)
    )
    assert (first_mask.mean(), (first_mask & second_mask).mean()) == pytest.approx(
        (0.8, 0.64), abs=0.005
    )
