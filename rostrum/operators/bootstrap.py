"""Confidence intervals from a race-level Poisson bootstrap.

Each race gets a Poisson(1) weight in each resample, derived from its id. This is the standard way
to resample with replacement without indexing the races or duplicating their rows: resamples exist
only as weights inside tasks. Scores are range-partitioned into slices by rank. The first pass
aggregates each slice, and the second sums precisions using the totals of higher-ranked slices.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rostrum.functions.draws import uniform_draws
from rostrum.functions.scores import safe_divide
from rostrum.operators.metrics import build_score_histogram
from rostrum.operators.ordered import SLICE_COLUMN, slice_by_range
from rostrum.session import register_module_by_value
from rostrum.settings import SEED
from rostrum.sources.scratch import materialize

register_module_by_value(__name__)

POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(20)])
# This resample gives every race a weight of 1, so it yields the point estimates.
ORIGINAL_SAMPLE_ID = 0


def _resampled_score_counts(
    histogram: pd.DataFrame, resamples: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the slice's descending scores with weighted row and positive counts, per resample."""
    negated_scores, score_idx = np.unique(
        -histogram["p"].to_numpy(), return_inverse=True
    )
    race_hashes, race_idx = np.unique(
        histogram["race_hash"].to_numpy(), return_inverse=True
    )
    scores = -negated_scores
    n = histogram["n"].to_numpy()
    positives = histogram["positives"].to_numpy()
    for resample in range(resamples + 1):
        weight = 1
        if resample != ORIGINAL_SAMPLE_ID:
            weight = np.searchsorted(POISSON_CDF, uniform_draws(race_hashes, resample))[
                race_idx
            ]
        yield scores, np.bincount(score_idx, n * weight), np.bincount(
            score_idx, positives * weight
        )


def _slice_totals(sliced: DataFrame, resamples: int) -> DataFrame:
    """Compute total counts and top-score counts per slice and resample."""

    def aggregate_slice(key: tuple, histogram: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            (*key, resample, p[0], p[-1], n.sum(), positives.sum(), n[0], positives[0])
            for resample, (p, n, positives) in enumerate(
                _resampled_score_counts(histogram, resamples)
            )
        )

    return sliced.groupBy("model", SLICE_COLUMN).applyInPandas(
        aggregate_slice,
        f"model string, {SLICE_COLUMN} int, resample int, top double, bottom double, "
        "n double, positives double, top_n double, top_positives double",
    )


def _slice_context(totals: DataFrame) -> DataFrame:
    """Compute, per slice and resample, the counts in earlier slices (``ahead_*``) and those tied
    with its lowest score in later ones (``tied_*``). Scores shared by many races can span slices.
    """
    slice_window = Window.partitionBy("model", "resample").orderBy(SLICE_COLUMN)
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    tie_window = Window.partitionBy("model", "resample", "top").orderBy(
        F.desc(SLICE_COLUMN)
    )
    is_tied_with_next = F.lead("top").over(slice_window) == F.col("bottom")
    tie_sums, context = {}, {}
    for name in ("n", "positives"):
        tie_sums[f"rest_{name}"] = F.sum(f"top_{name}").over(tie_window)
        context[f"ahead_{name}"] = F.sum(name).over(preceding_window)
        context[f"tied_{name}"] = F.when(
            is_tied_with_next, F.lead(f"rest_{name}").over(slice_window)
        )
    with_context = totals.withColumns(tie_sums).withColumns(context).fillna(0.0)
    return with_context.select("model", SLICE_COLUMN, "resample", *context)


def resampled_metrics(sliced: DataFrame, resamples: int) -> DataFrame:
    """Compute ``pr_auc`` and ``brier`` per model and non-empty resample."""

    def compute_partial_sums(
        key: tuple, histogram: pd.DataFrame, context: pd.DataFrame
    ) -> pd.DataFrame:
        rows = []
        contexts = context.sort_values("resample").itertuples()
        for ctx, (p, n, positives) in zip(
            contexts, _resampled_score_counts(histogram, resamples)
        ):
            predicted_positives = ctx.ahead_n + n.cumsum()
            true_positives = ctx.ahead_positives + positives.cumsum()
            predicted_positives[-1] += ctx.tied_n
            true_positives[-1] += ctx.tied_positives
            precision_sum = (
                positives * (true_positives / np.maximum(predicted_positives, 1))
            ).sum()
            squared_error = (positives * (1 - p) ** 2 + (n - positives) * p**2).sum()
            rows.append(
                (
                    key[0],
                    ctx.resample,
                    n.sum(),
                    positives.sum(),
                    precision_sum,
                    squared_error,
                )
            )
        return pd.DataFrame(rows)

    context = materialize(_slice_context(_slice_totals(sliced, resamples)))
    return (
        sliced.groupBy("model", SLICE_COLUMN)
        .cogroup(context.groupBy("model", SLICE_COLUMN))
        .applyInPandas(
            compute_partial_sums,
            "model string, resample int, "
            "n double, positives double, precisions double, errors double",
        )
        .where(F.col("n") > 0)
        .groupBy("model", "resample")
        .agg(
            safe_divide(F.sum("precisions"), F.sum("positives")).alias("pr_auc"),
            safe_divide(F.sum("errors"), F.sum("n")).alias("brier"),
        )
    )


def metric_intervals(
    scores: DataFrame, resamples: int = 400, confidence: float = 0.95, seed: int = SEED
) -> DataFrame:
    """Return ``(model, metric, n_races, value, ci_low, ci_high)`` for ``pr_auc`` and ``brier``."""
    histogram = build_score_histogram(scores, ["model", "race_id"])
    sliced = slice_by_range(histogram, ["model", F.desc("p"), "race_id"])
    race_counts = sliced.select("model", "race_id").distinct().groupBy("model").count()
    hashed = sliced.withColumn("race_hash", F.xxhash64(F.lit(seed), "race_id")).drop(
        "race_id"
    )

    is_original = F.col("resample") == ORIGINAL_SAMPLE_ID
    value = F.col("value")
    tail = (1 - confidence) / 2
    # Round away floating-point noise that depends on the slice boundaries.
    resampled = F.when(~is_original, F.round(value, 12))
    intervals = (
        resampled_metrics(hashed, resamples)
        .unpivot(["model", "resample"], ["pr_auc", "brier"], "metric", "value")
        .groupBy("model", "metric")
        .agg(
            F.max(F.when(is_original, value)).alias("value"),
            F.percentile(resampled, tail).alias("ci_low"),
            F.percentile(resampled, 1 - tail).alias("ci_high"),
        )
    )
    return intervals.join(race_counts, "model").select(
        "model", "metric", F.col("count").alias("n_races"), "value", "ci_low", "ci_high"
    )
