"""Ranking and probability metrics.

Scores are rows with a probability ``p`` in [0, 1] and a label ``y`` of 0 or 1. Every
function takes the columns to group by, so overall and per-group reports share one definition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rostrum.functions.scores import (
    DECISION_THRESHOLD,
    decision_quality,
    classification_metrics,
    is_evaluable,
    log_odds_bin,
    safe_divide,
)
from rostrum.operators.joins import lookup_join
from rostrum.operators.ordered import add_running_totals
from rostrum.operators.splits import explode_by_split, in_split
from rostrum.settings import HELD_OUT_SPLITS, LABEL, PODIUM_PLACES, Seasons
from rostrum.sources.scratch import materialize

QUALITY_METRICS = ("pr_auc", "brier", "f1_at_05")
# Metrics for smaller groups are too noisy to report.
MIN_GROUP_SIZE = 15
UNKNOWN_GROUP = "NA"


def evaluable_scores(score_log: DataFrame, split: str | None = None) -> DataFrame:
    """Return logged scores that can be evaluated, optionally filtered to one default split."""
    valid_scores = score_log.filter(is_evaluable())
    return valid_scores.filter(in_split(split)) if split else valid_scores


def held_out_scores(score_log: DataFrame, seasons: Seasons = Seasons()) -> DataFrame:
    """Return evaluable scores from the validation and test seasons, with a ``split`` column."""
    return explode_by_split(evaluable_scores(score_log), HELD_OUT_SPLITS, seasons)


def grid_baseline_scores(entries: DataFrame, cutoff: int = PODIUM_PLACES) -> DataFrame:
    """Score entries 1 if ``grid <= cutoff`` (including grid 0) and 0 otherwise."""
    return entries.withColumns(
        {"p": (F.col("grid") <= cutoff).cast("double"), "y": F.col(LABEL)}
    )


def build_score_histogram(
    scores: DataFrame, group_cols: Sequence[str], **sums: Column
) -> DataFrame:
    """Count ``n`` and ``positives`` per group and score. Ties are aggregated before the shuffle."""
    return scores.groupBy(*group_cols, "p").agg(
        F.count("*").alias("n"),
        F.sum("y").alias("positives"),
        *(F.sum(expr).alias(name) for name, expr in sums.items()),
    )


def _build_cumulative_histogram(
    scores: DataFrame, group_cols: Sequence[str], **sums: Column
) -> DataFrame:
    histogram = build_score_histogram(scores, group_cols, **sums)
    return add_running_totals(histogram, group_cols, [F.desc("p")], ["n", "positives"])


def compute_precision_recall_curve(
    scores: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute precision and recall using each distinct score ``p`` as an inclusive threshold."""
    return _build_cumulative_histogram(scores, group_cols).select(
        *group_cols,
        "p",
        F.col("running_n").alias("n_selected"),
        F.col("running_positives").alias("tp"),
        safe_divide("running_positives", "running_n").alias("precision"),
        safe_divide("running_positives", "total_positives").alias("recall"),
    )


def evaluate(scores: DataFrame, group_cols: Sequence[str], **sums: Column) -> DataFrame:
    """Compute ``n``, ``positives``, ``n_scores``, quality metrics and any extra sums per group.

    ``pr_auc`` is average precision: the mean, over positive rows, of the precision at their
    score. Tied scores form one step and, unlike Spark ML's ``areaUnderPR``, there is no
    interpolation. ``brier`` is the mean squared error.
    """
    p = F.col("p")
    n = F.col("n")
    positives = F.col("positives")
    precision = F.col("running_positives") / F.col("running_n")
    squared_errors = positives * (1 - p) * (1 - p) + (n - positives) * p * p
    predicted = (p >= DECISION_THRESHOLD).cast("int")
    f1 = classification_metrics(
        F.sum(predicted * positives), F.sum(predicted * n), F.sum(positives)
    )
    return (
        _build_cumulative_histogram(scores, group_cols, **sums)
        .groupBy(*group_cols)
        .agg(
            F.sum(n).alias("n"),
            F.sum(positives).alias("positives"),
            F.count("*").alias("n_scores"),
            safe_divide(F.sum(positives * precision), F.sum(positives)).alias("pr_auc"),
            safe_divide(F.sum(squared_errors), F.sum(n)).alias("brier"),
            f1.alias("f1_at_05"),
            *(F.sum(name).alias(name) for name in sums),
        )
    )


def compute_confusion_metrics(
    scores: DataFrame, group_cols: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1 for ``p >= threshold``."""
    predicted = F.col("p") >= threshold
    actual = F.col("y") == 1
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return (
        scores.groupBy(*group_cols)
        .agg(
            F.count_if(predicted & actual).alias("tp"),
            F.count_if(predicted & ~actual).alias("fp"),
            F.count_if(~predicted & actual).alias("fn"),
            F.count_if(~predicted & ~actual).alias("tn"),
        )
        .withColumns(decision_quality(tp, tp + fp, tp + fn))
    )


def evaluate_by_group(
    scores: DataFrame, column: str, min_size: int = MIN_GROUP_SIZE, **means: Column
) -> DataFrame:
    """Evaluate each model per value of ``column``, for groups of at least ``min_size`` rows."""
    group_key = F.coalesce(F.col(column).cast("string"), F.lit(UNKNOWN_GROUP))
    return (
        evaluate(
            scores.withColumn("group_key", group_key), ["model", "group_key"], **means
        )
        .filter(F.col("n") >= min_size)
        .withColumns({name: F.col(name) / F.col("n") for name in means})
        .select("model", "group_key", "n", *QUALITY_METRICS, *means)
    )


def evaluate_by_season(scores: DataFrame) -> DataFrame:
    """Evaluate each model per season, with no minimum group size."""
    return evaluate(scores, ["model", "year"]).select(
        "model", "year", "n", *QUALITY_METRICS
    )


def bounded_average_precision(
    scores: DataFrame,
    group_cols: Sequence[str],
    max_width: float = 0.01,
    bins_per_unit: int = 1024,
) -> DataFrame:
    """Estimate average precision with guaranteed bounds at most ``max_width`` apart.

    A single scan counts rows in fixed bins, so the shuffle does not grow with the number of
    distinct scores. The bounds assume the worst and best ordering within each bin. Groups
    whose scores are concentrated in too few bins are computed exactly instead.
    """
    bins = scores.groupBy(
        *group_cols, log_odds_bin(F.col("p"), bins_per_unit).alias("cell")
    ).agg(
        F.count("*").alias("n"),
        F.sum("y").alias("positives"),
        (F.min("p") == F.max("p")).alias("tied"),
    )
    cumulative_window = Window.partitionBy(*group_cols).orderBy(F.desc("cell"))
    bins = bins.withColumns(
        {
            "selected": F.sum("n").over(cumulative_window),
            "hits": F.sum("positives").over(cumulative_window),
        }
    )
    n, positives, n_selected, tp = map(F.col, ["n", "positives", "selected", "hits"])
    tied_precision = F.when(F.col("tied"), tp / n_selected)
    min_precision = tied_precision.otherwise(
        safe_divide(tp - positives + 1, n_selected - positives + 1)
    )
    max_precision = tied_precision.otherwise(
        safe_divide(tp, n_selected - (n - positives))
    )
    bounds = materialize(
        bins.groupBy(*group_cols).agg(
            F.sum(n).alias("n"),
            F.sum(positives).alias("positives"),
            safe_divide(F.sum(positives * min_precision), F.sum(positives)).alias(
                "pr_auc_low"
            ),
            safe_divide(F.sum(positives * max_precision), F.sum(positives)).alias(
                "pr_auc_high"
            ),
        )
    )

    low = F.col("pr_auc_low")
    high = F.col("pr_auc_high")
    imprecise_groups = bounds.filter(high - low > max_width).select(*group_cols)
    if not imprecise_groups.isEmpty():
        recomputed = evaluate(
            lookup_join(scores, imprecise_groups, group_cols, "left_semi"), group_cols
        )
        recomputed = recomputed.select(*group_cols, n, positives, "pr_auc", "pr_auc")
        bounds = bounds.filter(high - low <= max_width).union(recomputed)
    return bounds.select(
        *group_cols, n, positives, ((low + high) / 2).alias("pr_auc"), low, high
    )
