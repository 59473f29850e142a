"""Overall metrics for the models in the score log, computed from evaluable scores only."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostrum.functions.scores import DECISION_THRESHOLD, squared_error
from rostrum.jobs.evaluation import publish_log_evaluation, publish_sweep
from rostrum.operators.bootstrap import metric_intervals
from rostrum.operators.metrics import (
    QUALITY_METRICS,
    bounded_average_precision,
    compute_confusion_metrics,
    evaluate,
    held_out_scores,
    compute_precision_recall_curve,
    evaluable_scores,
)
from rostrum.operators.thresholds import THRESHOLDS, sweep_with_optimum, tune
from rostrum.sources.scratch import resolve_output_folder
from rostrum.sources.tables import Tables


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact average precision over the full score log."""
    scores = evaluable_scores(Tables(spark, data_dir).score_log)
    return evaluate(scores, ["model"]).select(
        "model", "n", "positives", "n_scores", "pr_auc"
    )


def approx_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate average precision in one scan without ranking, with bounds at most 0.01 apart."""
    return bounded_average_precision(
        evaluable_scores(Tables(spark, data_dir).score_log), ["model"]
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test precision and recall at every distinct score."""
    scores = evaluable_scores(Tables(spark, data_dir).score_log, "test")
    return compute_precision_recall_curve(scores, ["model"])


def precision_recall_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix metrics at threshold 0.5, per model on validation and test."""
    return compute_confusion_metrics(
        held_out_scores(Tables(spark, data_dir).score_log), ["model", "split"]
    )


def brier_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's Brier score to a baseline that predicts the split's positive rate.

    ``skill`` is the relative reduction in the baseline's error, or null if that error is zero.
    """
    positive_rate = F.avg("y")
    return (
        held_out_scores(Tables(spark, data_dir).score_log)
        .groupBy("model", "split")
        .agg(
            F.count("*").alias("n"),
            F.avg(squared_error()).alias("brier"),
            (positive_rate * (1 - positive_rate)).alias("constant_brier"),
        )
        .withColumn("skill", 1 - F.try_divide("brier", "constant_brier"))
    )


def evaluate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average precision, Brier score and F1 at 0.5, per model on validation and test."""
    scores = held_out_scores(Tables(spark, data_dir).score_log)
    return evaluate(scores, ["model", "split"]).select(
        "model", "split", "n", "positives", *QUALITY_METRICS
    )


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[float] = THRESHOLDS,
    out_dir: str | None = None,
) -> DataFrame:
    """Return test precision, recall and F1 per model and threshold, and write them as CSV."""
    scores = evaluable_scores(Tables(spark, data_dir).score_log, "test")
    return publish_sweep(scores, resolve_output_folder(spark, out_dir), thresholds)


def tune_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold that maximizes each model's validation F1, and the full F1 curve."""
    return tune(evaluable_scores(Tables(spark, data_dir).score_log, "val"), ["model"])


def tuned_threshold_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's test F1 at the threshold tuned on validation with its F1 at 0.5."""
    sweep = sweep_with_optimum(
        held_out_scores(Tables(spark, data_dir).score_log), ["model"]
    )
    split = F.col("split")
    threshold = F.col("threshold")
    f1 = F.col("f1")
    test_f1 = F.when(split == "test", f1)
    return (
        sweep.groupBy("model", "opt_threshold")
        .agg(
            F.max(F.when(split == "val", f1)).alias("val_f1"),
            F.max(F.when(threshold == F.col("opt_threshold"), test_f1)).alias(
                "f1_at_opt"
            ),
            F.max(F.when(threshold == DECISION_THRESHOLD, test_f1)).alias("f1_at_05"),
        )
        .filter(F.isnotnull("f1_at_05"))
    )


def publish_evaluation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the metrics file and reports, and return the published metrics."""
    score_log = Tables(spark, data_dir).score_log
    return publish_log_evaluation(score_log, resolve_output_folder(spark, out_dir))


def bootstrap_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for each model's test metrics to gauge sampling noise."""
    return metric_intervals(evaluable_scores(Tables(spark, data_dir).score_log, "test"))
