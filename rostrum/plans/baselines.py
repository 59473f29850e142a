"""Evaluate rule-based baselines that need no trained model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostrum.functions.scores import decision_quality
from rostrum.operators.entries import race_entries
from rostrum.operators.form import with_entity_form, with_lagged_means
from rostrum.operators.metrics import QUALITY_METRICS, evaluate, grid_baseline_scores
from rostrum.operators.splits import explode_by_split, in_split
from rostrum.settings import HELD_OUT_SPLITS, LABEL
from rostrum.sources.tables import Tables


def rule_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline that predicts a podium for the top three grid positions."""
    scores = grid_baseline_scores(
        explode_by_split(race_entries(Tables(spark, data_dir)), HELD_OUT_SPLITS)
    )
    return evaluate(scores, ["split"]).select(
        "split", "n", "positives", *QUALITY_METRICS
    )


def grid_versus_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare grid position and a driver's recent podium rate as predictors of a podium finish,
    per test season."""
    entries = with_entity_form(race_entries(Tables(spark, data_dir)), "driver")
    scores = (
        grid_baseline_scores(entries.filter(in_split("test")))
        .withColumns({"grid": F.col("p"), "form": F.zeroifnull("driver_podiumrate_ln")})
        .unpivot(["year", "y"], ["grid", "form"], "scorer", "p")
    )
    return evaluate(scores, ["year", "scorer"]).select(
        "year", "scorer", "n", *QUALITY_METRICS
    )


def form_window_sweep(
    spark: SparkSession, data_dir: str, lengths: Sequence[int] = (1, 2, 3, 5, 10, 20)
) -> DataFrame:
    """Evaluate a driver's recent podium rate as the sole predictor, for each window length."""
    lengths_by_col = {str(length): length for length in lengths}
    entries = with_lagged_means(
        race_entries(Tables(spark, data_dir)), LABEL, ["driver_id"], lengths_by_col
    )
    scores = (
        explode_by_split(entries, HELD_OUT_SPLITS)
        .unpivot(
            ["split", F.col(LABEL).alias("y")], list(lengths_by_col), "window_size", "p"
        )
        .withColumns(
            {"window_size": F.col("window_size").cast("int"), "p": F.zeroifnull("p")}
        )
    )
    group_cols = ["window_size", "split"]
    return evaluate(scores, group_cols).select(*group_cols, "n", "pr_auc", "brier")


def grid_cutoff_sweep(
    spark: SparkSession, data_dir: str, max_cutoff: int = 10
) -> DataFrame:
    """Evaluate each grid cutoff, with and without pit-lane starts (grid 0) as predicted positives."""
    grid = F.col("grid")
    n = F.col("n")
    positives = F.col("positives")
    predicted = (
        (grid <= F.col("cutoff")) & (F.col("with_pit_lane") | (grid >= 1))
    ).cast("int")
    metrics = decision_quality(
        F.sum(predicted * positives), F.sum(predicted * n), F.sum(positives)
    )
    return (
        explode_by_split(race_entries(Tables(spark, data_dir)))
        .groupBy("split", "grid")
        .agg(F.count("*").alias("n"), F.sum(LABEL).alias("positives"))
        .withColumn("cutoff", F.explode(F.sequence(F.lit(1), F.lit(max_cutoff))))
        .withColumn("with_pit_lane", F.explode(F.lit([True, False])))
        .groupBy("split", "cutoff", "with_pit_lane")
        .agg(
            F.sum(predicted * n).alias("n_selected"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
    )
