"""Model performance from the score log, by circuit, season, team, race and model pair."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rostrum.functions.missing import all_not_null
from rostrum.functions.scores import (
    DECISION_THRESHOLD,
    has_valid_label,
    has_valid_probability,
    safe_divide,
    squared_error,
)
from rostrum.jobs.evaluation import publish_group_report, publish_season_report
from rostrum.operators.dedupe import best_results, keep_last_n, keep_top_n
from rostrum.operators.entries import race_entries, with_team_name
from rostrum.operators.joins import lookup_join
from rostrum.operators.metrics import (
    MIN_GROUP_SIZE,
    QUALITY_METRICS,
    UNKNOWN_GROUP,
    evaluate,
    evaluable_scores,
)
from rostrum.operators.splits import in_split
from rostrum.settings import LABEL, PODIUM_PLACES, STARTER_KEY, TOLERANCE
from rostrum.sources.scratch import resolve_output_folder
from rostrum.sources.tables import Tables


def _get_latest_scores(scores: DataFrame) -> DataFrame:
    """Return the latest score for each model and starter."""
    valid_scores = scores.filter(all_not_null(STARTER_KEY)).drop("year", "circuit_id")
    latest = keep_last_n(
        valid_scores, ["model", *STARTER_KEY], ["scored_at", "score_id"]
    )
    return latest.select("model", *STARTER_KEY, "p", "y")


def per_circuit_report(
    spark: SparkSession,
    data_dir: str,
    column: str = "circuit_id",
    min_size: int = MIN_GROUP_SIZE,
    out_dir: str | None = None,
) -> DataFrame:
    """Return test metrics per model and circuit, excluding small groups, and write them to CSV."""
    scores = evaluable_scores(Tables(spark, data_dir).score_log, "test")
    return publish_group_report(
        scores, resolve_output_folder(spark, out_dir), column, min_size
    )


def per_season_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return metrics per model and test season, and write them to CSV."""
    scores = evaluable_scores(Tables(spark, data_dir).score_log, "test")
    return publish_season_report(scores, resolve_output_folder(spark, out_dir))


def per_team_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics per model and team, using labels from the cleaned results, not the log."""
    tables = Tables(spark, data_dir)
    entries = race_entries(tables).filter(in_split("test"))
    labels = entries.select(*STARTER_KEY, "constructor_id", F.col(LABEL).alias("y"))
    scores = tables.score_log.filter(has_valid_probability()).select(
        "model", *STARTER_KEY, "p"
    )
    labelled_scores = lookup_join(scores, labels, STARTER_KEY, "inner", like=scores)
    metrics = evaluate(labelled_scores, ["model", "constructor_id"])
    report = with_team_name(
        metrics.filter(F.col("n") >= MIN_GROUP_SIZE), tables.constructors
    )
    return report.select(
        "model", "constructor_id", "constructor_name", "n", *QUALITY_METRICS
    )


def errors_by_finish_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each model's test error by finish status, such as mechanical failure or crash."""
    tables = Tables(spark, data_dir)
    results = best_results(tables.race_results, STARTER_KEY)
    finish_statuses = results.filter(F.isnotnull("status_id")).select(
        *STARTER_KEY, "status_id"
    )
    scores = evaluable_scores(tables.score_log, "test")
    predicted = F.col("p") >= DECISION_THRESHOLD
    actual = F.col("y") == 1
    errors = (
        lookup_join(scores, finish_statuses, STARTER_KEY, "inner", like=scores)
        .groupBy("model", "status_id")
        .agg(
            F.count("*").alias("n"),
            F.count_if(predicted & ~actual).alias("fp"),
            F.count_if(~predicted & actual).alias("fn"),
            F.sum(squared_error()).alias("error"),
        )
        .withColumn("brier", F.col("error") / F.col("n"))
        .withColumn(
            "error_share",
            safe_divide("error", F.sum("error").over(Window.partitionBy("model"))),
        )
    )
    return lookup_join(errors, tables.statuses, "status_id").select(
        "model", "status_id", "status", "n", "fp", "fn", "brier", "error_share"
    )


def season_country_robustness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's test metrics by season and host country, by each separately, and overall.

    Average precision is not additive across subgroups, so rows are ranked separately at each grain.
    """
    tables = Tables(spark, data_dir)
    countries = tables.circuits.select("circuit_id", "country")
    grain = F.col("grain")
    country = F.coalesce("country", F.lit(UNKNOWN_GROUP))
    test_scores = evaluable_scores(tables.score_log, "test")
    scores = (
        lookup_join(test_scores, countries, "circuit_id", like=test_scores)
        .withColumn(
            "grain", F.explode(F.lit(["year_country", "year", "country", "all"]))
        )
        .withColumn("year", F.when(grain.isin("year_country", "year"), F.col("year")))
        .withColumn("country", F.when(grain.isin("year_country", "country"), country))
    )
    group_cols = ["model", "grain", "year", "country"]
    return (
        evaluate(scores, group_cols)
        .filter(F.col("n") >= MIN_GROUP_SIZE)
        .select(*group_cols, "n", *QUALITY_METRICS)
    )


def race_podium_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's three highest-scored drivers per race, with the label where available."""
    scores = _get_latest_scores(
        Tables(spark, data_dir).score_log.filter(has_valid_probability())
    )
    order_by = [F.desc("p"), "driver_id"]
    picks = keep_top_n(scores, ["model", "race_id"], order_by, PODIUM_PLACES, "pick")
    label = F.when(has_valid_label(), F.col("y"))
    return picks.select("model", "race_id", "pick", "driver_id", "p", label.alias("y"))


def model_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models on the test starters that both scored.

    Scores are deduplicated per model and starter, so the self-join matches each score to at most
    one score from every other model.
    """
    scores = _get_latest_scores(
        evaluable_scores(Tables(spark, data_dir).score_log, "test")
    )
    abs_error = F.abs(F.col("p") - F.col("y"))
    rival_errors = scores.select(
        *STARTER_KEY, F.col("model").alias("rival"), abs_error.alias("rival_miss")
    )
    score_pairs = scores.join(rival_errors, list(STARTER_KEY)).filter(
        F.col("model") != F.col("rival")
    )
    has_lower_error = (F.col("rival_miss") - abs_error > TOLERANCE).cast("int")
    sides = {"a": F.col("model") < F.col("rival"), "b": F.col("model") > F.col("rival")}
    metric_cols = (
        F.max(F.when(is_side, F.col(name))).alias(f"{name}_{side}")
        for name in ("pr_auc", "brier", "wins")
        for side, is_side in sides.items()
    )
    return (
        evaluate(score_pairs, ["model", "rival"], wins=has_lower_error)
        .groupBy(
            F.least("model", "rival").alias("model_a"),
            F.greatest("model", "rival").alias("model_b"),
        )
        .agg(F.max("n").alias("n"), *metric_cols)
    )
