"""How well logged probabilities match observed frequencies, before and after calibration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostrum.functions.scores import squared_error
from rostrum.jobs.evaluation import publish_group_report, publish_sweep
from rostrum.operators.isotonic import calibrate, fit_isotonic, with_calibrated
from rostrum.operators.metrics import QUALITY_METRICS, held_out_scores, evaluable_scores
from rostrum.operators.reliability import reliability_curve, sketched_reliability_curve
from rostrum.operators.thresholds import evaluate_with_tuning
from rostrum.sources.scratch import materialize, resolve_output_folder
from rostrum.sources.tables import Tables, write_table


def _fit_validation_calibrators(score_log: DataFrame) -> DataFrame:
    return fit_isotonic(evaluable_scores(score_log, "val"), ["model"])


def _calibrate_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    score_log = Tables(spark, data_dir).score_log
    return calibrate(
        evaluable_scores(score_log, "test"),
        _fit_validation_calibrators(score_log),
        ["model"],
    )


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean score and observed positive rate per decile of each model's test scores."""
    return reliability_curve(
        evaluable_scores(Tables(spark, data_dir).score_log, "test"), ["model"]
    )


def approx_calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test calibration curve from approximate deciles to avoid ranking the scores."""
    scores = evaluable_scores(Tables(spark, data_dir).score_log, "test")
    return sketched_reliability_curve(scores, ["model"])


def isotonic_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit an isotonic calibrator per model on the validation seasons and save the result."""
    calibrators = _fit_validation_calibrators(Tables(spark, data_dir).score_log)
    return write_table(calibrators, resolve_output_folder(spark, out_dir), "maps")


def isotonic_calibrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test scores with calibrated probabilities, for models that have validation rows."""
    score_log = Tables(spark, data_dir).score_log
    scores = evaluable_scores(score_log, "test").select(
        "score_id", "model", "year", "circuit_id", "p", "y"
    )
    return with_calibrated(scores, _fit_validation_calibrators(score_log), ["model"])


def calibration_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare raw and calibrated test metrics, tuning each variant's threshold on validation."""
    score_log = Tables(spark, data_dir).score_log
    calibrated = calibrate(
        held_out_scores(score_log), _fit_validation_calibrators(score_log), ["model"]
    )
    variants = [F.col("p_raw").alias("raw"), F.col("p").alias("calibrated")]
    scores = calibrated.unpivot(["model", "split", "y"], variants, "variant", "p")
    return (
        evaluate_with_tuning(scores, ["model", "variant"])
        .filter(F.col("split") == "test")
        .select("model", "variant", "n", *QUALITY_METRICS, "opt_threshold", "f1_at_opt")
    )


def calibrated_threshold_sweep(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the threshold sweep for calibrated test scores and write it as CSV."""
    return publish_sweep(
        _calibrate_test_scores(spark, data_dir), resolve_output_folder(spark, out_dir)
    )


def calibrated_circuit_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return calibrated test metrics and the raw Brier score per circuit, and write them as CSV."""
    scores = _calibrate_test_scores(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    return publish_group_report(scores, folder, raw_brier=squared_error("p_raw"))


def calibrated_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the calibration curve for calibrated test scores. Ties can leave some bins empty."""
    return reliability_curve(_calibrate_test_scores(spark, data_dir), ["model"])


def rolling_recalibration(
    spark: SparkSession, data_dir: str, seasons_back: int = 2
) -> DataFrame:
    """Backtest recalibrating each model every season on the prior ``seasons_back`` seasons."""
    scores = evaluable_scores(Tables(spark, data_dir).score_log).filter(
        F.isnotnull("year")
    )
    target_years = F.array(
        *(F.try_add("year", F.lit(k + 1)) for k in range(seasons_back))
    )
    group_cols = ["model", "year"]
    calibrators = materialize(
        fit_isotonic(scores.withColumn("year", F.explode(target_years)), group_cols)
    )
    metrics = (
        with_calibrated(scores, calibrators, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n"),
            F.avg("y").alias("positive_rate"),
            F.avg("p_calibrated").alias("mean_calibrated"),
            F.avg(squared_error()).alias("raw_brier"),
            F.avg(squared_error("p_calibrated")).alias("calibrated_brier"),
        )
    )
    return (
        calibrators.groupBy(*group_cols)
        .agg(F.sum("n").alias("n_fit"))
        .join(metrics, group_cols)
    )
