"""Streaming jobs over logged model scores.

Late-arriving scores must always be processed, so these jobs set no watermark. Each ``start_*``
function stores its output table and checkpoint in ``folder`` and resumes from there.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rostrum.functions.dates import utc_week_start
from rostrum.functions.missing import all_not_null
from rostrum.functions.scores import (
    DECISION_THRESHOLD,
    classification_metrics,
    has_valid_probability,
    is_evaluable,
    squared_error,
)
from rostrum.operators.entries import finished_in_top
from rostrum.operators.thresholds import (
    THRESHOLDS,
    best_threshold,
    sweep_counts,
    threshold_counts,
)
from rostrum.settings import LABEL, STARTER_KEY
from rostrum.sources.upsert_table import UpsertTable
from rostrum.streaming.runner import (
    deduplicate_stream,
    start_append_query,
    start_batches,
)

WEEK_KEY = ("model", "week_start")
SWEEP_KEY = ("model", "threshold")


def _prepare_join_side(
    stream: DataFrame, id_column: str, time_column: str, *value_columns: str
) -> DataFrame:
    """Drop rows with null join columns, convert the timestamp to microseconds and deduplicate.

    The join columns are explicitly made non-nullable. Spark would infer that only for batches in
    which this side has rows, and then reject its own state schema after a restart.
    """
    join_columns = [*STARTER_KEY, time_column]
    joinable_df = (
        stream.filter(all_not_null(join_columns))
        .withColumn(time_column, F.unix_micros(time_column))
        .select(
            id_column,
            *value_columns,
            *(F.coalesce(name, F.lit(0)).alias(name) for name in join_columns),
        )
    )
    return deduplicate_stream(joinable_df, id_column)


def start_labelling(
    scores: DataFrame,
    results: DataFrame,
    folder: str,
    interval: str | None = None,
    horizon: timedelta = timedelta(weeks=1),
) -> StreamingQuery:
    """Join each score to its starter's results recorded within ``horizon`` after it.

    Each match is appended once, and either side may arrive first. The range join uses time bins a
    few horizons wide, so even for a hot starter key the cost stays close to the number of matches.
    """
    horizon_micros = horizon // timedelta(microseconds=1)
    scored_at = F.col("scored_at")
    recorded_at = F.col("recorded_at")

    def to_time_bin(timestamp_micros: Column) -> Column:
        return F.shiftright(timestamp_micros, horizon_micros.bit_length() + 2)

    scores = _prepare_join_side(
        scores.filter(has_valid_probability()), "score_id", "scored_at", "model", "p"
    )
    overlapping_bins = F.sequence(
        to_time_bin(scored_at), to_time_bin(scored_at + horizon_micros)
    )
    results = results.filter(F.isnotnull("position_order")).withColumn(
        LABEL, finished_in_top()
    )
    results = _prepare_join_side(results, "result_id", "recorded_at", LABEL)
    labelled_df = (
        scores.withColumn("period", F.explode(overlapping_bins))
        .join(
            results.withColumn("period", to_time_bin(recorded_at)),
            [*STARTER_KEY, "period"],
        )
        .filter(recorded_at.between(scored_at, scored_at + horizon_micros))
        .select("score_id", "result_id", "model", *STARTER_KEY, "p", LABEL)
        .withColumn("squared_error", squared_error("p", LABEL))
    )
    return start_append_query(labelled_df, folder, interval)


def read_labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Read the score-result pairs appended so far."""
    return spark.read.parquet(f"{folder}/table")


def start_monitor(
    scores: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert quality metrics and the count of unusable scores per model and UTC week."""
    predicted_pos = F.col("p") >= DECISION_THRESHOLD
    actual_pos = F.col("y") == 1
    f1 = classification_metrics(
        F.count_if(predicted_pos & actual_pos),
        F.count_if(predicted_pos),
        F.count_if(actual_pos),
    )
    weekly_metrics_df = (
        deduplicate_stream(
            scores.select("score_id", "model", "scored_at", "p", "y"), "score_id"
        )
        .select(
            "model",
            utc_week_start("scored_at").alias("week_start"),
            *(F.when(is_evaluable(), F.col(name)).alias(name) for name in ("p", "y")),
        )
        .groupBy(*WEEK_KEY)
        .agg(
            F.count("p").alias("n"),
            F.count_if(F.isnull("p")).alias("n_unusable"),
            F.count_if(actual_pos).alias("positives"),
            F.avg("p").alias("mean_p"),
            F.avg(squared_error()).alias("brier"),
            f1.alias("f1_at_05"),
        )
    )
    table = UpsertTable(scores.sparkSession, f"{folder}/table", WEEK_KEY)
    return start_batches(weekly_metrics_df, table.commit, folder, interval)


def read_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current weekly metrics."""
    return UpsertTable(spark, f"{folder}/table", WEEK_KEY).read()


def start_tuning(
    scores: DataFrame,
    folder: str,
    interval: str | None = None,
    thresholds: Sequence[float] = THRESHOLDS,
) -> StreamingQuery:
    """Publish each model's threshold sweep and best threshold after every micro-batch.

    State is bounded at two counts per model and threshold, however long the stream runs.
    """
    table = UpsertTable(scores.sparkSession, f"{folder}/table", SWEEP_KEY)
    is_best = F.col("threshold") == best_threshold().over(Window.partitionBy("model"))

    def publish_sweep(counts_df: DataFrame, batch_id: int) -> None:
        sweep_df = sweep_counts(counts_df, ["model"], thresholds).withColumn(
            "is_best", is_best
        )
        table.replace(
            sweep_df.select(*SWEEP_KEY, "tp", "fp", "fn", "f1", "is_best"), batch_id
        )

    counts_df = threshold_counts(scores.filter(is_evaluable()), ["model"], thresholds)
    return start_batches(counts_df, publish_sweep, folder, interval, mode="complete")


def read_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest published threshold sweep."""
    return UpsertTable(spark, f"{folder}/table", SWEEP_KEY).read()
