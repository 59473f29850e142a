"""Predictions for upcoming races from a stream of qualifying runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rostrum.jobs.scoring import UpcomingScorer
from rostrum.operators.features import best_runs, qualified_starters
from rostrum.settings import STARTER_KEY
from rostrum.sources.scratch import materialize
from rostrum.sources.tables import Tables
from rostrum.sources.upsert_table import UpsertTable
from rostrum.streaming.runner import start_batches


def start_predictions(
    qualifying: DataFrame,
    tables: Tables,
    model_dir: str,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert one probability per qualified driver for each race that has no results yet.

    A better qualifying run overwrites the starter's previous score. The model, upcoming races and
    driver and team form are loaded once, so picking up newer results requires a restart. Races
    are joined per micro-batch so that skewed race keys can be salted.
    """
    scorer = UpcomingScorer(tables, model_dir)
    table = UpsertTable(tables.spark, f"{folder}/table", STARTER_KEY)

    def upsert_predictions(batch_df: DataFrame, batch_id: int) -> None:
        table.commit(
            scorer.score(qualified_starters(materialize(batch_df), scorer.races)),
            batch_id,
        )

    return start_batches(best_runs(qualifying), upsert_predictions, folder, interval)


def read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current predictions."""
    return UpsertTable(spark, f"{folder}/table", STARTER_KEY).read()
