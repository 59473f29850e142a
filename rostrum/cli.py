"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from rostrum.jobs.evaluation import publish_log_evaluation
from rostrum.jobs.ingestion import SPLIT_TABLES, load_sources
from rostrum.jobs.preparation import build_entry_table
from rostrum.jobs.scoring import score_test_entries, score_upcoming_races
from rostrum.jobs.training import STEPS, train
from rostrum.plans.maintenance import backfill_score_labels, merge_result_corrections
from rostrum.session import build_session
from rostrum.settings import SEED, FormSettings, Seasons, TrainingOptions, TreeSettings
from rostrum.sources import schemas
from rostrum.sources.tables import Tables, write_table
from rostrum.streaming import predictions, results, scores
from rostrum.streaming.runner import read_stream

Arguments = argparse.Namespace
Job = Callable[[SparkSession, Arguments], DataFrame | None]

PATH_HELP = {
    "csv_dir": "folder with one <table>.csv per source",
    "data_dir": "folder with one <table>.parquet per table",
    "source": "a data folder, or an entry table stored as Parquet or CSV",
    "model_dir": "a saved model, such as <training folder>/models/boosted",
    "plan": "a module of rostrum.plans and a query in it, such as form.latest_form",
    "out_dir": "folder to write to",
    "results_feed": "folder in which Parquet files of results land",
    "scores_feed": "folder in which Parquet files of scores land",
    "qualifying_feed": "folder in which Parquet files of qualifying runs land",
}
SPLIT_HELP = "without line breaks in values, so that many tasks can read one file"
FEED_SCHEMAS = {
    "results_feed": schemas.TIMESTAMPED_RESULTS,
    "scores_feed": schemas.SCORE_LOG,
    "qualifying_feed": schemas.QUALIFYING,
}
# Maps each subcommand to its streaming job and the job's inputs, in argument order.
STREAMS = {
    "stream-entries": (results.start_entries, "results_feed", "data_dir"),
    "stream-best-results": (results.start_best_results, "results_feed", "data_dir"),
    "stream-driver-form": (results.start_driver_form, "results_feed", "data_dir"),
    "stream-labels": (scores.start_labelling, "scores_feed", "results_feed"),
    "stream-monitor": (scores.start_monitor, "scores_feed"),
    "stream-tuning": (scores.start_tuning, "scores_feed"),
    "stream-predictions": (
        predictions.start_predictions,
        "qualifying_feed",
        "data_dir",
        "model_dir",
    ),
}


def _load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the six source CSV files into a data folder."""
    return load_sources(spark, args.csv_dir, args.out_dir, args.split)


def _entries(spark: SparkSession, args: Arguments) -> DataFrame:
    """Join the six sources into the entry table."""
    return build_entry_table(spark, args.data_dir, args.out_dir, args.csv)


def _train(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Train, calibrate, tune and compare the models, or resume a previous run."""
    settings = (_settings(cls, args) for cls in (Seasons, FormSettings, TreeSettings))
    options = TrainingOptions(
        *settings, args.boost, args.calibrate, args.tune_threshold
    )
    run = train(
        spark, args.source, args.out_dir, options, args.stop_after, args.split_csv
    )
    return None if args.stop_after else run.comparison.orderBy("split", "model")


def _score(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score the test entries with a saved model."""
    seasons = _settings(Seasons, args)
    scored = score_test_entries(
        spark,
        args.source,
        args.model_dir,
        seasons,
        args.sample,
        args.seed,
        args.split_csv,
    )
    return write_table(scored, args.out_dir, "test_scores")


def _predict(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score the qualifiers for races that have no results yet."""
    scored = score_upcoming_races(spark, args.data_dir, args.model_dir)
    return write_table(scored, args.out_dir, "predictions")


def _evaluate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish metrics and reports on the score log."""
    score_log = Tables(spark, args.data_dir).score_log
    return publish_log_evaluation(score_log, args.out_dir, _settings(Seasons, args))


def _correct(spark: SparkSession, args: Arguments) -> DataFrame:
    """Upsert result corrections into a stored copy of the results."""
    return (
        merge_result_corrections(spark, args.data_dir, args.out_dir)
        .groupBy("action")
        .count()
    )


def _backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Backfill and correct the labels in a stored copy of the score log."""
    return (
        backfill_score_labels(spark, args.data_dir, args.out_dir)
        .groupBy("action")
        .count()
    )


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a predefined query and write its output to the ``result`` table."""
    plan = pkgutil.resolve_name(f"rostrum.plans.{args.plan}")
    accepts_out_dir = "out_dir" in inspect.signature(plan).parameters
    df = plan(
        spark, args.data_dir, **({"out_dir": args.out_dir} if accepts_out_dir else {})
    )
    return write_table(df, args.out_dir, "result")


def _stream(spark: SparkSession, args: Arguments) -> None:
    def resolve_input(name: str):
        path = getattr(args, name)
        if name in FEED_SCHEMAS:
            return read_stream(spark, path, FEED_SCHEMAS[name])
        return Tables(spark, path) if name == "data_dir" else path

    start_query, *inputs = STREAMS[args.command]
    start_query(
        *map(resolve_input, inputs), args.out_dir, args.interval
    ).awaitTermination()


def _add_settings_arguments(
    parser: argparse.ArgumentParser, *settings_classes: type
) -> None:
    """Add a command-line option for each bool, int or float field of the settings classes."""
    for cls in settings_classes:
        group = parser.add_argument_group(cls.__name__, cls.__doc__.replace("``", ""))
        for field in fields(cls):
            flag = "--" + field.name.replace("_", "-")
            common_kwargs = {"default": field.default, "help": "default: %(default)s"}
            if field.type is bool:
                group.add_argument(
                    flag, action=argparse.BooleanOptionalAction, **common_kwargs
                )
            elif field.type in (int, float):
                group.add_argument(flag, type=field.type, **common_kwargs)


def _settings(cls: type, args: Arguments):
    return cls(**{field.name: getattr(args, field.name) for field in fields(cls)})


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        "rostrum", description="Predict and evaluate podium finishes."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names it")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, job: Job, *path_args: str, help_source: Callable | None = None
    ):
        summary = (help_source or job).__doc__.splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        for path_arg in (*path_args, "out_dir"):
            subparser.add_argument(path_arg, help=PATH_HELP[path_arg])
        return subparser

    add_command("load", _load, "csv_dir").add_argument(
        "--split",
        nargs="*",
        choices=schemas.SOURCES,
        default=SPLIT_TABLES,
        help=f"tables {SPLIT_HELP}; default: %(default)s",
    )
    entries_cmd = add_command("entries", _entries, "data_dir")
    entries_cmd.add_argument(
        "--csv", action="store_true", help="write CSV instead of Parquet"
    )
    train_cmd = add_command("train", _train, "source")
    train_cmd.add_argument(
        "--stop-after", choices=STEPS, help="end the run after this step"
    )
    _add_settings_arguments(
        train_cmd, TrainingOptions, Seasons, FormSettings, TreeSettings
    )
    score_cmd = add_command("score", _score, "source", "model_dir")
    score_cmd.add_argument(
        "--sample", type=int, help="score only this many random test entries"
    )
    score_cmd.add_argument("--seed", type=int, default=SEED, help="seed of the sample")
    _add_settings_arguments(score_cmd, Seasons)
    for cmd in (train_cmd, score_cmd):
        cmd.add_argument(
            "--split-csv", action="store_true", help=f"for a source {SPLIT_HELP}"
        )
    add_command("predict", _predict, "data_dir", "model_dir")
    _add_settings_arguments(add_command("evaluate", _evaluate, "data_dir"), Seasons)
    add_command("correct", _correct, "data_dir")
    add_command("backfill", _backfill, "data_dir")
    add_command("query", _query, "plan", "data_dir")
    for name, (start_query, *inputs) in STREAMS.items():
        stream_cmd = add_command(name, _stream, *inputs, help_source=start_query)
        stream_cmd.add_argument(
            "--interval", help="such as '1 minute'; default: catch up and end"
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand and show the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rostrum").setLevel(logging.INFO)
    result = args.job(spark or build_session(args.master), args)
    if result is not None:
        result.show(50, truncate=40)
