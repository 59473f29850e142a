"""Streaming jobs handle late and duplicate rows correctly across restarts and batch replays."""

from datetime import UTC, date, datetime, timedelta
from itertools import count

import pytest

from rostrum.cli import main
from rostrum.sources import schemas
from rostrum.streaming import results, scores
from rostrum.streaming.runner import STATE_DEFAULTS
from tests.comparison import assert_same_rows
from tests.rough_data import write_table

MONDAY = datetime(2024, 1, 1, tzinfo=UTC)
TICK = timedelta(microseconds=1)
WEEK = timedelta(weeks=1)
STREAM_SCHEMAS = {
    "results": schemas.TIMESTAMPED_RESULTS,
    "scores": schemas.SCORE_LOG,
    "runs": schemas.QUALIFYING,
}


def result(result_id, race_id, position, points=None, at=MONDAY, driver_id=1) -> dict:
    ids = {"result_id": result_id, "race_id": race_id, "driver_id": driver_id}
    return {
        **ids,
        "grid": 1,
        "position_order": position,
        "points": points,
        "recorded_at": at,
    }


def score(score_id, p, y=None, at=MONDAY) -> dict:
    ids = {"score_id": score_id, "model": "m", "race_id": 1, "driver_id": 1}
    return {**ids, "p": p, "y": y, "scored_at": at}


class Site:
    """Test harness with stream input, static data and job folders. Race ``n`` is round ``n``."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.job = str(folder / "job")
        self.file_numbers = count()
        for name in ("data", *STREAM_SCHEMAS):
            (folder / name).mkdir()
        static_tables = {
            "races": [{"race_id": n, "year": 2024, "round": n} for n in range(1, 9)],
            "qualifying": [
                {"race_id": 1, "driver_id": 1, "position": p} for p in (4, 2)
            ],
        }
        for name, schema in schemas.SOURCES.items():
            write_table(folder / "data", name, schema, static_tables.get(name, []))

    def deliver(self, source: str, *rows: dict) -> None:
        write_table(
            self.folder / source,
            str(next(self.file_numbers)),
            STREAM_SCHEMAS[source],
            list(rows),
        )

    def run(self, command: str, *inputs: str) -> None:
        """Process available input, then rerun as if the job crashed just before its last commit."""
        argv = [command, *(str(self.folder / name) for name in inputs), self.job]
        main(argv, self.spark)
        commits_dir = self.folder / "job/checkpoint/commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
        main(argv, self.spark)


@pytest.fixture
def site(spark, session_conf, tmp_path):
    session_conf({"spark.sql.shuffle.partitions": "2"})
    return Site(spark, tmp_path)


def test_each_valid_result_produces_exactly_one_entry(spark, site):
    site.deliver(
        "results",
        result(1, 1, 5),
        result(1, 1, 5),
        result(2, 99, 5),
        result(3, 1, None),
    )
    site.run("stream-entries", "results", "data")
    site.deliver("results", result(1, 1, 5), result(4, 2, 6, at=MONDAY - 100 * WEEK))
    site.run("stream-entries", "results", "data")
    entries_df = results.read_entries(spark, site.job)
    assert_same_rows(
        entries_df.select("result_id", "round", "qpos"), [(1, 1, 2), (4, 2, None)]
    )


def test_keeps_best_result_regardless_of_arrival_time(spark, site):
    site.deliver("results", result(1, 1, 5), result(2, 2, 1))
    site.run("stream-best-results", "results", "data")
    late_result = result(3, 1, 4, at=MONDAY - 100 * WEEK)
    site.deliver("results", late_result, result(4, 2, 2), result(2, 2, 1))
    site.run("stream-best-results", "results", "data")
    best_df = results.read_best_results(spark, site.job)
    assert_same_rows(
        best_df.select("round", "result_id", "n_seen"), [(1, 3, 2), (2, 2, 3)]
    )


def test_driver_form_uses_race_order_not_arrival_order(spark, site):
    site.deliver("results", *(result(n, n, 9, 1.0) for n in (2, 3, 5, 6, 7)))
    site.run("stream-driver-form", "results", "data")
    site.deliver(
        "results", result(11, 1, 1, 99.0), result(14, 4, 2), result(17, 7, 3, 5.0)
    )
    site.run("stream-driver-form", "results", "data")
    assert_same_rows(
        results.read_driver_form(spark, site.job), [(1, 5, 2024, 7, 2.0, 0.4)]
    )


def test_scores_join_results_within_following_week_in_any_arrival_order(spark, site):
    event_times = [MONDAY - TICK, MONDAY, MONDAY + WEEK, MONDAY + WEEK + TICK]
    rows = [
        result(n, 1, 2 * n, at=event_time) for n, event_time in enumerate(event_times)
    ]
    site.deliver("results", *rows[:2])
    site.run("stream-labels", "scores", "results")
    site.deliver("scores", score(1, 0.25), score(1, 0.25), score(2, float("nan")))
    site.run("stream-labels", "scores", "results")
    site.deliver("results", *rows)
    site.run("stream-labels", "scores", "results")
    actual = scores.read_labelled(spark, site.job).select(
        "score_id", "result_id", "squared_error"
    )
    assert_same_rows(actual, [(1, 1, 0.5625), (1, 2, 0.0625)])


def test_late_scores_update_their_weekly_metrics(spark, site):
    site.deliver("scores", score(1, 0.5, 1), score(2, 55.0, 1, MONDAY + WEEK))
    site.run("stream-monitor", "scores")
    site.deliver(
        "scores",
        score(1, 0.5, 1),
        score(3, 1.0, 0, MONDAY + WEEK - TICK),
        score(4, 0.1),
    )
    site.run("stream-monitor", "scores")
    expected = [
        ("m", date(2024, 1, 1), 2, 1, 1, 0.75, 0.625, 2 / 3),
        ("m", date(2024, 1, 8), 0, 1, 0, None, None, 0.0),
    ]
    assert_same_rows(scores.read_monitor(spark, site.job), expected)


def test_uses_rocksdb_state_store_without_changing_session_conf(spark, site):
    site.deliver("scores", score(1, 0.5, 1))
    site.run("stream-monitor", "scores")
    assert "RocksDB" in (site.folder / "job/checkpoint/offsets/0").read_text()
    assert not any(spark.conf.get(key, None) for key in STATE_DEFAULTS)


def test_best_threshold_is_published_after_every_batch(spark, site):
    for row, threshold in [(score(1, 0.9, 1), 0.05), (score(2, 0.4, 0), 0.45)]:
        site.deliver("scores", row, row)
        site.run("stream-tuning", "scores")
        published_df = scores.read_tuning(spark, site.job)
        assert published_df.count() == 19
        assert_same_rows(
            published_df.filter("is_best"), [("m", threshold, 2, 0, 0, 1.0, True)]
        )
