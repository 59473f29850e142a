"""Incremental jobs do not shuffle an entire table just to filter it."""

from rostrum.jobs.form_updates import UpsertFeatureTable
from rostrum.sources.scratch import materialize
from rostrum.sources.tables import Tables
from rostrum.streaming import results
from tests.test_hot_keys import get_query_plan


def test_history_lookup_for_many_results_of_few_drivers_avoids_shuffle(
    spark, session_conf, tmp_path
):
    session_conf({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    ids = [
        "id AS year",
        "1 AS round",
        "id % 5 AS driver_id",
        "id % 3 AS constructor_id",
    ]
    features = UpsertFeatureTable(spark, str(tmp_path))
    features.table.replace(spark.range(20).selectExpr(*ids))
    previous = "named_struct('constructor_id', 1L, 'result_id', xxhash64(id)) AS was"
    affected_df = features._touched_by(
        materialize(spark.range(50_000).selectExpr(*ids, previous))
    )
    assert (
        "SortMergeJoin" not in get_query_plan(affected_df) and affected_df.count() == 20
    )


def test_batch_with_too_many_races_to_broadcast_skips_semi_join(
    spark, session_conf, rough_dir, monkeypatch
):
    session_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    tables, plans = Tables(spark, rough_dir), []
    monkeypatch.setattr(results, "start_batches", lambda df, append, *_: append(df, 0))
    monkeypatch.setattr(
        results, "write_table", lambda df, *_: plans.append(get_query_plan(df))
    )
    results.start_entries(tables.race_results, tables, "unused")
    assert len(plans) == 1 and "LeftSemi" not in plans[0]
