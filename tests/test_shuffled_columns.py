"""Non-broadcast joins minimize both the number of shuffles and the columns shuffled."""

import re

from pyspark.sql import functions as F

from rostrum.operators.entries import join_entries
from rostrum.operators.joins import lookup_join, nested_lookup_join
from rostrum.sources.hot_keys import HotKeys
from rostrum.sources.tables import Tables
from tests.comparison import assert_same_rows
from tests.test_hot_keys import get_query_plan


def get_shuffled_columns(df) -> list[set[str]]:
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", get_query_plan(df)
    )
    return [set(re.findall(r"(\w+)#", cols)) for cols in exchange_inputs]


def test_lookup_without_hot_keys_shuffles_no_extra_columns(spark, session_conf):
    session_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined_df = lookup_join(
        spark.range(9), spark.range(5).selectExpr("id", "-id AS value"), "id"
    )
    assert get_shuffled_columns(joined_df) == [{"id"}, {"_key_0", "value"}]


def test_result_shuffles_exclude_circuit_text_columns(spark, session_conf, rough_dir):
    session_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffles = get_shuffled_columns(join_entries(Tables(spark, rough_dir)))
    result_shuffles = [cols for cols in shuffles if "result_id" in cols]
    assert not any("location" in cols for cols in result_shuffles)
    assert sum("date" in cols for cols in result_shuffles) == 1


def test_joining_four_sources_shuffles_results_twice(spark, session_conf, rough_dir):
    expected = join_entries(Tables(spark, rough_dir)).collect()
    session_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    entries_df = join_entries(Tables(spark, rough_dir))
    pre_circuit_shuffles = [
        cols for cols in get_shuffled_columns(entries_df) if "date" not in cols
    ]
    assert sum("result_id" in cols for cols in pre_circuit_shuffles) == 2
    assert_same_rows(entries_df, expected)


def test_nested_lookup_distributes_hot_keys_and_matches_chained_joins(
    spark, session_conf
):
    session_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    keys = ("group", "member")
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "IF(id % 10 = 0, nullif(id % 70, 20), 1) AS group",
        "IF(id % 2 = 1, 5, nullif(id % 97, 3)) AS member",
    )
    groups_df = spark.range(45).selectExpr("id % 41 AS group", "-id AS name")
    members_df = spark.range(4000).selectExpr(
        "id DIV 80 AS group",
        "nullif(id % 80, 3) AS member",
        "nullif(id % 9, 0) AS value",
    )
    joined_df = nested_lookup_join(
        df, groups_df, members_df, keys, HotKeys(df, "group", keys)
    )
    assert_same_rows(
        joined_df, df.join(groups_df, "group").join(members_df, list(keys), "left")
    )
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 55_000
    )


def test_qualifying_is_never_broadcast(spark, rough_dir):
    plan = get_query_plan(join_entries(Tables(spark, rough_dir)))
    broadcast_inputs = re.findall(
        r"\) BroadcastExchange\nInput \[\d+\]: \[(.*)\]", plan
    )
    assert broadcast_inputs and not any("qpos#" in cols for cols in broadcast_inputs)


def test_qualifying_is_shuffled_once_and_keeps_best_position_across_arrow_batches(
    spark, session_conf, rough_dir
):
    session_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    tables = Tables(spark, rough_dir)
    keys = ["race_id", "driver_id"]
    df = join_entries(tables)
    assert len(get_shuffled_columns(df)) == 1
    best_positions_df = tables.qualifying.groupBy(keys).agg(F.min("position"))
    assert_same_rows(
        df.select(*keys, "qpos"), df.select(keys).join(best_positions_df, keys, "left")
    )
