"""Skewed keys are distributed across tasks without changing the results."""

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rostrum.operators.dedupe import keep_first, keep_top_n
from rostrum.operators.encoding import build_manifest, level_indexes
from rostrum.operators.entries import join_entries, placed_results
from rostrum.operators.joins import lookup_join
from rostrum.operators.ordered import add_rolling_columns, add_running_totals
from rostrum.plans import evaluation, form, preparation
from rostrum.sources.scratch import materialize
from rostrum.sources.tables import Tables
from tests.comparison import assert_same_rows


def make_skewed_rows(spark, num_rows: int) -> DataFrame:
    """Build a skewed DataFrame with half of its rows in group 0 and some with a null group."""
    return spark.range(num_rows).selectExpr(
        "IF(id % 2 = 0, 0, nullif(id % 31, 5)) AS group",
        "hash(id) * 100000L + id AS moment",
        "nullif(id % 7, 3) AS value",
        "id % 3 AS n",
    )


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("n", [0, 1, 12, 3000])
def test_running_totals_match_native_window(spark, n):
    df = make_skewed_rows(spark, n)
    window = Window.partitionBy("group")
    running_total = F.sum("n").over(window.orderBy(F.desc("moment")))
    actual = add_running_totals(df, ["group"], [F.desc("moment")], ["n"])
    expected = df.select("moment", running_total, F.sum("n").over(window))
    assert_same_rows(actual.select("moment", "running_n", "total_n"), expected)


@pytest.mark.parametrize(
    ("n", "reach"), [(0, 2), (12, 5), (40, 1), (40, 30), (3000, 5)]
)
def test_rolling_columns_match_native_window_across_small_partitions(spark, n, reach):
    def build_cols(window):
        preceding_values = F.collect_list("value").over(window.rowsBetween(-reach, -1))
        return {"seen": preceding_values, "is_first": F.row_number().over(window) == 1}

    df = make_skewed_rows(spark, n)
    expected = df.withColumns(build_cols(Window.partitionBy("group").orderBy("moment")))
    assert_same_rows(
        add_rolling_columns(df, ["group"], ["moment"], reach, build_cols), expected
    )


def test_hot_group_is_split_across_window_partitions(spark):
    def build_cols(window):
        return {"rank": F.row_number().over(window)}

    ranked_df = add_rolling_columns(
        make_skewed_rows(spark, 40_000), ["group"], ["moment"], 5, build_cols
    )
    assert ranked_df.agg(F.max("rank")).first()[0] < 40_000 / 8 * 1.5


def test_shuffled_lookup_uses_aqe_skew_join_between_aggregations(spark, session_conf):
    session_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    lookup_df = spark.range(99).groupBy((F.col("id") % 31).alias("group")).count()
    joined_df = lookup_join(make_skewed_rows(spark, 50_000), lookup_df, "group")
    aggregated_df = joined_df.groupBy("group").agg(
        F.max(F.col("moment") + F.col("count"))
    )
    aggregated_df.collect()
    assert "skew=true" in get_query_plan(aggregated_df)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_distributes_hot_key_and_matches_unsalted_join(
    spark, session_conf, how
):
    session_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(0, 40_000, numPartitions=8).selectExpr(
        "IF(id % 10 = 0, id, 1) AS key"
    )
    lookup_df = spark.range(500).selectExpr("id AS key", "-id AS value")
    joined_df = lookup_join(df, lookup_df, "key", how, like=df)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 20_000
    )


def test_join_entries_profiles_each_large_source_once(
    spark, session_conf, small_dir, profiled
):
    session_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    join_entries(Tables(spark, small_dir))
    assert sorted(path.rpartition("/")[2] for path in profiled) == [
        "race_results.parquet",
        "races.parquet",
    ]


def test_null_filters_are_pushed_down_through_salted_join(spark, session_conf):
    session_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    columns = ["1L AS race_id", "id AS position_order", "id AS grid", "0D AS points"]
    results_df = materialize(spark.range(30_000).selectExpr(*columns))
    races_df = spark.range(9).selectExpr("id AS race_id", "id AS year")
    plan = get_query_plan(placed_results(results_df, races_df))
    assert "SPARK_PARTITION_ID" in plan
    assert "PushedFilters: [IsNotNull(position_order), IsNotNull(grid)]" in plan


def test_only_low_cardinality_category_lookups_are_broadcast(spark, session_conf):
    session_conf({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    exprs = [
        f"id % 20 AS {name}" for name in ("constructor_name", "circuit_id", "country")
    ]
    df = materialize(
        spark.range(5000).selectExpr("md5(string(id)) AS driver_ref", *exprs)
    )
    plan = get_query_plan(level_indexes(materialize(build_manifest(df))).add_to(df))
    joins = re.findall(r"\) (\w+Join)\nLeft keys .*?\b_([a-z_]+)#\d+\]", plan)
    assert {key: strategy for strategy, key in joins} == {
        "driver_ref": "SortMergeJoin",
        **dict.fromkeys(
            ["constructor_name", "circuit_id", "country"], "BroadcastHashJoin"
        ),
    }


@pytest.mark.parametrize("limit", ["-1", "10m"])
def test_lookup_matches_int_and_long_keys_but_not_nulls(spark, session_conf, limit):
    session_conf({"spark.sql.autoBroadcastJoinThreshold": limit})
    df = spark.createDataFrame([(1,), (2,), (None,)], "key int")
    lookup_df = spark.createDataFrame(
        [(1, "one"), (None, "none")], "key long, name string"
    )
    joined_df = lookup_join(df, materialize(lookup_df), "key")
    assert_same_rows(joined_df, [(1, "one"), (2, None), (None, None)])
    assert ("Broadcast" in get_query_plan(joined_df)) == (limit != "-1")


def test_deduplication_and_top_n_reduce_rows_before_shuffle(spark):
    df = make_skewed_rows(spark, 10)
    assert "partial_min_by" in get_query_plan(
        keep_first(df, ["group"], ["moment"], n=F.sum("n"))
    )
    assert "Partial" in get_query_plan(
        keep_first(df, ["group"], ["moment"]).filter("n > 0")
    )
    assert "Partial" in get_query_plan(keep_top_n(df, ["group"], ["moment"], 3, "rank"))


def test_score_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_query_plan(evaluation.tune_threshold(spark, small_dir))
    assert "GreaterThanOrEqual(year,2019)" in plan
    assert "ReadSchema: struct<model:string,year:int,p:double,y:int>" in plan


@pytest.mark.parametrize(
    "query",
    [preparation.coerce_numeric, form.feature_table, evaluation.evaluate_scores],
)
def test_plans_avoid_python_udfs_single_partitions_and_cross_joins(
    spark, small_dir, query
):
    plan = get_query_plan(query(spark, small_dir))
    for operator in ("Python", "SinglePartition", "CartesianProduct", "NestedLoop"):
        assert operator not in plan
