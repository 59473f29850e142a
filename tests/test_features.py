"""Tests for rolling form features and feature encoding."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rostrum.cli import main
from rostrum.operators.encoding import (
    align_to_manifest,
    build_manifest,
    replace_numeric,
    with_scales,
)
from rostrum.operators.entries import with_context_columns, race_entries
from rostrum.operators.features import build_features
from rostrum.operators.form import mask_debuts, with_form, with_lagged_means
from rostrum.plans import encoding, form_sql
from rostrum.settings import (
    ENTRY_KEY,
    FORM_FEATURES,
    POINTS_FEATURES,
    RATE_FEATURES,
    FormSettings,
)
from rostrum.sources.scratch import materialize
from rostrum.sources.tables import Tables
from tests.comparison import assert_same_rows, run_sql

# Round, driver, team and points, then expected driver, team and strict team form (window size 2).
WORKED_EXAMPLE = [
    (1, 1, 10, 25.0, None, None, None),
    (1, 2, 10, 12.0, None, None, None),
    (2, 1, 10, 18.0, 25.0, 18.5, 18.5),
    (2, 2, 10, 10.0, 12.0, 15.0, 18.5),
    (3, 1, 20, 15.0, None, None, None),
    (3, 2, 10, 8.0, 11.0, 14.0, 14.0),
    (3, 3, 10, 25.0, None, None, None),
    (4, 2, 10, 18.0, 9.0, 16.5, 16.5),
]


@pytest.fixture(scope="module")
def entries(spark, rough_dir):
    tables = Tables(spark, rough_dir)
    return materialize(with_context_columns(race_entries(tables), tables))


@pytest.fixture
def categories(spark):
    rows = [(1, "b", "t", 10, None), (1, "", "t", 2, None), (1, "B", "t", 9, None)]
    schema = "grid int, driver_ref string, constructor_name string, circuit_id long, country string"
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("strict", [False, True])
def test_form_matches_worked_example(spark, strict):
    columns = [
        "round",
        "driver_id",
        "constructor_id",
        "points",
        "own",
        "plain",
        "strict",
    ]
    df = spark.createDataFrame(WORKED_EXAMPLE, columns)
    df = df.selectExpr("*", "2020 AS year", "round AS race_id", "0 AS y_podium")
    actual = mask_debuts(with_form(df, FormSettings(length=2, strict=strict)))
    expected = df.select(*ENTRY_KEY, "own", "strict" if strict else "plain")
    assert_same_rows(actual.select(*ENTRY_KEY, *POINTS_FEATURES), expected)


def test_strict_mode_prevents_same_race_target_leakage(entries):
    modified_df = entries.withColumns(
        {name: F.expr(f"IF(race_id = 7, 1, {name})") for name in ("points", "y_podium")}
    )

    def collect_race_features(df, strict):
        features_df = build_features(df, FormSettings(strict=strict))
        return set(
            features_df.where("race_id = 7")
            .select("driver_id", *FORM_FEATURES)
            .collect()
        )

    assert collect_race_features(modified_df, strict=True) == collect_race_features(
        entries, strict=True
    )
    assert collect_race_features(modified_df, strict=False) != collect_race_features(
        entries, strict=False
    )


@pytest.mark.parametrize("group", [["circuit_id"], ["constructor_id", "country"], []])
def test_lagged_means_match_pandas_for_any_grouping(entries, group):
    actual = with_lagged_means(entries, "qpos", group, {"mean": 4}).toPandas()
    actual = actual.sort_values(["year", "round", "race_id", "driver_id"]).assign(
        everyone=0
    )
    expected = actual.groupby([*group, "everyone"], dropna=False).qpos.transform(
        lambda values: values.rolling(4, min_periods=1, closed="left").mean()
    )
    np.testing.assert_allclose(actual["mean"], expected, atol=1e-12)


def test_feature_pairs_can_be_disabled(entries):
    def get_added_columns(df, **flags):
        return tuple(
            build_features(df, FormSettings(**flags)).columns[len(df.columns) :]
        )

    assert get_added_columns(entries, rates=False) == POINTS_FEATURES
    assert get_added_columns(entries.drop("points"), points=False) == RATE_FEATURES
    assert get_added_columns(entries, points=False, rates=False) == ()


@pytest.mark.parametrize("column", ["points", "qpos", "country"])
def test_missing_source_column_raises(entries, column):
    with pytest.raises(ValueError, match=f"missing.*{column}"):
        build_features(entries.drop(column))


def test_form_snapshot_overwrites_previous_snapshot(
    spark, small_dir, rough_dir, tmp_path
):
    for data_dir in (small_dir, rough_dir):
        main(["query", "form.latest_form", data_dir, str(tmp_path)], spark)
    for table_name in ("latest_form", "result"):
        snapshot_df = spark.read.parquet(f"{tmp_path}/{table_name}")
        assert_same_rows(snapshot_df, run_sql(form_sql.LATEST_FORM, rough_dir))


def test_manifest_sorts_levels_and_drops_first(categories):
    manifest = build_manifest(categories, ["grid"])
    levels = ["driver_ref_B", "driver_ref_b", "circuit_id_9", "circuit_id_10"]
    assert_same_rows(
        manifest.select("feature_index", "feature"), [*enumerate(["grid", *levels])]
    )
    extended_manifest = replace_numeric(manifest, ["year", "grid"]).select(
        "feature_index", "feature"
    )
    assert_same_rows(extended_manifest, [*enumerate(["year", "grid", *levels])])


def test_alignment_drops_unknown_features_and_zeroes_missing_ones(categories):
    manifest = build_manifest(categories, ["qpos", "grid"])
    inference_df = categories.where("circuit_id = 9").drop("country")
    aligned_df = align_to_manifest(
        inference_df.withColumn("driver_ref", F.lit("new")), manifest, []
    )
    assert_same_rows(aligned_df, [(1, "grid", 1.0), (4, "circuit_id_9", 1.0)])


def test_zero_variance_features_have_unit_scale(categories):
    manifest = build_manifest(categories, ["grid"])
    for train_df in (categories.where("circuit_id = 9"), categories.limit(0)):
        assert {row.scale for row in with_scales(manifest, train_df).collect()} == {1.0}


@pytest.mark.parametrize("data", ["medium_dir", "rough_dir"])
def test_approx_level_counts_and_percentiles_are_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    features = run_sql(form_sql.FEATURE_TABLE, data_dir).to_pandas()
    splits = {"all": features, **dict(list(features.groupby("split")))}

    counts = encoding.approx_level_counts(spark, data_dir).collect()
    assert len(counts) == 4 * 4
    for row in counts:
        values = splits[row.split][row.column_name]
        assert row.n_values == values.count()
        assert row.n_levels == pytest.approx(values.nunique(), rel=0.03)

    percentiles = encoding.approx_feature_quantiles(spark, data_dir).collect()
    assert len(percentiles) == 3 * 8 * 7
    for row in percentiles:
        values = splits[row.split][row.feature]
        assert row.n == len(values) and np.isclose(values, row.value).any()
        assert (values < row.value - 1e-9).mean() <= (row.pct + 0.1) / 100
        assert (values <= row.value + 1e-9).mean() >= (row.pct - 0.1) / 100
