"""Plans for encoding, scaling and profiling the feature matrix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostrum.operators.encoding import (
    align_to_manifest,
    build_manifest,
    category_levels,
    feature_values,
    level_indexes,
    with_scales,
)
from rostrum.operators.entries import race_entries, with_names, with_qpos
from rostrum.operators.features import (
    features_from_sources,
    fill_qpos,
    with_form_features,
)
from rostrum.operators.splits import explode_by_split, first_matching_split, in_split
from rostrum.settings import (
    CATEGORICAL_FEATURES,
    ENTRY_KEY,
    NUMERIC_FEATURES,
    SPLITS,
    Seasons,
)
from rostrum.sources.scratch import materialize, resolve_output_folder
from rostrum.sources.tables import Tables, write_table

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# The relative rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# A HyperLogLog sketch with 2 ** 14 registers has a standard error of 0.8%.
SKETCH_BITS = 14


def _load_categorical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return with_names(race_entries(tables), tables).select(
        *ENTRY_KEY, *CATEGORICAL_FEATURES
    )


def materialize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the default feature table for plans that read it several times."""
    return materialize(features_from_sources(Tables(spark, data_dir)))


def feature_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and save the manifest in training order: numeric features, then category levels."""
    manifest = build_manifest(_load_categorical_features(spark, data_dir))
    saved_manifest = write_table(
        manifest, resolve_output_folder(spark, out_dir), "manifest"
    )
    return saved_manifest.select("feature_index", "feature")


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot feature indexes for each entry's driver, team, circuit and country."""
    entries = materialize(_load_categorical_features(spark, data_dir))
    manifest = materialize(build_manifest(entries))
    encoded = level_indexes(manifest).add_to(entries)
    return encoded.select(
        *ENTRY_KEY,
        F.col("driver_ref_index").alias("driver_index"),
        F.col("constructor_name_index").alias("team_index"),
        F.col("circuit_id_index").alias("circuit_index"),
        "country_index",
        F.lit(manifest.count()).cast("bigint").alias("n_features"),
    )


def align_features(
    spark: SparkSession,
    data_dir: str,
    last_known_year: int = Seasons.val_end,
    out_dir: str | None = None,
) -> DataFrame:
    """Align newer entries' non-zero features to a manifest saved as of ``last_known_year``."""
    features = materialize_features(spark, data_dir)
    is_known_year = F.col("year") <= last_known_year
    older_manifest = build_manifest(features.filter(is_known_year))
    saved_manifest = write_table(
        older_manifest, resolve_output_folder(spark, out_dir), "older_manifest"
    )
    return align_to_manifest(features.filter(~is_known_year), saved_manifest, ENTRY_KEY)


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's training standard deviation and its scaled mean per split."""
    features = materialize_features(spark, data_dir)
    scales = with_scales(build_manifest(features), features.filter(in_split("train")))
    split_counts = features.agg(
        *(F.count_if(in_split(split)).alias(split) for split in SPLITS)
    ).first()
    split_sums = (
        feature_values(features, NUMERIC_FEATURES, ["year"])
        .groupBy("feature")
        .agg(
            *(
                F.sum(F.when(in_split(split), F.col("value"))).alias(split)
                for split in SPLITS
            )
        )
    )
    scaled_means = (
        F.try_divide(F.zeroifnull(split), split_counts[split] * F.col("scale")).alias(
            f"{split}_mean"
        )
        for split in SPLITS
    )
    return scales.join(split_sums, "feature", "left").select(
        "feature_index", "feature", "scale", *scaled_means
    )


def unseen_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drivers, teams, circuits and countries seen in validation or test but not training."""
    return (
        category_levels(
            explode_by_split(_load_categorical_features(spark, data_dir)),
            ["year", "split"],
        )
        .groupBy("column_name", F.col("level").alias("level_value"))
        .agg(
            F.min("year").alias("first_year"),
            *(
                F.count_if(F.col("split") == split).alias(f"n_{split}")
                for split in SPLITS
            ),
        )
        .filter(F.col("n_train") == 0)
        .drop("n_train")
    )


def approx_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each categorical column's cardinality per split, to size the matrix in advance."""
    # Hash the levels first because the HLL sketch ignores empty strings.
    hashes = (
        F.when(F.isnotnull(name), F.xxhash64(name)).alias(name)
        for name in CATEGORICAL_FEATURES
    )
    return (
        _load_categorical_features(spark, data_dir)
        .select(first_matching_split().alias("split"), *hashes)
        .unpivot("split", list(CATEGORICAL_FEATURES), "column_name", "level")
        .groupBy("split", "column_name")
        .agg(
            F.count("level").alias("n"),
            F.hll_sketch_agg("level", SKETCH_BITS).alias("sketch"),
        )
        .withColumn("split", F.explode(F.array_compact(F.array("split", F.lit("all")))))
        .groupBy("split", "column_name")
        .agg(
            F.sum("n").alias("n_values"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_levels"),
        )
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each numeric feature per split, to detect drift between splits."""
    tables = Tables(spark, data_dir)
    features = fill_qpos(
        with_qpos(with_form_features(race_entries(tables)), tables.qualifying)
    )
    probabilities = [pct / 100 for pct in PERCENTILES]
    percentile_aggs = (
        F.percentile_approx(
            F.col(name).cast("double"), probabilities, QUANTILE_ACCURACY
        ).alias(name)
        for name in NUMERIC_FEATURES
    )
    percentile_map = F.map_from_arrays(F.lit(list(PERCENTILES)), "values")
    return (
        explode_by_split(features)
        .groupBy("split")
        .agg(F.count("*").alias("n"), *percentile_aggs)
        .unpivot(["split", "n"], list(NUMERIC_FEATURES), "feature", "values")
        .select("*", F.explode(percentile_map).alias("pct", "value"))
        .select("split", "feature", "pct", "n", "value")
    )
